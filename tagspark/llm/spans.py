"""Editing texts by spans of code points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: str, spans: str, replacement: Column | None = None) -> Column:
    """``text`` with each span (start, end) replaced; the spans are sorted and don't overlap.

    ``replacement`` is the empty text by default. A null text stays null."""
    put = F.lit("") if replacement is None else replacement
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    step = lambda acc, s: F.struct(F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), put).alias("done"), s["end"].alias("at"))
    edited = F.aggregate(F.col(spans), start, step, lambda acc: F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, edited).otherwise(F.col(text))
