"""Rows as JSON documents and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagspark.functions._util import as_col


def to_json_document(*cols: Column | str) -> Column:
    """JSON object text of the given columns, in that order; null fields are left out."""
    return F.to_json(F.struct(*[as_col(c) for c in cols]))


def from_json_document(c: Column | str, schema: StructType | str) -> Column:
    """Parse JSON object text with a fixed schema; absent keys give null and text that is
    not a JSON object gives a struct of nulls (permissive mode)."""
    return F.from_json(as_col(c), schema, {"mode": "PERMISSIVE"})
