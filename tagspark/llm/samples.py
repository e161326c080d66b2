"""Choosing the rows that models learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str, part: int = 2, parts: int = 4) -> Column:
    """True for the rows kept from every fit: crc32 of the id as text leaves ``part``.

    A null id is not held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``: the same ones in every run.

    A table of up to ``most`` rows is returned whole."""
    parts = -(-rows.count() // most)
    return rows if parts <= 1 else rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(parts)) == 0)
