"""Telling keys with few rows from busy ones, so that each kind is grouped the way that suits it.

The rows of most keys can be collected into one list: one small shuffle by key. A key that holds a
large part of all rows can't; it needs aggregates that shrink before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys with more rows than this are busy.
BUSY_ROWS = 10_000


def split_busy(rows: DataFrame, key: str, busy_rows: int = BUSY_ROWS) -> tuple[DataFrame, DataFrame]:
    """``rows`` of keys that have few of them, and those of busy keys.

    Keys are counted by their hash. If two share one, both may count as busy, which is as right."""
    key_hash = F.xxhash64(key)
    busy = rows.groupBy(key_hash.alias("__hash")).count().where(F.col("count") > busy_rows).select("__hash")
    hashed = rows.withColumn("__hash", key_hash)
    few, many = (hashed.join(F.broadcast(busy), "__hash", how).drop("__hash") for how in ("left_anti", "left_semi"))
    return few, many
