"""Thinning a large table before it is joined on a long list of keys.

A list that is too long to broadcast makes a join shuffle the whole table, however few of its rows
match. A Bloom filter of the list is small enough for every task: rows whose key it rules out are
dropped (or set aside) where they are read. It may let some other rows pass, never the reverse,
so the join that follows still decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.sources.state import write_state

#: Bits per key, which let about one row in 300 pass by chance, and bits of the largest filter (8 MB).
BITS_PER_KEY, MOST_BITS = 12, 1 << 26
_HASHES = 3


def _positions(key: Column, bits: int) -> list[Column]:
    first, step = (F.xxhash64(F.lit(seed), key).bitwiseAND(bits - 1) for seed in (1, 2))
    return [(first + k * step.bitwiseOR(1)).bitwiseAND(bits - 1) for k in range(_HASHES)]


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63).cast("int"))


def _word(position: Column) -> Column:
    return F.shiftright(position, 6)


def may_be_in(keys: DataFrame, key: str, value: Column | str) -> Column:
    """A condition that holds for every ``value`` found in ``keys`` and for few others.

    The filter's size follows the number of keys up to ``MOST_BITS``; beyond that it lets more
    through. Null is a key like any other."""
    spark = keys.sparkSession
    bits = 1 << 10
    while bits < min(BITS_PER_KEY * keys.count(), MOST_BITS):
        bits *= 2
    marks = keys.select(F.explode(F.array(*_positions(F.col(key), bits))).alias("at")).select(_word(F.col("at")).alias("word"), _bit(F.col("at")).alias("bits"))
    every = spark.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    words = marks.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    # One row, read once by Spark and handed to all tasks.
    filled = write_state(words.agg(in_order.alias("bits")), "key-filter").scalar()
    value = F.col(value) if isinstance(value, str) else value
    hits = [F.get(filled, _word(p).cast("int")).bitwiseAND(_bit(p)) != 0 for p in _positions(value, bits)]
    return hits[0] & hits[1] & hits[2]


def thin(table: DataFrame, column: str, keys: DataFrame, key: str, broadcast_rows: int = 1_000_000) -> DataFrame:
    """``table`` without most of the rows whose ``column`` is not in ``keys``, for a join on it.

    A list of up to ``broadcast_rows`` keys leaves the table as it is: it can be broadcast."""
    if keys.count() <= broadcast_rows:
        return table
    return table.where(may_be_in(keys, key, column))
