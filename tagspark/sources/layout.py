"""Table layouts for selective reads: files of equal bytes, and files that serve several keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.sources.state import write_state

#: Values of a key that its rank bounds are taken from, about, and the bits of a rank.
SAMPLE_ROWS, RANK_BITS = 50_000, 8


def balanced_ranges(df: DataFrame, key: str, size: Column, ranges: int) -> DataFrame:
    """``(range_no, first, last, rows, bytes)`` of consecutive ranges of ``key`` with equal bytes.

    Each range's bytes differ from the mean by the size of one row at most. ``key`` is unique. A row's
    place among all bytes is the sum of those before it: within its partition, of rows in key order,
    and of all earlier partitions. So the table is never in one task, and only totals are.
    """
    rows = df.select(F.col(key).alias("key"), size.cast("bigint").alias("size")).repartitionByRange("key")
    rows = write_state(rows.withColumn("part", F.spark_partition_id()), "key-sizes")
    totals = rows.groupBy("part").agg(F.sum("size").alias("own"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("earlier", F.coalesce(F.sum("own").over(before), F.lit(0)))
    within = Window.partitionBy("part").orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    middle = F.col("earlier") + F.sum("size").over(within) - F.col("size") / 2
    number = F.least(F.floor(middle * ranges / max(whole, 1)), F.lit(ranges - 1)).cast("int")
    placed = rows.join(F.broadcast(totals), "part").select("key", "size", number.alias("range_no"))
    return placed.groupBy("range_no").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.count("*").alias("rows"), F.sum("size").alias("bytes"))


def write_balanced_ranges(df: DataFrame, path: str, key: str, size: Column, ranges: int = 64) -> DataFrame:
    """Write one file per range of :func:`balanced_ranges`, sorted by ``key``; return the ranges."""
    found = write_state(balanced_ranges(df, key, size, ranges), "key-ranges")
    # One row per range.
    cuts = found.orderBy("range_no").collect()
    place = _rank(F.col(key), [r["last"] for r in cuts[:-1]], inclusive=False)
    number = F.get(F.array(*[F.lit(r["range_no"]) for r in cuts]), place) if cuts else F.lit(0)
    (df.withColumn("range_no", number).repartition(ranges, "range_no").sortWithinPartitions("range_no", key)
     .write.mode("errorifexists").partitionBy("range_no").parquet(path))
    return found


def _rank(value: Column, bounds: list, inclusive: bool = True) -> Column:
    """How many of the sorted ``bounds`` lie below ``value``, or at it; a null lies below all."""
    if not bounds:
        return F.lit(0)
    below = (lambda b: b <= value) if inclusive else (lambda b: b < value)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: F.coalesce(below(b), F.lit(False))))


def curve_position(df: DataFrame, keys: Sequence[str]) -> Column:
    """A row's position on a space-filling (Z-order) curve over the ranks of its keys.

    Rows close on the curve are close in every key. A rank is a key's place among 255 values that
    cut a sample into equal shares; they are all that Spark's driver holds."""
    share = SAMPLE_ROWS / max(df.count(), 1)
    some = df if share >= 1 else df.sample(share, seed=3)
    position = F.lit(0).cast("bigint")
    for k, key in enumerate(keys):
        known = some.where(F.col(key).isNotNull()).select(F.col(key).alias("v"))
        slices = known.select("v", F.ntile(1 << RANK_BITS).over(Window.orderBy("v")).alias("slice"))
        bounds = sorted({r.v for r in slices.groupBy("slice").agg(F.min("v").alias("v")).collect()})
        rank = _rank(F.col(key), bounds).cast("bigint")
        for bit in range(RANK_BITS + 1):
            position = position + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1), bit * len(keys) + k)
    return position


def write_for_keys(df: DataFrame, path: str, keys: Sequence[str], files: int = 64) -> DataFrame:
    """Write ``df`` so that a filter on any one of ``keys`` can skip most files; return it read back."""
    ranged = df.withColumn("__curve", curve_position(df, keys)).repartitionByRange(files, "__curve", *keys)
    ranged.drop("__curve").sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def file_bounds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each file of a table read from files, and the lowest and highest value of each key."""
    ends = [f(k).alias(f"{name}_{k}") for k in keys for name, f in (("lowest", F.min), ("highest", F.max))]
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), *ends)
