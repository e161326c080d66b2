"""Document-table queries: projection, filters, point lookups, counts, grouping, sorting,
paging, distance ordering and collection statistics.

Every function takes and returns a DataFrame. Filters and sort keys are Spark ``Column``s,
so any expression (including a user's own UDF) fits in. Positions over a whole sort are
computed with a distributed row index (:func:`with_position`), never by pulling rows into
one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

from tagspark.functions._util import as_col
from tagspark.sources.state import write_state

# Mean Earth radius in metres, the sphere the distance ordering uses.
EARTH_RADIUS_M = 6_371_008.8

_OBJECT_ID = "^[0-9A-Fa-f]{24}$"


# --- projection -------------------------------------------------------------------------

def project_fields(df: DataFrame, fields: Sequence[str], keep_key: bool = True, key: str = "_id") -> DataFrame:
    """Keep the listed fields; the key comes first unless ``keep_key`` is false."""
    cols = [c for c in fields if c != key]
    return df.select(*([key] if keep_key else []), *cols)


def project_computed(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """One projection that renames, computes and nests: output name -> expression."""
    return df.select(*[as_col(e).alias(name) for name, e in columns.items()])


# --- filters ----------------------------------------------------------------------------

def filter_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true; unknown (null) counts as false."""
    return df.where(predicate)


def filter_eq(df: DataFrame, field: str, value) -> DataFrame:
    """Rows whose field equals ``value``; on an array field, rows with an equal element."""
    dtype = df.schema[field].dataType.typeName()
    if dtype == "array":
        return df.where(F.coalesce(F.array_contains(F.col(field), F.lit(value)), F.lit(False)))
    return df.where(F.col(field) == F.lit(value))


def filter_range(df: DataFrame, field: str, gt=None, gte=None, lt=None, lte=None) -> DataFrame:
    """Rows whose field lies in the range given by any of the four bounds; null never matches."""
    c = F.col(field)
    cond = F.lit(True)
    if gt is not None:
        cond = cond & (c > F.lit(gt))
    if gte is not None:
        cond = cond & (c >= F.lit(gte))
    if lt is not None:
        cond = cond & (c < F.lit(lt))
    if lte is not None:
        cond = cond & (c <= F.lit(lte))
    return df.where(cond)


def find_by_object_id(df: DataFrame, object_id: str, key: str = "_id") -> DataFrame:
    """The row whose key is the object id ``object_id`` (24 hex digits, either case).

    A malformed id gives no rows and starts no job: the check runs on the driver, on the
    parameter only.
    """
    import re

    if object_id is None or not re.match(_OBJECT_ID, object_id):
        return df.where(F.lit(False))
    return df.where(F.col(key) == F.lit(object_id.lower())).limit(1)


def find_by_id(df: DataFrame, value: str, fields: Sequence[str] | None = None, key: str = "_id") -> DataFrame:
    """The row whose key equals ``value`` exactly, projected to ``fields`` (key first)."""
    hit = df.where(F.col(key) == F.lit(value))
    if fields is not None:
        hit = project_fields(hit, fields, keep_key=True, key=key)
    return hit.limit(1)


# --- counts and grouping ----------------------------------------------------------------

def count_documents(df: DataFrame, **filters: Column) -> DataFrame:
    """One row: ``total`` rows plus one count per named filter (rows where it is true)."""
    aggs = [F.count(F.lit(1)).alias("total")]
    aggs += [F.count_if(F.coalesce(p, F.lit(False))).alias(name) for name, p in filters.items()]
    return df.agg(*aggs).select(*[F.col(c).cast("bigint") for c in ["total", *filters]])


def count_stage(df: DataFrame, name: str = "count") -> DataFrame:
    """The row count in a field named ``name``; an empty input gives no row at all."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(name)).where(F.col(name) > 0)


def group_sum(df: DataFrame, by: Column | str, sums: dict[str, Column | int]) -> DataFrame:
    """Group on ``by`` (named ``_id``; null keys form one group) and sum each value.

    A constant sums to the group's row count times it; a column sums with nulls skipped
    and gives 0 when all are null. Whole numbers sum to a bigint, fractions to a double. Partial sums are combined before the shuffle, so a hot
    key costs no more than any other.
    """
    aggs = []
    for name, v in sums.items():
        constant = isinstance(v, (int, float)) and not isinstance(v, bool)
        value = F.lit(v) if constant else as_col(v)
        total = F.count(F.lit(1)) * value if constant else F.coalesce(F.sum(value), F.lit(0))
        fraction = isinstance(df.select(value.alias("v")).schema["v"].dataType, (DecimalType, DoubleType, FloatType))
        aggs.append(total.cast("double" if fraction else "bigint").alias(name))
    return df.groupBy(as_col(by).alias("_id")).agg(*aggs)


def unwind(df: DataFrame, field: str) -> DataFrame:
    """One row per element of the array ``field``; null and empty arrays give no row."""
    return df.withColumn(field, F.explode(F.col(field)))


Stage = Callable[[DataFrame], DataFrame]


def aggregate_pipeline(df: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply stages in the order given; each is a ``DataFrame -> DataFrame`` function such
    as ``lambda d: filter_where(d, p)`` or ``lambda d: unwind(d, "tags")``."""
    for stage in stages:
        df = df.transform(stage)
    return df


# --- sorting and paging -----------------------------------------------------------------

def _sort_column(o: Column | str, descending: bool) -> Column:
    c = as_col(o)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def order_by(spec: Sequence[tuple[str, int]], key: str = "_id") -> list[Column]:
    """Sort keys from ``(field, 1 | -1)`` pairs: 1 ascending, -1 descending, nulls lowest,
    then ``key`` ascending as the tie-break unless it is already in the spec."""
    keys = [_sort_column(f, d < 0) for f, d in spec]
    if key not in [f for f, _ in spec]:
        keys.append(F.asc(key))
    return keys


def sort_by(df: DataFrame, order: Sequence[Column], where: Column | None = None) -> DataFrame:
    """Filter (optionally), then sort on ``order``."""
    if where is not None:
        df = df.where(where)
    return df.orderBy(*order)


def _check_count(n: int, what: str) -> None:
    if n < 0:
        raise ValueError(f"{what} must not be negative, got {n}")


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows; ``0`` means no limit."""
    _check_count(n, "limit")
    return df if n == 0 else df.limit(n)


def skip_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """Every row after the first ``n`` of ``order`` (a total order).

    Rows are numbered across tasks, so none holds the whole table. Without an order Spark drops
    the first rows it meets and gathers the rest in one task: only for short results."""
    _check_count(n, "skip")
    if n == 0:
        return df
    return df.offset(n) if order is None else with_position(df, order, "__pos").where(F.col("__pos") > n).drop("__pos")


def skip_then_limit(df: DataFrame, skip: int = 0, limit: int = 0) -> DataFrame:
    """Skip first, then limit, whatever order the caller thinks of them in."""
    return limit_rows(skip_rows(df, skip), limit)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank",
          skip: int = 0) -> DataFrame:
    """The first ``k`` rows (0: all) of the order after skipping ``skip``, numbered from ``skip + 1``.

    Spark plans this as a per-task top-k followed by one merge of ``skip + k`` rows per
    task, so no task sorts the whole table; the numbering runs over those rows only.
    """
    _check_count(k, "limit")
    _check_count(skip, "skip")
    if k == 0:
        numbered = with_position(df, order, name).where(F.col(name) > skip)
        return numbered.withColumn(name, F.col(name).cast("int"))
    picked = skip_then_limit(df.orderBy(*order), skip, k)
    w = Window.orderBy(*order)
    return picked.withColumn(name, (F.row_number().over(w) + F.lit(skip)).cast("int"))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Every row with its 1-based position in ``order`` (which must be a total order).

    A distributed row index: the rows are range-partitioned and sorted, each row takes its
    partition id and its index inside the partition, and the sorted rows are written to the
    state folder so the next steps read fixed files instead of re-running the sort. The
    per-partition row counts (one row per partition, so bounded by the partition count,
    not the data) give each partition's offset and are broadcast back.
    """
    sorted_rows = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mid"),
    )
    staged = write_state(sorted_rows, "positions")
    counts = staged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    local = F.col("__mid") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    out = staged.join(F.broadcast(offsets), "__part").withColumn(
        name, (F.col("__off") + local + F.lit(1)).cast("bigint")
    )
    return out.drop("__part", "__mid", "__off")


def paginate(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int,
             where: Column | None = None, name: str = "pos") -> DataFrame:
    """Page ``page_no`` (from 0) of ``page_size`` rows of the filtered, sorted rows, with
    each row's position in the whole order. A page costs ``(page_no + 1) * page_size``
    rows per task; read everything with :func:`with_position` instead."""
    _check_count(page_no, "page number")
    if page_size <= 0:
        raise ValueError(f"page size must be positive, got {page_size}")
    if where is not None:
        df = df.where(where)
    out = top_k(df, order, page_size, name=name, skip=page_no * page_size)
    return out.withColumn(name, F.col(name).cast("bigint"))


# --- distance -----------------------------------------------------------------------------

def haversine_m(lon: Column | str, lat: Column | str, lon0: float, lat0: float,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres from ``(lon0, lat0)`` on a sphere, in degrees."""
    la, lo = F.radians(as_col(lat)), F.radians(as_col(lon))
    la0, lo0 = math.radians(lat0), math.radians(lon0)
    a = F.pow(F.sin((la - F.lit(la0)) / 2), 2) + F.cos(la) * F.lit(math.cos(la0)) * F.pow(
        F.sin((lo - F.lit(lo0)) / 2), 2
    )
    return F.lit(2 * radius_m) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def geo_near(df: DataFrame, lon0: float, lat0: float, max_distance_m: float | None = None,
             lon: str = "lon", lat: str = "lat", name: str = "distance_m",
             limit: int | None = None, key: str = "_id", rank: str = "rank") -> DataFrame:
    """Rows ordered by distance from a point, with a ``rank`` from 1; null coordinates
    are left out.

    With a radius, a latitude band (and, away from the poles, a longitude band) around
    the point is filtered first. Those are plain range predicates on the stored columns,
    so they reach the Parquet scan and skip row groups before any distance is computed.
    """
    d = haversine_m(lon, lat, lon0, lat0)
    rows = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
    if max_distance_m is not None:
        dlat = math.degrees(max_distance_m / EARTH_RADIUS_M) * 1.0001
        rows = rows.where(F.col(lat).between(lat0 - dlat, lat0 + dlat))
        edge = max(abs(lat0 - dlat), abs(lat0 + dlat))
        if edge < 89.0:
            dlon = dlat / math.cos(math.radians(edge))
            if dlon < 180.0:
                lo_min, lo_max = lon0 - dlon, lon0 + dlon
                band = F.col(lon).between(lo_min, lo_max)
                if lo_min < -180.0:
                    band = band | (F.col(lon) >= lo_min + 360.0)
                if lo_max >= 180.0:
                    band = band | (F.col(lon) <= lo_max - 360.0)
                rows = rows.where(band)
    rows = rows.withColumn(name, d)
    if max_distance_m is not None:
        rows = rows.where(F.col(name) <= F.lit(float(max_distance_m)))
    order = [F.asc(name), F.asc(key)]
    if limit is not None:
        return top_k(rows, order, limit, name=rank).withColumn(rank, F.col(rank).cast("bigint"))
    return with_position(rows, order, name=rank)


# --- statistics ---------------------------------------------------------------------------

def document_size(df: DataFrame) -> Column:
    """UTF-8 byte length of a row's JSON rendering (null fields left out)."""
    return F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))


def key_bucket(key: Column | str, buckets: int) -> Column:
    """Bucket ``0 .. buckets-1`` of a key by Spark's Murmur3 hash, the one that bucketed
    tables use, so a bucket here is a bucket of :func:`write_hash_partitioned`."""
    return F.pmod(F.hash(as_col(key)), F.lit(buckets)).cast("int")


def collection_stats(df: DataFrame, key: str = "_id", buckets: int = 16) -> DataFrame:
    """Rows and document bytes in each hash bucket of ``key``; empty buckets give zeros.

    One map-side-combined aggregation over the table; the bucket list itself is
    ``buckets`` rows, joined by broadcast.
    """
    per = df.groupBy(key_bucket(key, buckets).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(document_size(df)).alias("bytes")
    )
    spark = df.sparkSession
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    return all_buckets.join(F.broadcast(per), "bucket", "left").select(
        "bucket",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
    )
