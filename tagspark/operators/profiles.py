"""Profile jobs: bulk load, tag changes for id lists, lookups and the provider view.

A profile is ``(_id string, tags array<string>, os string)``; ``_id`` is unique. Id lists
are DataFrames of raw lines (a ``value`` column), typically read with ``spark.read.text``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.ids import canonical_device_id, has_device_id_shape, normalize_device_id
from tagspark.functions.tags import (
    DEFAULT_PROVIDERS,
    join_tags,
    split_tags_keep_empty,
    tags_by_provider,
)
from tagspark.operators.merge import DEFAULT_BROADCAST_ROWS, merge_changes
from tagspark.sources.state import write_state

def empty_tags() -> Column:
    """An empty string array."""
    return F.array().cast("array<string>")


def project_profile(loads: DataFrame, did: str = "did", tags: str = "tags", os: str = "os") -> DataFrame:
    """Raw load rows ``(did, tags, os)`` to profiles: ``_id = did`` unchanged, tags split on
    every comma keeping empty pieces, other columns dropped."""
    return loads.select(
        F.col(did).alias("_id"),
        split_tags_keep_empty(tags).alias("tags"),
        F.col(os).alias("os"),
    )


@dataclass
class LoadResult:
    """Accepted profiles, quarantined input rows and the counts of a bulk load."""

    profiles: DataFrame
    rejects: DataFrame


def split_unique_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` is non-null and occurs once, and the rest.

    Only keys are counted, which hashes them and combines a hot key's rows before the shuffle.
    The (usually small) set of repeated keys is written down once and then splits the rows by an
    anti-join and a semi-join.
    """
    known = rows.where(F.col(key).isNotNull())
    counted = known.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    repeated = write_state(counted.where("__n > 1").select(key), "repeated-keys")
    accepted = known.join(repeated, key, "left_anti").select(*rows.columns)
    rejects = rows.where(F.col(key).isNull()).unionByName(rows.join(repeated, key, "left_semi"))
    return accepted, rejects


def duplicate_key_report(rows: DataFrame, key: str) -> DataFrame:
    """Keys that are null or occur more than once, with their row and distinct-row counts.

    Distinct whole rows are counted by hashing each row (nulls equal) into a 64-bit value
    and counting distinct hashes per key; grouping on (key, hash) first keeps every step a
    map-side-combinable aggregation.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in rows.columns])
    per_row = rows.groupBy(key, row_hash.alias("__h")).agg(F.count(F.lit(1)).alias("__n"))
    return (
        per_row.groupBy(key)
        .agg(F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col(key).isNull() | (F.col("row_count") > 1))
        .select(F.col(key), F.col("row_count").cast("bigint"), F.col("distinct_rows").cast("bigint"))
    )


def load_profiles(loads: DataFrame) -> LoadResult:
    """Profiles from raw load rows whose ``did`` is non-null and occurs once; every row of a
    null or repeated ``did`` goes to the rejects instead."""
    accepted, rejects = split_unique_keys(loads, "did")
    return LoadResult(project_profile(accepted), rejects)


def assert_new_keys(table: DataFrame, batch: DataFrame, key: str = "_id") -> None:
    """Raise if the batch has a null or repeated key or one already in ``table``.

    Runs before anything is written, so a failed load leaves the table as it was.
    """
    bad = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(
        F.col(key).isNull() | (F.col("n") > 1)
    )
    if bad.limit(1).count():
        raise ValueError(f"batch has null or repeated {key} values")
    clash = batch.select(key).join(table.select(key), key, "left_semi")
    if clash.limit(1).count():
        raise ValueError(f"batch {key} values already exist in the table")


def bulk_load(profiles_new: DataFrame, target: str, existing: DataFrame | None = None) -> DataFrame:
    """Append loaded profiles to the profile table at ``target`` after the key check."""
    spark = profiles_new.sparkSession
    if existing is not None:
        assert_new_keys(existing, profiles_new)
    profiles_new.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def list_keys(lines: DataFrame, value: str = "value") -> DataFrame:
    """Distinct normalised device keys named by id list lines, as ``_id``."""
    return lines.select(normalize_device_id(value).alias("_id")).distinct()


def _tag_pieces(tags: list[str]) -> Column:
    pieces = list(dict.fromkeys(tags))
    return F.array(*[F.lit(t) for t in pieces]).cast("array<string>") if pieces else empty_tags()


def add_tags(profiles: DataFrame, keys: DataFrame, tags: list[str], key_rows: int | None = None,
             broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Add ``tags`` to every profile whose ``_id`` is in ``keys`` (one ``_id`` column).

    Only tags not already present are appended, in the given order; stored order and
    repeats are kept, and null tags count as ``[]``. A key with no profile gets a new one
    with just these tags and no ``os``. Idempotent.
    """
    t = _tag_pieces(tags)
    a0 = F.coalesce(F.col("tags"), empty_tags())
    return merge_changes(
        profiles, keys.select("_id"), "_id",
        update={"tags": F.concat(a0, F.array_except(t, a0))},
        insert={"tags": t},
        change_rows=key_rows, broadcast_rows=broadcast_rows,
    )


def remove_tags(profiles: DataFrame, keys: DataFrame, tags: list[str], upsert: bool = True,
                key_rows: int | None = None, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Remove every copy of ``tags`` from the profiles whose ``_id`` is in ``keys``.

    Other elements keep their order and repeats; null tags stay null. With ``upsert`` a key
    with no profile gets a key-only profile (null tags and os).
    """
    t = _tag_pieces(tags)
    kept = F.filter(F.col("tags"), lambda x: F.coalesce(~F.array_contains(t, x), F.lit(True)))
    return merge_changes(
        profiles, keys.select("_id"), "_id",
        update={"tags": kept},
        insert={} if upsert else None,
        change_rows=key_rows, broadcast_rows=broadcast_rows,
    )


def lookup_tags(lines: DataFrame, profiles: DataFrame, value: str = "value",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Comma-joined tags of every listed device that has a profile.

    One row per line (repeats kept) whose non-empty value normalises to a stored ``_id``;
    ``id`` is the value as read. Misses are dropped. ``[]`` gives ``''`` and null tags give
    null. ``keep`` names extra line columns to carry along, placed first.
    """
    ids = lines.where(F.col(value) != "").select(
        *keep, F.col(value).alias("id"), normalize_device_id(value).alias("_id")
    )
    hit = ids.join(profiles.select("_id", "tags"), "_id", "inner")
    return hit.select(*keep, "id", join_tags("tags").alias("tags"))


def canonical_ids(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines of 32 or 36 characters as canonical device keys ``id``; other lines dropped."""
    return lines.where(has_device_id_shape(value)).select(*keep, canonical_device_id(value).alias("id"))


def lookup_provider_tags(lines: DataFrame, profiles: DataFrame, value: str = "value",
                         providers=DEFAULT_PROVIDERS) -> DataFrame:
    """Provider view of each canonical id in the lines; a miss gives empty lists."""
    ids = canonical_ids(lines, value)
    joined = ids.join(profiles.select(F.col("_id").alias("id"), "tags"), "id", "left")
    return joined.select("id", tags_by_provider("tags", providers).alias("providers"))


def format_provider_tags(view: DataFrame, providers=DEFAULT_PROVIDERS) -> DataFrame:
    """One ``key:label,label,`` line per id and provider key, in provider order."""
    order = F.array(*[F.lit(k) for k, _ in providers])
    rows = view.select("id", F.posexplode(order).alias("__pos", "provider"), "providers")
    labels = F.element_at(F.col("providers"), F.col("provider"))
    line = F.concat(
        F.col("provider"), F.lit(":"),
        F.array_join(F.transform(labels, lambda x: F.concat(x, F.lit(","))), ""),
    )
    return rows.select("id", "provider", line.alias("line"))


def lookup_summary(lines: DataFrame, profiles: DataFrame, value: str = "value") -> DataFrame:
    """Counts of ids read (32 or 36 characters), found in the profiles, and missed."""
    ids = canonical_ids(lines, value)
    found = ids.join(profiles.select(F.col("_id").alias("id")).withColumn("__hit", F.lit(True)), "id", "left")
    return found.agg(
        F.count(F.lit(1)).alias("ids_read"),
        F.count_if(F.col("__hit").isNotNull()).alias("found"),
    ).select(
        F.col("ids_read").cast("bigint"),
        F.col("found").cast("bigint"),
        (F.col("ids_read") - F.col("found")).cast("bigint").alias("missed"),
    )


def first_by_key(keys: DataFrame, docs: DataFrame, field: str = "did", key: str = "key") -> DataFrame:
    """For each key row, the document with the lowest ``_id`` whose ``field`` equals it.

    Only documents whose field value is asked for are looked at. The first one per value comes
    from one aggregation (``min_by`` of the whole row by ``_id``), map-side combined, so a value
    held by many documents is reduced before the shuffle. Keys with no match give no row;
    repeats repeat.
    """
    asked = docs.join(keys.select(F.col(key).alias(field)).distinct(), field, "left_semi")
    first = asked.groupBy(field).agg(
        F.min_by(F.struct(*docs.columns), F.col("_id")).alias("__doc")
    ).select(F.col(field).alias(key), "__doc")
    hit = keys.join(first, key, "inner")
    return hit.select(key, *[F.col(f"__doc.{c}").alias(c) for c in docs.columns])


def key_misses(keys: DataFrame, docs: DataFrame, field: str = "did", key: str = "key") -> DataFrame:
    """Key rows that equal no document's ``field``."""
    return keys.join(docs.select(F.col(field).alias(key)).where(F.col(key).isNotNull()), key, "left_anti")


def duplicate_doc_keys(docs: DataFrame, field: str = "did") -> DataFrame:
    """Field values held by two or more documents, with the count and the lowest ``_id``."""
    return (
        docs.where(F.col(field).isNotNull())
        .groupBy(field)
        .agg(F.count(F.lit(1)).alias("docs"), F.min("_id").alias("first_id"))
        .where(F.col("docs") > 1)
        .select(F.col(field), F.col("docs").cast("bigint"), "first_id")
    )


def id_list_quality(lines: DataFrame, profiles: DataFrame, list_col: str = "list_name",
                    value: str = "value") -> DataFrame:
    """Per id list: lines by shape, distinct normalised keys and how many have a profile."""
    v = F.col(value)
    n = F.char_length(v)
    dashed = v.contains("-")
    shaped = lines.select(
        list_col,
        (~dashed & (n == 32)).alias("__md5"),
        (dashed & (n == 36)).alias("__uuid"),
        (v.endswith(":didmd5") | v.endswith(":ifa")).alias("__suffixed"),
        normalize_device_id(v).alias("_id"),
    )
    shape_counts = shaped.groupBy(list_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("__md5")).alias("md5_like"),
        F.count_if(F.col("__uuid")).alias("uuid_like"),
        F.count_if(F.coalesce(F.col("__suffixed"), F.lit(False))).alias("suffixed"),
    )
    keys = shaped.select(list_col, "_id").distinct()
    hits = keys.join(profiles.select("_id").withColumn("__hit", F.lit(True)), "_id", "left")
    key_counts = hits.groupBy(list_col).agg(
        F.count("_id").alias("distinct_keys"), F.count("__hit").alias("hits")
    )
    out = shape_counts.join(key_counts, list_col, "left")
    return out.select(
        list_col,
        *[F.col(c).cast("bigint") for c in ("lines", "md5_like", "uuid_like", "suffixed")],
        (F.col("lines") - F.col("md5_like") - F.col("uuid_like") - F.col("suffixed")).cast("bigint").alias("other"),
        F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )
