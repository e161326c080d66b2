"""Operations on whole profile tables: comparing versions, saving load rows, unifying keys,
and the tags that stand out in an audience.

A profile is ``(_id string, tags array<string>, os string)`` with a unique ``_id``. Every step
is a join on a key or an aggregation that is combined before the shuffle, so one key that fills
a large part of the input does not land in one task.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.ids import unify_device_key
from tagspark.functions.tags import split_tags_keep_empty
from tagspark.operators.merge import merge_changes


def diff_profiles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Profiles that differ between two versions of a table, with the values of both.

    ``change`` is ``added`` (only in ``new``), ``removed`` (only in ``old``) or ``changed``
    (different tags or os). Values compare exactly, null equals null only; order and repeats of
    tags matter.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("_id", F.col("tags").alias(f"{name}_tags"), F.col("os").alias(f"{name}_os"),
                         F.lit(True).alias(f"in_{name}"))

    both = side(old, "old").join(side(new, "new"), "_id", "full_outer")
    same = F.col("old_tags").eqNullSafe(F.col("new_tags")) & F.col("old_os").eqNullSafe(F.col("new_os"))
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(~same, "changed"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "_id", "change", "old_tags", "new_tags", "old_os", "new_os")


def save_latest(profiles: DataFrame, loads: DataFrame) -> DataFrame:
    """Save load rows ``(did, tags, os, source, batch_dt)`` as whole profiles; the newest stands.

    Rows count as saved by ``batch_dt``, then ``source``, ``tags`` and ``os``, nulls first, so
    the result does not depend on their order in the table. Saving replaces tags and os of a
    stored profile, or inserts one. Rows without a ``did`` change nothing.
    """
    newest = (loads.where(F.col("did").isNotNull()).groupBy(F.col("did").alias("_id"))
              .agg(F.max(F.struct("batch_dt", "source", "tags", "os")).alias("__load")))
    row = {"tags": split_tags_keep_empty("__load.tags"), "os": F.col("__load.os")}
    return merge_changes(profiles, newest, "_id", update=row, insert=row)


def unify_profiles(profiles: DataFrame, docs: DataFrame) -> DataFrame:
    """One profile per device from profiles and tag documents that write its key differently.

    ``_id`` is the unified key of ``profiles._id`` and ``docs.did``; documents without a ``did``
    are left out. Tags stand once each, in the order in which profiles by ``_id``, then
    documents by ``_id``, first name them; null tags are dropped. ``os`` is the first that is known.
    """
    rows = profiles.select(unify_device_key("_id").alias("key"), F.lit(0).alias("table"), "_id", "tags", "os").unionByName(
        docs.where(F.col("did").isNotNull()).select(
            unify_device_key("did").alias("key"), F.lit(1).alias("table"), "_id", "tags",
            F.lit(None).cast("string").alias("os")))
    tagged = rows.select("key", "table", "_id", "os", F.posexplode_outer("tags").alias("i", "tag"))
    per_tag = tagged.groupBy("key", "tag").agg(
        F.min(F.struct("table", "_id", "i")).alias("pos"),
        F.min(F.when(F.col("os").isNotNull(), F.struct("table", "_id", "os"))).alias("os"))
    listed = F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("pos", "tag")))
    return per_tag.groupBy(F.col("key").alias("_id")).agg(
        F.transform(F.sort_array(listed), lambda s: s["tag"]).alias("tags"), F.min("os")["os"].alias("os"))


def count_tag_devices(devices: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Devices per tag and ``by`` columns; the row with a null ``tag`` counts all devices.

    ``devices`` has one row per device (and ``by``). A repeated tag counts once, a null one not."""
    own = F.array_compact(F.array_distinct(F.coalesce("tags", F.array().cast("array<string>"))))
    marked = F.concat(F.array(F.lit(None).cast("string")), own)
    return devices.select(*by, F.explode(marked).alias("tag")).groupBy(*by, "tag").agg(
        F.count(F.lit(1)).alias("devices"))


def tag_lift(list_counts: DataFrame, overall_counts: DataFrame) -> DataFrame:
    """Share of each tag among a list's devices, among all profiles, and their ratio ``lift``.

    Takes the counts of :func:`count_tag_devices`, by ``list_name`` and for the whole table."""
    totals = list_counts.where("tag IS NULL").select("list_name", F.col("devices").alias("list_devices"))
    everyone = overall_counts.where("tag IS NULL").first()
    overall = overall_counts.where("tag IS NOT NULL").select(
        "tag", (F.col("devices") / F.lit(everyone["devices"] if everyone else None)).alias("overall_share"))
    shares = list_counts.where("tag IS NOT NULL").join(totals, "list_name").join(overall, "tag").withColumn(
        "share", F.col("devices") / F.col("list_devices"))
    return shares.select("list_name", "tag", "devices", "share", "overall_share",
                         (F.col("share") / F.col("overall_share")).alias("lift"))


def lookalikes(profiles: DataFrame, in_audience: Column) -> DataFrame:
    """Profiles outside an audience, scored by how much their tags resemble those of the audience.

    A tag's weight is the log ratio of its smoothed shares inside and outside the audience; a
    profile's ``score`` is the mean weight of its ``tags_scored`` distinct tags, null without tags.
    """
    own = F.coalesce(F.array_compact(F.array_distinct("tags")), F.array().cast("array<string>"))
    rows = profiles.select("_id", own.alias("own"), F.coalesce(in_audience, F.lit(False)).alias("inside"))
    inside, outside = rows.agg(F.count_if("inside"), F.count_if(~F.col("inside"))).first()
    tagged = rows.select("_id", "inside", F.explode("own").alias("tag"))
    share = lambda held, of: F.log((F.count_if(held) + 1) / F.lit(of + 2))
    weights = tagged.groupBy("tag").agg((share(F.col("inside"), inside) - share(~F.col("inside"), outside)).alias("weight"))
    scores = tagged.where("NOT inside").join(weights, "tag").groupBy("_id").agg(F.avg("weight").alias("score"))
    others = rows.where("NOT inside").select("_id", F.size("own").alias("tags_scored"))
    return others.join(scores, "_id", "left")


def frequent_sets(profiles: DataFrame, per_hundred: int = 1) -> DataFrame:
    """Every set of tags that at least ``per_hundred`` in a hundred profiles carry together.

    ``tags`` are in byte order; ``share`` is out of all profiles, those without tags too."""
    total = profiles.count()
    carried = profiles.select(F.array_compact(F.array_distinct("tags")).alias("items")).where(F.size("items") > 0)
    known = carried.count()
    # Half a profile below the least number, so that rounding decides nothing.
    least = -(-total * per_hundred // 100)
    sets = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0.5) / max(known, 1)).fit(carried).freqItemsets if known >= least else None
    if sets is None:
        return profiles.sparkSession.createDataFrame([], "tags array<string>, profiles bigint, share double")
    return sets.select(F.array_sort("items").alias("tags"), F.col("freq").alias("profiles"), (F.col("freq") / total).alias("share"))
