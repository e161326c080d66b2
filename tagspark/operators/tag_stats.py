"""Views and statistics over the tag arrays of the profile table.

Every operator here is a per-row expression over ``tags`` (no shuffle) or one aggregation
whose partial form runs before the shuffle, so a tag carried by a third of all profiles
reaches the reducer as one partial row per input partition, never as a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.ids import normalize_device_id
from tagspark.functions.tags import DEFAULT_PROVIDERS, join_tags, labels_under, provider_entries, provider_key, tag_label, tag_prefix


def joined_tags(profiles: DataFrame) -> DataFrame:
    """``_id`` and its tags joined with commas in stored order, as ``tags_text``."""
    return profiles.select("_id", join_tags("tags").alias("tags_text"))


def parsed_tags(profiles: DataFrame) -> DataFrame:
    """One row per stored tag with its 1-based position, provider prefix and label."""
    rows = profiles.select("_id", F.posexplode("tags").alias("__p", "tag"))
    return rows.select(
        "_id",
        (F.col("__p") + 1).cast("int").alias("pos"),
        "tag",
        tag_prefix("tag").alias("prefix"),
        tag_label("tag").alias("label"),
    )


def unwound_tags(profiles: DataFrame) -> DataFrame:
    """One row per tag element, carrying ``_id`` and ``os``; null and empty arrays give none."""
    return profiles.select("_id", "os", F.explode("tags").alias("tag"))


def tag_frequency(profiles: DataFrame) -> DataFrame:
    """For each distinct tag: profiles carrying it and its total occurrences.

    Each profile gives every distinct tag once to count the profile and every element once to
    count the occurrence; one aggregation by tag sums both.
    """
    return profiles.select(F.inline(_once_and_each("tags", "tag"))).groupBy("tag").agg(
        F.sum("once").cast("bigint").alias("profiles"), F.sum("each").cast("bigint").alias("occurrences")
    )


def _once_and_each(array: str, name: str) -> Column:
    """``struct<name, once, each>``: (value, 1, 0) per distinct value, (value, 0, 1) per element."""
    entry = lambda once, each: lambda v: F.struct(v.alias(name), F.lit(once).alias("once"), F.lit(each).alias("each"))
    return F.concat(F.transform(F.array_distinct(array), entry(1, 0)), F.transform(array, entry(0, 1)))


def _with_provider_columns(profiles: DataFrame, providers, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``__p<i>``: the labels under the i-th provider key.

    Tags are parsed once into ``(key, label)`` entries in a first projection; the per-key
    label lists are picked from it in a second, which Spark keeps separate because the
    entries are used several times.
    """
    parsed = profiles.select(*keep, provider_entries("tags", providers).alias("__e"))
    return parsed.select(*keep, *[labels_under("__e", k).alias(f"__p{i}") for i, (k, _) in enumerate(providers)])


def _one_row_per_provider(agg_row: DataFrame, providers, fields: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<field>_<i>`` into one row per provider key."""
    entries = [
        F.struct(F.lit(k).alias("provider"), *[F.col(f"{f}_{i}").alias(f) for f in fields])
        for i, (k, _) in enumerate(providers)
    ]
    return agg_row.select(F.inline(F.array(*entries)))


def provider_reach(profiles: DataFrame, providers=DEFAULT_PROVIDERS) -> DataFrame:
    """Per provider key: profiles holding at least one of its labels and the labels held.

    All keys are counted in one pass: a global aggregation whose partial sums are combined
    on each executor, then unpivoted into one row per key (zeros included).
    """
    labelled = _with_provider_columns(profiles, providers)
    aggs = []
    for i in range(len(providers)):
        arr = F.col(f"__p{i}")
        aggs.append(F.count_if(F.size(arr) > 0).cast("bigint").alias(f"profiles_{i}"))
        aggs.append(F.coalesce(F.sum(F.size(arr)), F.lit(0)).cast("bigint").alias(f"labels_{i}"))
    return _one_row_per_provider(labelled.agg(*aggs), providers, ["profiles", "labels"])


def approx_devices_per_provider(profiles: DataFrame, providers=DEFAULT_PROVIDERS, rsd: float = 0.01) -> DataFrame:
    """Per provider key: estimated distinct ``_id`` holding at least one of its labels.

    Each profile gives one ``(provider, _id)`` row per key it has labels under; one
    HyperLogLog++ sketch per key (relative standard deviation ``rsd``) is built from
    partial sketches merged across partitions. Keys no profile reaches give exactly 0.
    """
    labelled = _with_provider_columns(profiles, providers, keep=("_id",))
    entries = F.array(
        *[F.struct(F.lit(k).alias("provider"), F.size(F.col(f"__p{i}")).alias("n")) for i, (k, _) in enumerate(providers)]
    )
    reached = labelled.select("_id", F.inline(entries)).where(F.col("n") > 0)
    sketches = reached.groupBy("provider").agg(F.approx_count_distinct("_id", rsd).alias("__d"))
    keys = profiles.sparkSession.createDataFrame([(k,) for k, _ in providers], "provider string")
    return keys.join(F.broadcast(sketches), "provider", "left").select(
        "provider", F.coalesce(F.col("__d"), F.lit(0)).cast("double").alias("devices")
    )


def provider_label_audience(profiles: DataFrame, providers=DEFAULT_PROVIDERS) -> DataFrame:
    """Per (provider, label): distinct profiles carrying it and its total occurrences.

    Labels are de-duplicated within each profile before the aggregation, so the shuffle
    carries one partial row per (provider, label) and partition.
    """
    labelled = _with_provider_columns(profiles, providers)
    entries = F.array(
        *[F.struct(F.lit(k).alias("provider"), F.col(f"__p{i}").alias("labels")) for i, (k, _) in enumerate(providers)]
    )
    per_key = labelled.select(F.inline(entries)).where(F.size("labels") > 0)
    per_label = per_key.select("provider", F.inline(_once_and_each("labels", "label")))
    return per_label.groupBy("provider", "label").agg(
        F.sum("once").cast("bigint").alias("devices"), F.sum("each").cast("bigint").alias("occurrences")
    )


def tag_hygiene(profiles: DataFrame, providers=DEFAULT_PROVIDERS) -> DataFrame:
    """Per profile with non-null tags: size, empty, repeated and provider-unusable elements."""
    arr = F.col("tags")

    def unusable(t: Column) -> Column:
        return provider_key(t, providers).isNull()

    return profiles.where(arr.isNotNull()).select(
        "_id",
        F.size(arr).cast("int").alias("n_tags"),
        F.size(F.filter(arr, lambda t: t == "")).cast("int").alias("empty"),
        (F.size(arr) - F.size(F.array_distinct(arr))).cast("int").alias("repeated"),
        F.size(F.filter(arr, unusable)).cast("int").alias("unusable"),
    )


def profiles_per_os(profiles: DataFrame) -> DataFrame:
    """Profiles per exact ``os`` value (nulls together), and how many have any tag."""
    return profiles.groupBy("os").agg(
        F.count(F.lit(1)).cast("bigint").alias("profiles"),
        F.count_if(F.coalesce(F.size("tags") > 0, F.lit(False))).cast("bigint").alias("with_tags"),
    )


def segment(profiles: DataFrame, tags: list[str], os: str) -> DataFrame:
    """Profiles on ``os`` (exact) carrying any of ``tags``, with the number of matching elements.

    Both conditions are plain predicates, so the ``os`` equality is pushed to the scan.
    """
    wanted = [F.lit(t) for t in dict.fromkeys(tags)]
    matched = F.size(F.filter("tags", lambda t: t.isin(*wanted)))
    return (
        profiles.where(F.col("os") == os)
        .select("_id", matched.cast("int").alias("matched"))
        .where(F.col("matched") > 0)
    )


def top_tags_by_profiles(profiles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tags found on the most profiles, with their profile count as ``est``.

    The counts are exact: one aggregation by tag with map-side partial counts, then a
    per-partition top-k merged into one. An exact count stays cheap here because the
    shuffle carries one partial row per distinct tag and partition.
    """
    counts = profiles.select(F.explode(F.array_distinct("tags")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("__c")
    )
    return counts.orderBy(F.col("__c").desc(), F.col("tag").asc_nulls_last()).limit(k).select(
        "tag", F.col("__c").cast("double").alias("est")
    )


def tags_per_profile_quantiles(profiles: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99),
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``size(tags)`` over profiles with non-null tags.

    ``percentile_approx`` keeps a mergeable summary per partition; its rank error is at
    most ``1 / accuracy`` of the row count.
    """
    sizes = profiles.where(F.col("tags").isNotNull()).select(F.size("tags").alias("n"))
    row = sizes.agg(F.percentile_approx("n", list(qs), accuracy).alias("__v"))
    entries = F.array(
        *[F.struct(F.lit(float(q)).alias("q"), F.col("__v")[i].cast("bigint").alias("n_tags")) for i, q in enumerate(qs)]
    )
    return row.select(F.inline(entries))


def approx_distinct_keys_per_list(lines: DataFrame, list_col: str = "list_name", value: str = "value",
                                  rsd: float = 0.01) -> DataFrame:
    """Per id list: estimated distinct normalised device keys (HyperLogLog++)."""
    return lines.groupBy(list_col).agg(
        F.approx_count_distinct(normalize_device_id(value), rsd).cast("double").alias("keys")
    )
