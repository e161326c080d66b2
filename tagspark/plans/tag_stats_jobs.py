"""Views and statistics over the stored profiles' tags, and over the id lists.

Each job reads ``profile_store`` (or ``id_list_lines``) from ``data_dir`` and returns the
view or report; none writes table state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagspark.functions.tags import tags_by_provider
from tagspark.operators import tag_stats as T
from tagspark.sources.io import read_table

# The example audience segment: devices on this exact os carrying any of these tags.
SEGMENT_TAGS = ("mh_game", "td_auto")
SEGMENT_OS = "android"


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_store")


def join_profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's tags as one comma-joined string in stored order."""
    return T.joined_tags(_profiles(spark, data_dir))


def parse_profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored tag with position, provider prefix and label."""
    return T.parsed_tags(_profiles(spark, data_dir))


def profile_provider_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile's labels grouped under the eight provider keys."""
    p = _profiles(spark, data_dir)
    return p.select("_id", tags_by_provider("tags").alias("providers"))


def unwind_profile_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per element of each profile's tag array."""
    return T.unwound_tags(_profiles(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles and occurrences of every distinct tag."""
    return T.tag_frequency(_profiles(spark, data_dir))


def provider_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles with at least one label of each provider, and the labels held."""
    return T.provider_reach(_profiles(spark, data_dir))


def profile_tag_hygiene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: tags the provider view cannot use, empty and repeated elements."""
    return T.tag_hygiene(_profiles(spark, data_dir))


def provider_label_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices and occurrences of every provider label."""
    return T.provider_label_audience(_profiles(spark, data_dir))


def profiles_per_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles per exact os value and how many of them carry tags."""
    return T.profiles_per_os(_profiles(spark, data_dir))


def segment_device_ids(spark: SparkSession, data_dir: str, tags: tuple[str, ...] = SEGMENT_TAGS,
                       os: str = SEGMENT_OS) -> DataFrame:
    """Device keys on ``os`` carrying any of ``tags``."""
    return T.segment(_profiles(spark, data_dir), list(tags), os)


def approx_devices_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per provider key."""
    return T.approx_devices_per_provider(_profiles(spark, data_dir))


def approx_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred tags found on the most profiles."""
    return T.top_tags_by_profiles(_profiles(spark, data_dir), 100)


def approx_tags_per_profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of tags per profile."""
    return T.tags_per_profile_quantiles(_profiles(spark, data_dir))


def approx_distinct_keys_per_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct device keys per id list."""
    return T.approx_distinct_keys_per_list(read_table(spark, data_dir, "id_list_lines"))
