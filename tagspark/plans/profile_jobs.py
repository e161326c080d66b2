"""Jobs over the profile table and id lists.

Tables: ``profile_store (_id, tags, os)``, ``profile_loads (did, tags, os, source,
batch_dt)``, ``id_list_lines (list_name, line_no, value)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.ids import normalize_device_id
from tagspark.functions.tags import split_tags_drop_trailing, split_tags_keep_empty
from tagspark.operators import profiles as P
from tagspark.operators.key_filter import thin
from tagspark.operators.merge import change_set_size
from tagspark.sources.io import read_table
from tagspark.sources.state import new_state_path, write_state

log = logging.getLogger(__name__)

# Tags of the example campaign: added first, then removed for a second list.
CAMPAIGN_ADD_TAGS = "up_vip,mh_building"
CAMPAIGN_REMOVE_TAGS = "mh_building,up_vip"


def parse_tag_param(text: str) -> list[str]:
    """Split a comma-separated tag parameter, dropping trailing empty pieces, untrimmed."""
    pieces = text.split(",")
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def _keys_with_count(lines: DataFrame) -> tuple[DataFrame, int]:
    keys = P.list_keys(lines)
    n = keys.count()
    log.info("id list keys read: %d", n)
    return keys, n


def add_tags_to_list(spark: SparkSession, data_dir: str, tags: str = CAMPAIGN_ADD_TAGS) -> DataFrame:
    """Add ``tags`` to every device named in the id lists; unknown devices get a profile."""
    profiles = read_table(spark, data_dir, "profile_store")
    keys, n = _keys_with_count(read_table(spark, data_dir, "id_list_lines"))
    new = P.add_tags(profiles, keys, parse_tag_param(tags), key_rows=n)
    return write_state(new, "profiles-added")


def remove_tags_from_list(spark: SparkSession, data_dir: str, tags: str = CAMPAIGN_REMOVE_TAGS) -> DataFrame:
    """Remove ``tags`` from every device named in the id lists; unknown devices get a
    key-only profile."""
    profiles = read_table(spark, data_dir, "profile_store")
    keys, n = _keys_with_count(read_table(spark, data_dir, "id_list_lines"))
    new = P.remove_tags(profiles, keys, parse_tag_param(tags), key_rows=n)
    return write_state(new, "profiles-removed")


def get_tags_for_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-joined tags of every listed device that has a profile."""
    profiles = read_table(spark, data_dir, "profile_store")
    lines = read_table(spark, data_dir, "id_list_lines")
    return P.lookup_tags(lines, thin(profiles, "_id", P.list_keys(lines), "_id"))


def tag_flow(profiles: DataFrame, add_lines: DataFrame, remove_lines: DataFrame, get_lines: DataFrame,
             add: str = CAMPAIGN_ADD_TAGS, remove: str = CAMPAIGN_REMOVE_TAGS) -> DataFrame:
    """Add tags for one id list, remove tags for a second, then look up a third.

    Each new profile state is written before the next step reads it, as a bulk job against
    the stored table would.
    """
    keys, n = _keys_with_count(add_lines)
    after_add = write_state(P.add_tags(profiles, keys, parse_tag_param(add), key_rows=n), "profiles-added")
    keys, n = _keys_with_count(remove_lines)
    after_remove = write_state(
        P.remove_tags(after_add, keys, parse_tag_param(remove), key_rows=n), "profiles-removed"
    )
    return P.lookup_tags(get_lines, after_remove)


def load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load ``profile_loads`` into a new profile table; null or repeated ``did`` rows
    are quarantined."""
    loads = read_table(spark, data_dir, "profile_loads")
    return load_profile_rows(loads)


def load_profile_rows(loads: DataFrame) -> DataFrame:
    """Load raw rows into a new profile table and quarantine the rejects."""
    spark = loads.sparkSession
    result = P.load_profiles(loads)
    write_state(result.rejects, "load-rejects")
    target = new_state_path(spark, "profiles-loaded")
    table = P.bulk_load(result.profiles, target)
    log.info("load rows read: %d, loaded: %d", loads.count(), table.count())
    return table


def validate_profile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device keys of the load batch that are null or repeated."""
    return P.duplicate_key_report(read_table(spark, data_dir, "profile_loads"), "did")


def upsert_profile_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace or insert whole profiles from the load batch, keyed by device."""
    profiles = read_table(spark, data_dir, "profile_store")
    loads = read_table(spark, data_dir, "profile_loads")
    accepted, rejects = P.split_unique_keys(loads, "did")
    write_state(rejects, "upsert-rejects")
    batch = write_state(
        P.project_profile(accepted).select(
            "_id", F.col("tags").alias("new_tags"), F.col("os").alias("new_os")
        ),
        "upsert-batch",
    )
    n_rows, n_bytes = change_set_size(batch)
    new = P.merge_changes(
        profiles, batch, "_id",
        update={"tags": F.col("new_tags"), "os": F.col("new_os")},
        insert={"tags": F.col("new_tags"), "os": F.col("new_os")},
        change_rows=n_rows, change_bytes=n_bytes,
    )
    return write_state(new, "profiles-upserted")


def normalize_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-kind suffix added to each load row's ``did``."""
    loads = read_table(spark, data_dir, "profile_loads")
    return loads.select("did", normalize_device_id("did").alias("device_key"))


def split_load_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load tag strings split keeping every empty piece, and dropping trailing ones."""
    loads = read_table(spark, data_dir, "profile_loads")
    return loads.select(
        "did", "tags",
        split_tags_keep_empty("tags").alias("all_pieces"),
        split_tags_drop_trailing("tags").alias("trimmed_pieces"),
    )


def normalize_id_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id list lines of 32 or 36 characters as canonical device keys."""
    lines = read_table(spark, data_dir, "id_list_lines")
    return P.canonical_ids(lines, keep=("list_name", "line_no"))


def clean_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id list lines longer than three characters, case-folded by id kind."""
    from tagspark.sources.io import lookup_keys

    lines = read_table(spark, data_dir, "id_list_lines")
    return lookup_keys(lines).select("list_name", "line_no", "key")


def find_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """First tag document (lowest ``_id``) for each folded id of the lists."""
    from tagspark.sources.io import lookup_keys

    keys = lookup_keys(read_table(spark, data_dir, "id_list_lines")).select("key")
    return P.first_by_key(keys, read_table(spark, data_dir, "tag_docs"))


def find_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded ids of the lists that match no tag document."""
    from tagspark.sources.io import lookup_keys

    keys = lookup_keys(read_table(spark, data_dir, "id_list_lines")).select("key")
    return P.key_misses(keys, thin(read_table(spark, data_dir, "tag_docs"), "did", keys, "key"))


def duplicate_doc_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secondary keys held by several tag documents."""
    return P.duplicate_doc_keys(read_table(spark, data_dir, "tag_docs"))


def provider_tag_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider view of each canonical id in the lists."""
    return P.lookup_provider_tags(
        read_table(spark, data_dir, "id_list_lines"), read_table(spark, data_dir, "profile_store")
    )


def provider_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print-ready provider lines for each canonical id in the lists."""
    return P.format_provider_tags(provider_tag_lookup(spark, data_dir))


def lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids read, found and missed for the id lists."""
    return P.lookup_summary(
        read_table(spark, data_dir, "id_list_lines"), read_table(spark, data_dir, "profile_store")
    )


def id_list_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id list: shapes of its lines, distinct keys and profile hits."""
    return P.id_list_quality(
        read_table(spark, data_dir, "id_list_lines"), read_table(spark, data_dir, "profile_store")
    )
