"""Jobs over whole profile tables, and the author collection.

Tables: ``profile_store`` and its next version ``profile_store_next (_id, tags, os)``,
``profile_loads``, ``tag_docs``, ``id_list_lines`` and ``articles``.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators import profile_tables as T
from tagspark.operators import profiles as P
from tagspark.operators.authors import AUTHOR_SCHEMA, upsert_authors
from tagspark.operators.campaigns import list_device_keys
from tagspark.operators.erasure import named_device, record_line_id, split_erased
from tagspark.operators.key_filter import may_be_in
from tagspark.sources.io import read_table, scan_id_text
from tagspark.sources.state import write_state

log = logging.getLogger(__name__)


def profile_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles added, removed and changed between the stored table and its next version."""
    return T.diff_profiles(read_table(spark, data_dir, "profile_store"),
                           read_table(spark, data_dir, "profile_store_next"))


def save_latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table after every load row is saved in delivery order; rows without a device
    id go to a quarantine table."""
    loads = read_table(spark, data_dir, "profile_loads")
    write_state(loads.where(F.col("did").isNull()), "load-rejects")
    return write_state(T.save_latest(read_table(spark, data_dir, "profile_store"), loads), "profiles-saved")


def unify_device_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles and tag documents brought together into one profile per device."""
    return write_state(T.unify_profiles(read_table(spark, data_dir, "profile_store"),
                                        read_table(spark, data_dir, "tag_docs")), "profiles-unified")


def audience_tag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often each tag occurs on an id list's devices than on all profiles."""
    profiles = read_table(spark, data_dir, "profile_store").select("_id", "tags")
    listed = list_device_keys(read_table(spark, data_dir, "id_list_lines")).join(profiles, "_id")
    return T.tag_lift(write_state(T.count_tag_devices(listed, by=("list_name",)), "list-tag-counts"),
                      write_state(T.count_tag_devices(profiles), "tag-counts"))


def upsert_author_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per author from all articles: first those of earlier days, then, as a
    further batch to the stored collection, those of the newest day."""
    articles = read_table(spark, data_dir, "articles")
    day = F.date_trunc("day", "created_at")
    newest = F.lit(articles.agg(F.max(day)).first()[0])
    earlier = write_state(upsert_authors(spark.createDataFrame([], AUTHOR_SCHEMA), articles.where(day < newest)), "authors")
    return write_state(upsert_authors(earlier, articles.where(day == newest)), "authors")


def retag_id_files(spark: SparkSession, profiles: DataFrame, path: str, remove: list[str],
                   add: list[str]) -> DataFrame:
    """Remove tags from the devices that text id files name, add others, and look all of them up.

    Unknown devices get a profile, so every line that is not empty gives a row ``(id, tags)``.
    """
    lines = scan_id_text(spark, path).withColumnRenamed("_id", "value")
    keys = write_state(P.list_keys(lines), "file-keys")
    n = keys.count()
    retagged = write_state(P.add_tags(P.remove_tags(profiles, keys, remove, key_rows=n), keys, add, key_rows=n),
                           "profiles-retagged")
    found = write_state(P.lookup_tags(lines, retagged), "file-tags")
    log.info("ids read: %d, distinct: %d, rows found: %d", lines.count(), n, found.count())
    return found


def lookalike_profiles(spark: SparkSession, data_dir: str, tags: tuple[str, ...] = ("mh_game", "td_auto")) -> DataFrame:
    """How much every other profile resembles those that carry one of ``tags``."""
    audience = F.exists("tags", lambda t: t.isin(*tags))
    return T.lookalikes(read_table(spark, data_dir, "profile_store"), audience)


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of tags that one profile in a hundred or more carries together."""
    return T.frequent_sets(read_table(spark, data_dir, "profile_store").select("tags"))


def erase_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the devices named in the id lists from all tables; rows erased per device and table.

    Each table is written anew without them."""
    requests = read_table(spark, data_dir, "id_list_lines").select(named_device("value").alias("device"))
    devices = write_state(requests.where("device IS NOT NULL").distinct(), "erased-devices")
    requested = may_be_in(devices, "device", "device")
    gone = []
    for name, id_value in (("profile_store", "_id"), ("profile_loads", "did"), ("tag_docs", "did"), ("tag_record_lines", record_line_id("value"))):
        kept, erased = split_erased(read_table(spark, data_dir, name), id_value, devices, requested)
        write_state(kept, f"{name}-erased")
        gone.append(erased.select("device", F.lit(name).alias("table_name"), "rows_erased"))
    return reduce(DataFrame.unionAll, gone)
