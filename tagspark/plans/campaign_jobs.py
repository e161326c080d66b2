"""Jobs that run the tag campaigns: ordered add, remove and get requests for id lists.

Tables: ``profile_store``, ``id_list_lines`` and ``tag_campaigns (campaign_id, list_name,
action, tags, issued_at)``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators import campaigns as C
from tagspark.operators.merge import change_set_size
from tagspark.operators.tag_records import parse_records
from tagspark.sources.io import read_table
from tagspark.sources.state import write_state

log = logging.getLogger(__name__)


def apply_tag_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table after every add and remove campaign in issue order.

    The applied campaigns are recorded in a log table (id, action, order) and the final
    table is written to a fresh state folder.
    """
    profiles = read_table(spark, data_dir, "profile_store")
    lines = read_table(spark, data_dir, "id_list_lines")
    campaigns = read_table(spark, data_dir, "tag_campaigns")
    applied = write_state(
        C.change_campaigns(campaigns).select("campaign_id", "action", F.col("ord.issued_at").alias("issued_at")),
        "applied-campaigns",
    )
    events = write_state(C.campaign_events(campaigns, lines), "campaign-events")
    changes = write_state(C.campaign_changes(events), "campaign-changes")
    touched, change_bytes = change_set_size(changes)
    log.info("campaigns applied: %d, devices touched: %d", applied.count(), touched)
    return write_state(
        C.apply_campaign_changes(profiles, changes, change_rows=touched, change_bytes=change_bytes),
        "profiles-campaigned",
    )


def campaign_get_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every get campaign's listed devices with their tags as of the moment it was issued."""
    return C.get_campaign_results(
        read_table(spark, data_dir, "profile_store"),
        read_table(spark, data_dir, "tag_campaigns"),
        read_table(spark, data_dir, "id_list_lines"),
    )


def campaign_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices matched and created, tags added and removed by each campaign, to check a series
    before its table is kept."""
    campaigns = read_table(spark, data_dir, "tag_campaigns")
    keys = write_state(C.campaign_keys(campaigns, read_table(spark, data_dir, "id_list_lines")), "campaign-keys")
    return C.audit_campaigns(read_table(spark, data_dir, "profile_store"), campaigns, keys)


def profile_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaign added and which removed each tag of each device, and when."""
    events = C.campaign_events(read_table(spark, data_dir, "tag_campaigns"), read_table(spark, data_dir, "id_list_lines"))
    return write_state(C.tag_history(read_table(spark, data_dir, "profile_store"), events), "tag-history")


def replay_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's profile, rebuilt from all loads, campaigns and tag records in time order.

    A load replaces a profile, so only what came after a device's newest one counts. Loads without a
    device id and rejected record lines go to quarantine tables."""
    loads = read_table(spark, data_dir, "profile_loads")
    write_state(loads.where("did IS NULL"), "load-rejects")
    parsed = parse_records(read_table(spark, data_dir, "tag_record_lines"))
    write_state(parsed.rejects, "record-rejects")
    loaded = write_state(C.latest_loads(loads), "latest-loads")
    events = write_state(C.later_events(loaded, read_table(spark, data_dir, "tag_campaigns"),
                                        read_table(spark, data_dir, "id_list_lines"), parsed.records), "later-events")
    changes = write_state(C.campaign_changes(events), "later-changes")
    touched, change_bytes = change_set_size(changes)
    profiles = C.apply_campaign_changes(loaded.drop("loaded_at"), changes, change_rows=touched, change_bytes=change_bytes)
    return write_state(profiles, "profiles-replayed")
