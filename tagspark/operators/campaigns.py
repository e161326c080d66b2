"""Tag campaigns: ordered add, remove and get requests for id lists, applied in bulk.

A campaign ``(campaign_id, list_name, action, tags, issued_at)`` names an id list and a
comma-separated tag string. Campaigns take effect one after another in ``(issued_at,
campaign_id)`` order: ``add`` appends the missing tags to every listed device (creating a
profile for unknown ones), ``remove`` deletes every copy of the tags (unknown devices get a
key-only profile), ``get`` reads the listed devices' tags as they are at that moment.

Running the campaigns one by one would rewrite the table once per campaign. Instead the
effect of the whole sequence on one (device, tag) pair is computed from that pair's
events alone, because an add only appends and a remove only deletes:

- a stored copy of the tag survives unless some remove of the tag touched the device;
- the tag is appended at the first add after the device's last remove of it, unless it
  was stored from the start and never removed; appended tags follow in the order of
  their appending add, then of their position in its tag string;
- null tags stay null unless some add touched the device.

So the final table comes from aggregations by (device, tag) and by device, followed by one
keyed merge into the profile table, whatever the number of campaigns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagspark.functions.ids import normalize_device_id, unify_device_key
from tagspark.functions.tags import join_tags, split_tags_drop_trailing, split_tags_keep_empty
from tagspark.operators.busy_keys import BUSY_ROWS, split_busy
from tagspark.operators.merge import DEFAULT_BROADCAST_ROWS, merge_changes


def _empty() -> Column:
    return F.array().cast("array<string>")


def campaign_order() -> Column:
    """The order campaigns take effect in."""
    return F.struct(F.col("issued_at"), F.col("campaign_id"))


def _maybe_broadcast(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def change_campaigns(campaigns: DataFrame) -> DataFrame:
    """The add and remove campaigns with their order and distinct tag pieces."""
    return campaigns.where(F.col("action").isin("add", "remove")).select(
        "campaign_id", "list_name", "action",
        campaign_order().alias("ord"),
        F.coalesce(F.array_distinct(split_tags_drop_trailing("tags")), _empty()).alias("pieces"),
    )


def list_device_keys(lines: DataFrame) -> DataFrame:
    """Distinct ``(list_name, _id)``: the device keys each id list names."""
    return lines.select("list_name", normalize_device_id("value").alias("_id")).distinct()


def campaign_events(campaigns: DataFrame, lines: DataFrame,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per (device, add or remove campaign) with the campaign's order and pieces.

    The campaign table is broadcast to the id list keys when its row count, checked here,
    is within ``broadcast_rows``; otherwise both sides shuffle on ``list_name``.
    """
    changes = change_campaigns(campaigns)
    n = changes.count()
    return list_device_keys(lines).join(_maybe_broadcast(changes, n, broadcast_rows), "list_name").select(
        "_id", "campaign_id", "action", "ord", "pieces"
    )


def _tag_events(events: DataFrame) -> DataFrame:
    return events.select("_id", "ord", "action", F.posexplode("pieces").alias("idx", "tag"))


def _final_tags(stored: Column, has_add: Column, removed: Column, appended: Column) -> Column:
    """Tags after the campaigns, from the stored tags and the per-device summary."""
    base = F.coalesce(stored, _empty())
    gone = F.coalesce(removed, _empty())
    kept = F.filter(base, lambda e: F.coalesce(~F.array_contains(gone, e), F.lit(True)))
    added = F.transform(
        F.filter(F.coalesce(appended, F.array()), lambda s: s["had_remove"] | ~F.array_contains(base, s["tag"])),
        lambda s: s["tag"],
    )
    return F.when(stored.isNull() & ~F.coalesce(has_add, F.lit(False)), F.lit(None).cast("array<string>")).otherwise(
        F.concat(kept, added)
    )


def campaign_changes(events: DataFrame, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Per device touched by a change campaign: whether any add touched it, the tags some
    remove deleted, and the tags to append in order.

    The events of a device are put in order and applied one after another, which shuffles each
    event once. Devices with more than ``busy_rows`` events are summed up by (device, tag) instead.
    """
    few, many = split_busy(events, "_id", busy_rows)
    return _changes_in_order(few).unionByName(_changes_by_tag(many))


def _changes_in_order(events: DataFrame) -> DataFrame:
    in_order = events.groupBy("_id").agg(F.sort_array(F.collect_list(F.struct("ord", "action", "pieces"))).alias("events"))
    appended = F.aggregate("events", _empty(), lambda tags, e: F.when(
        e["action"] == "add", F.concat(tags, F.array_except(e["pieces"], tags))).otherwise(F.array_except(tags, e["pieces"])))
    removed = F.array_distinct(F.flatten(F.filter("events", lambda e: e["action"] == "remove")["pieces"]))
    return in_order.select(
        "_id", F.exists("events", lambda e: e["action"] == "add").alias("has_add"), appended.alias("tags"), removed.alias("removed")
    ).select("_id", "has_add", F.transform("tags", lambda t: F.struct(
        t.alias("tag"), F.array_contains("removed", t).alias("had_remove"))).alias("appended"), "removed")


def _changes_by_tag(events: DataFrame) -> DataFrame:
    """The same by aggregations with map-side partial results, whose lists hold at most a device's
    distinct campaign tags."""
    tag_ev = _tag_events(events)
    last_remove = tag_ev.where(F.col("action") == "remove").groupBy("_id", "tag").agg(
        F.max("ord").alias("__r")
    )
    adds_after = (
        tag_ev.where(F.col("action") == "add")
        .join(last_remove, ["_id", "tag"], "left")
        .where(F.col("__r").isNull() | (F.col("ord") > F.col("__r")))
    )
    appended = adds_after.groupBy("_id", "tag").agg(
        F.min(F.struct("ord", "idx")).alias("pos"),
        F.max(F.col("__r").isNotNull()).alias("had_remove"),
    ).groupBy("_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "tag", "had_remove"))),
                    lambda s: F.struct(s["tag"].alias("tag"), s["had_remove"].alias("had_remove"))).alias("appended")
    )
    removed = last_remove.groupBy("_id").agg(F.collect_list("tag").alias("removed"))
    has_add = events.groupBy("_id").agg(F.max(F.col("action") == "add").alias("has_add"))
    return has_add.join(appended, "_id", "left").join(removed, "_id", "left")


def apply_campaigns(profiles: DataFrame, events: DataFrame, change_rows: int | None = None,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The profile table after every add and remove campaign, in order."""
    return apply_campaign_changes(profiles, campaign_changes(events), change_rows, broadcast_rows)


def apply_campaign_changes(profiles: DataFrame, changes: DataFrame, change_rows: int | None = None,
                           broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                           change_bytes: int | None = None) -> DataFrame:
    """Apply per-device campaign changes (from :func:`campaign_changes`) to the profile table."""
    return merge_changes(
        profiles, changes, "_id",
        update={"tags": _final_tags(F.col("tags"), F.col("has_add"), F.col("removed"), F.col("appended"))},
        insert={"tags": _final_tags(F.lit(None).cast("array<string>"), F.col("has_add"), F.col("removed"),
                                    F.col("appended"))},
        change_rows=change_rows, broadcast_rows=broadcast_rows, change_bytes=change_bytes,
    )


def get_campaign_results(profiles: DataFrame, campaigns: DataFrame, lines: DataFrame,
                         broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Answer every ``get`` campaign with its listed devices' tags at the time it was issued.

    For each (get, device, tag) the state at the get is read off the (device, tag) event
    timeline with two running window aggregates: the last remove before the get, then the
    first add after that remove. The get's own probe rows are merged into the timeline, so
    the work is linear in events plus probes; the second window's partitioning refines
    the first's, so the timeline is shuffled once. One row per line of the get's list
    (repeats kept) whose non-empty value names a device present at that time.
    """
    gets = campaigns.where(F.col("action") == "get").select(
        F.col("campaign_id").alias("g"), "list_name", campaign_order().alias("ord_g")
    )
    n_gets = gets.count()
    gets_b = _maybe_broadcast(gets, n_gets, broadcast_rows)
    get_keys = list_device_keys(lines).join(gets_b, "list_name").select("g", "ord_g", "_id")

    events = campaign_events(campaigns, lines, broadcast_rows).join(
        get_keys.select("_id").distinct(), "_id", "left_semi"
    )
    tag_ev = _tag_events(events)
    probes = get_keys.join(tag_ev.select("_id", "tag").distinct(), "_id").select(
        "_id", "tag", F.col("ord_g").alias("ord"), F.lit("get").alias("action"),
        F.lit(None).cast("int").alias("idx"), "g",
    )
    timeline = tag_ev.select("_id", "tag", "ord", "action", "idx", F.lit(None).cast("bigint").alias("g")).unionByName(probes)
    upto = Window.partitionBy("_id", "tag").orderBy("ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timeline = timeline.withColumn("__r", F.max(F.when(F.col("action") == "remove", F.col("ord"))).over(upto))
    in_segment = Window.partitionBy("_id", "tag", "__r").orderBy("ord").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    timeline = timeline.withColumn(
        "pos", F.min(F.when(F.col("action") == "add", F.struct("ord", "idx"))).over(in_segment)
    )
    at_get = timeline.where(F.col("action") == "get").select(
        "g", "_id", "tag", "pos", F.col("__r").isNotNull().alias("had_remove")
    )
    per_get = at_get.groupBy("g", "_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "tag", "had_remove")))).alias("appended"),
        F.collect_list(F.when(F.col("had_remove"), F.col("tag"))).alias("removed"),
    )
    firsts = events.groupBy("_id").agg(
        F.min(F.when(F.col("action") == "add", F.col("ord"))).alias("__first_add"),
        F.min("ord").alias("__first_event"),
    )
    state = (
        get_keys.join(per_get, ["g", "_id"], "left")
        .join(firsts, "_id", "left")
        .join(profiles.select("_id", F.col("tags").alias("__stored"), F.lit(True).alias("__in_store")), "_id", "left")
        .where(F.col("__in_store").isNotNull() | (F.col("__first_event") < F.col("ord_g")))
        .select(
            "g", "_id",
            _final_tags(F.col("__stored"), F.col("__first_add") < F.col("ord_g"), F.col("removed"), F.col("appended"))
            .alias("tags"),
        )
    )
    asked = lines.where(F.col("value") != "").join(gets_b, "list_name").select(
        "g", F.col("value").alias("id"), normalize_device_id("value").alias("_id")
    )
    return asked.join(state, ["g", "_id"]).select(
        F.col("g").alias("campaign_id"), "id", join_tags("tags").alias("tags")
    )


def campaign_keys(campaigns: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per (campaign, device key of its list), ``get`` campaigns included."""
    ordered = campaigns.select(
        "campaign_id", "list_name", "action", campaign_order().alias("ord"),
        F.coalesce(F.array_distinct(split_tags_drop_trailing("tags")), _empty()).alias("pieces"),
    )
    return list_device_keys(lines).join(ordered, "list_name").drop("list_name")


def audit_campaigns(profiles: DataFrame, campaigns: DataFrame, keys: DataFrame) -> DataFrame:
    """What each campaign of a series does, counted against the state just before it.

    ``keys`` are the :func:`campaign_keys`. A device exists for a campaign if it is stored or an
    earlier change touched it. How many copies of a tag it then has follows from the changes of
    that (device, tag) pair alone: none after a remove, else the stored copies, else one after an
    add. So the series is one timeline per pair, whose length is bounded by the number of
    campaigns. Repeats removed count each.
    """
    is_change = F.col("action").isin("add", "remove")
    first_change = F.min(F.when(is_change, F.col("ord"))).over(Window.partitionBy("_id"))
    seen = keys.withColumn("first", first_change).join(
        profiles.select("_id", F.lit(True).alias("stored")), "_id", "left")
    exists = F.col("stored").isNotNull() | F.coalesce(F.col("first") < F.col("ord"), F.lit(False))
    devices = seen.groupBy("campaign_id").agg(
        F.count_if(exists).alias("devices_matched"), F.count_if(~exists & is_change).alias("devices_created"))

    changes = keys.where(is_change)
    stored_tags = profiles.join(changes.select("_id"), "_id", "left_semi").select(
        "_id", F.explode("tags").alias("tag")).groupBy("_id", "tag").agg(F.count(F.lit(1)).alias("copies"))
    timeline = changes.select("campaign_id", "_id", "action", "ord", F.explode("pieces").alias("tag")).unionByName(
        stored_tags, allowMissingColumns=True)
    in_order = Window.partitionBy("_id", "tag").orderBy(F.col("ord").asc_nulls_first())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    last = F.lag("action").over(in_order)
    removed_before = F.coalesce(F.max(F.col("action") == "remove").over(before), F.lit(False))
    stored_copies = F.when(~removed_before, F.max("copies").over(before))
    held = F.when(last == "remove", 0).otherwise(
        F.coalesce(stored_copies, F.when(last == "add", 1), F.lit(0)))
    tags = timeline.withColumn("held", held).where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.count_if((F.col("action") == "add") & (F.col("held") == 0)).alias("tags_added"),
        F.sum(F.when(F.col("action") == "remove", F.col("held"))).alias("tags_removed"))

    counts = ("devices_matched", "devices_created", "tags_added", "tags_removed")
    return campaigns.select("campaign_id", "action").join(devices, "campaign_id", "left").join(
        tags, "campaign_id", "left").select(
        "campaign_id", "action", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def tag_history(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """When each device carried each tag, and which campaigns put it there and took it away.

    ``events`` are the :func:`campaign_events`. One row ``(_id, tag, added_by, added_at, removed_by,
    removed_at)`` per unbroken span in which a profile holds the tag; a span that begins with the
    stored table, or that no campaign ends, has nulls there. Stored tags and changes of a (device,
    tag) pair form one timeline, of which only the changes that have an effect are kept.
    """
    stored = profiles.select("_id", F.explode(F.array_compact(F.array_distinct("tags"))).alias("tag"), F.lit(True).alias("held"))
    changes = events.select("_id", "ord", (F.col("action") == "add").alias("held"), F.explode("pieces").alias("tag"))
    timeline = stored.unionByName(changes, allowMissingColumns=True)
    in_order = Window.partitionBy("_id", "tag").orderBy(F.col("ord").asc_nulls_first())
    turns = timeline.withColumn("before", F.coalesce(F.lag("held").over(in_order), F.lit(False))).where("held <> before")
    spans = turns.withColumn("end", F.lead("ord").over(in_order)).where("held")
    return spans.select("_id", "tag", F.col("ord.campaign_id").alias("added_by"), F.col("ord.issued_at").alias("added_at"),
                        F.col("end.campaign_id").alias("removed_by"), F.col("end.issued_at").alias("removed_at"))


def latest_loads(loads: DataFrame) -> DataFrame:
    """``(_id, tags, os, loaded_at)`` of every device's newest load row, at midnight UTC of its day.

    Spellings of a device's id count as one; rows without a ``did`` are left out."""
    newest = loads.where("did IS NOT NULL").groupBy(unify_device_key("did").alias("_id")).agg(
        F.max(F.struct("batch_dt", "source", "tags", "os")).alias("load"))
    return newest.select("_id", split_tags_keep_empty("load.tags").alias("tags"), "load.os",
                         F.timestamp_seconds(F.unix_date("load.batch_dt") * 86_400).alias("loaded_at"))


def later_events(loaded: DataFrame, campaigns: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """Changes by campaigns and tag records that a device's newest load does not undo.

    They have the shape of :func:`campaign_events`, so :func:`apply_campaigns` applies them: a
    record adds its tags like a campaign. At equal times loads come first, then campaigns by id,
    then records by file and line."""
    order = lambda at, step, *rest: F.struct(F.col(at).alias("at"), F.lit(step).alias("step"), *[
        (F.col(r) if r else F.lit(None)).cast(kind).alias(n)
        for r, kind, n in zip(rest, ("bigint", "string", "bigint"), ("campaign", "file", "line"))])
    listed = lines.select("list_name", unify_device_key("value").alias("_id")).distinct()
    by_campaign = listed.join(change_campaigns(campaigns), "list_name").select(
        "_id", order("ord.issued_at", 0, "campaign_id", None, None).alias("ord"), "action", "pieces")
    by_record = records.select(unify_device_key("key").alias("_id"), order("landed_at", 1, None, "file_name", "line_no").alias("ord"),
                               F.lit("add").alias("action"), F.array_distinct("tags").alias("pieces"))
    events = by_campaign.unionByName(by_record).join(loaded.select("_id", "loaded_at"), "_id", "left")
    return events.where("loaded_at IS NULL OR ord.at >= loaded_at").drop("loaded_at")
