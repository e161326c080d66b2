"""Streaming jobs over landing folders of tag record files and id list files.

Each job reads a folder where files keep arriving, processes them in micro-batches in
arrival order (oldest file first), tracks its progress in a checkpoint folder and can be
stopped and restarted at any time: a restart resumes after the last committed batch, and a
batch that was cut short runs again without its output being doubled. A job run with
``available_now`` processes what has landed and stops.

A landing folder holds Parquet files, directly or in ``name=value`` subfolders (one per
delivery, say); only the named columns are read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators import campaigns as C
from tagspark.operators import tag_records as R
from tagspark.operators.profiles import lookup_tags
from tagspark.sources.io import stored_bytes
from tagspark.sources.state import committed_batches, read_committed, write_batch_once, write_state

# Columns of a landed tag record file and of a landed id list file.
RECORD_LINE_SCHEMA = "file_name string, line_no bigint, value string, landed_at timestamp"
ID_LIST_LINE_SCHEMA = "list_name string, line_no bigint, value string"
TAG_DOC_SCHEMA = "_id string, did string, tags array<string>"
LINE_MARK_SCHEMA = ("hour timestamp, file_name string, part bigint, present binary, well_formed binary, "
                    "landed_at timestamp")
POSITION_SCHEMA = (
    "key string, tag string, pos struct<landed_at: timestamp, file_name: string, line_no: bigint, i: int>"
)

CAMPAIGN_SCHEMA = "campaign_id bigint, list_name string, action string, tags string, issued_at timestamp"
PROFILE_VERSION_SCHEMA = "_id string, tags array<string>, os string, version bigint"
APPLIED_SCHEMA = "campaign_id bigint, action string, issued_at timestamp"

#: A batch that is limited by the size of a table may always take this much, about what one task reads.
MIN_BATCH_BYTES = 128 << 20


def _landed(spark: SparkSession, path: str, schema: str, files_per_batch: int | None,
            bytes_per_batch: int | None = None) -> DataFrame:
    """New files as a stream; a batch takes whole files up to the number or the bytes given, at least one."""
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).parquet(path).select(*cols)


def _run(writer, available_now: bool) -> None:
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_id_list_lookups(spark: SparkSession, landing: str, profiles: DataFrame, out: str,
                           checkpoint: str, files_per_batch: int | None = None,
                           available_now: bool = True) -> DataFrame:
    """Look up every listed device's tags as id list files land.

    A stream-static join with the profile table; the file sink and the checkpoint give
    each landed list exactly one set of output rows across stops and restarts. Returns the
    rows written so far.

    Every micro-batch reads the whole profile table. So that a backlog of many lists does not read it
    over and over, a batch takes the lists that wait, up to as many bytes as the table has; the work then
    grows with the lists and the table, not with their product. ``files_per_batch`` sets a number of
    files instead.
    """
    lines = _landed(spark, landing, ID_LIST_LINE_SCHEMA, files_per_batch, max(stored_bytes(profiles), MIN_BATCH_BYTES))
    hits = lookup_tags(lines, profiles, keep=("list_name", "line_no"))
    writer = hits.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    _run(writer, available_now)
    return spark.read.parquet(out)


def stream_tag_lines_per_hour(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              files_per_batch: int = 16, available_now: bool = True) -> DataFrame:
    """Keep per-hour counts of record files and lines current as files land.

    However late a file lands, in however many parts, and however often, each of its lines
    counts once. Each micro-batch commits, for the files of the hours it touched, how many lines it
    brought and which ones, as bitmaps of line numbers. Put together, the bitmaps of all batches
    count a repeated line once, so no batch has to look at earlier ones, and its work stays the
    same however long the stream runs. The current totals follow from the bitmaps.
    """
    lines = _landed(spark, landing, RECORD_LINE_SCHEMA, files_per_batch)

    def count(batch: DataFrame, batch_id: int) -> None:
        marks = R.line_marks(batch)
        write_batch_once(marks.select("*", *R.marked_counts()), f"{out}/counts", batch_id)

    _run(lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint), available_now)
    return R.hourly_totals(R.merge_marks(read_committed(spark, f"{out}/counts", LINE_MARK_SCHEMA)))


def stream_merge_tag_records(spark: SparkSession, landing: str, docs: DataFrame, out: str,
                             rejects: str, checkpoint: str, files_per_batch: int = 16,
                             available_now: bool = True) -> DataFrame:
    """Merge record files into the tag documents as they land.

    Each micro-batch cuts its lines, quarantines the rejects, and commits where each tag of each
    key first appears in it. Those positions, not the batches, decide the order of tags, so the
    result does not depend on how files are split over batches, and re-delivered lines change
    nothing. A batch writes as much as it read, never the whole table; :func:`current_docs`
    gives the table as of the last batch. Returns that table.
    """
    lines = _landed(spark, landing, RECORD_LINE_SCHEMA, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_records(batch)
        # Both outputs come from one reading of the files; on disk it takes no memory from the tasks.
        parsed.cut.persist(StorageLevel.DISK_ONLY)
        try:
            write_batch_once(parsed.rejects, rejects, batch_id)
            write_batch_once(R.first_positions(parsed.records), out, batch_id)
        finally:
            parsed.cut.unpersist()

    _run(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)
    return current_docs(spark, out, docs)


def current_docs(spark: SparkSession, out: str, docs: DataFrame) -> DataFrame:
    """``docs`` with the tags of all committed batches merged in.

    To start afresh from a newer table, write this one down and begin a new ``out`` folder."""
    new_tags = write_state(R.tags_in_order(read_committed(spark, out, POSITION_SCHEMA)), "record-keys")
    return R.merge_into_docs(docs, new_tags)


def stream_apply_campaigns(spark: SparkSession, landing: str, profiles: DataFrame, lines: DataFrame, out: str,
                           checkpoint: str, files_per_batch: int = 16, available_now: bool = True,
                           compact_every: int = 20) -> DataFrame:
    """Apply add and remove campaigns to the profile table as they are issued.

    Campaigns must land in the order they are issued; within a micro-batch any order will do.
    Each micro-batch commits the new rows of the profiles it touched, not the whole table, and
    the campaigns it applied; :func:`current_profiles` gives the table as of the last batch, and
    ``<out>/applied`` the campaigns behind it. Returns that table.

    Every ``compact_every`` batches the newest row of each profile touched so far is written in one
    place, so a batch reads that and the few batches since, however long the stream runs.
    """
    campaigns = _landed(spark, landing, CAMPAIGN_SCHEMA, files_per_batch)

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = C.campaign_events(batch, lines)
        touched = current_profiles(spark, out, profiles, before=batch_id).join(events.select("_id"), "_id", "left_semi")
        new = C.apply_campaigns(touched, events).withColumn("version", F.lit(batch_id).cast("bigint"))
        write_batch_once(new, f"{out}/profiles", batch_id)
        write_batch_once(batch.where(F.col("action").isin("add", "remove")).select("campaign_id", "action", "issued_at"),
                         f"{out}/applied", batch_id)
        if (batch_id + 1) % compact_every == 0:
            write_batch_once(profile_versions(spark, out), f"{out}/compacted", batch_id)

    _run(campaigns.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint), available_now)
    return current_profiles(spark, out, profiles)


def profile_versions(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The newest committed row of every profile that a batch touched, with its ``version``.

    Reads the last compaction and the batches after it."""
    compacted = max((n for n in committed_batches(spark, f"{out}/compacted") if before is None or n < before), default=-1)
    base = read_committed(spark, f"{out}/compacted", PROFILE_VERSION_SCHEMA, before=compacted + 1, after=compacted - 1)
    since = read_committed(spark, f"{out}/profiles", PROFILE_VERSION_SCHEMA, before=before, after=compacted)
    newest = F.max_by(F.struct("tags", "os", "version"), "version").alias("row")
    return base.unionByName(since).groupBy("_id").agg(newest).select("_id", "row.*")


def current_profiles(spark: SparkSession, out: str, profiles: DataFrame, before: int | None = None) -> DataFrame:
    """``profiles`` with the newest committed row of every profile that a batch touched."""
    newest = profile_versions(spark, out, before).drop("version")
    return profiles.select("_id", "tags", "os").join(newest, "_id", "left_anti").unionByName(newest)
