"""Jobs over tag record lines: cutting, de-duplicating, hourly counts and the merge into
tag documents.

Tables: ``tag_record_lines (file_name, line_no, value, landed_at)`` and ``tag_docs (_id,
did, tags)``.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators import tag_records as R
from tagspark.operators.merge import change_set_size
from tagspark.sources.io import read_table, to_text_lines
from tagspark.sources.state import write_state

log = logging.getLogger(__name__)


def parse_tag_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records cut into key and tags, an empty tag list giving the tag ``''``; rejected
    lines go to a quarantine table."""
    parsed = R.parse_records(read_table(spark, data_dir, "tag_record_lines"))
    write_state(parsed.rejects, "record-rejects")
    return parsed.records


def dedupe_tag_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per file line; re-delivered copies dropped."""
    return R.dedupe_lines(read_table(spark, data_dir, "tag_record_lines"))


def tag_lines_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines, accepted, rejected and late files per file hour."""
    return R.hourly_line_counts(R.dedupe_lines(read_table(spark, data_dir, "tag_record_lines")))


def merge_record_lines(docs: DataFrame, lines: DataFrame, order: tuple[str, ...] = R.APPLY_ORDER) -> DataFrame:
    """Merge raw record lines into the tag documents, in the given order, and return the new table.

    Rejected lines are quarantined with their file name and line number; how many there are, and
    how many keys the others touch, is logged. The new table is written to a fresh state
    folder and read back.
    """
    parsed = R.parse_records(lines, keep=order)
    # The rejects, the busy keys and the tags of both kinds of keys all come from one reading of the lines.
    parsed.cut.persist(StorageLevel.DISK_ONLY)
    try:
        rejects = write_state(parsed.rejects, "record-rejects")
        new_tags = write_state(R.new_tags_per_key(parsed.records, order), "record-keys")
    finally:
        parsed.cut.unpersist()
    n_keys, change_bytes = change_set_size(new_tags)
    log.info("record lines rejected: %d, keys merged: %d", rejects.count(), n_keys)
    return write_state(R.merge_into_docs(docs, new_tags, change_rows=n_keys, change_bytes=change_bytes),
                       "tag-docs")


def merge_tag_record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag document table after every record line is merged into it."""
    return merge_record_lines(read_table(spark, data_dir, "tag_docs"),
                              read_table(spark, data_dir, "tag_record_lines"))


def merge_record_files(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Merge text files of record lines, in folders ``file_name=<name>`` under ``path``, into the
    tag documents: files by name, lines as they stand in the file."""
    lines = to_text_lines(spark, path, name_column="file_name")
    return merge_record_lines(docs, lines, order=("file_name", "block", "seq"))


def tag_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge job's counters: lines read, lines of three characters or fewer (skipped),
    accepted and rejected lines, and the distinct keys the accepted lines touch."""
    lines = read_table(spark, data_dir, "tag_record_lines")
    ok = R.record_is_well_formed("value")
    key = R.record_key(F.lower("value"))
    return lines.agg(
        F.count(F.lit(1)).cast("bigint").alias("lines_read"),
        F.count_if(F.char_length("value") <= 3).cast("bigint").alias("skipped"),
        F.count_if(ok).cast("bigint").alias("accepted"),
        F.count_if((F.char_length("value") > 3) & ~ok).cast("bigint").alias("rejected"),
        F.count_distinct(F.when(ok, key)).cast("bigint").alias("keys"),
    )
