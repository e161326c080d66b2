"""Tag record lines: cutting them into key and tags, and merging them into tag documents.

A tag record line looks like ``{"did":"<key>","tags":["t1","t2"]}`` but is cut by
position, not parsed as JSON: the key is the text between the first ``:`` and the first
``,``, the tags the text between the first ``[`` and the first ``]``, with ``"`` removed.
Lines are lower-cased whole first; nothing is trimmed.

Tag documents are ``(_id string, did string, tags array<string>)``; ``did`` is a secondary
key that several documents may share, and a record updates the one with the lowest
``_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions.tags import split_tags_drop_trailing
from tagspark.operators.busy_keys import BUSY_ROWS, split_busy
from tagspark.operators.merge import DEFAULT_BROADCAST_ROWS, merge_changes

# Order in which record lines take effect.
APPLY_ORDER = ("landed_at", "file_name", "line_no")


def _between(v: Column, start: str, end: str) -> Column:
    """Text after the first ``start`` and before the first ``end`` (positions are 1-based)."""
    i, j = F.instr(v, start), F.instr(v, end)
    return F.substring(v, i + 1, j - i - 1)


def record_is_well_formed(value: Column | str) -> Column:
    """Lines over three characters whose first ``:`` precedes the first ``,`` and whose
    first ``[`` precedes the first ``]``, all four present."""
    v = F.col(value) if isinstance(value, str) else value
    colon, comma = F.instr(v, ":"), F.instr(v, ",")
    lb, rb = F.instr(v, "["), F.instr(v, "]")
    return (
        (F.char_length(v) > 3) & (colon > 0) & (comma > 0) & (colon < comma)
        & (lb > 0) & (rb > 0) & (lb < rb)
    )


def record_key(line: Column | str) -> Column:
    """Key of a lower-cased record line; only meaningful on well-formed lines."""
    return F.replace(_between(F.col(line) if isinstance(line, str) else line, ":", ","), F.lit('"'), F.lit(""))


@dataclass
class ParsedRecords:
    """Accepted records ``(…, key, tags)`` and rejected lines with their original value.

    Both are parts of ``cut``. Whoever uses both, or one of them more than once, may persist it, so that the
    lines are read and cut once."""

    records: DataFrame
    rejects: DataFrame
    cut: DataFrame


def parse_records(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("file_name", "line_no", "landed_at")
                  ) -> ParsedRecords:
    """Split lines longer than three characters into accepted records and rejects.

    Lines of three characters or fewer are dropped, neither accepted nor rejected. An empty tag
    list ``[]`` gives the one tag ``''``. One per-row pass; no shuffle.
    """
    ok = record_is_well_formed(value)
    # Each select is one step of the cut, so that no text is lowered or cut twice. A line is either cut or kept whole.
    lowered = lines.where(F.char_length(value) > 3).select(
        *keep, F.when(~ok, F.col(value)).alias("__rejected"), F.when(ok, F.lower(value)).alias("__line"))
    texts = lowered.select(*keep, "__rejected", record_key("__line").alias("key"),
                           F.replace(_between(F.col("__line"), "[", "]"), F.lit('"'), F.lit("")).alias("__tags"))
    tags = F.when(F.col("__tags") == "", F.array(F.lit(""))).otherwise(split_tags_drop_trailing("__tags"))
    cut = texts.select(*keep, "__rejected", "key", tags.alias("tags"))
    rejected = F.col("__rejected").isNotNull()
    return ParsedRecords(cut.where(~rejected).select(*keep, "key", "tags"),
                         cut.where(rejected).select(*keep, F.col("__rejected").alias(value)), cut)


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per line; copies of a re-delivered line, equal in every column, collapse into one.

    Grouping by all columns hashes the rows and drops copies before the shuffle.
    """
    return lines.distinct()


def first_positions(records: DataFrame, order: tuple[str, ...] = APPLY_ORDER) -> DataFrame:
    """Where each tag of a key first appears: ``(key, tag, pos)``, ``pos`` ordered like the records.

    Only adds happen, so the result of applying records one by one is fixed by the minimum of
    ``(order…, position in its record)`` per ``(key, tag)``. That minimum is a combinable
    aggregate, so a key that fills a third of all lines is reduced on the map side before the
    shuffle. A record without tags counts as one with a null tag, so that its key is not lost.
    """
    pos = F.struct(*[F.col(c) for c in order], F.col("i"))
    tagged = records.select("key", *order, F.posexplode_outer("tags").alias("i", "tag"))
    return tagged.groupBy("key", "tag").agg(F.min(pos).alias("pos"))


def tags_in_order(positions: DataFrame) -> DataFrame:
    """Per key its distinct tags by first position, as ``new_tags``; ``[]`` if it has none.

    ``positions`` may hold a tag of a key several times, as when batches are put together."""
    return _listed(positions.groupBy("key", "tag").agg(F.min("pos").alias("pos")))


def _listed(first: DataFrame) -> DataFrame:
    listed = F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("pos", "tag")))
    return first.groupBy("key").agg(F.transform(F.sort_array(listed), lambda s: s["tag"]).alias("new_tags"))


def new_tags_per_key(records: DataFrame, order: tuple[str, ...] = APPLY_ORDER, busy_rows: int = BUSY_ROWS) -> DataFrame:
    """Per key, the distinct record tags in order of first appearance, as ``new_tags``.

    The records of a key are put in order whole, which shuffles each record once; only those of
    keys with more than ``busy_rows`` are taken apart into tags first."""
    few, many = split_busy(records, "key", busy_rows)
    tags = F.coalesce(F.array_compact("tags"), F.array().cast("array<string>"))
    in_order = F.sort_array(F.collect_list(F.struct(*order, tags.alias("tags"))))
    listed = few.groupBy("key").agg(in_order.alias("records")).select(
        "key", F.array_distinct(F.flatten("records.tags")).alias("new_tags"))
    return listed.unionByName(_listed(first_positions(many, order)))


def object_id_of(key: Column) -> Column:
    """The ``_id`` of a document inserted for ``key``: the first 24 hex digits of its MD5."""
    return F.substring(F.md5(key), 1, 24)


def merge_into_docs(docs: DataFrame, new_tags: DataFrame, change_rows: int | None = None,
                    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                    change_bytes: int | None = None) -> DataFrame:
    """Extend each key's document with its new tags, inserting documents for new keys.

    ``new_tags`` has one row per ``key``. The target document of a key is the one with the
    lowest ``_id`` among those whose ``did`` equals it; its tags become ``coalesce(tags,
    [])`` followed by the new tags it lacks. A key with no document gets one with
    ``_id = object_id_of(key)``. Every other document is unchanged.
    """
    asked = docs.select("did", "_id").join(new_tags.select(F.col("key").alias("did")), "did", "left_semi")
    targets = asked.groupBy("did").agg(F.min("_id").alias("__target"))
    changes = new_tags.join(targets, new_tags["key"] == targets["did"], "left").select(
        F.coalesce(F.col("__target"), object_id_of(F.col("key"))).alias("_id"),
        F.col("key").alias("__did"),
        F.col("new_tags").alias("__new"),
    )
    old = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    return merge_changes(
        docs, changes, "_id",
        update={"tags": F.concat(old, F.array_except(F.col("__new"), old))},
        insert={"did": F.col("__did"), "tags": F.col("__new")},
        change_rows=change_rows, broadcast_rows=broadcast_rows, change_bytes=change_bytes,
    )


def file_hour(file_name: Column | str) -> Column:
    """The UTC hour named by ``tags/<yyyymmddhh>/…`` in a file name; null if it names none,
    as with ten digits that are no date and hour."""
    f = F.col(file_name) if isinstance(file_name, str) else file_name
    d = F.regexp_extract(f, r"tags/(\d{10})/", 1)

    def part(i: int, n: int) -> Column:
        return F.substring(d, i, n).cast("int")

    return F.when(d != "", F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0), F.lit("UTC")
    ))


def hourly_line_counts(lines: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Per file hour: files, lines, accepted and rejected lines, and late files.

    ``lines`` must hold one row per file line. Two aggregations with map-side partials: lines
    per (hour, file) first, then files per hour; a busy hour never lands whole in one task.
    """
    return hourly_totals(file_line_counts(lines), late_after_hours)


def file_line_counts(lines: DataFrame) -> DataFrame:
    """``(hour, file_name, lines, accepted, landed_at)`` of each file."""
    return (
        lines.select(
            file_hour("file_name").alias("hour"),
            "file_name",
            "landed_at",
            record_is_well_formed("value").alias("__ok"),
        )
        .groupBy("hour", "file_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if("__ok").alias("accepted"),
            F.max("landed_at").alias("landed_at"),
        )
    )


def line_marks(lines: DataFrame) -> DataFrame:
    """Which lines of each file are ``present``, and which of them ``well_formed``, as bitmaps.

    One row per (hour, file) and ``part``, a run of line numbers that one bitmap holds. A line marks
    the same bit however often it is delivered."""
    bit = F.bitmap_bit_position("line_no")
    return lines.groupBy(
        file_hour("file_name").alias("hour"), "file_name", F.bitmap_bucket_number("line_no").alias("part")
    ).agg(
        F.bitmap_construct_agg(bit).alias("present"),
        F.bitmap_construct_agg(F.when(record_is_well_formed("value"), bit)).alias("well_formed"),
        F.max("landed_at").alias("landed_at"),
    )


def marked_counts() -> list[Column]:
    """``lines`` and ``accepted`` of a row of :func:`line_marks`."""
    return [F.bitmap_count("present").alias("lines"), F.bitmap_count("well_formed").alias("accepted")]


def merge_marks(marks: DataFrame) -> DataFrame:
    """Counts as by :func:`file_line_counts`, in parts, of line marks taken at several times."""
    merged = marks.groupBy("hour", "file_name", "part").agg(
        F.bitmap_or_agg("present").alias("present"), F.bitmap_or_agg("well_formed").alias("well_formed"),
        F.max("landed_at").alias("landed_at"))
    return merged.select("hour", "file_name", *marked_counts(), "landed_at")


def hourly_totals(counts: DataFrame, late_after_hours: int = 2) -> DataFrame:
    """Totals per hour of file counts, which may hold a file's lines in several parts.

    A file is late when it landed ``late_after_hours`` or more after its hour."""
    per_file = counts.groupBy("hour", "file_name").agg(
        F.sum("lines").alias("__lines"), F.sum("accepted").alias("__acc"), F.max("landed_at").alias("__landed")
    )
    late = F.col("__landed") >= F.col("hour") + F.make_interval(hours=F.lit(late_after_hours))
    return per_file.groupBy("hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("__lines").cast("bigint").alias("lines"),
        F.sum("__acc").cast("bigint").alias("accepted"),
        (F.sum("__lines") - F.sum("__acc")).cast("bigint").alias("rejected"),
        F.count_if(late).cast("bigint").alias("late_files"),
    )
