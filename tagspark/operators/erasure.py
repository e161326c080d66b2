"""Erasing devices from every table that knows them, however their ids are written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagspark.functions._util import as_col
from tagspark.functions.ids import IFA_SUFFIX, MD5_SUFFIX
from tagspark.sources.state import write_state


def named_device(c: Column | str) -> Column:
    """The device key that an id names in any spelling, or null if it names none.

    What follows the first ``:`` and white space around the rest don't count, nor does case."""
    bare = F.btrim(F.substring_index(as_col(c), ":", 1), F.lit(" \t\r\n"))
    n, dashed = F.char_length(bare), bare.contains("-")
    return F.when(dashed & (n == 36), F.concat(F.upper(bare), F.lit(IFA_SUFFIX))).when(
        ~dashed & (n == 32), F.concat(F.lower(bare), F.lit(MD5_SUFFIX)))


def record_line_id(c: Column | str) -> Column:
    """The id in a tag record line: between its first ``:`` and the next ``,``, without quotes."""
    v = as_col(c)
    after = F.when(v.contains(":"), F.substring(v, F.instr(v, ":") + 1, F.char_length(v)))
    return F.replace(F.substring_index(after, ",", 1), F.lit('"'), F.lit(""))


def split_erased(table: DataFrame, id_value: Column | str, devices: DataFrame, requested: Column) -> tuple[DataFrame, DataFrame]:
    """Rows of ``table`` that name none of ``devices`` (a ``device`` column), and how many rows of each
    device go. A row that names no device stays.

    ``requested`` is a filter of the devices (see :func:`key_filter.may_be_in`) on a column ``device``. Only the ids that
    it lets pass are shuffled to be compared. The few that it should not have let pass are then
    known, so whole rows are kept or dropped where they are read."""
    # As an array of one, the device is worked out once a row, not at each of the filter's places.
    rows = table.select("*", F.explode(F.array(named_device(id_value))).alias("device"))
    suspected = F.col("device").isNotNull() & requested
    counts = rows.where(suspected).groupBy("device").agg(F.count("*").alias("rows_erased"))
    named = write_state(counts.join(devices.withColumn("found", F.lit(True)), "device", "left"), "suspected-devices")
    # Written apart, the ids let pass by chance are seen to be few, and are broadcast.
    by_chance = write_state(named.where("found IS NULL").select("device"), "spared-devices")
    spared = rows.where(suspected).join(by_chance, "device", "left_semi")
    kept = rows.where(~suspected).unionByName(spared).select(table.columns)
    return kept, named.where("found").select("device", "rows_erased")
