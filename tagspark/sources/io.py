"""Readers and writers for collections, id lists, load files and exports.

A collection is a Parquet folder (or a catalog table). Writers never overwrite: they write
to a new folder, or append to the profile table after the key check.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagspark.functions.ids import fold_lookup_key, is_lookup_line

PROFILE_SCHEMA = "_id string, tags array<string>, os string"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from, without opening them; 0 if there are none."""
    files = df.inputFiles()
    return df.sparkSession.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0] if files else 0


def scan_collection(spark: SparkSession, path_or_table: str, fmt: str = "parquet") -> DataFrame:
    """Every document of a collection: a catalog table name, or a folder in ``fmt``."""
    if "/" not in path_or_table and spark.catalog.tableExists(path_or_table):
        return spark.table(path_or_table)
    return spark.read.format(fmt).load(path_or_table)


def scan_id_text(spark: SparkSession, path: str) -> DataFrame:
    """One id per line as ``_id``: no trimming, filtering or de-duplication."""
    return spark.read.text(path).select(F.col("value").alias("_id"))


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines, with the given schema or one inferred from the files."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_keys_lower(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines longer than three characters and lower-case them, as ``key``."""
    return lines.where(is_lookup_line(value)).withColumn("key", F.lower(F.col(value)))


def lookup_keys(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines longer than three characters, folded by id kind, as ``key``."""
    return lines.where(is_lookup_line(value)).withColumn("key", fold_lookup_key(value))


def to_text_lines(spark: SparkSession, path: str, name_column: str | None = None) -> DataFrame:
    """Lines of text files as ``(file_name, block, seq, value)``; ``(block, seq)`` orders a file's lines.

    A long file is read in blocks by several tasks: ``block`` is where a line's block starts,
    ``seq`` rises within it. ``file_name`` is the file's path or, with ``name_column``, the value
    in its folder's name ``<name_column>=<value>``.
    """
    schema = "value string" + (f", `{name_column}` string" if name_column else "")
    return spark.read.schema(schema).text(path).select(
        F.col(name_column or "_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value"),
    )


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Write a collection as JSON lines (null fields left out); return the written lines."""
    df.write.mode("errorifexists").option("ignoreNullFields", "true").json(path)
    return df.sparkSession.read.text(path).select(F.col("value").alias("line"))


def arrays_as_json(df: DataFrame) -> DataFrame:
    """Replace every array, map or struct column by its JSON text, so CSV can carry it."""
    cols: list[Column] = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        if t in ("array", "map", "struct"):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


# CSV options that keep text exactly: a header, doubled quotes, and no trimming of
# leading or trailing spaces (which Spark's CSV writer does by default).
_CSV_TEXT_AS_IS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write a collection as CSV with a header, nested values as JSON text; return the
    records read back.

    Quotes inside fields are doubled, and empty strings are written as empty fields, so
    both null and ``''`` read back as null.
    """
    (arrays_as_json(df).write.mode("errorifexists")
     .options(**_CSV_TEXT_AS_IS).option("emptyValue", "")
     .csv(path))
    return df.sparkSession.read.options(**_CSV_TEXT_AS_IS).csv(path)


def import_csv(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load CSV with a header, names from the header and types inferred, into Parquet."""
    df = spark.read.options(**_CSV_TEXT_AS_IS).option("inferSchema", "true").csv(source)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def import_json(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load JSON lines of any shape, schema inferred, into Parquet."""
    spark.read.json(source).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def import_variants(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load JSON lines whose fields may change type between documents, as ``doc`` of type variant.

    Every value keeps the type it was written with; read fields with ``variant_get``."""
    spark.read.option("singleVariantColumn", "doc").json(source).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_hash_partitioned(df: DataFrame, table: str, key: str = "_id", buckets: int = 64,
                           path: str | None = None) -> DataFrame:
    """Write ``df`` as a bucketed table on ``key``, sorted by ``key`` inside each bucket.

    Bucketing lets later joins and aggregations on ``key`` skip the shuffle, and a point
    lookup on ``key`` reads one bucket. Rows are shuffled once, by the same hash the buckets
    use, so each task writes one file per bucket it owns.
    """
    writer = (
        df.repartition(buckets, key)
        .write.mode("errorifexists")
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
    )
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
    return df.sparkSession.table(table)


def read_key_buckets(spark: SparkSession, table: str, keys: DataFrame, key: str = "_id") -> DataFrame:
    """The files of a bucketed table that can hold any of ``keys``, for a lookup of a list.

    ``table`` is one that :func:`write_hash_partitioned` wrote with buckets on ``key``. The buckets of
    the keys are worked out first, at most as many numbers as the table has buckets."""
    described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    bucket = F.pmod(F.hash(F.col(key)), F.lit(int(described["Num Buckets"])))
    wanted = {r[0] for r in keys.select(bucket).distinct().collect()}
    # Spark writes a file's bucket number after the last underscore of its name.
    stored = spark.table(table)
    files = [f for f in stored.inputFiles() if int(re.search(r"_(\d+)[^_/]*$", f)[1]) in wanted]
    return spark.read.schema(stored.schema).parquet(*files) if files else stored.limit(0)


def write_range_partitioned(df: DataFrame, path: str, key: str = "_id", files: int = 64) -> DataFrame:
    """Write ``df`` in ``files`` files over disjoint ascending ranges of ``key``, each sorted.

    ``repartitionByRange`` samples the key to choose the bounds, so the files are balanced
    without a full sort across the cluster.
    """
    (df.repartitionByRange(files, key).sortWithinPartitions(key)
     .write.mode("errorifexists").parquet(path))
    return df.sparkSession.read.parquet(path)


def write_sorted(df: DataFrame, path: str, order: list[Column], partitions: int | None = None,
                 bloom_columns: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` with each file sorted on ``order``, so row-group min/max statistics let
    filters on the leading key skip data. Optional Parquet Bloom filters on given columns.

    With ``partitions``, rows are first range-partitioned on the order's leading keys so
    that files also cover disjoint ranges.
    """
    if partitions is not None:
        df = df.repartitionByRange(partitions, *order)
    writer = df.sortWithinPartitions(*order).write.mode("errorifexists")
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_compressed(df: DataFrame, path: str, codec: str = "snappy") -> DataFrame:
    """Write Parquet with the chosen codec. ``zlib`` is Parquet's ``gzip``."""
    codec = {"zlib": "gzip"}.get(codec.lower(), codec.lower())
    df.write.mode("errorifexists").option("compression", codec).parquet(path)
    return df.sparkSession.read.parquet(path)
