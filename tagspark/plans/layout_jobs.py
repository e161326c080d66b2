"""Jobs that move tables in and out of files and lay them out for fast reads.

Exports write JSON lines or CSV; imports read JSON lines or CSV of any shape into Parquet;
rewrites spread a table over hash buckets or key ranges, sort it for selective reads or
change its compression. Every job writes to a new folder under the session's state
folder and returns the rows read back from what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.functions.documents import from_json_document, to_json_document
from tagspark.sources import io
from tagspark.sources.io import PROFILE_SCHEMA, read_table
from tagspark.sources.layout import file_bounds, write_balanced_ranges, write_for_keys
from tagspark.sources.state import new_state_path, write_state
from tagspark.plans.profile_jobs import load_profile_rows

# Column order of a profile document.
PROFILE_FIELDS = ("_id", "tags", "os")
# Number of buckets or files of a rewritten profile table.
DEFAULT_FILES = 64


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_store")


def profile_documents(profiles: DataFrame) -> DataFrame:
    """Each profile as one JSON object text ``doc`` (keys ``_id, tags, os``; nulls left out)."""
    return profiles.select("_id", to_json_document(*PROFILE_FIELDS).alias("doc"))


def parse_profile_texts(texts: DataFrame, text: str = "doc") -> DataFrame:
    """Typed profiles parsed from JSON object texts; absent keys give null, and text that is
    not a JSON object gives a row of nulls."""
    parsed = texts.select(from_json_document(text, PROFILE_SCHEMA).alias("__p"))
    return parsed.select(*[F.col(f"__p.{c}").alias(c) for c in PROFILE_FIELDS])


def profile_documents_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile rendered as a JSON document text."""
    return profile_documents(_profiles(spark, data_dir))


def export_profiles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table written as JSON-lines files; the written lines are returned."""
    return io.export_json(_profiles(spark, data_dir), new_state_path(spark, "profiles-json"))


def export_profiles_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table written as CSV with a header, tags as JSON array text.

    Returns the records read back: ``_id``, ``tags_json`` and ``os``.
    """
    written = io.export_csv(_profiles(spark, data_dir), new_state_path(spark, "profiles-csv"))
    return written.select("_id", F.col("tags").alias("tags_json"), "os")


def load_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Bulk-load JSON-lines load files (schema inferred) into a new profile table.

    Fields the files never carry come out null; extra fields are dropped. Null or repeated
    ``did`` rows are quarantined as in the Parquet load.
    """
    raw = io.scan_json(spark, path)
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c) for c in ("did", "tags", "os")]
    loads = raw.select(*[c.cast("string") for c in cols]).toDF("did", "tags", "os")
    return load_profile_rows(loads)


def import_places_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, of any column set, loaded into a Parquet table."""
    return io.import_csv(spark, path, new_state_path(spark, "places-imported"))


def write_profiles_hash_partitioned(spark: SparkSession, data_dir: str, buckets: int = DEFAULT_FILES) -> DataFrame:
    """The profile table rewritten into ``buckets`` buckets by ``_id``, sorted in each."""
    path = new_state_path(spark, "profiles-bucketed")
    table = "profiles_bucketed_" + path.rsplit("-", 1)[-1]
    return io.write_hash_partitioned(_profiles(spark, data_dir), table, "_id", buckets, path=path)


def write_profiles_range_partitioned(spark: SparkSession, data_dir: str, files: int = DEFAULT_FILES) -> DataFrame:
    """The profile table rewritten into ``files`` files over disjoint ranges of ``_id``."""
    return io.write_range_partitioned(_profiles(spark, data_dir), new_state_path(spark, "profiles-ranged"), "_id", files)


def write_articles_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles laid out by title, then likes descending, for selective reads on title.

    Rows are range-partitioned on the sort order, so files cover disjoint title ranges,
    and sorted in each file; Parquet keeps min/max statistics per column chunk, so a
    filter on title skips files and row groups.
    """
    articles = read_table(spark, data_dir, "articles")
    order = [F.col("title").asc_nulls_first(), F.col("likes").desc_nulls_last(), F.col("_id").asc()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return io.write_sorted(articles, new_state_path(spark, "articles-sorted"), order, partitions=parts)


def write_profiles_compressed(spark: SparkSession, data_dir: str, codec: str = "snappy") -> DataFrame:
    """The profile table rewritten with ``codec`` (``snappy``, or ``zlib`` for gzip)."""
    return io.write_compressed(_profiles(spark, data_dir), new_state_path(spark, "profiles-compressed"), codec)


def balanced_key_ranges(spark: SparkSession, data_dir: str, ranges: int = DEFAULT_FILES) -> DataFrame:
    """The profile table in one file per range of ``_id``, ranges holding equally many bytes."""
    length = lambda text: F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    tags = F.aggregate(F.coalesce("tags", F.array().cast("array<string>")), F.lit(0).cast("bigint"), lambda n, t: n + length(t))
    found = write_balanced_ranges(_profiles(spark, data_dir), new_state_path(spark, "profiles-balanced"), "_id",
                                  length(F.col("_id")) + length(F.col("os")) + tags, ranges)
    return found.select("range_no", F.col("first").alias("first_id"), F.col("last").alias("last_id"), F.col("rows").alias("profiles"), "bytes")


def write_articles_two_keys(spark: SparkSession, data_dir: str, files: int = DEFAULT_FILES) -> DataFrame:
    """Articles laid out so that reads of one author and reads of one day both skip most files.

    Each file's lowest and highest author and time are kept in a table of their own."""
    keys = ("by_user", "created_at")
    written = write_for_keys(read_table(spark, data_dir, "articles"), new_state_path(spark, "articles-two-keys"), keys, files)
    write_state(file_bounds(written, keys), "article-files")
    return written


def import_changing_articles(spark: SparkSession, path: str) -> DataFrame:
    """Article documents whose fields changed type over time, loaded whole and read back typed.

    ``likes`` may be a number or text, ``by_user`` text or an object with a ``name``, ``tags`` an
    array or one tag."""
    docs = io.import_variants(spark, path, new_state_path(spark, "changing-articles"))
    kind = lambda name: F.schema_of_variant(F.variant_get("doc", f"$.{name}", "variant"))
    get = lambda name, to: F.variant_get("doc", f"$.{name}", to)
    likes = F.when(kind("likes") == "STRING", "text").when(kind("likes") != "VOID", "number")
    author = F.when(kind("by_user") == "STRING", get("by_user", "string")).otherwise(get("by_user.name", "string"))
    tags = F.when(kind("tags") == "STRING", F.array(F.try_variant_get("doc", "$.tags", "string"))).otherwise(
        F.try_variant_get("doc", "$.tags", "array<string>"))
    return docs.select(get("_id", "string").alias("_id"), get("likes", "bigint").alias("likes"), likes.alias("likes_type"),
                       author.alias("by_user"), tags.alias("tags"))
