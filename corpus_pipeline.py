"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, sf_dir)`` applies ``STAGES`` to the documents in order. Each stage's result is written
as Parquet and read again by the next, so a lost executor repeats part of one stage only. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import decontamination, jobs, near_duplicates, personal_data
from tagspark.llm.spans import replace_spans
from tagspark.operators.key_filter import may_be_in
from tagspark.sources.state import write_state


def _with_text(docs: DataFrame, columns: list[str], text) -> DataFrame:
    edited = docs.withColumn("text", text)
    return edited.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose quality score reaches the cutoff."""
    scored = jobs.with_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where(F.col("score") >= jobs.QUALITY_CUTOFF).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document is an id with its text. Of rows that repeat both, one stays; where an id stands for
    two texts, each is kept or dropped by itself. Rows without an id come after all others."""
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", key)
    found = near_duplicates.near_duplicates(rows, "_row", "text").groupBy("_row")
    marked = found.agg(F.bool_or(F.col("_row") != F.col("component_id")).alias("dropped"), (F.count("*") > 1).alias("repeated"))
    marked = write_state(marked.where("dropped OR repeated"), "marked-documents")
    # Most rows are ruled out by a filter of the marked ones and stay where they are.
    maybe = may_be_in(marked, "_row", "_row")
    unsure = rows.where(maybe)
    repeated = unsure.join(marked.where("NOT dropped"), "_row", "left_semi").dropDuplicates(["_row"])
    kept = rows.where(~maybe), unsure.join(marked, "_row", "left_anti"), repeated
    return reduce(DataFrame.union, [part.select(docs.columns) for part in kept])


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that benchmark items have in common with a document out of its text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_benchmark_hits(docs, "text", benchmark, "item_id", "text")
    return _with_text(found.withColumn("_spans", F.col("hits.spans")), docs.columns, replace_spans("text", "_spans"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put ``[removed]`` in the place of personal data."""
    found = docs.withColumn("_spans", personal_data.personal_data("text", personal_data.train())["merged"])
    return _with_text(found, docs.columns, replace_spans("text", "_spans", F.lit("[removed]")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place each document's token pieces in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("personal data", mask_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_state(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
