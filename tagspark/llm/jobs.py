"""Ready-made corpus jobs ``job(spark, data_dir)`` over ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.llm import (
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    ranked_search,
    repeated_passages,
    secrets,
)
from tagspark.llm.samples import bounded_sample, held_out
from tagspark.sources.state import write_state

#: Documents that score below it count as poor.
QUALITY_CUTOFF = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``score``, the quality of each document by its text and its recorded length.

    It is learned from the labelled documents that are not held out. ``n_chars`` counts as
    metadata, in classes that double in length."""
    known = labels.where(~held_out("doc_id")).select("doc_id", "quality")
    rows = docs.withColumn("length_class", F.floor(F.log2("n_chars")))
    model = quality_classifier.fit(rows.select("doc_id", "text", "length_class").join(known, "doc_id"), "text", "quality", ["length_class"])
    return rows.withColumn("score", quality_classifier.quality_score(model, "text", ["length_class"])).drop("length_class")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: score, and 1 where it reaches the cutoff."""
    docs = _table(spark, data_dir, "documents")
    scored = with_quality(docs, _table(spark, data_dir, "labels")).select("doc_id", held_out("doc_id").alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out("doc_id")).select("doc_id", "text", "lang"), "text", "lang")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language_id.predict_language(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens: one row per piece with its place."""
    return packed(_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` and their places; the vocabulary is found by ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = docs.select("doc_id", F.explode(packing.token_pieces("text", vocabulary)).alias("p")).select("doc_id", "p.*")
    return packing.pack(pieces, "doc_id", docs.count())


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes fixed and fitted quality rules."""
    docs = _table(spark, data_dir, "documents")
    statistics = write_state(quality_rules.text_statistics(docs, "text", ["doc_id", "lang"]), "text-statistics")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = statistics.withColumn("base_failed", failed)
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    cutoffs = quality_rules.fit_cutoffs(rows.where(~F.col("base_failed")).join(labels, "doc_id"), "lang", "good")
    judged = quality_rules.apply_cutoffs(rows, cutoffs, "lang").withColumn("kept", ~F.col("base_failed") & F.col("passes"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def scan_secrets(spark: SparkSession, data_dir: str, fit_documents: int = 20_000) -> DataFrame:
    """Secrets in every document. The character models learn from about ``fit_documents`` texts."""
    docs = _table(spark, data_dir, "documents")
    ratios = secrets.fit_log_ratios(secrets.labelled_strings(bounded_sample(docs, "doc_id", fit_documents), "text"))
    found = secrets.find_secrets(docs, "text", ["doc_id"], ratios)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.span_text("base"), 256).alias("base_sha256"), secrets.span_text("spans").alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by pairs of words; the smallest id of each is kept."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), "doc_id", "text", shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and items found."""
    found = decontamination.find_benchmark_hits(_table(spark, data_dir, "documents"), "text", _table(spark, data_dir, "benchmark"), "item_id", "text")
    found = found.select("doc_id", F.col("hits").alias("f"))
    return found.select(
        "doc_id", "f.n_words", "f.n_hit", F.size("f.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("f.items", ","), 256).alias("items_sha256"), (F.col("f.n_hit") > 0).alias("contaminated"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its passages that occur elsewhere too."""
    found = repeated_passages.repeated_passages(_table(spark, data_dir, "documents"), "doc_id", "text")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "text")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by kind."""
    found = _table(spark, data_dir, "documents").select("doc_id", personal_data.personal_data("text", personal_data.train()).alias("f"))
    count = lambda kind: F.size(F.filter("f.base", lambda s: s["kind"] == personal_data.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    names = F.array(*map(F.lit, personal_data.KINDS))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("f.base"), 256).alias("base_sha256"), joined("f.spans").alias("spans"))


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return ranked_search.rank_documents(_table(spark, data_dir, "documents"), "doc_id", "text", _table(spark, data_dir, "benchmark"), "item_id", "text")


def score_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of those that are not held out (a seventh is)."""
    docs = _table(spark, data_dir, "documents")
    kept_back = held_out("doc_id", parts=7)
    model = language_model.fit(docs.where(~kept_back), "text")
    found = docs.select("doc_id", kept_back.alias("held_out"), language_model.text_scores(model, "text").alias("f"))
    return found.select("doc_id", "held_out", "f.n_tokens", "f.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "f.base_score", "f.score")
