"""Author documents: running totals, titles and tags per author, kept current batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagspark.operators import actions as A
from tagspark.operators.mutations import upsert_by_key

AUTHOR_SCHEMA = ("_id string, by_user string, articles bigint, likes bigint, top_likes bigint, "
                 "first_title string, last_title string, tags array<string>")


def upsert_authors(authors: DataFrame, articles: DataFrame) -> DataFrame:
    """The author collection after upserting each article of a batch into its author's document.

    Articles apply by ``(created_at, _id)`` and must be newer than those of earlier batches.
    Null tags are dropped. Articles without ``by_user`` are left out.
    """
    known = articles.where(F.col("by_user").isNotNull()).select(
        "by_user", "created_at", F.col("_id").alias("article"), "title", F.col("likes").alias("own_likes"),
        F.array_compact("tags").alias("own_tags"))
    return upsert_by_key(authors, known, "by_user", [
        A.inc("articles", 1), A.inc("likes", F.coalesce("own_likes", F.lit(0))), A.max_("top_likes", F.col("own_likes")),
        A.set_on_insert("first_title", F.col("title")), A.set_("last_title", F.col("title")),
        A.add_to_set("tags", F.col("own_tags")),
    ], order=("created_at", "article"))
