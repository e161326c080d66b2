"""Jobs over the knowledge-base articles and the places table: projections, filters,
lookups, counts, grouping, sorts, pages, distance, and every kind of table change.

Tables: ``articles (_id, title, description, by_user, url, tags, likes, created_at)``,
``places (_id, name, kind, lon, lat)``, ``profile_store (_id, tags, os)``.

Each change job returns the whole new table; write it with
:func:`tagspark.sources.state.write_state` to keep it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagspark.operators import actions as A
from tagspark.operators import mutations as M
from tagspark.operators import query as Q
from tagspark.operators.nearest import nearest
from tagspark.operators.profiles import assert_new_keys
from tagspark.sources.io import read_table
from tagspark.sources.state import write_state

# The author most changes below target, and a key no article has, to show an insert.
HOT_AUTHOR = "editor_hot"
ABSENT_AUTHOR = "author_absent_0001"
UPSERT_KEYS = (HOT_AUTHOR, ABSENT_AUTHOR)
# The fixed "now" of the current-date update, so runs are repeatable.
FIXED_NOW = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
# Example lookup parameters.
EXAMPLE_OBJECT_ID = "6955BFC8E5C93908322A3569"
EXAMPLE_PROFILE_ID = "000D80C3-B5F4-BB3B-77B1-B685AF62585B:ifa"


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles")


def _hot() -> F.Column:
    return F.col("by_user") == F.lit(HOT_AUTHOR)


# --- projections and filters ---------------------------------------------------------------

def project_article_fields(spark: SparkSession, data_dir: str, fields=("title", "likes"),
                           keep_key: bool = False) -> DataFrame:
    """Chosen article fields only, the key dropped unless asked for."""
    return Q.project_fields(_articles(spark, data_dir), list(fields), keep_key=keep_key)


def project_article_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, renamed author, a popularity flag, the tag count and a nested link record."""
    return Q.project_computed(_articles(spark, data_dir), {
        "_id": "_id",
        "author": "by_user",
        "popular": F.col("likes") >= 100,
        "n_tags": F.size("tags"),
        "meta": F.struct("url", "created_at"),
    })


def articles_by_likes_range(spark: SparkSession, data_dir: str, gt: int = 100, lte: int = 1000) -> DataFrame:
    """Articles with ``gt < likes <= lte``."""
    return Q.filter_range(_articles(spark, data_dir), "likes", gt=gt, lte=lte)


def filter_articles_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles of the hot author with at least 10 likes or one exact title."""
    p = _hot() & ((F.col("likes") >= 10) | (F.col("title") == "Index tuning"))
    return Q.filter_where(_articles(spark, data_dir), p)


def find_article_by_object_id(spark: SparkSession, data_dir: str, object_id: str = EXAMPLE_OBJECT_ID) -> DataFrame:
    """The article with this object id (any case), or nothing for a malformed id."""
    return Q.find_by_object_id(_articles(spark, data_dir), object_id)


def find_profile_by_id(spark: SparkSession, data_dir: str, profile_id: str = EXAMPLE_PROFILE_ID) -> DataFrame:
    """Key and tags of the profile with exactly this key."""
    return Q.find_by_id(read_table(spark, data_dir, "profile_store"), profile_id, fields=["tags"])


def profiles_with_tag(spark: SparkSession, data_dir: str, tag: str = "mh_game") -> DataFrame:
    """Profiles whose tags hold ``tag`` exactly."""
    return Q.filter_eq(read_table(spark, data_dir, "profile_store"), "tags", tag)


# --- counts and grouping --------------------------------------------------------------------

def count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile count, those on ``ios`` and those with an empty tag list, in one pass."""
    return Q.count_documents(
        read_table(spark, data_dir, "profile_store"),
        matching=F.col("os") == "ios",
        empty_tags=F.size("tags") == 0,
    )


def count_stage(spark: SparkSession, data_dir: str, min_likes: int = 100) -> DataFrame:
    """Count of articles with more than ``min_likes`` likes, or no row if none."""
    return Q.count_stage(Q.filter_range(_articles(spark, data_dir), "likes", gt=min_likes), "n")


def articles_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and total likes per author."""
    return Q.group_sum(_articles(spark, data_dir), "by_user", {"num_tutorial": 1, "total_likes": "likes"})


def top_authors_by_likes(spark: SparkSession, data_dir: str, min_likes: int = 10, k: int = 10) -> DataFrame:
    """Match, unwind tags, group by author, then the ``k`` authors with the most likes."""
    grouped = Q.aggregate_pipeline(_articles(spark, data_dir), [
        lambda d: Q.filter_range(d, "likes", gte=min_likes),
        lambda d: Q.unwind(d, "tags"),
        lambda d: Q.group_sum(d, "by_user", {"tagged": 1, "likes_sum": "likes"}),
    ])
    top = Q.top_k(grouped, Q.order_by([("likes_sum", -1), ("_id", 1)]), k, name="rank")
    return top.select("rank", "_id", "tagged", "likes_sum")


# --- sorts and pages ---------------------------------------------------------------------------

def sort_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article with its position by author, then likes descending, then key."""
    ranked = Q.with_position(_articles(spark, data_dir).select("_id", "by_user", "likes"),
                             Q.order_by([("by_user", 1), ("likes", -1)]))
    return ranked.select("pos", "_id", "by_user", "likes")


def top_articles_by_likes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most-liked articles."""
    top = Q.top_k(_articles(spark, data_dir).select("_id", "title", "likes"),
                  Q.order_by([("likes", -1)]), k, name="rank")
    return top.select("rank", "_id", "title", "likes")


def skip_articles(spark: SparkSession, data_dir: str, skip: int = 1000) -> DataFrame:
    """Every article after the first ``skip`` by creation time, with its position."""
    if skip < 0:
        raise ValueError("skip must not be negative")
    ranked = Q.with_position(_articles(spark, data_dir).select("_id", "created_at"),
                             Q.order_by([("created_at", 1)]))
    return ranked.where(F.col("pos") > skip).select("pos", "_id", "created_at")


def paginate_articles(spark: SparkSession, data_dir: str, page_no: int = 3, page_size: int = 50) -> DataFrame:
    """Page ``page_no`` of the articles with likes, by likes descending."""
    page = Q.paginate(_articles(spark, data_dir).select("_id", "likes"), Q.order_by([("likes", -1)]),
                      page_no, page_size, where=F.col("likes").isNotNull())
    return page.select("pos", "_id", "likes")


def places_near_point(spark: SparkSession, data_dir: str, lon: float = 116.4, lat: float = 39.9,
                      radius_m: float = 50_000.0) -> DataFrame:
    """Places within ``radius_m`` of the point, nearest first."""
    near = Q.geo_near(read_table(spark, data_dir, "places").select("_id", "name", "lon", "lat"),
                      lon, lat, max_distance_m=radius_m)
    return near.select("rank", "_id", "name", "distance_m")


def collection_stats(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Rows and document bytes per hash bucket of the profile key."""
    return Q.collection_stats(read_table(spark, data_dir, "profile_store"), buckets=buckets)


# --- changes -----------------------------------------------------------------------------------

def insert_article_batch(articles: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch of new articles after checking its keys, and write the new table."""
    assert_new_keys(articles, batch)
    return write_state(M.insert_many(articles, batch), "articles-inserted")


def save_article_batch(articles: DataFrame, batch: DataFrame) -> DataFrame:
    """Save whole articles and write the new table; one without a key gets it from its url."""
    return write_state(M.save_replace(articles, batch, id_from="url").select(articles.columns), "articles-saved")


def likes_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and likes per tag, where an article shares its likes equally among its tags."""
    own = F.array_compact(F.array_distinct("tags"))
    parts = _articles(spark, data_dir).where("likes IS NOT NULL").select(
        F.explode(own).alias("tag"), (F.col("likes") / F.size(own)).alias("part"))
    return Q.group_sum(parts, "tag", {"articles": 1, "likes": "part"}).withColumnRenamed("_id", "tag")


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest stations of every place."""
    places = read_table(spark, data_dir, "places")
    return nearest(places, places.where("kind = 'station'")).withColumnRenamed("target", "station_id")


def update_many_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article of the hot author gets one more like and the title ``Reviewed``."""
    return M.update_many(_articles(spark, data_dir), _hot(),
                         [A.inc("likes", 1), A.set_("title", "Reviewed")])


def update_one_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hot-author article without likes gets 0 likes."""
    return M.update_one(_articles(spark, data_dir), _hot() & F.col("likes").isNull(),
                        [A.set_("likes", 0)])


def _keys(spark: SparkSession, values=UPSERT_KEYS) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], "by_user string")


def upsert_article_by_user(spark: SparkSession, data_dir: str, keys=UPSERT_KEYS) -> DataFrame:
    """Pin the first article of each author, or insert a pinned article for an unknown one."""
    return M.upsert_by_key(_articles(spark, data_dir), _keys(spark, keys), "by_user",
                           [A.set_("title", "Pinned")], change_rows=len(keys))


def upsert_each_article_tags(spark: SparkSession, data_dir: str, keys=UPSERT_KEYS,
                             tags=("pinned", "ops", "pinned")) -> DataFrame:
    """Add several tags to the first article of each author, or insert an article."""
    return M.upsert_by_key(_articles(spark, data_dir), _keys(spark, keys), "by_user",
                           [A.add_to_set("tags", list(tags))], change_rows=len(keys))


def delete_articles_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles left after deleting those with fewer than one like."""
    return M.delete_many(_articles(spark, data_dir), F.col("likes") < 1)


def delete_one_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles left after deleting the first one of the hot author."""
    return M.delete_one(_articles(spark, data_dir), _hot())


def _update_hot(spark: SparkSession, data_dir: str, actions, fields) -> DataFrame:
    return M.update_many(_articles(spark, data_dir), _hot(), actions).select("_id", *fields)


def update_current_date(spark: SparkSession, data_dir: str, now: dt.datetime = FIXED_NOW) -> DataFrame:
    return _update_hot(spark, data_dir, [A.current_date("created_at", now)], ["created_at"])


def update_inc_likes(spark: SparkSession, data_dir: str, amount: int = 5) -> DataFrame:
    return _update_hot(spark, data_dir, [A.inc("likes", amount)], ["likes"])


def update_min_likes(spark: SparkSession, data_dir: str, bound: int = 10) -> DataFrame:
    return _update_hot(spark, data_dir, [A.min_("likes", bound)], ["likes"])


def update_max_likes(spark: SparkSession, data_dir: str, bound: int = 10) -> DataFrame:
    return _update_hot(spark, data_dir, [A.max_("likes", bound)], ["likes"])


def update_mul_likes(spark: SparkSession, data_dir: str, factor: int = 3) -> DataFrame:
    return _update_hot(spark, data_dir, [A.mul("likes", factor)], ["likes"])


def update_rename_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return _update_hot(spark, data_dir, [A.rename("description", "summary")], ["description", "summary"])


def update_set_field(spark: SparkSession, data_dir: str, title: str = "Pinned") -> DataFrame:
    return _update_hot(spark, data_dir, [A.set_("title", title)], ["title"])


def update_set_on_insert(spark: SparkSession, data_dir: str, keys=UPSERT_KEYS) -> DataFrame:
    """Upsert by author: pin the title; only an inserted article starts at 0 likes."""
    new = M.upsert_by_key(_articles(spark, data_dir), _keys(spark, keys), "by_user",
                          [A.set_("title", "Pinned"), A.set_on_insert("likes", 0)], change_rows=len(keys))
    return new.select("_id", "by_user", "title", "likes")


def update_unset_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return _update_hot(spark, data_dir, [A.unset("description")], ["description"])


def update_add_to_set(spark: SparkSession, data_dir: str, tag: str = "pinned") -> DataFrame:
    return _update_hot(spark, data_dir, [A.add_to_set("tags", [tag])], ["tags"])


def update_pop(spark: SparkSession, data_dir: str, side: int = 1) -> DataFrame:
    return _update_hot(spark, data_dir, [A.pop("tags", side)], ["tags"])


def update_pull(spark: SparkSession, data_dir: str, tag: str = "ops") -> DataFrame:
    return _update_hot(spark, data_dir, [A.pull("tags", tag)], ["tags"])


def update_pull_all(spark: SparkSession, data_dir: str, tags=("ops", "db")) -> DataFrame:
    return _update_hot(spark, data_dir, [A.pull_all("tags", list(tags))], ["tags"])


def update_push(spark: SparkSession, data_dir: str, tag: str = "pinned") -> DataFrame:
    return _update_hot(spark, data_dir, [A.push("tags", [tag])], ["tags"])


def update_push_position(spark: SparkSession, data_dir: str, values=("x", "y"), position: int = 1) -> DataFrame:
    return _update_hot(spark, data_dir, [A.push("tags", list(values), position=position)], ["tags"])


def update_push_slice(spark: SparkSession, data_dir: str, tag: str = "pinned", keep: int = -3) -> DataFrame:
    return _update_hot(spark, data_dir, [A.push("tags", [tag], slice_=keep)], ["tags"])


def update_push_sort(spark: SparkSession, data_dir: str, tag: str = "pinned", keep: int = 3) -> DataFrame:
    return _update_hot(spark, data_dir, [A.push("tags", [tag], sort=1, slice_=keep)], ["tags"])
