"""Tag history, frequent tag sets, bucket reads and compacted streams on small and usual tables."""

from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from tagspark.operators import campaigns as C
from tagspark.operators import profile_tables as T
from tagspark.plans import campaign_jobs
from tagspark.sources import io
from tagspark.sources.io import read_table
from tests.conftest import rows_of_spark


def test_history_ends_in_the_final_tags(spark, sf_dir):
    history = campaign_jobs.profile_tag_history(spark, sf_dir)
    final = campaign_jobs.apply_tag_campaigns(spark, sf_dir).select("_id", F.explode(F.array_compact(F.array_distinct("tags"))).alias("tag"))
    assert rows_of_spark(history.where("removed_by IS NULL").select("_id", "tag")) == rows_of_spark(final)
    assert history.groupBy("_id", "tag", "added_by").count().where("count > 1").count() == 0


def test_history_of_one_tag(spark):
    profiles = spark.createDataFrame([("d", ["a", None, "a"]), ("e", None)], "_id string, tags array<string>")
    order = "_id string, action string, ord struct<issued_at:int,campaign_id:int>, pieces array<string>"
    steps = ["add", "remove", "remove", "add", "add", "remove", "add"]
    events = spark.createDataFrame([("d", s, (n, 10 + n), ["a"]) for n, s in enumerate(steps)] + [("e", "remove", (0, 10), ["a"]), ("e", "add", (3, 13), [""])], order)
    got = {tuple(r) for r in C.tag_history(profiles, events).collect()}
    assert got == {("d", "a", None, None, 11, 1), ("d", "a", 13, 3, 15, 5), ("d", "a", 16, 6, None, None), ("e", "", 13, 3, None, None)}


def test_frequent_sets_equal_counting(spark, sf_dir):
    profiles = read_table(spark, sf_dir, "profile_store")
    got = {tuple(r.tags): (r.profiles, r.share) for r in T.frequent_sets(profiles).collect()}
    held = [sorted({t for t in r.tags or [] if t is not None}, key=str.encode) for r in profiles.collect()]
    single = Counter(t for tags in held for t in tags)
    frequent = {t for t, n in single.items() if 100 * n >= len(held)}
    counts = Counter(c for tags in held for k in (1, 2, 3) for c in combinations([t for t in tags if t in frequent], k))
    want = {c: (n, n / len(held)) for c, n in counts.items() if 100 * n >= len(held)}
    assert {c: v for c, v in got.items() if len(c) <= 3} == want and want
    assert T.frequent_sets(profiles.limit(0)).count() == 0


def test_only_the_buckets_of_the_keys_are_read(spark, tmp_path):
    table = spark.range(2000).select(F.concat(F.lit("k"), "id").alias("_id"), "id")
    io.write_hash_partitioned(table, "some_profiles", buckets=16, path=str(tmp_path / "t"))
    keys = spark.createDataFrame([("k5",), ("k77",), ("none",)], "_id string")
    some = io.read_key_buckets(spark, "some_profiles", keys)
    assert len(some.inputFiles()) <= 3 < len(spark.table("some_profiles").inputFiles())
    assert rows_of_spark(some.join(keys, "_id")) == [("k5", 5), ("k77", 77)]
    spark.sql("DROP TABLE some_profiles")
