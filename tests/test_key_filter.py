"""Thinning a table by a list of keys: no match is lost and few other rows stay."""

from pyspark.sql import functions as F

from tagspark.operators import key_filter
from tagspark.operators import profiles as P
from tagspark.sources.io import read_table
from tests.conftest import rows_of_spark


def test_no_key_is_lost_and_few_others_pass(spark):
    table = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("key"), "id").union(spark.createDataFrame([(None, -1)], "key string, id long"))
    keys = table.where("id % 50 = 0 OR id = -1").select("key")
    kept = table.where(key_filter.may_be_in(keys, "key", "key"))
    assert kept.where("id % 50 = 0 OR id = -1").count() == 4001
    assert kept.count() < 4001 + 200_000 / 100
    assert table.where(key_filter.may_be_in(keys.limit(0), "key", "key")).count() == 0


def test_lookup_of_a_long_list_shuffles_fewer_profiles(spark, sf_dir):
    profiles = read_table(spark, sf_dir, "profile_store")
    lines = read_table(spark, sf_dir, "id_list_lines").where("line_no <= 40")
    keys = P.list_keys(lines)
    thinned = key_filter.thin(profiles, "_id", keys, "_id", broadcast_rows=10)
    assert thinned.count() < profiles.count() / 4
    assert rows_of_spark(P.lookup_tags(lines, thinned)) == rows_of_spark(P.lookup_tags(lines, profiles))
    assert key_filter.thin(profiles, "_id", keys, "_id") is profiles
