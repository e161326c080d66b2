"""Exports, document texts and table rewrites: exact round trips and file layout checks."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagspark.plans import layout_jobs as J
from tagspark.plans import layout_sql as S
from tagspark.sources.io import PROFILE_SCHEMA, read_table
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    ("export_profiles_csv", S.EXPORT_PROFILES_CSV_SQL),
    ("write_profiles_hash_partitioned", S.WRITE_PROFILES_HASH_PARTITIONED_SQL),
    ("write_profiles_range_partitioned", S.WRITE_PROFILES_RANGE_PARTITIONED_SQL),
    ("write_profiles_compressed", S.WRITE_PROFILES_COMPRESSED_SQL),
    ("write_articles_sorted", S.WRITE_ARTICLES_SORTED_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, sql)


@pytest.fixture(scope="module")
def profiles(spark, sf_dir):
    return read_table(spark, sf_dir, "profile_store")


def test_documents_round_trip(spark, sf_dir, profiles):
    docs = J.profile_documents_json(spark, sf_dir)
    assert docs.where(F.col("doc").contains(":null")).count() == 0
    back = J.parse_profile_texts(docs)
    assert rows_of_spark(back) == rows_of_spark(profiles)


def test_parse_odd_texts(spark):
    # Made-up texts: a missing key, a non-object and a broken object.
    texts = spark.createDataFrame([('{"_id":"a","os":"x"}',), ("[1,2]",), ("{oops",)], "doc string")
    rows = [tuple(r) for r in J.parse_profile_texts(texts).collect()]
    assert sorted(rows, key=repr) == sorted([("a", None, "x"), (None, None, None), (None, None, None)], key=repr)


def test_json_export_round_trip(spark, sf_dir, profiles):
    lines = J.export_profiles_json(spark, sf_dir)
    assert lines.count() == profiles.count()
    back = J.parse_profile_texts(lines.select(F.col("line").alias("doc")))
    assert rows_of_spark(back) == rows_of_spark(profiles)


def _files(df):
    return sorted({r.f for r in df.select(F.input_file_name().alias("f")).collect()})


def _local(path):
    return path.replace("file://", "").replace("file:", "")


def test_hash_buckets_hold_one_hash_each_sorted(spark, sf_dir):
    table = J.write_profiles_hash_partitioned(spark, sf_dir, buckets=8)
    per_file = table.select(
        F.input_file_name().alias("f"), "_id", F.pmod(F.hash("_id"), F.lit(8)).alias("b")
    ).groupBy("f").agg(F.countDistinct("b").alias("nb"), F.collect_list("_id").alias("ids"))
    rows = per_file.collect()
    assert rows and all(r.nb == 1 for r in rows)
    for r in rows:
        ids = [x for x in pq.read_table(_local(r.f), columns=["_id"]).column("_id").to_pylist()]
        assert ids == sorted(ids)


def test_range_files_disjoint_and_sorted(spark, sf_dir):
    table = J.write_profiles_range_partitioned(spark, sf_dir, files=8)
    ranges = []
    for f in _files(table):
        ids = pq.read_table(_local(f), columns=["_id"]).column("_id").to_pylist()
        if ids:
            b = [x.encode() for x in ids]
            assert b == sorted(b)
            ranges.append((b[0], b[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))


def test_sorted_articles_files(spark, sf_dir):
    table = J.write_articles_sorted(spark, sf_dir)
    for f in _files(table):
        t = pq.read_table(_local(f), columns=["title", "likes", "_id"]).to_pylist()
        keys = [((r["title"] is not None), r["title"] or "", -(r["likes"] if r["likes"] is not None else -10**18),
                 r["_id"]) for r in t]
        assert keys == sorted(keys)
        meta = pq.ParquetFile(_local(f)).metadata
        assert meta.row_group(0).column(0).is_stats_set if meta.num_row_groups else True


@pytest.mark.parametrize("codec,name", [("snappy", "SNAPPY"), ("zlib", "GZIP")])
def test_codec_on_every_chunk(spark, sf_dir, profiles, codec, name):
    table = J.write_profiles_compressed(spark, sf_dir, codec=codec)
    assert rows_of_spark(table) == rows_of_spark(profiles)
    for f in _files(table):
        meta = pq.ParquetFile(_local(f)).metadata
        for g in range(meta.num_row_groups):
            for c in range(meta.num_columns):
                assert meta.row_group(g).column(c).compression == name
