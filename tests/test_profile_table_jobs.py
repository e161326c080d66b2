"""Profile table jobs against their reference SQL, and the laws that tie their results together."""

import pytest

from tagspark.operators.authors import AUTHOR_SCHEMA, upsert_authors
from tagspark.plans import profile_table_jobs as J
from tagspark.plans import profile_table_sql as S
from tagspark.sources.io import read_table
from tests.conftest import assert_same_rows, rows_of_spark

JOBS = ["profile_table_diff", "save_latest_profiles", "unify_device_profiles", "audience_tag_lift",
        "upsert_author_documents", "lookalike_profiles", "erase_devices"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf_dir, duck, name):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, getattr(S, name.upper() + "_SQL"))


def test_author_batches_equal_one_batch(spark, sf_dir):
    articles = read_table(spark, sf_dir, "articles")
    none = spark.createDataFrame([], AUTHOR_SCHEMA)
    cut = "created_at < timestamp'2026-02-01'"
    twice = upsert_authors(upsert_authors(none, articles.where(cut)), articles.where(f"NOT {cut}"))
    assert rows_of_spark(twice) == rows_of_spark(upsert_authors(none, articles))


def test_retag_text_files(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"K1\r\nK2\n\nK1\r NEW\n")
    profiles = spark.createDataFrame([("K1", ["x", "b", "x"], "ios"), ("K2", None, None), ("K3", ["x"], None)],
                                     "_id string, tags array<string>, os string")
    got = J.retag_id_files(spark, profiles, str(tmp_path), remove=["x"], add=["x", "y"])
    assert rows_of_spark(got) == sorted([("K1", "b,x,y"), ("K1", "b,x,y"), ("K2", "x,y"), (" NEW", "x,y")], key=repr)
