"""Layouts that skip files, and nearest points at the date line and the poles."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tagspark.operators import query as Q
from tagspark.operators.nearest import nearest
from tagspark.plans import layout_jobs
from tagspark.sources import io, layout
from tests.conftest import rows_of_spark


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ranges_hold_equal_bytes(spark, data_root, sf):
    found = layout_jobs.balanced_key_ranges(spark, f"{data_root}/{sf}").orderBy("range_no").collect()
    sizes = {r["_id"]: sum(len((x or "").encode()) for x in [r["_id"], r.os, *(r.tags or [])]) for r in io.read_table(spark, f"{data_root}/{sf}", "profile_store").collect()}
    mean = sum(sizes.values()) / 64
    assert sum(r.profiles for r in found) == len(sizes) and sum(r["bytes"] for r in found) == sum(sizes.values())
    assert all(abs(r["bytes"] - mean) <= max(sizes.values()) for r in found) and len(found) == 64
    assert all(a.last_id < b.first_id for a, b in zip(found, found[1:]))


def test_one_file_per_range(spark, tmp_path):
    table = spark.createDataFrame([(f"k{k:03}", "x" * (k % 9) + "y" * (900 if k == 50 else 1)) for k in range(300)], "id string, v string")
    ranges = layout.write_balanced_ranges(table, str(tmp_path / "t"), "id", F.length("v"), 5).collect()
    files = layout.file_bounds(spark.read.parquet(str(tmp_path / "t")), ["id"]).collect()
    assert sorted((r.lowest_id, r.highest_id, r.rows) for r in files) == sorted((r["first"], r["last"], r["rows"]) for r in ranges)


def test_both_keys_skip_files(spark, data_root):
    written = layout_jobs.write_articles_two_keys(spark, f"{data_root}/sf0.1")
    articles = io.read_table(spark, f"{data_root}/sf0.1", "articles")
    assert rows_of_spark(written) == rows_of_spark(articles)
    files = layout.file_bounds(written, ["by_user", "created_at"]).collect()
    assert len(files) == 64 and max(f.rows for f in files) < 2 * articles.count() / 64
    for key, values in (("by_user", [r[0] for r in articles.select("by_user").distinct().collect() if r[0]]),
                        ("created_at", [r[0] for r in articles.select(F.date_trunc("day", "created_at")).distinct().collect()])):
        cut = (lambda t: t.replace(hour=0, minute=0, second=0, microsecond=0)) if key == "created_at" else (lambda t: t)
        held = [sum(cut(f[f"lowest_{key}"]) <= v <= f[f"highest_{key}"] for f in files if f[f"lowest_{key}"]) for v in values]
        assert sum(held) / len(held) < 64 / 3, key


def test_nearest_points_equal_all_distances(spark):
    rnd = random.Random(4)
    spots = [(rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for _ in range(60)]
    spots += [(s * (180 - rnd.random() / 50), rnd.uniform(-1, 1)) for s in (1, -1) for _ in range(20)]
    spots += [(rnd.uniform(-180, 180), s * (90 - rnd.random() / 50)) for s in (1, -1) for _ in range(20)]
    spots += [(10.0, 10.0)] * 5 + [(None, 1.0), (1.0, float("nan")), (0.0, 90.0)]
    rows = [(f"p{k:03}", *s) for k, s in enumerate(spots)]
    table = spark.createDataFrame(rows, "_id string, lon double, lat double")
    goals = [r for k, r in enumerate(rows) if k % 3]

    def metres(a, b):
        (lo, la), (lo2, la2) = ([math.radians(x) for x in r[1:]] for r in (a, b))
        h = math.sin((la2 - la) / 2) ** 2 + math.cos(la) * math.cos(la2) * math.sin((lo2 - lo) / 2) ** 2
        return 2 * Q.EARTH_RADIUS_M * math.asin(min(1, math.sqrt(h)))

    known = lambda rs: [r for r in rs if r[1] is not None and r[2] == r[2]]
    want = []
    for p in known(rows):
        best = sorted((round(metres(p, g), 6), g[0]) for g in known(goals) if g[0] != p[0])[:3]
        want += [(p[0], n, t, d) for n, (d, t) in enumerate(best, 1)]
    got = nearest(table, table.where(F.substring("_id", 2, 3).cast("int") % 3 != 0)).collect()
    assert [(r[0], r[1]) for r in sorted(got)] == [(w[0], w[1]) for w in sorted(want)]
    assert all(abs(g[3] - w[3]) < 1e-3 for g, w in zip(sorted(got), sorted(want)))
    assert nearest(table, table.limit(1)).count() == len(known(rows)) - 1 and nearest(table, table.limit(0)).count() == 0


def test_collections_are_read_by_name_or_folder(spark, tmp_path):
    table = spark.createDataFrame([("a", 0.5), ("a", 0.25), (None, None)], "k string, v double")
    table.write.parquet(str(tmp_path / "c"))
    table.createOrReplaceTempView("some_collection")
    assert rows_of_spark(io.scan_collection(spark, str(tmp_path / "c"))) == rows_of_spark(io.scan_collection(spark, "some_collection")) == rows_of_spark(table)
    assert rows_of_spark(Q.group_sum(table, "k", {"v": "v", "n": 1, "half": 0.5})) == sorted([("a", 0.75, 2, 1.0), (None, 0.0, 1, 0.5)], key=repr)
