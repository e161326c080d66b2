"""Streaming jobs stopped and restarted over hand-made landing folders."""

import datetime as dt
import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tagspark.operators import campaigns as C
from tagspark.operators import tag_records as R
from tagspark.plans.record_jobs import merge_record_lines
from tagspark.sources.state import committed_batches, write_batch_once, write_state
from tagspark.streaming import landing as L
from tests.conftest import rows_of_spark

SCHEMA = "file_name string, line_no long, value string, landed_at timestamp"


def _drop(spark, root, n, rows, when):
    """Land one file: rows written to ``root/delivery=<n>`` with ``when`` as its modification time."""
    path = os.path.join(root, f"delivery={n}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (t, t))


def _files():
    t = dt.datetime(2026, 1, 1, 0, 30)
    a = [("tags/2026010100/a.json", 1, '{"did":"k1","tags":["x","y"]}', t),
         ("tags/2026010100/a.json", 2, "bad line", t),
         ("tags/2026010100/a.json", 3, '{"did":"k2","tags":[]}', t)]
    t2 = dt.datetime(2026, 1, 1, 1, 10)
    b = [("tags/2026010101/b.json", 1, '{"did":"k1","tags":["z","x"]}', t2)]
    t3 = dt.datetime(2026, 1, 1, 4, 0)
    late = [("tags/2026010100/c.json", 1, '{"did":"k3","tags":["q"]}', t3)]
    return [(a, t), (b, t2), (late, t3), (a, t3 + dt.timedelta(seconds=5))]


def test_merge_stream_resumes_after_stop(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    docs = spark.createDataFrame([("d1", "k1", ["w"]), ("d2", "k9", None)], "_id string, did string, tags array<string>")
    files = _files()
    args = dict(out=f"{work}/docs", rejects=f"{work}/rejects", checkpoint=f"{work}/ckpt")
    for n, (rows, when) in enumerate(files[:2]):
        _drop(spark, root, n, rows, when)
    L.stream_merge_tag_records(spark, root, docs, **args)
    for n, (rows, when) in enumerate(files[2:], start=2):
        _drop(spark, root, n, rows, when)
    got = L.stream_merge_tag_records(spark, root, docs, **args)
    all_lines = spark.createDataFrame([r for rows, _ in files for r in rows], SCHEMA)
    assert rows_of_spark(got) == rows_of_spark(merge_record_lines(docs, all_lines))
    assert len(committed_batches(spark, f"{work}/docs")) == 2


def test_merge_stream_reads_each_batch_once(spark, monkeypatch):
    """Rejects and positions come from one cut of the landed lines, which is given up after the batch."""
    root, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for n, (rows, when) in enumerate(_files()):
        _drop(spark, root, n, rows, when)
    plans = []

    def write(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write_batch_once(df, *args)

    monkeypatch.setattr(L, "write_batch_once", write)
    docs = spark.createDataFrame([], "_id string, did string, tags array<string>")
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    L.stream_merge_tag_records(spark, root, docs, out=f"{work}/docs", rejects=f"{work}/rejects", checkpoint=f"{work}/ckpt")
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before


def test_backlog_of_id_lists_reads_the_profiles_once(spark):
    """Lists that wait are looked up together, and a restart looks up only those that landed since."""
    root, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    profiles = write_state(spark.createDataFrame([("k1", ["x", "y"]), ("k2", [])], "_id string, tags array<string>"), "profiles")
    args = dict(out=f"{work}/lookups", checkpoint=f"{work}/ckpt")

    def drop(names):
        lists = spark.createDataFrame([(n, i, k) for n in names for i, k in enumerate(["k1", "k2", "k3"])], L.ID_LIST_LINE_SCHEMA)
        lists.withColumn("list", F.col("list_name")).repartition("list").write.mode("append").partitionBy("list").parquet(root)

    drop([f"l{n}" for n in range(20)])
    L.stream_id_list_lookups(spark, root, profiles, **args)
    assert len(glob.glob(f"{work}/ckpt/commits/[0-9]*")) == 1
    drop(["l20"])
    got = L.stream_id_list_lookups(spark, root, profiles, **args)
    assert sorted(map(tuple, got.collect())) == sorted(
        (f"l{n}", i, k, tags) for n in range(21) for i, k, tags in [(0, "k1", "x,y"), (1, "k2", "")])


def test_hourly_stream_counts_once(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    files = _files()
    for n, (rows, when) in enumerate(files):
        _drop(spark, root, n, rows, when)
    got = L.stream_tag_lines_per_hour(spark, root, out=f"{work}/hourly", checkpoint=f"{work}/ckpt")
    lines = spark.createDataFrame([r for rows, _ in files for r in rows], SCHEMA)
    want = R.hourly_line_counts(R.dedupe_lines(lines))
    assert rows_of_spark(got) == rows_of_spark(want.select(*got.columns))
    rows = {r.hour: r for r in got.collect()}
    h0 = rows[dt.datetime(2026, 1, 1, 0)]
    assert (h0.files, h0.lines, h0.accepted, h0.rejected, h0.late_files) == (2, 4, 3, 1, 1)


def test_hourly_stream_keeps_little_state(spark):
    """What batches leave behind grows with the files, not with their lines, and repeats add no counts."""
    root, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    t = dt.datetime(2026, 1, 1, 0, 30)
    # Made-up lines; the last two numbers lie far from the others.
    rows = [("tags/2026010100/a.json", n, '{"did":"k","tags":["x"]}' if n % 2 else "bad line", t)
            for n in [*range(1, 500), 70_000, 5_000_000_000]]
    for n, part in enumerate([rows[:300], rows[200:], rows]):
        _drop(spark, root, n, part, t + dt.timedelta(minutes=n))
    got = L.stream_tag_lines_per_hour(spark, root, out=f"{work}/hourly", checkpoint=f"{work}/ckpt", files_per_batch=1)
    assert [tuple(r)[1:] for r in got.collect()] == [(1, 501, 250, 251, 0)]
    left = glob.glob(f"{work}/hourly/**/*.parquet", recursive=True)
    assert sum(pq.ParquetFile(f).metadata.num_rows for f in left) == 7


def test_batch_written_once(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    first = write_batch_once(spark.range(3), root, 7)
    again = write_batch_once(spark.range(5), root, 7)
    assert first.rsplit("/", 1)[-1] == again.rsplit("/", 1)[-1]
    assert spark.read.parquet(again).count() == 3
    assert spark.read.parquet(first).agg(F.max("id")).first()[0] == 2


def _parts(spark, root, n, rows, when):
    """Land one file as two part files."""
    path = os.path.join(root, f"delivery={n}")
    half = len(rows) // 2
    for part in (rows[half:], rows[:half]):
        if part:
            spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(path)
    t = when.replace(tzinfo=dt.timezone.utc).timestamp()
    for name in os.listdir(path):
        os.utime(os.path.join(path, name), (t, t))


def test_streams_equal_batch_for_split_short_and_very_late_files(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-")
    t = dt.datetime(2026, 1, 1, 0, 30)
    line = lambda name, n, tags, at: (f"tags/{name}", n, '{"did":"k1","tags":[%s]}' % ",".join(f'"{x}"' for x in tags), at)
    whole = [line("2026010100/a.json", n, [f"t{n}"], t) for n in range(1, 5)]
    newer = [line("2026010900/b.json", 1, ["t9"], t + dt.timedelta(days=8))]
    late = [line("2026010100/c.json", n, [f"u{n}"], t + dt.timedelta(hours=100)) for n in (1, 2)]
    invalid = [line("2026013199/d.json", 1, ["v"], t)]
    for n, rows in enumerate([whole[:2], newer, whole, late, invalid, whole]):
        _parts(spark, root, n, rows, t + dt.timedelta(minutes=n))
    lines = spark.createDataFrame(whole + newer + late + invalid, SCHEMA)
    hourly = L.stream_tag_lines_per_hour(spark, root, out=f"{work}/hourly", checkpoint=f"{work}/c1")
    assert rows_of_spark(hourly) == rows_of_spark(R.hourly_line_counts(lines))
    docs = spark.createDataFrame([("d1", "k1", ["w"])], "_id string, did string, tags array<string>")
    merged = L.stream_merge_tag_records(spark, root, docs, out=f"{work}/docs", rejects=f"{work}/rejects", checkpoint=f"{work}/c2")
    assert rows_of_spark(merged) == rows_of_spark(merge_record_lines(docs, lines))


def test_compacted_stream_reads_few_batches(spark):
    """A stream that stops and goes on equals the campaigns in one go, and compaction bounds what it reads."""
    root, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    profiles = spark.createDataFrame([(f"k{k}", ["a"], "ios") for k in range(6)], "_id string, tags array<string>, os string")
    lines = spark.createDataFrame([(f"l{k % 3}", 1 + k, f"k{k}") for k in range(8)], "list_name string, line_no long, value string")
    t = dt.datetime(2026, 1, 1)
    orders = [(n, f"l{n % 3}", "remove" if n % 4 == 3 else "add", "a,b" if n % 2 else f"t{n}", t + dt.timedelta(minutes=n)) for n in range(11)]
    for part in (orders[:6], orders[6:]):
        for order in part:
            path = os.path.join(root, f"delivery={order[0]}")
            spark.createDataFrame([order], L.CAMPAIGN_SCHEMA).coalesce(1).write.parquet(path)
            for name in os.listdir(path):
                when = order[4].replace(tzinfo=dt.timezone.utc).timestamp()
                os.utime(os.path.join(path, name), (when, when))
        got = L.stream_apply_campaigns(spark, root, profiles, lines, out=work, checkpoint=f"{work}/ckpt", files_per_batch=1, compact_every=4)
    whole = C.apply_campaigns(profiles, C.campaign_events(spark.createDataFrame(orders, L.CAMPAIGN_SCHEMA), lines))
    assert rows_of_spark(got) == rows_of_spark(whole)
    read = {f.split("attempt=")[0].removeprefix("file://").removeprefix(work) for f in L.profile_versions(spark, work).inputFiles()}
    assert read == {"/compacted/batch=7/", "/profiles/batch=8/", "/profiles/batch=9/", "/profiles/batch=10/"}
