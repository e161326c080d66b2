"""Tag record jobs against reference SQL, plus hand-made odd lines."""

import datetime as dt

import pytest

from tagspark.operators import tag_records as R
from tagspark.plans import record_jobs as J
from tagspark.plans import record_sql as S
from tagspark.sources.state import write_state
from tests.conftest import assert_same_rows

CASES = [
    ("parse_tag_record_lines", S.PARSE_TAG_RECORD_LINES_SQL),
    ("dedupe_tag_record_lines", S.DEDUPE_TAG_RECORD_LINES_SQL),
    ("tag_lines_per_hour", S.TAG_LINES_PER_HOUR_SQL),
    ("merge_tag_record_lines", S.MERGE_TAG_RECORD_LINES_SQL),
    ("tag_record_counts", S.TAG_RECORD_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, sql)


def test_cut_by_position(spark):
    t = dt.datetime(2026, 1, 1, 5)
    rows = [
        ("tags/2026010103/a.json", 1, '{"DID": "AB12", "tags":["td_X","up_y",]}', t),
        ("tags/2026010103/a.json", 2, '{"did":"k","tags":[]}', t),
        ("tags/2026010103/a.json", 3, "abc", t),
        ("tags/2026010103/a.json", 4, '{"tags":["a"],"did":"k"}', t),
        ("tags/2026010103/a.json", 6, '{"did","k":["a"]}', t),
        ("tags/2026010103/a.json", 5, '{"did":"k" "tags":"a"}', t),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, value string, landed_at timestamp")
    parsed = R.parse_records(lines)
    got = {r.line_no: (r.key, r.tags) for r in parsed.records.collect()}
    assert got == {1: (" ab12", ["td_x", "up_y"]), 2: ("k", [""]), 4: ("[a]", ["a"])}
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [5, 6]


def test_cut_of_missing_and_odd_lines(spark):
    """Every line over three characters is accepted or rejected, once for each copy; made-up lines."""
    texts = [None, "", "abc", "abcd", "::::", '{"did":"","tags":[,,]}', '{"did":"K","tags":["a",,"B"]}', '{"did":"K","tags":["a",,"B"]}', "]:,["]
    lines = spark.createDataFrame([(None if n == 3 else "a", n, v) for n, v in enumerate(texts)], "file_name string, line_no int, value string")
    parsed = R.parse_records(lines, keep=("file_name", "line_no"))
    records = [("a", 5, "", []), ("a", 6, "k", ["a", "", "b"]), ("a", 7, "k", ["a", "", "b"])]
    rejects = [("a", 4, "::::"), ("a", 8, "]:,["), (None, 3, "abcd")]
    for _ in range(2):
        assert sorted(map(tuple, parsed.records.collect())) == records
        assert sorted(map(tuple, parsed.rejects.collect()), key=str) == rejects
        parsed.cut.persist()
    parsed.cut.unpersist()


def test_merge_extends_lowest_id_and_inserts(spark):
    docs = spark.createDataFrame(
        [("b1", "k", ["x"]), ("a1", "k", None), ("c1", "z", ["q", "q"])],
        "_id string, did string, tags array<string>",
    )
    t1, t2 = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 2)
    lines = spark.createDataFrame(
        [
            ("tags/2026010100/b.json", 1, '{"did":"k","tags":["y","x"]}', t2),
            ("tags/2026010100/a.json", 1, '{"did":"k","tags":["x","w"]}', t1),
            ("tags/2026010100/a.json", 2, '{"did":"new","tags":["m","m","n"]}', t1),
            ("tags/2026010100/a.json", 2, '{"did":"new","tags":["m","m","n"]}', t1),
            ("tags/2026010100/a.json", 3, '{"did":"z","tags":["q"]}', t1),
        ],
        "file_name string, line_no long, value string, landed_at timestamp",
    )
    out = {r["_id"]: (r.did, r.tags) for r in J.merge_record_lines(docs, lines).collect()}
    import hashlib

    new_id = hashlib.md5(b"new").hexdigest()[:24]
    assert out == {
        "a1": ("k", ["x", "w", "y"]),
        "b1": ("k", ["x"]),
        "c1": ("z", ["q", "q"]),
        new_id: ("new", ["m", "n"]),
    }


def test_merge_reads_the_lines_once(spark, monkeypatch):
    """Rejects and new tags come from one cut of the lines, which is given up after the merge."""
    plans = {}

    def write(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return write_state(df, name)

    monkeypatch.setattr(J, "write_state", write)
    docs = spark.createDataFrame([("d", "k", ["x"])], "_id string, did string, tags array<string>")
    lines = spark.createDataFrame([("a", 1, '{"did":"k","tags":["y"]}'), ("a", 2, "bad line"), ("a", 3, None)],
                                  "file_name string, line_no int, value string")
    before = spark.sparkContext._jsc.sc().getPersistentRDDs().size()
    merged = J.merge_record_lines(docs, lines, order=("file_name", "line_no"))
    assert [tuple(r) for r in merged.collect()] == [("d", "k", ["x", "y"])]
    assert all("InMemoryTableScan" in plans[name] for name in ("record-rejects", "record-keys"))
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().size() == before
