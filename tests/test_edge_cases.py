"""Edge cases of the id rules, tag changes, provider grouping, record cutting and array
actions, on small literal rows."""

import pytest
from pyspark.sql import functions as F

from tagspark.functions import canonical_device_id, fold_lookup_key, normalize_device_id, tags_by_provider
from tagspark.operators import actions as A
from tagspark.operators import mutations as M
from tagspark.operators import profiles as P
from tagspark.operators import query as Q
from tagspark.operators import tag_records as R
from tagspark.sources.io import lookup_keys

h = "0123456789abcdef0123456789abcdef"
u = "01234567-89ab-cdef-0123-456789abcdef"
H, U = h.upper(), u.upper()

# (input, normalize_device_id, canonical key or None when dropped, folded key or None when dropped)
ID_CASES = [
    (h, h + ":didmd5", h + ":didmd5", h),
    (H, H + ":didmd5", h + ":didmd5", h),
    (u, U + ":ifa", U + ":ifa", U),
    (u[:32], u[:32], U[:32] + ":ifa", U[:32]),
    (h + "abcd", h + "abcd", h + "abcd:didmd5", h + "abcd"),
    (h + ":didmd5", h + ":didmd5", None, h + ":didmd5"),
    (U + ":ifa", U + ":ifa", None, U + ":IFA"),
    (h + " ", h + " ", None, h + " "),
    ("abc", "abc", None, None),
    ("", "", None, None),
]


def test_id_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in ID_CASES], "value string")
    got = {r.value: (r.f1, r.canon) for r in df.select(
        "value", normalize_device_id("value").alias("f1"), canonical_device_id("value").alias("canon")).collect()}
    folded = {r.value: r.key for r in lookup_keys(df).collect()}
    for raw, f1, canon, fold in ID_CASES:
        assert got[raw] == (f1, canon), raw
        assert folded.get(raw) == fold, raw


def _profiles(spark):
    return spark.createDataFrame(
        [("p1", ["a", "b"], "x"), ("p2", ["a", "a", "b", "b"], "x"), ("p3", ["b"], "x"),
         ("p4", [], "x"), ("p5", None, "x"), ("other", ["b"], "y")],
        "_id string, tags array<string>, os string",
    )


def test_add_and_remove_tags(spark):
    keys = spark.createDataFrame([(k,) for k in ("p1", "p2", "p3", "p4", "p5", "p6", "p1")], "_id string").distinct()
    for rows in (None, 100):
        added = {r["_id"]: r.tags for r in P.add_tags(_profiles(spark), keys, ["c", "b", "c"], key_rows=rows).collect()}
        assert added == {"p1": ["a", "b", "c"], "p2": ["a", "a", "b", "b", "c"], "p3": ["b", "c"],
                         "p4": ["c", "b"], "p5": ["c", "b"], "p6": ["c", "b"], "other": ["b"]}
        removed = {r["_id"]: r.tags for r in P.remove_tags(_profiles(spark), keys, ["b"], key_rows=rows).collect()}
        assert removed == {"p1": ["a"], "p2": ["a", "a"], "p3": [], "p4": [], "p5": None, "p6": None,
                           "other": ["b"]}


def test_lookup_repeats_listed_ids(spark):
    lines = spark.createDataFrame([("p1",), ("p1",), ("p5",), ("p4",), ("zz",), ("",)], "value string")
    got = sorted((r.id, r.tags) for r in P.lookup_tags(lines, _profiles(spark)).collect())
    assert got == sorted([("p1", "a,b"), ("p1", "a,b"), ("p5", None), ("p4", "")], key=repr)


@pytest.mark.parametrize("tags,want", [
    (["mh_1", "td_2", "td_2", "up_3"], {"md": ["1"], "td": ["2", "2"], "up": ["3"]}),
    (["am_1", "qx_2", "kd_3", "sz_4", "ap_5"], {"am": ["1"], "qx": ["2"], "kd": ["3"], "sz": ["4"], "ap": ["5"]}),
    (["td_a_b", "td__x"], {"td": ["a", ""]}),
    (["md_1", "TD_1", "zz_1", "_x"], {}),
    (["td", "td_", ""], {}),
    (None, {}),
])
def test_provider_grouping(spark, tags, want):
    df = spark.createDataFrame([(tags,)], "tags array<string>")
    got = df.select(tags_by_provider("tags").alias("m")).first().m
    full = {k: want.get(k, []) for k in ("md", "td", "up", "am", "qx", "kd", "sz", "ap")}
    assert got == full


def test_record_lines(spark):
    lines = spark.createDataFrame(
        [(1, '{"did":"AB:didmd5","tags":["TD_1","mh_2"]}'), (2, '{"did": "ab", "tags": ["a", "b"]}'),
         (3, '{"did":"ab","tags":[]}'), (4, "not a record")],
        "line_no long, value string",
    )
    parsed = R.parse_records(lines, keep=("line_no",))
    got = {r.line_no: (r.key, r.tags) for r in parsed.records.collect()}
    assert got == {1: ("ab:didmd5", ["td_1", "mh_2"]), 2: (" ab", ["a", " b"]), 3: ("ab", [""])}
    assert [r.line_no for r in parsed.rejects.collect()] == [4]


@pytest.mark.parametrize("action,want", [
    (lambda: A.pop("a", 1), [3, 1]),
    (lambda: A.pop("a", -1), [1, 2]),
    (lambda: A.push("a", [9], position=1), [3, 9, 1, 2]),
    (lambda: A.push("a", [9], position=-1), [3, 1, 9, 2]),
    (lambda: A.push("a", [9], position=10), [3, 1, 2, 9]),
    (lambda: A.push("a", [9], position=-10), [9, 3, 1, 2]),
    (lambda: A.push("a", [9], slice_=2), [3, 1]),
    (lambda: A.push("a", [9], slice_=-2), [2, 9]),
    (lambda: A.push("a", [9], slice_=-10), [3, 1, 2, 9]),
    (lambda: A.push("a", [9], slice_=0), []),
    (lambda: A.push("a", [9], sort=-1, slice_=2), [9, 3]),
])
def test_array_actions(spark, action, want):
    df = spark.createDataFrame([("k", [3, 1, 2])], "_id string, a array<int>")
    out = M.update_many(df, F.lit(True), [action()]).first()
    assert list(out.a) == want


def test_merge_shapes_agree_and_size_is_measured(spark):
    from tagspark.operators.merge import DEFAULT_BROADCAST_BYTES, change_set_size, merge_changes

    table = spark.createDataFrame(
        [("a", ["x"]), ("b", None), ("c", ["y", "z"])], "_id string, tags array<string>")
    changes = spark.createDataFrame(
        [("a", ["w"]), ("d", ["v", "u"]), ("e", [])], "_id string, __new array<string>")
    rows, nbytes = change_set_size(changes)
    want_bytes = sum(len(r) for r in changes.select(
        F.to_json(F.struct("_id", "__new")).alias("j")).toPandas()["j"])
    assert (rows, nbytes) == (3, want_bytes)
    assert change_set_size(changes.limit(0)) == (0, 0)

    def run(**kw):
        out = merge_changes(table, changes, "_id",
                            update={"tags": F.concat(F.coalesce("tags", F.array().cast("array<string>")), "__new")},
                            insert={"tags": F.col("__new")}, **kw)
        return sorted((r._id, tuple(r.tags) if r.tags is not None else None) for r in out.collect())

    want = [("a", ("x", "w")), ("b", None), ("c", ("y", "z")), ("d", ("v", "u")), ("e", ())]
    assert run(change_rows=rows, change_bytes=nbytes) == want
    assert run(change_rows=rows, change_bytes=DEFAULT_BROADCAST_BYTES + 1) == want
    assert run() == want


def test_rename_keeps_target_if_field_is_missing(spark):
    df = spark.createDataFrame([(1, None, "kept"), (2, "moved", "old")], "_id int, a string, b string")
    got = {r["_id"]: r.b for r in M.update_many(df, F.lit(True), [A.rename("a", "b")]).collect()}
    assert got == {1: "kept", 2: "moved"}


def test_upsert_refuses_two_changes_for_one_value(spark):
    df = spark.createDataFrame([("x", "u1", 1)], "_id string, by string, n int")
    changes = spark.createDataFrame([("u1",), ("u1",)], "by string")
    with pytest.raises(ValueError, match="u1"):
        M.upsert_by_key(df, changes, "by", [A.inc("n", 1)])


def test_rows_are_skipped_without_one_task_holding_them(spark):
    df = spark.range(1000).repartition(8)
    order = [F.col("id")]
    assert sorted(r.id for r in Q.skip_rows(df, 990, order).collect()) == list(range(990, 1000))
    top = Q.top_k(df, order, 0, skip=995)
    assert sorted((r.id, r["rank"]) for r in top.collect()) == [(k, k + 1) for k in range(995, 1000)]
    assert "SinglePartition" not in Q.skip_rows(df, 990, order)._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
