"""Keys with few rows and busy ones are grouped in different ways, with the same results."""

import datetime as dt

from tagspark.operators import campaigns as C
from tagspark.operators import tag_records as R
from tagspark.operators.busy_keys import split_busy
from tests.conftest import rows_of_spark

T = dt.datetime(2026, 1, 1)


def test_split_keeps_every_row_once(spark):
    rows = spark.createDataFrame([("a", n) for n in range(5)] + [("b", 9), (None, 1)], "key string, n int")
    few, many = split_busy(rows, "key", busy_rows=3)
    assert rows_of_spark(few) == [("b", 9), (None, 1)]
    assert rows_of_spark(many) == [("a", n) for n in range(5)]


def test_new_tags_of_busy_keys(spark):
    records = spark.createDataFrame(
        [("a", ["y", "x"], 2), ("a", ["z", "y"], 1), ("a", ["x", "w"], 3), ("b", ["q", "q"], 4), ("c", [], 5), ("d", None, 6)],
        "key string, tags array<string>, line_no long")
    want = [("a", ("z", "y", "x", "w")), ("b", ("q",)), ("c", ()), ("d", ())]
    for busy_rows in (0, 2, 100):
        assert rows_of_spark(R.new_tags_per_key(records, ("line_no",), busy_rows)) == want


def test_changes_of_busy_devices(spark):
    # Each device is changed in a different order of the same made-up campaigns.
    steps = [("add", ["a", "b"]), ("remove", ["a", "s"]), ("add", ["c", "a", "s"]), ("remove", ["b"]), ("add", ["b", "a"]), ("remove", [])]
    events = spark.createDataFrame(
        [(f"k{k}", (T + dt.timedelta(minutes=(n * (k + 1)) % 7), n), *step) for k in range(6) for n, step in enumerate(steps) if n >= k // 2]
        + [("k9", (T, 1), "remove", ["a"])],
        "_id string, ord struct<issued_at: timestamp, campaign_id: long>, action string, pieces array<string>")
    profiles = spark.createDataFrame([(f"k{k}", ["s", "a", "s"] if k % 2 else None, "ios") for k in range(3)], "_id string, tags array<string>, os string")
    one_by_one, by_tag = (rows_of_spark(C.apply_campaign_changes(profiles, C.campaign_changes(events, n))) for n in (100, 0))
    assert one_by_one == by_tag and len(by_tag) == 7
