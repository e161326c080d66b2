"""A batch of several changes to one key against the same changes applied one by one."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tagspark.operators import actions as A
from tagspark.operators import mutations as M
from tests.conftest import rows_of_spark

SCHEMA = ("_id string, by string, n long, low long, high long, times long, moved string, said string, "
          "gone string, seen timestamp, own array<string>, cut array<string>, less array<string>, none array<string>, "
          "more array<string>, top array<string>")
CHANGES = "by string, at int, amount long, word string, words array<string>, day timestamp"

def folding():
    return [
        A.inc("n", F.col("amount")), A.min_("low", F.col("amount")), A.max_("high", F.col("amount")),
        A.mul("times", F.col("amount")), A.rename("moved", "new_name"), A.set_("said", F.col("word")),
        A.set_on_insert("first_said", F.col("word")), A.unset("gone"), A.current_date("seen", F.col("day")),
        A.add_to_set("own", F.col("words")), A.pop("cut"), A.pull("less", F.col("word")),
        A.pull_all("none", F.col("words")), A.push("more", F.col("words"), slice_=-4),
        A.push("top", F.col("words"), sort=1, slice_=3),
    ]


def replayed():
    """A place in the array, and fields with several actions, so changes have to be replayed."""
    return [
        A.push("more", F.col("words"), position=1), A.push("own", ["x"], position=-1), A.inc("n", F.col("amount")),
        A.mul("n", 2), A.rename("moved", "said"), A.set_on_insert("moved", F.col("word")), A.set_on_insert("low", 7), A.pop("cut", -1),
    ]


def _some(rnd, length=6):
    return rnd.choice([None, [rnd.choice(["a", "b", "c", "d", None]) for _ in range(rnd.randrange(length))]])


@pytest.mark.parametrize("actions", [folding, replayed])
@pytest.mark.parametrize("seed", [1, 2])
def test_batch_equals_one_by_one(spark, actions, seed):
    rnd = random.Random(seed)
    number = lambda: rnd.choice([None, *range(-3, 5)])
    word = lambda: rnd.choice([None, "a", "b", "c"])
    day = lambda: dt.datetime(2026, 1, rnd.randrange(1, 29))
    table = spark.createDataFrame(
        [(f"{k}", f"k{k % 7}", *(number() for _ in range(4)), word(), word(), word(), day(), *(_some(rnd) for _ in range(6)))
         for k in range(12)], SCHEMA)
    # Keys 0 to 6 are stored, 7 to 9 are not; one key has most of the changes.
    keys = [rnd.choice([0, 0, 0, *range(10)]) for _ in range(30)]
    rows = [(f"k{k}", at, number(), word(), _some(rnd, 4), day()) for at, k in enumerate(keys)]
    batch = M.upsert_by_key(table, spark.createDataFrame(rows, CHANGES), "by", actions(), order=["at"])
    single = table
    # The first change of every key, then the second, and so on.
    for turn in range(max(keys.count(k) for k in keys)):
        now = [r for i, r in enumerate(rows) if keys[:i].count(keys[i]) == turn]
        single = M.upsert_by_key(single, spark.createDataFrame(now, CHANGES), "by", actions()).checkpoint()
    assert batch.columns == single.columns
    assert rows_of_spark(batch) == rows_of_spark(single)
