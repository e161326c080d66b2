"""Properties of the id rule and the tag changes over generated profiles."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagspark.functions import normalize_device_id
from tagspark.operators import profiles as P

TAG = st.sampled_from(["a", "b", "c", "td_x", "mh_y", ""])
ID = st.sampled_from(["k1", "k2", "k3", "k4", "a" * 32, "01234567-89ab-cdef-0123-456789abcdef"])
PROFILES = st.dictionaries(ID, st.one_of(st.none(), st.lists(TAG, max_size=5)), max_size=5)
KEYS = st.lists(ID, max_size=4, unique=True)
PIECES = st.lists(TAG, min_size=0, max_size=3)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, profiles):
    return spark.createDataFrame([(k, v, None) for k, v in profiles.items()], "_id string, tags array<string>, os string")


def _rows(df):
    return sorted((r["_id"], None if r.tags is None else tuple(r.tags)) for r in df.collect())


@SETTINGS
@given(st.lists(st.text(alphabet="0123456789abcdefABCDEF-:", max_size=40), max_size=6))
def test_normalize_is_idempotent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    once = df.select(normalize_device_id("v").alias("v"))
    twice = once.select(normalize_device_id("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


@SETTINGS
@given(PROFILES, KEYS, PIECES)
def test_add_is_idempotent_keeps_keys_unique_and_others_unchanged(spark, profiles, keys, pieces):
    table = _df(spark, profiles)
    k = spark.createDataFrame([(x,) for x in keys], "_id string")
    once = P.add_tags(table, k, pieces, key_rows=len(keys))
    twice = P.add_tags(once, k, pieces, key_rows=len(keys))
    assert _rows(once) == _rows(twice)
    ids = [r["_id"] for r in once.collect()]
    assert len(ids) == len(set(ids)) == len(set(profiles) | set(keys))
    untouched = {i: v for i, v in profiles.items() if i not in keys}
    got = dict(_rows(once))
    assert all(got[i] == (None if v is None else tuple(v)) for i, v in untouched.items())


@SETTINGS
@given(PROFILES, KEYS, PIECES)
def test_remove_is_idempotent_and_strategy_free(spark, profiles, keys, pieces):
    table = _df(spark, profiles)
    k = spark.createDataFrame([(x,) for x in keys], "_id string")
    small = P.remove_tags(table, k, pieces, key_rows=len(keys))
    large = P.remove_tags(table.repartition(3), k, pieces, key_rows=None)
    assert _rows(small) == _rows(large)
    assert _rows(P.remove_tags(small, k, pieces, key_rows=len(keys))) == _rows(small)


def test_pages_concatenate_to_the_full_order(spark, sf_dir):
    from pyspark.sql import functions as F

    from tagspark.operators import query as Q
    from tagspark.sources.io import read_table

    articles = read_table(spark, sf_dir, "articles").select("_id", "likes")
    order = Q.order_by([("likes", -1)])
    full = [(r["_id"], r.pos) for r in Q.with_position(articles, order).orderBy("pos").collect()]
    size = 97
    pages = []
    for no in range((len(full) + size - 1) // size + 1):
        pages += [(r["_id"], r.pos) for r in Q.paginate(articles, order, no, size).orderBy("pos").collect()]
    assert pages == full
    assert Q.paginate(articles, order, 0, 5, where=F.lit(False)).count() == 0


def test_first_match_and_misses_split_the_keys(spark, sf_dir):
    from tagspark.sources.io import lookup_keys, read_table

    keys = lookup_keys(read_table(spark, sf_dir, "id_list_lines")).select("key")
    docs = read_table(spark, sf_dir, "tag_docs")
    hits = P.first_by_key(keys, docs).count()
    misses = P.key_misses(keys, docs).count()
    assert hits + misses == keys.count()
    assert P.first_by_key(keys.repartition(5), docs.repartition(3)).count() == hits
