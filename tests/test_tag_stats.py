"""Tag views and statistics against reference SQL, and the estimates against exact counts."""

import pytest

from tagspark.plans import tag_stats_jobs as J
from tagspark.plans import tag_stats_sql as S
from tests.conftest import assert_same_rows

CASES = [
    ("join_profile_tags", S.JOIN_PROFILE_TAGS_SQL),
    ("parse_profile_tags", S.PARSE_PROFILE_TAGS_SQL),
    ("profile_provider_view", S.PROFILE_PROVIDER_VIEW_SQL),
    ("unwind_profile_tags", S.UNWIND_PROFILE_TAGS_SQL),
    ("tag_frequency", S.TAG_FREQUENCY_SQL),
    ("provider_reach", S.PROVIDER_REACH_SQL),
    ("profile_tag_hygiene", S.PROFILE_TAG_HYGIENE_SQL),
    ("provider_label_audience", S.PROVIDER_LABEL_AUDIENCE_SQL),
    ("profiles_per_os", S.PROFILES_PER_OS_SQL),
    ("segment_device_ids", S.SEGMENT_DEVICE_IDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, sql)


def test_devices_per_provider_within_five_percent(spark, sf_dir, duck):
    exact = {r[0]: r[1] for r in duck.sql(S.PROVIDER_REACH_SQL).fetchall()}
    got = {r.provider: r.devices for r in J.approx_devices_per_provider(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n == 0:
            assert got[k] == 0
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_top_tags_bounds(spark, sf_dir, duck):
    n = duck.sql("SELECT count(*) FROM profile_store").fetchall()[0][0]
    counts = dict(duck.sql(
        "SELECT tag, count(DISTINCT _id) FROM (SELECT _id, unnest(tags) AS tag FROM profile_store) GROUP BY tag"
    ).fetchall())
    ranked = sorted(counts.values(), reverse=True)
    c100 = ranked[min(99, len(ranked) - 1)]
    got = {r.tag: r.est for r in J.approx_top_tags(spark, sf_dir).collect()}
    assert len(got) == min(100, len(counts))
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.01 * n
        assert counts[tag] >= c100 - 0.02 * n
    for tag, c in counts.items():
        if c > c100 + 0.02 * n:
            assert tag in got


def test_tags_per_profile_quantiles_rank_error(spark, sf_dir, duck):
    sizes = sorted(r[0] for r in duck.sql("SELECT len(tags) FROM profile_store WHERE tags IS NOT NULL").fetchall())
    m = len(sizes)
    rows = J.approx_tags_per_profile_quantiles(spark, sf_dir).collect()
    assert [r.q for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        lo = sum(1 for s in sizes if s < r.n_tags)
        hi = sum(1 for s in sizes if s <= r.n_tags)
        target = r.q * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m, (r, lo, hi, target)


def test_distinct_keys_per_list_within_three_percent(spark, sf_dir, duck):
    from tagspark.plans.profile_sql import f1

    exact = dict(duck.sql(
        f"SELECT list_name, count(DISTINCT {f1('value')}) FROM id_list_lines GROUP BY list_name"
    ).fetchall())
    got = {r.list_name: r.keys for r in J.approx_distinct_keys_per_list(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.03 * n, (k, got[k], n)
