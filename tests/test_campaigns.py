"""Campaign jobs against a one-campaign-at-a-time Python replay, on real and hand-made rows."""

import datetime as dt

import pytest

from tagspark.operators import campaigns as C
from tagspark.plans import campaign_jobs as J
from tagspark.sources.io import read_table


def f1(v):
    if "-" in v and len(v) == 36:
        return v.upper() + ":ifa"
    if "-" not in v and len(v) == 32:
        return v + ":didmd5"
    return v


def pieces(text):
    p = text.split(",") if text is not None else []
    while p and p[-1] == "":
        p.pop()
    return list(dict.fromkeys(p))


def replay(profiles, lines, campaigns):
    """Apply campaigns one by one; return the final table, the get answers and the audit."""
    state = {r["_id"]: [None if r["tags"] is None else list(r["tags"]), r["os"]] for r in profiles}
    by_list = {}
    for r in lines:
        by_list.setdefault(r["list_name"], []).append(r)
    answers, audit = [], []
    for c in sorted(campaigns, key=lambda c: (c["issued_at"], c["campaign_id"])):
        rows = by_list.get(c["list_name"], [])
        keys = list(dict.fromkeys(f1(r["value"]) for r in rows))
        t = pieces(c["tags"])
        matched = [k for k in keys if k in state]
        held = {k: list(state[k][0] or []) for k in matched}
        if c["action"] == "add":
            for k in keys:
                if k in state:
                    cur = state[k][0] or []
                    state[k][0] = cur + [x for x in t if x not in cur]
                else:
                    state[k] = [list(t), None]
        elif c["action"] == "remove":
            for k in keys:
                if k in state:
                    if state[k][0] is not None:
                        state[k][0] = [x for x in state[k][0] if x not in t]
                else:
                    state[k] = [None, None]
        else:
            for r in rows:
                k = f1(r["value"])
                if r["value"] != "" and k in state:
                    tags = state[k][0]
                    answers.append((c["campaign_id"], r["value"], None if tags is None else ",".join(tags)))
        change = c["action"] != "get"
        after = {k: state[k][0] or [] for k in keys if k in state}
        grown = sum(max(len(v) - len(held.get(k, [])), 0) for k, v in after.items())
        shrunk = sum(max(len(held[k]) - len(after[k]), 0) for k in matched)
        audit.append((c["campaign_id"], c["action"], len(matched), change * (len(keys) - len(matched)), grown, shrunk))
    final = sorted((k, tuple(v[0]) if v[0] is not None else None, v[1]) for k, v in state.items())
    return final, sorted(answers, key=repr), sorted(audit)


def table_rows(df):
    return sorted((r["_id"], tuple(r["tags"]) if r["tags"] is not None else None, r["os"]) for r in df.collect())


@pytest.fixture(scope="module")
def real(spark, data_root):
    out = {}
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        d = f"{data_root}/{sf}"
        tabs = [read_table(spark, d, t) for t in ("profile_store", "id_list_lines", "tag_campaigns")]
        out[sf] = (d, replay(*[t.collect() for t in tabs]))
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_apply_matches_replay(spark, real, sf):
    d, (final, _, _) = real[sf]
    assert table_rows(J.apply_tag_campaigns(spark, d)) == final


# sf0.01 holds no get campaign; sf0.1 holds seven.
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_get_results_match_replay(spark, real, sf):
    d, (_, answers, _) = real[sf]
    got = sorted(((r.campaign_id, r.id, r.tags) for r in J.campaign_get_results(spark, d).collect()), key=repr)
    assert got == answers


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_audit_matches_replay(spark, real, sf):
    d, (_, _, audit) = real[sf]
    assert sorted(map(tuple, J.campaign_audit(spark, d).collect())) == audit


def test_odd_sequences(spark):
    ts = dt.datetime(2026, 1, 1)
    md5 = "a" * 32
    profiles = spark.createDataFrame(
        [(md5 + ":didmd5", ["x", "y", "x", ""], "android"), ("K2", None, None), ("K3", [], "ios")],
        "_id string, tags array<string>, os string",
    )
    lines = spark.createDataFrame(
        [("L1", 1, md5), ("L1", 2, md5), ("L1", 3, "K2"), ("L1", 4, "NEW"), ("L1", 5, ""),
         ("L2", 1, md5 + ":didmd5"), ("L2", 2, "K3"), ("L2", 3, "GONE")],
        "list_name string, line_no long, value string",
    )
    camp = [
        (1, "L1", "add", "y,z,z,", ts + dt.timedelta(hours=1)),
        (2, "L2", "remove", "x,z", ts + dt.timedelta(hours=2)),
        (3, "L1", "get", None, ts + dt.timedelta(hours=3)),
        (4, "L1", "add", "x,w", ts + dt.timedelta(hours=4)),
        (5, "L2", "add", "", ts + dt.timedelta(hours=4)),
        (6, "L1", "remove", "w", ts + dt.timedelta(hours=5)),
        (7, "L2", "get", None, ts + dt.timedelta(hours=6)),
        (8, "L9", "add", "q", ts + dt.timedelta(hours=7)),
        (9, "L2", "remove", "", ts + dt.timedelta(hours=0)),
    ]
    campaigns = spark.createDataFrame(camp, "campaign_id long, list_name string, action string, tags string, issued_at timestamp")
    final, answers, audit = replay(profiles.collect(), lines.collect(), campaigns.collect())
    events = C.campaign_events(campaigns, lines)
    assert table_rows(C.apply_campaigns(profiles, events, change_rows=10)) == final
    assert table_rows(C.apply_campaigns(profiles, events, change_rows=None)) == final
    got = sorted(((r.campaign_id, r.id, r.tags) for r in C.get_campaign_results(profiles, campaigns, lines).collect()), key=repr)
    assert got == answers
    got = C.audit_campaigns(profiles, campaigns, C.campaign_keys(campaigns, lines))
    assert sorted(map(tuple, got.collect())) == audit
