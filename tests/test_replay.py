"""The rebuilt profile table against applying every load, campaign and record in turn."""

import datetime as dt

import pytest

from tagspark.plans import campaign_jobs, record_jobs
from tagspark.sources.io import read_table
from tests.conftest import rows_of_spark


def _device(v):
    b = v.removesuffix(":didmd5") if v.endswith(":didmd5") else v.removesuffix(":ifa")
    if len(b) == 36 and "-" in b:
        return b.upper() + ":ifa"
    return b.lower() + ":didmd5" if len(b) == 32 and "-" not in b else v


def _pieces(text):
    parts = (text or "").split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return list(dict.fromkeys(parts if text is not None and any(parts) or text == "" else []))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_replay_equals_one_change_at_a_time(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    table = lambda name: read_table(spark, folder, name).collect()
    low = lambda x: (x is not None, x or "")
    steps = []
    for r in table("profile_loads"):
        if r.did is not None:
            at = dt.datetime.combine(r.batch_dt, dt.time())
            steps.append(((at, 0, low(r.source), low(r.tags), low(r.os)), "load", [r.did], r.tags and r.tags.split(",") if r.tags != "" else [""], r.os))
    listed = {}
    for r in table("id_list_lines"):
        listed.setdefault(r.list_name, set()).add(r.value)
    for r in table("tag_campaigns"):
        if r.action in ("add", "remove"):
            steps.append(((r.issued_at, 1, r.campaign_id), r.action, listed.get(r.list_name, ()), _pieces(r.tags), None))
    for r in record_jobs.parse_tag_record_lines(spark, folder).collect():
        steps.append(((r.landed_at, 2, r.file_name, r.line_no), "add", [r.key], r.tags, None))
    profiles = {}
    for _, action, ids, tags, os in sorted(steps, key=lambda s: s[0]):
        for device in {_device(v) for v in ids}:
            if action == "load":
                profiles[device] = (tags, os)
                continue
            old, kept_os = profiles.get(device, (None, None))
            if action == "add":
                new = list(old or [])
                new += [t for t in dict.fromkeys(tags) if t not in new]
            else:
                new = None if old is None else [t for t in old if t not in tags]
            profiles[device] = (new, kept_os)
    got = rows_of_spark(campaign_jobs.replay_profile_history(spark, folder))
    assert got == sorted(((i, None if t is None else tuple(t), o) for i, (t, o) in profiles.items()), key=repr)
