"""Reference SQL (DuckDB dialect) for the profile jobs, over views named after the tables.

Each constant states what the job of the same name in :mod:`tagspark.plans.profile_jobs`
returns, written the direct way; the tests run both and compare rows.
"""

# Device-kind suffix of a raw id (see tagspark.functions.ids.normalize_device_id).
_F1 = (
    "CASE WHEN contains({v}, '-') AND length({v}) = 36 THEN upper({v}) || ':ifa' "
    "WHEN NOT contains({v}, '-') AND length({v}) = 32 THEN {v} || ':didmd5' ELSE {v} END"
)
# Canonical key of a 32- or 36-character id.
_CANON = "CASE WHEN contains({v}, '-') THEN upper({v}) || ':ifa' ELSE lower({v}) || ':didmd5' END"
# Provider view of a tag list: one list of labels per provider key.
_STRIP = "regexp_replace({t}, '_+$', '')"
_LABELS = (
    "list_transform(list_filter(coalesce({tags}, []::VARCHAR[]), lambda t: contains("
    + _STRIP.format(t="t") + ", '_') AND split_part(" + _STRIP.format(t="t") + ", '_', 1) = '{p}'), "
    "lambda t: split_part(" + _STRIP.format(t="t") + ", '_', 2))"
)


def f1(v: str) -> str:
    return _F1.format(v=v)


def canon(v: str) -> str:
    return _CANON.format(v=v)


def labels(tags: str, prefix: str) -> str:
    return _LABELS.format(tags=tags, p=prefix)


ADD_TAGS_TO_LIST_SQL = f"""
WITH keys AS (SELECT DISTINCT {f1('value')} AS _id FROM id_list_lines)
SELECT coalesce(p._id, k._id) AS _id,
       CASE WHEN p._id IS NULL THEN ['up_vip', 'mh_building']
            WHEN k._id IS NULL THEN p.tags
            ELSE list_concat(coalesce(p.tags, []::VARCHAR[]),
                             list_filter(['up_vip', 'mh_building'],
                                         lambda x: NOT list_contains(coalesce(p.tags, []::VARCHAR[]), x)))
       END AS tags,
       p.os
FROM profile_store p FULL OUTER JOIN keys k ON p._id = k._id
"""

REMOVE_TAGS_FROM_LIST_SQL = f"""
WITH keys AS (SELECT DISTINCT {f1('value')} AS _id FROM id_list_lines)
SELECT coalesce(p._id, k._id) AS _id,
       CASE WHEN p._id IS NULL THEN NULL
            WHEN k._id IS NULL THEN p.tags
            ELSE list_filter(p.tags, lambda x: x IS NULL OR x NOT IN ('mh_building', 'up_vip'))
       END AS tags,
       p.os
FROM profile_store p FULL OUTER JOIN keys k ON p._id = k._id
"""

GET_TAGS_FOR_LIST_SQL = f"""
SELECT l.value AS id, array_to_string(p.tags, ',') AS tags
FROM id_list_lines l JOIN profile_store p ON p._id = {f1('l.value')}
WHERE l.value <> ''
"""

LOAD_PROFILES_SQL = """
SELECT did AS _id, string_split(tags, ',') AS tags, os
FROM profile_loads
WHERE did IN (SELECT did FROM profile_loads WHERE did IS NOT NULL GROUP BY did HAVING count(*) = 1)
"""

VALIDATE_PROFILE_LOADS_SQL = """
SELECT did, count(*) AS row_count,
       count(DISTINCT (did, tags, os, source, batch_dt)) AS distinct_rows
FROM profile_loads GROUP BY did
HAVING did IS NULL OR count(*) > 1
"""

UPSERT_PROFILE_LOADS_SQL = """
WITH acc AS (
  SELECT did AS _id, string_split(tags, ',') AS tags, os FROM profile_loads
  WHERE did IN (SELECT did FROM profile_loads WHERE did IS NOT NULL GROUP BY did HAVING count(*) = 1))
SELECT * FROM acc
UNION ALL
SELECT * FROM profile_store WHERE _id NOT IN (SELECT _id FROM acc)
"""

NORMALIZE_DEVICE_IDS_SQL = f"SELECT did, {f1('did')} AS device_key FROM profile_loads"

SPLIT_LOAD_TAGS_SQL = """
SELECT did, tags, string_split(tags, ',') AS all_pieces,
       CASE WHEN regexp_replace(tags, ',+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(tags, ',+$', ''), ',') END AS trimmed_pieces
FROM profile_loads
"""

NORMALIZE_ID_LIST_SQL = f"""
SELECT list_name, line_no, {canon('value')} AS id
FROM id_list_lines WHERE length(value) IN (32, 36)
"""

CLEAN_LOOKUP_KEYS_SQL = """
SELECT list_name, line_no,
       CASE WHEN contains(lower(value), '-') THEN upper(lower(value)) ELSE lower(value) END AS key
FROM id_list_lines WHERE length(value) > 3
"""

_KEYS = """keys AS (
  SELECT CASE WHEN contains(lower(value), '-') THEN upper(lower(value)) ELSE lower(value) END AS key
  FROM id_list_lines WHERE length(value) > 3)"""

FIND_FIRST_BY_KEY_SQL = f"""
WITH {_KEYS},
first AS (SELECT did, min(_id) AS _id FROM tag_docs WHERE did IS NOT NULL GROUP BY did)
SELECT k.key, d._id, d.did, d.tags
FROM keys k JOIN first f ON k.key = f.did JOIN tag_docs d ON d._id = f._id
"""

FIND_MISSES_SQL = f"""
WITH {_KEYS}
SELECT key FROM keys WHERE key NOT IN (SELECT did FROM tag_docs WHERE did IS NOT NULL)
"""

DUPLICATE_DOC_KEYS_SQL = """
SELECT did, count(*) AS docs, min(_id) AS first_id
FROM tag_docs WHERE did IS NOT NULL GROUP BY did HAVING count(*) > 1
"""

_PROVIDER_KEYS = [("md", "mh"), ("td", "td"), ("up", "up"), ("am", "am"),
                  ("qx", "qx"), ("kd", "kd"), ("sz", "sz"), ("ap", "ap")]

PROVIDER_TAG_REPORT_SQL = f"""
WITH ids AS (
  SELECT {canon('value')} AS id FROM id_list_lines WHERE length(value) IN (32, 36)),
v AS (SELECT i.id, p.tags FROM ids i LEFT JOIN profile_store p ON p._id = i.id)
""" + "\nUNION ALL\n".join(
    f"SELECT id, '{k}' AS provider, '{k}:' || array_to_string(list_transform({labels('tags', p)}, "
    f"lambda x: x || ','), '') AS line FROM v"
    for k, p in _PROVIDER_KEYS
)

LOOKUP_SUMMARY_SQL = f"""
WITH ids AS (SELECT {canon('value')} AS id FROM id_list_lines WHERE length(value) IN (32, 36))
SELECT count(*) AS ids_read,
       count(*) FILTER (WHERE id IN (SELECT _id FROM profile_store)) AS found,
       count(*) FILTER (WHERE id NOT IN (SELECT _id FROM profile_store)) AS missed
FROM ids
"""

ID_LIST_QUALITY_SQL = f"""
WITH s AS (
  SELECT list_name, value, {f1('value')} AS k FROM id_list_lines),
shapes AS (
  SELECT list_name, count(*) AS lines,
    count(*) FILTER (WHERE length(value) = 32 AND NOT contains(value, '-')) AS md5_like,
    count(*) FILTER (WHERE length(value) = 36 AND contains(value, '-')) AS uuid_like,
    count(*) FILTER (WHERE suffix(value, ':didmd5') OR suffix(value, ':ifa')) AS suffixed
  FROM s GROUP BY list_name),
keys AS (
  SELECT list_name, count(DISTINCT k) AS distinct_keys,
         count(DISTINCT k) FILTER (WHERE k IN (SELECT _id FROM profile_store)) AS hits
  FROM s GROUP BY list_name)
SELECT s.list_name, lines, md5_like, uuid_like, suffixed,
       lines - md5_like - uuid_like - suffixed AS other, distinct_keys, hits
FROM shapes s JOIN keys USING (list_name)
"""
