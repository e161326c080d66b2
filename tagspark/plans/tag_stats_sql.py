"""Reference SQL (DuckDB dialect) for the exact jobs of :mod:`tagspark.plans.tag_stats_jobs`.

The estimating jobs have no entry here; their tests compare them with exact counts
within the stated error instead.
"""

from tagspark.plans.profile_sql import _PROVIDER_KEYS, labels

# A tag with trailing '_' removed.
_S = "regexp_replace(tag, '_+$', '')"

JOIN_PROFILE_TAGS_SQL = """
SELECT _id, array_to_string(tags, ',') AS tags_text FROM profile_store
"""

PARSE_PROFILE_TAGS_SQL = f"""
WITH t AS (
  SELECT _id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS pos
  FROM profile_store WHERE len(tags) > 0)
SELECT _id, pos::INTEGER AS pos, tag,
       split_part({_S}, '_', 1) AS prefix,
       CASE WHEN contains({_S}, '_') THEN split_part({_S}, '_', 2) END AS label
FROM t
"""

PROFILE_PROVIDER_VIEW_SQL = (
    "SELECT _id, MAP(["
    + ", ".join(f"'{k}'" for k, _ in _PROVIDER_KEYS)
    + "], ["
    + ", ".join(labels("tags", p) for _, p in _PROVIDER_KEYS)
    + "]) AS providers FROM profile_store"
)

UNWIND_PROFILE_TAGS_SQL = """
SELECT _id, os, unnest(tags) AS tag FROM profile_store WHERE len(tags) > 0
"""

TAG_FREQUENCY_SQL = """
WITH t AS (SELECT _id, unnest(tags) AS tag FROM profile_store WHERE len(tags) > 0)
SELECT tag, count(DISTINCT _id) AS profiles, count(*) AS occurrences FROM t GROUP BY tag
"""

PROVIDER_REACH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{k}' AS provider, count(*) FILTER (WHERE len({labels('tags', p)}) > 0) AS profiles, "
    f"coalesce(sum(len({labels('tags', p)})), 0)::BIGINT AS labels FROM profile_store"
    for k, p in _PROVIDER_KEYS
)

PROFILE_TAG_HYGIENE_SQL = f"""
SELECT _id, len(tags)::INTEGER AS n_tags,
       len(list_filter(tags, lambda t: t = ''))::INTEGER AS empty,
       (len(tags) - len(list_distinct(tags)))::INTEGER AS repeated,
       len(list_filter(tags, lambda tag: NOT (contains({_S}, '_') AND split_part({_S}, '_', 1)
           IN ({", ".join(f"'{p}'" for _, p in _PROVIDER_KEYS)}))))::INTEGER AS unusable
FROM profile_store WHERE tags IS NOT NULL
"""

PROVIDER_LABEL_AUDIENCE_SQL = (
    "WITH l AS ("
    + "\nUNION ALL\n".join(
        f"SELECT _id, '{k}' AS provider, unnest({labels('tags', p)}) AS label FROM profile_store"
        for k, p in _PROVIDER_KEYS
    )
    + ")\nSELECT provider, label, count(DISTINCT _id) AS devices, count(*) AS occurrences "
    "FROM l GROUP BY provider, label"
)

PROFILES_PER_OS_SQL = """
SELECT os, count(*) AS profiles, count(*) FILTER (WHERE len(tags) > 0) AS with_tags
FROM profile_store GROUP BY os
"""

SEGMENT_DEVICE_IDS_SQL = """
SELECT _id, len(list_filter(tags, lambda t: t IN ('mh_game', 'td_auto')))::INTEGER AS matched
FROM profile_store
WHERE os = 'android' AND len(list_filter(tags, lambda t: t IN ('mh_game', 'td_auto'))) > 0
"""
