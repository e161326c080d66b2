"""Reference SQL (DuckDB dialect) for the jobs of :mod:`tagspark.plans.profile_table_jobs`."""

from tagspark.plans.profile_sql import f1

PROFILE_TABLE_DIFF_SQL = """
SELECT coalesce(o._id, n._id) AS _id,
       CASE WHEN o._id IS NULL THEN 'added' WHEN n._id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.tags AS old_tags, n.tags AS new_tags, o.os AS old_os, n.os AS new_os
FROM profile_store o FULL OUTER JOIN profile_store_next n ON o._id = n._id
WHERE o._id IS NULL OR n._id IS NULL OR o.tags IS DISTINCT FROM n.tags OR o.os IS DISTINCT FROM n.os
"""

SAVE_LATEST_PROFILES_SQL = """
WITH newest AS (
  SELECT did AS _id, string_split(tags, ',') AS tags, os FROM profile_loads WHERE did IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY did ORDER BY batch_dt DESC, source DESC NULLS LAST,
                             profile_loads.tags DESC NULLS LAST, os DESC NULLS LAST) = 1)
SELECT * FROM newest
UNION ALL
SELECT _id, tags, os FROM profile_store WHERE _id NOT IN (SELECT _id FROM newest)
"""

_BARE = "regexp_replace({v}, '(:didmd5|:ifa)\\z', '')"


def _unified(v: str) -> str:
    b = _BARE.format(v=v)
    return (f"CASE WHEN length({b}) = 36 AND contains({b}, '-') THEN upper({b}) || ':ifa' "
            f"WHEN length({b}) = 32 AND NOT contains({b}, '-') THEN lower({b}) || ':didmd5' ELSE {v} END")


UNIFY_DEVICE_PROFILES_SQL = f"""
WITH r AS (
  SELECT {_unified('_id')} AS key, 0 AS src, _id, tags, os FROM profile_store
  UNION ALL
  SELECT {_unified('did')}, 1, _id, tags, NULL FROM tag_docs WHERE did IS NOT NULL),
t AS (SELECT key, src, _id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS i FROM r WHERE len(tags) > 0),
firsts AS (SELECT key, tag, min((src, _id, i)) AS pos FROM t WHERE tag IS NOT NULL GROUP BY key, tag),
lists AS (SELECT key, list(tag ORDER BY pos) AS tags FROM firsts GROUP BY key)
SELECT k.key AS _id, coalesce(l.tags, []::VARCHAR[]) AS tags, k.os
FROM (SELECT key, first(os ORDER BY src, _id) FILTER (WHERE os IS NOT NULL) AS os FROM r GROUP BY key) k
LEFT JOIN lists l ON l.key = k.key
"""

AUDIENCE_TAG_LIFT_SQL = f"""
WITH d AS (
  SELECT k.list_name, p.tags FROM (SELECT DISTINCT list_name, {f1('value')} AS _id FROM id_list_lines) k
  JOIN profile_store p ON p._id = k._id),
n AS (SELECT list_name, count(*) AS n FROM d GROUP BY list_name),
c AS (SELECT list_name, tag, count(*) AS devices
      FROM (SELECT list_name, unnest(list_distinct(tags)) AS tag FROM d) GROUP BY list_name, tag),
o AS (SELECT tag, count(*) / (SELECT count(*) FROM profile_store) AS overall_share
      FROM (SELECT unnest(list_distinct(tags)) AS tag FROM profile_store) GROUP BY tag)
SELECT c.list_name, c.tag, c.devices, c.devices / n.n AS share, o.overall_share,
       c.devices / n.n / o.overall_share AS lift
FROM c JOIN n ON n.list_name = c.list_name JOIN o ON o.tag = c.tag
"""

UPSERT_AUTHOR_DOCUMENTS_SQL = """
WITH a AS (SELECT * FROM articles WHERE by_user IS NOT NULL),
t AS (SELECT by_user, created_at, _id, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS i
      FROM a WHERE len(tags) > 0),
firsts AS (SELECT by_user, tag, min((created_at, _id, i)) AS pos FROM t WHERE tag IS NOT NULL GROUP BY by_user, tag),
lists AS (SELECT by_user, list(tag ORDER BY pos) AS tags FROM firsts GROUP BY by_user),
totals AS (
  SELECT by_user, count(*) AS articles, sum(coalesce(likes, 0))::BIGINT AS likes, max(likes) AS top_likes,
         list(title ORDER BY created_at, _id) AS titles
  FROM a GROUP BY by_user)
SELECT substr(md5(s.by_user), 1, 24) AS _id, s.by_user, s.articles, s.likes, s.top_likes,
       s.titles[1] AS first_title, s.titles[-1] AS last_title, coalesce(l.tags, []::VARCHAR[]) AS tags
FROM totals s LEFT JOIN lists l ON l.by_user = s.by_user
"""

LOOKALIKE_PROFILES_SQL = """
WITH p AS (SELECT _id, list_filter(list_distinct(coalesce(tags, []::VARCHAR[])), lambda x: x IS NOT NULL) AS tags FROM profile_store),
q AS (SELECT *, list_contains(tags, 'mh_game') OR list_contains(tags, 'td_auto') AS inside FROM p),
n AS (SELECT count(*) FILTER (inside) AS a, count(*) FILTER (NOT inside) AS o FROM q),
t AS (SELECT _id, inside, unnest(tags) AS tag FROM q),
w AS (SELECT tag, ln((count(*) FILTER (inside) + 1) / (any_value(a) + 2)) - ln((count(*) FILTER (NOT inside) + 1) / (any_value(o) + 2)) AS weight
      FROM t, n GROUP BY tag),
s AS (SELECT _id, avg(weight) AS score FROM t JOIN w USING (tag) GROUP BY _id)
SELECT q._id, len(q.tags)::INT AS tags_scored, s.score FROM q LEFT JOIN s ON s._id = q._id WHERE NOT inside
"""

_DEVICE = """CASE WHEN b LIKE '%-%' AND length(b) = 36 THEN upper(b) || ':ifa'
                  WHEN b NOT LIKE '%-%' AND length(b) = 32 THEN lower(b) || ':didmd5' END"""
ERASE_DEVICES_SQL = f"""
WITH ids AS (
  SELECT 'request' AS table_name, value AS v FROM id_list_lines
  UNION ALL SELECT 'profile_store', _id FROM profile_store
  UNION ALL SELECT 'profile_loads', did FROM profile_loads
  UNION ALL SELECT 'tag_docs', did FROM tag_docs
  UNION ALL SELECT 'tag_record_lines', replace(split_part(substr(value, strpos(value, ':') + 1), ',', 1), '"', '')
            FROM tag_record_lines WHERE contains(value, ':')),
bare AS (SELECT table_name, trim(split_part(v, ':', 1), ' ' || chr(9) || chr(10) || chr(13)) AS b FROM ids),
named AS (SELECT table_name, {_DEVICE} AS device FROM bare)
SELECT device, table_name, count(*) AS rows_erased FROM named
WHERE table_name <> 'request' AND device IN (SELECT device FROM named WHERE table_name = 'request' AND device IS NOT NULL)
GROUP BY device, table_name
"""
