"""Reference SQL (DuckDB dialect) for the article, place and profile-query jobs, over views
named after the tables.

Each constant states what the job of the same name in :mod:`tagspark.plans.article_jobs`
returns with its default parameters, written the direct way; the tests run both and
compare rows.
"""

_ALL = "_id, title, description, by_user, url, tags, likes, created_at"
_HOT = "by_user = 'editor_hot'"


def _update(new_fields: str) -> str:
    """One row per article, ``new_fields`` computed from the row (``hit`` = matched)."""
    return f"SELECT _id, {new_fields} FROM (SELECT *, coalesce({_HOT}, false) AS hit FROM articles)"


PROJECT_ARTICLE_FIELDS_SQL = "SELECT title, likes FROM articles"

PROJECT_ARTICLE_COMPUTED_SQL = """
SELECT _id, by_user AS author, likes >= 100 AS popular, len(tags) AS n_tags,
       {'url': url, 'created_at': created_at} AS meta
FROM articles
"""

ARTICLES_BY_LIKES_RANGE_SQL = f"SELECT {_ALL} FROM articles WHERE likes > 100 AND likes <= 1000"

FILTER_ARTICLES_WHERE_SQL = f"""
SELECT {_ALL} FROM articles
WHERE by_user = 'editor_hot' AND (likes >= 10 OR title = 'Index tuning')
"""

FIND_ARTICLE_BY_OBJECT_ID_SQL = f"""
SELECT {_ALL} FROM articles
WHERE regexp_full_match('6955BFC8E5C93908322A3569', '[0-9A-Fa-f]{{24}}')
  AND _id = lower('6955BFC8E5C93908322A3569')
"""

FIND_PROFILE_BY_ID_SQL = """
SELECT _id, tags FROM profile_store WHERE _id = '000D80C3-B5F4-BB3B-77B1-B685AF62585B:ifa'
"""

PROFILES_WITH_TAG_SQL = "SELECT _id, tags, os FROM profile_store WHERE list_contains(tags, 'mh_game')"

COUNT_DOCUMENTS_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE os = 'ios') AS matching,
       count(*) FILTER (WHERE len(tags) = 0) AS empty_tags
FROM profile_store
"""

COUNT_STAGE_SQL = "SELECT count(*) AS n FROM articles WHERE likes > 100 HAVING count(*) > 0"

ARTICLES_PER_USER_SQL = """
SELECT by_user AS _id, count(*) AS num_tutorial, coalesce(sum(likes), 0) AS total_likes
FROM articles GROUP BY by_user
"""

TOP_AUTHORS_BY_LIKES_SQL = """
WITH g AS (
  SELECT by_user AS _id, count(*) AS tagged, coalesce(sum(likes), 0) AS likes_sum
  FROM (SELECT by_user, likes, unnest(tags) AS tag FROM articles WHERE likes >= 10)
  GROUP BY by_user)
SELECT row_number() OVER (ORDER BY likes_sum DESC NULLS LAST, _id ASC NULLS FIRST) AS rank,
       _id, tagged, likes_sum
FROM g ORDER BY rank LIMIT 10
"""

SORT_ARTICLES_SQL = """
SELECT row_number() OVER (ORDER BY by_user ASC NULLS FIRST, likes DESC NULLS LAST, _id) AS pos,
       _id, by_user, likes
FROM articles
"""

TOP_ARTICLES_BY_LIKES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY likes DESC NULLS LAST, _id) AS rank, _id, title, likes
  FROM articles)
WHERE rank <= 100
"""

SKIP_ARTICLES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at, _id) AS pos, _id, created_at FROM articles)
WHERE pos > 1000
"""

PAGINATE_ARTICLES_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY likes DESC, _id) AS pos, _id, likes
  FROM articles WHERE likes IS NOT NULL)
WHERE pos > 150 AND pos <= 200
"""

PLACES_NEAR_POINT_SQL = """
WITH d AS (
  SELECT _id, name,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin((radians(lat) - radians(39.9)) / 2), 2)
           + cos(radians(lat)) * cos(radians(39.9)) * pow(sin((radians(lon) - radians(116.4)) / 2), 2)
         ))) AS distance_m
  FROM places WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT row_number() OVER (ORDER BY distance_m, _id) AS rank, _id, name, distance_m
FROM d WHERE distance_m <= 50000
"""

UPDATE_MANY_ARTICLES_SQL = f"""
SELECT _id,
       CASE WHEN hit THEN 'Reviewed' ELSE title END AS title,
       description, by_user, url, tags,
       CASE WHEN hit THEN coalesce(likes, 0) + 1 ELSE likes END AS likes,
       created_at
FROM (SELECT *, coalesce({_HOT}, false) AS hit FROM articles)
"""

UPDATE_ONE_ARTICLE_SQL = f"""
SELECT _id, title, description, by_user, url, tags,
       CASE WHEN _id = (SELECT min(_id) FROM articles WHERE {_HOT} AND likes IS NULL) THEN 0
            ELSE likes END AS likes,
       created_at
FROM articles
"""

_FIRST_PER_KEY = """
keys(k) AS (VALUES ('editor_hot'), ('author_absent_0001')),
firsts AS (SELECT k, min(a._id) AS fid FROM keys JOIN articles a ON a.by_user = k GROUP BY k),
fresh AS (SELECT k FROM keys WHERE k NOT IN (SELECT k FROM firsts))"""

UPSERT_ARTICLE_BY_USER_SQL = f"""
WITH {_FIRST_PER_KEY}
SELECT _id, CASE WHEN _id IN (SELECT fid FROM firsts) THEN 'Pinned' ELSE title END AS title,
       description, by_user, url, tags, likes, created_at
FROM articles
UNION ALL
SELECT substr(md5(k), 1, 24), 'Pinned', NULL, k, NULL, NULL, NULL, NULL FROM fresh
"""

UPSERT_EACH_ARTICLE_TAGS_SQL = f"""
WITH {_FIRST_PER_KEY}
SELECT _id, title, description, by_user, url,
       CASE WHEN _id IN (SELECT fid FROM firsts)
            THEN list_concat(coalesce(tags, []::VARCHAR[]),
                             list_filter(['pinned', 'ops'],
                                         lambda v: NOT list_contains(coalesce(tags, []::VARCHAR[]), v)))
            ELSE tags END AS tags,
       likes, created_at
FROM articles
UNION ALL
SELECT substr(md5(k), 1, 24), NULL, NULL, k, NULL, ['pinned', 'ops'], NULL, NULL FROM fresh
"""

UPDATE_SET_ON_INSERT_SQL = f"""
WITH {_FIRST_PER_KEY}
SELECT _id, by_user, CASE WHEN _id IN (SELECT fid FROM firsts) THEN 'Pinned' ELSE title END AS title,
       likes
FROM articles
UNION ALL
SELECT substr(md5(k), 1, 24), k, 'Pinned', 0 FROM fresh
"""

DELETE_ARTICLES_WHERE_SQL = f"SELECT {_ALL} FROM articles WHERE NOT coalesce(likes < 1, false)"

DELETE_ONE_ARTICLE_SQL = f"""
SELECT {_ALL} FROM articles
WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM articles WHERE {_HOT})
"""

UPDATE_CURRENT_DATE_SQL = _update(
    "CASE WHEN hit THEN TIMESTAMPTZ '2026-04-01 00:00:00+00' ELSE created_at END AS created_at")
UPDATE_INC_LIKES_SQL = _update("CASE WHEN hit THEN coalesce(likes, 0) + 5 ELSE likes END AS likes")
UPDATE_MIN_LIKES_SQL = _update(
    "CASE WHEN hit AND (likes IS NULL OR likes > 10) THEN 10 ELSE likes END AS likes")
UPDATE_MAX_LIKES_SQL = _update(
    "CASE WHEN hit AND (likes IS NULL OR likes < 10) THEN 10 ELSE likes END AS likes")
UPDATE_MUL_LIKES_SQL = _update("CASE WHEN hit THEN coalesce(likes, 0) * 3 ELSE likes END AS likes")
UPDATE_RENAME_FIELD_SQL = _update(
    "CASE WHEN hit THEN NULL ELSE description END AS description, "
    "CASE WHEN hit THEN description END AS summary")
UPDATE_SET_FIELD_SQL = _update("CASE WHEN hit THEN 'Pinned' ELSE title END AS title")
UPDATE_UNSET_FIELD_SQL = _update("CASE WHEN hit THEN NULL ELSE description END AS description")

_A0 = "coalesce(tags, []::VARCHAR[])"
UPDATE_ADD_TO_SET_SQL = _update(
    f"CASE WHEN hit THEN (CASE WHEN list_contains({_A0}, 'pinned') THEN {_A0} "
    f"ELSE list_append({_A0}, 'pinned') END) ELSE tags END AS tags")
UPDATE_POP_SQL = _update(
    "CASE WHEN hit THEN (CASE WHEN len(tags) = 0 THEN tags ELSE tags[1:len(tags) - 1] END) "
    "ELSE tags END AS tags")
UPDATE_PULL_SQL = _update(
    "CASE WHEN hit THEN list_filter(tags, lambda x: x IS NULL OR x <> 'ops') ELSE tags END AS tags")
UPDATE_PUSH_SQL = _update(f"CASE WHEN hit THEN list_append({_A0}, 'pinned') ELSE tags END AS tags")
UPDATE_PUSH_POSITION_SQL = _update(
    f"CASE WHEN hit THEN list_concat(list_concat({_A0}[1:least(1, len({_A0}))], ['x', 'y']), "
    f"{_A0}[least(1, len({_A0})) + 1:len({_A0})]) ELSE tags END AS tags")
UPDATE_PUSH_SLICE_SQL = _update(
    f"CASE WHEN hit THEN list_append({_A0}, 'pinned')[greatest(len({_A0}) + 1 - 3, 0) + 1:] "
    f"ELSE tags END AS tags")
UPDATE_PUSH_SORT_SQL = _update(
    f"CASE WHEN hit THEN list_sort(list_append({_A0}, 'pinned'), 'ASC', 'NULLS FIRST')[1:3] "
    f"ELSE tags END AS tags")
UPDATE_PULL_ALL_SQL = _update(
    "CASE WHEN hit THEN list_filter(tags, lambda x: x IS NULL OR x NOT IN ('ops', 'db')) ELSE tags END AS tags")

LIKES_PER_TOPIC_SQL = """
WITH t AS (SELECT likes, list_filter(list_distinct(tags), lambda x: x IS NOT NULL) AS tags FROM articles WHERE likes IS NOT NULL),
parts AS (SELECT unnest(tags) AS tag, likes / len(tags) AS part FROM t)
SELECT tag, count(*) AS articles, sum(part) AS likes FROM parts GROUP BY tag
"""

NEAREST_STATIONS_SQL = """
WITH p AS (SELECT _id, kind, radians(lon) AS lon, radians(lat) AS lat FROM places
           WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)),
d AS (SELECT p._id, s._id AS station_id,
        2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin((s.lat - p.lat) / 2), 2) + cos(p.lat) * cos(s.lat) * pow(sin((s.lon - p.lon) / 2), 2)))) AS distance_m
      FROM p JOIN p AS s ON s.kind = 'station' AND s._id <> p._id)
SELECT _id, row_number() OVER (PARTITION BY _id ORDER BY distance_m, station_id) AS rank, station_id, distance_m
FROM d QUALIFY rank <= 3
"""
