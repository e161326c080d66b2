"""Reference SQL (DuckDB dialect) for the jobs of :mod:`tagspark.plans.record_jobs`."""

# Positions of the four marks in a lower-cased line v.
_WELL_FORMED = (
    "length(v) > 3 AND strpos(v, ':') > 0 AND strpos(v, ',') > 0 AND strpos(v, ':') < strpos(v, ',') "
    "AND strpos(v, '[') > 0 AND strpos(v, ']') > 0 AND strpos(v, '[') < strpos(v, ']')"
)
_KEY = "replace(substr(v, strpos(v, ':') + 1, strpos(v, ',') - strpos(v, ':') - 1), '\"', '')"
_RAW_TAGS = "replace(substr(v, strpos(v, '[') + 1, strpos(v, ']') - strpos(v, '[') - 1), '\"', '')"
_TAG_TEXT = f"regexp_replace({_RAW_TAGS}, ',+$', '')"
# An empty tag text is one empty tag, one of commas alone is none.
_TAGS = (f"CASE WHEN {_RAW_TAGS} = '' THEN [''] WHEN {_TAG_TEXT} = '' THEN []::VARCHAR[] "
         f"ELSE string_split({_TAG_TEXT}, ',') END")

PARSE_TAG_RECORD_LINES_SQL = f"""
WITH l AS (SELECT file_name, line_no, landed_at, lower(value) AS v FROM tag_record_lines WHERE length(value) > 3)
SELECT file_name, line_no, landed_at, {_KEY} AS key, {_TAGS} AS tags FROM l WHERE {_WELL_FORMED}
"""

DEDUPE_TAG_RECORD_LINES_SQL = """
SELECT DISTINCT file_name, line_no, value, landed_at FROM tag_record_lines
"""

TAG_LINES_PER_HOUR_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, value, landed_at FROM tag_record_lines),
h AS (
  SELECT strptime(regexp_extract(file_name, 'tags/(\\d{{10}})/', 1), '%Y%m%d%H') AS hour, file_name, landed_at,
         lower(value) AS v
  FROM l),
files AS (
  SELECT hour, file_name, count(*) AS lines, count(*) FILTER (WHERE {_WELL_FORMED}) AS accepted,
         max(landed_at) AS landed
  FROM h GROUP BY hour, file_name)
SELECT hour, count(*) AS files, sum(lines)::BIGINT AS lines, sum(accepted)::BIGINT AS accepted,
       (sum(lines) - sum(accepted))::BIGINT AS rejected,
       count(*) FILTER (WHERE landed >= timezone('UTC', hour) + INTERVAL 2 HOUR) AS late_files
FROM files GROUP BY hour
"""

def _merge_sql(order: str) -> str:
    """The merge of record lines, applied in ``order``."""
    return f"""
WITH l AS (SELECT file_name, line_no, landed_at, lower(value) AS v FROM tag_record_lines WHERE length(value) > 3),
ok AS (SELECT file_name, line_no, landed_at, {_KEY} AS key, {_TAGS} AS tags FROM l WHERE {_WELL_FORMED}),
t AS (
  SELECT key, unnest(tags) AS tag, unnest(generate_series(1, len(tags))) AS i, landed_at, file_name, line_no
  FROM ok WHERE len(tags) > 0),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key, tag ORDER BY {order}, i) AS rn FROM t)
  WHERE rn = 1),
keys AS (SELECT DISTINCT key FROM ok),
newt AS (
  SELECT k.key, coalesce(list(f.tag ORDER BY {order}, i)
                         FILTER (WHERE f.tag IS NOT NULL), []::VARCHAR[]) AS new_tags
  FROM keys k LEFT JOIN firsts f ON f.key = k.key GROUP BY k.key),
targets AS (SELECT did, min(_id) AS tid FROM tag_docs WHERE did IS NOT NULL GROUP BY did),
ch AS (
  SELECT coalesce(tg.tid, substr(md5(n.key), 1, 24)) AS _id, n.key AS did, n.new_tags
  FROM newt n LEFT JOIN targets tg ON tg.did = n.key)
SELECT coalesce(d._id, c._id) AS _id,
       CASE WHEN d._id IS NULL THEN c.did ELSE d.did END AS did,
       CASE WHEN c._id IS NULL THEN d.tags
            WHEN d._id IS NULL THEN c.new_tags
            ELSE list_concat(coalesce(d.tags, []::VARCHAR[]),
                             list_filter(c.new_tags, lambda x: NOT list_contains(coalesce(d.tags, []::VARCHAR[]), x)))
       END AS tags
FROM tag_docs d FULL OUTER JOIN ch c ON d._id = c._id
"""


MERGE_TAG_RECORD_LINES_SQL = _merge_sql("landed_at, file_name, line_no")
MERGE_TAG_RECORD_FILES_SQL = _merge_sql("file_name, line_no")

TAG_RECORD_COUNTS_SQL = f"""
WITH l AS (SELECT value, lower(value) AS v FROM tag_record_lines)
SELECT count(*) AS lines_read,
       count(*) FILTER (WHERE length(value) <= 3) AS skipped,
       count(*) FILTER (WHERE {_WELL_FORMED}) AS accepted,
       count(*) FILTER (WHERE length(value) > 3 AND NOT ({_WELL_FORMED})) AS rejected,
       count(DISTINCT CASE WHEN {_WELL_FORMED} THEN {_KEY} END) AS keys
FROM l
"""
