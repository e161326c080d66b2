"""Reference SQL (DuckDB dialect) for the jobs of :mod:`tagspark.plans.layout_jobs` whose
result can be stated over the tables."""

EXPORT_PROFILES_CSV_SQL = """
SELECT _id, to_json(tags)::VARCHAR AS tags_json, nullif(os, '') AS os FROM profile_store
"""

# Rewrites return the table unchanged.
WRITE_PROFILES_HASH_PARTITIONED_SQL = "SELECT _id, tags, os FROM profile_store"
WRITE_PROFILES_RANGE_PARTITIONED_SQL = "SELECT _id, tags, os FROM profile_store"
WRITE_PROFILES_COMPRESSED_SQL = "SELECT _id, tags, os FROM profile_store"
WRITE_ARTICLES_SORTED_SQL = "SELECT _id, title, description, by_user, url, tags, likes, created_at FROM articles"
