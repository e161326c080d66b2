"""Profile jobs against their reference SQL at sf0.01."""

import pytest

from tagspark.plans import profile_jobs as J
from tagspark.plans import profile_sql as S
from tests.conftest import assert_same_rows

CASES = [
    ("add_tags_to_list", S.ADD_TAGS_TO_LIST_SQL),
    ("remove_tags_from_list", S.REMOVE_TAGS_FROM_LIST_SQL),
    ("get_tags_for_list", S.GET_TAGS_FOR_LIST_SQL),
    ("load_profiles", S.LOAD_PROFILES_SQL),
    ("validate_profile_loads", S.VALIDATE_PROFILE_LOADS_SQL),
    ("upsert_profile_loads", S.UPSERT_PROFILE_LOADS_SQL),
    ("normalize_device_ids", S.NORMALIZE_DEVICE_IDS_SQL),
    ("split_load_tags", S.SPLIT_LOAD_TAGS_SQL),
    ("normalize_id_list", S.NORMALIZE_ID_LIST_SQL),
    ("clean_lookup_keys", S.CLEAN_LOOKUP_KEYS_SQL),
    ("find_first_by_key", S.FIND_FIRST_BY_KEY_SQL),
    ("find_misses", S.FIND_MISSES_SQL),
    ("duplicate_doc_keys", S.DUPLICATE_DOC_KEYS_SQL),
    ("provider_tag_report", S.PROVIDER_TAG_REPORT_SQL),
    ("lookup_summary", S.LOOKUP_SUMMARY_SQL),
    ("id_list_quality", S.ID_LIST_QUALITY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, sql)
