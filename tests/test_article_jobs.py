"""Article, place and profile-query jobs against their reference SQL at sf0.01."""

import pytest

from tagspark.plans import article_jobs as J
from tagspark.plans import article_sql as S
from tests.conftest import assert_same_rows

NAMES = [
    "project_article_fields", "project_article_computed", "articles_by_likes_range",
    "filter_articles_where", "find_article_by_object_id", "find_profile_by_id",
    "profiles_with_tag", "count_documents", "count_stage", "articles_per_user",
    "top_authors_by_likes", "sort_articles", "top_articles_by_likes", "skip_articles",
    "paginate_articles", "places_near_point", "update_many_articles", "update_one_article",
    "upsert_article_by_user", "upsert_each_article_tags", "update_set_on_insert",
    "delete_articles_where", "delete_one_article", "update_current_date", "update_inc_likes",
    "update_min_likes", "update_max_likes", "update_mul_likes", "update_rename_field",
    "update_set_field", "update_unset_field", "update_add_to_set", "update_pop", "update_pull",
    "update_pull_all", "likes_per_topic", "nearest_stations", "update_push", "update_push_position", "update_push_slice", "update_push_sort",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf_dir, duck, name):
    assert_same_rows(getattr(J, name)(spark, sf_dir), duck, getattr(S, name.upper() + "_SQL"))
