"""Spark plans against independently written DuckDB statements of their results."""

from __future__ import annotations

import pytest

from revlake import entrypoints as ep
from revlake.oracle import oracle_queries
from tests.conftest import duck_rows, rows_of

FAST = [
    "stage_reviews",
    "stage_business",
    "stage_users",
    "stg_reviews",
    "reviews_deduped",
    "reviews_per_year",
    "monthly_rollup",
    "business_monthly_ratings",
    "reprocess_window_reviews",
    "refresh_incremental",
    "quality_report",
    "load_record_counts",
    "malformed_lines",
    "rating_distribution",
    "top_businesses_per_month",
    "pending_landing_files",
    "ingest_incremental",
    "city_monthly_ratings",
    "category_monthly_ratings",
    "orphan_reviews",
    "orphan_user_reviews",
    "business_first_last_review",
    "business_review_count_check",
    "business_star_reconciliation",
    "review_version_history",
    "review_id_conflicts",
    "edited_reviews",
    "user_activity_summary",
    "review_weekday_hour_activity",
    "rolling_three_month_ratings",
    "new_vs_returning_reviewers",
    "business_rating_trend",
    "reviews_mentioning_term",
    "user_friend_edges",
    "business_open_hours",
    "bad_review_dates",
    "exact_duplicate_lines",
    "check_not_null",
    "check_unique",
    "check_unique_combination",
    "rebuild_months",
    "reviewer_cohorts",
    "compact_lake_partitions",
    "delete_insert",
    "full_build_job",
    "business_keywords",
    "business_recommendations",
    "nearby_competitors",
    "ratings_by_attribute",
]


@pytest.mark.parametrize("name", FAST)
def test_matches_reference_sql(spark, sf001, name):
    spark_rows = rows_of(getattr(ep, name)(spark, sf001))
    expected = duck_rows(oracle_queries()[name], sf001)
    assert len(spark_rows) == len(expected)
    assert spark_rows == expected
