"""Reference SQL by query name, for comparing the Spark plans with DuckDB."""

from __future__ import annotations

from revlake.plans import discovery_sql as D
from revlake.plans import reference_sql as R


def oracle_queries() -> dict[str, str]:
    return {
        "business_keywords": D.BUSINESS_KEYWORDS_SQL,
        "business_recommendations": D.BUSINESS_RECOMMENDATIONS_SQL,
        "nearby_competitors": D.NEARBY_COMPETITORS_SQL,
        "ratings_by_attribute": D.RATINGS_BY_ATTRIBUTE_SQL,
        "stage_reviews": R.STAGE_REVIEWS_SQL,
        "stage_business": R.STAGE_BUSINESS_SQL,
        "stage_users": R.STAGE_USERS_SQL,
        "stg_reviews": R.STG_REVIEWS_SQL,
        "reviews_deduped": R.REVIEWS_DEDUPED_SQL,
        "reviews_per_year": R.REVIEWS_PER_YEAR_SQL,
        "monthly_rollup": R.MONTHLY_ROLLUP_SQL,
        "business_monthly_ratings": R.BUSINESS_MONTHLY_RATINGS_SQL,
        "ingest_incremental": R.INGEST_LEDGER_SQL,
        "resume_ingest_after_stop": R.INGEST_LEDGER_SQL,
        "reprocess_window_reviews": R.REPROCESS_WINDOW_REVIEWS_SQL,
        "refresh_incremental": R.REFRESH_INCREMENTAL_SQL,
        "quality_report": R.QUALITY_REPORT_SQL,
        "load_record_counts": R.LOAD_RECORD_COUNTS_SQL,
        "malformed_lines": R.MALFORMED_LINES_SQL,
        "rating_distribution": R.RATING_DISTRIBUTION_SQL,
        "top_businesses_per_month": R.TOP_BUSINESSES_PER_MONTH_SQL,
        "pending_landing_files": R.PENDING_LANDING_FILES_SQL,
        "city_monthly_ratings": R.CITY_MONTHLY_RATINGS_SQL,
        "category_monthly_ratings": R.CATEGORY_MONTHLY_RATINGS_SQL,
        "orphan_reviews": R.ORPHAN_REVIEWS_SQL,
        "orphan_user_reviews": R.ORPHAN_USER_REVIEWS_SQL,
        "business_first_last_review": R.BUSINESS_FIRST_LAST_REVIEW_SQL,
        "business_review_count_check": R.BUSINESS_REVIEW_COUNT_CHECK_SQL,
        "business_star_reconciliation": R.BUSINESS_STAR_RECONCILIATION_SQL,
        "review_version_history": R.REVIEW_VERSION_HISTORY_SQL,
        "review_id_conflicts": R.REVIEW_ID_CONFLICTS_SQL,
        "edited_reviews": R.EDITED_REVIEWS_SQL,
        "user_activity_summary": R.USER_ACTIVITY_SUMMARY_SQL,
        "review_weekday_hour_activity": R.REVIEW_WEEKDAY_HOUR_ACTIVITY_SQL,
        "rolling_three_month_ratings": R.ROLLING_THREE_MONTH_RATINGS_SQL,
        "new_vs_returning_reviewers": R.NEW_VS_RETURNING_REVIEWERS_SQL,
        "business_rating_trend": R.BUSINESS_RATING_TREND_SQL,
        "reviews_mentioning_term": R.REVIEWS_MENTIONING_TERM_SQL,
        "user_friend_edges": R.USER_FRIEND_EDGES_SQL,
        "business_open_hours": R.BUSINESS_OPEN_HOURS_SQL,
        "bad_review_dates": R.BAD_REVIEW_DATES_SQL,
        "exact_duplicate_lines": R.EXACT_DUPLICATE_LINES_SQL,
        "check_not_null": R.CHECK_NOT_NULL_SQL,
        "check_unique": R.CHECK_UNIQUE_SQL,
        "check_unique_combination": R.CHECK_UNIQUE_COMBINATION_SQL,
        "rebuild_months": R.REBUILD_MONTHS_SQL,
        "stream_dedupe_latest": R.REVIEWS_DEDUPED_SQL,
        "stream_ingest_reviews": R.INGESTED_ROWS_SQL,
        "stream_file_quality_counts": R.FILE_QUALITY_COUNTS_SQL,
        "compact_lake_partitions": R.LAKE_ROWS_SQL,
        "reviewer_cohorts": R.REVIEWER_COHORTS_SQL,
        "delete_insert": R.DELETE_INSERT_SQL,
        "full_build_job": R.FULL_BUILD_JOB_SQL,
    }
