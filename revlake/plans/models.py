"""Review models: typed staging views, latest versions and monthly ratings.

Every model is a ``DataFrame -> DataFrame`` function, so a chain of models is
one Catalyst plan: columns the final model does not need are never read from
the lake, and filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators.dedupe import dedupe_latest
from revlake.operators.rollup import enrich_with_business, monthly_rollup
from revlake.schemas import STG_BUSINESS_COLUMNS, STG_REVIEW_COLUMNS, STG_USER_COLUMNS

# Columns the monthly ratings need from a review version.  ``text`` is left
# out: rows that tie on everything else agree on every aggregated column, so
# the widest column never has to be read.
RATING_INPUT_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "review_ts",
    "review_year",
]


def stg_reviews(lake: DataFrame) -> DataFrame:
    """Every staged review version, duplicates kept, with strict model types."""
    return lake.select(
        F.col("review_id").cast("string"),
        F.col("user_id").cast("string"),
        F.col("business_id").cast("string"),
        F.col("stars").cast("double"),
        F.col("useful").cast("bigint"),
        F.col("funny").cast("bigint"),
        F.col("cool").cast("bigint"),
        F.col("text").cast("string"),
        F.col("review_ts").cast("timestamp_ntz"),
        F.col("review_year").cast("int"),
    )


def stg_business(staged: DataFrame) -> DataFrame:
    """The twelve typed business columns; extra staged fields are dropped."""
    return staged.select(*STG_BUSINESS_COLUMNS)


def stg_users(staged: DataFrame) -> DataFrame:
    """The six typed user columns; extra staged fields are dropped."""
    return staged.select(*STG_USER_COLUMNS)


def reviews_deduped(stg: DataFrame) -> DataFrame:
    """Latest version of every review id across all years."""
    return dedupe_latest(stg.select(*STG_REVIEW_COLUMNS))


def reviews_per_year(stg: DataFrame) -> DataFrame:
    """Staged rows per review year, before deduplication, ascending with NULL last."""
    return (
        stg.groupBy("review_year")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("review_year").asc_nulls_last())
    )


def monthly_rollup_model(deduped: DataFrame) -> DataFrame:
    """Per business and month rollup of deduplicated reviews, without attributes."""
    return monthly_rollup(deduped)


def ratings_input(stg: DataFrame) -> DataFrame:
    """Latest versions restricted to the columns the monthly ratings aggregate."""
    return dedupe_latest(stg.select(*RATING_INPUT_COLUMNS))


def business_monthly_ratings(stg: DataFrame, business: DataFrame) -> DataFrame:
    """Full build of the monthly ratings table from every staged review."""
    return enrich_with_business(monthly_rollup(ratings_input(stg)), business)


def window_filter(cutoff: dt.datetime):
    """Reviews from ``cutoff`` on, plus the implied year bound for partition pruning.

    ``review_year`` is the year of ``review_ts``, so ``review_ts >= cutoff``
    implies ``review_year >= cutoff.year``; stating it lets the scan skip old
    year folders.
    """
    start = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return (F.col("review_year") >= F.lit(cutoff.year)) & (F.col("review_ts") >= start)


def reprocess_window_reviews(stg: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Deduplicated reviews with ``review_ts >= cutoff`` (no upper bound).

    The filter runs before deduplication.  That is exact for a lower bound
    on the ordering column: if a review's latest version passes, it still
    wins among the versions that pass; if it fails, every older version fails
    too.  Catalyst does not push a filter through the window on its own.
    """
    return reviews_deduped(stg.where(window_filter(cutoff)))


def window_delta(stg: DataFrame, business: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Monthly ratings recomputed over the latest versions dated from ``cutoff`` on."""
    recent = ratings_input(stg.where(window_filter(cutoff)))
    return enrich_with_business(monthly_rollup(recent), business)


def register_views(
    spark: SparkSession, lake: DataFrame, business: DataFrame, users: DataFrame
) -> list[str]:
    """Expose the staged lake to SQL.

    ``raw_reviews``, ``raw_business`` and ``raw_users`` pass the staged
    tables through (reviews with the date string cast to a timestamp);
    ``stg_reviews``, ``stg_business`` and ``stg_users`` are the typed staging
    models; ``int_reviews_deduped`` holds the latest versions and
    ``stg_reviews_counts`` the rows per year.
    """
    lake.withColumn("date", F.col("review_ts")).drop("review_ts").createOrReplaceTempView(
        "raw_reviews"
    )
    business.createOrReplaceTempView("raw_business")
    users.createOrReplaceTempView("raw_users")
    stg = stg_reviews(lake)
    stg.createOrReplaceTempView("stg_reviews")
    stg_business(business).createOrReplaceTempView("stg_business")
    stg_users(users).createOrReplaceTempView("stg_users")
    reviews_deduped(stg).createOrReplaceTempView("int_reviews_deduped")
    reviews_per_year(stg).createOrReplaceTempView("stg_reviews_counts")
    return [
        "raw_reviews", "raw_business", "raw_users", "stg_reviews", "stg_business",
        "stg_users", "int_reviews_deduped", "stg_reviews_counts",
    ]
