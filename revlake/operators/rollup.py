"""Monthly aggregation of reviews and the business enrichment join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.numeric import round_half_away
from revlake.functions.time import month_start
from revlake.schemas import MONTHLY_COLUMNS

ROLLUP_COLUMNS = [
    "business_id", "review_month", "review_cnt", "avg_stars", "useful_votes",
    "funny_votes", "cool_votes",
]

BUSINESS_ATTRIBUTES = ["name", "city", "state", "is_open", "categories"]


def monthly_rollup(reviews: DataFrame) -> DataFrame:
    """Per business and calendar month: rows, mean stars and three vote sums.

    NULL business ids and NULL months form groups of their own.  The count
    includes rows with NULL stars; the mean and sums skip NULLs and are NULL
    when every input is.  Partial aggregation runs before the shuffle.
    """
    return (
        reviews.select(
            "business_id",
            month_start("review_ts").alias("review_month"),
            "stars",
            "useful",
            "funny",
            "cool",
        )
        .groupBy("business_id", "review_month")
        .agg(
            F.count(F.lit(1)).alias("review_cnt"),
            F.avg("stars").alias("avg_stars"),
            F.sum("useful").alias("useful_votes"),
            F.sum("funny").alias("funny_votes"),
            F.sum("cool").alias("cool_votes"),
        )
    )


def enrich_with_business(rollup: DataFrame, business: DataFrame) -> DataFrame:
    """Attach business attributes with an inner join after aggregation.

    Unknown or NULL business ids drop out, closed businesses stay, and a
    business staged twice yields two rows per month.  The mean is rounded to
    three decimals, halves away from zero.  The join strategy is left to the
    optimizer: the business side is a dimension that adaptive execution
    broadcasts while it is small and sort-merges once it is not.
    """
    attributes = business.select("business_id", *BUSINESS_ATTRIBUTES)
    joined = rollup.join(attributes, "business_id", "inner")
    return joined.withColumn("avg_stars", round_half_away(F.col("avg_stars"), 3)).select(
        *MONTHLY_COLUMNS
    )
