"""Column layouts of the staged and modelled relations."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed review version as the lake stores it; review_year is the partition key.
LAKE_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
    "text", "date", "review_ts", "review_year",
]

LAKE_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("review_ts", T.TimestampNTZType()),
        T.StructField("review_year", T.IntegerType()),
    ]
)

# Staged review columns the models read (the raw date string is not exposed).
STG_REVIEW_COLUMNS = [
    "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
    "text", "review_ts", "review_year",
]

STG_BUSINESS_COLUMNS = [
    "business_id", "name", "address", "city", "state", "postal_code", "latitude",
    "longitude", "categories", "stars", "review_count", "is_open",
]

STG_USER_COLUMNS = ["user_id", "name", "member_since", "review_count", "average_stars", "fans"]

# Lenient casts applied when staging the dimension exports.
BUSINESS_CASTS = {
    "latitude": "double",
    "longitude": "double",
    "stars": "double",
    "review_count": "bigint",
    "is_open": "int",
}
USER_CASTS = {"review_count": "bigint", "fans": "bigint", "average_stars": "double"}

MONTHLY_COLUMNS = [
    "business_id", "name", "city", "state", "is_open", "categories", "review_month",
    "review_cnt", "avg_stars", "useful_votes", "funny_votes", "cool_votes",
]

MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField("review_month", T.TimestampNTZType()),
        T.StructField("review_cnt", T.LongType()),
        T.StructField("avg_stars", T.DoubleType()),
        T.StructField("useful_votes", T.LongType()),
        T.StructField("funny_votes", T.LongType()),
        T.StructField("cool_votes", T.LongType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("filename", T.StringType()),
        T.StructField("processed_at_utc", T.StringType()),
        T.StructField("record_count", T.LongType()),
    ]
)
