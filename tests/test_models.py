"""Review models on small hand-built rows: dedupe, rollup, enrichment, checks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from revlake.operators.dedupe import dedupe_latest
from revlake.operators.rollup import enrich_with_business, monthly_rollup
from revlake.plans import models
from revlake.schemas import STG_REVIEW_COLUMNS

SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, useful bigint, "
    "funny bigint, cool bigint, text string, review_ts timestamp_ntz, review_year int"
)
BUSINESS = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, categories string, stars double, "
    "review_count bigint, is_open int"
)


def ts(*a):
    return dt.datetime(*a)


def review(rid, uid, bid, stars, useful, funny, cool, text, when):
    return (rid, uid, bid, stars, useful, funny, cool, text, when, when.year if when else None)


# Reviews, businesses and users made up for the test; "n-7" has three versions in two months.
FIXTURE = [
    review("n-7", "ida", "quay", 2.0, 4, 1, 3, "cold soup", ts(2016, 11, 29, 23, 50)),
    review("n-7", "ida", "quay", 3.5, 6, 0, 2, "warmer soup", ts(2016, 12, 2, 8, 15)),
    review("n-7", "ida", "quay", 1.0, 9, 9, 9, "first words", ts(2016, 11, 3, 7)),
    review("k-2", "tom", "quay", 4.0, 0, 2, 5, "fair price", ts(2016, 12, 30, 19)),
    review("k-4", "ida", "loft", 5.0, 7, 0, 1, "bright room", ts(2017, 6, 14, 12, 30)),
]
FIXTURE_BUSINESS = [
    ("quay", "Harbour Kitchen", "9 Pier Road", "Leith", "SC", "EH6", 55.98, -3.17, "Soup,Fish", 3.5, 2, 0),
    ("loft", "Attic Rooms", "31 Hill Lane", "Porto", "PT", "4000", 41.15, -8.61, "Hotels", 5.0, 1, 1),
]
FIXTURE_USERS = [("ida", "Ida Q", "2015-04-09", 2, 4.25, 6), ("tom", "Tom W", "2016-01-20", 1, 4.0, 0)]


def test_monthly_table_of_known_rows(spark):
    stg = spark.createDataFrame(FIXTURE, SCHEMA)
    business = spark.createDataFrame(FIXTURE_BUSINESS, BUSINESS)
    mart = models.business_monthly_ratings(stg, business).orderBy("review_month").collect()
    # December holds the last version of n-7 and k-2: (3.5 + 4) / 2 stars, 6 + 0, 0 + 2 and 2 + 5 votes.
    assert [tuple(r) for r in mart] == [
        ("quay", "Harbour Kitchen", "Leith", "SC", 0, "Soup,Fish", ts(2016, 12, 1), 2, 3.75, 6, 2, 7),
        ("loft", "Attic Rooms", "Porto", "PT", 1, "Hotels", ts(2017, 6, 1), 1, 5.0, 7, 0, 1),
    ]
    assert [tuple(r) for r in models.reviews_per_year(stg).collect()] == [(2016, 4), (2017, 1)]
    kept = {r["text"] for r in models.reviews_deduped(stg).collect()}
    assert kept == {"warmer soup", "fair price", "bright room"}


def test_dedupe_rules(spark):
    rows = [
        review("a", "u", "b", 3.0, 0, 0, 0, "old", ts(2019, 5, 1)),
        review("a", "u", "b", 2.0, 0, 0, 0, "new", ts(2020, 1, 1)),
        review("t", "u", "b", 2.0, 0, 0, 0, "two", ts(2020, 1, 1)),
        review("t", "u", "b", 4.0, 0, 0, 0, "four", ts(2020, 1, 1)),
        review("n", "u", "b", 1.0, 0, 0, 0, "dated", ts(2018, 1, 1)),
        review("n", "u", "b", 5.0, 0, 0, 0, "undated", None),
        review(None, "u", "b", 1.0, 0, 0, 0, "x", ts(2018, 1, 1)),
        review(None, "u", "b", 1.0, 0, 0, 0, "y", ts(2019, 1, 1)),
    ]
    for seed in range(3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        got = {r["review_id"]: r["text"] for r in dedupe_latest(spark.createDataFrame(shuffled, SCHEMA)).collect()}
        assert got == {"a": "new", "t": "four", "n": "dated", None: "y"}


def test_dedupe_laws(spark):
    rows = [review(f"r{i % 7}", f"u{i % 3}", f"b{i % 2}", float(1 + i % 5), i, 0, 0, f"t{i}",
                   ts(2019 + i % 3, 1 + i % 12, 1)) for i in range(60)]
    df = spark.createDataFrame(rows, SCHEMA)
    once = sorted(map(tuple, dedupe_latest(df).collect()))
    twice = sorted(map(tuple, dedupe_latest(dedupe_latest(df)).collect()))
    assert once == twice
    cut = ts(2020, 6, 1)
    before = sorted(map(tuple, dedupe_latest(df.where(F.col("review_ts") >= F.lit(cut))).collect()))
    after = sorted(map(tuple, dedupe_latest(df).where(F.col("review_ts") >= F.lit(cut)).collect()))
    assert before == after


def test_rollup_null_rules(spark):
    rows = [
        review("a", "u", "b", 4.0, None, None, None, "x", ts(2020, 1, 3)),
        review("c", "u", "b", None, None, None, None, "y", ts(2020, 1, 9)),
    ]
    got = monthly_rollup(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("b", ts(2020, 1, 1), 2, 4.0, None, None, None)]


def test_mean_rounds_like_sql_engines(spark):
    rows = [review(f"r{i}", "u", "loft", 5.0 if i < 3 else 4.0, 0, 0, 0, "t", ts(2020, 1, 2)) for i in range(80)]
    # 80 ratings summing to 323: three 5s and seventy-seven 4s is 323.
    business = spark.createDataFrame(FIXTURE_BUSINESS, BUSINESS)
    mart = models.business_monthly_ratings(spark.createDataFrame(rows, SCHEMA), business).first()
    assert mart["avg_stars"] == 4.037


def test_enrichment_join(spark):
    rows = [
        review("a", "u", "loft", 4.0, 0, 0, 0, "x", ts(2020, 1, 3)),
        review("b", "u", "zz", 4.0, 0, 0, 0, "x", ts(2020, 1, 3)),
        review("c", "u", None, 4.0, 0, 0, 0, "x", ts(2020, 1, 3)),
    ]
    closed = list(FIXTURE_BUSINESS[1])
    closed[-1] = 0
    business = spark.createDataFrame([tuple(closed), FIXTURE_BUSINESS[1]], BUSINESS)
    out = enrich_with_business(monthly_rollup(spark.createDataFrame(rows, SCHEMA)), business).collect()
    assert sorted(r["is_open"] for r in out) == [0, 1]  # listed twice: two rows; closed stays
    assert {r["business_id"] for r in out} == {"loft"}  # unknown and NULL ids drop out


def test_columns_of_models(spark):
    stg = spark.createDataFrame(FIXTURE, SCHEMA)
    assert models.reviews_deduped(stg).columns == STG_REVIEW_COLUMNS
