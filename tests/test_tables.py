"""Stored tables: delete-and-insert, month rebuilds, staging files and compaction."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from revlake.plans.staging import stage_business, stage_reviews
from revlake.schemas import MONTHLY_COLUMNS
from revlake.session import Workspace

MONTHLY = (
    "business_id string, name string, city string, state string, is_open int, categories string, "
    "review_month timestamp_ntz, review_cnt bigint, avg_stars double, useful_votes bigint, "
    "funny_votes bigint, cool_votes bigint"
)


def row(b, month, cnt):
    return (b, "N", "C", "S", 1, "Food", month, cnt, 4.0, 0, 0, 0)


FEB, MAR = dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)


def snapshot(df):
    return sorted(map(tuple, df.select(*MONTHLY_COLUMNS).collect()), key=str)


def test_stage_reviews_layout_and_failures(spark):
    ws = Workspace.create(spark, "t_stage")
    lines = spark.createDataFrame(
        [
            ("f", 0, 1, '{"review_id": "a", "stars": "4", "date": "2020-02-01 10:00:00"}'),
            ("f", 0, 2, "   "),
            ("f", 0, 3, '{"review_id": "b", "stars": 5, "date": "2019-02-30 10:00:00"}'),
        ],
        "file_name string, run_id bigint, line_no bigint, line string",
    )
    assert stage_reviews(lines, ws.lake) == 2
    folders = sorted(os.listdir(ws.lake.replace("file:", "")))
    assert "review_year=2020" in folders and "review_year=__HIVE_DEFAULT_PARTITION__" in folders
    files = [f for f in os.listdir(ws.lake.replace("file:", "") + "/review_year=2020") if f.endswith(".parquet")]
    assert files and all(".zstd." in f for f in files)
    bad = lines.union(spark.createDataFrame([("f", 0, 4, "{broken")], lines.schema))
    with pytest.raises(Exception, match="malformed JSON object"):
        stage_reviews(bad, Workspace.create(spark, "t_stage_bad").lake)


def test_stage_business_keeps_nested_fields(spark):
    ws = Workspace.create(spark, "t_business")
    lines = spark.createDataFrame(
        [
            ("b", 1, '{"business_id": "x", "review_count": "7", "hours": {"Monday": "9:0-17:0"}, "meta": {"k": [1]}}'),
            ("b", 2, '{"business_id": "y", "review_count": 7.0, "is_open": "n/a", "attributes": null}'),
            ("b", 3, ""),
            ("b", 4, '{"business_id": "z", "Name": "upper", "o\'dd]": 1}'),
        ],
        "file_name string, line_no bigint, line string",
    )
    assert stage_business(spark, lines, ws.business) == 3
    staged = spark.read.parquet(ws.business)
    assert {"hours", "meta", "attributes", "Name_2", "o'dd]"} <= set(staged.columns)
    got = {r["business_id"]: (r["review_count"], r["is_open"]) for r in staged.collect()}
    assert got == {"x": (7, None), "y": (7, None), "z": (None, None)}
    hours = staged.select(F.variant_get("hours", "$.Monday", "string")).where("business_id = 'x'").first()[0]
    assert hours == "9:0-17:0"
