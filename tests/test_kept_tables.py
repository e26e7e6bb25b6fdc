"""Tables kept from run to run: latest versions, compacted lakes and repaired monthly ratings.

All reviews and ratings written out here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from revlake.operators.compaction import compact_partitions
from revlake.plans import jobs
from revlake.plans.analytics import businesses_reviewed_together, edited_reviews
from revlake.plans.pipeline import ReviewPipeline
from revlake.schemas import LAKE_SCHEMA, MONTHLY_COLUMNS
from revlake.session import Workspace
from revlake.sources.lake import read_lake, write_lake


def _reviews(spark, *rows):
    """Lake rows from (review_id, day of May 2020 or None, stars)."""
    full = []
    for review_id, day, stars in rows:
        when = dt.datetime(2020, 5, day) if day else None
        full.append((review_id, "u", "b", stars, 0, 0, 0, f"text {stars}", None, when, when and when.year))
    return spark.createDataFrame(full, LAKE_SCHEMA)


def _stars(table):
    return {r.review_id: r.stars for r in table.collect()}


def test_compaction_leaves_the_source_to_its_readers(spark, tmp_path):
    source, target = str(tmp_path / "lake"), str(tmp_path / "compacted")
    for _ in range(3):
        write_lake(_reviews(spark, ("a", 1, 1.0), ("b", None, 2.0)), source)
    files = sorted(glob.glob(f"{source}/*/*.parquet"))
    compact_partitions(spark, read_lake(spark, source), target, "review_year")
    assert sorted(glob.glob(f"{source}/*/*.parquet")) == files
    assert len(glob.glob(f"{target}/*/*.parquet")) == 2
    rows = [sorted(map(str, read_lake(spark, path).collect())) for path in (source, target)]
    assert rows[0] == rows[1]
    with pytest.raises(ValueError):
        compact_partitions(spark, read_lake(spark, source), target, "review_year")


def _ratings(spark, *rows):
    """Monthly rows from (business_id, month of 2020 or None, reviews)."""
    schema = (
        "business_id string, name string, city string, state string, is_open int, categories string, "
        "review_month timestamp_ntz, review_cnt bigint, avg_stars double, useful_votes bigint, "
        "funny_votes bigint, cool_votes bigint"
    )
    full = [
        (b, "n", None, None, 1, None, m and dt.datetime(2020, m, 1), n, 3.5, 0, 0, 0) for b, m, n in rows
    ]
    return spark.createDataFrame(full, schema).select(*MONTHLY_COLUMNS)


def test_latest_versions_equal_a_fresh_dedupe_after_every_run(spark, sf0001):
    audit = jobs.latest_versions_audit(
        ReviewPipeline(spark, sf0001, runs=8), Workspace.create(spark, "t_latest")
    ).collect()
    assert [r.run_id for r in audit] == list(range(9))
    assert all(r.differences == 0 for r in audit)
    total = 0
    for r in audit:
        total += r.inserted
        assert r.table_rows == total


def test_businesses_reviewed_together(spark):
    visits = [("u1", "a"), ("u1", "b"), ("u1", "b"), ("u2", "a"), ("u2", "b"), ("u2", "c"), ("u3", "c"), ("u4", "d")]
    visits += [(None, "d"), (None, "a"), ("u4", None)]
    found = businesses_reviewed_together(spark.createDataFrame(visits, "user_id string, business_id string"))
    rows = {(r.business_id, r["rank"]): (r.other_business_id, r.shared_reviewers, r.similarity) for r in found.collect()}
    assert rows == {
        ("a", 1): ("b", 2, 1.0), ("a", 2): ("c", 1, 1 / 3),
        ("b", 1): ("a", 2, 1.0), ("b", 2): ("c", 1, 1 / 3),
        ("c", 1): ("a", 1, 1 / 3), ("c", 2): ("b", 1, 1 / 3),
    }
    assert businesses_reviewed_together(found.limit(0).withColumn("user_id", F.lit("u"))).count() == 0


def test_pairs_of_businesses_are_counted_by_number(spark):
    visits = spark.createDataFrame([("u", "a"), ("u", "b")], "user_id string, business_id string")
    plan = businesses_reviewed_together(visits)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [a#" in plan and "Aggregate [business_id#" not in plan


def test_edited_reviews_read_their_input_once(spark):
    day = [dt.datetime(2021, 1, d) for d in (1, 2, 3)]
    rows = [
        ("r", day[0], "b", 2.0), ("r", day[0], None, 5.0), ("r", day[1], "b", 1.0),
        ("r", day[2], None, 3.0), ("r", day[2], "a", 4.0),
        ("same", day[0], "b", 2.0), ("same", day[1], "b", 2.0), (None, day[0], "b", 1.0), (None, day[1], "b", 2.0),
        ("undated", None, "b", 1.0), ("undated", day[0], "b", 2.0),
    ]
    found = edited_reviews(spark.createDataFrame(rows, "review_id string, review_ts timestamp_ntz, business_id string, stars double"))
    assert [tuple(r) for r in found.collect()] == [("r", day[0], 2.0, day[2], 4.0, 2.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Join" not in plan
