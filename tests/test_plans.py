"""Physical plans: pruning, pushdown, partial aggregation and no Python UDFs."""

from __future__ import annotations

import datetime as dt

import pytest

from revlake.plans import jobs, models
from revlake.plans.pipeline import ReviewPipeline
from revlake.session import Workspace
from revlake.sources.lake import read_lake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, sf0001):
    pipe = ReviewPipeline(spark, sf0001)
    ws = Workspace.create(spark, "t_plans")
    jobs.stage_bulk_reviews(pipe, ws)
    jobs.stage_dimensions(pipe, ws, users=False)
    return pipe, ws


def test_monthly_build_never_reads_text(spark, stored):
    _, ws = stored
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    df = models.business_monthly_ratings(stg, jobs.staged_business(spark, ws))
    plan = plan_of(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "review_ts#" in line]
    assert scans and all("text" not in s.split("ReadSchema:")[1] for s in scans)
    assert "WindowGroupLimit" in plan  # partial top-1 before the shuffle
    assert "partial_count" in plan  # partial aggregation before the shuffle


def test_refresh_prunes_year_partitions(spark, stored):
    _, ws = stored
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    delta = models.window_delta(stg, jobs.staged_business(spark, ws), dt.datetime(2021, 12, 1))
    plan = plan_of(delta)
    lake_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "review_ts#" in line]
    assert lake_scans
    for scan in lake_scans:
        assert "review_year" in scan.split("PartitionFilters:")[1].split("]")[0]


def test_no_python_udfs_in_plans(spark, sf0001):
    from revlake import entrypoints as ep

    for name in ["reviews_deduped", "category_monthly_ratings", "schema_drift_report", "exact_duplicate_lines",
                 "user_friend_edges", "business_open_hours", "cast_failures"]:
        plan = plan_of(getattr(ep, name)(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_line_filters_reach_the_scan(spark, sf0001):
    pipe = ReviewPipeline(spark, sf0001)
    plan = plan_of(pipe.bulk_reviews())
    assert "PushedFilters: [IsNotNull(run_id), IsNotNull(line), EqualTo(run_id,0)]" in plan
