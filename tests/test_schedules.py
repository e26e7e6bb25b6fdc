"""Scheduled and streaming maintenance of the monthly table against a plain simulation.

The simulation replays the landing runs with DataFrame models only: no
merge operator, no skipped invocations, no streams, no stored tables.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from revlake import entrypoints as ep
from revlake.functions.time import cutoff_value, month_start
from revlake.plans import models
from revlake.plans.pipeline import ReviewPipeline
from revlake.schemas import LAKE_COLUMNS, MONTHLY_COLUMNS


def _replace(table, delta, keys):
    cond = table.business_id.eqNullSafe(keys.business_id) & table.review_month.eqNullSafe(keys.review_month)
    return table.join(keys, cond, "left_anti").unionByName(delta.select(*MONTHLY_COLUMNS))


def _rows(df):
    return sorted(map(tuple, df.select(*MONTHLY_COLUMNS).collect()), key=str)


@pytest.fixture(scope="module")
def replay(spark, sf001):
    pipe = ReviewPipeline(spark, sf001)
    bulk = pipe.bulk_reviews().checkpoint()
    appended = pipe.ingested_rows(keep=("run_id",)).checkpoint()
    runs = sorted(r[0] for r in appended.select("run_id").distinct().collect())
    business = pipe.business().checkpoint()
    return pipe, bulk, appended, runs, business


def test_incremental_job_matches_replay(spark, sf001, replay):
    pipe, bulk, appended, _, business = replay
    table = None
    for r in range(1, pipe.runs + 1):
        lake = bulk.unionByName(appended.where(F.col("run_id") <= r).select(*LAKE_COLUMNS))
        stg = models.stg_reviews(lake)
        if table is None:
            table = models.business_monthly_ratings(stg, business).checkpoint()
            continue
        delta = models.window_delta(stg, business, cutoff_value(pipe.clock(r), 3))
        keys = delta.select("business_id", "review_month").distinct()
        table = _replace(table, delta, keys).checkpoint()
    assert _rows(ep.incremental_run_job(spark, sf001)) == _rows(table)


def test_stream_upserts_match_replay(spark, sf001, replay):
    pipe, bulk, appended, runs, business = replay
    table = models.business_monthly_ratings(models.stg_reviews(bulk), business).checkpoint()
    for r in runs:
        lake = bulk.unionByName(appended.where(F.col("run_id") <= r).select(*LAKE_COLUMNS))
        new = appended.where(F.col("run_id") == r)
        keys = new.select("business_id", month_start("review_ts").alias("review_month")).distinct()
        full = models.business_monthly_ratings(models.stg_reviews(lake), business)
        cond = full.business_id.eqNullSafe(keys.business_id) & full.review_month.eqNullSafe(keys.review_month)
        delta = full.join(keys, cond, "left_semi")
        table = _replace(table, delta, keys).checkpoint()
    assert _rows(ep.stream_upsert_monthly_ratings(spark, sf001)) == _rows(table)


def test_resumed_ingest_dedupes_like_an_uninterrupted_one(spark, sf001):
    from revlake.sources.lake import read_lake
    from revlake.plans.ingest import LandingIngest
    from revlake.session import Workspace

    pipe = ReviewPipeline(spark, sf001)
    ws = Workspace.create(spark, "t_resume_exports")
    state = {"n": 0}

    class Stop(RuntimeError):
        pass

    def hook(step, run_id):
        if step == "rows_written":
            state["n"] += 1
            if state["n"] == 1:
                raise Stop()

    for on_step in (hook, None):
        job = LandingIngest(
            spark, pipe.exports.landing_files(), pipe.exports.delivered_review_lines(),
            ws.path("ingest"), ws.lake, initial_ledger=pipe.exports.processed_files(), on_step=on_step,
        )
        try:
            job.run_all(pipe.runs, pipe.first_clock, pipe.step)
        except Stop:
            continue
    resumed = models.reviews_deduped(models.stg_reviews(read_lake(spark, ws.lake)))
    plain = models.reviews_deduped(models.stg_reviews(pipe.ingested_rows().select(*LAKE_COLUMNS)))
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert read_lake(spark, ws.lake).count() > pipe.ingested_rows().count()  # one file's rows twice
