"""Entry points: each job or query run over one folder of export tables.

Every function takes ``(spark, exports_dir)`` and returns a DataFrame.  Jobs
that must store tables write them to a fresh workspace below
``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.time import cutoff_value
from revlake.operators.merge import delete_insert as merge_delete_insert
from revlake.operators.merge import read_monthly_table
from revlake.operators import checks as check_ops
from revlake.plans import analytics, diagnostics, discovery, erasure, jobs, models, people, staging
from revlake.plans import ingest as ingest_plan
from revlake.plans.ingest import LandingIngest
from revlake.plans.pipeline import REPROCESS_MONTHS, ReviewPipeline
from revlake.plans.quality import QualityGateError
from revlake.plans.rating_changes import MonthlyFigures
from revlake.schemas import LAKE_COLUMNS, STG_BUSINESS_COLUMNS, STG_USER_COLUMNS
from revlake.session import Workspace
from revlake.sources.lake import read_lake

# Clock of the monthly refresh after the sixty landing runs.
REFRESH_AS_OF = dt.datetime(2022, 3, 2, 6, 0, 0)
# Clock of the reprocess-window selection.
WINDOW_AS_OF = dt.datetime(2022, 2, 28, 6, 0, 0)
# Landing runs whose rows form the delta merged by ``delete_insert``.
DELTA_RUNS = 30
# First month recomputed by ``rebuild_months``.
REBUILD_FROM = dt.datetime(2021, 12, 1)
# Word counted by ``reviews_mentioning_term``.
MENTION_TERM = "mojador"
# Fraction and seed of ``sample_reviews_by_year``.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20220101


def _pipeline(spark: SparkSession, exports_dir: str) -> ReviewPipeline:
    return ReviewPipeline(spark, exports_dir)


# -- staging --------------------------------------------------------------------


def stage_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Bulk-load the review export into a fresh year-partitioned lake; return its rows."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "stage_reviews")
    jobs.stage_bulk_reviews(p, ws)
    return read_lake(spark, ws.lake)


def stage_business(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stage the business export (all fields kept) and return the typed rows."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "stage_business")
    staging.stage_business(spark, p.exports.business_lines(), ws.business)
    return spark.read.parquet(ws.business).select(*STG_BUSINESS_COLUMNS)


def stage_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stage the user export (all fields kept) and return the typed rows."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "stage_users")
    staging.stage_users(spark, p.exports.user_lines(), ws.users)
    return spark.read.parquet(ws.users).select(*STG_USER_COLUMNS)


# -- ingest ---------------------------------------------------------------------


def _run_ingest(spark: SparkSession, exports_dir: str, name: str):
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, name)
    jobs.stage_bulk_reviews(p, ws)
    job = LandingIngest(
        spark,
        p.exports.landing_files(),
        p.exports.delivered_review_lines(),
        ws.path("ingest"),
        ws.lake,
        initial_ledger=p.exports.processed_files(),
    )
    job.run_all(p.runs, p.first_clock, p.step)
    return p, ws, job


def ingest_incremental(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run ingest runs 1..60 over the landing folder; return the ledger."""
    _, _, job = _run_ingest(spark, exports_dir, "ingest_incremental")
    return job.ledger()


def ingest_archive(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run the sixty ingest runs; return the archive index of files moved out of the landing folder."""
    _, _, job = _run_ingest(spark, exports_dir, "ingest_archive")
    return job.archive_index()


# -- models -----------------------------------------------------------------------


def stg_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Typed view of every lake row after the sixty ingest runs (registered as ``stg_reviews``)."""
    stg = _pipeline(spark, exports_dir).stg_reviews()
    stg.createOrReplaceTempView("stg_reviews")
    return stg


def reviews_deduped(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Latest version of every review id across the whole lake."""
    return _pipeline(spark, exports_dir).reviews_deduped()


def reviews_per_year(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Staged rows per review year before deduplication."""
    return models.reviews_per_year(_pipeline(spark, exports_dir).stg_reviews())


def monthly_rollup(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per business and month rollup of deduplicated reviews, no attributes."""
    return models.monthly_rollup_model(_pipeline(spark, exports_dir).latest_ratings())


def business_monthly_ratings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Flagship: stage, ingest, build the monthly table in full and store it by month."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "business_monthly_ratings")
    jobs.stage_all(p, ws, ingest_runs=None, users=False)
    return jobs.build_monthly(spark, ws)


def reprocess_window_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Deduplicated reviews inside the three-month window of 2022-02-28 06:00."""
    cutoff = cutoff_value(WINDOW_AS_OF, REPROCESS_MONTHS)
    return models.reprocess_window_reviews(_pipeline(spark, exports_dir).stg_reviews(), cutoff)


def sql_views(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stage everything, register the SQL views and answer a query through them."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "sql_views")
    jobs.stage_all(p, ws, ingest_runs=None)
    models.register_views(
        spark, read_lake(spark, ws.lake), spark.read.parquet(ws.business), spark.read.parquet(ws.users)
    )
    return spark.sql(
        "SELECT review_year, cnt FROM stg_reviews_counts ORDER BY review_year ASC NULLS LAST"
    )


# -- table maintenance ----------------------------------------------------------------


def latest_versions_table(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Keep the latest-version table over the bulk load and sixty runs; compare it after each."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "latest_versions_table")
    return jobs.latest_versions_audit(p, ws)


def repair_monthly_table(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Run the sixty scheduled invocations, then bring the monthly table back in line with the lake."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "repair_monthly_table")
    jobs.incremental_run_job(p, ws)
    jobs.repair_versions(spark, ws, p.runs + 1)
    return jobs.monthly_versions(spark, ws).read()


def _bulk_table(spark: SparkSession, exports_dir: str, name: str):
    """Workspace whose monthly table is built from the bulk export alone."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, name)
    jobs.stage_all(p, ws, ingest_runs=0, users=False)
    jobs.build_monthly(spark, ws)
    return p, ws


def refresh_incremental(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Table from the bulk export, lake gains runs 1..60, then a three-month refresh."""
    p, ws = _bulk_table(spark, exports_dir, "refresh_incremental")
    jobs.append_ingested(p, ws)
    return jobs.refresh_monthly(spark, ws, REFRESH_AS_OF, REPROCESS_MONTHS)


def delete_insert(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Merge the ratings of runs 1..30's rows into the table built from the bulk export."""
    p, ws = _bulk_table(spark, exports_dir, "delete_insert")
    delta_rows = models.stg_reviews(p.ingested_rows(DELTA_RUNS).select(*LAKE_COLUMNS))
    delta = models.business_monthly_ratings(delta_rows, jobs.staged_business(spark, ws))
    merge_delete_insert(spark, ws.monthly, delta)
    return read_monthly_table(spark, ws.monthly)


def rebuild_months(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Table from the bulk export, lake gains runs 1..60, months from 2021-12 rebuilt whole."""
    p, ws = _bulk_table(spark, exports_dir, "rebuild_months")
    jobs.append_ingested(p, ws)
    return jobs.rebuild_from(spark, ws, REBUILD_FROM)


# -- checks and jobs ---------------------------------------------------------------


def quality_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The fifteen checks over the lake after ingest, the dimensions and the full table.

    Returns the stored report; the job itself raises on a failed check.
    """
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "quality_report")
    try:
        return jobs.quality_job(p, ws)
    except QualityGateError as exc:
        return exc.report


def full_build_job(spark: SparkSession, exports_dir: str) -> DataFrame:
    """End-to-end batch job; returns its check report (the job itself raises on a failed check)."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "full_build_job")
    try:
        return jobs.full_build_job(p, ws)
    except QualityGateError as exc:
        return exc.report


def incremental_run_job(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Sixty scheduled invocations of ingest, refresh and checks; returns the final table."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "incremental_run_job")
    jobs.incremental_run_job(p, ws)
    return jobs.monthly_versions(spark, ws).read()


def erase_closed_accounts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """After the sixty ingest runs, erase the reviews of users the export no longer has; return the monthly table."""
    p, ws, ingest = _run_ingest(spark, exports_dir, "erase_closed_accounts")
    jobs.stage_dimensions(p, ws)
    jobs.build_monthly(spark, ws)
    erasure.erase_users(spark, ws, erasure.closed_accounts(spark, ws), ingest.content_path)
    return read_monthly_table(spark, ws.monthly)


def monthly_table_versions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Sixty scheduled invocations, and what each changed in the table it published."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "monthly_table_versions")
    jobs.incremental_run_job(p, ws)
    return jobs.version_history(spark, ws)


def monthly_rating_changes(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Business months whose figures each ingest run changed, kept up to date from the changes alone."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "monthly_rating_changes")
    rows = jobs.rows_by_run(p, ws)
    figures = MonthlyFigures(spark, ws.path("marts", "monthly_figures"))
    # One number per run that brought rows, and run 0 for the bulk export.
    runs = {0} | {r["run_id"] for r in rows.select("run_id").distinct().collect()}
    for run_id in sorted(runs):
        figures.apply(run_id, models.stg_reviews(rows.where(F.col("run_id") == run_id)))
    return figures.changes()


# -- export diagnostics ------------------------------------------------------------------


def malformed_lines(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Quarantine review lines that are not JSON objects into their own table; return it."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "malformed_lines")
    path = ws.path("quarantine", "review_lines")
    diagnostics.malformed_lines(p.exports.review_lines()).write.mode("overwrite").option(
        "compression", "zstd"
    ).parquet(path)
    return spark.read.parquet(path)


def load_record_counts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Records and blank lines per delivered review file."""
    p = _pipeline(spark, exports_dir)
    return diagnostics.load_record_counts(p.exports.review_lines(), p.exports.landing_files())


def cast_failures(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Values present in the exports that the lenient casts turn into NULL."""
    p = _pipeline(spark, exports_dir)
    return diagnostics.cast_failures(
        {
            "review": p.exports.review_lines(),
            "business": p.exports.business_lines(),
            "user": p.exports.user_lines(),
        }
    )


def bad_review_dates(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Review lines whose date is given but does not parse."""
    return diagnostics.bad_review_dates(_pipeline(spark, exports_dir).exports.review_lines())


def schema_drift_report(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Field names and JSON value types per delivered review file."""
    return diagnostics.schema_drift_report(_pipeline(spark, exports_dir).exports.review_lines())


def exact_duplicate_lines(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Review lines repeated verbatim within or across delivered files."""
    return diagnostics.exact_duplicate_lines(_pipeline(spark, exports_dir).exports.review_lines())


def review_id_conflicts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Review ids whose versions disagree on business or author."""
    return analytics.review_id_conflicts(_pipeline(spark, exports_dir).stg_reviews())


def approx_top_businesses(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Businesses holding at least one percent of all well-formed review lines delivered."""
    p = _pipeline(spark, exports_dir)
    objects = diagnostics.well_formed(p.exports.review_lines())
    rows = objects.select(staging.json_string("obj", "business_id").alias("business_id"))
    return analytics.heavy_hitters(rows, "business_id", 0.01)


# -- ingest audits -------------------------------------------------------------------------


def pending_landing_files(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per ingest run, the landing files it takes."""
    return ingest_plan.pending_files(_pipeline(spark, exports_dir).outcomes())


def ingest_run_audit(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per ingest run: files listed, taken, skipped, rejected, ingested and rows appended."""
    p = _pipeline(spark, exports_dir)
    return ingest_plan.run_audit(spark, p.outcomes(), p.runs)


def ingest_rejections(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per ingest run, the landing files it rejected for a malformed line."""
    return ingest_plan.rejections(_pipeline(spark, exports_dir).outcomes())


def late_reviews_outside_window(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Rows a run ingests that are dated before that run's reprocess cutoff."""
    p = _pipeline(spark, exports_dir)
    rows = p.ingested_rows(keep=("file_name", "run_id"))
    clock = p.clock_col(F.col("run_id"))
    cutoff = F.add_months(F.trunc(F.to_date(clock), "month"), -REPROCESS_MONTHS).cast(
        "timestamp_ntz"
    )
    return (
        rows.withColumn("cutoff", cutoff)
        .where(F.col("review_ts").isNotNull() & (F.col("review_ts") < F.col("cutoff")))
        .select("run_id", "file_name", "review_id", "review_ts", "cutoff")
    )


class IngestStopped(RuntimeError):
    """Raised by a step hook to stop an ingest at a chosen point."""


def _stop_once_at(step: str, after: int):
    """A step hook that stops the ingest the first time ``step`` completes after ``after`` calls."""
    seen = {"n": 0, "stopped": False}

    def hook(name: str, run_id: int) -> None:
        if name == step and not seen["stopped"]:
            seen["n"] += 1
            if seen["n"] > after:
                seen["stopped"] = True
                raise IngestStopped(f"stopped after {name} in run {run_id}")

    return hook


def resume_ingest_after_stop(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stop the landing ingest twice mid-run and restart it; return the final ledger.

    The first stop falls after a file's rows are written and before it is
    archived or recorded (its rows are then appended again on restart); the
    second falls after archiving and before the ledger row (completed from
    the archive on restart).  Each restart is a new ingest over the same
    tables, resuming from their state.
    """
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "resume_ingest_after_stop")
    jobs.stage_bulk_reviews(p, ws)
    stops = [_stop_once_at("rows_written", 1), _stop_once_at("archived", 2), None]
    job = None
    for hook in stops:
        job = LandingIngest(
            spark,
            p.exports.landing_files(),
            p.exports.delivered_review_lines(),
            ws.path("ingest"),
            ws.lake,
            initial_ledger=p.exports.processed_files(),
            on_step=hook,
        )
        try:
            job.run_all(p.runs, p.first_clock, p.step)
            break
        except IngestStopped:
            continue
    return job.ledger()


# -- checks ---------------------------------------------------------------------------------


def check_not_null(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Staged review rows NULL in review_id, business_id or user_id, once per such column."""
    stg = _pipeline(spark, exports_dir).stg_reviews()
    return check_ops.not_null_violations(stg, ["review_id", "business_id", "user_id"])


def check_unique(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Repeated non-NULL keys of staged businesses, staged users and deduplicated reviews."""
    p = _pipeline(spark, exports_dir)
    parts = [
        ("stg_business", "business_id", p.business()),
        ("stg_users", "user_id", p.users()),
        ("int_reviews_deduped", "review_id", p.latest_ratings()),
    ]
    out = None
    for model, column, df in parts:
        v = check_ops.unique_violations(df.select(column), column).select(
            F.lit(model).alias("model"),
            F.lit(column).alias("column"),
            F.col(column).alias("value"),
            F.col("occurrences").cast("bigint").alias("occurrences"),
        )
        out = v if out is None else out.unionByName(v)
    return out


def check_unique_combination(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Business and month pairs held by more than one row of the monthly table."""
    monthly = business_monthly_ratings(spark, exports_dir)
    return check_ops.unique_combination_violations(monthly, ["business_id", "review_month"]).select(
        "business_id", "review_month", F.col("occurrences").cast("bigint").alias("occurrences")
    )


# -- review analytics ------------------------------------------------------------------------


def orphan_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Deduplicated reviews whose business the business export lacks, per business id."""
    p = _pipeline(spark, exports_dir)
    return analytics.orphan_reviews(p.latest_ratings(), p.business())


def orphan_user_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Deduplicated reviews whose author the user export lacks, per user id."""
    p = _pipeline(spark, exports_dir)
    return analytics.orphan_user_reviews(p.latest_ratings(), p.users())


def duplicate_businesses(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Business ids staged on several rows, with the fields that disagree."""
    cols = [c for c in STG_BUSINESS_COLUMNS if c != "business_id"]
    return people.duplicate_rows_report(_pipeline(spark, exports_dir).business(), "business_id", cols)


def duplicate_users(spark: SparkSession, exports_dir: str) -> DataFrame:
    """User ids staged on several rows, with the fields that disagree."""
    cols = [c for c in STG_USER_COLUMNS if c != "user_id"]
    return people.duplicate_rows_report(_pipeline(spark, exports_dir).users(), "user_id", cols)


def business_review_count_check(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Each staged business's stated review count against the reviews the lake holds."""
    p = _pipeline(spark, exports_dir)
    return analytics.business_review_count_check(p.latest_ratings(), p.business())


def business_first_last_review(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Every staged business with its review count and first and latest review time."""
    p = _pipeline(spark, exports_dir)
    return analytics.business_first_last_review(p.latest_ratings(), p.business())


def business_star_reconciliation(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Stated stars against the half-star-rounded mean of each business's reviews."""
    p = _pipeline(spark, exports_dir)
    return analytics.business_star_reconciliation(p.latest_ratings(), p.business())


def city_monthly_ratings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reviews, businesses and mean rating per normalised city, state and month."""
    p = _pipeline(spark, exports_dir)
    return analytics.city_monthly_ratings(p.latest_ratings(), p.business())


def category_monthly_ratings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reviews, businesses and mean rating per business category and month."""
    p = _pipeline(spark, exports_dir)
    return analytics.category_monthly_ratings(p.latest_ratings(), p.business())


def business_rating_trend(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Month-over-month change of each business's mean rating."""
    return analytics.business_rating_trend(_pipeline(spark, exports_dir).latest_ratings())


def top_businesses_per_month(spark: SparkSession, exports_dir: str) -> DataFrame:
    """The ten most-reviewed businesses of every month."""
    return analytics.top_businesses_per_month(_pipeline(spark, exports_dir).latest_ratings())


def rating_distribution(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per business, reviews at each star level, other values, NULL stars and total."""
    return analytics.rating_distribution(_pipeline(spark, exports_dir).latest_ratings())


def review_version_history(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per review id: versions, time and rating spans, distinct texts."""
    return analytics.review_version_history(_pipeline(spark, exports_dir).stg_reviews())


def edited_reviews(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reviews whose latest version changed the rating of the earliest one."""
    return analytics.edited_reviews(_pipeline(spark, exports_dir).stg_reviews())


def user_activity_summary(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per reviewing user: activity, mean rating and the review count the export states."""
    p = _pipeline(spark, exports_dir)
    return people.user_activity_summary(p.latest_ratings(), p.users())


def review_weekday_hour_activity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reviews and mean rating per ISO weekday and hour of the day."""
    return analytics.review_weekday_hour_activity(_pipeline(spark, exports_dir).latest_ratings())


def review_length_by_stars(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Text length statistics per star value."""
    return analytics.review_length_by_stars(_pipeline(spark, exports_dir).reviews_deduped())


def rolling_three_month_ratings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Trailing three-month reviews and mean rating per business month."""
    return analytics.rolling_three_month_ratings(_pipeline(spark, exports_dir).latest_ratings())


def new_vs_returning_reviewers(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per month: active, first-time and returning reviewers, and reviews."""
    return analytics.new_vs_returning_reviewers(_pipeline(spark, exports_dir).latest_ratings())


def reviews_mentioning_term(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per business, reviews mentioning the term ``MENTION_TERM`` as a whole word."""
    return analytics.reviews_mentioning_term(
        _pipeline(spark, exports_dir).reviews_deduped(), MENTION_TERM
    )


def approx_distinct_reviewers(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reviews and approximate distinct reviewers per business and year."""
    return analytics.approx_distinct_reviewers(_pipeline(spark, exports_dir).latest_ratings())


def approx_text_length_quantiles(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per year."""
    return analytics.approx_text_length_quantiles(_pipeline(spark, exports_dir).reviews_deduped())


def businesses_reviewed_together(spark: SparkSession, exports_dir: str) -> DataFrame:
    """For every business, the ten others that share most of its reviewers."""
    return analytics.businesses_reviewed_together(_pipeline(spark, exports_dir).latest_ratings())


def sample_reviews_by_year(spark: SparkSession, exports_dir: str) -> DataFrame:
    """A reproducible one-percent sample of deduplicated reviews (every year, NULL year too)."""
    deduped = _pipeline(spark, exports_dir).reviews_deduped()
    return analytics.sample_by_key_hash(deduped, "review_id", SAMPLE_FRACTION, SAMPLE_SEED)


# -- users --------------------------------------------------------------------------------------


def user_friend_edges(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Distinct directed friend pairs from each user's friends text."""
    return people.user_friend_edges(_pipeline(spark, exports_dir).user_objects())


def friend_graph_components(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Connected components of the friend graph over staged users."""
    p = _pipeline(spark, exports_dir)
    return people.friend_graph_components(p.users(), people.user_friend_edges(p.user_objects()))


def user_influence_rank(spark: SparkSession, exports_dir: str) -> DataFrame:
    """PageRank of staged users over the directed friend graph."""
    p = _pipeline(spark, exports_dir)
    return people.user_influence_rank(p.users(), people.user_friend_edges(p.user_objects()))


def elite_users_per_year(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Distinct users holding elite status per year."""
    return people.elite_users_per_year(_pipeline(spark, exports_dir).user_objects())


def reviewer_cohorts(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per sign-up year: users, reviewing users and their reviews."""
    p = _pipeline(spark, exports_dir)
    return people.reviewer_cohorts(p.users(), p.latest_ratings())


def business_open_hours(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Weekly opening spans per business and weekday, with minutes open."""
    return people.business_open_hours(_pipeline(spark, exports_dir).business_objects())


def incremental_drift(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Business months where the incrementally kept table and a full rebuild disagree."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, "incremental_drift")
    jobs.incremental_run_job(p, ws)
    incremental = jobs.monthly_versions(spark, ws).read()
    full = models.business_monthly_ratings(
        models.stg_reviews(read_lake(spark, ws.lake)), jobs.staged_business(spark, ws)
    )
    return analytics.table_drift(incremental, full)


# -- streams over the lake ---------------------------------------------------------------------


def _lake_stream_scenario(spark: SparkSession, exports_dir: str, name: str, drain):
    """Stage the bulk export, drain the stream, then after each landing run drain it again."""
    p = _pipeline(spark, exports_dir)
    ws = Workspace.create(spark, name)
    jobs.stage_bulk_reviews(p, ws)
    drain(p, ws)
    job = LandingIngest(
        spark,
        p.exports.landing_files(),
        p.exports.delivered_review_lines(),
        ws.path("ingest"),
        ws.lake,
        initial_ledger=p.exports.processed_files(),
    )
    for r in range(1, p.runs + 1):
        job.run(r, p.clock(r))
        drain(p, ws)
    return p, ws


def stream_dedupe_latest(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Latest version of every review kept by a stream over the lake, run by run."""
    from revlake.streaming.state import read_latest, start_latest_versions

    def drain(p, ws):
        start_latest_versions(spark, ws.lake, ws.path("state", "latest"), ws.path("checkpoints", "latest"))

    _, ws = _lake_stream_scenario(spark, exports_dir, "stream_dedupe_latest", drain)
    return read_latest(spark, ws.path("state", "latest"))


def stream_upsert_monthly_ratings(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Monthly table kept current by upserting the business months each landing run touches."""
    from revlake.streaming.state import start_monthly_upserts

    def drain(p, ws):
        if not jobs.table_exists_at(ws.business):
            jobs.stage_dimensions(p, ws, users=False)
        start_monthly_upserts(
            spark, ws.lake, jobs.staged_business(spark, ws), ws.monthly, ws.path("checkpoints", "monthly")
        )

    _, ws = _lake_stream_scenario(spark, exports_dir, "stream_upsert_monthly_ratings", drain)
    return read_monthly_table(spark, ws.monthly)


def compact_lake_partitions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Ingest the sixty runs (many small files per year), compact every year; return the rows."""
    from revlake.operators.compaction import compact_partitions

    p, ws, _ = _run_ingest(spark, exports_dir, "compact_lake_partitions")
    compacted = ws.path("lake", "reviews_compacted")
    compact_partitions(spark, read_lake(spark, ws.lake), compacted, "review_year")
    return read_lake(spark, compacted)


def business_keywords(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per business, the ten words that set its reviews apart."""
    return discovery.business_keywords(_pipeline(spark, exports_dir).reviews_deduped())


def business_recommendations(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per reviewer, ten open businesses they have not reviewed, by relation to those they have."""
    p = _pipeline(spark, exports_dir)
    return discovery.business_recommendations(p.latest_ratings(), p.business())


def nearby_competitors(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Per business, its rating beside those of a shared category within three kilometres."""
    p = _pipeline(spark, exports_dir)
    return discovery.nearby_competitors(p.latest_ratings(), p.business())


def ratings_by_attribute(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Ratings of the businesses that have each value of each attribute."""
    p = _pipeline(spark, exports_dir)
    return discovery.ratings_by_attribute(p.latest_ratings(), p.business_objects())


def predict_review_stars(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Fit a text model of star ratings and predict every deduplicated review's stars."""
    from revlake.plans.learning import predict_stars

    return predict_stars(_pipeline(spark, exports_dir).reviews_deduped())
