"""Batch jobs that store their results: staging, monthly table, refreshes and checks.

A :class:`~revlake.session.Workspace` names the folders of one deployment;
every job reads and writes only below it.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.functions.time import cutoff_value
from revlake.operators.dedupe import latest_per_key, review_order
from revlake.operators.merge import (
    delete_insert,
    read_monthly_table,
    rebuild_months,
    replace_wrong_months,
    table_exists,
    write_monthly_table,
)
from revlake.operators.versions import TableVersions
from revlake.plans import models, staging
from revlake.plans.folder_ingest import FolderIngest
from revlake.plans.ingest import LandingIngest
from revlake.plans.pipeline import REPROCESS_MONTHS, ReviewPipeline
from revlake.plans.quality import (
    CHECKED,
    KeptCounts,
    QualityGateError,
    enforce,
    quality_report,
    write_report,
)
from revlake.schemas import STG_BUSINESS_COLUMNS, STG_REVIEW_COLUMNS, STG_USER_COLUMNS
from revlake.session import Workspace
from revlake.sources.lake import read_lake, write_lake
from revlake.sources.paths import table_exists as path_has_table

log = logging.getLogger(__name__)

DEDUPED, MONTHLY = "int_reviews_deduped", "mart_business_monthly_ratings"


# -- staging ------------------------------------------------------------------


def stage_bulk_reviews(pipeline: ReviewPipeline, ws: Workspace, mode: str = "append") -> int:
    return staging.stage_reviews(pipeline.exports.bulk_review_lines(), ws.lake, mode)


def stage_dimensions(pipeline: ReviewPipeline, ws: Workspace, users: bool = True) -> dict[str, int]:
    counts = {
        "business": staging.stage_business(
            pipeline.spark, pipeline.exports.business_lines(), ws.business
        )
    }
    if users:
        counts["users"] = staging.stage_users(pipeline.spark, pipeline.exports.user_lines(), ws.users)
    return counts


def table_exists_at(path: str) -> bool:
    return path_has_table(path)


def staged_business(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.parquet(ws.business).select(*STG_BUSINESS_COLUMNS)


def staged_users(spark: SparkSession, ws: Workspace) -> DataFrame:
    return spark.read.parquet(ws.users).select(*STG_USER_COLUMNS)


def append_ingested(pipeline: ReviewPipeline, ws: Workspace, runs: int | None = None) -> None:
    """Apply ingest runs ``1..runs`` to the lake in one write (a backfill)."""
    write_lake(pipeline.ingested_rows(runs), ws.lake, "append")


def stage_all(
    pipeline: ReviewPipeline,
    ws: Workspace,
    ingest_runs: int | None = 0,
    users: bool = True,
    mode: str = "append",
) -> None:
    """Stage the lake and the dimensions, the independent jobs running concurrently.

    The lake gets the bulk export plus, when ``ingest_runs`` is not 0, the
    rows of ingest runs ``1..ingest_runs`` (``None``: all runs) in a single
    write.  Spark schedules jobs submitted from several threads side by
    side, so the small dimension jobs use cores the review job leaves idle.
    """
    def lake() -> None:
        rows = pipeline.bulk_reviews()
        if ingest_runs != 0:
            rows = rows.unionByName(pipeline.ingested_rows(ingest_runs))
        write_lake(rows, ws.lake, mode)

    with ThreadPoolExecutor(max_workers=3) as pool:
        futures = [pool.submit(lake), pool.submit(stage_dimensions, pipeline, ws, users)]
        for f in futures:
            f.result()


# -- monthly table --------------------------------------------------------------


def build_monthly(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Full build: replace the whole monthly table from every lake row."""
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    write_monthly_table(models.business_monthly_ratings(stg, staged_business(spark, ws)), ws.monthly)
    return read_monthly_table(spark, ws.monthly)


def refresh_monthly(
    spark: SparkSession, ws: Workspace, as_of: dt.datetime | None = None, months: int = REPROCESS_MONTHS
) -> DataFrame:
    """Refresh the last ``months`` months by delete-and-insert; build the table when absent.

    ``as_of`` (default: now, UTC) sets only the lower bound of the window.
    Only month partitions the delta touches are read and rewritten.
    """
    if not table_exists(spark, ws.monthly):
        return build_monthly(spark, ws)
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cutoff = cutoff_value(as_of, months)
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    delta = models.window_delta(stg, staged_business(spark, ws), cutoff)
    delete_insert(spark, ws.monthly, delta)
    return read_monthly_table(spark, ws.monthly)


def rebuild_from(spark: SparkSession, ws: Workspace, from_month: dt.datetime) -> DataFrame:
    """Recompute every month from ``from_month`` on and replace those months whole."""
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    recomputed = models.window_delta(stg, staged_business(spark, ws), from_month)
    rebuild_months(spark, ws.monthly, recomputed, from_month.strftime("%Y-%m-%d %H:%M:%S"))
    return read_monthly_table(spark, ws.monthly)


def repair_monthly(spark: SparkSession, ws: Workspace) -> list[str | None]:
    """Bring the monthly table in line with the lake; return the months that were wrong.

    Only the partitions of those months are written, so a second repair writes nothing.
    """
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    right = models.business_monthly_ratings(stg, staged_business(spark, ws)).checkpoint(eager=True)
    return replace_wrong_months(spark, ws.monthly, right)


# -- checks ---------------------------------------------------------------------


def check_workspace(spark: SparkSession, ws: Workspace, latest: DataFrame | None = None) -> DataFrame:
    """The fifteen checks over the workspace's stored lake, dimensions and monthly table.

    ``latest`` is a maintained latest-version table to check instead of
    deduplicating the whole lake again.
    """
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    return quality_report(
        stg,
        staged_business(spark, ws),
        staged_users(spark, ws),
        models.reviews_deduped(stg) if latest is None else latest,
        read_monthly_table(spark, ws.monthly),
    )


def run_checks(
    spark: SparkSession, ws: Workspace, label: str, latest: DataFrame | None = None
) -> DataFrame:
    """Write the check report for ``label`` and return it (checks run after publishing)."""
    return write_report(check_workspace(spark, ws, latest), ws.reports, label)


def refresh_latest(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Merge lake files not yet seen into the latest-version table; return the table.

    A file-source stream over the lake remembers, in its checkpoint, which
    files it has merged, so each file is merged once even across failures.
    """
    from revlake.streaming.state import read_latest, start_latest_versions

    start_latest_versions(spark, ws.lake, ws.path("state", "latest"), ws.path("checkpoints", "latest"))
    return read_latest(spark, ws.path("state", "latest"))


def rows_by_run(pipeline: ReviewPipeline, ws: Workspace) -> DataFrame:
    """Lake rows stored by the run that brought them; run 0 is the bulk export."""
    arrived = ws.path("arrived")
    rows = pipeline.bulk_reviews().withColumn("run_id", F.lit(0).cast("bigint"))
    rows = rows.unionByName(pipeline.ingested_rows(keep=("run_id",)).select(*rows.columns))
    rows.hint("rebalance", "run_id").write.partitionBy("run_id").parquet(arrived)
    return pipeline.spark.read.parquet(arrived)


def winning_runs(rows: DataFrame) -> DataFrame:
    """Latest versions after every run at once: each row that wins, with the runs ``since`` and ``until`` which it does.

    A version wins from the run that brings it until the first run that brings one ranking
    higher.  Of each review and run only the highest version matters, so an id with many
    versions, such as NULL, is reduced before it is compared across runs.
    """
    order = review_order(STG_REVIEW_COLUMNS)
    best = latest_per_key(rows.select(*STG_REVIEW_COLUMNS, "run_id"), ["review_id", "run_id"], order)
    higher = Window.partitionBy("review_id").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        best.withColumn("until", F.min("run_id").over(higher))
        .where(F.col("until").isNull() | (F.col("until") > F.col("run_id")))
        .select(*STG_REVIEW_COLUMNS, F.col("run_id").alias("since"), "until")
        .withColumn("text", F.sha2("text", 256))
    )


def differences_by_run(table: DataFrame, fresh: DataFrame, runs: int) -> DataFrame:
    """Per run ``at`` with any, the rows found only in ``table`` or only in ``fresh``, both with ``since`` and ``until``.

    A row counts up where the table starts to hold it and down where it stops, and the other
    way round for the fresh rows.  Where both agree, that leaves nothing.
    """
    sides = table.select(*STG_REVIEW_COLUMNS, "since", "until", F.lit(1).alias("_n")).unionByName(
        fresh.select(*STG_REVIEW_COLUMNS, "since", "until", F.lit(-1).alias("_n"))
    )
    steps = F.array(
        F.struct(F.col("since").alias("at"), F.col("_n").alias("step")),
        F.struct(F.col("until").alias("at"), (-F.col("_n")).alias("step")),
    )
    left = (
        sides.select(*STG_REVIEW_COLUMNS, F.inline(steps))
        .where(F.col("at").isNotNull())
        .groupBy(*STG_REVIEW_COLUMNS, "at").agg(F.sum("step").alias("step"))
        .where("step != 0")
    )
    by_row = Window.partitionBy(*STG_REVIEW_COLUMNS).orderBy("at")
    end = F.coalesce(F.lead("at").over(by_row) - 1, F.lit(runs))
    return (
        left.select(F.abs(F.sum("step").over(by_row)).alias("n"), "at", end.alias("end"))
        .select("n", F.explode(F.sequence("at", "end")).alias("at"))
        .groupBy("at").agg(F.sum("n").alias("differences"))
    )


def latest_versions_audit(pipeline: ReviewPipeline, ws: Workspace) -> DataFrame:
    """Per run, what it changed in the latest-version table and how that differs from a fresh dedupe.

    Run 0 brings the bulk export, later runs the rows they ingest.  The table keeps what it
    held after each run, so all its states are compared in one pass over the lake's rows.
    """
    from revlake.streaming.state import latest_history, upsert_latest

    spark, state = pipeline.spark, ws.path("state", "latest")
    rows = rows_by_run(pipeline, ws)
    for r in range(pipeline.runs + 1):
        upsert_latest(spark, models.stg_reviews(rows.where(F.col("run_id") == r)), state, r)
    table = latest_history(spark, state)
    ends = table.groupBy(F.col("until").alias("at")).agg(F.count("*").alias("ended"))
    starts = table.groupBy(F.col("since").alias("at")).agg(
        F.count("*").alias("started"),
        F.count_if("inserted").alias("inserted"),
        F.count_if("replaced").alias("replaced"),
    )
    fresh = winning_runs(rows)
    found = starts.join(ends, "at", "full").join(differences_by_run(table, fresh, pipeline.runs), "at", "full")
    after = Window.orderBy("run_id")
    # One row per run.
    return (
        spark.range(pipeline.runs + 1).withColumnRenamed("id", "run_id")
        .join(found.withColumnRenamed("at", "run_id"), "run_id", "left").na.fill(0)
        .select(
            "run_id", F.sum(F.col("started") - F.col("ended")).over(after).alias("table_rows"),
            "inserted", "replaced", "differences",
        )
    )


# -- end-to-end jobs ------------------------------------------------------------


def quality_job(pipeline: ReviewPipeline, ws: Workspace) -> DataFrame:
    """Stage and ingest everything, publish the monthly table, store the checks' report, then raise if one failed."""
    stage_all(pipeline, ws, ingest_runs=None)
    build_monthly(pipeline.spark, ws)
    return enforce(run_checks(pipeline.spark, ws, "quality_report"))


def full_build_job(pipeline: ReviewPipeline, ws: Workspace) -> DataFrame:
    """Stage the three exports, build the monthly table in full, run the checks.

    Raises :class:`QualityGateError` after the table and report are written if
    a check failed.  Reruns give the same tables: the lake and the dimensions
    are overwritten, so nothing doubles.
    """
    spark = pipeline.spark
    stage_all(pipeline, ws, ingest_runs=0, mode="overwrite")
    build_monthly(spark, ws)
    report = run_checks(spark, ws, "full_build")
    return enforce(report)


def monthly_versions(spark: SparkSession, ws: Workspace) -> TableVersions:
    """The monthly table that scheduled invocations keep, one version for each."""
    return TableVersions(spark, ws.path("marts", "monthly_versions"))


class ScheduledJob:
    """Invocations that ingest new files, refresh the monthly table and check all models.

    ``ingest(run_id, clock)`` appends what has arrived to the lake and returns the number
    of rows.  The dimensions must be staged, and stay as they are while the job lives.  The checks on deduplicated reviews read a
    latest-version table that is brought up to date whenever rows arrived (see
    :func:`refresh_latest`), instead of deduplicating the whole lake every time.  Each
    invocation counts the refreshed months, and the reviews when rows arrived, and adds what
    has changed to the counts of before; the report always covers all rows of all tables.

    Every invocation runs all stages, also when nothing arrived, and stops at the first
    that fails.  A failed check raises :class:`QualityGateError` after table and report
    are written; it leaves the next invocation free to run.
    """

    def __init__(
        self,
        spark: SparkSession,
        ws: Workspace,
        ingest: Callable[[int, dt.datetime], int],
        months: int = REPROCESS_MONTHS,
    ) -> None:
        self.spark, self.ws, self.ingest, self.months = spark, ws, ingest, months
        self.versions = monthly_versions(spark, ws)
        self.latest: DataFrame | None = None
        self.checks = KeptCounts()
        self.business = staged_business(spark, ws)
        self.users = staged_users(spark, ws)

    def run(self, run_id: int, clock: dt.datetime) -> DataFrame:
        """One invocation; returns its check report."""
        appended = self.ingest(run_id, clock)
        changes = {}
        # Both read the lake and neither needs the other, so they run side by side.
        with ThreadPoolExecutor(max_workers=1) as pool:
            # A new process cannot know what an earlier one left to merge.
            if appended or self.latest is None:
                self.reviews = models.stg_reviews(read_lake(self.spark, self.ws.lake))
                latest = pool.submit(self._refresh_latest)
            else:
                latest = None
            changes[MONTHLY] = self._refresh_monthly(run_id, clock)
            if latest:
                changes[DEDUPED] = latest.result()
        tables = (self.reviews, self.business, self.users, self.latest, self.versions.read())
        changes = {model: change for model, change in changes.items() if change}
        report = self.checks.report(self.spark, dict(zip(CHECKED, tables, strict=True)), changes)
        return enforce(write_report(report, self.ws.reports, f"run_{run_id:04d}"))

    def _refresh_latest(self) -> tuple[DataFrame, DataFrame] | None:
        """Bring the latest versions up to date; return the rows that came and went if they were known before."""
        from revlake.streaming.state import changes_since, last_epoch

        state = self.ws.path("state", "latest")
        known, before = self.latest is not None, last_epoch(state)
        self.latest = refresh_latest(self.spark, self.ws)
        return changes_since(self.spark, state, before) if known and last_epoch(state) > before else None

    def _refresh_monthly(self, run_id: int, clock: dt.datetime) -> tuple[DataFrame, DataFrame] | None:
        """Publish this invocation's monthly table; return its refreshed months and what they held before."""
        published = self.versions.numbers()
        if not published:
            self.versions.publish(run_id, models.business_monthly_ratings(self.reviews, self.business))
            return None
        cutoff = cutoff_value(clock, self.months)
        self.versions.refresh(run_id, models.window_delta(self.reviews, self.business, cutoff), cutoff)
        start = cutoff.strftime("%Y-%m-%d")
        return self.versions.read(since=start), self.versions.read(published[-1], start)


def incremental_run_job(
    pipeline: ReviewPipeline,
    ws: Workspace,
    runs: int | None = None,
    months: int = REPROCESS_MONTHS,
) -> dict[int, DataFrame]:
    """Stage the bulk export and the dimensions, then run invocations 1..runs; return their check reports."""
    stage_all(pipeline, ws, ingest_runs=0, mode="overwrite")
    deliveries = LandingIngest(
        pipeline.spark,
        pipeline.exports.landing_files(),
        pipeline.exports.delivered_review_lines(),
        ws.path("ingest"),
        ws.lake,
        initial_ledger=pipeline.exports.processed_files(),
    )
    job = ScheduledJob(pipeline.spark, ws, lambda r, clock: deliveries.run(r, clock).rows_appended, months)
    return run_invocations(job, {r: pipeline.clock(r) for r in range(1, (runs or pipeline.runs) + 1)})


def run_invocations(
    job: ScheduledJob, clocks: dict[int, dt.datetime], before: Callable[[int], None] = lambda run_id: None
) -> dict[int, DataFrame]:
    """Run one invocation after another, each after ``before(run_id)``; return their check reports.

    Only failed checks let the next invocation run; any other error is raised.
    """
    reports = {}
    for run_id, clock in clocks.items():
        before(run_id)
        try:
            reports[run_id] = job.run(run_id, clock)
        except QualityGateError as exc:
            log.info("invocation %s failed its checks: %s", run_id, exc)
            reports[run_id] = exc.report
    return reports


def folder_job(
    spark: SparkSession,
    ws: Workspace,
    landing: str,
    initial_ledger: DataFrame | None = None,
    on_step: Callable[[str, int], None] = lambda step, run_id: None,
) -> ScheduledJob:
    """The scheduled job over a real landing folder; lake and dimensions must be staged in ``ws``."""
    files = FolderIngest(spark, landing, ws.path("ingest"), ws.lake, initial_ledger, on_step)
    return ScheduledJob(spark, ws, lambda run_id, clock: files.run(run_id, clock).rows_appended)


def version_history(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Per published version of the monthly table: its rows, their reviews, and rows added and removed."""
    versions = monthly_versions(spark, ws)
    copies = F.col("copies")
    changes = (
        versions.history()
        .groupBy("version")
        .agg(
            F.sum(F.greatest(copies, F.lit(0))).alias("added"),
            F.sum(F.greatest(-copies, F.lit(0))).alias("removed"),
            F.sum(copies * F.col("review_cnt")).alias("reviews"),
        )
    )
    # One row per version reaches the driver.
    found = {r["version"]: r for r in changes.collect()}
    rows, table_rows, reviews = [], 0, 0
    for number in versions.numbers():
        change = found.get(number, {"added": 0, "removed": 0, "reviews": 0})
        table_rows += change["added"] - change["removed"]
        reviews += change["reviews"]
        rows.append((number, table_rows, reviews, change["added"], change["removed"]))
    return spark.createDataFrame(
        rows, "run_id bigint, table_rows bigint, reviews bigint, rows_added bigint, rows_removed bigint"
    )


def repair_versions(spark: SparkSession, ws: Workspace, number: int) -> bool:
    """Publish version ``number`` of the scheduled table if the current one differs from a full rebuild.

    The new version keeps the months before the first wrong one as they are stored.
    """
    versions = monthly_versions(spark, ws)
    stg = models.stg_reviews(read_lake(spark, ws.lake))
    right = models.business_monthly_ratings(stg, staged_business(spark, ws)).checkpoint()
    wrong = versions.read().exceptAll(right).unionByName(right.exceptAll(versions.read()))
    first = wrong.agg(F.min("review_month"), F.count("*"), F.count_if(F.col("review_month").isNull())).first()
    if not first[1]:
        return False
    if first[2]:
        versions.publish(number, right)
    else:
        start = first[0].strftime("%Y-%m-%d")
        versions.publish(number, right.where(F.col("review_month") >= first[0]), start)
    return True
