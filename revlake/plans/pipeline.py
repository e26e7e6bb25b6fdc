"""The review pipeline over one folder of raw export tables.

:class:`ReviewPipeline` exposes each stage as a lazy DataFrame derived from
the export tables: the bulk review rows, the outcome of the landing-file
ingest runs, the lake after those runs, the typed dimensions and the review
models.  Nothing here writes; jobs in :mod:`revlake.plans.jobs` materialise
what must be stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.operators.dedupe import dedupe_latest
from revlake.plans import ingest, models
from revlake.plans.staging import convert_review_lines, object_lines, typed_business, typed_users
from revlake.schemas import LAKE_COLUMNS
from revlake.sources.exports import ExportTables

# The landing folder is listed by ingest runs 1..60; run r lists it at
# 2022-01-01 06:00:00 UTC plus r days.
LANDING_RUNS = 60
FIRST_CLOCK = dt.datetime(2022, 1, 1, 6, 0, 0)
RUN_STEP = dt.timedelta(days=1)

# Months of the monthly table recomputed by a refresh.
REPROCESS_MONTHS = 3


class ReviewPipeline:
    """Lazy stages of the pipeline over the export tables in ``exports_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        exports_dir: str,
        runs: int = LANDING_RUNS,
        first_clock: dt.datetime = FIRST_CLOCK,
        step: dt.timedelta = RUN_STEP,
    ) -> None:
        self.spark = spark
        self.exports = ExportTables(spark, exports_dir)
        self.runs = runs
        self.first_clock = first_clock
        self.step = step

    # -- clock ---------------------------------------------------------------
    def clock(self, run_id: int) -> dt.datetime:
        return self.first_clock + run_id * self.step

    def clock_col(self, run_id: Column) -> Column:
        """Clock of a run as a TIMESTAMP_NTZ column (UTC)."""
        base = F.lit(self.first_clock.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
        seconds = run_id.cast("bigint") * F.lit(int(self.step.total_seconds()))
        return F.timestamp_add("SECOND", seconds, base)

    # -- reviews ---------------------------------------------------------------
    def bulk_reviews(self) -> DataFrame:
        """Typed review rows of the bulk export (run 0), as staging writes them."""
        return convert_review_lines(self.exports.bulk_review_lines(), "fail")

    def outcomes(self, runs: int | None = None) -> DataFrame:
        """Fate of every delivered file over ingest runs ``1..runs``."""
        return ingest.delivery_outcomes(
            self.exports.landing_files(),
            self.exports.delivered_review_lines(),
            self.exports.processed_files(),
            self.runs if runs is None else runs,
        )

    def ingested_rows(self, runs: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """Rows the ingest runs ``1..runs`` append to the lake."""
        return ingest.planned_rows(self.outcomes(runs), self.exports.delivered_review_lines(), keep)

    def lake(self, runs: int | None = None) -> DataFrame:
        """Lake contents after the bulk load and ingest runs ``1..runs``."""
        return self.bulk_reviews().unionByName(self.ingested_rows(runs).select(*LAKE_COLUMNS))

    def stg_reviews(self, runs: int | None = None) -> DataFrame:
        return models.stg_reviews(self.lake(runs))

    def reviews_deduped(self, runs: int | None = None) -> DataFrame:
        return models.reviews_deduped(self.stg_reviews(runs))

    def latest_ratings(self, runs: int | None = None) -> DataFrame:
        """Latest version of every review id without ``text``, which is then neither read nor shuffled.

        Versions that tie on all other columns differ in nothing but the text.
        """
        return dedupe_latest(self.stg_reviews(runs).drop("text"))

    # -- dimensions ------------------------------------------------------------
    def business_objects(self) -> DataFrame:
        return object_lines(self.exports.business_lines(), "drop")

    def user_objects(self) -> DataFrame:
        return object_lines(self.exports.user_lines(), "drop")

    def business(self) -> DataFrame:
        """Typed business rows as staging returns them (no write)."""
        return typed_business(self.business_objects())

    def users(self) -> DataFrame:
        """Typed user rows as staging returns them (no write)."""
        return typed_users(self.user_objects())
