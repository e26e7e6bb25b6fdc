"""Landing-file ingest: each new review file is appended to the lake once per name.

The landing folder is described by two tables: ``landing_files`` lists every
delivered file (``file_name``, ``run_id`` of the run before which it arrived)
and the delivered lines hold each file's text, line by line.  A file name can
be delivered again; a newer delivery replaces the file of that name in the
folder.

Rules of ingest run ``r``:

- it lists the files in the folder: per name the latest delivery up to ``r``,
  unless that delivery was ingested and moved to the archive;
- it takes names matching ``reviews_*.json*`` that the ledger does not hold;
  a known name is skipped even when its content is new;
- a taken file with a non-blank line that is not a JSON object is rejected:
  nothing is written and it stays, to be reported again by later runs;
- otherwise its non-blank lines are appended to the lake, the file is moved
  to the archive and a ledger row records its name, the UTC time and its
  record count (0 for a zero-byte file).

Two implementations share these rules.  :class:`LandingIngest` performs one
run at a time against durable tables (lake, archive, ledger) and can be
stopped and restarted at any point.  :func:`plan_runs` derives the outcome of a
whole sequence of runs in one distributed pass, for backfills, audits and
models that need "the lake after run N" without replaying the runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.functions.json_lines import with_parsed_objects
from revlake.functions.names import matches_review_file
from revlake.functions.time import UTC_STAMP_FORMAT
from revlake.plans.staging import convert_review_lines
from revlake.schemas import LEDGER_SCHEMA
from revlake.sources.lake import write_lake
from revlake.sources.paths import table_exists
from revlake.sources.rows import small_table

ARCHIVE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("archived_at_utc", T.StringType()),
    ]
)

DELIVERY_KEY = ["file_name", "run_id"]


def line_stats(delivered_lines: DataFrame) -> DataFrame:
    """Per delivered file: non-blank records, blank lines and malformed lines."""
    flagged = with_parsed_objects(delivered_lines.select(*DELIVERY_KEY, "line")).select(
        *DELIVERY_KEY, "blank", (~F.col("blank") & F.col("obj").isNull()).alias("malformed")
    )
    return flagged.groupBy(*DELIVERY_KEY).agg(
        F.count_if(~F.col("blank")).alias("records"),
        F.count_if("blank").alias("blank_lines"),
        F.count_if("malformed").alias("malformed_lines"),
    )


def delivery_outcomes(
    landing_files: DataFrame,
    delivered_lines: DataFrame,
    ledger: DataFrame,
    runs: int,
) -> DataFrame:
    """One row per delivered file with its fate over runs ``1..runs``.

    Columns: file_name, run_id, matches, known (name in the starting ledger),
    records, blank_lines, malformed_lines, status ('ignored', 'skipped',
    'rejected' or 'ingested'), ingest_run (run that ingested the name, if
    any), present_to (last run whose listing shows this delivery).

    For a name that can be taken, the first delivery without a malformed line
    is ingested at its own run; earlier deliveries are rejected while they sit
    in the folder and later ones are skipped.
    """
    deliveries = (
        landing_files.where((F.col("run_id") >= 1) & (F.col("run_id") <= runs))
        .select(*DELIVERY_KEY)
        .distinct()
    )
    known = ledger.select(F.col("filename").alias("file_name")).distinct().withColumn(
        "known", F.lit(True)
    )
    stats = line_stats(delivered_lines.where(F.col("run_id") <= runs))
    d = (
        deliveries.join(stats, DELIVERY_KEY, "left")
        .join(known, "file_name", "left")
        .select(
            *DELIVERY_KEY,
            matches_review_file("file_name").alias("matches"),
            F.coalesce("known", F.lit(False)).alias("known"),
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
            F.coalesce("malformed_lines", F.lit(0)).cast("bigint").alias("malformed_lines"),
        )
    )
    by_name = Window.partitionBy("file_name")
    takeable = F.col("matches") & ~F.col("known")
    good = takeable & (F.col("malformed_lines") == 0)
    d = d.withColumn("ingest_run", F.min(F.when(good, F.col("run_id"))).over(by_name))
    d = d.withColumn(
        "next_run", F.lead("run_id").over(Window.partitionBy("file_name").orderBy("run_id"))
    )
    status = (
        F.when(~F.col("matches"), "ignored")
        .when(F.col("known"), "skipped")
        .when(F.col("ingest_run").isNull() | (F.col("run_id") < F.col("ingest_run")), "rejected")
        .when(F.col("run_id") == F.col("ingest_run"), "ingested")
        .otherwise("skipped")
    )
    present_to = F.when(status == "ingested", F.col("run_id")).otherwise(
        F.coalesce(F.col("next_run") - 1, F.lit(runs))
    )
    return d.select(
        *DELIVERY_KEY,
        "matches",
        "known",
        "records",
        "blank_lines",
        "malformed_lines",
        status.alias("status"),
        "ingest_run",
        present_to.cast("bigint").alias("present_to"),
    )


def run_listing(outcomes: DataFrame) -> DataFrame:
    """One row per run and delivery present in the folder when that run lists it."""
    return outcomes.select(
        "*", F.explode(F.sequence(F.col("run_id"), F.col("present_to"))).alias("listed_run")
    ).withColumn(
        # The ledger holds the name at the start of the listed run.
        "in_ledger",
        F.col("known") | (F.col("ingest_run").isNotNull() & (F.col("ingest_run") < F.col("listed_run"))),
    )


def pending_files(outcomes: DataFrame) -> DataFrame:
    """Per run, the files it takes: present, matching and not yet in the ledger."""
    listing = run_listing(outcomes)
    return listing.where(F.col("matches") & ~F.col("in_ledger")).select(
        F.col("listed_run").alias("run_id"), "file_name"
    )


def rejections(outcomes: DataFrame) -> DataFrame:
    """Per run, the taken files rejected for a malformed line (they stay and recur)."""
    listing = run_listing(outcomes)
    return listing.where(
        F.col("matches") & ~F.col("in_ledger") & (F.col("malformed_lines") > 0)
    ).select(
        F.col("listed_run").cast("bigint").alias("run_id"),
        "file_name",
        F.col("run_id").cast("bigint").alias("delivered_run"),
        F.col("malformed_lines").cast("bigint").alias("malformed_lines"),
    )


def run_audit(spark: SparkSession, outcomes: DataFrame, runs: int) -> DataFrame:
    """Per run 1..runs: files present, matching, skipped, rejected, ingested and rows appended."""
    listing = run_listing(outcomes)
    taken = F.col("matches") & ~F.col("in_ledger")
    per_run = listing.groupBy(F.col("listed_run").alias("run_id")).agg(
        F.count(F.lit(1)).alias("files_present"),
        F.count_if(F.col("matches")).alias("files_matching"),
        F.count_if(F.col("matches") & F.col("in_ledger")).alias("files_skipped"),
        F.count_if(taken & (F.col("malformed_lines") > 0)).alias("files_rejected"),
        F.count_if(taken & (F.col("malformed_lines") == 0)).alias("files_ingested"),
        F.sum(F.when(taken & (F.col("malformed_lines") == 0), F.col("records")).otherwise(0)).alias(
            "rows_appended"
        ),
    )
    all_runs = spark.range(1, runs + 1).select(F.col("id").alias("run_id"))
    counts = [
        "files_present", "files_matching", "files_skipped", "files_rejected",
        "files_ingested", "rows_appended",
    ]
    return all_runs.join(per_run, "run_id", "left").select(
        F.col("run_id").cast("bigint").alias("run_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


def planned_ledger(outcomes: DataFrame, ledger: DataFrame, run_clock) -> DataFrame:
    """The ledger after the planned runs: starting entries plus one row per ingested file.

    ``run_clock(run_column)`` gives the recording time of a run as a
    TIMESTAMP_NTZ column in UTC.
    """
    added = outcomes.where(F.col("status") == "ingested").select(
        F.col("file_name").alias("filename"),
        F.date_format(run_clock(F.col("run_id")), UTC_STAMP_FORMAT).alias("processed_at_utc"),
        F.col("records").alias("record_count"),
    )
    return ledger.select("filename", "processed_at_utc", "record_count").unionByName(added)


def planned_rows(
    outcomes: DataFrame, delivered_lines: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Typed lake rows appended by the planned runs, one per non-blank line of an ingested file."""
    ingested = outcomes.where(F.col("status") == "ingested").select(*DELIVERY_KEY)
    lines = delivered_lines.join(ingested, DELIVERY_KEY, "left_semi")
    # Ingested files hold no malformed line, so nothing needs checking here;
    # "keep" adds no filter that would re-run the parse.
    return convert_review_lines(lines, on_malformed="keep", keep=keep)


# --------------------------------------------------------------------------
# Run-at-a-time ingest against durable tables
# --------------------------------------------------------------------------


@dataclass
class RunReport:
    """What one ingest run saw and did (counts only; file lists stay in tables)."""

    run_id: int
    files_present: int = 0
    files_matching: int = 0
    files_skipped: int = 0
    files_rejected: int = 0
    files_ingested: int = 0
    rows_appended: int = 0
    files_recovered: int = 0


REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("delivered_run", T.LongType()),
        T.StructField("malformed_lines", T.LongType()),
    ]
)


class LandingIngest:
    """Ingest delivered review files run by run, keeping its progress in tables.

    State lives in durable tables: the lake, the archive (files moved out of
    the landing folder, with their record counts), the ledger and the
    rejections log.  Per taken file the order is: lake rows (with the archive
    copy of its lines, written concurrently and idempotently), archive index
    entry, ledger row.  A stop between the first two leaves the file in the folder,
    so the next start appends its rows again (at-least-once; deduplication
    absorbs the copy).  A stop between the last two is completed at the next
    start from the archive entry, so no file is recorded twice or lost and
    nothing is reloaded from the start of history.

    Of a run's new files only names and record counts reach the driver, as in any
    listing of a folder.  The delivered lines are stored by run once, so that a run reads
    those of its new files and no others.  A rejected delivery does not change, so it is
    parsed once and reported again by every run that finds it.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_files: DataFrame,
        delivered_lines: DataFrame,
        state_path: str,
        lake_path: str,
        initial_ledger: DataFrame | None = None,
        on_step: Callable[[str, int], None] | None = None,
    ) -> None:
        self.spark = spark
        # Called after each durable step ("rows_written", "archived",
        # "recorded") with the run id, e.g. for progress metrics.
        self.on_step = on_step or (lambda step, run_id: None)
        self.landing_files = landing_files.select(*DELIVERY_KEY).distinct().checkpoint()
        self.delivered_lines = delivered_lines
        self._stored_lines: DataFrame | None = None
        # Malformed lines of the deliveries found to have any.
        self._malformed: dict[tuple[str, int], int] = {}
        self.lake_path = lake_path
        self.state_path = root = state_path.rstrip("/")
        self.ledger_path = f"{root}/ledger"
        self.index_path = f"{root}/archive/index"
        self.content_path = f"{root}/archive/lines"
        self.rejections_path = f"{root}/rejections"
        if initial_ledger is not None and not self._table_exists(self.ledger_path):
            initial_ledger.select("filename", "processed_at_utc", "record_count").write.mode(
                "append"
            ).parquet(self.ledger_path)

    # -- state -------------------------------------------------------------
    def _table_exists(self, path: str) -> bool:
        return table_exists(path)

    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not self._table_exists(path):
            return small_table(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(path)

    def ledger(self) -> DataFrame:
        return self._read(self.ledger_path, LEDGER_SCHEMA)

    def archive_index(self) -> DataFrame:
        return self._read(self.index_path, ARCHIVE_INDEX_SCHEMA)

    def rejections(self) -> DataFrame:
        return self._read(self.rejections_path, REJECTION_SCHEMA).dropDuplicates(["run_id", "file_name"])

    def archived_lines(self) -> DataFrame:
        return self.spark.read.parquet(self.content_path)

    def listing(self, run_id: int) -> DataFrame:
        """Files in the landing folder when run ``run_id`` lists it, and whether the ledger has their names."""
        none = F.lit(None).cast("bigint")
        arrived = self.landing_files.where(F.col("run_id") <= run_id)
        archived, recorded = self.archive_index(), self.ledger()
        names = (
            arrived.select("file_name", "run_id", none.alias("archived"), F.lit(False).alias("in_ledger"))
            .union(archived.select("file_name", none, "run_id", F.lit(False)))
            .union(recorded.select("filename", none, none, F.lit(True)))
        )
        return (
            names.groupBy("file_name")
            .agg(F.max("run_id").alias("run_id"), F.collect_set("archived").alias("archived"), F.bool_or("in_ledger").alias("in_ledger"))
            .where(F.col("run_id").isNotNull() & ~F.array_contains("archived", F.col("run_id")))
            .drop("archived")
        )

    def _ledger_names(self) -> DataFrame:
        return self.ledger().select(F.col("filename").alias("file_name")).distinct()

    # -- steps ---------------------------------------------------------------
    def _recover(self, stamp: str) -> int:
        """Record archived files whose ledger row is missing after a stop.

        The row takes the time its file was archived, which is when the run
        that processed it recorded everything else about it.
        """
        if not self._table_exists(self.index_path):
            return 0
        missing = (
            self.archive_index()
            .join(self._ledger_names(), "file_name", "left_anti")
            .groupBy("file_name")
            .agg(
                F.max_by("record_count", "run_id").alias("record_count"),
                F.max_by("archived_at_utc", "run_id").alias("stamp"),
            )
            .checkpoint(eager=True)
        )
        n = missing.count()
        if n:
            missing.select(
                F.col("file_name").alias("filename"),
                F.coalesce("stamp", F.lit(stamp)).alias("processed_at_utc"),
                F.col("record_count").cast("bigint").alias("record_count"),
            ).write.mode("append").parquet(self.ledger_path)
        return n

    def _lines_of(self, files: list[tuple[str, int]]) -> DataFrame:
        """The lines of some deliveries."""
        if self._stored_lines is None:
            path = f"{self.state_path}/delivered/{uuid.uuid4().hex}"
            lines = self.delivered_lines
            lines.hint("rebalance", "run_id").write.option("compression", "zstd").partitionBy("run_id").parquet(path)
            self._stored_lines = self.spark.read.schema(lines.schema).parquet(path)
        named = small_table(self.spark, files, "file_name string, run_id bigint")
        return self._stored_lines.where(F.col("run_id").isin(sorted({r for _, r in files}))).join(
            F.broadcast(named), DELIVERY_KEY, "left_semi"
        )

    def _write_rows(self, lines: DataFrame) -> None:
        # The files were validated, so every non-blank line is an object.
        write_lake(convert_review_lines(lines, on_malformed="keep"), self.lake_path, "append")

    def _copy_to_archive(self, lines: DataFrame) -> None:
        """Copy the files' lines into the archive, one partition per delivered file.

        The dynamic partition overwrite makes the copy idempotent: a file taken
        again after a stop replaces its earlier copy instead of doubling it.
        """
        lines.select(*DELIVERY_KEY, "line_no", "line").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).option("compression", "zstd").partitionBy(*DELIVERY_KEY).parquet(self.content_path)

    def _index(self, good: list[tuple[str, int, int]], stamp: str) -> None:
        """Record the files as moved out of the landing folder (the archive's commit)."""
        self._append([(*file, stamp) for file in good], ARCHIVE_INDEX_SCHEMA, self.index_path)

    def _record(self, good: list[tuple[str, int, int]], stamp: str) -> None:
        self._append([(name, stamp, records) for name, _, records in good], LEDGER_SCHEMA, self.ledger_path)

    def _append(self, rows: list[tuple], schema: T.StructType, path: str) -> None:
        small_table(self.spark, rows, schema).coalesce(1).write.mode("append").parquet(path)

    # -- one run -------------------------------------------------------------
    def recover(self, clock: dt.datetime) -> int:
        """Complete the ledger after a stop; called once when the ingest starts."""
        self._recovered = True
        return self._recover(clock.strftime("%Y-%m-%dT%H:%M:%SZ"))

    def run(self, run_id: int, clock: dt.datetime) -> RunReport:
        """Perform ingest run ``run_id`` with ``clock`` (UTC) as its notion of now."""
        report = RunReport(run_id)
        if not getattr(self, "_recovered", False):
            report.files_recovered = self.recover(clock)
        matches = matches_review_file("file_name")
        take = matches & ~F.col("in_ledger")
        counts = self.listing(run_id).agg(
            F.count(F.lit(1)).alias("present"),
            F.count_if(matches).alias("matching"),
            F.count_if(matches & F.col("in_ledger")).alias("skipped"),
            F.collect_list(F.when(take, F.struct(*DELIVERY_KEY))).alias("taken"),
        ).first()
        report.files_present = int(counts["present"])
        report.files_matching = int(counts["matching"])
        report.files_skipped = int(counts["skipped"])
        return self.ingest_taken([tuple(file) for file in counts["taken"]], run_id, clock, report)

    def ingest_taken(
        self, taken: list[tuple[str, int]], run_id: int, clock: dt.datetime, report: RunReport | None = None
    ) -> RunReport:
        """Validate the taken deliveries and ingest those without a malformed line.

        ``taken`` holds file names and the runs that delivered them, without names in the ledger.
        """
        stamp = clock.strftime("%Y-%m-%dT%H:%M:%SZ")
        report = report or RunReport(run_id)
        new = sorted(file for file in taken if file not in self._malformed)
        records = dict.fromkeys(new, 0)
        if new:
            for r in line_stats(self._lines_of(new)).collect():
                file = (r["file_name"], r["run_id"])
                records[file] = r["records"]
                if r["malformed_lines"]:
                    self._malformed[file] = r["malformed_lines"]
        rejected = [(run_id, *file, self._malformed[file]) for file in taken if file in self._malformed]
        report.files_rejected = len(rejected)
        if rejected:
            self._append(rejected, REJECTION_SCHEMA, self.rejections_path)
        good = [(*file, records[file]) for file in new if file not in self._malformed]
        if not good:
            return report
        good_lines = self._lines_of([(name, run) for name, run, _ in good])
        # The lake rows and the archive copy are independent writes, so they
        # run as concurrent Spark jobs; the index entry follows both.
        with ThreadPoolExecutor(max_workers=2) as pool:
            copies = [pool.submit(self._write_rows, good_lines), pool.submit(self._copy_to_archive, good_lines)]
            for f in copies:
                f.result()
        self.on_step("rows_written", run_id)
        self._index(good, stamp)
        self.on_step("archived", run_id)
        self._record(good, stamp)
        self.on_step("recorded", run_id)
        report.files_ingested = len(good)
        report.rows_appended = sum(records for _, _, records in good)
        return report

    def run_all(self, runs: int, first_clock: dt.datetime, step: dt.timedelta) -> list[RunReport]:
        """Runs ``1..runs``; run ``r`` uses ``first_clock + r * step`` as its clock.

        Every run is executed: a rejected file stays in the folder and is reported
        by each run that finds it.
        """
        return [self.run(r, first_clock + r * step) for r in range(1, runs + 1)]
