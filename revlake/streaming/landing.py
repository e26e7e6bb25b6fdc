"""Streaming landing ingest and per-file quality counts.

The stream carries one listing row per delivered file.  Each micro-batch is
handled run by run, in run order, with the rules of
:class:`revlake.plans.ingest.LandingIngest`: a matching name the ledger does
not hold is validated and ingested (lake rows, archive, ledger) or rejected.
A file's content does not change once delivered, so its outcome is decided
when it arrives; a newer delivery of the name arrives as its own row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.names import matches_review_file
from revlake.plans.diagnostics import file_quality_counts
from revlake.plans.ingest import DELIVERY_KEY, LandingIngest
from revlake.streaming.sources import delivery_stream, run_available


def ingest_batch(ingest: LandingIngest, batch: DataFrame, clock: Callable[[int], dt.datetime]) -> None:
    """Ingest one micro-batch of delivery listings, run by run."""
    batch = batch.select(*DELIVERY_KEY).distinct().persist()
    try:
        runs = sorted(int(r["run_id"]) for r in batch.select("run_id").distinct().collect())
        for run_id in runs:
            ledger_names = ingest.ledger().select(F.col("filename").alias("file_name"))
            taken = (
                batch.where((F.col("run_id") == run_id) & matches_review_file("file_name"))
                .join(ledger_names, "file_name", "left_anti")
                .select(*DELIVERY_KEY)
            )
            ingest.ingest_taken([tuple(file) for file in taken.collect()], run_id, clock(run_id))
    finally:
        batch.unpersist()


def start_landing_ingest(
    spark: SparkSession,
    listing_dir: str,
    ingest: LandingIngest,
    checkpoint_location: str,
    clock: Callable[[int], dt.datetime],
):
    """Drain the delivery stream into the lake, archive and ledger; returns the stopped query."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(ingest, batch, clock)

    writer = delivery_stream(spark, listing_dir).writeStream.foreachBatch(process)
    return run_available(writer, checkpoint_location)


def start_file_quality_counts(
    spark: SparkSession,
    listing_dir: str,
    delivered_lines: DataFrame,
    out_path: str,
    checkpoint_location: str,
):
    """Per delivered file as it arrives: records, blank, malformed, missing ids, bad dates.

    Counts are appended to ``out_path``; a replayed batch is skipped by
    anti-joining the files already counted, so each file appears once.
    """
    from revlake.sources.paths import table_exists

    def process(batch: DataFrame, epoch_id: int) -> None:
        files = batch.select(*DELIVERY_KEY).distinct()
        if table_exists(out_path):
            files = files.join(spark.read.parquet(out_path).select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
        files = files.checkpoint(eager=True)
        runs = [int(r["run_id"]) for r in files.select("run_id").distinct().collect()]
        if not runs:
            return
        lines = delivered_lines.where(F.col("run_id").isin(runs)).join(files, DELIVERY_KEY, "left_semi")
        file_quality_counts(lines, files).write.mode("append").parquet(out_path)

    writer = delivery_stream(spark, listing_dir).writeStream.foreachBatch(process)
    return run_available(writer, checkpoint_location)
