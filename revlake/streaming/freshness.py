"""How fresh the reviews of each arriving file are, from a stream over the landing folder itself.

The stream reads the lines of new files, whatever their modification times are, and its
checkpoint remembers the files it has read.  A file without a byte has no line to read, so
each batch also looks for such files in the folder.  Every batch writes its own part of the
report, and writes it again if it is repeated after a stop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.names import REVIEW_FILE_GLOB, matches_review_file
from revlake.plans.staging import parsed_lines, review_columns
from revlake.sources.exports import source_file
from revlake.sources.paths import listed_files
from revlake.streaming.sources import ANY_AGE, run_available

REPORT_SCHEMA = (
    "file_name string, run_id bigint, modified_at timestamp, records bigint, "
    "oldest_ts timestamp_ntz, newest_ts timestamp_ntz, delay_hours double"
)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of review files as they arrive in ``folder``, with the file's name and modification time."""
    lines = (
        spark.readStream.option("lineSep", "\n")
        .option("pathGlobFilter", REVIEW_FILE_GLOB)
        .option("maxFileAge", ANY_AGE)
        .text(folder)
    )
    return lines.select(source_file(), F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("line"))


def read_freshness(spark: SparkSession, report: str) -> DataFrame:
    """One row per file taken so far."""
    return spark.read.schema(f"{REPORT_SCHEMA}, batch bigint").parquet(report).drop("batch")


def start_file_freshness(
    spark: SparkSession,
    folder: str,
    report: str,
    checkpoint_location: str,
    run_id: int,
    clock: dt.datetime,
    processed: DataFrame,
):
    """Report the files that are new in ``folder`` when run ``run_id`` looks at ``clock`` (UTC).

    A name counts once: those in ``processed(filename)`` and those reported before are skipped.
    A run that was stopped is started again with the same arguments.
    """
    now = F.lit(clock.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    known = processed.select(F.col("filename").alias("file_name"))

    def process(batch: DataFrame, epoch: int) -> None:
        rows = parsed_lines(batch).select("file_name", "modified_at", "blank", *review_columns("obj"))
        filled = rows.groupBy("file_name", "modified_at").agg(
            F.count_if(~F.col("blank")).alias("records"),
            F.min("review_ts").alias("oldest_ts"),
            F.max("review_ts").alias("newest_ts"),
        )
        # Names and times of empty files only; a listing is as small as the folder.
        empty = spark.createDataFrame(
            [(name, modified) for name, size, modified in listed_files(folder) if not size], "file_name string, modified bigint"
        )
        empty = empty.where(matches_review_file("file_name")).select(
            "file_name", F.timestamp_millis("modified").alias("modified_at"), F.lit(0).cast("bigint").alias("records")
        )
        seen = known
        if epoch:
            stored = spark.read.schema(f"{REPORT_SCHEMA}, batch bigint").parquet(report)
            seen = known.unionByName(stored.where(F.col("batch") < epoch).select("file_name"))
        taken = filled.unionByName(empty, allowMissingColumns=True).join(seen, "file_name", "left_anti")
        taken.select(
            "file_name",
            F.lit(run_id).cast("bigint").alias("run_id"),
            F.date_trunc("second", "modified_at").alias("modified_at"),
            "records",
            "oldest_ts",
            "newest_ts",
            (F.timestamp_diff("SECOND", F.col("newest_ts"), now) / 3600).alias("delay_hours"),
        ).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{report}/batch={epoch}")

    return run_available(landing_lines(spark, folder).writeStream.foreachBatch(process), checkpoint_location)
