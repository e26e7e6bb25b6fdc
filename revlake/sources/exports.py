"""Raw exports as line tables.

Exports are JSON-lines files.  Upstream they arrive either as files (read with
:func:`read_text_exports`) or already loaded as Parquet tables with one row
per text line, the layout of :class:`ExportTables`:

- ``review_lines(file_name, run_id, line_no, line)``: run 0 is the bulk export,
  run ``r >= 1`` a file delivered to the landing folder before ingest run ``r``;
- ``business_lines`` and ``user_lines(file_name, line_no, line)``;
- ``landing_files(file_name, run_id, modified_at)``: one row per delivered file;
- ``processed_files(filename, processed_at_utc, record_count)``: manifest
  entries written by earlier ingests.

Every reader is lazy, so column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ExportTables:
    """The raw export tables found in one folder.

    Lets the session accept JSON objects that repeat a key; the last value counts.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        self.spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def lines_table(self, name: str, columns: list[str]) -> DataFrame:
        """A line table, spread over the cluster's cores when it has fewer input splits.

        Parsing JSON is the CPU-heavy step.  A table stored in a few large
        row groups would otherwise be parsed by a few tasks; a round-robin
        repartition spreads it.  At scale the input has far more splits than
        cores and the table is read as is.
        """
        df = self.table(name).select(*columns)
        cores = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
        return df

    def review_lines(self) -> DataFrame:
        return self.lines_table("review_lines", ["file_name", "run_id", "line_no", "line"])

    def bulk_review_lines(self) -> DataFrame:
        """Lines of the bulk review export (run 0)."""
        return self.review_lines().where(F.col("run_id") == 0)

    def delivered_review_lines(self) -> DataFrame:
        """Lines of files delivered to the landing folder (runs 1 and later)."""
        return self.review_lines().where(F.col("run_id") >= 1)

    def business_lines(self) -> DataFrame:
        return self.lines_table("business_lines", ["file_name", "line_no", "line"])

    def user_lines(self) -> DataFrame:
        return self.lines_table("user_lines", ["file_name", "line_no", "line"])

    def landing_files(self) -> DataFrame:
        """Delivered files, one row per (file_name, run_id); copies collapse."""
        return (
            self.table("landing_files")
            .select("file_name", "run_id", "modified_at")
            .dropDuplicates(["file_name", "run_id"])
        )

    def processed_files(self) -> DataFrame:
        return self.table("processed_files").select("filename", "processed_at_utc", "record_count")


def source_file() -> Column:
    """``file_name``: the file a row was read from."""
    # Spark gives the name as part of a URI, in which a plus stands for itself.
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias("file_name")


def read_text_exports(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """JSON-lines files as ``(file_name, line)`` rows.

    Only a line feed ends a line; a carriage return before it is white space to JSON, and
    other separators, such as U+2028, are text.  Characters that Spark would expand in a
    path stand for themselves.
    """
    plain = [re.sub(r"([\[\]{}*?\\])", r"\\\1", path) for path in ([paths] if isinstance(paths, str) else paths)]
    return spark.read.option("lineSep", "\n").text(plain).select(source_file(), F.col("value").alias("line"))
