"""A landing folder of real JSON-lines files, captured as delivery tables.

The ingest consumes deliveries as two tables: a listing (one row per
delivered file, zero-byte files included) and the delivered lines.
:func:`capture_deliveries` turns the current content of a landing folder
into those tables: files not captured before under the same name, size and
modification time are recorded as deliveries of the given run, and only
their lines are read, by a distributed text scan.  The folder itself is never
modified.
"""

from __future__ import annotations

import datetime as dt
import fnmatch

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.sources.exports import read_text_exports
from revlake.sources.paths import table_exists

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


def _filesystem(folder: str):
    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), folder[len("file:"):]
    return pafs.LocalFileSystem(), folder


def list_folder(spark: SparkSession, folder: str, run_id: int, pattern: str = "*") -> DataFrame:
    """The folder's regular files (not recursive) as listing rows of run ``run_id``.

    A listing is metadata, one row per file, so it is gathered on the driver
    like any file-source listing.
    """
    filesystem, local = _filesystem(folder)
    rows = []
    for info in filesystem.get_file_info(pafs.FileSelector(local, recursive=False)):
        if info.type != pafs.FileType.File or not fnmatch.fnmatchcase(info.base_name, pattern):
            continue
        mtime = info.mtime.astimezone(dt.timezone.utc).replace(tzinfo=None) if info.mtime else None
        uri = info.path if "://" in folder else "file:" + info.path
        rows.append((info.base_name, int(run_id), mtime, int(info.size or 0), uri))
    return spark.createDataFrame(rows, CAPTURE_SCHEMA)


def capture_deliveries(spark: SparkSession, folder: str, tables_path: str, run_id: int) -> int:
    """Record files new or changed in ``folder`` as deliveries of run ``run_id``.

    Appends to ``<tables_path>/landing_files`` and ``<tables_path>/review_lines``
    and returns the number of files captured.
    """
    listing_path = f"{tables_path.rstrip('/')}/landing_files"
    lines_path = f"{tables_path.rstrip('/')}/review_lines"
    current = list_folder(spark, folder, run_id)
    if table_exists(listing_path):
        seen = spark.read.parquet(listing_path).select("file_name", "size", "modified_at")
        current = current.join(seen, ["file_name", "size", "modified_at"], "left_anti")
    new = current.checkpoint(eager=True)
    paths = [r["path"] for r in new.where(F.col("size") > 0).select("path").collect()]
    if paths:
        lines = (
            read_text_exports(spark, paths)
            .withColumn("run_id", F.lit(int(run_id)).cast("bigint"))
            .withColumn("line_no", F.lit(None).cast("bigint"))
        )
        lines.select("file_name", "run_id", "line_no", "line").write.mode("append").option(
            "compression", "zstd"
        ).parquet(lines_path)
    count = new.count()
    if count:
        new.select("file_name", "run_id", "modified_at", "size").write.mode("append").parquet(
            listing_path
        )
    return count


def captured_tables(spark: SparkSession, tables_path: str) -> tuple[DataFrame, DataFrame]:
    """The captured listing and lines, ready for :class:`revlake.plans.ingest.LandingIngest`."""
    listing_path = f"{tables_path.rstrip('/')}/landing_files"
    lines_path = f"{tables_path.rstrip('/')}/review_lines"
    listing = (
        spark.read.parquet(listing_path)
        if table_exists(listing_path)
        else spark.createDataFrame([], CAPTURE_SCHEMA).drop("path")
    )
    lines = (
        spark.read.parquet(lines_path)
        if table_exists(lines_path)
        else spark.createDataFrame([], "file_name string, run_id bigint, line_no bigint, line string")
    )
    return listing, lines
