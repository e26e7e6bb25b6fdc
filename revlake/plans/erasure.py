"""Erasure of all reviews of given users from the lake, the archive and the monthly table.

Parquet files cannot lose single rows, so the partitions that hold such rows are written
anew without them and all others keep their files.  What remains is checkpointed first:
a partition is never read while it is replaced, and a stopped erasure is finished by
running it again.  The ledger stays as it is, so no erased file is ingested again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.json_lines import json_string
from revlake.plans import jobs
from revlake.plans.staging import parsed_lines
from revlake.session import Workspace
from revlake.sources.lake import read_lake
from revlake.sources.paths import table_exists

ARCHIVE_KEYS = ["file_name", "run_id"]


def closed_accounts(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Ids of users that lake rows name and the staged users lack."""
    named = read_lake(spark, ws.lake).select("user_id").where("user_id is not null").distinct()
    return named.join(jobs.staged_users(spark, ws).select("user_id"), "user_id", "left_anti")


def _folder() -> Column:
    """The partition folder of a row's file, as a path."""
    path = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _erase(table: DataFrame, doomed: DataFrame, path: str, keys: list[str], schema: list[str]) -> int:
    """Write the partitions of ``table`` that hold rows of ``doomed`` users without them; return how many.

    ``table`` has ``user_id`` and the partition's ``folder`` besides the stored columns.
    """
    hit = table.join(doomed, "user_id", "left_semi").select("folder").distinct().checkpoint()
    folders = {r["folder"] for r in hit.collect()}
    if not folders:
        return 0
    kept = table.join(hit, "folder", "left_semi").join(doomed, "user_id", "left_anti").checkpoint()
    filled = {r["folder"] for r in kept.select("folder").distinct().collect()}
    rows = kept.select(*schema)
    if filled:
        rows.hint("rebalance", *keys).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option(
            "compression", "zstd"
        ).partitionBy(*keys).parquet(path)
    # A dynamic overwrite leaves a partition alone that has no row left.
    for folder in folders - filled:
        rows.limit(0).drop(*keys).write.mode("overwrite").parquet(folder)
    return len(folders)


def erase_users(spark: SparkSession, ws: Workspace, users: DataFrame, archive_lines: str) -> dict[str, int]:
    """Erase the reviews of ``users(user_id)``; return how many partitions or months changed in each table.

    ``archive_lines`` is the archive's table of ingested lines.  The monthly table becomes
    what a full build over the remaining reviews gives; only its wrong months are written.
    """
    doomed = users.select("user_id").distinct().checkpoint()
    lake = read_lake(spark, ws.lake)
    changed = {"lake": _erase(lake.withColumn("folder", _folder()), doomed, ws.lake, ["review_year"], lake.columns)}
    changed["archive"] = 0
    if table_exists(archive_lines):
        stored = spark.read.schema("line_no bigint, line string, file_name string, run_id bigint").parquet(archive_lines)
        lines = parsed_lines(stored.withColumn("folder", _folder())).withColumn("user_id", json_string("obj", "user_id"))
        changed["archive"] = _erase(lines, doomed, archive_lines, ARCHIVE_KEYS, stored.columns)
    changed["monthly"] = len(jobs.repair_monthly(spark, ws))
    return changed
