"""The review lake: typed review versions as ZSTD Parquet under ``review_year=YYYY``.

Rows with a NULL year land in Spark's default partition and read back as NULL.
Writes are rebalanced on the partition key so each year gets a few
right-sized files instead of one small file per input task and year; adaptive
query execution splits a hot year into several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.schemas import LAKE_COLUMNS, LAKE_SCHEMA


def write_lake(rows: DataFrame, path: str, mode: str = "append") -> None:
    """Write typed review rows to the lake, partitioned by ``review_year``."""
    (
        rows.select(*LAKE_COLUMNS)
        .hint("rebalance", "review_year")
        .write.mode(mode)
        # An overwrite replaces the lake, also years that the new rows do not have.
        .option("partitionOverwriteMode", "static")
        .option("compression", "zstd")
        .partitionBy("review_year")
        .parquet(path)
    )


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """All lake rows with the lake's column order; ``review_year`` comes from the folders."""
    return (
        spark.read.schema(LAKE_SCHEMA)
        .option("compression", "zstd")
        .parquet(path)
        .select(*LAKE_COLUMNS)
    )


def empty_lake(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LAKE_SCHEMA)