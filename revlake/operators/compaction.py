"""Compaction of a partitioned Parquet table into few large files per partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.sources.paths import table_exists

ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def compact_partitions(
    spark: SparkSession,
    table: DataFrame,
    target: str,
    partition_column: str,
    target_file_bytes: int = 256 * 1024 * 1024,
) -> None:
    """Write ``table`` to the new folder ``target``, in files of about ``target_file_bytes``.

    The source keeps its files, so its readers always see every row once, and a
    stream over it sees no new files.  Readers turn to ``target`` when this returns.
    Partitions are written one by one, which bounds the shuffle to the largest of
    them; a large one gets several files.
    """
    if table_exists(target):
        raise ValueError(f"{target} already holds a table")
    values = [r[0] for r in table.select(partition_column).distinct().collect()]
    previous = spark.conf.get(ADVISORY_SIZE, None)
    spark.conf.set(ADVISORY_SIZE, str(int(target_file_bytes)))
    try:
        for value in values:
            folder = NULL_PARTITION if value is None else value
            (
                table.where(F.col(partition_column).eqNullSafe(F.lit(value)))
                .drop(partition_column)
                .hint("rebalance")
                .write.option("compression", "zstd")
                .parquet(f"{target}/{partition_column}={folder}")
            )
    finally:
        if previous is None:
            spark.conf.unset(ADVISORY_SIZE)
        else:
            spark.conf.set(ADVISORY_SIZE, previous)
