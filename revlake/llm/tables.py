"""Intermediate tables, and joins that do not shuffle the large side."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.session import checkpoint_root

# About 50 MB of ids on every machine.
FEW = 2_000_000


def bucketed(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` stored below ``spark.checkpoint.dir`` in buckets of ``column``, one per shuffle partition."""
    spark = rows.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"llm_{uuid.uuid4().hex}"
    (
        rows.write.bucketBy(buckets, column)
        .option("path", f"{checkpoint_root(spark).rstrip('/')}/revlake/{name}")
        .saveAsTable(name)
    )
    return spark.table(name)


def broadcast_if_few(ids: DataFrame, few: int = FEW) -> DataFrame:
    """``ids``, computed once; sent to every machine if few, so that a join leaves the texts where they are."""
    ids = ids.checkpoint()
    return F.broadcast(ids) if ids.count() <= few else ids
