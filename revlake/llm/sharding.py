"""Sharding by extendible hashing.

A directory maps prefixes of a 64-bit hash of the document id to shards.  It
starts at a depth that fits the corpus, and only a bucket over the byte limit is
split on its next bit, until every shard fits.  The directory comes from byte sums
per hash prefix, never from the documents themselves, and texts are not shuffled.

Rows that share one hash cannot be told apart by more bits.  Only such a bucket gets
overflow pages: its rows are dealt by input partition and cut where their running byte
sum passes half the limit, so pages fit as well.  A document of more than half the limit
has a page of its own there; only a document that is itself over the limit exceeds it.

Defined cases: a null or empty text has 0 bytes; a null id hashes like any value;
repeated rows share a bucket; other columns are kept unless they have the name of a
new one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revlake.session import checkpoint_root

# Levels of the directory above and below the depth at which buckets fit on average.
# Buckets that are too large at the last of them are split by single hashes.
_ABOVE, _BELOW = 2, 6


def _prefix(value: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash."""
    return F.shiftrightunsigned(value, 64 - depth) if depth else F.lit(0).cast("long")


def _directory(sums: DataFrame, top: int, depth: int, max_bytes: int) -> DataFrame:
    """Per prefix of ``depth`` bits, the first bucket from ``top`` bits on that holds it and fits, if any."""
    sizes = (
        sums.select("_bits", "_sum", F.explode(F.sequence(F.lit(top), F.lit(depth))).alias("_depth"))
        .withColumn("_bucket", F.expr(f"shiftrightunsigned(_bits, {depth} - _depth)"))
        .withColumn("_bytes", F.sum("_sum").over(Window.partitionBy("_depth", "_bucket")))
    )
    return sizes.groupBy("_bits").agg(
        F.min(F.when(F.col("_bytes") <= max_bytes, F.struct("_depth", "_bucket", "_bytes"))).alias("_entry")
    )


def shard_documents(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``shard`` and ``shard_bytes``.

    ``shard`` is the bit prefix of the bucket, with ``/partition/page`` for overflow
    pages; all rows of a shard together have at most ``max_bytes`` bytes of text.
    The directory is stored below ``spark.checkpoint.dir``.
    """
    checkpoint_root(docs.sparkSession)
    columns = [F.col(c) for c in docs.columns if c.lower() not in ("n_bytes", "shard", "shard_bytes")]
    sized = docs.select(
        *columns,
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.xxhash64(F.col(key)).alias("_hash"),
        F.spark_partition_id().alias("_part"),
    )
    total = sized.agg(F.sum("n_bytes")).first()[0] or 0
    middle = max(0, math.ceil(math.log2(max(1, total / max_bytes))))
    top, fine = max(0, middle - _ABOVE), middle + _BELOW

    def fitting(placed: DataFrame) -> DataFrame:
        name = F.concat(F.lit("b"), F.expr("right(lpad(bin(_entry._bucket), 64, '0'), _entry._depth)"))
        return placed.filter(F.col("_entry").isNotNull()).select(
            *columns, "n_bytes", name.alias("shard"), F.col("_entry._bytes").alias("shard_bytes")
        )

    sized = sized.withColumn("_bits", _prefix(F.col("_hash"), fine))
    directory = _directory(sized.groupBy("_bits").agg(F.sum("n_bytes").alias("_sum")), top, fine, max_bytes).checkpoint()
    placed = sized.join(directory, "_bits")
    if directory.filter(F.col("_entry").isNull()).isEmpty():
        return fitting(placed)

    # Few buckets are still too large: split them on as many of the remaining bits as they need.
    crowded = placed.filter(F.col("_entry").isNull()).drop("_entry").withColumn("_bits", F.col("_hash"))
    sums = crowded.groupBy("_bits").agg(F.sum("n_bytes").alias("_sum"))
    split = crowded.join(_directory(sums, fine + 1, 64, max_bytes).checkpoint(), "_bits")

    # Overflow pages of rows that share one hash and do not fit together.
    group = ["_hash", "_part", "_large"]
    order = Window.partitionBy(*group).orderBy("n_bytes", "_row")
    before = F.sum("n_bytes").over(order.rowsBetween(Window.unboundedPreceding, -1))
    paged = (
        split.filter(F.col("_entry").isNull())
        .withColumn("_large", F.col("n_bytes") > max_bytes // 2)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn(
            "_page",
            F.when(F.col("_large"), F.row_number().over(order).cast("long")).otherwise(
                F.floor(F.coalesce(before, F.lit(0)) / max(1, max_bytes // 2))
            ),
        )
    )
    page_name = F.concat(
        F.lit("b"), F.expr("lpad(bin(_hash), 64, '0')"),
        F.when(F.col("_large"), "/long/").otherwise("/"), F.col("_part"), F.lit("/"), F.col("_page"),
    )
    overflow = paged.select(
        *columns, "n_bytes", page_name.alias("shard"),
        F.sum("n_bytes").over(Window.partitionBy(*group, "_page")).alias("shard_bytes"),
    )
    return fitting(placed).unionByName(fitting(split)).unionByName(overflow)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store every shard in a folder of its own."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
