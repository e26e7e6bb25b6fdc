"""Session settings and the shared working folder.

Jobs write their tables below ``spark.checkpoint.dir``, the shared folder the
cluster names for durable intermediate data; the same folder backs
``DataFrame.checkpoint()``.  Only a session inside one process gets a temporary
folder when that setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Settings the pipeline is designed for; apply them when building a session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and split sizes for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions start at the larger of two waves per core and one
    partition per ``target_partition_bytes`` of input, capped at 100,000 so
    the per-map-task shuffle bookkeeping stays small; adaptive execution
    coalesces them at run time and splits skewed ones.  Input splits use the
    same target size.
    """
    partitions = min(
        100_000, max(2 * total_cores, -(-int(input_bytes) // target_partition_bytes))
    )
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "revlake", **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session that runs inside one process (``local[...]``) and names none gets a
    new temporary folder; a cluster must name one that all its machines share.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and context.master.split("[")[0] == "local":
            root = tempfile.mkdtemp(prefix="revlake-")
        if not root:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        context.setCheckpointDir(root)
    return context.getCheckpointDir()


@dataclass(frozen=True)
class Workspace:
    """Folders of one pipeline deployment: lake, dimensions, ledger, tables and reports."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, name: str) -> "Workspace":
        """A fresh, uniquely named workspace below the shared checkpoint folder."""
        base = checkpoint_root(spark).rstrip("/")
        return cls(f"{base}/revlake/{name}-{uuid.uuid4().hex[:12]}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def lake(self) -> str:
        return self.path("lake", "reviews")

    @property
    def business(self) -> str:
        return self.path("staged", "business")

    @property
    def users(self) -> str:
        return self.path("staged", "users")

    @property
    def ledger(self) -> str:
        return self.path("ingest", "ledger")

    @property
    def archive(self) -> str:
        return self.path("ingest", "archive")

    @property
    def runs(self) -> str:
        return self.path("ingest", "runs")

    @property
    def monthly(self) -> str:
        return self.path("marts", "business_monthly_ratings")

    @property
    def reports(self) -> str:
        return self.path("quality", "reports")

    def scratch(self, name: str) -> str:
        return self.path("scratch", f"{name}-{uuid.uuid4().hex[:12]}")