"""Monthly figures kept current by signed changes.

When a run's rows arrive, only their review ids are looked up: the version that counted
before is subtracted from its business month, and the one that counts now is added.  Each
run writes the months it touched, with the sums before and after, to its own part of one
table.  A month's current sums are those of its latest run, so no month is computed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions.time import month_start
from revlake.operators.lookup import rows_with, sent_if_few
from revlake.streaming.state import read_latest, upsert_latest

KEYS = ["business_id", "review_month"]
MEASURES = {"stars": "double", "useful": "bigint", "funny": "bigint", "cool": "bigint"}
SUMS = ["reviews", *[f"{m}{part}" for m in MEASURES for part in ("", "_n")]]

_SUM_TYPES = ", ".join(f"{c}: {MEASURES.get(c, 'bigint')}" for c in SUMS)
SCHEMA = (
    f"business_id string, review_month timestamp_ntz, old struct<{_SUM_TYPES}>, new struct<{_SUM_TYPES}>, run_id bigint"
)


class MonthlyFigures:
    """Sums per business month in ``path``, and the latest version of every review they are made of."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table, self.state = f"{path}/changes", f"{path}/latest"

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.table)

    def apply(self, run_id: int, rows: DataFrame) -> None:
        """Take in the review versions of a run; the first run has the bulk export.

        Runs come in ascending order.  Replaying the latest one writes the same rows again.
        """
        upsert_latest(self.spark, rows, self.state, run_id)
        if run_id == 0:
            # All that the table holds came with this run.
            signed = read_latest(self.spark, self.state, 1).withColumn("_sign", F.lit(1))
        else:
            ids = sent_if_few(rows.select(F.col("review_id").alias("_review_id")).distinct().checkpoint())
            before, after = (read_latest(self.spark, self.state, r, ids) for r in (run_id, run_id + 1))
            signed = before.withColumn("_sign", F.lit(-1)).unionByName(after.withColumn("_sign", F.lit(1)))
        sums = [F.sum("_sign").alias("reviews")]
        for m in MEASURES:
            sums += [F.coalesce(F.sum(F.col("_sign") * F.col(m)), F.lit(0)).cast(MEASURES[m]).alias(m)]
            sums += [F.sum(F.when(F.col(m).isNotNull(), F.col("_sign")).otherwise(0)).alias(f"{m}_n")]
        delta = (
            signed.withColumn("review_month", month_start("review_ts"))
            .groupBy(*KEYS).agg(*sums)
            .where(" OR ".join(f"{c} != 0" for c in SUMS))
        )
        if run_id == 0:
            held = self.spark.createDataFrame([], SCHEMA)
        else:
            # The months are few beside all stored ones, which are filtered before they are shuffled.
            delta = delta.checkpoint()
            touched = sent_if_few(delta.select(*[F.col(k).alias(f"_{k}") for k in KEYS]))
            held = rows_with(self._stored().where(F.col("run_id") < run_id), touched)
        held = held.groupBy(*[F.col(k).alias(f"_{k}") for k in KEYS]).agg(F.max_by("new", "run_id").alias("_held"))
        same = [delta[k].eqNullSafe(held[f"_{k}"]) for k in KEYS]
        old = [F.coalesce(F.col(f"_held.{c}"), F.lit(0)).cast(MEASURES.get(c, "bigint")).alias(c) for c in SUMS]
        new = [(o + F.col(c)).alias(c) for o, c in zip(old, SUMS, strict=True)]
        delta.join(held, same[0] & same[1], "left").select(
            *KEYS, F.struct(*old).alias("old"), F.struct(*new).alias("new")
        ).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{self.table}/run_id={run_id}")

    def changes(self) -> DataFrame:
        """Business months whose figures a run after the first changed, with old and new values."""

        def total(side: str, m: str) -> Column:
            return F.when(F.col(f"{side}.{m}_n") > 0, F.col(f"{side}.{m}"))

        def mean(side: str) -> Column:
            return total(side, "stars") / F.col(f"{side}.stars_n")

        old_mean, new_mean = mean("old"), mean("new")
        same = (F.col("old.reviews") == F.col("new.reviews")) & (
            old_mean.eqNullSafe(new_mean) | F.coalesce(F.abs(old_mean - new_mean) <= 1e-9, F.lit(False))
        )
        for m in ("useful", "funny", "cool"):
            same = same & total("old", m).eqNullSafe(total("new", m))
        return self._stored().where((F.col("run_id") > 0) & ~same).select(
            "run_id", *KEYS, F.col("old.reviews").alias("old_review_cnt"), old_mean.alias("old_avg_stars"),
            F.col("new.reviews").alias("review_cnt"), new_mean.alias("avg_stars"),
            *[total("new", m).alias(f"{m}_votes") for m in ("useful", "funny", "cool")],
        )
