"""Staging of the three exports from folders of JSON text files, with a profile of what was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlake.plans import staging
from revlake.schemas import LAKE_COLUMNS, STG_BUSINESS_COLUMNS, STG_USER_COLUMNS
from revlake.session import Workspace
from revlake.sources.exports import read_text_exports
from revlake.sources.lake import read_lake

# Longer texts are compared by their SHA-256, so that no text is moved to be counted.
_LONGEST_KEY = 63


def _key(name: str, kind: T.DataType):
    """The value as text, equal for equal values."""
    if isinstance(kind, T.DoubleType):
        return (F.col(name) + F.lit(0.0)).cast("string")  # -0.0 counts as 0.0
    text = F.col(name).cast("string")
    return F.when(F.length(text) > _LONGEST_KEY, F.sha2(text, 256)).otherwise(text)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per entity and column: ``rows``, ``filled`` (not NULL) and ``distinct_values``.

    All columns of all tables are counted in one shuffle of their distinct values.
    """
    parts = []
    for entity, table in tables.items():
        values = [F.struct(F.lit(f.name).alias("column"), _key(f.name, f.dataType).alias("value")) for f in table.schema]
        parts.append(table.select(F.lit(entity).alias("entity"), F.inline(F.array(*values))))
    counts = (
        reduce(DataFrame.unionByName, parts)
        .groupBy("entity", "column", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("entity", "column")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
            F.count("value").alias("distinct_values"),
        )
    )
    names = [F.struct(F.lit(e).alias("entity"), F.lit(c).alias("column")) for e, t in tables.items() for c in t.columns]
    every = counts.sparkSession.range(1).select(F.inline(F.array(*names)))
    return every.join(counts, ["entity", "column"], "left").na.fill(0)


def stage_export_files(spark: SparkSession, folder: str, ws: Workspace) -> DataFrame:
    """Stage the files of ``folder``/review, /business and /user; return the profile of the staged columns.

    A line that is not a JSON object fails the load before anything of its table is committed.
    """
    reviews, businesses, users = (read_text_exports(spark, f"{folder}/{e}") for e in ("review", "business", "user"))
    staging.stage_reviews(reviews, ws.lake, "overwrite")
    staging.stage_business(spark, businesses, ws.business)
    staging.stage_users(spark, users, ws.users)
    return column_profile(
        {
            "review": read_lake(spark, ws.lake).select(*LAKE_COLUMNS),
            "business": spark.read.parquet(ws.business).select(*STG_BUSINESS_COLUMNS),
            "user": spark.read.parquet(ws.users).select(*STG_USER_COLUMNS),
        }
    )
