"""Staging: raw JSON lines into typed Parquet.

Reviews go to the year-partitioned lake; businesses and users go to flat
tables that keep every field of the export.  A non-blank line that is not a
JSON object fails the load: the check is an expression inside the write, so it
costs no extra pass and a failed job leaves no committed output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from revlake.functions.json_lines import (
    json_field,
    json_string,
    lenient_double,
    lenient_int,
    lenient_long,
    with_parsed_objects,
)
from revlake.functions.time import parse_review_ts
from revlake.schemas import (
    BUSINESS_CASTS,
    LAKE_COLUMNS,
    STG_BUSINESS_COLUMNS,
    STG_USER_COLUMNS,
    USER_CASTS,
)
from revlake.sources.lake import write_lake

REVIEW_STRING_FIELDS = ["review_id", "user_id", "business_id"]


def _location(lines: DataFrame) -> Column:
    parts = [F.lit("malformed JSON object in export line")]
    for c in ("file_name", "run_id", "line_no"):
        if c in lines.columns:
            parts += [F.lit(f" {c}="), F.coalesce(F.col(c).cast("string"), F.lit("?"))]
    return F.concat(*parts)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Add ``blank`` and ``obj`` (VARIANT of a well-formed object, else NULL)."""
    return with_parsed_objects(lines)


def object_lines(lines: DataFrame, on_malformed: str = "fail") -> DataFrame:
    """Non-blank lines with their parsed object ``obj``.

    ``on_malformed``: ``"fail"`` raises inside the job, ``"drop"`` skips the
    line, ``"keep"`` keeps it with a NULL ``obj``.
    """
    parsed = parsed_lines(lines).where(~F.col("blank"))
    if on_malformed == "fail":
        checked = F.when(F.col("obj").isNull(), F.raise_error(_location(lines))).otherwise(
            F.col("obj")
        )
        return parsed.withColumn("obj", checked).drop("blank")
    if on_malformed == "drop":
        return parsed.where(F.col("obj").isNotNull()).drop("blank")
    if on_malformed == "keep":
        return parsed.drop("blank")
    raise ValueError(f"unknown on_malformed mode: {on_malformed}")


def review_columns(obj: Column | str = "obj") -> list[Column]:
    """The lake's typed review columns from a parsed object."""
    obj = F.col(obj) if isinstance(obj, str) else obj
    date = json_string(obj, "date")
    ts = parse_review_ts(date)
    return [
        json_string(obj, "review_id").alias("review_id"),
        json_string(obj, "user_id").alias("user_id"),
        json_string(obj, "business_id").alias("business_id"),
        lenient_double(obj, "stars").alias("stars"),
        lenient_long(obj, "useful").alias("useful"),
        lenient_long(obj, "funny").alias("funny"),
        lenient_long(obj, "cool").alias("cool"),
        json_string(obj, "text").alias("text"),
        date.alias("date"),
        ts.alias("review_ts"),
        F.year(ts).cast("int").alias("review_year"),
    ]


def convert_review_lines(
    lines: DataFrame, on_malformed: str = "fail", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Review lines into typed review versions (one row per non-blank line)."""
    objects = object_lines(lines, on_malformed)
    return objects.select(*[F.col(c) for c in keep], *review_columns("obj"))


def stage_reviews(lines: DataFrame, lake_path: str, mode: str = "append") -> int:
    """Bulk-load review lines into the lake; returns the number of rows written.

    Appends by default, because incremental ingests share the lake; pass
    ``mode="overwrite"`` to reload from scratch.
    """
    observation = Observation(f"stage_reviews_{uuid.uuid4().hex}")
    rows = convert_review_lines(lines, "fail").observe(
        observation, F.count(F.lit(1)).alias("records")
    )
    write_lake(rows, lake_path, mode)
    return int(observation.get["records"])


def _lenient(obj: Column, name: str, type_name: str) -> Column:
    if type_name == "double":
        return lenient_double(obj, name)
    if type_name == "bigint":
        return lenient_long(obj, name)
    if type_name == "int":
        return lenient_int(obj, name)
    raise ValueError(f"no lenient cast to {type_name}")


def field_types(spark: SparkSession, objects: DataFrame) -> dict[str, str]:
    """Top-level field names of the objects with their merged Spark variant type.

    One aggregation pass; the result has one row per field name, so it is as
    small as the schema.
    """
    view = f"staging_objects_{uuid.uuid4().hex}"
    objects.select("obj").createOrReplaceTempView(view)
    try:
        rows = spark.sql(
            f"SELECT e.key AS key, schema_of_variant_agg(e.value) AS t, min(e.pos) AS pos "
            f"FROM {view}, LATERAL variant_explode({view}.obj) e GROUP BY e.key"
        ).collect()
    finally:
        spark.catalog.dropTempView(view)
    return {r["key"]: r["t"] for r in sorted(rows, key=lambda r: (r["pos"], r["key"]))}


def entity_columns(
    fields: dict[str, str], casts: dict[str, str], typed: list[str]
) -> list[Column]:
    """Columns of a staged dimension: typed fields first, then every other field.

    Cast fields convert leniently; fields that only ever hold strings (or
    null) stay strings; any other field keeps its JSON value as a VARIANT.
    Column names are unique ignoring case (Spark resolves names that way), so
    a field whose name clashes with an earlier one gets a numeric suffix.
    """
    obj = F.col("obj")
    cols: list[Column] = []
    used: set[str] = set()

    def unique(name: str) -> str:
        out, n = name, 1
        while out.lower() in used:
            n += 1
            out = f"{name}_{n}"
        used.add(out.lower())
        return out

    for name in typed:
        if name in casts:
            cols.append(_lenient(obj, name, casts[name]).alias(unique(name)))
        else:
            cols.append(json_string(obj, name).alias(unique(name)))
    for name, t in fields.items():
        if name in typed:
            continue
        if name in casts:
            cols.append(_lenient(obj, name, casts[name]).alias(unique(name)))
        elif t in ("STRING", "VOID"):
            cols.append(json_string(obj, name).alias(unique(name)))
        else:
            cols.append(json_field(obj, name).alias(unique(name)))
    return cols


def stage_entity(
    spark: SparkSession,
    lines: DataFrame,
    out_path: str,
    casts: dict[str, str],
    typed: list[str],
    mode: str = "overwrite",
) -> int:
    """Stage a JSON-lines dimension export as flat ZSTD Parquet keeping every field.

    Returns the number of records written.  Overwrites by default so a rerun
    does not duplicate dimension rows.
    """
    objects = object_lines(lines, "fail")
    fields = field_types(spark, objects)
    observation = Observation(f"stage_entity_{uuid.uuid4().hex}")
    staged = objects.select(*entity_columns(fields, casts, typed)).observe(
        observation, F.count(F.lit(1)).alias("records")
    )
    staged.write.mode(mode).option("compression", "zstd").parquet(out_path)
    return int(observation.get["records"])


def stage_business(spark: SparkSession, lines: DataFrame, out_path: str, mode: str = "overwrite") -> int:
    """Stage the business export; latitude, longitude, stars, review_count, is_open convert leniently."""
    return stage_entity(spark, lines, out_path, BUSINESS_CASTS, STG_BUSINESS_COLUMNS, mode)


def stage_users(spark: SparkSession, lines: DataFrame, out_path: str, mode: str = "overwrite") -> int:
    """Stage the user export; review_count, fans and average_stars convert leniently."""
    return stage_entity(spark, lines, out_path, USER_CASTS, STG_USER_COLUMNS, mode)


def typed_business(objects: DataFrame) -> DataFrame:
    """The twelve typed business columns straight from parsed objects (no write)."""
    return objects.select(*entity_columns({}, BUSINESS_CASTS, STG_BUSINESS_COLUMNS))


def typed_users(objects: DataFrame) -> DataFrame:
    """The six typed user columns straight from parsed objects (no write)."""
    return objects.select(*entity_columns({}, USER_CASTS, STG_USER_COLUMNS))


__all__ = [
    "LAKE_COLUMNS",
    "convert_review_lines",
    "object_lines",
    "parsed_lines",
    "review_columns",
    "stage_business",
    "stage_entity",
    "stage_reviews",
    "stage_users",
    "typed_business",
    "typed_users",
]
