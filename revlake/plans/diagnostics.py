"""Diagnostics over the raw export lines, run before (or beside) loading.

They read the line tables directly, so a bad delivery can be reported
without staging it.  Each is a single scan with built-in expressions and one
aggregation or filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.functions.json_lines import (
    converts,
    is_blank,
    json_field,
    json_object,
    json_string,
    json_type,
    with_parsed_objects,
)
from revlake.functions.time import parse_review_ts

# Numeric (and date) fields whose lenient conversion is audited, per entity.
CAST_FIELDS = {
    "review": ["stars", "useful", "funny", "cool", "date"],
    "business": ["latitude", "longitude", "stars", "review_count", "is_open"],
    "user": ["review_count", "average_stars", "fans"],
}


def with_objects(lines: DataFrame) -> DataFrame:
    """Lines plus ``blank`` and ``obj`` (NULL unless exactly one JSON object)."""
    return with_parsed_objects(lines)


def well_formed(lines: DataFrame) -> DataFrame:
    """Lines that are exactly one JSON object, with the parsed ``obj``."""
    return with_objects(lines).where(F.col("obj").isNotNull())


def malformed_lines(review_lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with their location."""
    return (
        with_objects(review_lines)
        .where(~F.col("blank") & F.col("obj").isNull())
        .select("file_name", "run_id", "line_no", "line")
    )


def load_record_counts(review_lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Records (non-blank lines, malformed included) and blank lines per delivered file.

    The bulk export's files (run 0) and every delivered landing file are
    listed; a zero-byte file counts 0.
    """
    blank = is_blank("line")
    counts = review_lines.groupBy("file_name", "run_id").agg(
        F.count_if(~blank).alias("records"), F.count_if(blank).alias("blank_lines")
    )
    files = (
        review_lines.where(F.col("run_id") == 0)
        .select("file_name", "run_id")
        .distinct()
        .unionByName(landing_files.select("file_name", "run_id"))
        .distinct()
    )
    return files.join(counts, ["file_name", "run_id"], "left").select(
        "file_name",
        "run_id",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("blank_lines", F.lit(0)).cast("bigint").alias("blank_lines"),
    )


def _present(obj, name: str):
    value = json_field(obj, name)
    return value.isNotNull() & (F.schema_of_variant(value) != "VOID")


def cast_failures(entity_lines: dict[str, DataFrame]) -> DataFrame:
    """Per entity and audited field: values present, and those the lenient casts null out.

    ``entity_lines`` maps 'review', 'business' and 'user' to their line tables.
    Fields with no value anywhere are still listed, with zero counts.
    """
    parts = []
    for entity, fields in CAST_FIELDS.items():
        objects = well_formed(entity_lines[entity])
        obj = F.col("obj")
        aggs = []
        for name in fields:
            present = _present(obj, name)
            if name == "date":
                ok = parse_review_ts(json_string(obj, name)).isNotNull()
            else:
                ok = converts(obj, name)
            aggs += [
                F.count_if(present).alias(f"{name}__present"),
                F.count_if(present & ~ok).alias(f"{name}__failures"),
            ]
        wide = objects.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(name).alias("field"),
                            F.col(f"{name}__present").alias("present"),
                            F.col(f"{name}__failures").alias("failures"),
                        )
                        for name in fields
                    ]
                )
            ).alias("s")
        )
        parts.append(
            stacked.select(
                F.lit(entity).alias("entity"),
                F.col("s.field").alias("field"),
                F.col("s.present").cast("bigint").alias("present"),
                F.col("s.failures").cast("bigint").alias("failures"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bad_review_dates(review_lines: DataFrame) -> DataFrame:
    """Well-formed review lines whose date is given but is not a real calendar instant."""
    objects = well_formed(review_lines)
    date = json_string("obj", "date")
    return objects.where(
        _present(F.col("obj"), "date") & parse_review_ts(date).isNull()
    ).select(
        "file_name",
        "run_id",
        "line_no",
        json_string("obj", "review_id").alias("review_id"),
        date.alias("date"),
    )


def schema_drift_report(review_lines: DataFrame) -> DataFrame:
    """Per delivered file, top-level field and JSON value type: the lines carrying it.

    A parsed ``4.0`` no longer shows its fraction, so numbers are told apart by their text.
    """
    values = F.variant_get("obj", "$", "map<string,variant>")
    texts = F.from_json("line", "map<string,string>")
    types = F.map_zip_with(values, texts, lambda _, value, text: json_type(value, text))
    return (
        well_formed(review_lines)
        .select("file_name", "run_id", F.explode(types).alias("field", "json_type"))
        .groupBy("file_name", "run_id", "field", "json_type")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def exact_duplicate_lines(review_lines: DataFrame) -> DataFrame:
    """Non-blank line texts occurring on two or more lines, keyed by their SHA-256.

    The first aggregation shuffles only digests and delivery keys, never the
    text, and partial aggregation collapses a text repeated many times before
    the shuffle.  Only lines whose digest repeats are read again to take one
    copy of the text and parse its review id.
    """
    hashed = review_lines.where(~is_blank("line")).select(
        F.sha2(F.col("line"), 256).alias("line_sha256"), "file_name", "run_id", "line"
    )
    repeated = (
        hashed.groupBy("line_sha256")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct("file_name", "run_id")).alias("deliveries"),
        )
        .where(F.col("occurrences") >= 2)
    )
    texts = (
        hashed.join(repeated.select("line_sha256"), "line_sha256", "left_semi")
        .groupBy("line_sha256")
        .agg(F.any_value("line").alias("line"))
    )
    return repeated.join(texts, "line_sha256").select(
        "line_sha256",
        json_string(json_object("line"), "review_id").alias("review_id"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
    )


def file_quality_counts(review_lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per delivered landing file: records, blank, malformed, missing ids and bad dates."""
    obj = F.col("obj")
    ok = obj.isNotNull()
    date_given = _present(obj, "date")
    counts = (
        with_objects(review_lines.where(F.col("run_id") >= 1))
        .groupBy("file_name", "run_id")
        .agg(
            F.count_if(~F.col("blank")).alias("records"),
            F.count_if(F.col("blank")).alias("blank_lines"),
            F.count_if(~F.col("blank") & ~ok).alias("malformed_lines"),
            F.count_if(ok & json_string(obj, "review_id").isNull()).alias("null_review_ids"),
            F.count_if(ok & json_string(obj, "business_id").isNull()).alias("null_business_ids"),
            F.count_if(ok & date_given & parse_review_ts(json_string(obj, "date")).isNull()).alias(
                "bad_dates"
            ),
        )
    )
    cols = [
        "records", "blank_lines", "malformed_lines", "null_review_ids", "null_business_ids",
        "bad_dates",
    ]
    return (
        landing_files.select("file_name", "run_id")
        .distinct()
        .join(counts, ["file_name", "run_id"], "left")
        .select(
            "file_name",
            "run_id",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols],
        )
    )
