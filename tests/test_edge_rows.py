"""Results worked out by hand for unusual rows, which are made up for these tests."""

from __future__ import annotations

import pytest

from revlake.functions.json_lines import json_object, json_string
from revlake.plans.analytics import approx_distinct_reviewers, review_id_conflicts
from revlake.plans.diagnostics import schema_drift_report
from revlake.plans.learning import predict_stars
from revlake.plans.people import duplicate_rows_report
from revlake.sources.paths import table_exists
from tests.conftest import rows_of


def test_numbers_keep_the_type_they_are_written_with(spark):
    lines = [
        '{"stars": 4.0, "useful": 4, "date": null}',
        '{"stars": 4, "useful": "4.5", "meta": {"a": 1.5}}',
        '{"stars": 4e0, "useful": -12, "tags": []}',
        '{"stars": 1',
    ]
    df = spark.createDataFrame([("f", 0, i, x) for i, x in enumerate(lines)],
                               "file_name string, run_id bigint, line_no bigint, line string")
    assert {tuple(r)[2:] for r in schema_drift_report(df).collect()} == {
        ("stars", "float", 2), ("stars", "integer", 1), ("useful", "integer", 2), ("useful", "string", 1),
        ("date", "null", 1), ("meta", "object", 1), ("tags", "array", 1),
    }


def test_last_value_of_a_repeated_key_counts(spark):
    df = spark.createDataFrame([('{"a": "x", "a": "y"}',)], "line string")
    assert df.select(json_string(json_object("line"), "a")).first()[0] == "y"


def test_differing_fields_of_repeated_ids(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "x", None), ("b", "x", 1), ("b", "y", 1), ("c", "x", 1)],
                               "id string, name string, fans int")
    assert rows_of(duplicate_rows_report(df, "id", ["name", "fans"])) == [("a", 2, "fans"), ("b", 2, "name")]


def test_reviewer_estimate_counts_small_groups_exactly(spark):
    df = spark.createDataFrame([("b", 2020, "u1"), ("b", 2020, "u1"), ("b", 2020, "u2"), ("c", 2020, None)],
                               "business_id string, review_year int, user_id string")
    assert rows_of(approx_distinct_reviewers(df)) == [("b", 2020, 3, 2), ("c", 2020, 1, 0)]


def test_reviews_without_valid_stars_get_a_prediction(spark):
    rows = [(f"r{i}", "good food" if i % 2 else "bad food", 5.0 if i % 2 else 1.0) for i in range(40)]
    rows += [("none", "good food", None), ("half", "bad food", 2.5), ("empty", None, 5.0)]
    df = spark.createDataFrame(rows, "review_id string, text string, stars double")
    found = {r["review_id"]: (r["split"], r["predicted_stars"]) for r in predict_stars(df).collect()}
    assert len(found) == 42
    assert found["none"] == ("unlabelled", 5.0) and found["half"] == ("unlabelled", 1.0)


def test_table_exists_takes_paths_and_uris(spark, tmp_path):
    assert not table_exists(str(tmp_path / "none"))
    (tmp_path / "t").mkdir()
    assert not table_exists(f"file://{tmp_path}/t")
    spark.range(1).write.parquet(str(tmp_path / "t" / "part=1"))
    assert table_exists(f"file://{tmp_path}/t") and table_exists(str(tmp_path / "t"))
