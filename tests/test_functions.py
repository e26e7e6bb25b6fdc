"""Column expressions: line parsing, lenient casts, dates and rounding."""

from __future__ import annotations

import datetime as dt

from revlake.functions.json_lines import is_blank, json_object, lenient_double, lenient_int, lenient_long
from revlake.functions.time import month_start, parse_review_ts


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_blank_lines(spark):
    out = _one(spark, [("",), ("   ",), ("\t",), (" x ",)], "line string", is_blank("line"))
    assert out == [True, True, True, False]


def test_exactly_one_json_object(spark):
    lines = [
        '{"a": 1}',
        '  {"a": 1}\t',
        '{"a": 1} xyz',
        '{"a": 1}{"b": 2}',
        '{"a":1}]{[}',
        '{"a":1},1]x',
        '[{"a": 1}]',
        "5",
        "null",
        '{"review_id": "x", "text": "trunc',
        '{"a": [1, {"b": "]"}]}',
    ]
    out = _one(spark, [(s,) for s in lines], "line string", json_object("line").isNotNull())
    assert out == [True, True, False, False, False, False, False, False, False, False, True]


def test_lenient_numbers(spark):
    lines = [
        '{"v": 7}', '{"v": "7"}', '{"v": 7.0}', '{"v": "n/a"}', '{"v": " 4.5 "}', '{"v": 5.5}',
        '{"v": true}', '{"v": null}', '{}', '{"v": {"x": 1}}', '{"v": ""}', '{"v": "1e2"}',
    ]
    df = spark.createDataFrame([(s,) for s in lines], "line string").select(json_object("line").alias("obj"))
    got = df.select(lenient_long("obj", "v"), lenient_double("obj", "v"), lenient_int("obj", "v")).collect()
    longs = [r[0] for r in got]
    doubles = [r[1] for r in got]
    assert longs == [7, 7, 7, None, 4, 6, None, None, None, None, None, None]
    assert doubles == [7.0, 7.0, 7.0, None, 4.5, 5.5, None, None, None, None, None, None]
    assert [r[2] for r in got][:3] == [7, 7, 7]


def test_review_dates(spark):
    texts = [
        "2020-02-01 10:00:00", "2020-02-01T10:00:00", "2020-02-01", "2019-02-30 10:00:00",
        "2020-13-01 00:00:00", "", "2020-2-1 1:2:3", "2020-02-01 24:00:00", None,
    ]
    out = _one(spark, [(t,) for t in texts], "d string", parse_review_ts("d"))
    assert out == [
        dt.datetime(2020, 2, 1, 10), dt.datetime(2020, 2, 1, 10), dt.datetime(2020, 2, 1),
        None, None, None, None, None, None,
    ]


def test_month_start_is_zone_free(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 3, 31, 23, 59, 59),)], "ts timestamp_ntz")
    row = df.select(month_start("ts").alias("m")).first()
    assert row["m"] == dt.datetime(2020, 3, 1)
    assert dict(df.select(month_start("ts").alias("m")).dtypes)["m"] == "timestamp_ntz"


def test_lenient_casts_on_a_frame(spark):
    from revlake.functions.json_lines import lenient_casts

    df = spark.createDataFrame(
        [("7", 7.5, "x"), (" 4.5 ", 2.5, "y"), ("n/a", None, "z"), ("", 3.0, "w")],
        "review_count string, fans double, name string",
    )
    out = lenient_casts(df, {"review_count": "bigint", "fans": "bigint", "stars": "double"})
    assert out.columns == ["review_count", "fans", "name"]  # absent columns ignored
    assert [tuple(r) for r in out.collect()] == [(7, 8, "x"), (4, 2, "y"), (None, None, "z"), (None, 3, "w")]


def test_scale_conf_sizes_partitions():
    from revlake.session import scale_conf

    small = scale_conf(1 << 30, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"  # two waves on 8 cores
    big = scale_conf(100 << 40, 8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"  # capped
    mid = scale_conf(10 << 40, 1000)
    assert mid["spark.sql.shuffle.partitions"] == str((10 << 40) // (256 << 20))
