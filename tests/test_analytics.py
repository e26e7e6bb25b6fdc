"""Queries without reference SQL, checked against brute force, bounds or exact round trips."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlake import entrypoints as ep
from revlake.operators.graph import connected_components, pagerank
from revlake.plans.pipeline import ReviewPipeline


@pytest.fixture(scope="module")
def deduped_rows(spark, sf001):
    return ReviewPipeline(spark, sf001).reviews_deduped().collect()


def test_approx_distinct_reviewers_within_bounds(spark, sf001, deduped_rows):
    exact = defaultdict(set)
    reviews = defaultdict(int)
    for r in deduped_rows:
        if r["business_id"] is not None and r["review_year"] is not None:
            key = (r["business_id"], r["review_year"])
            reviews[key] += 1
            if r["user_id"] is not None:
                exact[key].add(r["user_id"])
    got = {(r["business_id"], r["review_year"]): r for r in ep.approx_distinct_reviewers(spark, sf001).collect()}
    assert set(got) == set(reviews)
    within = 0
    for key, row in got.items():
        true = len(exact[key])
        assert row["reviews"] == reviews[key]
        assert abs(row["approx_users"] - true) <= max(1, 0.2 * true)
        within += abs(row["approx_users"] - true) <= max(1, 0.05 * true)
    assert within >= 0.99 * len(got)


def test_text_length_quantiles_rank_error(spark, sf001, deduped_rows):
    lengths = defaultdict(list)
    for r in deduped_rows:
        if r["text"] is not None and r["review_year"] is not None:
            lengths[r["review_year"]].append(len(r["text"]))
    for row in ep.approx_text_length_quantiles(spark, sf001).collect():
        values = np.array(lengths[row["review_year"]])
        n = len(values)
        assert row["reviews"] == n
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


def test_heavy_hitters_are_exact_counts(spark, sf001):
    got = {r["business_id"]: r["est_lines"] for r in ep.approx_top_businesses(spark, sf001).collect()}
    assert got  # the hot business is always there
    from revlake.plans.diagnostics import well_formed
    from revlake.functions.json_lines import json_string

    objs = well_formed(ReviewPipeline(spark, sf001).exports.review_lines())
    counts = objs.select(json_string("obj", "business_id").alias("b")).where("b is not null").groupBy("b").count()
    n = counts.agg(F.sum("count")).first()[0]
    expected = {r["b"]: r["count"] for r in counts.collect() if r["count"] >= 0.01 * n}
    assert got == expected


def test_sample_is_reproducible_and_within_bounds(spark, sf001, deduped_rows):
    first = sorted(r["review_id"] or "" for r in ep.sample_reviews_by_year(spark, sf001).collect())
    second = sorted(r["review_id"] or "" for r in ep.sample_reviews_by_year(spark, sf001).collect())
    assert first == second
    per_year = defaultdict(int)
    for r in deduped_rows:
        per_year[r["review_year"]] += 1
    kept = defaultdict(int)
    for r in ep.sample_reviews_by_year(spark, sf001).collect():
        kept[r["review_year"]] += 1
    for year, n in per_year.items():
        mean = 0.01 * n
        assert abs(kept[year] - mean) <= 4 * math.sqrt(mean * 0.99) + 1


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    return {n: (min(members), len(members)) for members in comp.values() for n in members}


def test_components_against_union_find(spark):
    # A chain, a triangle, an isolated node and a dangling edge end (made up).
    nodes = ["e", "d", "c", "b", "a", "x", "y", "z", "q"]
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "z"), ("z", "x")]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()
    expected = _union_find(nodes, edges)
    assert {r["id"]: r["component"] for r in got} == {n: v[0] for n, v in expected.items()}


def test_friend_components_on_exports(spark, sf001):
    pipe = ReviewPipeline(spark, sf001)
    nodes = [r[0] for r in pipe.users().select("user_id").where("user_id is not null").distinct().collect()]
    node_set = set(nodes)
    edges = [
        (r["user_id"], r["friend_id"])
        for r in ep.user_friend_edges(spark, sf001).collect()
        if r["user_id"] in node_set and r["friend_id"] in node_set
    ]
    expected = _union_find(nodes, edges)
    got = {r["user_id"]: (r["component_id"], r["component_size"]) for r in ep.friend_graph_components(spark, sf001).collect()}
    assert got == expected


def test_pagerank_against_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a")]  # e dangles
    got = {r["id"]: r["rank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string"),
    ).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(list)
    for s, t in edges:
        out[s].append(t)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - 0.85) / n)
        dangling = sum(r[idx[v]] for v in nodes if not out[v])
        nxt += 0.85 * dangling / n
        for s, targets in out.items():
            for t in targets:
                nxt[idx[t]] += 0.85 * r[idx[s]] / len(targets)
        r = nxt
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-8


def test_elite_years_parse(spark):
    from revlake.plans.people import elite_users_per_year
    from revlake.functions.json_lines import with_parsed_objects

    # Made-up user lines with the export's elite layouts.
    lines = spark.createDataFrame(
        [
            ('{"user_id": "u1", "elite": "2018,2019,20,20"}',),
            ('{"user_id": "u2", "elite": "20,20, 2021"}',),
            ('{"user_id": "u2", "elite": "2021"}',),
            ('{"user_id": "u3", "elite": ""}',),
            ('{"user_id": null, "elite": "2018"}',),
            ('{"user_id": "u4", "elite": "abc,19,2017x"}',),
        ],
        "line string",
    )
    got = {r["year"]: r["elite_users"] for r in elite_users_per_year(with_parsed_objects(lines)).collect()}
    assert got == {2018: 1, 2019: 1, 2020: 2, 2021: 1}


def test_cast_failures_lists_every_field(spark, sf001):
    rows = ep.cast_failures(spark, sf001).collect()
    assert len(rows) == 13
    assert all(r["failures"] <= r["present"] for r in rows)
    bad_dates = {(r["entity"], r["field"]): r["failures"] for r in rows}[("review", "date")]
    assert bad_dates == ep.bad_review_dates(spark, sf001).count()


def test_schema_drift_counts_lines(spark, sf001):
    rows = ep.schema_drift_report(spark, sf001)
    ids = rows.where("field = 'review_id'").groupBy("file_name", "run_id").agg(F.sum("lines").alias("n"))
    from revlake.plans.diagnostics import well_formed

    objs = well_formed(ReviewPipeline(spark, sf001).exports.review_lines())
    with_id = objs.where(F.variant_get("obj", "$.review_id", "variant").isNotNull()).groupBy("file_name", "run_id").count()
    assert sorted(map(tuple, ids.collect())) == sorted(map(tuple, with_id.collect()))


def test_incremental_table_matches_full_build_in_last_window(spark, sf001):
    drift = ep.incremental_drift(spark, sf001)
    late = drift.where(F.col("review_month") >= F.lit("2021-12-01 00:00:00").cast("timestamp_ntz"))
    assert late.where(F.col("status") != "only_incremental").count() == 0
