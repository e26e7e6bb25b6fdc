"""Shingles that several texts have are found with a single shuffle of all prefixes."""

from __future__ import annotations

from revlake.llm.near_duplicates import shared_shingles


def test_shared_shingles_are_found_in_one_shuffle(spark):
    entries = spark.createDataFrame(
        [(5, 9, 1), (3, 9, 1), (4, 8, 2), (7, 9, 3), (7, 9, 1), (8, 9, 3)], "node long, n int, token long"
    )
    found = shared_shingles(entries)
    assert sorted(map(tuple, found.select("node", "token", "head", "size").collect())) == [
        (3, 1, 3, 3), (5, 1, 3, 3), (7, 1, 3, 3), (7, 3, 7, 2), (8, 3, 7, 2),
    ]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
