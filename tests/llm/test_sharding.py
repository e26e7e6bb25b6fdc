"""Shards fit their limit, and only rows that share an id overflow into pages."""

from collections import defaultdict

from revlake.llm.sharding import shard_documents

SCHEMA = "doc_id long, text string, shard string"


def _sharded(spark, rows, limit):
    found = shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), limit).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_bytes"]) for r in found) == sorted(
        (i is None, i or 0, len((t or "").encode())) for i, t, _ in rows
    )
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    for members in shards.values():
        assert {m["shard_bytes"] for m in members} == {sum(m["n_bytes"] for m in members)}
    return shards


def test_distinct_ids_are_split_on_further_bits(spark):
    rows = [(i, "x" * 60, None) for i in range(600)]
    shards = _sharded(spark, rows, 100)
    assert all(len(members) == 1 and "/" not in name for name, members in shards.items())
    # Prefixes of different lengths never hold one another.
    names = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:], strict=False))


def test_rows_with_one_id_overflow_into_pages(spark):
    rows = [(7, "é" * 20, None)] * 50 + [(i, "y" * 30, None) for i in range(100, 140)]
    rows += [(8, "z" * 5000, None), (9, None, None), (None, "", None)]
    shards = _sharded(spark, rows, 1000)
    assert {r["doc_id"] for name, members in shards.items() if "/" in name for r in members} == {7, 8}
    over = [members for members in shards.values() if members[0]["shard_bytes"] > 1000]
    assert [[m["doc_id"] for m in members] for members in over] == [[8]]


def test_an_empty_table_has_no_shards(spark):
    assert _sharded(spark, [], 1000) == {}
