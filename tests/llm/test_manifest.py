"""The Merkle manifest against a direct recursive construction."""

from __future__ import annotations

import hashlib

import pytest

from revlake.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(nodes):
    return [nodes[i : i + 8] for i in range(0, len(nodes), 8)]


def root_and_proofs(nodes):
    """Root of the nodes and, per node, the text of all digests beside its path."""
    beside, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = runs(nodes)[place // 8]
            beside[i] += "".join(run[: place % 8] + run[place % 8 + 1 :])
            at[i] = place // 8
        nodes = [sha("".join(run)) for run in runs(nodes)]
    return nodes[0], beside


def plain_leaf(row):
    fields = [row[0], row[3], row[2], row[4], row[1]]
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


@pytest.mark.parametrize("n", [1, 2, 7, 8, 9, 63, 64, 65, 200, 513])
def test_log_positions_and_paths(n):
    leaves = [sha(str(i)) for i in range(n)]
    levels = manifest.levels_of(n)
    log = manifest.append_log(leaves, levels)
    assert [log[manifest.position(0, i, n)] for i in range(n)] == leaves
    root, beside = root_and_proofs(leaves)
    assert log[-1] == root
    paths = manifest.sibling_paths("".join(log), n, levels)
    assert ["".join(b + a for b, a in p) for p in paths] == beside
    assert {manifest.fold(leaf, p) for leaf, p in zip(leaves, paths)} == {root}


def test_documents_lead_to_one_root_unless_altered(spark):
    # Made-up rows: odd languages, nulls in every column, a repeated row and a clashing column name.
    rows = [(i, f"Text {i} ä", "en", "s", i, "x") for i in range(150)]
    rows += [(None, None, None, None, None, None), (7, "", "", "", 0, "x"), (3, "A", None, None, 1, None)]
    rows += [(500 + i, None if i % 5 else f"T{i}", "de", None, 3, "x") for i in range(9)]
    rows += [rows[20], (900, "lone", "fr", "s", 4, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "case when doc_id % 4 = 0 then lower(text) else text end as received"
    )
    found = manifest.verify_documents(docs, "received", builder_levels=1).collect()
    assert len(found) == len(rows)

    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: root_and_proofs([plain_leaf(r) for r in trees[lang]]) for lang in order}
    root, outer = root_and_proofs([inner[lang][0] for lang in order])
    expected = []
    for lang, beside in zip(order, outer):
        for row, own in zip(trees[lang], inner[lang][1]):
            intact = row[0] is None or row[0] % 4 != 0 or row[1] is None or row[1] == row[1].lower()
            expected.append((row[0], plain_leaf(row), inner[lang][0], root, sha(own + beside), intact))
    def key(r):
        return r[0] is not None, r[0] or 0, r[4]

    assert sorted(((r[0], r[1], r[2], r[3], r[4], r[6]) for r in found), key=key) == sorted(expected, key=key)
    assert all((r.folded_root == root) == r.verified for r in found)


def test_no_documents_no_rows(spark):
    assert manifest.verify_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_builders_of_any_size_agree(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    small = manifest.verify_documents(docs, builder_levels=1)
    assert sorted(small.collect()) == sorted(manifest.verify_documents(docs).collect())
    assert small.filter("not verified").isEmpty()
