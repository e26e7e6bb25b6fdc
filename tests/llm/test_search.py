"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import re

from revlake.llm import search, terms

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms_of(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_search(docs, items, k):
    texts = [(i, terms_of(t)) for i, t in docs]
    texts = [(i, t) for i, t in texts if t]
    n_docs, n_words = len(texts), sum(len(t) for _, t in texts)
    queries = {}
    for item, text in items:
        queries.setdefault(item, set()).update(terms_of(text))
    df = {t: sum(t in set(words) for _, words in texts) for t in set().union(*queries.values())}
    out = []
    for item, terms in queries.items():
        scored = []
        for doc_id, words in texts:
            norm = 50 + 50 * len(words) * n_docs // n_words
            score = 0
            for t in terms & set(words):
                tf = words.count(t)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 20 * norm))
            if score:
                scored.append((-score, doc_id is not None, doc_id or 0, doc_id))
        out += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scored)[:k], 1)]
    return out


def by_text(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_same_ranks_as_scoring_every_document(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").repartition(5).select("doc_id", "text")
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text")
    expected = plain_search(docs.collect(), items.collect(), 50)
    assert by_text(search.search_documents(docs, items).collect()) == by_text(expected)


def test_odd_rows_ties_and_small_segments(spark, monkeypatch):
    # Made-up rows; copies give ties, and small segments make bundles drop documents on their way.
    monkeypatch.setattr(search, "_SEGMENT_POSTINGS", 40)
    common = "the of and"
    docs = [(i, f"{common} w{i % 7} W{i % 11} " + "rare " * (i % 13 == 0) * (i % 3)) for i in range(300)]
    docs += [(None, None), (None, "rare"), (1000, ""), (1001, "--- ..."), (1002, "Ärger é1"), (5, "the rare"), (5, "the rare")]
    docs += [(2000, "the " * 50_000 + "rare")]
    items = [("a", "The RARE w3"), ("b", None), ("c", "!!"), (None, "w5"), ("d", "Ärger"), ("e", "unseen"), ("a", "w4")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    queries = spark.createDataFrame(items, "item_id string, text string")
    found = search.search_documents(rows, queries, 4).collect()
    assert by_text(found) == by_text(plain_search(docs, items, 4))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search_documents(docs.limit(0), items).isEmpty()
    assert search.search_documents(docs, items.limit(0)).isEmpty()


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(terms, "_AT_ONCE", 5)
    text = "alpha, beta Alpha gammadeltaepsilon b"
    assert search.term_counts(text) == {b"alpha": 2, b"beta": 1, b"gammadeltaepsilon": 1, b"b": 1}
