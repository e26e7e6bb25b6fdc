"""Toxicity on held-out documents, misspelt words and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from revlake.llm import queries, toxicity

DOCS = "doc_id long, text string, Toxicity string"


def made_up(n, seed=0):
    """Made-up texts over made-up words; every third has a word of the family 'grobnik'."""
    rng = np.random.default_rng(seed)
    plain = ["".join(rng.choice(list("aeioulmnrst"), rng.integers(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        words = list(rng.choice(plain, rng.integers(5, 120)))
        if i % 3 == 0:
            words[rng.integers(len(words))] = rng.choice(["grobnik", "grobniks", "grobnikal"])
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    return rows, plain


def test_unseen_spellings_share_the_score_of_known_words(spark):
    rows, plain = made_up(600)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, y, None) for i, _, y in rows], "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(docs, labels)
    filler = " ".join(plain[:50])
    asked = [(1, f"{filler} Grobnikk {filler}", ""), (2, filler, ""), (3, None, ""), (4, " .,! ", ""), (None, filler, "")]
    found = toxicity.score_toxicity(spark.createDataFrame(asked, DOCS), model)
    assert found.columns == ["doc_id", "text", "toxicity"]
    scores = [r["toxicity"] for r in found.collect()]
    assert scores[0] > 0.5 > scores[1]
    assert scores[2:4] == [0.0, 0.0] and scores[4] == scores[1]


def test_labels_that_all_agree_or_are_missing(spark):
    docs = spark.createDataFrame([(1, "some words", ""), (2, None, "")], DOCS)
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        found = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, given)).collect()
        assert [round(r["toxicity"], 6) for r in found] == [0.0, 0.0]


def test_most_toxic_documents_that_were_held_out_are_found(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = queries.document_toxicity(spark, folder).filter("held_out")
    rows = found.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").select("score", "predicted", "toxic")
    rows = rows.orderBy(F.desc("score")).toPandas()
    toxic = rows[rows["toxic"] == 1]
    clean = rows[rows["toxic"] == 0]
    assert (toxic["predicted"] == 1).mean() > 0.7
    assert (clean["predicted"] == 0).mean() > 0.95


def test_words_are_split_into_their_own_grams():
    grams, counts = toxicity.word_grams([b"a", b"abcd", "é".encode()])
    assert counts.tolist() == [1, 4 + 3 + 2 + 1, 1]
    assert grams[0] != grams[-1]
    alone, _ = toxicity.word_grams([b"abcd"])
    assert alone.tolist() == grams[1:11].tolist()
