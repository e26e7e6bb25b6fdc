"""Ranked lexical search of all documents for a set of queries.

Documents are read once into segments of posting lists: per term, the documents that
hold it and what each occurrence count is worth there.  Terms are dealt to owners by
their weight, the rarest first.  A query visits the owners of its terms one after
another as a bundle, which carries its terms and a sparse accumulator of documents;
each owner adds its integer contributions to it.  When what the later owners can still
add to a document would not lift it to the score that enough others have already
reached, the document leaves the bundle, so bundles stay small and no result is lost.
The best documents of the segments are ranked in the end.

A fixed-size table marks which terms any query has, so others never leave the scan; in
a very large set of queries its slots are shared by more terms, and joins on the terms
themselves sort them out.

Scores are integers: a term's weight falls with the number of documents that hold it,
its gain grows with its occurrences in a document and falls with the document's length.

Defined cases: a text that is null or has no term matches nothing; a query without
terms has no results; rows with the same ``item_id`` are one query, a null one
included; repeated documents are ranked each on its own; a null ``doc_id`` comes before
others of equal score; other columns are ignored.
"""

from __future__ import annotations

import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlake.llm.terms import term_slices
from revlake.session import checkpoint_root

RESULTS = 50
# Least weight of the terms of each owner but the last, which has the rest.
OWNERS = (5000, 2500, 1000)

_SEGMENT = 16_384
# Postings after which a segment is closed before it is full.
_SEGMENT_POSTINGS = 4_000_000
# Queries whose bundles meet the postings of a segment in one task.
_TOGETHER = 256
_SLOTS = 1 << 22
_NO_ID = np.iinfo(np.int64).min


def term_counts(text: str | None) -> Counter[bytes]:
    """How often each term occurs in a whole text."""
    found: Counter[bytes] = Counter()
    for terms in term_slices(text):
        found.update(terms)
    return found


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id`` and each distinct ``term``."""
    item_type = queries.schema["item_id"].dataType.simpleString()

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [list(term_counts(text)) for text in batch["text"]]
            yield pd.DataFrame({"item_id": batch["item_id"], "terms": terms})

    numbered = queries.select(F.col("item_id").cast("string"), "text").mapInPandas(
        split, "item_id string, terms array<binary>"
    )
    return numbered.select(F.col("item_id").cast(item_type), F.explode("terms").alias("term")).distinct()


def _postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Segments of posting lists.

    Per segment and marked ``term``: ``at`` (numbers within the segment), ``counts`` and
    ``lengths`` of its documents, and how many they are.  The row without a term has the
    ids and lengths of all the segment's documents.
    """
    marked = np.zeros(_SLOTS, bool)
    marked[terms.select((F.crc32("term") % _SLOTS).alias("slot")).distinct().toArrow()["slot"].to_numpy()] = True
    held = docs.sparkSession.sparkContext.broadcast(marked.tobytes())

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, crc = held.value, zlib.crc32
        number = TaskContext.get().partitionId() << 24
        ids, lengths, lists, size = array("q"), array("q"), {}, 0

        def closed() -> pd.DataFrame:
            of = np.array(lengths, np.int64)
            rows = [(number, None, np.array(ids, np.int64).tobytes(), b"", of.tobytes(), len(ids), int(of.sum()))]
            for term, (at, counts) in lists.items():
                rows.append((number, term, at.tobytes(), counts.tobytes(), of[at].tobytes(), len(at), 0))
            return pd.DataFrame(rows, columns=["segment", "term", "at", "counts", "lengths", "n", "words"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = term_counts(text)
                if not found:
                    continue
                own = len(ids)
                ids.append(_NO_ID if pd.isna(doc_id) else int(doc_id))
                lengths.append(found.total())
                for term, count in found.items():
                    if wanted[crc(term) & _SLOTS - 1]:
                        if term not in lists:
                            lists[term] = array("H"), array("q")
                        at, counts = lists[term]
                        at.append(own)
                        counts.append(count)
                        size += 1
                if len(ids) == _SEGMENT or size >= _SEGMENT_POSTINGS:
                    yield closed()
                    number += 1
                    ids, lengths, lists, size = array("q"), array("q"), {}, 0
        if ids:
            yield closed()

    # Ids travel as text, since a column of numbers with nulls would lose digits.
    return docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(
        segments, "segment long, term binary, at binary, counts binary, lengths binary, n long, words long"
    )


def gains(counts: np.ndarray, lengths: np.ndarray, n_docs: int, n_words: int) -> np.ndarray:
    """What a term adds to documents per unit of its weight; always below a million."""
    norm = 50 + 50 * lengths * n_docs // n_words
    return 1_000_000_000 * counts // (1000 * counts + 20 * norm)


def _valued(postings: DataFrame, n_docs: int, n_words: int) -> DataFrame:
    """Posting lists with ``gains`` in place of counts and lengths, and the highest of them, ``peak``."""

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            worth = [
                gains(np.frombuffer(c, np.int64), np.frombuffer(n, np.int64), n_docs, n_words)
                for c, n in zip(batch["counts"], batch["lengths"], strict=True)
            ]
            yield pd.DataFrame(
                {
                    "segment": batch["segment"],
                    "term": batch["term"],
                    "at": batch["at"],
                    "gains": [w.astype(np.uint32).tobytes() for w in worth],
                    "peak": [int(w.max()) for w in worth],
                }
            )

    return (
        postings.filter("term is not null")
        .select("segment", "term", "at", "counts", "lengths")
        .mapInPandas(value, "segment long, term binary, at binary, gains binary, peak long")
    )


def _best(scores: np.ndarray, k: int) -> int:
    """The score that at least ``k`` documents have reached."""
    return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def _visit(bundles: DataFrame, postings: DataFrame, owner: int, k: int) -> DataFrame:
    """The bundles after their visit to one owner of terms."""

    def add(bundles: pd.DataFrame, postings: pd.DataFrame) -> pd.DataFrame:
        lists = {
            term: (np.frombuffer(at, np.uint16), np.frombuffer(worth, np.uint32).astype(np.int64))
            for term, at, worth in zip(postings["term"], postings["at"], postings["gains"], strict=True)
        }
        total = np.zeros(_SEGMENT, np.int64)
        at_out, scores_out = [], []
        for route, at, scores in zip(bundles["route"], bundles["at"], bundles["scores"], strict=True):
            total[:] = 0
            total[np.frombuffer(at, np.uint16)] = np.frombuffer(scores, np.int64)
            later = 0
            for stop in route:
                if stop["owner"] == owner:
                    places, worth = lists[stop["term"]]
                    total[places] += stop["weight"] * worth
                elif stop["owner"] > owner:
                    later += stop["weight"] * stop["peak"]
            places = np.flatnonzero(total)
            places = places[total[places] + later >= _best(total[places], k)]
            at_out.append(places.astype(np.uint16).tobytes())
            scores_out.append(total[places].tobytes())
        return bundles.assign(at=at_out, scores=scores_out)

    key = ["segment", "part"]
    return bundles.groupBy(*key).cogroup(postings.groupBy(*key)).applyInPandas(add, bundles.schema)


def _candidates(bundles: DataFrame, documents: DataFrame, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the ``k`` best documents of every bundle."""
    item_type = bundles.schema["item_id"].dataType.simpleString()

    def name(bundles: pd.DataFrame, documents: pd.DataFrame) -> pd.DataFrame:
        if bundles.empty:
            return pd.DataFrame(columns=["item_id", "doc_id", "score"])
        ids = np.frombuffer(documents["at"].iloc[0], np.int64)
        parts = []
        for item, at, scores in zip(bundles["item_id"], bundles["at"], bundles["scores"], strict=True):
            found, scores = ids[np.frombuffer(at, np.uint16)], np.frombuffer(scores, np.int64)
            first = np.lexsort((found, -scores))[:k]
            parts.append(pd.DataFrame({"item_id": item, "doc_id": found[first], "score": scores[first]}))
        return pd.concat(parts)

    named = (
        bundles.select(F.col("item_id").cast("string"), "segment", "at", "scores")
        .groupBy("segment")
        .cogroup(documents.groupBy("segment"))
        .applyInPandas(name, "item_id string, doc_id long, score long")
    )
    return named.withColumn("item_id", F.col("item_id").cast(item_type))


def search_documents(docs: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents with a score above 0 for every query.

    ``queries`` has ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``; equal scores rank by ascending ``doc_id``.
    """
    checkpoint_root(docs.sparkSession)
    terms = _query_terms(queries).checkpoint()
    postings = _postings(docs, terms).checkpoint()
    whole = postings.filter("term is null").agg(F.sum("n"), F.sum("words")).first()
    n_docs, n_words = whole[0] or 0, whole[1] or 1

    weight = F.floor(1000 * F.log((2 * F.lit(float(n_docs)) + 2) / (2 * F.col("df") + 1)))
    owner = sum((F.col("weight") < least).cast("int") for least in OWNERS)
    frequency = postings.filter("term is not null").groupBy("term").agg(F.sum("n").alias("df"))
    parts = max(1, -(-terms.select("item_id").distinct().count() // _TOGETHER))
    stops = (
        terms.join(frequency, "term")
        .select("item_id", "term", weight.cast("long").alias("weight"))
        .filter("weight > 0")
        .select("*", owner.alias("owner"), F.pmod(F.xxhash64("item_id"), F.lit(parts)).alias("part"))
        .checkpoint()
    )
    valued = _valued(postings, n_docs, n_words).checkpoint()
    nothing = F.lit(b"")
    bundles = (
        valued.select("segment", "term", "peak")
        .join(stops, "term")
        .groupBy("item_id", "segment", "part")
        .agg(F.collect_list(F.struct("owner", "term", "weight", "peak")).alias("route"))
        .select("*", nothing.alias("at"), nothing.alias("scores"))
    )
    for number in range(len(OWNERS) + 1):
        owned = stops.filter(F.col("owner") == number).select("term", "part").distinct()
        lists = valued.join(owned, "term").select("segment", "part", "term", "at", "gains")
        # New names for the columns, since the first bundles stem from the same lists.
        bundles = _visit(bundles, lists.toDF(*lists.columns), number, k)
    found = _candidates(bundles, postings.filter("term is null").select("segment", "at"), k)

    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= k)
        .select("item_id", "rank", F.when(F.col("doc_id") != int(_NO_ID), F.col("doc_id")).alias("doc_id"), "score")
    )
