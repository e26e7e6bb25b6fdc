"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the mean of the embeddings of its character n-grams, a passage of ``PASSAGE``
words the mean of its words, and a linear softmax turns that into a probability.
Embeddings and softmax are fitted jointly.  Misspelt and inflected words share most
n-grams with known ones and so get similar scores.  A document is as toxic as its most
toxic passage, so a long text does not dilute a short one; a logistic curve, fitted on
whole labelled documents, turns that passage's score into the document's.

The fit takes a bounded sample: at most about ``max_documents`` labelled documents, of
whose passages at most about ``max_passages`` train the embeddings; the labels share
both bounds equally.  The fitted model is one number per n-gram bucket.  Scoring is one
pass over all whole texts without a shuffle.

Defined cases: a text that is null or has no word scores 0; rows without a label or an
id are not learned from; where all labels agree, or there are none, every text with a
word scores the share of toxic labels; repeated rows get equal scores; other columns
are kept unless they have the name of the new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from revlake.llm.language import sample_shares
from revlake.llm.terms import term_slices
from revlake.session import checkpoint_root

PASSAGE = 16
MAX_DOCUMENTS = 10_000
MAX_PASSAGES = 80_000

_BUCKETS = 1 << 17
_SHORTEST, _LONGEST = 3, 6
_SIZE = 4
_EPOCHS, _STEP = 5, 0.5
# Passages in a step: a hundredth of all, within these bounds.
_SMALLEST_BATCH, _LARGEST_BATCH = 32, 512
# Words whose scores a task remembers.
_REMEMBERED = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """``scores``: log odds of each n-gram bucket; ``slope`` and ``offset``: the logistic curve of documents."""

    scores: np.ndarray
    slope: float
    offset: float


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of all words, word after word, and how many each word has."""
    marked = [f"<{word.decode()}>" for word in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = np.array([len(word) for word in marked], np.int64)
    word = np.repeat(np.arange(len(marked)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(codes))
    hashed, owners, buckets = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, _LONGEST + 1):
        follows = np.concatenate((codes[n - 1 :], np.zeros(n - 1, np.uint64)))[: len(codes)]
        hashed = (hashed + follows + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        if n >= _SHORTEST:
            whole = left >= n
            owners.append(word[whole])
            buckets.append((hashed[whole] >> np.uint64(20)).astype(np.int64) % _BUCKETS)
    owner = np.concatenate(owners)
    return np.concatenate(buckets)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(marked))


def _slots(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``starts[i] .. starts[i] + counts[i]`` of all i in a row."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _spread(rows: np.ndarray, to: np.ndarray, size: int) -> np.ndarray:
    """Sum of the ``rows`` that go to each of ``size`` places."""
    return np.stack([np.bincount(to, column, size) for column in rows.T], axis=1)


def fit_passages(passages: list[bytes], toxic: np.ndarray, seed: int = 0) -> np.ndarray:
    """Log odds of every n-gram bucket, learned from passages of words joined by blanks."""
    numbers: dict[bytes, int] = {}
    words = [[numbers.setdefault(w, len(numbers)) for w in passage.split()] for passage in passages]
    n_words = np.array([len(w) for w in words])
    first_word, words = np.cumsum(n_words) - n_words, np.concatenate(words)
    grams, n_grams = word_grams(list(numbers))
    first_gram = np.cumsum(n_grams) - n_grams

    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (_BUCKETS, _SIZE))
    weights, bias = rng.normal(0, 1, (_SIZE, 2)), np.zeros(2)
    # Sums of squared gradients, which set the size of each step.
    seen, seen_weights, seen_bias = np.full(_BUCKETS, 1e-10), np.full(weights.shape, 1e-6), np.full(2, 1e-6)
    size = min(max(len(passages) // 100, _SMALLEST_BATCH), _LARGEST_BATCH)
    for _ in range(_EPOCHS):
        order = rng.permutation(len(passages))
        for start in range(0, len(order), size):
            batch = order[start : start + size]
            count = n_words[batch]
            used, word = np.unique(words[_slots(first_word[batch], count)], return_inverse=True)
            of_word = n_grams[used]
            gram = grams[_slots(first_gram[used], of_word)]
            vectors = np.add.reduceat(embeddings[gram], np.cumsum(of_word) - of_word) / of_word[:, None]
            mean = np.add.reduceat(vectors[word], np.cumsum(count) - count) / count[:, None]
            odds = np.exp((logits := mean @ weights + bias) - logits.max(axis=1, keepdims=True))
            error = (odds / odds.sum(axis=1, keepdims=True) - np.eye(2)[toxic[batch]]) / len(batch)

            to_words = _spread(np.repeat(error @ weights.T / count[:, None], count, axis=0), word, len(used))
            change = _spread(np.repeat(to_words / of_word[:, None], of_word, axis=0), gram, _BUCKETS)
            seen += (change**2).sum(axis=1)
            seen_weights += (mean.T @ error) ** 2
            seen_bias += error.sum(axis=0) ** 2
            embeddings -= _STEP * change / np.sqrt(seen)[:, None]
            weights -= 0.1 * _STEP * (mean.T @ error) / np.sqrt(seen_weights)
            bias -= 0.1 * _STEP * error.sum(axis=0) / np.sqrt(seen_bias)
    # The mean of a constant is that constant, so the bias can be part of every n-gram.
    return (embeddings @ (weights[:, 1] - weights[:, 0]) + bias[1] - bias[0]).astype(np.float32)


class _Scorer:
    """Scores of texts, with a memory of words already scored."""

    def __init__(self, scores: np.ndarray) -> None:
        self.scores = scores
        self.known: dict[bytes, float] = {}

    def learn(self, words: list[bytes]) -> None:
        new = [word for word in set(words) if word not in self.known]
        if new:
            grams, counts = word_grams(new)
            means = np.add.reduceat(self.scores[grams], np.cumsum(counts) - counts) / counts
            self.known.update(zip(new, means.tolist(), strict=True))

    def top(self, text: str | None) -> float:
        """Score of the most toxic passage of a whole text; not a number if it has no word."""
        best = np.nan
        for words in term_slices(text):
            if not words:
                continue
            if len(self.known) > _REMEMBERED:
                self.known.clear()
            self.learn(words)
            values = np.fromiter(map(self.known.__getitem__, words), np.float64, len(words))
            starts = np.arange(0, len(words), PASSAGE)
            best = np.fmax(best, (np.add.reduceat(values, starts) / np.diff(starts, append=len(words))).max())
        return float(best)


def _top_scores(docs: DataFrame, scores: np.ndarray) -> DataFrame:
    """``docs`` with ``_top``, the score of the most toxic passage; null without one."""
    held = docs.sparkSession.sparkContext.broadcast(scores)

    @pandas_udf("double")
    def top(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(held.value)
        for batch in batches:
            yield pd.Series([scorer.top(text) for text in batch], dtype=float)

    return docs.withColumn("_top", top("text"))


def fit_curve(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to labels, by Newton's method.

    A weak pull on the slope keeps the curve finite where the labels can be told apart fully.
    """
    x = np.stack([scores, np.ones_like(scores)], axis=1)
    pull = np.diag([1e-3, 1e-6]) * weights.sum()
    curve = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weights * (p - toxic)) + pull @ curve
        bend = (x * (weights * p * (1 - p))[:, None]).T @ x + pull
        curve -= np.clip(np.linalg.solve(bend, slope), -2, 2)
    return float(curve[0]), float(curve[1])


def _sampled(rows: DataFrame, counts: dict[int, int], most: int, *key: str) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``, with equal parts for both labels."""
    shares = {0: 1.0, 1: 1.0} | sample_shares(counts, most)
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    return rows.filter(F.pmod(F.xxhash64(*key), F.lit(1 << 52)) < share * float(1 << 52))


def _counts(rows: DataFrame) -> dict[int, int]:
    return {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS, max_passages: int = MAX_PASSAGES
) -> ToxicityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) mark."""
    checkpoint_root(docs.sparkSession)
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)
    )
    rows = _counts(marked)
    # Bounded by max_documents, so it is small enough to be sent to every task.
    chosen = F.broadcast(_sampled(marked, rows, max_documents, "doc_id"))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "toxic").checkpoint()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"], strict=True):
                number = 0
                for words in term_slices(text):
                    passages = [b" ".join(words[i : i + PASSAGE]) for i in range(0, len(words), PASSAGE)]
                    numbers = range(number, number := number + len(passages))
                    yield pd.DataFrame({"doc_id": str(doc_id), "number": numbers, "passage": passages, "toxic": toxic})

    passages = sample.mapInPandas(cut, "doc_id string, number long, passage binary, toxic int")
    found = _counts(passages)
    if len(found) < 2:
        share = rows.get(1, 0) / max(1, sum(rows.values()))
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    # In a fixed order, so that equal tables give equal models.
    drawn = _sampled(passages, found, max_passages, "doc_id", "number").toArrow().sort_by("passage")
    scores = fit_passages(drawn["passage"].to_pylist(), drawn["toxic"].to_numpy())

    # Scores are counted in steps of a tenth, so what reaches the driver does not grow with the sample.
    bins = (
        _top_scores(sample, scores)
        .filter("_top is not null")
        .groupBy(F.round(F.least(F.greatest("_top", F.lit(-50.0)), F.lit(50.0)), 1).alias("score"), "toxic")
        .count()
        .toPandas()
        .sort_values(["score", "toxic"])
    )
    drawn_rows = bins.groupby("toxic")["count"].sum()
    weight = bins["toxic"].map({label: rows[label] / drawn_rows[label] for label in drawn_rows.index})
    return ToxicityModel(
        scores, *fit_curve(bins["score"].to_numpy(), bins["toxic"].to_numpy(), (weight * bins["count"]).to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1."""
    kept = [c for c in docs.columns if c.lower() != "toxicity"]
    odds = F.lit(model.slope) * F.col("_top") + F.lit(model.offset)
    score = F.when(F.col("_top").isNull(), F.lit(0.0)).otherwise(1 / (1 + F.exp(-odds)))
    return _top_scores(docs.select(*kept), model.scores).select(*kept, score.alias("toxicity"))
