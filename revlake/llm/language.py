"""Language identification of whole, possibly mixed, texts.

Letters are scored by character trigrams, a word's score is the sum of its
letters'.  The scripts of a word narrow its candidate languages, then a Viterbi
pass over the words, in which every switch of language costs ``switch_cost``,
labels spans of one language.  A document gets the language that covers most of
its letters; the score is the share of letters it covers.

The model is fitted on a sample of about ``max_documents`` labelled rows, a
documented bound that the languages share equally; its size is fixed by the number of languages.  Prediction is
one pass over the whole texts without a shuffle.

Defined cases: a null text and a text without a letter are ``und`` with score 0;
ties go to the language that sorts first; repeated rows get equal answers;
other columns are kept unless they have the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

UNKNOWN = "und"
MAX_DOCUMENTS = 10_000
SWITCH_COST = 12.0

_BUCKETS = 1 << 16
# Characters scored at once, and characters whose words go through Viterbi together.
_SCORED_AT_ONCE, _LABELLED_AT_ONCE = 1_000_000, 8_000_000

# First code point of each script range; a letter belongs to the last range that starts at or before it.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "south-east asian"), (0x10A0, "georgian"),
    (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"),
    (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"),
]


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: log probability of each trigram bucket by language; ``scripts``: which scripts each one uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray


class _Letters:
    """Lower-case letters and scripts by code point; 0 where a code point is no letter."""

    def __init__(self) -> None:
        self.lower = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            c = chr(code)
            if c.isalpha():
                small = c.lower()
                self.lower[code] = ord(small) if len(small) == 1 else code
        names = sorted({name for _, name in SCRIPTS})
        self.starts = np.array([start for start, _ in SCRIPTS])
        self.names = np.array([names.index(name) for _, name in SCRIPTS], np.uint8)
        self.n_scripts = len(names)

    def grams(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every letter of the joined texts: its position, its trigram's bucket and its script."""
        codes = np.frombuffer("\0".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = self.lower[codes]
        at = np.flatnonzero(letters)
        mixed = letters[at - 1] * np.uint32(0x9E3779B1) ^ letters[at] * np.uint32(0x85EBCA6B)
        mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0xC2B2AE35) ^ letters[at + 1] * np.uint32(0x27D4EB2F)
        mixed *= np.uint32(0x165667B1)
        here = letters[at]
        script = np.full(len(at), self.names[0])
        far = here >= SCRIPTS[1][0]
        script[far] = self.names[np.searchsorted(self.starts, here[far], "right") - 1]
        return at, mixed >> np.uint32(16), script


def sample_shares(rows: dict[str, int], max_documents: int) -> dict[str, float]:
    """Share to draw of each language that has more rows than an equal part of ``max_documents`` allows."""
    left, shares = max_documents, {}
    for i, (lang, n) in enumerate(sorted(rows.items(), key=lambda x: x[1])):
        kept = min(n, left / (len(rows) - i))
        left -= kept
        if kept < n:
            shares[lang] = kept / n
    return shares


def fit_languages(labelled: DataFrame, max_documents: int = MAX_DOCUMENTS) -> LanguageModel:
    """Fit on about ``max_documents`` rows of (``doc_id``, ``text``, ``lang``), chosen by a hash of the id.

    Every language keeps up to the same number of rows, so that a rare one is learned too.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = sample_shares(rows, max_documents)
    sample = labelled
    if shares:
        share = F.coalesce(F.create_map(*[F.lit(x) for one in shares.items() for x in one])[F.col("lang")], F.lit(1.0))
        sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) < share * float(1 << 52))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = _Letters()
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                _, gram, script = letters.grams([text or ""])
                grams.setdefault(lang, np.zeros(_BUCKETS, np.int64))[:] += np.bincount(gram, minlength=_BUCKETS)
                scripts.setdefault(lang, np.zeros(letters.n_scripts, np.int64))[:] += np.bincount(
                    script, minlength=letters.n_scripts
                )
        for lang, counts in grams.items():
            both = np.concatenate((counts, scripts[lang]))
            used = np.flatnonzero(both)
            yield pd.DataFrame({"lang": lang, "slot": used, "n": both[used]})

    counts = (
        sample.select("lang", "text")
        .mapInPandas(counted, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    n_scripts = len({name for _, name in SCRIPTS})
    table = np.zeros((_BUCKETS + n_scripts, len(languages)))
    table[counts["slot"], counts["lang"].map({v: i for i, v in enumerate(languages)}).astype(int)] = counts["n"]
    grams, scripts = table[:_BUCKETS] + 0.2, table[_BUCKETS:]
    return LanguageModel(
        languages,
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        scripts >= 0.01 * np.maximum(scripts.sum(axis=0), 1),
    )


def _viterbi(scores: np.ndarray, first: np.ndarray, n_words: np.ndarray, cost: float) -> np.ndarray:
    """Best language of every word; document d has the words first[d] .. first[d] + n_words[d]."""
    order = np.argsort(-n_words, kind="stable")
    first, n_words = first[order], n_words[order]
    active = np.searchsorted(-n_words, -np.arange(n_words[0] if len(n_words) else 0), "left")
    total = np.zeros((len(first), scores.shape[1]), np.float64)
    came = np.zeros(len(scores), np.int16)
    switched = np.zeros(scores.shape, bool)
    for t, k in enumerate(active.tolist()):
        at, now = first[:k] + t, total[:k]
        best = now.argmax(axis=1)
        entry = now[np.arange(k), best][:, None] - cost
        came[at] = best
        switched[at] = now < entry
        np.maximum(now, entry, out=now)
        now += scores[at]
    label = np.zeros(len(scores), np.int16)
    now = total.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        at = first[:k] + t
        label[at] = now[:k]
        now[:k] = np.where(switched[at, now[:k]], came[at], now[:k])
    return label


def _words(texts: list[str], letters: _Letters, model: LanguageModel):
    """Word scores, letters in each word, first character of each word, and each word's text."""
    at, gram, script = letters.grams(texts)
    start = np.flatnonzero(np.diff(at, prepend=-1) > 1)
    if not len(start):
        return np.zeros((0, len(model.languages)), np.float32), *[np.zeros(0, np.int64)] * 3
    scores = np.add.reduceat(model.scores[gram], start, axis=0)
    allowed = model.scripts[script[start]]
    scores[~allowed & allowed.any(axis=1, keepdims=True)] -= 100.0
    ends = np.cumsum([len(t) + 1 for t in texts])
    doc = np.searchsorted(ends, at[start] - 1, "right")
    return scores, np.diff(start, append=len(at)), at[start] - 1 - (ends - [len(t) + 1 for t in texts])[doc], doc


def label_spans(texts: list[str], model: LanguageModel, letters: _Letters, cost: float) -> list[dict]:
    """Per text: ``language``, ``score`` and ``spans`` of (language, start)."""
    parts, held, size = [], [], 0
    offset = 0
    for i, text in enumerate(texts):
        held.append(text)
        size += len(text)
        if size >= _SCORED_AT_ONCE or i == len(texts) - 1:
            scores, n_letters, begins, doc = _words(held, letters, model)
            parts.append((scores, n_letters, begins, doc + offset))
            offset, held, size = i + 1, [], 0
    scores, n_letters, begins, doc = (np.concatenate(x) for x in zip(*parts, strict=True))
    n_words = np.bincount(doc.astype(np.int64), minlength=len(texts))
    first = np.cumsum(n_words) - n_words
    label = _viterbi(scores, first, n_words, cost)
    n = len(model.languages)
    covered = np.bincount(doc * n + label, weights=n_letters, minlength=len(texts) * n).reshape(-1, n)
    new = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
    bounds = np.searchsorted(doc[new], np.arange(len(texts) + 1))
    out = []
    for i, row in enumerate(covered):
        spans = [
            {"language": model.languages[label[j]], "start": int(begins[j])} for j in new[bounds[i] : bounds[i + 1]]
        ]
        best = int(row.argmax())
        out.append(
            {"language": model.languages[best], "score": float(row[best] / row.sum()), "spans": spans}
            if spans
            else {"language": UNKNOWN, "score": 0.0, "spans": []}
        )
    return out


def identify_languages(docs: DataFrame, model: LanguageModel, switch_cost: float = SWITCH_COST) -> DataFrame:
    """``docs`` with ``language``, ``language_score`` and ``language_spans``.

    A span starts at the character ``start`` and reaches to the next one.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("language string, score double, spans array<struct<language:string,start:long>>")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        letters = _Letters()
        for batch in batches:
            rows, texts, size = [], [], 0
            for text in batch:
                texts.append(text or "")
                size += len(texts[-1])
                if size >= _LABELLED_AT_ONCE:
                    rows += label_spans(texts, held.value, letters, switch_cost)
                    texts, size = [], 0
            rows += label_spans(texts, held.value, letters, switch_cost) if texts else []
            yield pd.DataFrame(rows, columns=["language", "score", "spans"])

    new = ("language", "language_score", "language_spans")
    columns = [F.col(c) for c in docs.columns if c.lower() not in new]
    if not model.languages:
        return docs.select(
            *columns,
            F.lit(UNKNOWN).alias("language"),
            F.lit(0.0).alias("language_score"),
            F.array().cast("array<struct<language:string,start:long>>").alias("language_spans"),
        )
    return docs.withColumn("_label", label("text")).select(
        *columns,
        F.col("_label.language").alias("language"),
        F.col("_label.score").alias("language_score"),
        F.col("_label.spans").alias("language_spans"),
    )
