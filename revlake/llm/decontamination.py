"""Benchmark decontamination with one Aho-Corasick automaton.

Benchmark items are cut into windows of ``window`` consecutive words (a shorter
item is one window).  The automaton over all windows reads every normalised
document once; a word is hit when it lies in any occurrence of a window.  Hits
are mapped back to character offsets of the original text.

The automaton holds at most ``max_windows`` windows.  A larger benchmark is
dealt by hash into several automata that read the documents one after another,
so no window is ever left out and memory stays bounded.

Defined cases: a null or empty text has no words and no hits; null, empty and
repeated items add nothing; an item without an id is listed under the empty
string; repeated documents are judged one by one; other columns
are kept unless they have the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from revlake.session import checkpoint_root

WINDOW = 10
MAX_WINDOWS = 50_000

# Letters A-Z become lower case, other ASCII characters but digits and letters become spaces.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

_FOUND = (
    "n_words long, item_ids array<string>, "
    "hits array<struct<first_word:long,last_word:long,start:long,end:long>>"
)


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, lower-cased in A-Z."""
    return (text or "").encode().translate(_NORMAL).split()


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: ``words`` (one string), ``size`` and ``item_ids``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"], strict=True):
                words = normal_words(text)
                for i in range(max(1, len(words) - window + 1) if words else 0):
                    part = words[i : i + window]
                    rows.append((b" ".join(part).decode("latin-1"), len(part), item_id))
            yield pd.DataFrame(rows, columns=["words", "size", "item_id"])

    return (
        items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
        .mapInPandas(cut, "words string, size int, item_id string")
        .groupBy("words", "size")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def _scanner(windows):
    """A UDF that adds the hits of the broadcast ``windows`` to those found so far."""

    @pandas_udf(_FOUND)
    def scan(parts: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for words, size, item_ids in windows.value:
            automaton.add_word(f" {words} ", (size, item_ids))
        if len(automaton):
            automaton.make_automaton()
        for texts, old_ranges, old_ids in parts:
            rows = []
            for text, ranges, ids in zip(texts, old_ranges, old_ids, strict=True):
                data = (text or "").encode().translate(_NORMAL)
                words = data.split()
                line = b" %b " % b" ".join(words)
                found = list(automaton.iter(line.decode("latin-1"))) if len(automaton) and words else []
                spans = [(r["first_word"], r["last_word"]) for r in ranges] if ranges is not None else []
                names = set(ids) if ids is not None else set()
                if found:
                    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
                    last = np.searchsorted(spaces, [end for end, _ in found]) - 1
                    for at, (_, (size, item_ids)) in zip(last.tolist(), found, strict=True):
                        spans.append((at - size + 1, at))
                        names.update(item_ids)
                rows.append((len(words), sorted(names), _placed(data, _merged(spans)) if spans else []))
            yield pd.DataFrame(rows, columns=["n_words", "item_ids", "hits"])

    return scan


def _placed(data: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges with the character offsets they have in the original text."""
    codes = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([32], codes, [32])) != 32))
    chars = np.concatenate(([0], np.cumsum((codes & 0xC0) != 0x80)))
    return [
        {"first_word": a, "last_word": b, "start": int(chars[edges[2 * a]]), "end": int(chars[edges[2 * b + 1]])}
        for a, b in ranges
    ]


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, max_windows: int = MAX_WINDOWS
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``item_ids`` (sorted) and ``hits``.

    ``hits`` lists the maximal runs of hit words with their word and character
    positions (character ends are exclusive).
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    windows = benchmark_windows(items, window)
    groups = max(1, -(-windows.count() // max_windows))
    out = docs.withColumn("_found", F.lit(None).cast(f"struct<{_FOUND.replace(' long', ':long').replace(' array', ':array')}>"))
    for group in range(groups):
        part = windows.filter(F.pmod(F.xxhash64("words"), F.lit(groups)) == group)
        held = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])
        out = out.withColumn("_found", _scanner(held)("text", "_found.hits", "_found.item_ids"))
        if group < groups - 1:
            out = out.checkpoint()
    n_hit = F.aggregate(
        "_found.hits", F.lit(0).cast("long"), lambda n, h: n + h["last_word"] - h["first_word"] + 1
    )
    return out.select(
        *[F.col(c) for c in docs.columns if c.lower() not in ("n_words", "n_hit", "item_ids", "hits")],
        F.col("_found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.col("_found.item_ids").alias("item_ids"),
        F.col("_found.hits").alias("hits"),
    )
