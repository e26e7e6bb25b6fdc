"""Removal of long repeated passages with a logarithmic family of suffix arrays.

A byte is removed when a string of 50 bytes that covers it also starts in a document
with a smaller ``doc_id``.  Strings are judged on the input, and every one is judged.

Documents are stored in batches in the order of their ids.  Of a batch's suffixes,
the array keeps one for each cell: a run of neighbouring 50-byte strings with the
same smallest 20-byte gram.  Equal strings have equal grams, so repeats meet in the
arrays.  Arrays are dealt into key ranges; within a range each batch's array is
scanned against the levels of earlier batches and then becomes a level itself, and
levels of similar size are merged.

A cell found whole in an earlier batch is repeated as it is.  A cell that only
shares its gram with other cells, as at the edge of a copied passage, has its
strings looked up one by one, in a second family.  A batch sends each key once, so
a passage that stands in a third of all documents is as light as any other.

Strings and cells are known by 64-bit hashes.

Defined cases: a null text is empty; texts under 50 bytes are kept whole; rows that
share an id do not clear each other; rows without an id count as the last ones;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlake.llm.tables import bucketed

LENGTH, GRAM = 50, 20
BATCH_BYTES = 2 << 20

_SLICE = 1 << 20
_LAST = (1 << 63) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTOR = _mix(np.arange(1001, 1101, dtype=np.uint64)) | np.uint64(1)


def _strings(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of all 50-byte strings: the first start, the smallest grams and the hashes."""
    for low in range(0, len(data) - LENGTH + 1, _SLICE):
        sums = _BYTE[data[low : low + _SLICE + LENGTH - 1]]
        for size in (1, 2, 4, 8):
            sums = sums[:-size] * _FACTOR[size] + sums[size:]
        # Two overlapping sums of 16 bytes make a gram of 20, two of 32 a string of 50.
        gram = _mix(sums[: -(GRAM - 16)] * _FACTOR[50] + sums[GRAM - 16 :])
        for size in (1, 2, 4, 8):
            gram = np.minimum(gram[:-size], gram[size:])
        gram = np.minimum(gram[:-15], gram[15:])
        sums = sums[:-16] * _FACTOR[16] + sums[16:]
        yield low, gram, _mix(sums[: -(LENGTH - 32)] * _FACTOR[51] + sums[LENGTH - 32 :])


def _cells(data: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Cells of a batch: ``start``, ``size`` (strings), ``gram``, ``key`` and ``doc``."""
    whole = np.ones(len(data), bool)
    for end in ends.tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    # A document shorter than a string must not let the one before reach into it.
    parts = []
    for low, gram, key in _strings(data):
        at = np.flatnonzero(whole[low : low + len(gram)])
        if not len(at):
            continue
        gram, key = gram[at], key[at]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (gram[1:] != gram[:-1]))))
        size = np.diff(first, append=len(at))
        place = (np.arange(len(at)) - np.repeat(first, size)).astype(np.uint64)
        parts.append((at[first] + low, size, gram[first], np.add.reduceat(_mix(key + place * _FACTOR[52]), first)))
    start, size, gram, key = (
        (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64), *[np.zeros(0, np.uint64)] * 3)
    )
    return pd.DataFrame(
        {"start": start, "size": size.astype(np.int64), "gram": (gram >> np.uint64(20)).astype(np.uint32), "key": key,
         "doc": np.searchsorted(ends, start, "right")}
    )


def _starts(cells: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of some cells, and the document of each."""
    size = cells["size"].to_numpy()
    before = np.cumsum(size) - size
    return (
        np.arange(size.sum()) - np.repeat(before - cells["start"].to_numpy(), size),
        np.repeat(cells["doc"].to_numpy(), size),
    )


def _keys_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the strings at ascending ``starts``."""
    out, done = np.zeros(len(starts), np.uint64), 0
    for low, _, key in _strings(data):
        upto = np.searchsorted(starts, low + len(key))
        out[done:upto] = key[starts[done:upto] - low]
        done = upto
    return out


def _known(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Which keys stand in the sorted array ``seen``."""
    if not len(seen):
        return np.zeros(len(keys), bool)
    return seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] == keys


def _after_first(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which keys stand in an earlier document of the same batch; ``doc`` ascends."""
    _, first, own = np.unique(keys, return_index=True, return_inverse=True)
    return doc > doc[first][own]


class Levels:
    """Sorted key arrays of earlier batches, merged as soon as two have similar sizes."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Add a batch's sorted keys; tell which of them earlier batches have."""
        seen = np.zeros(len(keys), bool)
        for level in self.levels:
            seen |= _known(keys, level)
        self.levels.append(keys[~seen])
        while len(self.levels) > 1 and len(self.levels[-2]) <= 2 * len(self.levels[-1]):
            last = self.levels.pop()
            self.levels[-1] = np.sort(np.concatenate((self.levels[-1], last)), kind="stable")
        return seen


def _scan_cells(group: pd.DataFrame) -> pd.DataFrame:
    """Of one key range: cells that earlier batches have, and first cells whose gram has others."""
    family, runs = Levels(), []
    for row in group.sort_values("batch").itertuples():
        keys, grams = np.frombuffer(row.keys, np.uint64), np.frombuffer(row.grams, np.uint32)
        runs.append((row.batch, keys, grams, family.add(keys)))
    # Grams of the first cell of each kind; those that occur twice have different cells.
    grams, count = np.unique(np.concatenate([g[~seen] for _, _, g, seen in runs]), return_counts=True)
    several = grams[count > 1]
    return pd.DataFrame(
        [(b, keys[seen].tobytes(), keys[~seen & _known(g, several)].tobytes()) for b, keys, g, seen in runs],
        columns=["batch", "seen", "open"],
    )


def _scan_strings(group: pd.DataFrame) -> pd.DataFrame:
    """Of one key range: strings that earlier batches have."""
    family, rows = Levels(), []
    for row in group.sort_values("batch").itertuples():
        keys = np.frombuffer(row.keys, np.uint64)
        rows.append((row.batch, keys[family.add(keys)].tobytes()))
    return pd.DataFrame(rows, columns=["batch", "found"])


def _joined(blobs) -> np.ndarray:
    """Sorted keys of all replies to a batch."""
    return np.sort(np.frombuffer(b"".join(blobs), np.uint64)) if blobs is not None else np.zeros(0, np.uint64)


def _settled(data: np.ndarray, row) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Cells repeated as a whole, and starts and document ids of the strings to look up."""
    cells = _cells(data, row.ends)
    cells["doc"] = row.ids[cells["doc"]]
    keys = cells["key"].to_numpy()
    repeated = _known(keys, _joined(row.seen)) | _after_first(keys, cells["doc"].to_numpy())
    starts, doc = _starts(cells[~repeated & _known(keys, _joined(row.open))])
    return cells[repeated], starts, doc


def remove_repeats(docs: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the remaining UTF-8 bytes.  The batches are stored below
    ``spark.checkpoint.dir``, bucketed, so that texts are shuffled only once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def gather(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, texts, size = [], [], 0

        def batch() -> pd.DataFrame:
            ends = np.cumsum([len(t) for t in texts])
            return pd.DataFrame({"batch": [ids[0]], "ids": [ids], "ends": [ends], "data": [b"".join(texts)]})

        for part in parts:
            for doc_id, text in zip(part["doc_id"].tolist(), part["text"], strict=True):
                if size >= batch_bytes and doc_id != ids[-1]:
                    yield batch()
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append((text or "").encode())
                size += len(texts[-1])
        if ids:
            yield batch()

    batches = bucketed(
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("doc_id"), "text")
        .repartitionByRange(ranges, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(gather, "batch long, ids array<long>, ends array<long>, data binary"),
        "batch",
    )

    def dealt(batch: int, keys: np.ndarray, by: np.ndarray, **more: np.ndarray) -> pd.DataFrame:
        """Keys of a batch by key range, sorted in each."""
        part = (by % ranges).astype(np.int64)
        order = np.lexsort((keys, part))
        cut = np.searchsorted(part[order], np.arange(ranges + 1))
        rows = [
            {"batch": batch, "part": i, "keys": keys[order[a:b]].tobytes()}
            | {k: v[order[a:b]].tobytes() for k, v in more.items()}
            for i, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True))
            if b > a
        ]
        return pd.DataFrame(rows, columns=["batch", "part", "keys", *more])

    def send_cells(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                cells = _cells(np.frombuffer(row.data, np.uint8), row.ends).drop_duplicates("key")
                gram = cells["gram"].to_numpy()
                yield dealt(row.batch, cells["key"].to_numpy(), gram, grams=gram)

    def send_strings(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                data = np.frombuffer(row.data, np.uint8)
                _, starts, _ = _settled(data, row)
                keys = np.unique(_keys_at(data, starts))
                yield dealt(row.batch, keys, keys >> np.uint64(8))

    def remove(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                data = np.frombuffer(row.data, np.uint8)
                repeated, starts, doc = _settled(data, row)
                keys = _keys_at(data, starts)
                found = starts[_known(keys, _joined(row.found)) | _after_first(keys, doc)]
                change = np.zeros(len(data) + 1, np.int32)
                np.add.at(change, repeated["start"].to_numpy(), 1)
                np.add.at(change, (repeated["start"] + repeated["size"] + LENGTH - 1).to_numpy(), -1)
                np.add.at(change, found, 1)
                np.add.at(change, found + LENGTH, -1)
                covered = np.cumsum(change[:-1]) > 0
                rows, begin = [], 0
                for doc_id, end in zip(row.ids, row.ends, strict=True):
                    own = covered[begin:end]
                    spans = int(np.count_nonzero(np.diff(own.astype(np.int8), prepend=0) == 1))
                    rows.append((doc_id, end - begin, int(own.sum()), spans, data[begin:end][~own].tobytes()))
                    begin = end
                yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def answered(replies: DataFrame, *names: str) -> DataFrame:
        return replies.groupBy("batch").agg(*[F.collect_list(n).alias(n) for n in names]).hint("shuffle_hash")

    cells = (
        batches.mapInPandas(send_cells, "batch long, part int, keys binary, grams binary")
        .groupBy("part")
        .applyInPandas(_scan_cells, "batch long, seen binary, open binary")
        .checkpoint()
    )
    asked = batches.join(answered(cells, "seen", "open"), "batch", "left")
    strings = (
        asked.mapInPandas(send_strings, "batch long, part int, keys binary")
        .groupBy("part")
        .applyInPandas(_scan_strings, "batch long, found binary")
        .checkpoint()
    )
    return (
        asked.join(answered(strings, "found"), "batch", "left")
        .mapInPandas(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.nullif("doc_id", F.lit(_LAST)))
    )
