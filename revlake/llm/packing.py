"""Sequence packing by power-of-two decomposition.

A document's token ids are cut into pieces of ``longest`` tokens and, for the
rest, into pieces whose lengths are the powers of two of its binary form.  Each
piece is a training sequence of its own, so no sequence crosses documents and
none is padded; batches are formed from the bucket of one length.

The work is one pass without a shuffle: Spark deals the documents out, a worker
encodes them and yields the pieces of a few documents at a time.

Defined cases: a null or empty text is one piece that holds the end-of-document
id alone; repeated rows are packed once each; other columns are ignored.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 2048
END_OF_DOCUMENT = 1

# Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A run of white space this long exceeds what the faster encoder's patterns can step back over.
_LONG_BLANK = re.compile(r"\s{10000}")

# Tokens of output that a worker gathers before it hands them on.
_YIELD_TOKENS = 2_000_000

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"


def load_encoding(tokenizer_path: str):
    """The byte-level BPE of a ``tokenizers`` JSON file, run by tiktoken, which is faster."""
    import tiktoken

    with open(tokenizer_path, encoding="utf-8") as file:
        spec = json.load(file)
    # The file writes printable bytes as themselves and moves the others up past 255.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    moved = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(moved)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {
        bytes(map(to_byte.__getitem__, token)): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    return tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )


def encoder(tokenizer_path: str) -> Callable[[str], list[int]]:
    """A function from texts to token ids."""
    from tokenizers import Tokenizer

    fast, plain = load_encoding(tokenizer_path), None

    def encode(text: str) -> list[int]:
        nonlocal plain
        if not _LONG_BLANK.search(text):
            return fast.encode(text, allowed_special="all")
        plain = plain or Tokenizer.from_file(tokenizer_path)
        return plain.encode(text, add_special_tokens=False).ids

    return encode


def piece_lengths(n_tokens: int, longest: int = LONGEST) -> list[int]:
    """Lengths of a document's pieces: whole ones first, then falling powers of two."""
    whole, rest = divmod(n_tokens, longest)
    return [longest] * whole + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_documents(docs: DataFrame, tokenizer_path: str, longest: int = LONGEST) -> DataFrame:
    """One row per piece of every document.

    ``ids`` holds the token ids as little-endian unsigned 32-bit numbers,
    ``sequence_id`` names the piece's own sequence and ``length`` is its bucket.
    ``longest`` must be a power of two.  ``tokenizer_path`` must exist on every node.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np

        encode = encoder(tokenizer_path)
        schema = pa.schema(
            [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids", pa.binary()), ("doc_tokens", pa.int64())]
        )
        rows: list[tuple] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "")
                data = np.array([*ids, END_OF_DOCUMENT], dtype="<u4").tobytes()
                total, start = len(ids) + 1, 0
                for length in piece_lengths(total, longest):
                    rows.append((doc_id.as_py(), start, length, data[4 * start : 4 * (start + length)], total))
                    start += length
                held += total
                if held >= _YIELD_TOKENS:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
                    )
                    rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema
            )

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(pieces, PIECE_SCHEMA)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    )


def write_buckets(packed: DataFrame, path: str) -> None:
    """Store the sequences in one folder per length, ready to be read in equal-length batches."""
    packed.write.partitionBy("length").parquet(path)
