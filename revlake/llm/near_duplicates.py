"""Near duplicates by an n-gram Jaccard join with adaptive multi-match prefixes.

A text is the set of its distinct shingles of ``words`` words; two texts are linked
when their sets have a Jaccard similarity of 0.8 or more, and linked texts form
components.  All links are found; none is estimated.

Shingles have one global order, rarest first.  A set of n shingles shares at least
ceil(0.8 n) of them with any partner, so partners meet in the first
n - ceil(0.8 n) + 1 shingles of both.  That prefix may be lengthened by l - 1
shingles when l shared ones are then asked for: each text takes the l of least
estimated cost, and a pair is compared only if it shares the smaller l of the two.

Equal sets are joined as one.  Shingles that more than ``light`` sets have in their
prefixes would produce pairs without end; the sets they connect form families.  A
family's members are compared with its first member, and only those not linked to
it meet the others, block by block, as bit vectors.

The order uses counts in a table that grows with the texts; a wrong count changes the
cost, never the result.  Sets are known by 64-bit sums of hashes.

Defined cases: a null text or one without words has an empty set, is linked with
nothing and is its own component; shorter texts are one shingle; repeated rows are
equal sets; a null ``doc_id`` never names a component; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.tables import broadcast_if_few, bucketed
from revlake.operators.graph import connected_components
from revlake.session import checkpoint_root

WORDS = 5
LIGHT = 32
BLOCK = 2048

# The count table has 2 ** bits slots: one for this much text, within these limits.
_FEWEST_BITS, _MOST_BITS = 22, 28
_BYTES_PER_SLOT = 256
_LONGEST_MATCH = 4
# Bytes of text hashed at once.
_AT_ONCE = 4_000_000
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser, so that sums and products of the results behave like random numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _hashed(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    codes = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    at = np.flatnonzero(inside)
    ends = np.cumsum([len(t) + 1 for t in texts])
    if not len(at):
        return [np.zeros(0, np.uint64)] * len(texts)
    begins = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    place = np.arange(len(at)) - np.repeat(begins, np.diff(begins, append=len(at)))
    word = np.add.reduceat(_BYTE[codes[at]] * _mix((place + 1).astype(np.uint64)), begins)
    bounds = np.searchsorted(at[begins], np.concatenate(([0], ends)))
    factors = _mix(np.arange(101, 101 + words, dtype=np.uint64)) | np.uint64(1)
    n = max(0, len(word) - words + 1)
    full = _mix(sum((word[i : i + n] * factors[i] for i in range(words)), np.zeros(n, np.uint64)))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a >= words:
            out.append(np.unique(full[a : b - words + 1]))
        elif b > a:
            short = (word[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a)
            out.append(_mix(short))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def shingle_sets(texts: Iterator[str | None], words: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the shingles of each text, in order."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode().translate(_LOWER))
        size += len(held[-1])
        if size >= _AT_ONCE:
            yield from _hashed(held, words)
            held, size = [], 0
    yield from _hashed(held, words)


def _key(tokens: np.ndarray) -> int:
    """Key of a set: equal for equal sets."""
    return int((_mix(tokens ^ np.uint64(0x5851F42D4C957F2D)).sum() + np.uint64(len(tokens))).astype(np.int64))


# The count that each byte of the table stands for.
_COUNT = 2 ** (np.arange(256) / 8) - 1


def slot_bits(text_bytes: int) -> int:
    """The size of the count table, so that about as many shingles share a slot whatever the input."""
    return min(_MOST_BITS, max(_FEWEST_BITS, (text_bytes // _BYTES_PER_SLOT).bit_length()))


def _slot(tokens: np.ndarray, slots: int) -> np.ndarray:
    return (tokens >> np.uint64(65 - slots.bit_length())).astype(np.int64)


def _frequency(docs: DataFrame, words: int) -> np.ndarray:
    """Estimated counts of shingles by the first bits of their hash, a byte each (see ``_COUNT``)."""
    part = 1 << 16
    slots = 1 << slot_bits(docs.select(F.sum(F.octet_length("text"))).first()[0] or 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A count of 255 in one task is high enough to tell a frequent shingle.
        total = np.zeros(slots, np.uint8)
        for batch in batches:
            for tokens in shingle_sets(batch["text"], words):
                at = _slot(tokens, slots)
                held = total[at]
                total[at] = held + (held < 255)
        for start in range(0, slots, part):
            yield pd.DataFrame({"start": [start], "counts": [total[start : start + part].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = sum((np.frombuffer(c, np.uint8).astype(np.uint32) for c in group["counts"]), np.uint32(0))
        codes = np.rint(8 * np.log2(total + 1.0)).astype(np.uint8)
        return pd.DataFrame({"start": group["start"][:1], "counts": [codes.tobytes()]})

    # Every task sends a whole table, so their number follows the cores and not the input.
    texts = docs.select("text").coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    table = np.zeros(slots, np.uint8)
    schema = "start int, counts binary"
    for row in texts.mapInPandas(count, schema).groupBy("start").applyInPandas(add, schema).collect():
        table[row["start"] : row["start"] + part] = np.frombuffer(row["counts"], np.uint8)
    return table


def prefix_of(tokens: np.ndarray, frequency: np.ndarray, noise: float) -> tuple[int, np.ndarray]:
    """The number of shared shingles to ask for, and the prefix that goes with it."""
    n = len(tokens)
    # What a slot holds beyond the usual; less than chance adds to one tells nothing.
    count = np.maximum(_COUNT[frequency[_slot(tokens, len(frequency))]] - noise, 0)
    level = np.log2(np.maximum(count, max(1, 3 * noise**0.5))).astype(np.int8)
    order = np.lexsort((tokens, level))
    least = -(-4 * n // 5)
    partners = np.cumsum(count[order])
    matches = np.arange(1, min(_LONGEST_MATCH, least) + 1)
    length = n - least + matches
    # Cost of storing the prefix, and of the pairs that get compared.
    matches_best = int(matches[np.argmin(length + partners[length - 1] / matches**2)])
    return matches_best, tokens[order[: n - least + matches_best]]


def _signed(docs: DataFrame, words: int) -> DataFrame:
    """Of every row: ``doc_id``, ``n_shingles``, ``node`` (key of its set), ``matches`` and ``prefix``."""
    table = _frequency(docs, words)
    held = docs.sparkSession.sparkContext.broadcast((table, float(_COUNT[int(np.median(table))])))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frequency, noise = held.value
        for batch in batches:
            rows = []
            for doc_id, tokens in zip(batch["doc_id"], shingle_sets(batch["text"], words), strict=True):
                matches, prefix = prefix_of(tokens, frequency, noise) if len(tokens) else (0, tokens)
                rows.append((doc_id, len(tokens), _key(tokens), matches, prefix.astype(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "node", "matches", "prefix"]).astype(
                {"doc_id": "Int64"}
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        sign, "doc_id long, n_shingles long, node long, matches int, prefix array<long>"
    )


def _sets_of(docs: DataFrame, signed: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """``node`` and ``tokens`` of the wanted nodes, read again from one text of each."""
    owners = (
        signed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    ).distinct()
    owners = broadcast_if_few(owners)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [(_key(t), t.astype(np.int64)) for t in shingle_sets(batch["text"], words)]
            yield pd.DataFrame(sets, columns=["node", "tokens"])

    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(owners, "doc_id", "left_semi")
        .select("text")
        .mapInPandas(read, "node long, tokens array<long>")
        .dropDuplicates(["node"])
    )


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``src``, ``dst``) whose sets are similar enough."""
    a = sets.select(F.col("node").alias("src"), F.col("tokens").alias("a"))
    b = sets.select(F.col("node").alias("dst"), F.col("tokens").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (
        pairs.join(a, "src").join(b, "dst").filter(9 * both >= 4 * (F.size("a") + F.size("b"))).select("src", "dst")
    )


def _bits(sets: list[np.ndarray]) -> np.ndarray:
    """Bit vectors over the shingles that at least two of the sets have."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    number = (np.cumsum(count > 1) - 1)[column[shared]]
    width = -(-int((count > 1).sum() + 1) // 64)
    bits = np.zeros((len(sets), width), np.uint64)
    np.bitwise_or.at(bits, (owner[shared], number >> 6), np.uint64(1) << (number & 63).astype(np.uint64))
    return bits


def _links_in_block(group: pd.DataFrame) -> pd.DataFrame:
    """Links between the open members of a family and the members of one block.

    Of all links, those that connect what the ones before them did not; so there are
    fewer links than members.  Members that are not open are connected already, by the
    family's first member.
    """
    group = group.reset_index(drop=True)
    sizes = group["tokens"].map(len).to_numpy()
    bits = _bits(list(group["tokens"]))
    nodes, is_open = group["node"].to_numpy(), group["open"].to_numpy()
    asked, here = np.flatnonzero(group["asked"]), np.flatnonzero(~group["asked"])
    _, number = np.unique(nodes, return_inverse=True)
    joined = np.arange(number.max() + 1)
    joined[number[~is_open]] = number[~is_open].min(initial=len(joined))
    out = []
    for x in asked:
        near = here[9 * np.bitwise_count(bits[here] & bits[x]).sum(axis=1) >= 4 * (sizes[here] + sizes[x])]
        own = joined[number[x]]
        parts, first = np.unique(joined[number[near]], return_index=True)
        out += [(nodes[x], nodes[y]) for y in near[first[parts != own]]]
        joined[np.isin(joined, parts)] = own
    return pd.DataFrame(out, columns=["src", "dst"])


def _family_links(families: DataFrame, sets: DataFrame) -> DataFrame:
    """Links inside families (``id``, ``component``), enough of them to connect all that are linked."""
    first = _linked(
        families.filter("id != component").select(F.col("id").alias("src"), F.col("component").alias("dst")), sets
    ).checkpoint()
    members = (
        families.join(first.select(F.col("src").alias("id"), F.lit(False).alias("open")), "id", "left")
        .select(F.col("id").alias("node"), "component", F.coalesce("open", F.col("id") != F.col("component")).alias("open"))
        .join(sets, "node")
    )
    parts = (
        members.groupBy("component")
        .agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.ceil(F.sum(F.col("open").cast("int")) / BLOCK).alias("slices"))
        .filter("slices > 0")
    )
    dealt = members.join(parts, "component")
    here = dealt.select(
        "*", F.pmod("node", "blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.lit(False).alias("asked"),
    )
    asked = dealt.filter("open").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod("node", "slices").alias("slice"),
        F.lit(True).alias("asked"),
    )
    return first.unionByName(
        here.unionByName(asked)
        .select("component", "block", "slice", "node", "tokens", "open", "asked")
        .groupBy("component", "block", "slice")
        .applyInPandas(_links_in_block, "src long, dst long")
    )


def shared_shingles(entries: DataFrame) -> DataFrame:
    """The ``entries`` whose ``token`` others have too, with its smallest node (``head``) and its ``size``.

    Entries are the largest data of the search, so they are shuffled once.
    """
    same = Window.partitionBy("token")
    return entries.select(
        "*", F.min("node").over(same).alias("head"), F.count("*").over(same).alias("size")
    ).filter("size > 1")


def near_duplicate_components(docs: DataFrame, words: int = WORDS, light: int = LIGHT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` of all texts that links reach.
    """
    checkpoint_root(docs.sparkSession)
    signed = _signed(docs, words).checkpoint()
    distinct = (
        signed.filter("n_shingles > 0")
        .groupBy("node")
        .agg(F.first("n_shingles").cast("int").alias("n"), F.first("prefix").alias("prefix"))
    )
    entries = distinct.select("node", "n", F.explode("prefix").alias("token"))
    shared = shared_shingles(entries).checkpoint()

    few = shared.filter(F.col("size") <= light)
    src, dst = (few.select("token", F.col("node").alias(x), F.col("n").alias(f"n_{x}")) for x in ("src", "dst"))
    needs = signed.select("node", "matches").distinct()
    a, b = (needs.toDF(end, f"matches_{end}") for end in ("src", "dst"))
    # Sets of too different sizes cannot be similar enough.
    fits = (F.col("src") < F.col("dst")) & F.expr("5 * least(n_src, n_dst) >= 4 * greatest(n_src, n_dst)")
    pairs = (
        src.join(dst.withColumnRenamed("token", "same"), (F.col("token") == F.col("same")) & fits)
        .groupBy("src", "dst")
        .count()
        .join(a, "src")
        .join(b, "dst")
        .filter("count >= least(matches_src, matches_dst)")
        .select("src", "dst")
        .checkpoint()
    )
    many = shared.filter((F.col("size") > light) & (F.col("node") != F.col("head"))).select(
        F.col("node").alias("src"), F.col("head").alias("dst")
    ).distinct()
    ends = many.select(F.col("src").alias("id")).union(many.select("dst")).distinct()
    families = connected_components(ends, many)

    wanted = pairs.select(F.col("src").alias("node")).union(pairs.select("dst")).union(families.select("id")).distinct()
    sets = bucketed(_sets_of(docs, signed, wanted, words), "node")
    links = _linked(pairs, sets).unionByName(_family_links(families, sets)).checkpoint()
    ends = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
    labels = connected_components(ends, links).withColumnRenamed("id", "node")

    rows = signed.select("doc_id", "n_shingles", "node").join(labels, "node", "left")
    rows = rows.withColumn("group", F.coalesce("component", "node"))
    smallest = rows.filter("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "group", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
