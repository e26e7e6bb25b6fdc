"""Merkle manifest of a document table: proofs that single documents are unchanged.

Every document is a leaf, the SHA-256 of its fields.  The leaves of one language form
a tree of runs of eight, and the roots of all languages form one more.  Its root
stands for the whole table; with the digests beside a document's path to it, anyone
can check that document alone.

A tree is written as an append log: a node is added as soon as its last leaf is, so
nodes lie in postorder.  Aligned builders each write the segment of 8**4 leaves, and
their roots are the leaves of the next round of builders.  How many nodes precede a
node follows from the sizes of the subtrees, so the nodes beside a path are read at
computed positions, without a search or stored links.

Leaves get their places from a range-partitioned sort and the row counts of its
partitions; no task holds a whole language.

Defined cases: a null field counts as absent, which differs from an empty one; a null
language is a tree of its own, before all others; null ids come first; repeated rows
are leaves of their own; an empty table has no root and gives no rows; other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revlake.session import checkpoint_root

RUN = 8
# Levels that a builder closes above its leaves.
BUILDER_LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST = 64
_PATH = "array<struct<before:string,after:string>>"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of fields, each written as its length in bytes and its value, or as ``-`` if null."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(nodes: str) -> str:
    """Digest of a run from the joined digests of its members."""
    return hashlib.sha256(nodes.encode()).hexdigest()


def append_log(leaves: list[str], levels: int) -> list[str]:
    """The nodes of a tree of ``levels`` levels above its leaves, in the order of their completion."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]
    for i, node in enumerate(leaves):
        for level, run in enumerate(runs):
            log.append(node)
            run.append(node)
            if level == levels or (len(run) < RUN and i < len(leaves) - 1):
                break
            node = digest("".join(run))
            run.clear()
    return log


def position(level: int, index: int, n_leaves: int) -> int:
    """Place in the log of the ``index``-th node of a level.

    The node follows its last leaf and the nodes between them; before that leaf lie
    all the subtrees that were complete by then.
    """
    last = min((index + 1) * RUN**level, n_leaves) - 1
    before, size = 0, 1
    while size <= last:
        before += last // size
        size *= RUN
    return before + level


def levels_of(n_leaves: int) -> int:
    """Levels above ``n_leaves`` leaves until one node is left."""
    levels = 0
    while RUN**levels < n_leaves:
        levels += 1
    return levels


def sibling_paths(log: str, n_leaves: int, levels: int) -> list[list[tuple[str, str]]]:
    """For every leaf and level, the digests before and after its path's node in that node's run."""
    runs = []
    for level in range(levels):
        count = -(-n_leaves // RUN**level)
        at = [_DIGEST * position(level, j, n_leaves) for j in range(count)]
        runs.append(
            ["".join(log[p : p + _DIGEST] for p in at[j : j + RUN]) for j in range(0, count, RUN)]
        )
    paths = []
    for leaf in range(n_leaves):
        path, index = [], leaf
        for run in runs:
            index, own = divmod(index, RUN)
            path.append((run[index][: own * _DIGEST], run[index][(own + 1) * _DIGEST :]))
        paths.append(path)
    return paths


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and the digests beside its path lead to."""
    for before, after in path:
        leaf = digest(before + leaf + after)
    return leaf


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` and its number of ``leaves``."""
    # Equal rows are told apart by where they were read, so that they can lie in several partitions.
    keys = ["tree", *order, "_read"]
    rows = (
        leaves.checkpoint()
        .withColumn("_read", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_at", F.monotonically_increasing_id())
        .drop("_read")
        .checkpoint()
    )
    rows = rows.withColumn("_part", F.shiftright("_at", 33))
    tree = Window.partitionBy("tree")
    parts = (
        rows.groupBy("tree", "_part")
        .agg(F.min("_at").alias("_first"), F.count("*").alias("_here"))
        .withColumn("leaves", F.sum("_here").over(tree))
        .withColumn("_before", F.sum("_here").over(tree.orderBy("_part")) - F.col("_here"))
    )
    return (
        rows.join(parts, ["tree", "_part"])
        .withColumn("place", F.col("_at") - F.col("_first") + F.col("_before"))
        .drop("_part", "_at", "_first", "_before", "_here")
    )


def _segments(leaves: DataFrame, builder_levels: int) -> DataFrame:
    """One row per builder: its part of the log and the root it leads to."""
    size = RUN**builder_levels

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        total = int(group["leaves"].iloc[0])
        levels = levels_of(total) if total <= size else builder_levels
        log = append_log(list(group["node"]), levels)
        return pd.DataFrame(
            {
                "tree": group["tree"].iloc[:1],
                "place": group["place"].iloc[:1] // size,
                "leaves": -(-total // size),
                "n": len(group),
                "levels": levels,
                "log": "".join(log),
                "node": log[-1],
            }
        )

    return (
        leaves.select("tree", "place", "leaves", "node")
        .groupBy("tree", F.floor(F.col("place") / size))
        .applyInPandas(build, "tree string, place long, leaves long, n int, levels int, log string, node string")
        .checkpoint()
    )


def _rounds(leaves: DataFrame, builder_levels: int) -> list[DataFrame]:
    """Segments of all trees, round by round, until every tree has one root."""
    rounds = [_segments(leaves, builder_levels)]
    while not (open_trees := rounds[-1].filter("leaves > 1")).isEmpty():
        rounds.append(_segments(open_trees, builder_levels))
    return rounds


def _roots(rounds: list[DataFrame]) -> DataFrame:
    """``tree`` and its root ``node``."""
    found = rounds[0].filter("leaves = 1")
    for later in rounds[1:]:
        found = found.unionByName(later.filter("leaves = 1"))
    return found.select("tree", "node")


def _leaf_paths(segments: DataFrame, builder_levels: int) -> DataFrame:
    """``tree``, ``place`` and whole ``path`` of every leaf of the segments."""
    size = RUN**builder_levels

    def paths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found = [
                    [{"before": before, "after": after} for before, after in path] + list(row.path)
                    for path in sibling_paths(row.log, row.n, row.levels)
                ]
                first = row.place * size
                yield pd.DataFrame({"tree": row.tree, "place": range(first, first + len(found)), "path": found})

    return segments.select("tree", "place", "n", "levels", "log", "path").mapInPandas(
        paths, f"tree string, place long, path {_PATH}"
    )


def _continued(rounds: list[DataFrame], above: DataFrame, builder_levels: int) -> DataFrame:
    """The first round's segments, each with the ``path`` from its own root to the top.

    ``above`` has the ``path`` that continues every tree's root.
    """
    segments = rounds[-1].join(above, "tree")
    for lower in rounds[-2::-1]:
        segments = (
            lower.filter("leaves > 1")
            .join(_leaf_paths(segments, builder_levels), ["tree", "place"])
            .unionByName(lower.filter("leaves = 1").join(above, "tree"))
        )
    return segments


def verify_documents(
    docs: DataFrame, received_text: str = "text", builder_levels: int = BUILDER_LEVELS
) -> DataFrame:
    """One row per document: its leaf, its proof, and whether the text as received leads to the root.

    ``received_text`` names the column with the text to be verified.  ``subroot`` is the
    root of the document's language and ``root`` that of the table; ``proof_sha256`` is the
    digest of all digests beside the document's path, level by level from the leaf up;
    ``folded_root`` is what the received text and those digests lead to.
    """
    checkpoint_root(docs.sparkSession)
    leaf = leaf_digest(*[F.col(c) for c in FIELDS])
    received = leaf_digest(*[F.col(received_text if c == "text" else c) for c in FIELDS])
    leaves = _placed(
        docs.select(
            # The mark keeps a null language apart from an empty one, and before it.
            F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
            F.col("doc_id").cast("long").alias("doc_id"),
            leaf.alias("node"),
            received.alias("received"),
        ),
        "doc_id",
    )
    rounds = _rounds(leaves, builder_levels)

    subroots = _placed(_roots(rounds).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node"), "name")
    upper = _rounds(subroots, builder_levels)
    top = _roots(upper).withColumnRenamed("node", "root")
    ends = top.select("tree", F.array().cast(_PATH).alias("path"))
    above = (
        subroots.join(_leaf_paths(_continued(upper, ends, builder_levels), builder_levels), ["tree", "place"])
        .join(top, "tree")
        .select(F.col("name").alias("tree"), F.col("node").alias("subroot"), "root", "path")
        .checkpoint()
    )
    segments = _continued(rounds, above.select("tree", "path"), builder_levels).join(above.drop("path"), "tree")

    def prove(group: pd.DataFrame, segment: pd.DataFrame) -> pd.DataFrame:
        group, tree = group.sort_values("place"), segment.iloc[0]
        rest = [(p["before"], p["after"]) for p in tree["path"]]
        proofs, folded = [], []
        for node, path in zip(group["received"], sibling_paths(tree["log"], tree["n"], tree["levels"]), strict=True):
            proofs.append(digest("".join(before + after for before, after in path + rest)))
            folded.append(fold(node, path + rest))
        return pd.DataFrame(
            {
                "doc_id": group["doc_id"].astype("Int64"),
                "leaf": group["node"],
                "subroot": tree["subroot"],
                "root": tree["root"],
                "proof_sha256": proofs,
                "folded_root": folded,
                "verified": [root == tree["root"] for root in folded],
            }
        )

    builder = F.floor(F.col("place") / RUN**builder_levels)
    return (
        leaves.groupBy("tree", builder)
        .cogroup(segments.groupBy("tree", "place"))
        .applyInPandas(
            prove,
            "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
            "folded_root string, verified boolean",
        )
    )
