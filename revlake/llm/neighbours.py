"""Approximate nearest neighbours in a hierarchical k-means tree.

The tree is fitted on a bounded sample of ``sample_rows`` vectors; every vector of
the table is then filed under its leaf.  A query walks the tree best bin first: a
priority queue holds the branches seen so far by their distance and yields leaves
in order.  The number of leaves to visit is widened on sample queries until their
recall against brute force reaches ``recall``.

Vectors are compared where they lie: queries travel to the leaves they visit, a
leaf of many rows is dealt into blocks, and only the best ``k`` of each block and
query are merged.

Defined cases: vectors that are null, zero, or hold null or non-finite components
take no part; with fewer than ``k`` candidates all are returned; ties go to the
smaller id; repeated vectors are all candidates; a query never meets its own id;
a query id that stands several times is asked once, with the vector that sorts first;
an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SAMPLE_ROWS = 20_000
BRANCHES = 8
LEAF_ROWS = 64
BLOCK_ROWS = 4096
RECALL = 0.97

_RESULT = "query_id long, vec_id long, score double"


@dataclass
class Tree:
    """Centres of all nodes; ``children`` of a node without any marks the leaf ``leaf``."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    n_leaves: int = 0

    def add(self, centre: np.ndarray) -> int:
        self.centres.append(centre)
        self.children.append([])
        self.leaf.append(-1)
        return len(self.centres) - 1


def _split(rows: np.ndarray, branches: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of a few rounds of k-means over distinct rows."""
    distinct = np.unique(rows, axis=0)
    centres = distinct[rng.choice(len(distinct), min(branches, len(distinct)), replace=False)]
    for _ in range(8):
        own = _distances(rows, centres).argmin(axis=1)
        centres = np.stack([rows[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] - 2 * a @ b.T + (b * b).sum(1), 0)


def build_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_rows: int = LEAF_ROWS, seed: int = 1) -> Tree:
    """Split the sample by k-means until a leaf holds at most ``leaf_rows`` of it."""
    rng, tree = np.random.default_rng(seed), Tree()
    stack = [(tree.add(sample.mean(axis=0)), sample)]
    while stack:
        node, rows = stack.pop()
        centres = _split(rows, branches, rng) if len(rows) > leaf_rows else rows[:0]
        own = _distances(rows, centres).argmin(axis=1) if len(centres) > 1 else None
        if own is None or len(np.unique(own)) < 2:
            tree.leaf[node] = tree.n_leaves
            tree.n_leaves += 1
            continue
        for i in np.unique(own):
            child = tree.add(centres[i])
            tree.children[node].append(child)
            stack.append((child, rows[own == i]))
    return tree


def leaves_of(tree: Tree, rows: np.ndarray) -> np.ndarray:
    """The leaf under which each row is filed: the nearest centre at every level."""
    out, stack = np.zeros(len(rows), np.int64), [(0, np.arange(len(rows)))]
    while stack:
        node, at = stack.pop()
        if tree.leaf[node] >= 0:
            out[at] = tree.leaf[node]
            continue
        below = tree.children[node]
        own = _distances(rows[at], np.stack([tree.centres[c] for c in below])).argmin(axis=1)
        stack += [(c, at[own == i]) for i, c in enumerate(below) if (own == i).any()]
    return out


def best_leaves(tree: Tree, query: np.ndarray, visits: int, sizes: np.ndarray, least: int) -> list[int]:
    """First leaves of the best-bin-first walk: ``visits`` of them, more until they hold ``least`` rows."""
    queue, found, rows = [(0.0, 0)], [], 0
    while queue and (len(found) < visits or rows < least):
        _, node = heapq.heappop(queue)
        if tree.leaf[node] >= 0:
            found.append(tree.leaf[node])
            rows += int(sizes[tree.leaf[node]])
            continue
        below = tree.children[node]
        for distance, child in zip(
            _distances(query[None], np.stack([tree.centres[c] for c in below]))[0].tolist(), below, strict=True
        ):
            heapq.heappush(queue, (distance, child))
    return found


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float, n_queries: int = 200) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their true neighbours."""
    if len(sample) <= k + 1:
        return tree.n_leaves
    own, everything = leaves_of(tree, sample), np.ones(tree.n_leaves)
    needed = []
    for i in np.linspace(0, len(sample) - 1, min(n_queries, len(sample)), dtype=int):
        distance = _distances(sample[i][None], sample)[0]
        distance[i] = np.inf
        order = {leaf: nth for nth, leaf in enumerate(best_leaves(tree, sample[i], tree.n_leaves, everything, 0))}
        needed += [order[own[j]] + 1 for j in np.argpartition(distance, k)[:k]]
    return int(np.sort(needed)[max(0, int(np.ceil(recall * len(needed))) - 1)])


def usable(vector: Column) -> Column:
    """True for a vector with only finite components that are not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(
        vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False)
    )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance.

    Both inputs have ``vec_id`` and ``embedding``, an array of floats of one length.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    queries = (
        queries.select("vec_id", "embedding")
        .filter(usable(F.col("embedding")))
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    rows = vectors.count()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample_rows / rows)
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= share * 1_000_000)
    fitted = np.stack(sample.select("embedding").toPandas()["embedding"]).astype(np.float64)
    tree = build_tree(fitted)
    visits = calibrated_visits(tree, fitted, k, recall)
    held = spark.sparkContext.broadcast(tree)

    @pandas_udf("long")
    def leaf(embeddings: pd.Series) -> pd.Series:
        return pd.Series(leaves_of(held.value, np.stack(embeddings).astype(np.float64)))

    filed = vectors.withColumn("leaf", leaf("embedding"))
    sizes = np.zeros(tree.n_leaves, np.int64)
    for row in filed.groupBy("leaf").count().collect():
        sizes[row["leaf"]] = row["count"]
    counts = spark.sparkContext.broadcast(sizes)
    n_blocks = np.maximum(1, -(-sizes // BLOCK_ROWS)).tolist()
    blocks = F.array(*[F.lit(n) for n in n_blocks]) if tree.n_leaves <= 1 else None

    @pandas_udf("array<struct<leaf:long,block:long>>")
    def walk(embeddings: pd.Series) -> pd.Series:
        out = []
        for query in embeddings:
            found = best_leaves(held.value, np.asarray(query, np.float64), visits, counts.value, k + 1)
            out.append(
                [{"leaf": at, "block": b} for at in found for b in range(-(-int(counts.value[at]) // BLOCK_ROWS))]
            )
        return pd.Series(out)

    @pandas_udf("long")
    def block(ids: pd.Series, leaf: pd.Series) -> pd.Series:
        parts = np.maximum(1, -(-counts.value[leaf.to_numpy()] // BLOCK_ROWS))
        return pd.Series((ids.to_numpy() * np.int64(0x9E3779B97F4A7C1) >> 20) % parts)

    stored = filed.withColumn("block", block("vec_id", "leaf"))
    asked = queries.select("vec_id", "embedding", F.explode(walk("embedding")).alias("to")).select(
        "vec_id", "embedding", "to.leaf", "to.block"
    )

    def compare(there: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        if there.empty or here.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = there["vec_id"].to_numpy()
        points = np.stack(there["embedding"]).astype(np.float64)
        found = []
        for query_id, query in zip(here["vec_id"], here["embedding"], strict=True):
            score = np.sqrt(((points - np.asarray(query, np.float64)) ** 2).sum(axis=1))
            other = np.flatnonzero(ids != query_id)
            best = other[np.lexsort((ids[other], score[other]))[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": score[best]}))
        return pd.concat(found)

    near = stored.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInPandas(compare, _RESULT)
    best = F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k)
    return (
        near.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("at", "one"))
        .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id"), F.col("one.score"))
    )
