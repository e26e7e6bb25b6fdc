"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join and an aggregation; the state is checkpointed to
the shared checkpoint folder every round, which cuts the lineage (so plans
do not grow with the iteration count) and survives lost executors.  Only
scalars (a changed-label count, the dangling rank mass, the L1 change) reach
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes(id)``; ``edges(src, dst)`` taken as undirected.  Min-label
    propagation with path shortcuts: every round each node takes the smallest
    label among itself and its neighbours, then jumps to its label's label,
    which roughly halves the remaining distance on long chains.  Returns
    ``(id, component)``.
    """
    undirected = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = nodes.select("id", F.col("id").alias("label")).distinct().checkpoint(eager=True)
    while True:
        from_neighbours = (
            undirected.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("nlabel"))
        )
        stepped = labels.join(from_neighbours, "id", "left").select(
            "id", F.least("label", F.coalesce("nlabel", "label")).alias("label")
        )
        # Pointer jump: adopt the label of the current label.
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(
                F.col("a.id").alias("id"),
                F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"),
            )
            .checkpoint(eager=True)
        )
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "id")
            .where(F.col("n.label") != F.col("o.label"))
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("id", F.col("label").alias("component"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread over all nodes.

    ``nodes(id)``, ``edges(src, dst)`` directed, each pair once.  Iterates
    ``r(v) = (1-d)/N + d * (sum of r(u)/outdeg(u) over edges u->v + dangling/N)``
    until the L1 change drops below ``tol``; raises when ``max_rounds`` do not suffice.  Returns ``(id, rank)``; ranks sum to 1.
    """
    ids = nodes.select("id").distinct().checkpoint(eager=True)
    n = ids.count()
    if n == 0:
        return ids.withColumn("rank", F.lit(0.0))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    links = edges.join(outdeg, "src").select("src", "dst", (1.0 / F.col("outdeg")).alias("w"))
    links = links.checkpoint(eager=True)
    dangling_ids = ids.join(outdeg.withColumnRenamed("src", "id"), "id", "left_anti").select(
        F.col("id"), F.lit(True).alias("dangling")
    )
    state = (
        ids.join(dangling_ids, "id", "left")
        .select("id", F.coalesce("dangling", F.lit(False)).alias("dangling"), F.lit(1.0 / n).alias("rank"))
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        dangling_mass = (
            state.where("dangling").agg(F.sum("rank").alias("m")).first()["m"] or 0.0
        )
        contrib = (
            links.join(state.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new_state = (
            state.join(contrib, "id", "left")
            .select(
                "id",
                "dangling",
                (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                F.col("rank").alias("old"),
            )
            .checkpoint(eager=True)
        )
        delta = new_state.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("d")).first()["d"]
        state = new_state.drop("old")
        if delta is None or delta < tol:
            return state.select("id", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")
