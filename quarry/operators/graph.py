"""Iterative graph algorithms on edge DataFrames: PageRank and connected components.

Both iterate joins of an edge table with a per-node table until nothing changes. The edge table
is hash-partitioned by its join key and checkpointed once, so later iterations reuse its layout
instead of shuffling it again; the per-node table is checkpointed every iteration, which writes
it to the session's checkpoint folder and cuts the lineage that iteration would otherwise grow,
so a lost executor costs one iteration's work, not the whole history.
Per-node tables hold one row per node, never a group of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.lineage import materialize


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> DataFrame:
    """PageRank of every node of a directed edge list ``src, dst``.

    Rank mass of nodes without outgoing edges is spread evenly over all nodes, so ranks stay
    positive and sum to 1. Iterates until no rank changes by more than ``tolerance`` of itself;
    the error left is then at most ``tolerance * damping / (1 - damping)`` of each rank.
    Returns ``node, rank``.
    """
    partitions = _partitions(edges)
    edges = edges.select("src", "dst").distinct()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    nodes = nodes.distinct()
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    # A node with more than edges / partitions outgoing edges would fill one task on its own in
    # every iteration. Its edges are spread over up to `partitions` salt buckets by target, and
    # its rank is sent to each bucket. At most `partitions` nodes can exceed that degree, so the
    # extra rank copies number at most partitions squared.
    total_edges = out_degree.agg(F.sum("deg")).first()[0] or 0
    hot_degree = max(total_edges // partitions, 1)
    out_degree = out_degree.withColumn(
        "buckets",
        F.least(F.ceil(F.col("deg") / F.lit(hot_degree)), F.lit(partitions)).cast("int"),
    )
    weighted = (
        edges.join(out_degree, "src")
        .select(
            "src",
            F.pmod(F.xxhash64("dst"), F.col("buckets")).cast("int").alias("salt"),
            "dst",
            (F.lit(1.0) / F.col("deg")).alias("w"),
        )
        .repartition(partitions, "src", "salt")
    )
    weighted = materialize(weighted)
    n = nodes.count()
    base = (1.0 - damping) / n
    ranks = (
        nodes.join(out_degree.select(F.col("src").alias("node"), "deg", "buckets"), "node", "left")
        .select(
            "node",
            F.col("deg").isNull().alias("dangling"),
            F.coalesce(F.col("buckets"), F.lit(1)).alias("buckets"),
            F.lit(1.0 / n).alias("rank"),
        )
        .repartition(partitions, "node")
    )
    ranks = materialize(ranks)
    # The mass of dangling nodes and the largest relative change come from one aggregate over
    # the checkpointed ranks, so each iteration runs one job to compute and one to measure.
    dangling_mass = ranks.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iterations):
        sent = ranks.where(~F.col("dangling")).select(
            F.col("node").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)).alias("salt"),
            "rank",
        )
        contributions = (
            weighted.join(sent, ["src", "salt"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("incoming"))
        )
        spread = base + damping * dangling_mass / n
        updated = (
            ranks.join(contributions, "node", "left")
            .select(
                "node",
                "dangling",
                "buckets",
                (
                    F.lit(spread) + F.lit(damping) * F.coalesce(F.col("incoming"), F.lit(0.0))
                ).alias("rank"),
                F.col("rank").alias("previous"),
            )
        )
        updated = materialize(updated)
        change, dangling_mass = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = updated.drop("previous")
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not settle within {max_iterations} iterations")
    return ranks.select("node", "rank")


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_iterations: int = 100
) -> DataFrame:
    """The smallest node of each node's component, for undirected ``a, b`` edges.

    Labels start as the nodes themselves and every round takes the smallest label among a node
    and its neighbours, then jumps to the label's own label, which halves long chains. Returns
    ``node, component``.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).union(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both = materialize(both.distinct().repartition(_partitions(edges), "dst"))
    labels = materialize(nodes.select("node", F.col("node").alias("label")).distinct())
    for _ in range(max_iterations):
        from_neighbours = both.join(
            labels.select(F.col("node").alias("dst"), "label"), "dst"
        ).select(F.col("src").alias("node"), "label")
        smallest = labels.unionByName(from_neighbours).groupBy("node").agg(
            F.min("label").alias("label")
        )
        jumped = smallest.alias("s").join(
            smallest.alias("t"), F.col("s.label") == F.col("t.node"), "left"
        ).select(
            F.col("s.node").alias("node"),
            F.least(
                F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))
            ).alias("label"),
        )
        updated = materialize(
            jumped.join(labels.select("node", F.col("label").alias("previous")), "node")
        )
        changed = updated.where(F.col("label") != F.col("previous")).limit(1).count()
        labels = updated.drop("previous")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_iterations} iterations")
    return labels.select("node", F.col("label").alias("component"))
