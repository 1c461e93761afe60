"""Graph jobs as iterative DataFrame joins.

Both algorithms keep the graph as an edge DataFrame and the per-node state as a
second DataFrame, and iterate joins and aggregations until a fixed point. Every
few iterations the state is checkpointed to the session's checkpoint folder,
which cuts the lineage (so plans stay small and a lost executor recomputes
from the last checkpoint, not from the start). Convergence is checked with one
scalar aggregate; no node or edge list passes through the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.functions.ids import normalize_id
from orderflow.operators.commerce import co_view_weights
from orderflow.operators.envelope import with_fields
from orderflow.schemas import VIEW
from orderflow.session import checkpoint_root

ROWS_PER_PARTITION = 250_000


def partitions_for(rows: int) -> int:
    """Partitions for a loop over ``rows`` rows, so that each holds a bounded number of them.

    At least two, so that the layout stays a hash partitioning on the key,
    which later joins on that key reuse instead of shuffling again.
    """
    return max(2, math.ceil(rows / ROWS_PER_PARTITION))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_iter: int = 300,
                      check_every: int = 10) -> DataFrame:
    """PageRank of an undirected weighted graph given as ``(product_a, product_b, weight)``.

    ``r(a) = (1 - d) / N + d * sum_b r(b) * w(a, b) / W(b)`` where ``W(b)`` is the
    sum of b's edge weights. Every node has an edge, so no rank leaks and the
    ranks sum to 1. Iteration stops when the L1 change of the ranks falls below
    ``tol``; the remaining error is then at most ``tol * d / (1 - d)``.

    The edge table is persisted hash-partitioned by source node and each new
    rank vector comes out of its aggregation partitioned the same way, so an
    iteration costs one shuffle (the contributions, by target node) and no
    broadcast. The partition count follows the edge count.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.checkpoint()
    both = (edges.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"), "weight")
            .unionByName(edges.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"), "weight")))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("total")).checkpoint()
    stats = out_weight.agg(F.count(F.lit(1)).alias("n"), F.sum("total").alias("w")).first()
    n = stats["n"]
    if n == 0:
        return spark.createDataFrame([], "product_id string, rank double")
    parts = partitions_for(2 * edges.count())
    directed = (both.join(out_weight, "src")
                .select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
                .repartition(parts, "src").persist())
    # Start from the undamped stationary distribution of the walk (weighted
    # degree over total weight): closer to the fixed point than 1/N.
    ranks = (out_weight.select(F.col("src").alias("node"), (F.col("total") / F.lit(float(stats["w"]))).alias("rank"))
             .repartition(parts, "node").checkpoint())
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        contrib = (directed.join(ranks.withColumnRenamed("node", "src"), "src")
                   .select(F.col("dst").alias("node"), (F.col("rank") * F.col("share")).alias("c"))
                   .repartition(parts, "node")
                   .groupBy("node").agg(F.sum("c").alias("s")))
        new = contrib.select("node", (F.lit(base) + F.lit(damping) * F.col("s")).alias("rank"))
        if i % check_every == 0 or i == max_iter:
            new = new.checkpoint()
            delta = (new.join(ranks.withColumnRenamed("rank", "old"), "node")
                     .agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0])
            ranks = new
            if delta is not None and delta < tol:
                break
            if i == max_iter:
                raise RuntimeError(f"ranks still change by {delta} after {max_iter} iterations")
        else:
            ranks = new
    out = ranks.select(F.col("node").alias("product_id"), "rank").checkpoint()
    directed.unpersist()
    return out


def co_view_product_rank(records: DataFrame) -> DataFrame:
    return weighted_pagerank(co_view_weights(records))


def connected_components(links: DataFrame) -> DataFrame:
    """Components of a bipartite node-hub graph: each node's smallest node in its component.

    ``links`` holds ``(node, hub)`` pairs; nodes sharing a hub are linked. Labels
    start as the node itself and alternate: a hub takes the smallest label of
    its nodes, a node the smallest label of its hubs. Each round is written
    once (a checkpoint, which also cuts the lineage) with a flag for labels that
    moved; it stops when none moved, after at most the component diameter.
    """
    spark = links.sparkSession
    checkpoint_root(spark)
    links = links.distinct().checkpoint()
    labels = links.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        hub_label = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("label"))
        candidate = links.join(hub_label, "hub").groupBy("node").agg(F.min("label").alias("candidate"))
        new = (labels.join(candidate, "node", "left")
               .select("node", F.least("label", F.coalesce("candidate", "label")).alias("label"),
                       F.coalesce(F.col("candidate") < F.col("label"), F.lit(False)).alias("moved"))
               .checkpoint())
        labels = new.select("node", "label")
        if new.where("moved").isEmpty():
            return labels


def customer_identity_components(records: DataFrame) -> DataFrame:
    """Raw customer id spellings linked by shared sessions and by normalisation."""
    views = with_fields(records.select("value"), ["event_type", "customer_id", "session_id"])
    views = views.where((F.col("event_type") == VIEW) & F.col("customer_id").isNotNull()
                        & F.col("session_id").isNotNull())
    by_session = views.select(F.col("customer_id").alias("node"), F.concat(F.lit("s:"), "session_id").alias("hub"))
    by_norm = views.select(F.col("customer_id").alias("node"),
                           F.concat(F.lit("n:"), normalize_id("customer_id")).alias("hub"))
    comps = connected_components(by_session.unionByName(by_norm))
    return comps.select(F.col("node").alias("customer_id"), F.col("label").alias("component_id"))
