"""Connected components of tickets linked by a shared customer or premises.

Nodes are fault_ids. Every ticket of a customer account is linked to that
account's smallest fault_id, and likewise for every known premises (province,
city, address): a star that connects exactly what the account or premises
connects, built with one aggregation and one join instead of all pairs.
Components are then found with the alternating large-star / small-star algorithm
(Kiveris, Lattanzi, Mirrokni, Rastogi, Vassilvitskii: "Connected Components in
MapReduce and Beyond", SoCC 2014), which converges in O(log^2 n) rounds of
joins and aggregations. Each round is written to the session's checkpoint
folder, so lineage stays short and a lost executor recomputes one round only.

No adjacency list is ever gathered: a customer with a large share of all
tickets becomes a high-degree star whose edges stay spread over the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..schema import UNKNOWN_ADDRESS
from ..session import ensure_checkpoint_dir

MAX_ROUNDS = 200


def premise_edges(tickets: DataFrame, unknown_address: str = UNKNOWN_ADDRESS) -> DataFrame:
    """Undirected edges (a, b), a > b, between fault_ids sharing a customer or known premises."""
    premises = F.to_json(F.array("province", "city", "detail"))
    has_premises = (
        F.col("province").isNotNull()
        & F.col("city").isNotNull()
        & F.col("detail").isNotNull()
        & (F.col("detail") != unknown_address)
    )
    rows = tickets.filter(F.col("fault_id").isNotNull())
    by_customer = rows.filter(F.col("user_id").isNotNull()).select(
        F.concat(F.lit("u"), F.col("user_id")).alias("k"), "fault_id"
    )
    by_premises = rows.filter(has_premises).select(F.concat(F.lit("p"), premises).alias("k"), "fault_id")
    links = by_customer.unionByName(by_premises).distinct()
    anchors = links.groupBy("k").agg(F.min("fault_id").alias("anchor"))
    linked = links.join(anchors, "k").filter(F.col("fault_id") != F.col("anchor"))
    return linked.select(F.col("fault_id").alias("a"), F.col("anchor").alias("b")).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbourhood member."""
    sym = _both_ways(edges)
    smallest = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    linked = sym.filter(F.col("v") > F.col("u")).join(smallest, "u")
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = down.join(smallest, "u").filter(F.col("v") != F.col("m"))
    return (
        neighbours.select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a leaf to a root: no node is both, and each leaf has one edge."""
    leaves = edges.groupBy("a").agg(F.count(F.lit(1)).alias("k"))
    roots = edges.select(F.col("b").alias("a")).distinct()
    shared = leaves.join(roots, "a", "left_semi")
    check = leaves.agg(F.max("k").alias("k")).unionByName(shared.agg(F.count(F.lit(1)).alias("k")))
    worst, overlap = [r["k"] for r in check.collect()]
    return (worst is None or worst <= 1) and not overlap


def _fingerprinted(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Checkpoint ``edges`` and return them with (row count, XOR of edge hashes), observed in the same job."""
    observation = Observation(f"edges-{uuid.uuid4().hex}")
    observed = edges.observe(
        observation, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")
    )
    stored = observed.checkpoint(eager=True)
    metrics = observation.get
    return stored, (metrics["n"], metrics["h"])


def component_roots(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, root) for every node with an edge; root is the smallest node of its component.

    Each round's edges are checkpointed with a fingerprint observed while they
    are written. Rounds continue until a round leaves the edge set unchanged
    (same fingerprint) and the exact check confirms a forest of stars rooted
    at component minima.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current, fingerprint = _fingerprinted(edges.distinct())
    for _ in range(max_rounds):
        following, next_fingerprint = _fingerprinted(_small_star(_large_star(current)))
        unchanged = next_fingerprint == fingerprint
        current, fingerprint = following, next_fingerprint
        if unchanged and _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root"))
    )


def premise_clusters(tickets: DataFrame, unknown_address: str = UNKNOWN_ADDRESS) -> DataFrame:
    """Per fault_id: cluster_id (smallest fault_id of its component) and cluster_size (tickets in it)."""
    ids = tickets.select("fault_id").filter(F.col("fault_id").isNotNull()).distinct()
    roots = component_roots(premise_edges(tickets, unknown_address))
    labelled = ids.join(roots.withColumnRenamed("node", "fault_id"), "fault_id", "left").select(
        "fault_id", F.coalesce("root", "fault_id").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("fault_id", "cluster_id", "cluster_size")
