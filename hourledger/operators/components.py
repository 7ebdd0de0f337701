"""Connected components for graphs of any size and topology.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each pass, every node merges into the candidate with the lowest random rank
(its leader), so the graph shrinks by a constant factor on average, even if it is one long chain.
Here the candidates include not just a node's neighbours but all nodes reachable within the same
bounded chunk of edges, which eliminates most passes. Edges are partitioned by both endpoints, so
high-degree nodes do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from hourledger.operators.joins import join_lookup
from hourledger.scratch import materialize

CHUNK_EDGES = 1_000_000

Batches = Iterator[pa.RecordBatch]


def min_reachable_nodes(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the lowest reachable node for each ID below `num_nodes`, given a 2 x N edge array."""
    leaders = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(leaders, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(leaders, leaders[leaders]):
            leaders = leaders[leaders]
        edges = leaders[edges]
        edges = edges[:, edges[0] != edges[1]]
    return leaders


def _find_local_leaders(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node reachable within that chunk."""
    scope, a, b, a_rank, b_rank = (
        c.to_numpy() for c in pa.Table.from_batches(chunk).columns
    )
    endpoints = np.stack([np.r_[a_rank, b_rank], np.r_[scope, scope], np.r_[a, b]])
    rank_order = np.lexsort(endpoints[::-1])
    endpoints = endpoints[:, rank_order]
    is_new_node = np.r_[True, (endpoints[:, 1:] != endpoints[:, :-1]).any(axis=0)]
    node_indices = np.empty_like(rank_order)
    node_indices[rank_order] = np.cumsum(is_new_node) - 1
    ranks, scopes, nodes = endpoints[:, is_new_node]
    leaders = min_reachable_nodes(node_indices.reshape(2, -1), len(nodes))
    return pa.record_batch(
        [scopes, nodes, nodes[leaders], ranks[leaders]],
        ["scope", "node", "leader", "rank"],
    )


def _candidate_leaders(
    edges: DataFrame, rank_fn: Callable[[str], Column], chunk_size: int
) -> DataFrame:
    """Return a candidate `leader` for each node in each chunk of edges."""

    def process_partition(batches: Batches) -> Batches:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= chunk_size:
                yield _find_local_leaders(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield _find_local_leaders(chunk)

    ranked = edges.select(
        "scope", "a", "b", *(rank_fn(col).alias(f"{col}_rank") for col in "ab")
    )
    return ranked.mapInArrow(
        process_partition, "scope bigint, node bigint, leader bigint, rank bigint"
    )


def _select_leaders(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    candidates = _candidate_leaders(
        edges, lambda col: xxhash64(lit(seed), "scope", col), chunk_size
    )
    return candidates.groupBy("scope", "node").agg(
        min_by("leader", "rank").alias("leader")
    )


def _simplify_edges(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    endpoints = (
        least(a, b).cast("bigint").alias("a"),
        greatest(a, b).cast("bigint").alias("b"),
    )
    return (
        edges.filter(F.col(a) != F.col(b))
        .select(F.col("scope").cast("bigint"), *endpoints)
        .distinct()
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Contract the graph by replacing each endpoint with its leader."""
    joined = edges
    for endpoint in "ab":
        lookup = leaders.toDF("scope", endpoint, f"{endpoint}_leader")
        joined = join_lookup(
            joined, lookup, ["scope", endpoint], spread_by=["a", "b"], like=edges
        )
    return _simplify_edges(joined, "a_leader", "b_leader")


def _labels(leaders_by_pass: list[DataFrame]) -> DataFrame:
    """Assign each node a component `label` by propagating labels back from the final pass.

    A leader identifies a component only together with the pass that fully contracted it.
    """
    labels = None
    for pass_index, leaders in reversed(list(enumerate(leaders_by_pass))):
        label = struct(lit(pass_index).alias("last_pass"), "leader")
        if labels is not None:
            next_pass_labels = labels.toDF("scope", "leader", "label")
            leaders = join_lookup(
                leaders, next_pass_labels, ["scope", "leader"], ["node"], "left"
            )
            label = coalesce("label", label)
        labels = leaders.select("scope", "node", label.alias("label"))
    return labels


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_EDGES) -> DataFrame:
    """Map each `node` with an edge to another node to its `component` (the lowest node ID in it).

    `edges` has the integer columns `scope`, `a` and `b`. Each scope is an independent graph.
    """
    leaders_by_pass = []
    edges = materialize(_simplify_edges(edges, "a", "b"))
    while edges.count() > chunk_size:
        leaders_by_pass.append(
            materialize(_select_leaders(edges, len(leaders_by_pass), chunk_size))
        )
        edges = materialize(_contract_edges(edges, leaders_by_pass[-1]))

    # The remaining edges fit in one chunk, so a single local pass resolves every component.
    final_leaders = materialize(
        _candidate_leaders(edges.coalesce(1), F.col, chunk_size).drop("rank")
    )
    if not leaders_by_pass:
        return final_leaders.withColumnRenamed("leader", "component")

    labelled = materialize(
        _labels([*leaders_by_pass, final_leaders]).select("scope", "node", "label.*")
    )
    label_key = ["scope", "last_pass", "leader"]
    min_nodes = labelled.groupBy(*label_key).agg(F.min("node").alias("component"))
    return join_lookup(labelled, min_nodes, label_key, ["node"]).select(
        "scope", "node", "component"
    )


def group_linked_nodes(node_keys: DataFrame, *aggregations: Column) -> DataFrame:
    """Group nodes that are transitively connected by shared keys.

    `node_keys` has integer `scope` and `node` columns, and a key column `tie` of any primitive
    type; null keys never match. Nodes that share a key are linked to its `hub` (the lowest of those
    nodes) rather than pairwise, so the number of edges stays linear.

    Returns one row per scope and node, with `group_id` (the lowest node in its group) and the
    `aggregations`, which are computed over the node's rows in `node_keys` and may reference `hub`.
    """
    hubs = node_keys.groupBy("scope", "tie").agg(F.min("node").alias("hub"))
    edges = materialize(
        join_lookup(node_keys, hubs, ["scope", "tie"], ["node"], "left").drop("tie")
    )
    components = connected_components(
        edges.withColumnsRenamed({"node": "a", "hub": "b"})
    )
    nodes = edges.groupBy("scope", "node").agg(count("*").alias("ties"), *aggregations)
    return (
        nodes.join(components, ["scope", "node"], "left")
        .withColumn("group_id", coalesce("component", "node"))
        .drop("component")
    )
