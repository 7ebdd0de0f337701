"""Shared helpers for near-duplicate detection: bounded candidate tiles and component ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from hourledger.operators.components import connected_components
from hourledger.operators.joins import join_groups
from hourledger.scratch import materialize

TILE_KEY = ("cell", "left_chunk", "right_chunk")

# Pool id for the nodes in a cell that do not belong to a large clique.
_MIXED = -1


def assign_tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Assign each cell's nodes to tiles of bounded weight so that each pair is compared once.

    `members` has the columns `cell`, `node`, `weight` and `clique` (non-negative, or null for
    none). Nodes in the same clique need no comparison. A large clique gets dedicated chunks, which
    are paired with all other chunks but not with each other, so the work for a large group of
    near-duplicates stays linear.

    Returns the `TILE_KEY` columns, `node`, and the flags `is_left` and `is_right` for the node's
    side of the tile. Both are true when a chunk is paired with itself.
    """
    is_large_clique = col("clique").isNotNull() & (col("weight") > chunk_weight / 2)
    totals = (F.sum("weight").alias("weight"), F.sum("nodes").alias("nodes"))
    pool = struct("pool", ceil(col("weight") / chunk_weight).alias("chunks"))
    cell_layouts = materialize(
        members.withColumn("nodes", lit(1))
        .groupBy("cell", "clique")
        .agg(*totals)
        .withColumn("parties", when(col("clique").isNull(), col("nodes")).otherwise(1))
        .groupBy(
            "cell", when(is_large_clique, col("clique")).otherwise(_MIXED).alias("pool")
        )
        .agg(*totals, F.sum("parties").alias("parties"))
        .groupBy("cell")
        .agg(
            collect_list(pool).alias("pools"),
            totals[1],
            F.sum("parties").alias("parties"),
        )
        .filter("parties > 1")
    )

    def list_chunk_keys(pool: Column) -> Column:
        chunk_indices = sequence(lit(0), pool["chunks"] - 1)
        return transform(
            chunk_indices, lambda chunk_index: _chunk_key(pool, chunk_index)
        )

    def needs_comparison(pool: Column) -> Column:
        return (pool["pool"] == _MIXED) | (pool["pool"] != col("own.pool"))

    node_pool = array_max(
        F.filter(
            "pools",
            lambda pool: (pool["pool"] == _MIXED) | (pool["pool"] == col("clique")),
        )
    )
    return (
        join_groups(members, cell_layouts, ["cell"], ["node"], "nodes")
        .withColumn(
            "own", _chunk_key(node_pool, pmod(xxhash64("node"), node_pool["chunks"]))
        )
        .withColumn(
            "other",
            explode(
                flatten(transform(F.filter("pools", needs_comparison), list_chunk_keys))
            ),
        )
        .select(
            "cell",
            least("own", "other").alias("left_chunk"),
            greatest("own", "other").alias("right_chunk"),
            "node",
            (col("own") <= col("other")).alias("is_left"),
            (col("own") >= col("other")).alias("is_right"),
        )
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` in the two-column edge list `edges`."""
    return connected_components(edges.toDF("a", "b").withColumn("scope", lit(0))).drop(
        "scope"
    )


def with_component_id(
    nodes: DataFrame, components: DataFrame, id_column: str
) -> DataFrame:
    """Add `component_id`: the smallest `id_column` among the nodes of each `node`'s component."""
    linked_nodes = materialize(components.join(nodes.select("node", id_column), "node"))
    component_ids = materialize(
        linked_nodes.groupBy("component").agg(
            F.min(id_column).alias("component_id"), count("*").alias("nodes")
        )
    )
    assignments = join_groups(
        linked_nodes, component_ids, ["component"], ["node"], "nodes"
    )
    return nodes.join(
        assignments.select("node", "component_id"), "node", "left"
    ).withColumn("component_id", coalesce("component_id", id_column))


def _chunk_key(pool: Column, chunk_index: Column) -> Column:
    return struct(pool["pool"].alias("pool"), chunk_index.alias("number"))
