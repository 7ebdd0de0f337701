"""Exact Jaccard similarity join of documents on their shingles, using grouped prefix filtering.

With every set sorted by ascending shingle frequency, two similar sets must share a shingle in their
prefixes. Documents with the same prefix and size get the same result from every filter, so they
are collapsed into one group (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).
Pairs of groups are filtered, and the remaining ones are expanded to their members and verified.

The full set of candidate pairs is never materialized. Each prefix shingle picks one of its groups
as a hub, and the groups assigned to a hub form a cell, which covers every pair that shares one of
the hub's shingles. Verifying each group against its hubs connects most near-duplicates in linear
time. Pairs in a cell that are still unconnected are then joined in tiles of bounded size.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    min_by,
)

from hourledger.llm.arrays import (
    lengths_to_offsets,
    flatten_lists,
    list_offsets,
    concat_ranges,
    row_sums,
)
from hourledger.llm.clusters import (
    TILE_KEY,
    find_components,
    assign_tiles,
    with_component_id,
)
from hourledger.llm.shingles import shared_shingles
from hourledger.llm.text import BLOCK_BYTES
from hourledger.llm.workspace import leaves_only_result
from hourledger.operators.joins import join_groups, join_lookup
from hourledger.scratch import materialize

# Approximate number of shingles on each side of a tile. Each document adds a fixed overhead.
CHUNK_SHINGLES = 250_000
_DOCUMENT_WEIGHT = 200

Numbers = Column | np.ndarray


@leaves_only_result
def link_similar_texts(
    docs: DataFrame,
    threshold: float = 0.75,
    width: int = 5,
    chunk_shingles: int = CHUNK_SHINGLES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster rows into connected components, linking texts with similarity >= `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct
    sequences of `width` words; a shorter text is a single shingle. Returns `doc_id`, `n_shingles`
    and `component_id` (the smallest id in the component) for every row.

    A null text or one without words has no shingles and matches nothing. Long texts are not
    truncated. The threshold is inclusive. Duplicate rows are treated like any other duplicate text.
    `component_id` is null only if all ids in the component are null. Empty input gives empty
    output. Other columns are ignored, regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    nodes = materialize(shared_shingles(docs, width, ratio, block_bytes))
    shingle_sets = nodes.filter(F.size("shared") > 0).drop("doc_id")

    groups, members = _group_by_prefix(shingle_sets, ratio)
    cells = _assign_cells(groups)
    initial_components = find_components(
        _verify_pairs(_star_candidate_pairs(members, cells, ratio), shingle_sets, ratio)
    )
    extra_edges = _join_cells(
        members, cells, initial_components, shingle_sets, ratio, chunk_shingles
    )
    components = find_components(initial_components.union(extra_edges))
    labelled = with_component_id(nodes.drop("shared"), components, "doc_id")
    return labelled.select("doc_id", col("size").alias("n_shingles"), "component_id")


def _is_similar(
    overlap: Numbers, size: Numbers, other_size: Numbers, ratio: Fraction
) -> Numbers:
    return (
        overlap * ratio.denominator >= (size + other_size - overlap) * ratio.numerator
    )


def _prefix_length(ratio: Fraction) -> Column:
    """Return the number of shared shingles in a set's prefix. Unshared shingles sort first."""
    min_overlap = expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )
    return (F.size("shared") - min_overlap + 1).cast("int")


def _group_by_prefix(
    shingle_sets: DataFrame, ratio: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Group sets by `size` and `prefix`. Return the groups, keyed by smallest node, and members."""
    prefixes = shingle_sets.select(
        "node",
        "size",
        F.slice("shared", 1, _prefix_length(ratio)).alias("prefix"),
        F.size("shared").alias("n_shared"),
    )
    groups = materialize(
        prefixes.groupBy("size", "prefix", "n_shared").agg(
            F.min("node").alias("group"), count("*").alias("members")
        )
    )
    multi_member_groups = groups.filter("members > 1").drop("n_shared")
    members = join_groups(
        prefixes, multi_member_groups, ["size", "prefix"], ["node"], "members", "left"
    ).select(
        "node",
        coalesce("group", "node").alias("group"),
        (col("n_shared") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    return groups, materialize(members)


def _assign_cells(groups: DataFrame) -> DataFrame:
    """Map each `group` to the hubs (`cell`) of its prefix shingles shared by multiple documents."""
    # The hub is the group with the fewest unshared shingles, as it is most likely the original.
    hub_rank = (col("size") - col("n_shared")) * (1 << 32) + F.hash("group")
    postings = groups.select(
        explode("prefix").alias("token"),
        "group",
        "size",
        "members",
        hub_rank.alias("oddness"),
    )
    hubs = materialize(
        postings.groupBy("token")
        .agg(
            min_by("group", "oddness").alias("cell"),
            min_by("size", "oddness").alias("hub_size"),
            count("*").alias("groups"),
            F.sum("members").alias("holders"),
        )
        .filter("holders > 1")
        .drop("holders")
    )
    postings_with_hubs = join_groups(postings, hubs, ["token"], ["group"], "groups")
    return materialize(
        postings_with_hubs.select("group", "size", "cell", "hub_size").distinct()
    )


def _star_candidate_pairs(
    members: DataFrame, cells: DataFrame, ratio: Fraction
) -> DataFrame:
    """Pair members with their group representative, and groups with their hubs of similar size."""
    size, hub_size = col("size"), col("hub_size")
    hub_pairs = cells.filter(_is_similar(least(size, hub_size), size, hub_size, ratio))
    pairs = members.select("node", "group").union(hub_pairs.select("group", "cell"))
    return pairs.toDF("node", "other").filter("node != other")


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Return the (`node`, `other`) pairs that meet the similarity threshold."""
    other_sets = shingle_sets.toDF("other", "other_size", "other_shared")
    joined = join_lookup(
        pairs.join(shingle_sets, "node"), other_sets, ["other"], ["node"], like=pairs
    )
    overlap = F.size(array_intersect("shared", "other_shared")).cast("bigint")
    is_similar = _is_similar(overlap, col("size"), col("other_size"), ratio)
    return joined.filter(is_similar).select("node", "other")


def _join_cells(
    members: DataFrame,
    cells: DataFrame,
    components: DataFrame,
    shingle_sets: DataFrame,
    ratio: Fraction,
    chunk_shingles: int,
) -> DataFrame:
    """Return enough edges to connect all similar pairs that share a cell but not a component."""
    member_components = materialize(
        members.join(components, "node", "left").select(
            "node", "group", "weight", coalesce("component", "node").alias("clique")
        )
    )
    cell_members = materialize(
        join_lookup(
            member_components, cells.select("group", "cell"), ["group"], ["node"]
        )
    )
    tile_assignments = materialize(assign_tiles(cell_members, chunk_shingles))
    member_sets = shingle_sets.withColumn("prefix_length", _prefix_length(ratio)).join(
        member_components, "node"
    )
    return (
        tile_assignments.join(member_sets, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: _join_tile(tile, ratio), "a bigint, b bigint")
    )


def _join_tile(tile: pa.Table, ratio: Fraction) -> pa.Table:
    """Filter a tile's group pairs, expand them to members, and verify the unconnected pairs."""
    node, size, prefix_length, is_left, is_right = (
        tile[name].to_numpy()
        for name in ("node", "size", "prefix_length", "is_left", "is_right")
    )
    component = tile["clique"].to_numpy().copy()
    _, first_rows, group = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    unique_tokens, tokens = np.unique(
        flatten_lists(tile["shared"]), return_inverse=True
    )
    offsets = list_offsets(tile["shared"])
    n_shared = np.diff(offsets)
    suffix_length = n_shared - prefix_length

    def count_overlaps(
        row: int, other_rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count the tokens `row` shares with each of `other_rows`, within their first `lengths`."""
        token_mask = np.zeros(len(unique_tokens), bool)
        token_mask[tokens[offsets[row] : offsets[row] + lengths[row]]] = True
        other_tokens = tokens[concat_ranges(offsets[other_rows], lengths[other_rows])]
        return row_sums(
            token_mask[other_tokens], lengths_to_offsets(lengths[other_rows])
        )

    edges = []
    for left_group in np.unique(group[is_left]):
        row = first_rows[left_group]
        # A common token that is not in both prefixes must be in the suffix that starts earlier.
        prefix_overlap = count_overlaps(row, first_rows, prefix_length)
        max_overlap = prefix_overlap + np.maximum(
            suffix_length[row], suffix_length[first_rows]
        )
        max_overlap = np.minimum(
            max_overlap, np.minimum(n_shared[row], n_shared[first_rows])
        )
        is_candidate = (prefix_overlap > 0) & _is_similar(
            max_overlap, size[row], size[first_rows], ratio
        )
        candidates = np.flatnonzero(is_candidate[group] & is_right)

        for member in np.flatnonzero((group == left_group) & is_left):
            needs_check = (component[candidates] != component[member]) & (
                ~is_left[candidates] | (candidates > member)
            )
            other_rows = candidates[needs_check]
            overlap = count_overlaps(member, other_rows, n_shared)
            matches = other_rows[
                _is_similar(overlap, size[member], size[other_rows], ratio)
            ]
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            edges += [(node[member], other) for other in node[matches[first_indices]]]
            component[np.isin(component, matched_components)] = component[member]
    return pa.table(
        dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T, strict=True))
    )
