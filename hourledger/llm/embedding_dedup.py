"""Find near-duplicate vectors by cosine similarity, using binary codes to prune candidate pairs.

Identical vectors are deduplicated first. Each distinct vector gets a binary code for each side of a
pair, and a cell (LSH bucket) in each of several random-hyperplane hash tables. Labels with more
vectors use more planes to keep cell sizes stable. Only the codes are shuffled to the cells, where
they are used to estimate every pair's cosine. Full vectors are joined in only for pairs whose upper
confidence bound reaches the threshold. A pair is counted in the first table where it shares a cell.

A large cluster of near-duplicates would create a hot cell in every table. Such clusters are
detected in a sample and covered with balls small enough that any two vectors in the same ball can
be linked without comparing them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    forall,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from hourledger.llm.arrays import (
    to_list_array,
    matrix_row_offsets,
    flatten_lists,
    list_offsets,
)
from hourledger.llm.binary_codes import (
    estimate_vectors,
    inner_product_stddev,
    quantize,
    random_rotation,
    normalize_vectors,
)
from hourledger.llm.clusters import (
    TILE_KEY,
    find_components,
    assign_tiles,
    with_component_id,
)
from hourledger.llm.sampling import sample_by_hash
from hourledger.llm.workspace import leaves_only_result
from hourledger.operators.components import min_reachable_nodes
from hourledger.operators.joins import join_groups
from hourledger.scratch import materialize

# Target number of vectors per cell. Oversized cells are split into chunks of twice this size.
CELL_ROWS = 512

# Sample size for finding balls. Balls are only an optimization: links do not depend on them.
BALL_SAMPLE_ROWS = 2048
_MIN_BALL_ROWS = 8

# The confidence bound in standard deviations, and the number of values per exact comparison batch.
_SIGMAS = 5.0
_EXACT_VALUES = 1 << 21

_SIDES = ("left", "right")
_CODES = {
    "left_code": "binary",
    "left_factor": "double",
    "right_code": "binary",
    "right_factor": "double",
}


class _LshParams:
    """LSH settings and random matrices that must be identical across tasks."""

    def __init__(self, threshold: float, recall: float, seed: int) -> None:
        self.threshold = threshold
        self.recall = recall
        self.seed = seed
        self._rotations = {}

    @property
    def ball_cosine(self) -> float:
        """Minimum cosine to a ball's centre that guarantees any two members meet the threshold."""
        return math.cos(math.acos(self.threshold) / 2) + 1e-9

    def rotation(self, side: str, dimensions: int) -> np.ndarray:
        """Return the cached rotation used to quantize vectors for one side of a pair."""
        if (side, dimensions) not in self._rotations:
            rng = np.random.default_rng([self.seed, 2, _SIDES.index(side)])
            self._rotations[side, dimensions] = random_rotation(dimensions, rng)
        return self._rotations[side, dimensions]

    def cell_keys(self, unit_vectors: np.ndarray, num_planes: int) -> np.ndarray:
        """Hash each vector into enough tables to reach the target recall at the threshold."""
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** num_planes
        num_tables = (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
        )
        rng = np.random.default_rng([self.seed, 1])
        sign_bits = (
            unit_vectors @ rng.standard_normal((unit_vectors.shape[1], num_planes)) > 0
            for _ in range(num_tables)
        )
        return np.column_stack(
            [bits @ (1 << np.arange(num_planes)) for bits in sign_bits]
        )


@leaves_only_result
def link_near_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked
    directly), `component_id` (the smallest id in its connected component) and `kept` (whether it
    has that id). Pairs below the threshold are never linked. A pair at the threshold is found with
    probability `recall`, and more similar pairs with higher probability.

    A row is never linked if its label is null, or if its vector is null, empty, zero or has a null
    or non-finite element. Vectors of different lengths are not linked. Repeated rows are treated
    like any other duplicates. `component_id` is null only if all ids in the component are null.
    Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    params = _LshParams(threshold, recall, seed)
    input_df = vectors.select(col("vec_id").cast("bigint"), "label", "embedding")
    is_valid = (
        col("label").isNotNull()
        & forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
        & exists("embedding", lambda x: x != 0)
    ).eqNullSafe(True)
    nodes = materialize(
        input_df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )

    encoded_nodes = materialize(_encode(nodes, params, cell_rows))
    links = materialize(
        _compare_in_tiles(encoded_nodes, params, cell_rows).union(
            _links_in_balls(encoded_nodes)
        )
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    node_results = materialize(
        with_component_id(
            nodes, find_components(links.select("node", "leader")), "vec_id"
        )
        .join(link_counts, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .select(*_digest_columns(), "copies", "n_links", "component_id")
    )
    valid_df = input_df.filter(is_valid).select("vec_id", *_digest_columns())
    return (
        join_groups(valid_df, node_results, ["high", "low"], ["vec_id"], "copies")
        .select("vec_id", "n_links", "component_id")
        .union(
            input_df.filter(~is_valid).select(
                "vec_id", lit(0), col("vec_id").alias("own")
            )
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _digest_columns() -> list[Column]:
    """Return a 128-bit row-to-node join key (`high`, `low`) that avoids shuffling the vectors."""
    return [
        xxhash64(lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    ]


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_vectors(flatten_lists(embeddings).reshape(len(embeddings), -1))


def _find_ball_centres(nodes: DataFrame, params: _LshParams) -> dict[int, np.ndarray]:
    """Return the centres of dense clusters in a sample of the vectors, keyed by dimensionality."""
    sample = sample_by_hash(
        nodes.select("embedding"), "embedding", BALL_SAMPLE_ROWS
    ).toArrow()["embedding"]
    lengths = np.diff(list_offsets(sample))
    centres = {}
    for dimensions in np.unique(lengths).tolist():
        unit_vectors = _normalize_embeddings(sample.filter(lengths == dimensions))
        is_similar = unit_vectors @ unit_vectors.T >= params.threshold
        centroids = []
        while (
            cluster_mask := is_similar[is_similar.sum(axis=1).argmax()].copy()
        ).sum() >= _MIN_BALL_ROWS:
            centroids.append(unit_vectors[cluster_mask].mean(axis=0))
            is_similar[:, cluster_mask] = False
        if centroids:
            centres[dimensions] = normalize_vectors(np.array(centroids))
    return centres


def _encode(nodes: DataFrame, params: _LshParams, cell_rows: int) -> DataFrame:
    """Add each vector's binary codes and factors, its cell `keys`, and its `ball` if any."""
    centres = _find_ball_centres(nodes, params)
    label_counts = materialize(nodes.groupBy("label").agg(count("*").alias("nodes")))
    num_planes = greatest(ceil(log2(col("nodes") / cell_rows)), lit(0))
    nodes_with_planes = join_groups(
        nodes, label_counts, ["label"], ["node"], "nodes"
    ).select("node", "label", "embedding", "copies", num_planes.alias("planes"))

    def encode_uniform_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = _normalize_embeddings(batch["embedding"])
        for side in _SIDES:
            codes, factors = quantize(
                unit_vectors, params.rotation(side, unit_vectors.shape[1])
            )
            batch = batch.append_column(
                f"{side}_code", pa.array(list(map(bytes, codes)))
            )
            batch = batch.append_column(f"{side}_factor", pa.array(factors))
        keys = params.cell_keys(unit_vectors, batch["planes"][0].as_py())
        ball_centres = centres.get(
            unit_vectors.shape[1], np.zeros_like(unit_vectors[:1])
        )
        is_inside = unit_vectors @ ball_centres.T >= params.ball_cosine
        batch = batch.append_column(
            "keys", to_list_array(keys.ravel(), matrix_row_offsets(keys))
        )
        ball_ids = pa.array(is_inside.argmax(axis=1), mask=~is_inside.any(axis=1))
        return batch.append_column("ball", ball_ids)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [np.diff(list_offsets(batch["embedding"])), batch["planes"]]
            )
            for shape in np.unique(shapes, axis=0):
                yield encode_uniform_batch(batch.filter((shapes == shape).all(axis=1)))

    fields = [
        *nodes_with_planes.dtypes,
        *_CODES.items(),
        ("keys", "array<bigint>"),
        ("ball", "bigint"),
    ]
    return nodes_with_planes.mapInArrow(
        encode_batches, ", ".join(f"{name} {data_type}" for name, data_type in fields)
    )


def _links_in_balls(encoded_nodes: DataFrame) -> DataFrame:
    """Return each `node` in a ball, its count of `links` within it, and the ball's `leader`."""
    ball_members = encoded_nodes.filter(col("ball").isNotNull()).select(
        "node", "label", "ball", "copies"
    )
    ball_stats = materialize(
        ball_members.groupBy("label", "ball").agg(
            F.min("node").alias("leader"), F.sum("copies").alias("rows")
        )
    )
    return join_groups(
        ball_members, ball_stats, ["label", "ball"], ["node"], "rows"
    ).select("node", (col("rows") - col("copies")).alias("links"), "leader")


def _compare_in_tiles(
    encoded_nodes: DataFrame, params: _LshParams, cell_rows: int
) -> DataFrame:
    """Return, per tile, each linked `node`, its count of `links` and its component's `leader`."""
    members = encoded_nodes.select(
        "*", posexplode("keys").alias("table", "key")
    ).select(
        struct("label", size("embedding").alias("dimensions"), "table", "key").alias(
            "cell"
        ),
        "node",
        lit(1).alias("weight"),
        col("ball").alias("clique"),
    )
    assignments = assign_tiles(members, 2 * cell_rows)
    assignment_columns = assignments.columns

    def select_candidates(tile: pa.Table) -> pa.Table:
        return tile.select(assignment_columns).take(
            np.unique(_candidate_pairs(tile, params))
        )

    return (
        assignments.join(encoded_nodes.select("node", "ball", *_CODES), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(select_candidates, assignments.schema)
        .join(encoded_nodes.drop("label", "planes"), "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: _link_tile(tile, params),
            "node bigint, links bigint, leader bigint",
        )
    )


def _candidate_pairs(tile: pa.Table, params: _LshParams) -> np.ndarray:
    """Return the row index pairs that the codes cannot rule out, except pairs in the same ball."""
    dimensions = tile["cell"][0]["dimensions"].as_py()

    def decode_side(side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        indices = np.flatnonzero(tile[f"is_{side}"])
        codes = np.frombuffer(b"".join(tile[f"{side}_code"].to_numpy()), np.uint8)
        codes = codes.reshape(len(tile), -1)[indices]
        factors = tile[f"{side}_factor"].to_numpy()[indices]
        return (
            indices,
            factors,
            estimate_vectors(codes, factors, params.rotation(side, dimensions)),
        )

    if not all(tile[f"is_{side}"].to_numpy().any() for side in _SIDES):
        return np.zeros((2, 0), np.int64)
    (left_indices, left_factors, left_vectors), (
        right_indices,
        right_factors,
        right_vectors,
    ) = map(decode_side, _SIDES)
    rotation = params.rotation("right", dimensions)
    stddev = inner_product_stddev(
        right_factors, left_factors.min(), rotation, params.threshold
    )
    upper_bounds = left_vectors @ right_vectors.T + _SIGMAS * stddev + 1e-9
    left_matches, right_matches = np.nonzero(upper_bounds >= params.threshold)
    a, b = pairs = np.stack([left_indices[left_matches], right_indices[right_matches]])

    node_ids = tile["node"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    ball_ids = tile["ball"].fill_null(-1).to_numpy()
    return pairs[
        :,
        (~is_left[b] | (node_ids[a] < node_ids[b]))
        & ((ball_ids[a] != ball_ids[b]) | (ball_ids[a] < 0)),
    ]


def _link_tile(tile: pa.Table, params: _LshParams) -> pa.Table:
    """Verify candidates by exact cosine, skipping pairs that share a cell in an earlier table."""
    node_ids = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    unit_vectors = _normalize_embeddings(tile["embedding"])
    pairs = _candidate_pairs(tile, params)
    earlier_keys = flatten_lists(tile["keys"]).reshape(len(node_ids), -1)[
        :, : tile["cell"][0]["table"].as_py()
    ]

    def verify_pairs(batch: np.ndarray) -> np.ndarray:
        a, b = new_pairs = batch[
            :, (earlier_keys[batch[0]] != earlier_keys[batch[1]]).all(axis=1)
        ]
        return new_pairs[
            :,
            np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= params.threshold,
        ]

    num_batches = (
        1
        + pairs.shape[1]
        * (unit_vectors.shape[1] + earlier_keys.shape[1])
        // _EXACT_VALUES
    )
    edges = np.hstack(
        [verify_pairs(batch) for batch in np.array_split(pairs, num_batches, axis=1)]
    )
    link_counts = np.bincount(
        edges.ravel(), copy_counts[edges[::-1].ravel()], len(node_ids)
    ).astype(np.int64)
    leaders = node_ids[min_reachable_nodes(edges, len(node_ids))]
    return pa.table({"node": node_ids, "links": link_counts, "leader": leaders}).filter(
        link_counts > 0
    )
