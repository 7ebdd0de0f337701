from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hourledger.llm.binary_codes import (
    estimate_vectors,
    inner_product_stddev,
    quantize,
    random_rotation,
    normalize_vectors,
)
from hourledger.llm.embedding_dedup import link_near_vectors
from tests.helpers import NO_BROADCAST, to_multiset, settings
from tests.llm.corpus import connected_component_ids

DIMENSIONS = 24


def random_vectors_at_cosine(
    unit_vectors: np.ndarray, cosine, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to each input vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, rows: list[tuple]):
    columns = dict(zip(["vec_id", "label", "embedding"], map(list, zip(*rows))))
    conflicting_columns = {"node": lit(0), "kept": lit(0)}
    return spark.createDataFrame(pa.table(columns)).withColumns(conflicting_columns)


def test_inner_product_estimates_are_unbiased_with_predicted_stddev():
    rng = np.random.default_rng(0)
    stored = normalize_vectors(rng.standard_normal((1, DIMENSIONS)))
    query = random_vectors_at_cosine(stored, 0.8, rng)
    z_scores = []
    for _ in range(1500):
        estimates, factors = [], []
        for vector in (stored, query):
            rotation = random_rotation(DIMENSIONS, rng)
            codes, factor = quantize(vector, rotation)
            estimates.append(estimate_vectors(codes, factor, rotation))
            factors.append(factor)
        error = np.vdot(*estimates) - 0.8
        z_scores.append(error / inner_product_stddev(*factors, rotation, 0.8).item())
    assert abs(np.mean(z_scores)) < 0.1 and np.std(z_scores) == pytest.approx(
        1, abs=0.1
    )


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_vectors(rng.standard_normal((200, DIMENSIONS)))
    borderline = random_vectors_at_cosine(
        base_vectors, rng.uniform(0.92, 0.94, (200, 1)), rng
    )
    dense_cluster = random_vectors_at_cosine(
        base_vectors[[0] * 400], rng.uniform(0.96, 1, (400, 1)), rng
    )
    unit_vectors = np.vstack(
        [
            base_vectors,
            borderline,
            random_vectors_at_cosine(borderline, 0.95, rng),
            dense_cluster,
            base_vectors[:20],
        ]
    )
    rows = [
        (n, n % 2, list(vector * 10.0 ** (n % 5 * 100 - 200)))
        for n, vector in enumerate(unit_vectors)
    ]
    rows += [rows[3], (None, 1, rows[5][2])]
    unit_vectors = np.vstack([unit_vectors, unit_vectors[[3, 5]]])

    ids, labels, _ = zip(*rows)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & np.equal.outer(labels, labels)
    components = connected_component_ids(ids, np.argwhere(adjacency).tolist())
    expected = list(zip(ids, (adjacency.sum(axis=1) - 1).tolist(), components))

    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    edge_cases = (
        [(1, vector) for vector in invalid_vectors * 2]
        + [(None, rows[0][2])] * 2
        + [(1, [2.0])]
    )
    rows += [(-i, *row) for i, row in enumerate(edge_cases, 1)]
    expected += [(-i, 0, -i) for i in range(1, len(edge_cases) + 1)]

    with settings(spark, NO_BROADCAST):
        result_df = link_near_vectors(table(spark, rows), recall=1 - 1e-7, cell_rows=40)
    assert to_multiset(result_df) == to_multiset(
        [(*row, row[0] == row[2]) for row in expected]
    )


def test_recall_for_pairs_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(base_vectors, 0.9305, rng)]
    ).astype(np.float32)
    result_df = link_near_vectors(
        table(spark, [(n, 0, vector) for n, vector in enumerate(vectors)])
    )
    degree_counts = to_multiset(result_df.select("n_links"))
    assert degree_counts.keys() <= {(0,), (1,)} and degree_counts[(1,)] >= 0.99 * len(
        vectors
    )
