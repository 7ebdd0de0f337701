from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from hourledger.llm.bundles import pack, unpack
from hourledger.llm.language_model import score_texts
from hourledger.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    PitmanYorPrior,
    log_stirling,
    sample_tables,
)
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, split_words

SMALL_SHARDS = {
    "burn_in": 1,
    "samples": 2,
    "block_bytes": 20_000,
    "shard_tokens": 30_000,
}


@pytest.mark.parametrize("values", [[], [0], [127, 128, 0, 2**14, 2**32, 2**63 - 1, 1]])
def test_integer_packing_round_trips(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values


@pytest.mark.parametrize("weight", [0.05, 3.0, 200.0])
@pytest.mark.parametrize("customers", [6, 129, 900, MAX_EXACT_CUSTOMERS + 1, 3000])
def test_sampled_table_counts_match_exact_distribution(customers, weight):
    table_counts = np.arange(customers + 1)
    log_weights = log_stirling(customers, 0.7)[customers] + table_counts * math.log(
        weight
    )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    mean = probs @ table_counts
    rng = np.random.default_rng(0)
    samples = sample_tables(
        np.full(20_000, customers), np.full(20_000, weight), 0.7, rng
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.var() == pytest.approx(probs @ (table_counts - mean) ** 2, rel=0.1)


def test_parallel_gibbs_step_preserves_posterior():
    prior = PitmanYorPrior(0.6, 1.5)
    parent_probs = np.array([0.1, 0.3])
    dishes = [0, 1, 0, 0, 1, 0]

    # Enumerate every Chinese restaurant process seating sequence, weighted by its probability.
    exact_weights = Counter()
    for new_table_flags in product([False, True], repeat=len(dishes)):
        weight = 1.0
        customer_counts = [0, 0]
        table_counts = [0, 0]
        for dish, is_new in zip(dishes, new_table_flags):
            new_table_weight = (
                prior.strength + prior.discount * sum(table_counts)
            ) * parent_probs[dish]
            weight *= (
                new_table_weight
                if is_new
                else customer_counts[dish] - prior.discount * table_counts[dish]
            )
            customer_counts[dish], table_counts[dish] = (
                customer_counts[dish] + 1,
                table_counts[dish] + is_new,
            )
        exact_weights[tuple(table_counts)] += weight

    rng = np.random.default_rng(0)
    customers = np.tile([4, 2], (40_000, 1))
    table_counts = customers
    for _ in range(8):
        weights = prior.openness(table_counts.sum(axis=1), rng)[:, None] * parent_probs
        table_counts = sample_tables(
            customers.ravel(), weights.ravel(), 0.6, rng
        ).reshape(-1, 2)
    for seating, count in Counter(map(tuple, table_counts.tolist())).items():
        assert count / len(table_counts) == pytest.approx(
            exact_weights[seating] / exact_weights.total(), abs=0.01
        )


def make_cyclic_texts(seed: int) -> list[str]:
    """Generate synthetic words by cycling through a vocabulary, occasionally skipping a word."""
    rng = random.Random(seed)
    word_id = seed % 30
    words = []
    for _ in range(60):
        word_id = (word_id + rng.choice([1, 1, 1, 2])) % 30
        words.append(f"n{word_id}")
    return words


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    shuffled = random.Random(0).sample(make_cyclic_texts(1000), 60)
    held_out_rows = [
        (1000, " ".join(make_cyclic_texts(1000))),
        (1010, " ".join(shuffled)),
        (1020, "unseen words"),
    ]
    return (
        make_edge_case_rows([" ".join(make_cyclic_texts(seed)) for seed in range(200)])
        + held_out_rows
    )


@pytest.fixture(scope="module")
def scored(spark, rows):
    return score_texts(documents(spark, rows), col("doc_id") % 10 == 0, **SMALL_SHARDS)


def test_counts_and_base_scores_are_exact(rows, scored):
    texts = [
        (doc_id, bool(doc_id is not None and doc_id % 10 == 0), text)
        for doc_id, text in rows
    ]
    train_counts = Counter(
        word
        for _, held_out, text in texts
        if not held_out
        for word in [*split_words(text), b""]
    )
    smoothed_total = train_counts.total() + 0.1 * (len(train_counts) + 1)
    expected, base_scores = [], {}
    for doc_id, held_out, text in texts:
        frequencies = [train_counts[word] for word in [*split_words(text), b""]]
        expected.append(
            (
                doc_id,
                held_out,
                len(frequencies),
                np.count_nonzero(frequencies),
                train_counts.total(),
            )
        )
        base_scores[doc_id] = sum(
            math.log10((count + 0.1) / smoothed_total) for count in frequencies
        )
    assert to_multiset(scored.select(scored.columns[:5])) == to_multiset(expected)
    assert {row.doc_id: row.base_score for row in scored.collect()} == pytest.approx(
        base_scores
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(scored):
    rows_by_id = {row.doc_id: row for row in scored.collect()}
    assert rows_by_id[1000].perplexity < 2.5 < 50 < rows_by_id[1010].perplexity
    assert rows_by_id[1000].score > rows_by_id[1000].base_score
    assert all(-math.inf < row.score < 0 for row in rows_by_id.values())


def test_scores_do_not_depend_on_partitioning(spark, rows, scored):
    rescored_df = score_texts(
        documents(spark, rows[::-1], 5), col("doc_id") % 10 == 0, **SMALL_SHARDS
    )
    assert to_multiset(rescored_df) == to_multiset(scored)


def test_scores_match_closed_form_when_seating_is_deterministic(spark):
    priors = {
        "context_prior": PitmanYorPrior(0.5, 1.0),
        "parent_prior": PitmanYorPrior(0.5, 1.0),
    }
    docs_df = documents(spark, [(1, "a b"), (2, "b z")])
    scores = score_texts(
        docs_df, col("doc_id") == 2, burn_in=0, samples=1, **priors
    ).collect()
    unigram_prob = (0.5 + 2.5 / 4) / 4
    oov_prob = 2.5 / 4 / 4
    bigram_prob = (0.5 + 1.5 * unigram_prob) / 2
    assert {row.doc_id: 10**row.score for row in scores} == pytest.approx(
        {1: bigram_prob**3, 2: (0.75 * unigram_prob) * (0.75 * oov_prob) * unigram_prob}
    )
