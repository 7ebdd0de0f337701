"""Text scoring with a hierarchical Pitman-Yor language model (Teh, 2006) of the whole corpus.

The model uses Chinese restaurant process terms: each context word is a restaurant, and the tokens
that follow it are customers seated at tables. Each table is in turn a customer of a parent
restaurant shared by all contexts, whose base distribution is uniform over the vocabulary plus one
unknown word. A Gibbs sweep samples the table counts of every bigram, in parallel over bigram
shards, and then those of the parent, over word shards. A token's probability is its mean
predictive probability over the sweeps after burn-in.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hourledger.llm.arrays import lengths_to_offsets, row_sums
from hourledger.llm.bigram_counts import (
    BUNDLE_SCHEMA,
    BigramCounts,
    build_responses,
    extract_block_pairs,
    count_bigrams,
    flat_map_rows,
    word_ids,
    write_blocks,
)
from hourledger.llm.bundles import (
    LARGE_CELL_WRITE_OPTIONS,
    bundle_by_key,
    single_row_table,
    spread,
    unbundle,
    unpack,
)
from hourledger.llm.seating import PitmanYorPrior, sample_tables
from hourledger.llm.text import doc_id, sanitize_text
from hourledger.llm.workspace import leaves_only_result
from hourledger.scratch import materialize, short_lived, create_scratch_folder

BLOCK_BYTES = 12 << 20

# Number of tokens per word shard and per bigram shard.
SHARD_TOKENS = 2_000_000

CONTEXT_PRIOR = PitmanYorPrior(discount=0.85, strength=10.0)
PARENT_PRIOR = PitmanYorPrior(discount=0.6, strength=10.0)

# Table counts for each word as a context (`own`) and as the next word in any context (`served`).
_TABLE_COUNTS_SCHEMA = (
    "shard bigint, size bigint, sender bigint, places binary, own binary, served binary"
)
_NO_SENDER = -1

# Per-word state after a sweep: its context's table count and its parent customer and table counts.
_WORD_STATE = ("own", "served", "parent_tables")


class _ModelParams(NamedTuple):
    """Hyperparameters and corpus statistics needed by every task."""

    context: PitmanYorPrior
    parent: PitmanYorPrior
    shards: int
    train_tokens: int
    train_types: int
    smoothing: float
    seed: int

    def rng(self, sweep: int, step: int, shard: int = 0) -> np.random.Generator:
        """Return a seeded random generator that is reproducible across task retries."""
        return np.random.default_rng([self.seed, sweep, step, shard])


class _SamplerState(NamedTuple):
    """Sampler state after a sweep: the bigram shards, the word shards and the parent's totals."""

    sweep: int
    pairs: DataFrame
    words: DataFrame
    parent_customers: int
    parent_tables: int


@leaves_only_result
def score_texts(
    docs: DataFrame,
    held_out: Column | None = None,
    burn_in: int = 3,
    samples: int = 3,
    context_prior: PitmanYorPrior = CONTEXT_PRIOR,
    parent_prior: PitmanYorPrior = PARENT_PRIOR,
    smoothing: float = 0.1,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the full `text` of all rows that are not `held_out`, and score every row.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns
    `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (unigram log10 probability with additive `smoothing`), `score` (log10 probability
    under the model) and the model's `perplexity`. The result does not depend on partitioning.

    A null or empty text has only the end token, and long texts are not truncated. Identical texts
    get identical scores. Duplicate rows and rows with a null id are trained on and scored like any
    other. A null `held_out` is treated as false. Without training rows, every token is the unknown
    word and scores are 0. Empty input gives empty output. Other columns are ignored, regardless of
    their names.
    """
    if samples < 1:
        raise ValueError("at least one sample is needed")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)
    texts = docs.select(doc_id(), sanitize_text(), is_held_out.alias("held_out"))
    blocks = write_blocks(texts, block_bytes)

    # The counts and sampler states are deleted once the responses for all blocks are materialized.
    responses_dir = create_scratch_folder(docs.sparkSession, "answers")
    with short_lived():
        counts = count_bigrams(blocks, shard_tokens)
        sizes = (counts.shards, counts.train_tokens, counts.train_types)
        model = _ModelParams(context_prior, parent_prior, *sizes, smoothing, seed)
        singleton_counts = _singleton_table_counts(counts, model)
        chain = [None]
        for _ in range(burn_in + samples):
            chain.append(_run_gibbs_sweep(counts, singleton_counts, chain[-1], model))
        states = chain[-samples:]
        responses = _build_count_responses(counts, states, model)
        responses = materialize(
            responses, responses_dir, LARGE_CELL_WRITE_OPTIONS | {"compression": "zstd"}
        )

    return _score_texts(blocks, responses, states, model).withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _shuffle_table_counts(pair_shards: DataFrame, n_shards: int) -> DataFrame:
    """Route each bigram shard's `own` and `served` table counts to the word shards of its `ids`."""

    def partition_by_word_shard(row: dict) -> pa.Table:
        local_indices, shard = np.divmod(np.cumsum(unpack(row["ids"])), n_shards)
        order = np.argsort(shard, kind="stable")
        values = {name: unpack(row[name])[order] for name in ("own", "served")}
        return bundle_by_key(
            "shard",
            shard[order],
            sender=row["shard"],
            places=local_indices[order],
            **values,
        )

    return flat_map_rows(
        pair_shards.select("shard", "ids", "own", "served"),
        partition_by_word_shard,
        _TABLE_COUNTS_SCHEMA,
    )


def _sum_table_counts(
    table_counts: pa.Table, local_indices: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        name: np.bincount(local_indices, unbundle(table_counts[name])).astype(np.int64)
        for name in ("own", "served")
    }


def _singleton_table_counts(counts: BigramCounts, model: _ModelParams) -> DataFrame:
    """Aggregate per-word table counts for bigrams seen once, which always have one table."""

    def aggregate_shard(table_counts: pa.Table) -> pa.Table:
        sums = _sum_table_counts(table_counts, unbundle(table_counts["places"]))
        local_indices = np.arange(len(sums["own"]))
        shard = np.full(len(local_indices), table_counts["shard"][0].as_py())
        return bundle_by_key(
            "shard", shard, sender=_NO_SENDER, places=local_indices, **sums
        )

    singletons = counts.pairs.select("shard", "once_ids", "once_first", "once_second")
    table_counts = _shuffle_table_counts(
        singletons.toDF("shard", "ids", "own", "served"), model.shards
    )
    return materialize(
        table_counts.groupBy("shard").applyInArrow(
            aggregate_shard, _TABLE_COUNTS_SCHEMA
        )
    )


def _run_gibbs_sweep(
    counts: BigramCounts,
    singleton_counts: DataFrame,
    prev_state: _SamplerState | None,
    model: _ModelParams,
) -> _SamplerState:
    """Sample the context table counts given the parent, then the parent's given the contexts."""
    sweep = prev_state.sweep + 1 if prev_state else 0
    repeated_pairs = counts.pairs.select("shard", "ids", "firsts", "seconds", "repeats")
    pair_schema = "shard bigint, tables binary, ids binary, own binary, served binary"
    if prev_state:
        weights = _sample_weights(prev_state, model).groupBy("shard")
        pairs = (
            repeated_pairs.groupBy("shard")
            .cogroup(weights)
            .applyInArrow(
                lambda shard, shard_weights: _sample_pair_tables(
                    shard.to_pylist()[0], shard_weights, sweep, model
                ),
                pair_schema,
            )
        )
    else:
        pairs = flat_map_rows(
            repeated_pairs,
            lambda shard: _sample_pair_tables(shard, None, 0, model),
            pair_schema,
        )
    pairs = materialize(pairs, options=LARGE_CELL_WRITE_OPTIONS)

    prev_tables = prev_state.parent_tables if prev_state else model.train_types
    weight = model.parent.openness(prev_tables, model.rng(sweep, 0)) / (
        model.train_types + 1
    )
    words = materialize(
        _shuffle_table_counts(pairs, model.shards)
        .union(singleton_counts)
        .groupBy("shard")
        .applyInArrow(
            lambda table_counts: _sample_word_tables(
                table_counts, weight, sweep, model
            ),
            "shard bigint, own binary, served binary, parent_tables binary, senders binary,"
            " places binary, n_customers bigint, n_tables bigint",
        ),
        options=LARGE_CELL_WRITE_OPTIONS,
    )
    totals = words.select(F.sum("n_customers"), F.sum("n_tables")).first()
    return _SamplerState(sweep, pairs, words, totals[0] or 0, totals[1] or 0)


def _sample_pair_tables(
    shard: dict, weights: pa.Table | None, sweep: int, model: _ModelParams
) -> pa.Table:
    """Sample table counts for a shard's repeated bigrams, initialized to the expected power law."""
    first, second, customers = (
        unpack(shard[name]) for name in ("firsts", "seconds", "repeats")
    )
    if weights is None:
        tables = np.rint(customers**model.context.discount).astype(np.int64)
    else:
        weights = weights.sort_by("sender")
        request_order = np.argsort(
            np.cumsum(unpack(shard["ids"])) % model.shards, kind="stable"
        )
        new_table_weights, parent_probs = np.empty((2, len(request_order)))
        new_table_weights[request_order], parent_probs[request_order] = unbundle(
            weights["open"]
        ), unbundle(weights["parent"])
        rng = model.rng(sweep, 1, shard["shard"])
        pair_weights = new_table_weights[first] * parent_probs[second]
        tables = sample_tables(customers, pair_weights, model.context.discount, rng)
    n_words = max(first.max(initial=-1), second.max(initial=-1)) + 1
    context_tables, parent_customers = (
        np.bincount(word, tables, n_words).astype(np.int64) for word in (first, second)
    )
    return single_row_table(
        shard=shard["shard"],
        tables=tables,
        ids=shard["ids"],
        own=context_tables,
        served=parent_customers,
    )


def _sample_word_tables(
    table_counts: pa.Table, weight: float, sweep: int, model: _ModelParams
) -> pa.Table:
    """Sample a word shard's parent table counts, and record which bigram shards need each word."""
    shard = table_counts["shard"][0].as_py()
    local_indices = unbundle(table_counts["places"])
    sums = _sum_table_counts(table_counts, local_indices)
    senders = spread(table_counts, "sender")
    weights = np.full(len(sums["served"]), weight)
    rng = model.rng(sweep, 2, shard)
    tables = sample_tables(sums["served"], weights, model.parent.discount, rng)
    return single_row_table(
        shard=shard,
        **sums,
        parent_tables=tables,
        senders=senders[senders != _NO_SENDER],
        places=local_indices[senders != _NO_SENDER],
        n_customers=int(sums["served"].sum()),
        n_tables=int(tables.sum()),
    )


def _sample_weights(state: _SamplerState, model: _ModelParams) -> DataFrame:
    """Sample each context's new-table weight and the parent probabilities for the bigram shards."""
    sweep, (discount, strength) = state.sweep, model.parent
    base_mass = (strength + discount * state.parent_tables) / (model.train_types + 1)
    total_mass = strength + state.parent_customers

    def sample_shard(shard: dict) -> pa.Table:
        rng = model.rng(sweep, 3, shard["shard"])
        local_indices = unpack(shard["places"])
        context_tables, parent_customers, parent_tables = (
            unpack(shard[name]) for name in _WORD_STATE
        )
        weights = {
            "open": model.context.openness(context_tables, rng),
            "parent": rng.gamma(parent_customers - discount * parent_tables + base_mass)
            / total_mass,
        }
        values = {
            name: pa.array(x[local_indices].astype(np.float32))
            for name, x in weights.items()
        }
        return bundle_by_key(
            "shard", unpack(shard["senders"]), sender=shard["shard"], **values
        )

    schema = "shard bigint, size bigint, sender bigint, open array<float>, parent array<float>"
    return flat_map_rows(state.words, sample_shard, schema)


def _build_count_responses(
    counts: BigramCounts, states: list[_SamplerState], model: _ModelParams
) -> DataFrame:
    """Build each block's response bundles: the frequencies and table counts of its n-grams."""

    def build_word_responses(shard: pa.Table, shard_states: pa.Table) -> pa.Table:
        (row,) = shard.to_pylist()
        values = {
            f"{name}_{state['sweep']}": unpack(state[name])
            for state in shard_states.to_pylist()
            for name in _WORD_STATE
        }
        return build_responses(
            row, ids=word_ids(row, model.shards), counts=unpack(row["counts"]), **values
        )

    def build_pair_responses(shard: pa.Table, shard_states: pa.Table) -> pa.Table:
        (row,) = shard.to_pylist()
        customers = unpack(row["counts"])
        tables = np.minimum(customers, 1) * len(shard_states)
        tables[customers > 1] = sum(map(unpack, shard_states["tables"].to_pylist()))
        return build_responses(row, pair_counts=customers, pair_tables=tables)

    word_states = (
        state.words.select("shard", lit(state.sweep).alias("sweep"), *_WORD_STATE)
        for state in states
    )
    state_schema = ", ".join(
        f"{name}_{state.sweep} binary" for state in states for name in _WORD_STATE
    )
    word_responses = (
        counts.words.groupBy("shard")
        .cogroup(reduce(DataFrame.union, word_states).groupBy("shard"))
        .applyInArrow(
            build_word_responses,
            f"{BUNDLE_SCHEMA}, ids binary, counts binary, {state_schema}",
        )
    )
    pair_states = (state.pairs.select("shard", "tables") for state in states)
    pair_responses = (
        counts.pairs.select("shard", "blocks", "sizes", "asked", "counts")
        .groupBy("shard")
        .cogroup(reduce(DataFrame.union, pair_states).groupBy("shard"))
        .applyInArrow(
            build_pair_responses,
            f"{BUNDLE_SCHEMA}, pair_counts binary, pair_tables binary",
        )
    )
    return word_responses.unionByName(pair_responses, allowMissingColumns=True)


def _score_texts(
    blocks: DataFrame,
    responses: DataFrame,
    states: list[_SamplerState],
    model: _ModelParams,
) -> DataFrame:
    """Score the texts in each block using that block's count responses."""
    totals_by_sweep = {
        state.sweep: (state.parent_customers, state.parent_tables) for state in states
    }
    return (
        blocks.select("block", "doc_ids", "held_out", "lengths", "tokens")
        .groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(
            lambda block, block_responses: _score_block(
                block.to_pylist()[0], block_responses, totals_by_sweep, model
            ),
            "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint,"
            " train_tokens bigint, base_score double, score double",
        )
    )


def _score_block(
    block: dict,
    responses: pa.Table,
    totals_by_sweep: dict[int, tuple[int, int]],
    model: _ModelParams,
) -> pa.Table:
    word_responses = responses.filter(responses["ids"].is_valid()).sort_by("shard")
    pair_responses = responses.filter(responses["ids"].is_null()).sort_by("shard")
    tokens = unpack(block["tokens"])
    counts = unbundle(word_responses["counts"])
    pairs = extract_block_pairs(tokens, unbundle(word_responses["ids"]), model.shards)

    # A bigram's probability is linear in its table count, so the mean can be used for each sample.
    # Every word is followed by a token, so its frequency is also its context's customer count.
    customers = unbundle(pair_responses["pair_counts"])
    context_customers = counts[pairs.first]
    mean_tables = unbundle(pair_responses["pair_tables"]) / len(totals_by_sweep)
    prob_sums = np.zeros(len(customers))
    for sweep, parent_totals in totals_by_sweep.items():
        context_tables, *parent_counts = (
            unbundle(word_responses[f"{name}_{sweep}"]) for name in _WORD_STATE
        )
        parent_probs = model.parent.predict(
            *parent_counts, *parent_totals, 1 / (model.train_types + 1)
        )
        prob_sums += model.context.predict(
            customers,
            mean_tables,
            context_customers,
            context_tables[pairs.first],
            parent_probs[pairs.second],
        )

    lengths = unpack(block["lengths"])
    offsets = lengths_to_offsets(lengths)
    smoothed_total = model.train_tokens + model.smoothing * (model.train_types + 1)
    unigram_log_probs = np.log10((counts + model.smoothing) / smoothed_total)
    return pa.table(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": unpack(block["held_out"]) > 0,
            "n_tokens": lengths,
            "n_known": row_sums((counts > 0)[tokens], offsets),
            "train_tokens": np.full(len(lengths), model.train_tokens),
            "base_score": row_sums(unigram_log_probs[tokens], offsets),
            "score": row_sums(
                np.log10(prob_sums / len(totals_by_sweep))[pairs.of_token], offsets
            ),
        }
    )
