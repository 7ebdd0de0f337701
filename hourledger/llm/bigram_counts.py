"""Compute unigram and bigram counts for a corpus, partitioned into shards of bounded size.

Documents are grouped into blocks. Each block sends one request per distinct word, and later per
distinct bigram, to the owning shard, so a hot word costs one entry per block. Bigrams are
hash-partitioned on both words to avoid skew from hot contexts. Each shard indexes the requests it
receives so it can later respond to every block in request order. Only totals are broadcast or
collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from hourledger.llm.arrays import mix_hash64
from hourledger.llm.bundles import (
    LARGE_CELL_WRITE_OPTIONS,
    bundle_by_key,
    single_row_table,
    hash_to_shard,
    compress_bytes,
    unbundle,
    unpack,
    decompress_bytes,
)
from hourledger.llm.text import split_words, iter_text_blocks, word_hashes
from hourledger.scratch import materialize

Batches = Iterator[pa.RecordBatch]

# End-of-text token, also the context of a text's first word. It cannot collide, as no word is empty.
_END = ""

BUNDLE_SCHEMA = "shard bigint, size bigint, block bigint"

_REQUESTERS_SCHEMA = "shard bigint, blocks binary, sizes binary, asked binary"


class BigramCounts(NamedTuple):
    """Sharded word and bigram count tables with packed array columns, plus training totals.

    A word's ID is `index * shards + shard`, where `index` is its position within the shard.

    Attributes:
        words: One row per `shard`, with training `counts` by word index and the request index.
        pairs: One row per `shard`, with bigram training `counts` and the request index.
            `once_first` and `once_second` count the singleton bigrams that each word in `once_ids`
            starts and ends. Repeated bigrams are stored as `firsts` and `seconds`, which index into
            `ids`, with their counts in `repeats`. Both ID lists are sorted and delta-encoded.
    """

    words: DataFrame
    pairs: DataFrame
    shards: int
    train_tokens: int
    train_types: int


class BlockPairs(NamedTuple):
    """A block's distinct bigrams in request order, and the index of the bigram ending at each token."""

    shard: np.ndarray
    first: np.ndarray
    second: np.ndarray
    of_token: np.ndarray


def write_blocks(texts_df: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows of `doc_id`, `text` and `held_out`, and materialize one packed row per block.

    Each `block` holds the `doc_ids`, `held_out` flags and `lengths` of its texts, their `tokens` as
    indices into the block vocabulary `words`, and the training `counts` of those words.
    """

    def build_blocks(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, block_bytes):
            yield from _build_block(block).to_batches()

    return _write(
        texts_df.withColumn("row", monotonically_increasing_id()).mapInArrow(
            build_blocks,
            "block bigint, doc_ids array<bigint>, held_out binary, lengths binary, tokens binary,"
            " words binary, counts binary, n_tokens bigint",
        )
    )


def count_bigrams(blocks_df: DataFrame, tokens_per_shard: int) -> BigramCounts:
    """Count words and bigrams in the output of `write_blocks`.

    Held-out texts generate lookup requests but do not contribute to the counts.
    """
    num_shards = (
        1 + (blocks_df.select(F.sum("n_tokens")).first()[0] or 0) // tokens_per_shard
    )

    word_counts_df = _write(
        flat_map_rows(
            blocks_df.select("block", "words", "counts"),
            lambda block: _build_word_requests(block, num_shards),
            f"{BUNDLE_SCHEMA}, words array<string>, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            _count_words,
            f"{_REQUESTERS_SCHEMA}, counts binary, n_tokens bigint, n_types bigint",
        )
    )
    totals = word_counts_df.select(F.sum("n_tokens"), F.sum("n_types")).first()

    word_ids_df = flat_map_rows(
        word_counts_df,
        lambda shard: build_responses(shard, ids=word_ids(shard, num_shards)),
        "block bigint, size bigint, shard bigint, ids binary",
    )
    pair_counts_df = _write(
        blocks_df.select("block", "held_out", "lengths", "tokens")
        .groupBy("block")
        .cogroup(word_ids_df.groupBy("block"))
        .applyInArrow(
            lambda block, responses: _build_pair_requests(
                block.to_pylist()[0], responses, num_shards
            ),
            f"{BUNDLE_SCHEMA}, firsts binary, seconds binary, counts binary",
        )
        .groupBy("shard")
        .applyInArrow(
            _count_pairs,
            f"{_REQUESTERS_SCHEMA}, counts binary, once_ids binary, once_first binary, once_second binary,"
            " ids binary, firsts binary, seconds binary, repeats binary",
        )
    )
    return BigramCounts(
        word_counts_df, pair_counts_df, num_shards, totals[0] or 0, totals[1] or 0
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], pa.Table], schema: str
) -> DataFrame:
    """Apply `func` to each block or shard row and concatenate the resulting tables."""

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(batch.slice(row_index, 1).to_pylist()[0]).to_batches()

    return df.mapInArrow(map_batches, schema)


def word_ids(shard: dict, num_shards: int) -> np.ndarray:
    """Return the global IDs of a shard's words."""
    return np.arange(len(unpack(shard["counts"]))) * num_shards + shard["shard"]


def build_responses(shard: dict, **values: np.ndarray) -> pa.Table:
    """Bundle, by block, the values of the words or bigrams that each block requested from this shard."""
    block_ids = np.repeat(unpack(shard["blocks"]), unpack(shard["sizes"]))
    requested_indices = np.cumsum(unpack(shard["asked"])) % len(
        next(iter(values.values()))
    )
    requested_values = {
        name: column[requested_indices] for name, column in values.items()
    }
    return bundle_by_key("block", block_ids, shard=shard["shard"], **requested_values)


def extract_block_pairs(
    tokens: np.ndarray, ids: np.ndarray, num_shards: int
) -> BlockPairs:
    """Extract a block's distinct bigrams, sorted by shard and then by word ID.

    `ids` maps the block vocabulary indices in `tokens` to global word IDs.
    """
    id_order = np.argsort(ids)
    token_ranks = _invert_permutation(id_order)[tokens]
    keys, pair_indices = np.unique(
        np.roll(token_ranks, 1) * len(ids) + token_ranks, return_inverse=True
    )
    first, second = (
        id_order[rank].astype(np.int32) for rank in np.divmod(keys, len(ids))
    )
    hashes = mix_hash64(ids.astype(np.uint64) + np.uint64(1))
    shard = hash_to_shard(
        mix_hash64(mix_hash64(hashes[first]) ^ hashes[second]), num_shards
    )
    order = np.argsort(shard.astype(np.min_scalar_type(num_shards)), kind="stable")
    return BlockPairs(
        shard[order],
        first[order],
        second[order],
        _invert_permutation(order)[pair_indices],
    )


def _write(df: DataFrame) -> DataFrame:
    return materialize(df, options=LARGE_CELL_WRITE_OPTIONS)


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(permutation), np.int64)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _index_requesters(
    questions: pa.Table, requested_indices: np.ndarray, num_entries: int
) -> dict:
    """Build the request index that `build_responses` uses to map blocks to their requested entries."""
    return {
        "shard": questions["shard"][0].as_py(),
        "blocks": questions["block"].to_numpy(),
        "sizes": questions["size"].to_numpy(),
        "asked": np.diff(requested_indices, prepend=0) % num_entries,
    }


def _build_block(batch: pa.RecordBatch) -> pa.Table:
    """Build a block's row. Its vocabulary is sorted by hash, and therefore also by shard."""
    words = split_words(batch["text"])
    vocab = pa.concat_arrays([words.distinct, pa.array([_END])])
    hash_order = np.argsort(word_hashes(vocab))
    tokens = _invert_permutation(hash_order)[
        np.insert(words.index, words.bounds[1:], len(words.distinct))
    ]
    lengths = np.diff(words.bounds) + 1
    held_out = np.asarray(batch["held_out"])
    return single_row_table(
        block=batch["row"][0].as_py(),
        doc_ids=batch["doc_id"],
        held_out=held_out,
        lengths=lengths,
        tokens=tokens,
        words=compress_bytes(
            " ".join(vocab.take(hash_order).to_numpy(zero_copy_only=False)).encode()
        ),
        counts=np.bincount(tokens[np.repeat(~held_out, lengths)], minlength=len(vocab)),
        n_tokens=len(tokens),
    )


def _build_word_requests(block: dict, num_shards: int) -> pa.Table:
    words = pc.split_pattern(
        pa.array([decompress_bytes(block["words"])], pa.string()), " "
    ).flatten()
    shard = hash_to_shard(word_hashes(words), num_shards)
    counts = unpack(block["counts"])
    return bundle_by_key(
        "shard", shard, block=block["block"], words=words, counts=counts
    )


def _count_words(questions: pa.Table) -> pa.Table:
    """Aggregate a shard's word counts into one row. Frequent words get lower indices, so shorter IDs."""
    words = pc.list_flatten(questions["words"]).combine_chunks().dictionary_encode()
    counts = np.bincount(words.indices, unbundle(questions["counts"])).astype(np.int64)
    word_counts = pa.table({"count": counts, "word": words.dictionary})
    order = np.asarray(
        pc.sort_indices(word_counts, [("count", "descending"), ("word", "ascending")])
    )
    return single_row_table(
        **_index_requesters(
            questions, _invert_permutation(order)[np.asarray(words.indices)], len(order)
        ),
        counts=counts[order],
        n_tokens=int(counts.sum()),
        n_types=int(np.count_nonzero(counts)),
    )


def _build_pair_requests(block: dict, responses: pa.Table, num_shards: int) -> pa.Table:
    ids = unbundle(responses.sort_by("shard")["ids"])
    pairs = extract_block_pairs(unpack(block["tokens"]), ids, num_shards)
    is_training = np.repeat(unpack(block["held_out"]) == 0, unpack(block["lengths"]))
    return bundle_by_key(
        "shard",
        pairs.shard,
        block=block["block"],
        firsts=ids[pairs.first],
        seconds=ids[pairs.second],
        counts=np.bincount(pairs.of_token[is_training], minlength=len(pairs.shard)),
    )


def _factorize(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct values of both arrays, and each array encoded as indices into them."""
    encoded = pa.array(np.concatenate([first, second])).dictionary_encode()
    order = np.argsort(encoded.dictionary)
    codes = _invert_permutation(order)[np.asarray(encoded.indices)]
    return (
        np.asarray(encoded.dictionary)[order],
        codes[: len(first)],
        codes[len(first) :],
    )


def _count_pairs(questions: pa.Table) -> pa.Table:
    ids, first, second = _factorize(
        unbundle(questions["firsts"]), unbundle(questions["seconds"])
    )
    keys, requested_indices = np.unique(first * len(ids) + second, return_inverse=True)
    counts = np.bincount(requested_indices, unbundle(questions["counts"])).astype(
        np.int64
    )
    first, second = np.divmod(keys, len(ids))
    repeated_pair_words, firsts, seconds = _factorize(
        first[counts > 1], second[counts > 1]
    )
    return single_row_table(
        **_index_requesters(questions, requested_indices, len(keys)),
        counts=counts,
        once_ids=np.diff(ids, prepend=0),
        once_first=np.bincount(first[counts == 1], minlength=len(ids)),
        once_second=np.bincount(second[counts == 1], minlength=len(ids)),
        ids=np.diff(ids[repeated_pair_words], prepend=0),
        firsts=firsts,
        seconds=seconds,
        repeats=counts[counts > 1],
    )
