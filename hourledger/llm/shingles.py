"""Per-document word shingles, ordered by document frequency.

Each block of documents pre-aggregates its shingle counts and sends each distinct shingle, with its
partial count, to a shard. The shard sums the counts and returns the shingle's rank. Posting lists
(which documents contain each shingle) stay grouped by block, so frequent shingles cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, octet_length

from hourledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mix_hash64,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from hourledger.llm.bundles import (
    bundle_by_key,
    single_row_table,
    hash_to_shard,
    spread,
    unbundle,
    unpack,
)
from hourledger.llm.text import (
    BLOCK_BYTES,
    doc_id,
    split_words,
    iter_text_blocks,
    sanitize_text,
    word_hashes,
)

# A token has the shingle's frequency class in its high bits and a unique id in its low bits.
_CLASS_BITS = 7
_NUMBER_BITS = 63 - _CLASS_BITS

# One row per block carries these fields through both shuffles; they are null in all other rows.
_POSTINGS_FIELDS = {
    "doc_ids": "array<bigint>",
    "holders": "binary",
    "holder_counts": "binary",
}


def shared_shingles(
    docs: DataFrame, width: int, min_shared: Fraction, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the `width`-word shingles that each row shares with other rows.

    Returns a unique `node` id, `doc_id`, the `size` of the row's full shingle set, and `shared`:
    one integer token for each shingle that also occurs in another row, sorted with rarer shingles
    first. `shared` is left empty if it would cover less than the fraction `min_shared` of the set.
    Shingles are identified by a 64-bit hash.
    """
    texts_df = docs.select(doc_id(), sanitize_text())
    num_shards = (
        1
        + (texts_df.select(F.sum(octet_length("text"))).first()[0] or 0) // block_bytes
    )

    def count_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, block_bytes):
            yield from _count_in_block(block, width, num_shards).to_batches()

    postings_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _POSTINGS_FIELDS.items()
    )
    header_schema = "shard bigint, size bigint, block bigint"
    # Sort so that a retried task produces the same blocks and node ids.
    return (
        texts_df.sortWithinPartitions("doc_id", "text")
        .withColumn("node", monotonically_increasing_id())
        .mapInArrow(
            count_in_blocks,
            f"{header_schema}, shingles array<bigint>, counts binary, {postings_schema}",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda table: _rank_shingles(table, num_shards),
            f"{header_schema}, answers binary, {postings_schema}",
        )
        .groupBy("block")
        .applyInArrow(
            lambda table: _build_shingle_sets(table, min_shared),
            "node bigint, doc_id bigint, size bigint, shared array<bigint>",
        )
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every shingle.

    A text with at least one word but fewer than `width` forms a single shingle.
    """
    words = split_words(texts)
    hashes = word_hashes(words.distinct)[words.index]
    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(counts))
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        word_hash = (
            hashes.take(starts + offset, mode="clip") * (lengths > offset)[doc_indices]
        )
        shingles = mix_hash64(shingles ^ word_hash)
    return shingles, doc_indices


def _count_in_block(block: pa.RecordBatch, width: int, num_shards: int) -> pa.Table:
    shingles, doc_indices = shingle_hashes(block["text"], width)
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = doc_indices[order]
    is_first = run_start_mask(shingles, doc_indices)
    shingles = shingles[is_first]
    doc_indices = doc_indices[is_first]
    starts = np.flatnonzero(run_start_mask(shingles))
    distinct = shingles[starts]
    counts = np.diff(starts, append=len(shingles))

    block_id = block["node"][0].as_py()
    partial_counts = bundle_by_key(
        "shard",
        hash_to_shard(distinct, num_shards),
        block=block_id,
        shingles=pa.array(distinct.view(np.int64)),
        counts=counts,
    )
    postings = single_row_table(
        shard=int(
            hash_to_shard(mix_hash64(np.array([block_id], np.uint64)), num_shards)[0]
        ),
        block=block_id,
        doc_ids=block["doc_id"],
        holders=doc_indices,
        holder_counts=counts,
    )
    return pa.concat_tables([partial_counts, postings], promote_options="default")


def _rank_shingles(table: pa.Table, num_shards: int) -> pa.Table:
    """Encode each shingle as its packed id and frequency class, or 0 if only one row contains it."""
    postings = table.filter(table["holders"].is_valid()).select(
        ["shard", "block", *_POSTINGS_FIELDS]
    )
    partial_counts = table.filter(table["holders"].is_null())
    shard = table["shard"][0].as_py()
    _, shingle_indices = np.unique(
        unbundle(partial_counts["shingles"]), return_inverse=True
    )
    doc_freq = np.bincount(shingle_indices, unbundle(partial_counts["counts"]))
    shingle_ids = np.cumsum(doc_freq > 1) * num_shards + shard
    codes = (shingle_ids << _CLASS_BITS | (2 * np.log2(doc_freq)).astype(np.int64)) * (
        doc_freq > 1
    )
    block_ids = spread(partial_counts, "block")
    codes_by_block = bundle_by_key(
        "block", block_ids, shard=shard, answers=codes[shingle_indices]
    )
    return pa.concat_tables([codes_by_block, postings], promote_options="default")


def _build_shingle_sets(table: pa.Table, min_shared: Fraction) -> pa.Table:
    (postings,) = table.filter(table["holders"].is_valid()).to_pylist()
    codes = unbundle(
        table.filter(table["holders"].is_null()).sort_by("shard")["answers"]
    )
    codes = np.repeat(codes, unpack(postings["holder_counts"]))
    doc_indices = unpack(postings["holders"])
    num_docs = len(postings["doc_ids"])

    sizes = np.bincount(doc_indices, minlength=num_docs)
    shared_counts = np.bincount(doc_indices[codes > 0], minlength=num_docs)
    shared_counts[
        shared_counts * min_shared.denominator < sizes * min_shared.numerator
    ] = 0
    keep_mask = (codes > 0) & (shared_counts > 0)[doc_indices]
    codes = codes[keep_mask]
    doc_indices = doc_indices[keep_mask]
    tokens = codes % (1 << _CLASS_BITS) << _NUMBER_BITS | codes >> _CLASS_BITS
    return pa.table(
        {
            "node": postings["block"] + np.arange(num_docs),
            "doc_id": pa.array(postings["doc_ids"], pa.int64()),
            "size": sizes,
            "shared": to_list_array(
                tokens[np.lexsort([tokens, doc_indices])],
                lengths_to_offsets(shared_counts),
            ),
        }
    )
