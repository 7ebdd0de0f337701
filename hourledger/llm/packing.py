"""Packing of tokenised documents into fixed-capacity training sequences with little padding.

Uses the sum-of-squares heuristic (Csirik et al., "On the sum-of-squares algorithm for bin packing",
2006): count the open sequences by gap (remaining capacity), and place each piece so as to minimise
the sum of the squared counts. This keeps gaps of all sizes available for later pieces.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from hourledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    list_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from hourledger.llm.text import doc_id, iter_text_blocks, sanitize_text
from hourledger.llm.vocabulary import Ranks, split_matches
from hourledger.llm.workspace import leaves_only_result
from hourledger.scratch import materialize

SEQUENCE_CAPACITY = 2048

# Target number of pieces per shard. Shards are packed independently and sized to fit in one task.
SHARD_PIECES = 100_000

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def tokenize_and_split(
    docs: DataFrame, ranks: Ranks, capacity: int = SEQUENCE_CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenise each full `text`, append `eos_id`, and split documents longer than `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). Only a document's first piece can be shorter than `capacity`.

    A null or empty text produces one piece containing only `eos_id`. Special-token strings are
    encoded as ordinary text. Duplicate rows and rows with a null id are processed normally. Other
    columns are ignored, regardless of name. Empty input produces empty output.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use tiktoken only for BPE merges, as its pre-tokeniser overflows on long runs of spaces.
        encoding = tiktoken.Encoding(
            "words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        for block in iter_text_blocks(batches):
            yield _split_into_pieces(
                block["doc_id"], _tokenize(block["text"], encoding), capacity, eos_id
            )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


@leaves_only_result
def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    `pieces` must have `doc_id`, `piece` and `length`. All columns are preserved, except that an
    existing `sequence_id` or `offset` is replaced. Every row is assigned once, including
    duplicates; empty input produces empty output. Pieces of equal length are processed in id order,
    and ties between sequences go to the fullest. A length that is null or outside 1 to `capacity`
    raises an error.
    """
    nested_df = pieces.drop("sequence_id", "offset").select(struct("*").alias("whole"))
    indexed_df = materialize(nested_df.withColumn("row", monotonically_increasing_id()))
    num_shards = max(1, -(-indexed_df.count() // shard_pieces))

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        lengths = table["length"].fill_null(0).to_numpy()
        if lengths.min() < 1 or lengths.max() > capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        sequence_ids = pack_lengths(lengths, capacity)
        return pa.table(
            {
                "row": table["row"],
                "sequence_id": sequence_ids * num_shards + key[0].as_py(),
                "offset": _offsets(sequence_ids, lengths),
            }
        )

    # Fall back to the row id when `doc_id` is null, so that null ids do not skew one shard.
    shard_hash = xxhash64(coalesce("doc_id", "row"), "piece", "length")
    assignments_df = (
        indexed_df.select("row", "whole.doc_id", "whole.piece", "whole.length")
        .withColumn("shard", pmod(shard_hash, lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    return indexed_df.join(assignments_df, "row").select(
        "whole.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and collect the `doc_ids` and `offsets` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            array_join(col("pieces.ids").cast("array<string>"), "")
            .cast("binary")
            .alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length, in order, a zero-based sequence id using the sum-of-squares heuristic."""
    open_count = np.zeros(capacity + 1, np.int64)
    open_by_gap = defaultdict(list)
    sequence_ids = np.empty(len(lengths), np.int64)
    next_id = 0
    for i, length in enumerate(lengths.tolist()):
        # Change in the sum of squares for each resulting gap. The last entry opens a new sequence.
        source_counts = open_count[length:]
        target_counts = open_count[: capacity - length + 1]
        delta = np.where(source_counts > 0, 1 - 2 * source_counts, 4 * len(lengths))
        delta[-1] = 0
        delta[1:] += 2 * target_counts[1:] + 1
        gap = int(delta.argmin())
        if gap + length == capacity:
            sequence_ids[i], next_id = next_id, next_id + 1
        else:
            sequence_ids[i] = open_by_gap[gap + length].pop()
            open_count[gap + length] -= 1
        if gap:
            open_by_gap[gap].append(sequence_ids[i])
            open_count[gap] += 1
    return sequence_ids


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Pack by sum of squares, then recursively repack the emptier half of the open sequences.

    The heuristic reserves gaps that are still unfilled when the input ends. Each pass leaves fewer.
    """
    sequence_ids = pack_sum_of_squares(lengths, capacity)
    token_counts = np.bincount(sequence_ids, lengths)
    emptiest = np.argsort(token_counts, kind="stable")[
        : np.count_nonzero(token_counts < capacity) // 2
    ]
    if len(emptiest) > 1:
        repack_mask = np.isin(sequence_ids, emptiest)
        repacked = pack_lengths(lengths[repack_mask], capacity)
        if repacked.max() < len(emptiest):
            sequence_ids[repack_mask] = emptiest[repacked]
    return np.unique(sequence_ids, return_inverse=True)[1]


def _offsets(sequence_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(sequence_ids, kind="stable")
    starts = lengths_to_offsets(lengths[order])[:-1]
    offsets = np.empty_like(starts)
    offsets[order] = (
        starts - starts[np.searchsorted(sequence_ids[order], sequence_ids[order])]
    )
    return offsets


def _tokenize(texts: pa.Array, encoding: tiktoken.Encoding) -> pa.ListArray:
    """Return the token ids of each text, encoding each distinct word only once."""
    words = split_matches(texts)
    token_ids, bounds = [], [0]
    for word in words.distinct.view(pa.string()).to_numpy(zero_copy_only=False):
        token_ids += encoding.encode_ordinary(word)
        bounds.append(len(token_ids))
    return words.spelled(to_list_array(np.array(token_ids, "<u4"), bounds))


def _split_into_pieces(
    doc_ids: pa.Array, doc_tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    bounds = list_offsets(doc_tokens)
    token_ids = np.insert(flatten_lists(doc_tokens), bounds[1:], eos_id)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(piece_counts))
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(token_ids, lengths_to_offsets(end - start)),
        }
    )
