"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Spark folds the ranked merges over each word's byte array, looking up pairs in a literal map. The
most frequent words in the corpus are encoded once and broadcast; every other distinct word is
encoded once per block of documents. Documents are then assembled from their encoded words within
each partition, so no text is shuffled and no word or source can cause skew. Python only splits
the texts into words.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    concat,
    flatten,
    from_json,
    inline,
    lit,
    log2,
    octet_length,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hourledger.llm.arrays import to_list_array
from hourledger.llm.text import (
    TokenizedTexts,
    doc_id,
    iter_text_blocks,
    text_bytes,
    sanitize_text,
)
from hourledger.llm.vocabulary import Ranks, split_matches
from hourledger.scratch import materialize, short_lived

Batches = Iterator[pa.RecordBatch]

# Limits on the number and byte length of the frequent words that are pre-encoded, which bound the
# broadcast size. They only affect performance; the token ids do not depend on them.
MAX_COMMON_WORDS = 600_000
_COMMON_WORD_BYTES = 32

# Approximate text size per block, limited because each block is encoded as a single row.
_BLOCK_BYTES = 4 << 20

# Each part of a word is packed into one integer: the rank of its merge with the next part in the
# high bits, and its token id in the low bits.
_ID_BITS = 32
_NO_MERGE = 2**31 - 1

# Sentinel placed before a word's parts once no merges remain.
_FINISHED = -1

# Words with more parts than this merge all occurrences of their best pair in one step.
_LONG_WORD = 64

_BLOCK_SCHEMA = (
    "doc_ids array<bigint>, texts array<array<int>>, known array<array<int>>,"
    " rare array<array<int>>"
)


def encode(
    docs: DataFrame, ranks: Ranks, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return the `doc_id` and token `ids` of each row's full `text`, without special tokens.

    Produces exactly one row per input row, including duplicates and rows with a null id. A null or
    empty text has no token ids, and text and word lengths are unlimited. If the best pair occurs
    more than once, the leftmost merges first. Other columns are ignored, regardless of name.
    """
    encode_word = make_word_encoder(ranks)
    joinable = _joinable_bytes(ranks)
    texts = docs.select(doc_id(), sanitize_text())
    common_words = _encode_common_words(texts, joinable, encode_word, max_common_words)
    common_words_bc = docs.sparkSession.sparkContext.broadcast(common_words)

    def pretokenize(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            yield _build_word_block(
                block["doc_id"],
                split_matches(block["text"], joinable),
                common_words_bc.value,
            )

    def assemble_documents(encoded_words: Column) -> Column:
        def build_document(document_id: Column, word_indices: Column) -> Column:
            ids = flatten(transform(word_indices, lambda index: encoded_words[index]))
            return struct(document_id.alias("doc_id"), ids.alias("ids"))

        return zip_with("doc_ids", "texts", build_document)

    encoded_words = concat("known", transform("rare", encode_word))
    return texts.mapInArrow(pretokenize, _BLOCK_SCHEMA).select(
        inline(_let(encoded_words, assemble_documents))
    )


def make_word_encoder(ranks: Ranks) -> Callable[[Column], Column]:
    """Return a column function that encodes a word's array of byte values as token ids."""
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
    byte_ids = _large_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<int>"
    )
    # Pad both ends with a sentinel id that never merges, so that every part has neighbours.
    sentinel_id = max(ranks.values()) + 1
    rank_map = _rank_map(ranks, sentinel_id)
    padding = array(lit(sentinel_id))

    def apply_merges(word: Column, merge_ranks: Column) -> Column:
        def merge_step(parts: Column, _byte: Column) -> Column:
            merged = _let(
                array_min(parts),
                lambda best_part: _merge_best_pair(parts, best_part, merge_ranks),
            )
            return when(parts[0] == _FINISHED, parts).otherwise(merged)

        # A fold cannot exit early and copies the parts at every step. Steps are therefore grouped
        # into rounds that double in length, and a finished word skips the remaining rounds.
        def run_round(parts: Column, round_index: Column) -> Column:
            steps = F.slice(word, 1, (_LONG_WORD * F.pow(2, round_index)).cast("int"))
            return when(parts[0] == _FINISHED, parts).otherwise(
                aggregate(steps, parts, merge_step)
            )

        ids = concat(padding, transform(word, lambda byte: byte_ids[byte]), padding)
        return aggregate(
            sequence(lit(0), log2(size(word) / _LONG_WORD + 1).cast("int")),
            _let(ids, lambda ids: _ids_to_parts(ids, merge_ranks)),
            run_round,
            lambda parts: transform(F.slice(parts, 2, size(parts) - 2), _id),
        )

    return lambda word: _let(
        rank_map, lambda merge_ranks: apply_merges(word, merge_ranks)
    )


def decode(ids: Column, ranks: Ranks) -> Column:
    """Decode an array of token ids to bytes. Null input returns null."""
    pieces = {rank: piece for piece, rank in ranks.items()}
    return _concat_pieces(
        ids, [pieces.get(rank, b"") for rank in range(max(pieces) + 1)]
    )


def packed(ids: Column, ranks: Ranks) -> Column:
    """Serialize an array of token ids as little-endian 32-bit integers, as trainers expect."""
    return _concat_pieces(
        ids, [rank.to_bytes(4, "little") for rank in range(max(ranks.values()) + 1)]
    )


def _concat_pieces(ids: Column, pieces: list[bytes]) -> Column:
    """Concatenate the `pieces` indexed by `ids`."""
    base64_pieces = [base64.b64encode(piece).decode() for piece in pieces]
    # Casts between binary and string preserve bytes, and only strings can be joined in one pass.
    lookup = _large_literal(base64_pieces, "array<binary>").cast("array<string>")
    selected = _let(
        lookup, lambda lookup: transform(ids, lambda token_id: lookup[token_id])
    )
    return array_join(selected, "").cast("binary")


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large constant as a single expression that the optimizer parses once.

    Local relations embedded in the plan are evaluated before that, so repartition them first.
    """
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often it is referenced."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def _rank_map(ranks: Ranks, max_id: int) -> Column:
    """Build a lookup of merge ranks for token id pairs, indexed by `[left ^ right][left]`.

    Spark map lookups are linear scans, so the map is split into many small buckets.
    """
    buckets = [{} for _ in range(1 << max_id.bit_length())]
    for piece, rank in ranks.items():
        for split in range(1, len(piece)):
            left = ranks.get(piece[:split])
            right = ranks.get(piece[split:])
            if left is not None and right is not None:
                buckets[left ^ right][left] = rank
    maps = _large_literal(
        [bucket or None for bucket in buckets], "array<map<string,bigint>>"
    )
    return maps.cast("array<map<int,bigint>>")


def _pack_part(token_id: Column, next_id: Column, merge_ranks: Column) -> Column:
    rank = coalesce(merge_ranks[token_id.bitwiseXOR(next_id)][token_id], lit(_NO_MERGE))
    return shiftleft(rank, _ID_BITS).bitwiseOR(token_id)


def _id(part: Column) -> Column:
    return part.bitwiseAND(_NO_MERGE).cast("int")


def _rank(part: Column) -> Column:
    return shiftright(part, _ID_BITS).cast("int")


def _ids_to_parts(ids: Column, merge_ranks: Column) -> Column:
    next_ids = F.slice(ids, 2, size(ids))
    return zip_with(
        ids,
        next_ids,
        lambda token_id, next_id: _pack_part(token_id, next_id, merge_ranks),
    )


def _merge_best_pair(parts: Column, best_part: Column, merge_ranks: Column) -> Column:
    """Merge `best_part` with the next part, using the merge rank as the new token id."""

    def merge_at(position: Column) -> Column:
        prev_id = _id(parts[position - 2])
        next_id = _id(parts[position + 1])
        updated = array(
            _pack_part(prev_id, _rank(best_part), merge_ranks),
            _pack_part(_rank(best_part), next_id, merge_ranks),
        )
        suffix = F.slice(parts, position + 2, size(parts))
        return concat(F.slice(parts, 1, position - 2), updated, suffix)

    finished = concat(array(lit(_FINISHED)), F.slice(parts, 2, size(parts)))
    return (
        when(best_part >= _NO_MERGE << _ID_BITS, finished)
        .when(
            size(parts) > _LONG_WORD,
            _merge_all_occurrences(parts, best_part, merge_ranks),
        )
        .otherwise(_let(array_position(parts, best_part).cast("int"), merge_at))
    )


def _merge_all_occurrences(
    parts: Column, best_part: Column, merge_ranks: Column
) -> Column:
    """Merge all occurrences of the best pair from left to right, so long runs take few steps.

    This is equivalent to merging one at a time, since a trained piece ranks after its halves. Each
    part is marked to be merged (m), kept (k) or dropped (d) as the right half of a merge.
    """
    match_flags = transform(
        parts, lambda part: when(part == best_part, "m").otherwise("k")
    )
    actions = F.split(regexp_replace(array_join(match_flags, ""), "m.", "md"), "")
    ids = zip_with(
        parts,
        actions,
        lambda part, action: when(action == "m", _rank(best_part)).when(
            action == "k", _id(part)
        ),
    )
    return _let(array_compact(ids), lambda ids: _ids_to_parts(ids, merge_ranks))


def _joinable_bytes(ranks: Ranks) -> np.ndarray:
    """Return a boolean matrix of the byte pairs that are adjacent in some vocabulary piece.

    No merge can span any other pair, so splitting there does not change the token ids. This keeps
    the fold short for gibberish and for scripts written without spaces.
    """
    joinable = np.zeros((256, 256), bool)
    for pair in {pair for piece in ranks for pair in pairwise(piece)}:
        joinable[pair] = True
    return joinable


def _to_byte_arrays(words: pa.Array) -> pa.ListArray:
    data, offsets = text_bytes(words)
    return to_list_array(data.astype(np.int32), offsets)


def _encode_common_words(
    texts: DataFrame,
    joinable: np.ndarray,
    encode_word: Callable[[Column], Column],
    limit: int,
) -> pa.Table:
    """Encode up to `limit` of the most frequent words, returning a table of `word` and `ids`."""

    def count_words(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            words = split_matches(block["text"], joinable)
            yield pa.record_batch(
                {"word": words.distinct, "uses": np.bincount(words.index)}
            )

    def add_bytes_column(batches: Batches) -> Batches:
        return (
            batch.append_column("bytes", _to_byte_arrays(batch["word"]))
            for batch in batches
        )

    with short_lived():
        words = materialize(
            texts.mapInArrow(count_words, "word binary, uses bigint")
            .filter(octet_length("word") <= _COMMON_WORD_BYTES)
            .groupBy("word")
            .agg(ceil(4 * log2(F.sum("uses"))).alias("grade"))
            .filter("grade > 0")
        )
        bucket_sizes = dict(words.groupBy("grade").count().collect())
        top_buckets = [
            cutoff
            for cutoff in bucket_sizes
            if sum(n for bucket, n in bucket_sizes.items() if bucket >= cutoff) <= limit
        ]
        return (
            words.filter(col("grade").isin(top_buckets))
            .select("word")
            .mapInArrow(add_bytes_column, "word binary, bytes array<int>")
            .select("word", encode_word(col("bytes")).alias("ids"))
            .toArrow()
        )


def _build_word_block(
    doc_ids: pa.Array, words: TokenizedTexts, common_words: pa.Table
) -> pa.RecordBatch:
    """Build a block's row: `known` words as ids, `rare` words as bytes, `texts` as word indices."""
    match_indices = np.asarray(
        pc.index_in(common_words["word"], words.distinct).fill_null(-1)
    )
    known_indices = match_indices[match_indices >= 0]
    rare_indices = np.delete(np.arange(len(words.distinct)), known_indices)
    word_indices = np.argsort(np.concatenate([known_indices, rare_indices])).astype(
        np.int32
    )
    cells = {
        "doc_ids": doc_ids,
        "texts": to_list_array(word_indices[words.index], words.bounds),
        "known": common_words["ids"].filter(match_indices >= 0).combine_chunks(),
        "rare": _to_byte_arrays(words.distinct.take(rare_indices)),
    }
    return pa.record_batch(
        {name: to_list_array(cell, [0, len(cell)]) for name, cell in cells.items()}
    )
