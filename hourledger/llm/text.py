"""Word tokenisation for batches of texts, so that each distinct word is processed only once."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from hourledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    row_sums,
)

WHITESPACE = b" \t\n\v\f\r"

# A task processes about this much text at a time, which bounds its memory usage.
BLOCK_BYTES = 8 << 20


class TokenizedTexts(NamedTuple):
    """Texts as dictionary-encoded words: text `i` is `distinct[index[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` (one per distinct word) over the words of each text."""
        return row_sums(values[self.index], self.bounds)

    def spelled(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `lists` (one per distinct word) over the words of each text."""
        return gather_lists(lists, self.index, self.bounds)


def gather_lists(
    lists: pa.ListArray, index: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Look up each index of a ragged array in `lists` and concatenate the results per row."""
    gathered = lists.take(index)
    return to_list_array(gathered.flatten(), np.asarray(gathered.offsets)[bounds])


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null text with an empty string, and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit("")).alias("text")


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return col("doc_id").cast("bigint").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def block_spans(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, each up to about `block_bytes`.

    Unused Arrow memory is released after each slice, since workers are reused across tasks.
    """
    bounds = lengths_to_offsets(np.asarray(pc.binary_length(texts)) + 1)
    split_points = np.linspace(0, bounds[-1], -(-bounds[-1] // block_bytes) + 1)
    for start, end in pairwise(
        np.unique(np.searchsorted(bounds, split_points)).tolist()
    ):
        yield slice(start, end)
        pa.default_memory_pool().release_unused()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty blocks by the byte size of their `text` column."""
    for batch in batches:
        for span in block_spans(batch["text"], block_bytes):
            yield batch[span]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of the texts as a ragged array."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from ragged UTF-8 bytes; the inverse of `text_bytes`."""
    return to_binary_array(data, bounds).view(pa.string())


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map every byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def dictionary_encode_words(words: pa.Array, bounds: np.ndarray) -> TokenizedTexts:
    """Dictionary-encode a ragged array of words, storing each distinct word once."""
    encoded = words.dictionary_encode()
    return TokenizedTexts(encoded.dictionary, np.asarray(encoded.indices), bounds)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on ASCII `separators`, lowercasing ASCII letters if `lower` is set."""
    data, bounds = text_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    data = translate(data, table.lower() if lower else table)
    in_word = data != ord(" ")
    may_start = np.concatenate([[True], ~in_word])
    may_start[bounds] = True
    is_start = in_word & may_start[:-1]
    word_bytes = data[in_word]
    words = to_string_array(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    )
    return dictionary_encode_words(
        words, np.searchsorted(np.flatnonzero(is_start), bounds)
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across tasks."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def regex_match_mask(words: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the words that contain a match for the RE2 pattern."""
    return np.asarray(pc.match_substring_regex(words, pattern))
