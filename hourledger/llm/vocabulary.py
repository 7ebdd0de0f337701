"""Byte-level BPE vocabulary loading and text pre-tokenization."""

from __future__ import annotations

import base64
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from hourledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    list_offsets,
    concat_ranges,
)
from hourledger.llm.text import (
    TokenizedTexts,
    to_string_array,
    dictionary_encode_words,
    regex_match_mask,
    text_bytes,
)

# Matches contractions; letters, digits or symbols with an optional leading space; then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Ranks = dict[bytes, int]


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a file's path in `directory`, defaulting to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(directory, name)


def read_rank_file(path: str | Path) -> Ranks:
    """Load token ranks from a `.tiktoken` file, with one base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_tokenizer_json(path: str | Path) -> Ranks:
    """Load token ranks from a `tokenizers` byte-level BPE file, excluding special tokens.

    Raises:
        ValueError: If merging by these ranks would not reproduce the tokenizer's output.
    """
    tokenizer = json.loads(Path(path).read_text(encoding="utf-8"))
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
        or tokenizer["normalizer"]
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        raise ValueError(f"the ids of {path} do not rise in the order of its merges")

    # The file stores printable bytes as is, and maps space and the rest to code points from 256 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    tokens = [token for token in model["vocab"] if len(token) == 1] + merged_tokens
    return {
        token.translate(byte_decoder).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }


def split_matches(
    texts: pa.Array, mergeable_pairs: np.ndarray | None = None
) -> TokenizedTexts:
    """Pre-tokenize texts into their `SPLIT_PATTERN` matches, as bytes.

    If a `mergeable_pairs` lookup table is given, also split between bytes that cannot be merged.
    """
    chunks = split_chunks(texts)
    data, chunk_offsets = text_bytes(chunks.distinct)
    is_boundary = np.zeros(len(data) + 1, bool)
    if mergeable_pairs is not None:
        is_boundary[1:-1] = ~mergeable_pairs[data[:-1], data[1:]]
    is_boundary[chunk_offsets] = True

    # Most chunks are a single alphabetic word, so only run the split pattern on the rest.
    is_mixed = ~regex_match_mask(chunks.distinct, r"^ ?\pL+$")
    mixed_chunks = chunks.distinct.filter(is_mixed).to_numpy(zero_copy_only=False)
    matches = chain.from_iterable(
        map(regex.compile(SPLIT_PATTERN).findall, mixed_chunks)
    )
    _, match_offsets = text_bytes(pa.array(list(matches), pa.string()))
    mixed_positions = concat_ranges(
        chunk_offsets[:-1][is_mixed], np.diff(chunk_offsets)[is_mixed]
    )
    is_boundary[mixed_positions[match_offsets[:-1]]] = True

    boundaries = np.flatnonzero(is_boundary)
    words = dictionary_encode_words(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, chunk_offsets)
    )
    word_indices = chunks.spelled(to_list_array(words.index, words.bounds))
    return TokenizedTexts(
        words.distinct, flatten_lists(word_indices), list_offsets(word_indices)
    )


def split_chunks(texts: pa.Array) -> TokenizedTexts:
    """Split texts into chunks that `SPLIT_PATTERN` can be applied to independently.

    No match contains whitespace after a non-whitespace character, or a non-letter after a letter.
    Texts are split at these boundaries wherever they can be detected from ASCII characters or
    characters in the range U+00C0 to U+07FF.
    """
    data, offsets = text_bytes(texts)
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = is_visible_char_end[:-1] & is_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode_words(
        to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )
