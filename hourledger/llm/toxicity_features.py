"""Dense text features for toxicity classification."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hourledger.llm.arrays import offsets_to_row_indices, row_sums
from hourledger.llm.text import (
    to_string_array,
    regex_match_mask,
    split_words,
    text_bytes,
    translate,
)

# Terms are whole words plus prefix stems of these lengths, which match forms unseen in training.
_STEM_LENGTHS = (4, 5, 6)

# Minimum strengths for likely, strong and certain terms. A term counts in every tier it reaches.
LEXICON_THRESHOLDS = (1, 3, 12)

# Second-person words in English, German, French and Spanish.
_SECOND_PERSON = (
    "you your yours yourself you're u ur "
    "du dich dir dein deine euch "
    "tu toi ton ta tes vous votre "
    "tú te ti tus usted ustedes vosotros"
).split()

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")

_TRIM_PUNCTUATION = string.punctuation + "“”„‘’«»¿¡…"
_PROXIMITY_WORDS = 5
_PASSAGE_WORDS = 100

FEATURES = (
    *(
        f"{metric}_{threshold}"
        for threshold in LEXICON_THRESHOLDS
        for metric in ("density", "passage_hits")
    ),
    "distinct_hits",
    "second_person_rate",
    "hits_near_second_person",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
)


class Lexicon(NamedTuple):
    """Terms and the strength of the evidence that each indicates toxic text."""

    terms: pa.Array
    strengths: np.ndarray


def count_term_uses(texts: pa.Array) -> pa.Table:
    """Return each `term` and its `uses`: the number of distinct (text, word) pairs it matches."""
    words = split_words(texts, lower=False)
    normalized = _deobfuscate(_lower_and_trim(words.distinct)).dictionary_encode()
    vocab_size = len(normalized.dictionary)
    pairs = (
        offsets_to_row_indices(words.bounds).astype(np.int64) * vocab_size
        + np.asarray(normalized.indices)[words.index]
    )
    doc_freq = np.bincount(
        np.asarray(pc.unique(pairs)) % max(vocab_size, 1), minlength=vocab_size
    )
    tables = [
        pa.table({"term": terms, "uses": doc_freq})
        for terms in _extract_terms(normalized.dictionary)
    ]
    totals = (
        pa.concat_tables(tables)
        .drop_null()
        .group_by("term")
        .aggregate([("uses", "sum")])
    )
    return totals.rename_columns({"uses_sum": "uses"})


def feature_matrix(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. A text with no words gets all zeros."""
    words = split_words(texts, lower=False)
    trimmed = _lower_and_trim(words.distinct)
    term_strengths = np.append(lexicon.strengths, 0)
    word_strengths = np.maximum.reduce(
        [
            term_strengths[np.asarray(pc.index_in(terms, lexicon.terms).fill_null(-1))]
            for terms in _extract_terms(_deobfuscate(trimmed))
        ]
    )
    doc_lengths = np.maximum(np.diff(words.bounds), 1)

    def compute_rate(values: np.ndarray) -> np.ndarray:
        return words.totals(values) / doc_lengths

    def find_positions(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each selected word's text index and position, padded so no window spans texts."""
        positions = np.flatnonzero(mask[words.index])
        doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        return doc_indices, positions + doc_indices * _PASSAGE_WORDS

    columns = []
    for threshold in LEXICON_THRESHOLDS:
        doc_indices, positions = find_positions(word_strengths >= threshold)
        max_hits = np.zeros(len(texts))
        np.maximum.at(
            max_hits,
            doc_indices,
            np.searchsorted(positions, positions + _PASSAGE_WORDS)
            - np.arange(len(positions)),
        )
        columns += [
            np.bincount(doc_indices, minlength=len(texts)) / doc_lengths,
            max_hits,
        ]

    is_hit = word_strengths >= LEXICON_THRESHOLDS[0]
    doc_indices, positions = find_positions(is_hit)
    distinct_hit_docs = np.unique(
        np.stack([doc_indices, words.index[positions - doc_indices * _PASSAGE_WORDS]]),
        axis=1,
    )[0]
    is_second_person = np.asarray(pc.is_in(trimmed, pa.array(_SECOND_PERSON)))
    _, pronoun_positions = find_positions(is_second_person)
    is_near_pronoun = np.searchsorted(
        pronoun_positions, positions - _PROXIMITY_WORDS
    ) < np.searchsorted(pronoun_positions, positions + _PROXIMITY_WORDS, side="right")
    is_obfuscated = regex_match_mask(
        trimmed, r"\pL[0-9@$!*#]+\pL|^\pL(?:[._-]\pL){2,}$"
    )
    columns += [
        np.bincount(distinct_hit_docs, minlength=len(texts)),
        compute_rate(is_second_person),
        np.bincount(doc_indices[is_near_pronoun], minlength=len(texts)) / doc_lengths,
        compute_rate(regex_match_mask(words.distinct, r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$")),
        compute_rate(_byte_counts(words.distinct, "!?")),
        compute_rate(_byte_counts(words.distinct, string.punctuation)),
        compute_rate(is_obfuscated),
        compute_rate(is_obfuscated & is_hit),
    ]
    return np.column_stack(columns).astype(np.float64)


def _lower_and_trim(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), _TRIM_PUNCTUATION)


def _deobfuscate(words: pa.Array) -> pa.Array:
    """Undo obfuscations such as `1d10t` and `i.d.i.o.t`. Words with no letters become empty."""
    data, bounds = text_bytes(pc.if_else(regex_match_mask(words, r"\pL"), words, ""))
    keep_mask = ~np.isin(data, list(b"._-*"))
    new_offsets = np.r_[0, np.cumsum(keep_mask)]
    return to_string_array(
        translate(data[keep_mask], _LEETSPEAK_TABLE), new_offsets[bounds]
    )


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words with a trailing space, and their stems; null where a word is too short."""
    lengths = np.asarray(pc.utf8_length(words))
    stems = [
        pc.if_else(lengths >= length, pc.utf8_slice_codeunits(words, 0, length), None)
        for length in _STEM_LENGTHS
    ]
    return [
        pc.if_else(lengths > 0, pc.binary_join_element_wise(words, " ", ""), None),
        *stems,
    ]


def _byte_counts(words: pa.Array, characters: str) -> np.ndarray:
    data, bounds = text_bytes(words)
    return row_sums(np.isin(data, list(characters.encode())), bounds)
