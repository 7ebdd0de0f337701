"""Licence detection in full documents using a positional index of rare words.

For each key phrase of each template, the index stores the positions of its anchors: the words with
the highest inverse document frequency (IDF) across the templates. Each occurrence of an anchor in a
text gives a candidate start position. The candidates are intersected, and only the few that remain
are verified against the key phrases and scored. The scan is a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from hourledger.llm.arrays import to_list_array
from hourledger.llm.licence_templates import TEMPLATES, Template
from hourledger.llm.text import (
    TokenizedTexts,
    doc_id,
    split_words,
    iter_text_blocks,
    sanitize_text,
)

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# How many of a key phrase's rarest words are indexed.
_ANCHORS_PER_PHRASE = 2

_MATCHES_SCHEMA = (
    "doc_id bigint, n_words bigint,"
    " matches array<struct<template string, label string, start bigint, score double>>"
)


class _KeyPhrase(NamedTuple):
    """Positions of a key phrase's words and anchors (rarest words) within its template."""

    positions: np.ndarray
    anchors: np.ndarray


class _IndexedTemplate(NamedTuple):
    """A template encoded as word ids, with their IDF weights and its key phrases."""

    words: np.ndarray
    weights: np.ndarray
    phrases: list[_KeyPhrase]


class _IndexedTexts:
    """A block of texts encoded as word ids, with a positional index of the licence vocabulary."""

    def __init__(self, words: TokenizedTexts, vocabulary: pa.Array) -> None:
        word_ids = pc.index_in(words.distinct, vocabulary).fill_null(-1)
        self.words = np.asarray(word_ids)[words.index]
        self.bounds = words.bounds
        positions = np.flatnonzero(self.words >= 0)
        self._places = positions[np.argsort(self.words[positions], kind="stable")]
        self._first = np.searchsorted(
            self.words[self._places], np.arange(len(vocabulary) + 1)
        )

    def places_of(self, word_id: int) -> np.ndarray:
        return self._places[self._first[word_id] : self._first[word_id + 1]]

    def doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def read(self, origins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the word ids at `offsets` from each origin, or -1 outside that origin's text."""
        doc_indices = self.doc_at(origins)[:, None]
        positions = origins[:, None] + offsets
        in_bounds = (positions >= self.bounds[doc_indices]) & (
            positions < self.bounds[doc_indices + 1]
        )
        return np.where(in_bounds, self.words[np.where(in_bounds, positions, 0)], -1)


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = 0.5,
    slack: int = 3,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and all template `matches` in its `text`.

    Words are runs of ASCII letters, digits and non-ASCII characters; only ASCII case is ignored.
    Each match has a `template`, a `label`, a `start` (the word index of its first key phrase) and a
    `score`: the IDF-weighted fraction of template words found within `slack` words of their
    expected position. All key phrases must match exactly, within the same distance. Matches are
    sorted by start, then by template order, and may overlap.

    Each input row produces one output row, including duplicates and rows with a null id; empty
    input produces empty output. Null or empty texts have no words or matches, and long texts are
    not truncated. Other columns are ignored, regardless of name.
    """
    vocabulary, indexed_templates = _build_index(templates)
    names = pa.array([template.name for template in templates])
    labels = pa.array([template.label for template in templates])

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = _IndexedTexts(split_words(block["text"], _SEPARATORS), vocabulary)
            results = [
                _match_template(texts, template, slack)
                for template in indexed_templates
            ]
            starts, scores = map(np.concatenate, zip(*results, strict=True))
            template_ids = np.repeat(
                np.arange(len(results)), [len(positions) for positions, _ in results]
            )
            order = np.argsort(starts, kind="stable")
            order = order[scores[order] >= min_score]
            matches = pa.StructArray.from_arrays(
                [names.take(template_ids[order]), labels.take(template_ids[order])]
                + [
                    starts[order] - texts.bounds[texts.doc_at(starts[order])],
                    scores[order],
                ],
                ["template", "label", "start", "score"],
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": np.diff(texts.bounds),
                    "matches": to_list_array(
                        matches, np.searchsorted(starts[order], texts.bounds)
                    ),
                }
            )

    return docs.select(doc_id(), sanitize_text()).mapInArrow(
        scan_batches, _MATCHES_SCHEMA
    )


def _build_index(
    templates: Sequence[Template],
) -> tuple[pa.Array, list[_IndexedTemplate]]:
    """Build the licence vocabulary and encode each template against it."""
    if not templates:
        raise ValueError("at least one template is needed")
    texts = split_words(
        pa.array([template.text for template in templates]), _SEPARATORS
    )
    encoded_templates = np.split(texts.index, texts.bounds[1:-1])
    doc_freq = Counter(word for words in encoded_templates for word in set(words))
    idf = np.log1p(
        [len(templates) / doc_freq[word] for word in range(len(texts.distinct))]
    )

    indexed_templates = []
    for template, words in zip(templates, encoded_templates, strict=True):
        bounds = split_words(
            pa.array(re.split(r"[\[\]]", template.text)), _SEPARATORS
        ).bounds
        spans = [
            np.arange(*span) for span in zip(bounds[1:-1:2], bounds[2::2], strict=True)
        ]
        if not spans or not all(map(len, spans)):
            raise ValueError(
                f"template {template.name} needs key phrases with words in them"
            )
        phrases = [
            _KeyPhrase(
                span,
                span[
                    np.argsort(-idf[words[span]], kind="stable")[:_ANCHORS_PER_PHRASE]
                ],
            )
            for span in spans
        ]
        indexed_templates.append(_IndexedTemplate(words, idf[words], phrases))
    return texts.distinct, indexed_templates


def _find_phrase_positions(
    texts: _IndexedTexts, template: _IndexedTemplate, phrase: _KeyPhrase
) -> np.ndarray:
    """Find where a key phrase starts by intersecting its anchors' candidates and verifying each."""
    start = phrase.positions[0]
    candidates = (
        texts.places_of(template.words[anchor]) - (anchor - start)
        for anchor in phrase.anchors
    )
    positions = reduce(np.intersect1d, candidates)
    positions = positions[positions >= 0]
    actual_words = texts.read(positions, phrase.positions - start)
    return positions[(actual_words == template.words[phrase.positions]).all(axis=1)]


def _match_template(
    texts: _IndexedTexts, template: _IndexedTemplate, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where the first key phrase is followed by the rest, and their scores."""
    first_phrase, *other_phrases = template.phrases
    starts = _find_phrase_positions(texts, template, first_phrase)
    for phrase in other_phrases:
        hits = _find_phrase_positions(texts, template, phrase)
        expected = starts + phrase.positions[0] - first_phrase.positions[0]
        earliest = np.maximum(expected - slack, starts + 1)
        latest = np.minimum(
            expected + slack, texts.bounds[texts.doc_at(starts) + 1] - 1
        )
        starts = starts[
            np.searchsorted(hits, earliest) < np.searchsorted(hits, latest, "right")
        ]

    unmatched_weight = np.zeros(len(starts))
    window = np.arange(-slack, slack + 1) - first_phrase.positions[0]
    for position, (word, weight) in enumerate(
        zip(template.words, template.weights, strict=True)
    ):
        unmatched_weight += weight * (
            texts.read(starts, window + position) != word
        ).all(axis=1)
    return starts, 1 - unmatched_weight / template.weights.sum()
