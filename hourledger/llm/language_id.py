"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each bit of the code has a linear classifier over the byte
n-grams of a text's words. The predicted language is the one whose codeword is nearest to the
predicted bits under loss-weighted decoding (Escalera, Pujol and Radeva, 2010), which weights each
bit by its training accuracy for that language. This makes predictions robust to a few bit errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    map_from_arrays,
    pmod,
    struct,
    xxhash64,
)

from hourledger.llm.arrays import (
    to_list_array,
    matrix_row_offsets,
    flatten_lists,
    offsets_to_row_indices,
    row_sums,
)
from hourledger.llm.text import (
    block_spans,
    regex_match_mask,
    split_words,
    iter_text_blocks,
    text_bytes,
    sanitize_text,
)
from hourledger.scratch import materialize, short_lived

UNDETERMINED = "und"

# Approximate maximum number of training documents sampled per language.
SAMPLE_PER_LANGUAGE = 5000

# Limited because training keeps one weight table per language in memory.
MAX_LANGUAGES = 256

_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_RIDGE_PENALTY = 1e-4

# All non-letter ASCII characters are word separators.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

Batches = Iterator[pa.RecordBatch]


class LanguageIdentifier(NamedTuple):
    """Per-language codewords (+1/-1) and decoding weights (`trust`); per-bit weights and biases."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def train_language_identifier(
    docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> LanguageIdentifier:
    """Train a language identifier on a hash-based sample of full texts, labelled by `lang`.

    Rows with a null language or no letters are ignored, and texts are deduplicated per language.
    If no rows remain, the model has no languages.
    """
    labelled = docs.filter(col("lang").isNotNull())
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    count_by_lang = map_from_arrays(
        lit(list(doc_counts)).cast("array<string>"),
        lit(list(doc_counts.values())).cast("array<bigint>"),
    )
    is_sampled = (
        pmod(xxhash64("text"), count_by_lang[col("lang")]) < sample_per_language
    )

    with short_lived():
        sample = materialize(
            labelled.filter(is_sampled).select("lang", sanitize_text()).distinct()
        )
        languages, profiles = _build_profiles(sample)
        codewords = make_codewords(len(languages))
        if len(languages) < 2:
            return LanguageIdentifier(
                languages, codewords, codewords, profiles[:0], np.zeros(0)
            )
        labels, profile_scores = _score_profiles(sample, languages, profiles)

    # Each bit's classifier is a logistic regression in the span of the languages' n-gram profiles,
    # so it needs few examples. Sample weights give every language the same total weight.
    features = np.column_stack([profile_scores, np.ones(len(profile_scores))])
    sample_weights = 1 / (np.bincount(labels)[labels] * len(languages))
    coefficients = np.array(
        [
            _fit_logistic_regression(features, bits[labels], sample_weights)
            for bits in codewords.T
        ]
    )
    is_correct = features @ coefficients.T * codewords[labels] > 0
    n_correct = np.array(
        [is_correct[labels == label].sum(axis=0) + 1 for label in range(len(languages))]
    )
    weights = (coefficients[:, :-1] @ profiles).astype(np.float32)
    decoding_weights = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageIdentifier(
        languages, codewords, decoding_weights, weights, coefficients[:, -1]
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, min_score_gap: float = 0.2
) -> DataFrame:
    """Predict the language of `text`, adding `lang_pred`, `score` (0 to 1) and `ambiguous`.

    A text is ambiguous if its top two scores differ by less than `min_score_gap`. Ties are broken
    alphabetically. If the text is null or has no letters, or the model has no languages, the result
    is `und` with score 0, and is ambiguous. Long texts are not truncated. All rows and columns are
    preserved, including duplicates, except that existing columns with the three output names are
    replaced. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def identify(texts: pa.Array) -> pa.Array:
        local_model = LanguageIdentifier(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict_languages(texts[span], local_model, min_score_gap)
                for span in block_spans(texts)
            ]
        )

    input_df = docs.drop("lang_pred", "score", "ambiguous")
    # Mark the UDF as nondeterministic so that a downstream filter does not evaluate it twice.
    prediction = identify.asNondeterministic()(sanitize_text())
    return input_df.select(struct("*").alias("doc"), prediction.alias("found")).select(
        "doc.*", "found.*"
    )


def make_codewords(n_classes: int) -> np.ndarray:
    """Build an exhaustive code for up to six classes, or else pick the best of 200 random codes."""
    if n_classes <= 6:
        splits = np.arange(1, 1 << max(n_classes - 1, 0))
        return 1 - 2 * (splits >> np.arange(n_classes)[:, None] & 1)
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_classes)[:, None] % 2 * 2 - 1, math.ceil(10 * math.log2(n_classes))
    )
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max()
    )


def decode_bits(
    margins: np.ndarray, codewords: np.ndarray, decoding_weights: np.ndarray
) -> np.ndarray:
    """Convert each row of bit margins to class probabilities using loss-weighted decoding."""
    losses = sum(
        np.logaddexp(0, -bit * margins) @ (decoding_weights * (codewords == bit)).T
        for bit in (-1, 1)
    )
    # Codewords differ in about half their bits, so twice the mean loss is on the scale of log odds.
    odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


class _HashedNgrams:
    """Hashed byte n-grams of the distinct words in a batch of texts, each padded with spaces."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts, _SEPARATORS)
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(self.words.distinct), " ", ""
        )
        has_letter = regex_match_mask(self.words.distinct, r"\pL")
        data, offsets = text_bytes(pc.if_else(has_letter, padded, ""))
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )

        ngrams = data.astype(np.uint32)
        self.orders = []
        for order in range(2, _MAX_NGRAM_LENGTH + 1):
            ngrams = ngrams << 8 | np.roll(data, 1 - order)
            buckets = ngrams[remaining_bytes >= order] * np.uint32(0x9E3779B1) >> (
                32 - _BUCKET_BITS
            )
            ngrams_per_word = np.maximum(np.diff(offsets) - order + 1, 0)
            self.orders.append(
                (buckets.astype(np.intp), np.r_[0, np.cumsum(ngrams_per_word)])
            )
        self.per_text = self.words.totals(
            sum(np.diff(offsets) for _, offsets in self.orders)
        )

    def counts(self) -> np.ndarray:
        """Count the occurrences of each hash bucket across all texts."""
        word_counts = np.bincount(self.words.index)
        return sum(
            np.bincount(buckets, word_counts[offsets_to_row_indices(offsets)], _BUCKETS)
            for buckets, offsets in self.orders
        )

    def mean_weights(self, weight_tables: np.ndarray) -> np.ndarray:
        """Return the mean n-gram weight of each text under each weight table."""
        means = np.zeros((len(self.per_text), len(weight_tables)))
        for i, weights in enumerate(weight_tables):
            word_sums = sum(
                row_sums(weights[buckets], offsets) for buckets, offsets in self.orders
            )
            means[:, i] = self.words.totals(word_sums) / np.maximum(self.per_text, 1)
        return means


def _build_profiles(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the languages and their log bucket frequencies, mean-centred across languages."""

    def count_ngrams(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            for lang in pc.unique(block["lang"]):
                counts = _HashedNgrams(
                    block["text"].filter(pc.equal(block["lang"], lang))
                ).counts()
                buckets = np.flatnonzero(counts)
                columns = [
                    pa.repeat(lang, len(buckets)),
                    buckets,
                    counts[buckets].astype(np.int64),
                ]
                yield pa.record_batch(columns, ["lang", "bucket", "uses"])

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, bucket bigint, uses bigint"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    languages = sorted(pc.unique(totals["lang"]).to_pylist())
    counts = np.zeros((len(languages), _BUCKETS))
    if not languages:
        return languages, counts
    lang_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, totals["bucket"].to_numpy()] = totals["uses"].to_numpy()
    lang_totals = counts.sum(axis=1, keepdims=True)
    log_freqs = np.log(counts / lang_totals + max(1 / lang_totals.mean(), 1 / _BUCKETS))
    return languages, (log_freqs - log_freqs.mean(axis=0)).astype(np.float32)


def _score_profiles(
    sample: DataFrame, languages: list[str], profiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language index and per-profile scores of each sampled text that has a letter."""
    broadcast_profiles = sample.sparkSession.sparkContext.broadcast(profiles)

    def score_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            ngrams = _HashedNgrams(block["text"])
            scores = ngrams.mean_weights(broadcast_profiles.value)
            score_lists = to_list_array(scores.ravel(), matrix_row_offsets(scores))
            yield pa.record_batch({"lang": block["lang"], "fits": score_lists}).filter(
                ngrams.per_text > 0
            )

    scored = sample.mapInArrow(
        score_batches, "lang string, fits array<double>"
    ).toArrow()
    labels = pc.index_in(scored["lang"], pa.array(languages)).to_numpy()
    scores = flatten_lists(scored["fits"]).reshape(-1, len(languages))
    order = np.lexsort([*scores.T, labels])
    return labels[order], scores[order]


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted, L2-regularized logistic regression to +1/-1 targets by Newton's method."""
    coefficients = np.zeros(features.shape[1])
    ridge = _RIDGE_PENALTY * np.eye(features.shape[1])
    for _ in range(50):
        error_probs = np.exp(-np.logaddexp(0, targets * (features @ coefficients)))
        gradient = (
            features.T @ (sample_weights * targets * error_probs) - ridge @ coefficients
        )
        hessian = (
            features.T * (sample_weights * error_probs * (1 - error_probs))
        ) @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return coefficients


def _predict_languages(
    texts: pa.Array, model: LanguageIdentifier, min_score_gap: float
) -> pa.StructArray:
    ngrams = _HashedNgrams(texts)
    # Two leading zero columns are placeholders for "undetermined" and for a missing runner-up.
    probs = np.zeros((len(texts), 2 + len(model.languages)))
    if model.languages:
        margins = ngrams.mean_weights(model.weights) + model.biases
        probs[:, 2:] = decode_bits(margins, model.codewords, model.trust)
        probs[ngrams.per_text == 0] = 0
    second_best, best = np.sort(probs, axis=1)[:, -2:].T
    class_names = pa.array([UNDETERMINED, UNDETERMINED, *model.languages])
    return pa.StructArray.from_arrays(
        [
            class_names.take(probs.argmax(axis=1)),
            best,
            (best == 0) | (best - second_best < min_score_gap),
        ],
        ["lang_pred", "score", "ambiguous"],
    )
