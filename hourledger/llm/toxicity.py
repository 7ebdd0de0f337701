"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicons used for the features are learned from the labels, so the method needs no word list and
works in any language that has labelled examples. To limit target leakage, the features of each
training document are computed with an out-of-fold lexicon.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from hourledger.llm.arrays import to_list_array, matrix_row_offsets
from hourledger.llm.sampling import sample_by_hash
from hourledger.llm.text import block_spans, doc_id, iter_text_blocks, sanitize_text
from hourledger.llm.toxicity_features import (
    FEATURES,
    Lexicon,
    feature_matrix,
    count_term_uses,
)
from hourledger.scratch import materialize, short_lived
from hourledger.sources.literals import create_literal_df

# Maximum number of labelled documents used for training.
SAMPLE_ROWS = 30_000

# Maximum number of terms per lexicon; the strongest are kept.
LEXICON_TERMS = 20_000

# Minimum fraction of a term's occurrences that must be in toxic documents.
_MIN_PRECISION = 0.75

_FOLDS = 8
_CALIBRATION_FOLDS = 2

Batches = Iterator[pa.RecordBatch]


class ToxicityModel(NamedTuple):
    """A feature lexicon, a GBT classifier, and the calibrator that maps its output to a score."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, trees: int = 12
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` (0 or 1) from `docs.text`, joined on `doc_id`.

    Up to `sample_rows` labelled ids are sampled by hash. Rows with a null id or label are ignored,
    an id with both labels is treated as toxic, and examples are deduplicated by text and label.
    With no toxic examples, the model scores every text near 0.
    """
    labels_df = (
        labels.select(
            doc_id(), (col("toxic").cast("int") > 0).cast("int").alias("label")
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = sample_by_hash(labels_df, "doc_id", sample_rows)
    examples_df = docs.select(doc_id(), sanitize_text()).join(
        broadcast(sampled_labels_df), "doc_id"
    )
    fold = pmod(xxhash64("text"), lit(_FOLDS)).cast("int")
    with short_lived():
        sample_df = materialize(
            examples_df.select("text", "label").distinct().withColumn("fold", fold)
        )
        *fold_lexicons, lexicon = _learn_lexicons(sample_df)
        features_df = materialize(_featurize_sample(sample_df, fold_lexicons))
        is_holdout = col("fold") < _CALIBRATION_FOLDS
        gbt_model = _fit_trees(features_df.filter(~is_holdout), trees)
        return ToxicityModel(
            lexicon,
            gbt_model,
            _fit_calibrator(gbt_model, features_df.filter(is_holdout)),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the row's full `text` is toxic.

    Null texts are scored as empty, long texts are not truncated, and identical texts get the same
    score. All rows (including duplicates) and columns are preserved, except that an existing
    `score` column is replaced. Empty input produces empty output.
    """
    lexicon = model.lexicon

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_extract_features(texts[span], lexicon) for span in block_spans(texts)]
        )

    # Mark the UDF nondeterministic so that a downstream filter on the score does not run it twice.
    features = featurize.asNondeterministic()(sanitize_text()).alias("features")
    predictions_df = _predict_raw(
        model.trees, docs.drop("score").select(struct("*").alias("doc"), features)
    )
    return model.calibration.transform(predictions_df).select("doc.*", "score")


def _extract_features(texts: pa.Array, lexicon: Lexicon) -> pa.ListArray:
    matrix = feature_matrix(texts, lexicon)
    return to_list_array(matrix.ravel(), matrix_row_offsets(matrix))


def _learn_lexicons(sample_df: DataFrame) -> list[Lexicon]:
    """Return the out-of-fold lexicon for each fold, followed by the full-sample lexicon."""

    def count_terms(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            cells = np.asarray(block["fold"]) * 2 + np.asarray(block["label"])
            for cell in np.unique(cells):
                counts = count_term_uses(block["text"].filter(cells == cell))
                yield from counts.append_column(
                    "cell", [np.full(len(counts), cell)]
                ).to_batches()

    def sum_cell_counts(cell: int) -> Column:
        return F.sum(when(col("cell") == cell, col("uses")).otherwise(0)).alias(
            f"n{cell}"
        )

    cells = range(2 * _FOLDS)
    partial_counts_df = sample_df.mapInArrow(
        count_terms, "term string, uses bigint, cell int"
    )
    counts_df = materialize(
        partial_counts_df.groupBy("term").agg(*map(sum_cell_counts, cells))
    )
    vocab_size, *totals = counts_df.select(
        count("*"), *(F.sum(f"n{cell}") for cell in cells)
    ).first()

    # Apply a loose pre-filter to bound the data collected to the driver.
    clean, toxic = (
        sum(col(f"n{cell}") for cell in cells[label::2]) for label in (0, 1)
    )
    candidates_df = counts_df.filter((toxic >= 3) & (toxic > clean)).orderBy(
        clean - toxic, "term"
    )
    top_terms = candidates_df.limit(LEXICON_TERMS).toArrow().combine_chunks()
    terms = pa.array(top_terms["term"].to_pylist(), pa.string())
    counts = np.column_stack([top_terms[f"n{cell}"] for cell in cells]).reshape(
        -1, _FOLDS, 2
    )
    totals = np.reshape([total or 0 for total in totals], (_FOLDS, 2))
    fold_masks = [np.arange(_FOLDS) != fold for fold in range(_FOLDS + 1)]
    return [
        _build_lexicon(
            terms, counts[:, mask].sum(axis=1), totals[mask].sum(axis=0), vocab_size
        )
        for mask in fold_masks
    ]


def _build_lexicon(
    terms: pa.Array, counts: np.ndarray, totals: np.ndarray, vocab_size: int
) -> Lexicon:
    """Select toxic terms by precision and log-likelihood ratio, corrected for multiple testing."""
    expected = (totals + 1) / (totals.sum() + 2)
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratio = (counts * np.log(np.where(counts > 0, observed / expected, 1))).sum(
        axis=1
    )
    strengths = log_ratio / math.log(vocab_size + 2)
    keep_mask = (strengths >= 1) & (observed[:, 1] >= max(_MIN_PRECISION, expected[1]))
    return Lexicon(terms.filter(keep_mask), strengths[keep_mask])


def _featurize_sample(sample_df: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Compute `features` for each example using its out-of-fold lexicon."""

    def featurize_batches(batches: Batches) -> Batches:
        for block in iter_text_blocks(batches):
            for fold in np.unique(block["fold"]):
                fold_rows = block.filter(np.asarray(block["fold"]) == fold)
                features = _extract_features(fold_rows["text"], lexicons[fold])
                yield fold_rows.select(["fold", "label"]).append_column(
                    "features", features
                )

    return sample_df.mapInArrow(
        featurize_batches, "fold int, label int, features array<double>"
    )


def _fit_trees(examples_df: DataFrame, trees: int) -> GBTClassificationModel:
    # Always add the empty text as a negative example. The sample is small; sort it for determinism.
    empty_text_df = examples_df.sparkSession.range(1).select(
        lit([0.0] * len(FEATURES)), lit(0)
    )
    train_df = examples_df.select("features", "label").union(empty_text_df).coalesce(1)
    train_df = train_df.sortWithinPartitions("features", "label")
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=0
    )
    return classifier.fit(train_df.withColumn("features", array_to_vector("features")))


def _predict_raw(trees: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add the classifier's uncalibrated probability as `raw`."""
    predictions_df = trees.transform(
        df.withColumn("features", array_to_vector("features"))
    )
    return predictions_df.withColumn("raw", vector_to_array("probability")[1])


def _fit_calibrator(
    trees: GBTClassificationModel, holdout_df: DataFrame
) -> IsotonicRegressionModel:
    # Two fixed endpoints keep the calibration defined when the holdout set is missing a class.
    endpoints_df = create_literal_df(
        holdout_df.sparkSession, [(0, 0), (1, 1)], {"raw": "double", "label": "int"}
    )
    calibration_df = (
        _predict_raw(trees, holdout_df)
        .select("raw", "label")
        .union(endpoints_df)
        .coalesce(1)
    )
    return IsotonicRegression(featuresCol="raw", predictionCol="score").fit(
        calibration_df
    )
