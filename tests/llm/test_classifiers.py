"""Tests for the language and toxicity classifiers. The insults are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from hourledger.llm.jobs import in_fold, read_table
from hourledger.llm.language_id import (
    decode_bits,
    identify_languages,
    make_codewords,
    train_language_identifier,
)
from hourledger.llm.toxicity import score_toxicity, train_toxicity_model
from hourledger.llm.toxicity_features import FEATURES, Lexicon, feature_matrix
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "documents")


@pytest.fixture(scope="module")
def labels(spark, data_root):
    return read_table(spark, str(data_root / "sf0.01"), "labels")


@pytest.fixture(scope="module")
def languages(corpus):
    return train_language_identifier(corpus.filter(~in_fold(0, 5)))


@pytest.fixture(scope="module")
def toxicity(corpus, labels):
    return train_toxicity_model(corpus, labels.filter(~in_fold(1, 3)))


@pytest.mark.parametrize("classes", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(classes):
    codewords = make_codewords(classes)
    bit_weights = np.full(codewords.shape, 1 / codewords.shape[1])
    for flips in 1 - 2 * np.eye(codewords.shape[1]):
        probs = decode_bits(3.0 * codewords * flips, codewords, bit_weights)
        assert probs.argmax(axis=1).tolist() == list(range(classes))


def test_identifies_language_of_held_out_documents(corpus, languages):
    predictions_df = identify_languages(corpus.filter(in_fold(0, 5)), languages)
    rows = predictions_df.collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    assert np.mean([row.ambiguous for row in rows]) < 0.02
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_flags_some_mixed_language_texts_as_ambiguous(spark, corpus, languages):
    long_docs_df = corpus.filter("n_chars > 5000").orderBy("doc_id")
    english, german = (
        long_docs_df.filter(col("lang") == lang).first().text for lang in ("en", "de")
    )
    mixed_rows = [
        (offset, f"{english[:offset]} {german[offset:5000]}")
        for offset in range(0, 5001, 50)
    ]
    rows = (
        identify_languages(documents(spark, mixed_rows), languages)
        .orderBy("doc_id")
        .collect()
    )
    assert (rows[0].lang_pred, rows[-1].lang_pred) == ("de", "en")
    assert any(row.ambiguous for row in rows) and not (
        rows[0].ambiguous or rows[-1].ambiguous
    )


def test_only_texts_without_letters_are_undetermined(spark, languages):
    rows = make_edge_case_rows(["½ → ٣", "漢"])
    predictions_df = identify_languages(documents(spark, rows), languages)
    assert to_multiset(
        predictions_df.select("doc_id", "text", "doc", col("lang_pred") == "und")
    ) == to_multiset(
        [
            (doc_id, text, "own", not any(map(str.isalpha, text or "")))
            for doc_id, text in rows
        ]
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(rows)


@pytest.mark.parametrize(
    ("lang", "expected"), [("xx", ("xx", 1.0)), (None, ("und", 0.0))]
)
def test_training_handles_zero_or_one_language(spark, lang, expected):
    docs_df = documents(spark, [(1, "abc"), (None, None)])
    docs_df = docs_df.withColumn("lang", lit(lang).cast("string"))
    predictions_df = identify_languages(docs_df, train_language_identifier(docs_df))
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [expected, ("und", 0.0)]
    )


def test_toxicity_features_detect_obfuscated_words():
    lexicon = Lexicon(pa.array(["nitwit ", "dullar"]), np.array([20.0, 2.0]))
    texts = pa.array(
        ["YOU are a n1tw1t!! Those d.u.l.l.a.r.d.s", "fine words, you", "nitwit", ""]
    )
    toxic, clean, single_word, empty = (
        dict(zip(FEATURES, row)) for row in feature_matrix(texts, lexicon)
    )
    assert (toxic["density_1"], toxic["density_12"]) == (2 / 6, 1 / 6)
    assert toxic["passage_hits_1"] == 2
    assert toxic["hits_near_second_person"] == toxic["obfuscated_hit_rate"] == 2 / 6
    assert (toxic["capitals_rate"], toxic["exclamation_rate"]) == (1 / 6, 2 / 6)
    assert clean["density_1"] == 0 and clean["second_person_rate"] == 1 / 3
    assert single_word["hits_near_second_person"] == 0 and not any(empty.values())


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    corpus, labels, toxicity
):
    scored_df = score_toxicity(corpus, toxicity)
    rows = scored_df.join(labels.filter(in_fold(1, 3)), "doc_id").collect()
    assert np.mean([row.score >= 0.7 for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.score >= 0.7 for row in rows if not row.toxic]) <= 0.01
    assert (
        get_physical_plan(scored_df.filter("score < 0.7")).count("ArrowEvalPython") == 1
    )


def test_scores_all_edge_case_rows_as_non_toxic(spark, toxicity):
    rows = make_edge_case_rows()
    scored_df = score_toxicity(documents(spark, rows), toxicity)
    clean_df = scored_df.filter("score >= 0 AND score < 0.7").select(
        "doc_id", "text", "features"
    )
    assert to_multiset(clean_df) == to_multiset([(*row, "own") for row in rows])


def test_toxicity_training_handles_edge_case_labels(spark):
    rows = make_edge_case_rows(
        [generate_text(n, 30) + " nitwit" * (n % 4 == 0) for n in range(200)]
    )
    label_rows = [(doc_id, int("nitwit" in (text or ""))) for doc_id, text in rows]
    labels_df = spark.createDataFrame(
        [*label_rows, (-2, 0), (3, None), (777, 1)], "doc_id long, toxic int"
    )
    docs_df = documents(spark, rows)
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, labels_df, trees=3)
    )
    assert to_multiset(
        scored_df.select("doc_id", (col("score") >= 0.7).cast("int"))
    ) == to_multiset(label_rows)
