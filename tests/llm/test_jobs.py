"""End-to-end tests of the jobs and the pipeline on complete corpus directories."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from hourledger.llm import jobs
from hourledger.llm.jobs import read_table
from hourledger.scratch import materialize
from hourledger.sqlcheck import build_sql
from tests.helpers import to_multiset, run_selected_jobs
from tests.llm.corpus import documents

JOBS = [
    corpus_pipeline.run,
    jobs.text_likelihoods,
    jobs.url_verdicts,
    jobs.packed_pieces,
    jobs.licence_findings,
    jobs.token_round_trip,
    jobs.near_copy_groups,
    jobs.exact_copy_groups,
    jobs.toxicity_scores,
    jobs.predicted_languages,
    jobs.near_vector_groups,
]


@pytest.fixture(scope="module")
def empty_results(request, spark, sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet")[:0], data_dir / f"{name}.parquet"
        )
    return run_selected_jobs(request, lambda job: job(spark, str(data_dir)).collect())


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(empty_results, job):
    assert empty_results[job].result() == []


@pytest.mark.parametrize(
    "stated", [jobs.exact_copy_groups, jobs.near_copy_groups, jobs.near_vector_groups]
)
def test_duplicate_groups_match_reference_sql(spark, data_root, stated):
    data_dir = data_root / "sf0.01"
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.register(name, pq.read_table(data_dir / f"{name}.parquet"))
        expected = pa.table(connection.sql(build_sql(stated.__name__)))
    result_df = stated(spark, str(data_dir))
    assert result_df.columns == expected.column_names and to_multiset(
        result_df
    ) == to_multiset(expected)


def test_each_stage_drops_only_expected_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    corpus_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labelled_df = corpus_df.join(labels_df, "doc_id")
    english_df = labelled_df.filter(
        "lang = 'en' AND quality = 1 AND n_chars > 4000"
    ).orderBy("doc_id")
    first, second, third = (row.text for row in english_df.filter("toxic = 0").head(3))
    rows = [
        (1, first),
        (1, first),
        (2, second * 40),
        (None, third),
        (3, None),
        (4, ""),
        (5, "12 34 !"),
        (6, english_df.filter("toxic = 1").first().text),
        (7, first.replace(" ", " \n")),
        (8, f"{first} and the end"),
    ]
    docs_df = documents(spark, rows).withColumn("lang", lit(None).cast("string"))
    expected_ids_by_stage = {
        "language_id": [1, 1, 2, None, 6, 7, 8],
        "toxicity": [1, 1, 2, None, 7, 8],
        "exact_dedup": [1, 2, None, 8],
        "near_dedup": [1, 2, None],
    }
    rows_by_id = {row[0]: row for row in to_multiset(docs_df)}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert to_multiset(docs_df) == to_multiset(
            [rows_by_id[doc_id] for doc_id in expected_ids_by_stage[name]]
        ), name
    first_pieces_df = pack(spark, docs_df, data_dir).filter("piece = 0")
    assert to_multiset(first_pieces_df.select("doc_id")) == to_multiset(
        zip([1, 2, None])
    )
