from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from hourledger.llm.jobs import TOKENIZER_JSON
from hourledger.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_lengths,
    pack_pieces,
    pack_sum_of_squares,
)
from hourledger.llm.vocabulary import read_tokenizer_json, tokenizer_file
from tests.helpers import to_multiset
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

CAPACITY = 64


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(0)
    lengths = [rng.randint(1, 12) for _ in range(300)]

    def sum_squared_gap_counts(gaps: list[int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 12)

    gaps = []
    for length, sequence_id in zip(lengths, pack_sum_of_squares(np.array(lengths), 12)):
        candidate_gaps = [*gaps, 12]
        costs = {
            i: (
                sum_squared_gap_counts(
                    [*candidate_gaps[:i], gap - length, *candidate_gaps[i + 1 :]]
                ),
                gap,
            )
            for i, gap in enumerate(candidate_gaps)
            if gap >= length
        }
        assert costs[sequence_id] == min(costs.values())
        gaps = candidate_gaps[: max(len(gaps), sequence_id + 1)]
        gaps[sequence_id] -= length


def test_packing_is_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.3, 0.9, 5000).astype(int) % 2048 + 1
    lengths = np.sort(lengths)[::-1]
    sequence_lengths = np.bincount(pack_lengths(lengths, 2048), lengths)
    assert (
        sequence_lengths.max() <= 2048
        and len(sequence_lengths) <= 1.005 * lengths.sum() / 2048
    )


def test_packed_sequences_preserve_document_tokens(spark):
    rows = make_edge_case_rows(
        [generate_text(seed, seed % 50) for seed in range(150)]
        + [" a" * 63, " a" * 127]
    )
    path = tokenizer_file(TOKENIZER_JSON)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -CAPACITY))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, ids[start:end].tobytes())
            )

    pieces_df = tokenize_and_split(
        documents(spark, rows), read_tokenizer_json(path), CAPACITY
    )
    conflicting_columns_df = pieces_df.selectExpr(
        "*", "1 AS row", "1 AS shard", "-1 AS offset"
    )
    packed_df = pack_pieces(conflicting_columns_df, CAPACITY, shard_pieces=700)
    assert to_multiset(packed_df.select(*pieces_df.columns)) == to_multiset(expected)

    sequences = defaultdict(bytes)
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset * 4 == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert max(map(len, sequences.values())) == 4 * CAPACITY
    assert to_multiset(
        assemble_sequences(packed_df).select("sequence_id", "ids")
    ) == to_multiset(sequences.items())


def test_tokenizes_very_long_runs_of_spaces_or_letters(spark):
    rows = [(1, " " * 1_100_000 + "a"), (2, "ab" * 550_000)]
    path = tokenizer_file(TOKENIZER_JSON)
    tokenizer = Tokenizer.from_file(str(path))
    pieces_df = tokenize_and_split(documents(spark, rows), read_tokenizer_json(path))
    expected_lengths = {
        doc_id: len(tokenizer.encode(text)) + 1 for doc_id, text in rows
    }
    assert to_multiset(pieces_df.groupBy("doc_id").sum("length")) == to_multiset(
        expected_lengths.items()
    )


@pytest.mark.parametrize("length", ["0", "65", "int(NULL)"])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="from 1 to 64 tokens"):
        pack_pieces(
            spark.sql(f"SELECT 1 AS doc_id, 0 AS piece, {length} AS length"), CAPACITY
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer_json(tokenizer_file("word_bpe_49k.json"))
