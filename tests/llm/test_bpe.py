from __future__ import annotations

import random
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, strategies
from pyspark.sql.functions import col

from hourledger.llm import bpe
from hourledger.llm.jobs import RANK_FILE
from hourledger.llm.vocabulary import (
    SPLIT_PATTERN,
    read_rank_file,
    split_matches,
    tokenizer_file,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"ast'Z1 \n\t.é×漢🚧\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
    "'ll",
    "  ",
]


@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_pretokenization_matches_regex_findall(texts):
    words = split_matches(pa.array(texts))
    for text, word_indices in zip(
        texts, np.split(words.index, words.bounds[1:-1]), strict=True
    ):
        matches = words.distinct.take(word_indices).cast(pa.string())
        assert matches.to_pylist() == regex.findall(SPLIT_PATTERN, text)


@pytest.mark.parametrize(
    ("file", "common_words"), [(RANK_FILE, 200), ("byte_bpe_multi_50k.tiktoken", 0)]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, file, common_words):
    # Synthetic inputs: random text and very long words.
    rng = random.Random(0)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(100)]
    texts += [
        "a" * 300_001,
        "aaab" * 999,
        " " * 777,
        "".join(rng.choices("etaoin", k=3000)),
    ]
    texts += [
        "".join(rng.choices(letters, k=100_000))
        for letters in (ascii_letters, "漢字文章")
    ]
    rows = make_edge_case_rows(texts)
    ranks = read_rank_file(tokenizer_file(file))
    encoding = tiktoken.Encoding(
        file, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def make_expected_row(doc_id: int | None, text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        return doc_id, ids, np.array(ids, "<u4").tobytes(), text.encode()

    encoded_df = bpe.encode(documents(spark, rows), ranks, common_words)
    result_df = encoded_df.withColumns(
        {
            "packed": bpe.packed(col("ids"), ranks),
            "decoded": bpe.decode(col("ids"), ranks),
        }
    )
    assert to_multiset(result_df) == to_multiset(
        [make_expected_row(doc_id, text or "") for doc_id, text in rows]
    )
    assert "hashpartitioning" not in get_physical_plan(result_df)


def test_each_vocabulary_token_encodes_to_its_rank(spark):
    ranks = read_rank_file(tokenizer_file(RANK_FILE))
    vocabulary = pa.table(
        {"bytes": list(map(list, ranks)), "rank": list(ranks.values())}
    )
    ids_col = bpe.make_word_encoder(ranks)(col("bytes").cast("array<int>")).alias("ids")
    result_df = spark.createDataFrame(vocabulary).repartition(2).select(ids_col, "rank")
    assert to_multiset(result_df) == to_multiset(
        [([rank], rank) for rank in ranks.values()]
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        bpe.make_word_encoder({b"a": 0})
