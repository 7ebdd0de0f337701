"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "score kept node group row size label features whole doc page shard ambiguous".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "A b\tC  d\r\n",
    "a B c D ",
    "É é\N{NO-BREAK SPACE}ß\N{LINE SEPARATOR} \x85 \x1c 漢字 🚧\0 nul",
    "12 345 !!! ...",
    "it's   they'll 'VE\n\n\n <|endoftext|>  ",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    word_ids = random.Random(seed).choices(range(vocab_size), weights, k=num_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def make_edge_case_rows(texts: Sequence[str | None] = ()) -> list[tuple]:
    """Build (ID, text) rows from `texts` plus edge cases, a long text, a duplicate and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(99, 60_000)], -2))
    return [*rows, rows[0], (None, "a text that has no id")]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    docs_df = spark.createDataFrame(table).repartition(num_partitions)
    return docs_df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[bytes]:
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def connected_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
