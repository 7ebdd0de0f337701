"""Exact deduplication by most-significant-digit radix partitioning, without content hashes.

Each text is keyed by its length followed by its bytes. Each pass splits every group by its next
digit (a run of bytes), and a group is finished when it has one member or no bytes remain. Digits
widen with each pass, so a few passes cover any length, and most documents are singletons after
the first. Groups are only counted, never collected, so large groups are not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from hourledger.llm.text import doc_id
from hourledger.llm.workspace import leaves_only_result
from hourledger.operators.joins import join_groups
from hourledger.scratch import materialize

FIRST_DIGIT_BYTES = 64
_DIGIT_GROWTH = 64
_WIDEST_DIGIT_BYTES = 4 << 20


def normalize_text(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to one space and replace null with an empty string."""
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return regexp_replace(coalesce(text, lit("")), r"\s(?:\s+|(?<! ))", " ")


@leaves_only_result
def find_copies(
    docs: DataFrame,
    carry: Sequence[Column | str] = (),
    digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Group rows whose full text is identical after `normalize_text`.

    Returns one row per input row with `doc_id`, `keep_id` (the smallest id in its group),
    `group_size`, `kept` (whether it has that id) and the pass-through columns in `carry`. Other
    columns are ignored.

    Null and empty texts are treated as equal. Repeated rows each count as a member and get the
    same result. `keep_id` is null only if all ids in the group are null. Empty input produces
    empty output.
    """
    pending_df = docs.select(
        doc_id(),
        struct(lit(True).alias("_present"), *carry).alias("carried"),
        normalize_text().cast("binary").alias("rest"),
    ).withColumn("group", octet_length("rest").cast("bigint"))

    finished_dfs = []
    while True:
        pending_df = materialize(_split_by_next_digit(pending_df, digit_bytes))
        finished_dfs.append(pending_df.filter("finished"))
        pending_df = pending_df.filter("NOT finished")
        if pending_df.isEmpty():
            break
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH, _WIDEST_DIGIT_BYTES)

    is_canonical = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    result_df = reduce(DataFrame.union, finished_dfs)
    return result_df.select(
        "doc_id", "keep_id", "group_size", is_canonical, "carried.*"
    ).drop("_present")


def _split_by_next_digit(df: DataFrame, digit_bytes: int) -> DataFrame:
    """Assign each row to a subgroup by its next digit, and strip that digit from `rest`."""
    split_df = df.select(
        "doc_id",
        "carried",
        "group",
        substring("rest", 1, digit_bytes).alias("digit"),
        substr("rest", lit(digit_bytes + 1)).alias("rest"),
    )
    candidate_groups = materialize(
        split_df.groupBy("group", "digit")
        .agg(F.min("doc_id").alias("lowest"), count("*").alias("members"))
        .filter("members > 1")
        .withColumn("subgroup", monotonically_increasing_id())
    )
    is_pending = col("subgroup").isNotNull() & (octet_length("rest") > 0)
    join_keys = ["group", "digit"]
    return join_groups(
        split_df,
        candidate_groups,
        join_keys,
        ["doc_id"],
        "members",
        "left",
        may_broadcast=False,
    ).select(
        "doc_id",
        "carried",
        col("subgroup").alias("group"),
        when(is_pending, col("rest")).alias("rest"),
        (~is_pending).alias("finished"),
        coalesce("lowest", "doc_id").alias("keep_id"),
        coalesce("members", lit(1)).alias("group_size"),
    )
