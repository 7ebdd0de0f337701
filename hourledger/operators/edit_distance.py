"""Join strings at edit distance 1 without comparing all pairs.

Each string is indexed by itself and by each of its single-character deletion variants (the
symmetric deletion method). Two distinct strings are one substitution apart if and only if deleting
the same position from both gives the same variant, and one insertion apart if one is a variant of
the other. Strings indexed under a variant differ from it by one character, so their number is
bounded by its length times the alphabet size, regardless of table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    when,
    xxhash64,
)

_WHOLE_TEXT = 0


def _variant_hashes(texts: DataFrame, side: str) -> DataFrame:
    """Hash every variant so that shuffled rows stay small regardless of string length."""
    text, pos = col("text"), col("place")
    variant = when(pos == _WHOLE_TEXT, text).otherwise(overlay(text, lit(""), pos, 1))
    positions = explode(sequence(lit(_WHOLE_TEXT), length(text)))
    return texts.withColumn("place", positions).select(
        xxhash64(variant).alias("variant"),
        col("id").alias(f"{side}_id"),
        pos.alias(f"{side}_place"),
    )


def find_single_edit_pairs(
    left: DataFrame, right: DataFrame | None = None
) -> DataFrame:
    """Return all string pairs that differ by inserting, deleting or substituting one code point.

    Each input must have distinct `text` values, each with a unique `id`. The result has `left_id`,
    `left_text`, `right_id` and `right_text`. If `right` is omitted, `left` is self-joined and each
    pair is returned once, with the lower ID on the left.
    """
    dedup_condition = col("left_id") < col("right_id") if right is None else lit(True)
    left = left.select("id", "text")
    right = left if right is None else right.select("id", "text")
    is_same_position = col("left_place") == col("right_place")
    either_is_original = least("left_place", "right_place") == _WHOLE_TEXT
    candidates = (
        _variant_hashes(left, "left")
        .join(_variant_hashes(right, "right").hint("merge"), "variant")
        .filter(dedup_condition & (is_same_position | either_is_original))
        .select("left_id", "right_id")
        .distinct()
    )
    return (
        candidates.join(left.toDF("left_id", "left_text"), "left_id")
        .join(right.toDF("right_id", "right_text"), "right_id")
        .filter(levenshtein("left_text", "right_text", threshold=1) == 1)
        .select("left_id", "left_text", "right_id", "right_text")
    )
