"""Suggest a department for employee rows where it is missing or unknown.

The model is a decision list trained on rows with a known department. It learns the most frequent
department and a confidence for each feature, then classifies a row by its highest-confidence
feature. The features are the job title, each of its tokens, and the department text ignoring case,
punctuation and abbreviation. A constant feature provides the most common department as a fallback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    left,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    transform,
)

from hourledger.feeds import EMPLOYEES
from hourledger.functions.text import folded
from hourledger.operators.constraints import find_orphans
from hourledger.operators.joins import join_lookup
from hourledger.sources.store import open_tables


def _tokenize(column: str) -> Column:
    return regexp_extract_all(
        folded(coalesce(column, lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def _explode_features(department_variants: Column) -> Column:
    """Explode an employee row into one row per feature, given its department text variants."""

    def add_prefix(prefix: str, values: Column) -> Column:
        return transform(values, lambda value: concat(lit(f"{prefix}:"), value))

    title_tokens = _tokenize("job_position")
    features = concat(
        array(lit("any")),
        add_prefix("post", array(array_join(title_tokens, " "))),
        add_prefix("word", title_tokens),
        add_prefix("text", array_remove(department_variants, "")),
    )
    return explode(array_distinct(features))


def fit_department_model(labelled_df: DataFrame) -> DataFrame:
    """Return each feature's most frequent department, with its smoothed share as `confidence`."""
    normalized_name = array_join(_tokenize("department"), "")
    prefix_lengths = sequence(lit(0), F.length(normalized_name))
    abbreviations = transform(
        prefix_lengths, lambda length: left(normalized_name, length)
    )
    return (
        labelled_df.groupBy("department", "job_position")
        .count()
        .withColumn("cue", _explode_features(abbreviations))
        .groupBy("cue", "department")
        .agg(F.sum("count").alias("votes"))
        .groupBy("cue")
        .agg(
            F.max(struct("votes", "department"))["department"].alias(
                "suggested_department"
            ),
            (F.max("votes") / (F.sum("votes") + 1)).alias("confidence"),
        )
    )


def suggest_departments(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Return a suggestion and its confidence for each employee row without a known department."""
    df = df.select("row_id", "pesel", "department", "job_position")
    department_names = departments.select(col("department_name").alias("department"))
    model = fit_department_model(
        join_lookup(df, department_names, ["department"], ["row_id"], "left_semi")
    )
    department_variants = array(array_join(_tokenize("department"), ""))
    unmatched_features = find_orphans(
        df, department_names, {"department": "department"}
    ).withColumn("cue", _explode_features(department_variants))
    best_prediction = F.max(struct("confidence", "suggested_department")).alias("best")
    return (
        join_lookup(
            unmatched_features, model, ["cue"], spread_by=["row_id"], how="left"
        )
        .groupBy("row_id", "pesel", "department")
        .agg(best_prediction)
        .select(
            "row_id",
            "pesel",
            "department",
            "best.suggested_department",
            "best.confidence",
        )
    )


def suggest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a department for every employee feed row where it is missing or unknown."""
    tables = open_tables(spark, data_dir)
    return suggest_departments(tables.feed(EMPLOYEES), tables.read("departments"))
