"""Entity resolution and fuzzy matching for records that refer to the same company or person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    when,
)

from hourledger.feeds import TIMESHEETS
from hourledger.functions.text import empty_as_null, folded
from hourledger.operators.components import group_linked_nodes
from hourledger.operators.edit_distance import find_single_edit_pairs
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import union_all
from hourledger.parallel import map_concurrently
from hourledger.plans.quality.integrity import FOREIGN_KEYS, unmatched_references
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables

_NAME_FOREIGN_KEYS = ("project_client", "employee_department", "work_project")


def cluster_clients(clients: DataFrame) -> DataFrame:
    """Assign each `client_id` a `group_id`: the lowest id in its connected component.

    Rows belong to one company if they are transitively linked by equal names or equal NIP digits.
    """
    digits = empty_as_null(regexp_replace("nip", "[^0-9]", ""))
    match_keys = array(concat(lit("name:"), "client_name"), concat(lit("nip:"), digits))
    links = clients.select(
        lit(0).alias("scope"),
        col("client_id").alias("node"),
        explode(match_keys).alias("tie"),
    )
    return materialize(
        group_linked_nodes(links).select(col("node").alias("client_id"), "group_id")
    )


def client_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored client with its company's `group_id` and that group's row count."""
    groups = cluster_clients(open_tables(spark, data_dir).clients())
    group_sizes = groups.groupBy("group_id").agg(count("*").alias("group_size"))
    joined = join_lookup(groups, group_sizes, ["group_id"], spread_by=["client_id"])
    return joined.select("client_id", "group_id", "group_size")


def similar_client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored client pairs with names within one edit, ignoring case and surrounding spaces.

    Matching runs on distinct names, and only the matches are expanded to client pairs. Pair
    generation for a name that many clients share is distributed across tasks to avoid skew.
    """
    clients = open_tables(spark, data_dir).clients()
    normalized = clients.select(
        "client_id", "nip", folded(col("client_name")).alias("text")
    )
    names = normalized.groupBy("text").agg(
        F.min("client_id").alias("id"), count("*").alias("holders")
    )
    exact = names.filter(col("holders") > 1).select(
        col("text").alias("left_text"), col("text").alias("right_text")
    )
    matches = (
        find_single_edit_pairs(names)
        .select("left_text", "right_text")
        .unionByName(exact)
    )

    left = normalized.toDF("left_id", "left_nip", "left_text")
    right = normalized.toDF("right_id", "right_nip", "right_text")
    left_matches = join_lookup(left, matches, ["left_text"], spread_by=["left_id"])
    left_matches = left_matches.repartition(
        spark.sparkContext.defaultParallelism, "left_id"
    )
    names_differ = col("left_text") != col("right_text")
    return (
        join_lookup(
            left_matches, right, ["right_text"], spread_by=["left_id"], like=right
        )
        .filter(names_differ | (col("left_id") < col("right_id")))
        .select(
            least("left_id", "right_id").alias("client_id"),
            greatest("left_id", "right_id").alias("other_id"),
            names_differ.cast("int").alias("distance"),
            (col("left_nip") == col("right_nip")).alias("same_nip"),
        )
    )


def suggest_pesel_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a stored PESEL as the correction for each unmatched PESEL in the timesheets.

    Candidates are one edit away. A suggestion is made only if there is exactly one candidate.
    """
    tables = open_tables(spark, data_dir)
    pesel = col("pesel").alias("text")
    stored = tables.employees().groupBy(pesel).agg(F.min("employee_id").alias("id"))
    unmatched = materialize(
        tables.feed(TIMESHEETS)
        .filter(col("pesel") != "")
        .groupBy(pesel)
        .agg(count("*").alias("row_count"))
        .join(stored, "text", "left_anti")
        .withColumn("id", monotonically_increasing_id())
    )
    fuzzy_matches = (
        find_single_edit_pairs(unmatched, stored)
        .groupBy(col("left_id").alias("id"))
        .agg(count("*").alias("candidates"), F.min("right_text").alias("candidate"))
    )
    return unmatched.join(fuzzy_matches, "id", "left").select(
        col("text").alias("pesel"),
        "row_count",
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_pesel"),
    )


def find_nearest_names(unmatched: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the `candidates` among stored `name` values for each distinct `unmatched_value`.

    Matching ignores case and surrounding spaces, and falls back to names one edit away if there is
    no exact match. `suggested_value` is set only if there is exactly one candidate.
    """
    normalized = unmatched.withColumn("text", folded(col("unmatched_value")))
    lookup_df = materialize(
        stored.groupBy(folded(col("name")).alias("text"))
        .agg(
            count_distinct("name").alias("candidates"), F.min("name").alias("candidate")
        )
        .withColumn("id", monotonically_increasing_id())
    )
    no_exact_match = normalized.select("text").subtract(lookup_df.select("text"))
    no_exact_match = materialize(
        no_exact_match.withColumn("id", monotonically_increasing_id())
    )
    fuzzy_matches = (
        find_single_edit_pairs(no_exact_match, lookup_df)
        .join(lookup_df.withColumnRenamed("text", "right_text"), "right_text")
        .groupBy(col("left_text").alias("text"))
        .agg(
            F.sum("candidates").alias("candidates"),
            F.min("candidate").alias("candidate"),
        )
    )
    return normalized.join(
        lookup_df.drop("id").unionByName(fuzzy_matches), "text", "left"
    ).select(
        *unmatched.columns,
        coalesce("candidates", lit(0)).alias("candidates"),
        when(col("candidates") == 1, col("candidate")).alias("suggested_value"),
    )


def suggest_name_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest stored names as corrections for unmatched client, department and project names.

    A single unmatched name causes the whole batch to be rejected.
    """
    tables = open_tables(spark, data_dir)
    reference = col("reference_name")
    unmatched = unmatched_references(spark, data_dir).filter(
        reference.isin(*_NAME_FOREIGN_KEYS)
    )
    unmatched = materialize(unmatched.select(reference, "unmatched_value", "row_count"))

    def suggest_fixes(foreign_key: str) -> DataFrame:
        _, lookup = FOREIGN_KEYS[foreign_key]
        stored = tables.read(lookup.table).select(col(lookup.name).alias("name"))
        return find_nearest_names(unmatched.filter(reference == foreign_key), stored)

    return union_all(map_concurrently(spark, suggest_fixes, _NAME_FOREIGN_KEYS))
