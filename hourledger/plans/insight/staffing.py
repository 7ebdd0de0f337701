"""Staffing reports: projects connected by shared employees, and headcount per client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    unix_date,
    xxhash64,
)

from hourledger.functions.dates import start_of_month, year_month
from hourledger.operators.components import group_linked_nodes
from hourledger.operators.joins import join_lookup
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables

# A theta sketch is exact up to 2**14 values, and has a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def staffing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly connected components of projects linked by shared employees, with sizes."""
    assignments = materialize(
        open_tables(spark, data_dir)
        .work()
        .select(
            unix_date(start_of_month("work_date")).alias("scope"),
            col("project_id").alias("node"),
            col("employee_id").alias("tie"),
        )
        .distinct()
    )
    # Count each employee once, under their lowest project id.
    employee_count = count_if(col("node") == col("hub")).alias("people")
    projects = materialize(group_linked_nodes(assignments, employee_count))
    component_sizes = projects.groupBy("scope", "group_id").agg(
        count("*").alias("group_projects"), F.sum("people").alias("group_employees")
    )
    return join_lookup(
        projects, component_sizes, ["scope", "group_id"], spread_by=["node"]
    ).select(
        year_month(date_from_unix_date("scope")).alias("year_month"),
        col("node").alias("project_id"),
        "group_id",
        "group_projects",
        "group_employees",
    )


def _estimate_distinct_count(value: Column) -> Column:
    sketch = theta_sketch_agg(value, _SKETCH_BITS)
    return theta_sketch_estimate(sketch).cast("bigint")


def approx_client_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and estimate distinct employees and person-days per client and quarter.

    The sketches use little memory for small clients and bounded memory for large ones. They are
    unaffected by row order and duplicates.
    """
    tables = open_tables(spark, data_dir)
    return (
        join_lookup(
            tables.work(), tables.projects(), ["project_id"], spread_by=["work_id"]
        )
        .groupBy("client_id", trunc("work_date", "quarter").alias("quarter_start"))
        .agg(
            count("*").alias("entries"),
            _estimate_distinct_count(col("employee_id")).alias("headcount"),
            _estimate_distinct_count(xxhash64("employee_id", "work_date")).alias(
                "person_days"
            ),
        )
    )
