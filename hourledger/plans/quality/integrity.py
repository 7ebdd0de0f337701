"""Checks for unenforced constraints: duplicate keys, orphaned foreign keys and unmatched names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from hourledger.feeds import (
    CLIENTS,
    EMPLOYEE_DEPARTMENT,
    EMPLOYEES,
    PROJECT_CLIENT,
    PROJECTS,
    TIMESHEETS,
    WORK_EMPLOYEE,
    WORK_PROJECT,
)
from hourledger.operators.constraints import (
    find_invalid_primary_keys,
    find_null_fields,
    find_duplicate_keys,
)
from hourledger.operators.joins import HotKeys, join_lookup
from hourledger.operators.keys import union_all, anti_join
from hourledger.schemas import SNAPSHOT_TABLES
from hourledger.sources.store import open_tables

# Load keys identify rows that are already stored; lookup keys resolve a name to an id.
STORE_KEYS = {
    "client_load": (CLIENTS, CLIENTS.load_key),
    "client_lookup": (CLIENTS, (PROJECT_CLIENT.name,)),
    "project_load": (PROJECTS, PROJECTS.load_key),
    "project_lookup": (PROJECTS, (WORK_PROJECT.name,)),
    "employee_load": (EMPLOYEES, EMPLOYEES.load_key),
    "employee_lookup": (EMPLOYEES, (WORK_EMPLOYEE.name,)),
    "work_load": (TIMESHEETS, TIMESHEETS.load_key),
}

FOREIGN_KEYS = {
    "project_client": (PROJECTS, PROJECT_CLIENT),
    "employee_department": (EMPLOYEES, EMPLOYEE_DEPARTMENT),
    "work_employee": (TIMESHEETS, WORK_EMPLOYEE),
    "work_project": (TIMESHEETS, WORK_PROJECT),
}

PRIMARY_KEYS = {
    "stored_clients": ("client_id",),
    "stored_projects": ("project_id",),
    "stored_employees": ("employee_id",),
    "stored_work": ("work_id",),
    "departments": ("department_id",),
    "report_versions": ("report_type", "from_date"),
}

_NULLABLE_COLUMNS = ("version_name",)


def repeated_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate load and lookup keys in the store, which could double-count hours or bills."""
    tables = open_tables(spark, data_dir)
    return union_all(
        find_duplicate_keys(
            tables.read(feed.table),
            key,
            F.min(feed.id).alias("first_id"),
            F.max(feed.id).alias("last_id"),
        ).select(lit(name).alias("key_name"), "first_id", "last_id", "row_count")
        for name, (feed, key) in STORE_KEYS.items()
    )


def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered client, department and project names and PESELs with no match in the store."""
    tables = open_tables(spark, data_dir)
    results = []
    for name, (feed, lookup) in FOREIGN_KEYS.items():
        value_counts = (
            tables.feed(feed)
            .filter(col(lookup.column) != "")
            .groupBy(col(lookup.column).alias("unmatched_value"))
            .agg(
                F.count("*").alias("row_count"),
                F.min("batch_id").alias("first_batch_id"),
                F.max("batch_id").alias("last_batch_id"),
            )
        )
        lookup_df = tables.read(lookup.table).withColumnRenamed(
            lookup.name, "unmatched_value"
        )
        unmatched = anti_join(value_counts, lookup_df, ["unmatched_value"])
        results.append(unmatched.select(lit(name).alias("reference_name"), "*"))
    return union_all(results)


def store_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows or fields that violate each primary key, foreign key and not-null constraint.

    Parquet enforces none of them, so run this after anything but the loader has written a table.
    """
    tables = open_tables(spark, data_dir)

    def summarize(
        table: str, kind: str, columns: tuple[str, ...], invalid: DataFrame
    ) -> DataFrame:
        count = F.sum("row_count") if "row_count" in invalid.columns else F.count("*")
        return invalid.agg(
            lit(table).alias("table_name"),
            lit(kind).alias("constraint_kind"),
            lit(", ".join(columns)).alias("column_names"),
            coalesce(count, lit(0)).alias("violations"),
        )

    summaries = []
    for table, key in PRIMARY_KEYS.items():
        df = tables.read(table)
        required = tuple(
            name for name in SNAPSHOT_TABLES[table] if name not in _NULLABLE_COLUMNS
        )
        summaries.append(
            summarize(table, "primary_key", key, find_invalid_primary_keys(df, key))
        )
        summaries.append(
            summarize(table, "not_null", ("*",), find_null_fields(df, required))
        )
    for feed, lookup in FOREIGN_KEYS.values():
        id_counts = (
            tables.read(feed.table)
            .groupBy(lookup.id)
            .agg(F.count("*").alias("row_count"))
        )
        orphaned = anti_join(id_counts.dropna(), tables.read(lookup.table), [lookup.id])
        summaries.append(summarize(feed.table, "foreign_key", (lookup.id,), orphaned))
    return union_all(summaries)


def work_outside_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries dated outside the project's date range or before the employee's hire date."""
    tables = open_tables(spark, data_dir)
    work_date = col("work_date")
    flags = {
        "before_start": work_date < col("start_date"),
        "after_end": work_date > col("end_date"),
        "before_hire": work_date < col("employment_date"),
    }
    hot_keys = HotKeys(tables.work(), ["project_id"], ["employee_id"])
    project_dates = tables.projects().select("project_id", "start_date", "end_date")
    hire_dates = tables.employees().select("employee_id", "employment_date")
    work = join_lookup(
        tables.work(), project_dates, ["project_id"], ["work_id"], "left", hot_keys
    )
    return (
        join_lookup(work, hire_dates, ["employee_id"], ["work_id"], "left", hot_keys)
        .withColumns(flags)
        .select(
            "work_id", "employee_id", "project_id", "work_date", "hours_worked", *flags
        )
        .fillna(False)
        .filter(" OR ".join(flags))
    )
