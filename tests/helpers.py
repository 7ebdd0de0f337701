"""Test helpers for building small snapshots, comparing tables and inspecting query plans."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from hourledger.catalog import Job
from hourledger.schemas import SNAPSHOT_TABLES
from hourledger.sqlcheck import build_sql

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Configs that make a table of a few thousand rows too large for the session's shuffle partitions.
SMALL_TASKS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},4)": pa.decimal128(precision, 4)
        for precision in (7, 9, 12)
    },
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows as one Parquet file with the schema of the named snapshot table."""
    types = {
        column: _ARROW_TYPES[data_type]
        for column, data_type in SNAPSHOT_TABLES[name].items()
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write a snapshot with one Parquet file per table directory. Omitted tables are empty."""
    for name in SNAPSHOT_TABLES:
        write_table(
            folder / f"{name}.parquet" / "part-0.parquet", name, tables.get(name, [])
        )
    return str(folder)


def read_snapshot(folder: str) -> dict[str, list[dict]]:
    """Read all rows of a snapshot, keyed by table name."""
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in SNAPSHOT_TABLES
    }


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_to_comparable, value))
    return value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, Arrow table or list of rows to a multiset of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return Counter(
        map(_to_comparable, rows.to_pylist() if isinstance(rows, pa.Table) else rows)
    )


def run_sql(query: str, folder: str) -> pa.Table:
    """Run a query in DuckDB with the folder's tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.register(path.stem, pq.read_table(path))
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, name: str, folder: str) -> None:
    """Assert that column names, scalar types and all rows match the named reference query."""
    expected = run_sql(build_sql(name), folder)
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert to_multiset(actual) == to_multiset(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark's event log for a block. The yielded list is populated on exit."""
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    events = []
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    with (folder / "events").open() as log:
        events += map(json.loads, log)


def plan_nodes(events: list[dict]) -> Iterator[dict]:
    """Yield every node of every query plan in an event log."""
    stack = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    while stack:
        yield (node := stack.pop())
        stack += node["children"]


def rows_scanned(events: list[dict], table: str) -> int:
    """Count the rows scanned from a table by all tasks in an event log."""
    accumulator_ids = {
        metric["accumulatorId"]
        for node in plan_nodes(events)
        if f"/{table}" in node["metadata"].get("Location", "")
        for metric in node["metrics"]
        if metric["name"] == "number of output rows"
    }
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def task_metrics(events: list[dict]) -> list[dict]:
    """Return the metrics of every task in an event log."""
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def max_shuffle_rows_read(events: list[dict]) -> int:
    """Return the maximum number of shuffle records read by any task in an event log."""
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in task_metrics(events)
    )


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


def run_selected_jobs(
    request: pytest.FixtureRequest, action: Callable[[Job], object]
) -> dict[Job, Future]:
    """Apply `action` to the `job` parameter of every selected test that uses the calling fixture.

    Small jobs spend most of their time in query planning, so running them concurrently is several
    times faster. Any exception is raised in the test that requests the result.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        return {job: pool.submit(action, job) for job in jobs}


# The people, companies and IDs below are synthetic test data.


def client(client_id: int, **overrides) -> dict:
    """Build a `stored_clients` row."""
    return {
        "client_id": client_id,
        "client_name": f"Client {client_id}",
        "street": "Quay",
        "address": "Quay 1",
        "city": "Port",
        "postal_code": "00-001",
        "vat_rate_percent": Decimal(23),
        "phone": "000",
        "email": "desk@client.example",
        "nip": f"{client_id:010d}",
        **overrides,
    }


def project(project_id: int, **overrides) -> dict:
    """Build a `stored_projects` row."""
    return {
        "project_id": project_id,
        "project_name": f"Project {project_id}",
        "start_date": date(2020, 1, 1),
        "end_date": date(2030, 1, 1),
        "description": "No description",
        "client_id": 1,
        **overrides,
    }


def make_employee(employee_id: int, **overrides) -> dict:
    """Build a `stored_employees` row."""
    return {
        "employee_id": employee_id,
        "first_name": "Ada",
        "last_name": f"Number{employee_id}",
        "department_id": 1,
        "job_position": "Clerk",
        "phone_number": "000",
        "email": "ada@staff.example",
        "pesel": f"{employee_id:011d}",
        "salary_per_hour": Decimal(50),
        "employment_date": date(2019, 1, 1),
        **overrides,
    }


def entries(*rows: tuple[int, date, int, str | int], first_id: int = 1) -> list[dict]:
    """Build `stored_work` rows from (employee_id, work_date, project_id, hours) tuples."""
    return [
        {
            "work_id": work_id,
            "employee_id": employee_id,
            "work_date": work_date,
            "project_id": project_id,
            "hours_worked": Decimal(hours),
        }
        for work_id, (employee_id, work_date, project_id, hours) in enumerate(
            rows, first_id
        )
    ]


def make_batch(
    batch_id: int, received_at: datetime, work_month: str | None = None
) -> dict:
    """Build a `batches` row."""
    return {
        "batch_id": batch_id,
        "received_at": received_at,
        "work_month": work_month,
        "username": "loader",
        "hostname": "upload.example",
    }
