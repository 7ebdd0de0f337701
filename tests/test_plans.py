"""Tests for the physical plan properties that determine whether jobs scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit, when

from hourledger.catalog import all_jobs, writes_to_store
from hourledger.feeds import WORK_PROJECT
from hourledger.plans.billing.closing import double_billing_credits
from hourledger.plans.billing.invoices import itemised_invoices, monthly_invoices
from hourledger.plans.billing.pay import monthly_payroll
from hourledger.plans.ingest.backfill import backfill_work_with_ids
from hourledger.plans.ingest.replay import ingest_timesheets
from hourledger.plans.ingest.rows import with_parent_id
from hourledger.plans.insight.attendance import resend_differences, timesheet_grid
from hourledger.plans.insight.costs import overtime_hours
from hourledger.plans.insight.spot_checks import audit_sample
from hourledger.plans.insight.staffing import approx_client_headcount
from hourledger.plans.models.anomalies import unusual_timesheets
from hourledger.plans.quality.integrity import work_outside_dates
from hourledger.plans.quality.matching import similar_client_names
from hourledger.plans.quality.violations import timesheet_row_violations
from hourledger.sources.store import open_tables
from tests.helpers import (
    NO_BROADCAST,
    client,
    max_partition_rows,
    logged_events,
    plan_nodes,
    get_physical_plan,
    rows_scanned,
    run_selected_jobs,
    settings,
    write_snapshot,
)

READ_ONLY_JOBS = [job for job in all_jobs() if not writes_to_store(job)]


@pytest.fixture(scope="module")
def blank_runs(request, spark, blank):
    """Return each job's plan with broadcasts disabled, and whether empty input yields no rows."""

    def run_job(job) -> tuple[str, bool]:
        result_df = job(spark, blank)
        return get_physical_plan(result_df), result_df.isEmpty()

    with settings(spark, NO_BROADCAST):
        return run_selected_jobs(request, run_job)


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda job: job.__name__)
def test_read_only_job_requires_no_broadcast_cross_join_or_python_udf(blank_runs, job):
    plan, is_empty = blank_runs[job].result()
    assert not re.search("Broadcast|CartesianProduct|EvalPython", plan)
    assert is_empty or job.__name__ == "store_constraint_report"


def test_skewed_join_key_is_split_when_lookup_is_too_large_to_broadcast(spark):
    skewed_name = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast("string")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        col("id").alias("row_id"),
        lit(1).alias("batch_id"),
        skewed_name.alias("project_name"),
    )
    projects_df = spark.range(5000).selectExpr(
        "id AS project_id", "string(id) AS project_name"
    )
    small_cluster_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with settings(spark, NO_BROADCAST | small_cluster_conf):
        assert (
            max_partition_rows(with_parent_id(skewed_df, WORK_PROJECT, projects_df))
            < 5000
        )


@pytest.mark.parametrize(
    "job",
    [
        approx_client_headcount,
        monthly_payroll,
        timesheet_row_violations,
        work_outside_dates,
    ],
)
def test_large_lookup_joins_are_salted(spark, awkward, job):
    with settings(spark, NO_BROADCAST):
        joins = re.findall(r"Join \[.*", get_physical_plan(job(spark, awkward)))
    assert joins and all("_salt" in join for join in joins)


def test_pairs_for_common_name_are_balanced_across_partitions(spark, tmp_path):
    same_name_clients = [
        client(client_id, client_name="Acme") for client_id in range(400)
    ]
    pairs_df = similar_client_names(
        spark, write_snapshot(tmp_path, stored_clients=same_name_clients)
    )
    assert pairs_df.count() == 400 * 399 // 2
    assert max_partition_rows(pairs_df) <= 3 * pairs_df.count() / min(
        spark.sparkContext.defaultParallelism, 8
    )


@pytest.mark.parametrize("job", [monthly_payroll, timesheet_grid, overtime_hours])
def test_entries_are_shuffled_once(spark, awkward, job):
    assert (
        get_physical_plan(job(spark, awkward)).count("Exchange hashpartitioning") == 1
    )


def test_unused_columns_are_pruned(spark, awkward):
    plan = get_physical_plan(monthly_payroll(spark, awkward))
    assert not re.search("description|work_id|phone_number", plan)


def test_text_is_parsed_once(spark, awkward):
    assert (
        get_physical_plan(resend_differences(spark, awkward)).count("as decimal(9,4))")
        == 1
    )


def test_sample_limit_is_applied_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit .* 25, Partial",
        get_physical_plan(audit_sample(spark, awkward)),
    )


@pytest.mark.parametrize(
    ("job", "passes"),
    [
        (monthly_payroll, 1),
        (monthly_invoices, 1),
        (itemised_invoices, 1),
        (work_outside_dates, 2),
        (audit_sample, 2),
        (double_billing_credits, 2),
        (unusual_timesheets, 2),
    ],
)
def test_work_table_scans_are_bounded_with_large_lookups(
    spark, sample, tmp_path, job, passes
):
    with settings(spark, NO_BROADCAST), logged_events(spark, tmp_path) as events:
        job(spark, sample).write.format("noop").mode("overwrite").save()
    row_count = open_tables(spark, sample).work().count()
    assert row_count <= rows_scanned(events, "stored_work") <= passes * row_count


@pytest.mark.parametrize("job", [ingest_timesheets, backfill_work_with_ids])
def test_write_job_requires_no_broadcast_or_row_collection(
    spark, sample, tmp_path, job
):
    with settings(spark, NO_BROADCAST), logged_events(spark, tmp_path) as events:
        job(spark, sample)
    plan_text = "\n".join({node["simpleString"] for node in plan_nodes(events)})
    assert "InsertIntoHadoopFsRelationCommand" in plan_text
    assert not re.search(
        r"Broadcast|CartesianProduct|EvalPython|collect_list\(.*entry_xml", plan_text
    )
