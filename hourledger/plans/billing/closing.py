"""Month-end close and reconciliation of unbilled or double-billed hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, min_by, when

from hourledger.feeds import TIMESHEETS
from hourledger.functions.dates import in_months
from hourledger.functions.money import (
    round_to_cents,
    cost,
    total_hours,
    total_money,
    vat_on,
)
from hourledger.operators.constraints import find_duplicate_keys
from hourledger.operators.joins import join_lookup, prepare_lookup_joins
from hourledger.operators.keys import all_not_null, first_per_key, anti_join
from hourledger.operators.timeline import distinct_months
from hourledger.parallel import run_concurrently
from hourledger.plans.billing.invoices import (
    build_invoices,
    sum_by_client,
    sum_by_project,
)
from hourledger.plans.billing.pay import (
    sum_hours_by_line,
    pay_lines,
    with_pay,
    build_priced_lines,
    is_project_active,
    with_year_month,
)
from hourledger.plans.ingest.loader import load_staged, stage
from hourledger.plans.ingest.merges import get_valid_entries
from hourledger.plans.ingest.rows import due_month, read_candidate_stored_rows
from hourledger.plans.ingest.working_copy import prepare_working_copy
from hourledger.schemas import MONEY, TYPED_TABLES
from hourledger.scratch import materialize
from hourledger.sources.store import Store, Tables, open_tables


def close_months(store: Store, months: Sequence[str]) -> DataFrame:
    """Rebuild the `pay_lines` and `invoices` partitions for `months` from all current entries.

    Returns the invoices, each with a count of its entries that were added by the loader.
    """
    entries = store.table(TIMESHEETS.table).read(months)
    hours = materialize(
        sum_hours_by_line(entries, count("batch_id").alias("entries_added"))
    )
    lines = pay_lines(hours, store.employees(), store.projects())
    invoices = build_invoices(
        with_pay(hours, store.employees()), store, carried=["entries_added"]
    )
    run_concurrently(
        store.spark,
        lambda: store.table("pay_lines").replace_partitions(lines, months),
        lambda: store.table("invoices").replace_partitions(invoices, months),
    )
    return invoices


def month_end_close(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load incoming timesheets, then reissue pay lines and invoices for months with new entries."""
    source = open_tables(spark, data_dir)
    incoming = {TIMESHEETS: source.feed(TIMESHEETS)}
    store, _ = prepare_working_copy(
        source,
        TYPED_TABLES,
        store_dir,
        lambda store: stage(store, source.batches(), incoming),
    )
    nonempty_loads = load_staged(store, [TIMESHEETS]).filter(col("rows_added") > 0)
    months = distinct_months(
        store.batches().join(nonempty_loads, "batch_id", "left_semi"), due_month()
    )
    invoices = close_months(store, months)
    return invoices.select(
        "year_month", "client_id", "entries_added", "amount", "vat", "total"
    )


def billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's recorded hours into billed, dropped and orphaned hours.

    Hours are dropped if their project ended before the month, and orphaned if their employee,
    project or client is missing from the store.
    """
    tables = open_tables(spark, data_dir)
    projects = join_lookup(
        tables.projects(),
        tables.clients(),
        ["client_id"],
        spread_by=["project_id"],
        how="left",
    )
    totals = (
        build_priced_lines(tables.work(), tables.employees(), how="left")
        .groupBy(
            "month", "project_id", isnotnull("salary_per_hour").alias("has_employee")
        )
        .agg(total_hours().alias("hours_worked"), F.sum(cost()).alias("cost"))
        .join(projects, "project_id", "left")
    )
    is_matched = col("has_employee") & all_not_null(["end_date", "vat_rate_percent"])
    is_dropped = is_matched & ~is_project_active()
    hours = col("hours_worked")
    return (
        with_year_month(totals)
        .groupBy("year_month")
        .agg(
            total_hours().alias("recorded_hours"),
            total_hours(when(is_matched & is_project_active(), hours)).alias(
                "billed_hours"
            ),
            total_hours(when(is_dropped, hours)).alias("dropped_hours"),
            total_hours(when(~is_matched, hours)).alias("orphaned_hours"),
            total_money(when(is_dropped, col("cost"))).alias("dropped_cost"),
            count_if(is_dropped).alias("dropped_projects"),
        )
    )


def amended_invoices(adjustments: DataFrame, tables: Tables) -> DataFrame:
    """Return the invoices that change when `adjustments` are added to the stored entries.

    Only the affected months are read, and only the affected clients are repriced.
    """
    changes = materialize(sum_hours_by_line(adjustments))
    project_clients = tables.projects().select("project_id", "client_id")
    clients = project_clients.join(
        changes.select("project_id").distinct(), "project_id"
    ).select("client_id")
    affected_projects = materialize(
        join_lookup(
            project_clients,
            clients.distinct(),
            ["client_id"],
            ["project_id"],
            "left_semi",
        )
    )

    billed = tables.work(distinct_months(changes, "month")).withColumn(
        "old_hours", col("hours_worked")
    )
    entries = billed.unionByName(
        changes.withColumnRenamed("month", "work_date"), allowMissingColumns=True
    )
    hours, hot_keys = prepare_lookup_joins(
        sum_hours_by_line(entries, total_hours("old_hours").alias("old_hours")),
        {"project_id": affected_projects, "employee_id": tables.employees()},
    )
    hours = join_lookup(
        hours, affected_projects, ["project_id"], ["employee_id"], "left_semi", hot_keys
    )
    amounts = {
        "old_amount": round_to_cents(cost("old_hours")),
        "new_amount": col("gross"),
    }
    lines = with_pay(hours, tables.employees(), like=hot_keys).withColumns(amounts)
    items = sum_by_project(lines, tables.projects(), list(amounts))
    vat_change = (vat_on("new_amount") - vat_on("old_amount")).cast(MONEY)
    return (
        sum_by_client(items, tables.clients(), list(amounts))
        .filter(col("old_amount") != col("new_amount"))
        .select("year_month", "client_id", *amounts, vat_change.alias("vat_change"))
    )


def invoice_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute invoice amount and VAT corrections for late timesheets in already billed months."""
    tables = open_tables(spark, data_dir)
    key = TIMESHEETS.load_key
    is_billed = in_months("work_date", distinct_months(tables.work(), "work_date"))
    candidates = materialize(
        first_per_key(get_valid_entries(tables).filter(is_billed), key)
    )
    existing = read_candidate_stored_rows(candidates, TIMESHEETS, tables)
    return amended_invoices(anti_join(candidates, existing, key), tables)


def double_billing_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the invoice changes that would result from deduplicating the stored entries.

    The entry with the lowest id is kept for each employee, day and project.
    """
    tables = open_tables(spark, data_dir)
    reversal_hours = min_by("hours_worked", "work_id") - total_hours()
    reversals = find_duplicate_keys(
        tables.work(), TIMESHEETS.load_key, reversal_hours.alias("hours_worked")
    )
    return amended_invoices(reversals, tables)
