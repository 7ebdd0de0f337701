"""Invoicing. Clients are billed the gross pay for a month's work on active projects, plus VAT.

Lines are aggregated by project before joining projects, and by client before joining clients, so
large projects and clients do not skew the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    row_number,
    sort_array,
    struct,
    trunc,
    try_divide,
)

from hourledger.functions.money import total_money, vat_on
from hourledger.operators.numbering import number_rows_per_group
from hourledger.plans.billing.pay import (
    build_priced_lines,
    is_project_active,
    with_year_month,
)
from hourledger.schemas import MONEY
from hourledger.scratch import materialize
from hourledger.sources.store import Store, Tables, open_tables

_BILLED_COLUMNS = ("hours_worked", "amount")


def _sum_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).cast(df.schema[name].dataType).alias(name) for name in columns]


def sum_by_project(
    lines: DataFrame, projects: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Sum `sum_cols` by month and active project, and join the project columns."""
    totals = lines.groupBy("month", "project_id").agg(*_sum_columns(lines, sum_cols))
    return totals.join(projects, "project_id").filter(is_project_active())


def sum_by_client(
    items: DataFrame, clients: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Roll up project totals by month and known client, and join the client columns."""
    totals = items.groupBy("month", "client_id").agg(*_sum_columns(items, sum_cols))
    return with_year_month(totals.join(clients, "client_id"))


def build_invoices(
    lines: DataFrame, tables: Tables, carried: Sequence[str] = ()
) -> DataFrame:
    """Build one invoice per month and client from priced lines, also summing `carried` columns."""
    sum_cols = (*_BILLED_COLUMNS, *carried)
    items = sum_by_project(
        lines.withColumnRenamed("gross", "amount"), tables.projects(), sum_cols
    )
    return _with_vat_and_total(sum_by_client(items, tables.clients(), sum_cols))


def _with_vat_and_total(invoices: DataFrame) -> DataFrame:
    total = (col("amount") + col("vat")).cast(MONEY)
    return invoices.withColumn("vat", vat_on("amount")).withColumn("total", total)


def build_invoices_for_months(
    tables: Tables, months: Sequence[str] | None = None
) -> DataFrame:
    """Build invoices from the stored entries for the given yyyyMM months (default: all)."""
    return build_invoices(
        build_priced_lines(tables.work(months), tables.employees()), tables
    )


def monthly_invoices(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Issue invoices for the given yyyyMM months (default: all), leaving other months unchanged."""
    tables = open_tables(spark, data_dir)
    invoice_table = Store.create(spark, store_dir).table("invoices")
    invoice_table.replace_partitions(
        build_invoices_for_months(tables, months=months), months or ()
    )
    return invoice_table.read(months)


def itemised_invoices(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Issue invoices with an address and one item per project, numbered from 1 in each month."""
    tables = open_tables(spark, data_dir)
    lines = build_priced_lines(tables.work(months), tables.employees())
    items = sum_by_project(
        lines.withColumnRenamed("gross", "amount"), tables.projects(), _BILLED_COLUMNS
    )
    key = ["month", "client_id"]
    item_cols = ["project_id", "project_name", *_BILLED_COLUMNS]
    items = materialize(items.select(*key, *item_cols))

    # Sort and number only the invoice keys, then join the line item arrays last.
    invoice_keys = (
        items.select(*key).distinct().join(tables.clients(), "client_id", "left_semi")
    )
    invoice_numbers = number_rows_per_group(
        invoice_keys, ["month"], ["client_id"], "invoice_no"
    )
    item_array = sort_array(collect_list(struct(*item_cols))).alias("invoice_items")
    details = items.groupBy(*key).agg(*_sum_columns(items, _BILLED_COLUMNS), item_array)
    invoices = invoice_numbers.join(tables.clients(), "client_id").join(
        details.hint("merge"), key
    )

    invoice_table = Store.create(spark, store_dir).table("itemised_invoices")
    invoice_table.replace_partitions(
        _with_vat_and_total(with_year_month(invoices)), months or ()
    )
    return invoice_table.read(months)


def vat_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count, amount and invoiced VAT by quarter and VAT rate."""
    return (
        build_invoices_for_months(open_tables(spark, data_dir))
        .groupBy(trunc("month", "quarter").alias("quarter_start"), "vat_rate_percent")
        .agg(
            count("*").alias("invoices"),
            total_money("amount").alias("amount"),
            total_money("vat").alias("vat"),
        )
    )


def top_clients(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return each month's top clients by pre-VAT amount, with their share of the monthly total.

    Spark applies the limit in each task before the shuffle, which avoids sorting an entire month.
    """
    invoices = build_invoices_for_months(open_tables(spark, data_dir))
    rank_window = Window.partitionBy("year_month").orderBy(desc("amount"), "client_id")
    monthly_totals = invoices.groupBy("year_month").agg(
        F.sum("amount").alias("month_amount")
    )
    share = try_divide(col("amount").cast("double"), col("month_amount").cast("double"))
    return (
        invoices.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(monthly_totals, "year_month")
        .withColumn("amount_share", share)
        .select(
            "year_month", "place", "client_id", "client_name", "amount", "amount_share"
        )
    )
