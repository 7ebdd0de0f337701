"""Account-level invoice reports: firm statements and the month-over-month revenue bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import add_months, col, count, lag, lead, max_by, when

from hourledger.functions.money import total_money
from hourledger.plans.billing.invoices import build_invoices_for_months
from hourledger.plans.billing.pay import with_year_month
from hourledger.plans.quality.matching import cluster_clients
from hourledger.sources.store import open_tables


def firm_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by month and firm, across all client records matched to that firm.

    A firm that changed its name or NIP has several client records and so gets several invoices.
    It is identified by the id of its earliest record and the name of its latest.
    """
    tables = open_tables(spark, data_dir)
    firms = cluster_clients(tables.clients()).withColumnRenamed("group_id", "firm_id")
    firm_names = (
        firms.join(tables.clients(), "client_id")
        .groupBy("firm_id")
        .agg(max_by("client_name", "client_id").alias("firm_name"))
    )
    sum_cols = ("amount", "vat", "total")
    return (
        build_invoices_for_months(tables)
        .join(firms, "client_id")
        .groupBy("year_month", "firm_id")
        .agg(
            count("*").alias("invoices"),
            *(total_money(name).alias(name) for name in sum_cols),
        )
        .join(firm_names, "firm_id")
        .select("year_month", "firm_id", "firm_name", "invoices", *sum_cols)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each invoiced month's revenue change from `opening` (prior month) to `closing`.

    The components are revenue from new (`gained`) and reactivated (`returned`) clients, expansion
    (`grown`), contraction (`shrunk`), and the negated prior revenue of churned clients (`lost`).
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    amount = col("amount")
    next_month = add_months("month", 1)
    invoices = build_invoices_for_months(open_tables(spark, data_dir)).withColumns(
        {
            "follows_on": lag(next_month).over(client_window) == col("month"),
            "goes_on": lead("month").over(client_window).eqNullSafe(next_month),
            "change": amount - lag("amount").over(client_window),
        }
    )
    is_consecutive = col("follows_on")
    change = col("change")
    components = {
        "gained": when(is_consecutive.isNull(), amount),
        "returned": when(~is_consecutive, amount),
        "grown": when(is_consecutive & (change > 0), change),
        "shrunk": when(is_consecutive & (change < 0), change),
    }
    monthly_totals = invoices.groupBy("month").agg(
        *(total_money(component).alias(name) for name, component in components.items()),
        total_money(when(~col("goes_on"), -amount)).alias("leaving"),
        total_money(amount).alias("closing"),
    )
    prior_totals = monthly_totals.select(next_month, "closing", "leaving").toDF(
        "month", "opening", "lost"
    )
    return (
        with_year_month(monthly_totals.join(prior_totals, "month", "left"))
        .fillna(0, ["opening", "lost"])
        .select("year_month", "opening", *components, "lost", "closing")
    )
