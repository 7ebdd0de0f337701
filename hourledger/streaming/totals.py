"""Streaming aggregations over stored work entries. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    date_add,
    explode_outer,
    get,
    lit,
    struct,
    transform,
    weekday,
    when,
)

from hourledger.functions.dates import start_of_week
from hourledger.functions.money import round_to_cents, cost, total_hours
from hourledger.operators.joins import join_groups
from hourledger.operators.timeline import distinct_months
from hourledger.plans.billing.invoices import sum_by_project
from hourledger.plans.billing.pay import build_priced_lines, with_year_month
from hourledger.plans.ingest.policy import HOURS_IN_A_DAY
from hourledger.plans.sheets import TICKS_PER_HOUR, as_hours, to_ticks, sum_by_day_index
from hourledger.scratch import materialize
from hourledger.sources.store import Snapshot, Store
from hourledger.streaming.runner import AVAILABLE_NOW, Pace, read_stream, run_stream


def upsert_stream(agg_df: DataFrame, store: Store, name: str, pace: Pace) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a table, and return the table."""
    table = store.table(name)
    run_stream(
        agg_df, store, name, lambda updates_df, _: table.upsert(updates_df), pace
    )
    return table.read()


def stream_daily_hours_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `daily_hours_alerts`: employees with over 24 hours in a day across all projects.

    The state is one row per employee and week, with an array element for each day. Updating a week
    replaces all its alerts, so a negative entry that brings a day back within the limit retracts
    that day's alert.
    """
    employee_week_key = ["employee_id", "week_start"]
    max_ticks = HOURS_IN_A_DAY * TICKS_PER_HOUR
    days_over_limit = transform(
        "ticks", lambda ticks, index: when(ticks > max_ticks, index)
    )
    alerts_df = (
        read_stream(Snapshot(spark, data_dir), "stored_work", pace)
        .select(
            "employee_id",
            start_of_week("work_date").alias("week_start"),
            weekday("work_date").alias("place"),
            to_ticks(col("hours_worked")).alias("ticks"),
        )
        .groupBy(*employee_week_key)
        .agg(
            sum_by_day_index("1", days=7).alias("entries"),
            sum_by_day_index("ticks", days=7).alias("ticks"),
        )
        .withColumn("place", explode_outer(array_compact(days_over_limit)))
        .select(
            *employee_week_key,
            date_add("week_start", "place").alias("work_date"),
            get("entries", "place").alias("entries"),
            as_hours(get("ticks", "place")).alias("hours_worked"),
        )
    )
    result_df = upsert_stream(
        alerts_df, Store.create(spark, store_dir), "daily_hours_alerts", pace
    )
    return result_df.drop("week_start")


def stream_weekly_project_hours(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `weekly_project_hours`: total hours and exact headcount per project and week.

    Weeks start on Monday. The stream aggregates hours per employee into `weekly_member_hours`, so
    its state consists of small rows distributed across the cluster rather than one growing set of
    employees per project. The teams affected by a micro-batch are re-aggregated from that table.
    """
    store = Store.create(spark, store_dir)
    member_table = store.table("weekly_member_hours")
    team_table = store.table("weekly_project_hours")
    team_key = ["project_id", "week_start"]
    member_key = [*team_key, "employee_id"]
    hours_agg = total_hours().alias("hours_worked")

    def upsert_weekly_hours(updates_df: DataFrame, _epoch_id: int) -> None:
        changed_teams_df = materialize(
            member_table.upsert(updates_df)
            .groupBy(*team_key)
            .agg(count("*").alias("changes"))
        )
        candidates_df = member_table.read(
            distinct_months(changed_teams_df, "week_start")
        )
        members_df = join_groups(
            candidates_df,
            changed_teams_df,
            team_key,
            ["employee_id"],
            "changes",
            "left_semi",
        )
        team_table.upsert(
            members_df.groupBy(*team_key).agg(hours_agg, count("*").alias("headcount"))
        )

    member_hours_df = (
        read_stream(Snapshot(spark, data_dir), "stored_work", pace)
        .withColumn("week_start", start_of_week("work_date"))
        .groupBy(*member_key)
        .agg(hours_agg)
    )
    run_stream(
        member_hours_df, store, "weekly_project_hours", upsert_weekly_hours, pace
    )
    return team_table.read()


def stream_client_accruals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain `client_accruals`: billable entry count, hours and cost per client and month.

    A streaming join would have to match individual entries to projects, and a hot project would
    cause skew. Instead, each micro-batch is aggregated as in an invoice run and added to the stored
    totals. Each row records the last epoch applied, so a replayed one is not double-counted.
    """
    source = Snapshot(spark, data_dir)
    store = Store.create(spark, store_dir)
    accruals_table = store.table("client_accruals")
    key_cols = ["year_month", "client_id"]
    sum_cols = ["entries", "hours_worked", "exact_cost"]

    def upsert_accruals(entries_df: DataFrame, epoch_id: int) -> None:
        lines_df = build_priced_lines(
            entries_df, source.employees(), count("*").alias("entries")
        )
        project_totals_df = sum_by_project(
            lines_df.withColumn("exact_cost", cost()), source.projects(), sum_cols
        )
        by_client = project_totals_df.groupBy("month", "client_id")
        increments_df = materialize(
            by_client.agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        existing_df = accruals_table.read(distinct_months(increments_df, "month"))
        totals_df = (
            with_year_month(increments_df)
            .join(
                existing_df.select(
                    *key_cols, struct("epoch", *sum_cols).alias("so_far")
                ),
                key_cols,
                "left",
            )
            .filter(~col("so_far.epoch").eqNullSafe(epoch_id))
            .withColumns(
                {
                    name: _add_decimals(name, accruals_table.schema[name])
                    for name in sum_cols
                }
            )
            .withColumns(
                {
                    "accrued_cost": round_to_cents(col("exact_cost")),
                    "epoch": lit(epoch_id),
                }
            )
        )
        accruals_table.upsert(totals_df)

    run_stream(
        read_stream(source, "stored_work", pace),
        store,
        "client_accruals",
        upsert_accruals,
        pace,
    )
    return accruals_table.read().drop("exact_cost", "epoch")


def _add_decimals(col_name: str, data_type: str) -> Column:
    """Add a column to its stored total, casting first since maximum precision would lose a digit."""
    return col(col_name).cast(data_type) + coalesce(
        f"so_far.{col_name}", lit(0).cast(data_type)
    )
