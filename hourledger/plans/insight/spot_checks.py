"""Cost quantiles and stratified samples by month and department, for manual review of entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    row_number,
    xxhash64,
)

from hourledger.functions.dates import start_of_month
from hourledger.functions.money import cost
from hourledger.operators.joins import join_groups, join_lookup
from hourledger.plans.billing.pay import with_year_month
from hourledger.scratch import materialize
from hourledger.sources.store import Tables, open_tables

_STRATUM_KEY = ["month", "department_id"]
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the group size divided by this value.
_ACCURACY = 10_000


def _read_entries(tables: Tables) -> DataFrame:
    entries = join_lookup(
        tables.work(), tables.employees(), ["employee_id"], spread_by=["work_id"]
    )
    return entries.withColumn("month", start_of_month("work_date"))


def approx_entry_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of entry cost per month and department."""
    quantiles = percentile_approx(
        cost().cast("double"), list(_QUANTILES.values()), _ACCURACY
    )
    strata = (
        _read_entries(open_tables(spark, data_dir))
        .groupBy(*_STRATUM_KEY)
        .agg(count("*").alias("entries"), quantiles.alias("quantiles"))
    )
    return with_year_month(strata).select(
        "year_month",
        "department_id",
        "entries",
        *(col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def audit_sample(
    spark: SparkSession, data_dir: str, draws: int = 25, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of `draws` entries per month and department.

    The entries with the lowest id hashes are sampled. They can only belong to the `draws`
    employees with the lowest minimum hashes, so only those employees' entries are ranked. Each
    task applies the limit before the shuffle, so a full stratum is never sent to one partition.
    """
    tables = open_tables(spark, data_dir)
    sheet_key = ["month", "employee_id"]
    entries = tables.work().select(
        start_of_month("work_date").alias("month"),
        "employee_id",
        "work_id",
        xxhash64(lit(seed), "work_id").alias("lot"),
    )

    def select_lowest_hashes(df: DataFrame) -> DataFrame:
        hash_rank = row_number().over(Window.partitionBy(*_STRATUM_KEY).orderBy("lot"))
        return df.withColumn("draw_no", hash_rank).filter(col("draw_no") <= draws)

    employee_departments = tables.employees().select("employee_id", "department_id")
    sheets = entries.groupBy(*sheet_key).agg(
        count("*").alias("entries"), F.min("lot").alias("lot")
    )
    sheets = materialize(sheets.join(employee_departments, "employee_id"))
    stratum_sizes = sheets.groupBy(*_STRATUM_KEY).agg(
        F.sum("entries").alias("population")
    )
    candidates = materialize(
        select_lowest_hashes(sheets)
        .drop("lot", "draw_no")
        .join(stratum_sizes, _STRATUM_KEY)
    )
    sample = select_lowest_hashes(
        join_groups(entries, candidates, sheet_key, ["work_id"], "entries")
    )
    return with_year_month(sample).select(
        "year_month", "department_id", "draw_no", "work_id", "population"
    )
