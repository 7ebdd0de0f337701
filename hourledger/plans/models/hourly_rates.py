"""Estimate expected hourly rates and flag likely data entry errors.

The log rate is modelled as an intercept per job position plus a shared linear trend in hire date.
Outliers far from their position's median are excluded from the fit. An unseen position falls back
to the department, then to the whole company. Employees are split into folds by PESEL and predicted
out of fold, so an incorrect rate never leaks into its own prediction.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    regr_sxx,
    regr_sxy,
    sequence,
    unix_date,
    when,
    xxhash64,
)

from hourledger.operators.joins import join_lookup
from hourledger.operators.medians import weighted_median
from hourledger.scratch import materialize
from hourledger.sources.store import open_tables

NUM_FOLDS = 5
OUTLIER_FACTOR = 2

_COHORT_KEY = ["fold", "breadth", "cohort"]
_POSITION_LEVEL = 0


def _explode_cohorts(employees: DataFrame) -> DataFrame:
    """Explode employees into position, department and company cohorts, in ascending `breadth`."""
    is_paid = col("salary_per_hour") > 0
    # Give one PESEL its own fold so that no training set is empty, even in a very small company.
    min_pesel = employees.filter(is_paid).agg(F.min("pesel")).scalar()
    hash_fold = pmod(xxhash64("pesel"), lit(NUM_FOLDS))
    cohorts = array("job_position", col("department_id").cast("string"), lit(""))
    return employees.withColumn(
        "fold",
        when(col("pesel") == min_pesel, NUM_FOLDS).otherwise(hash_fold).cast("int"),
    ).select(
        "employee_id",
        "salary_per_hour",
        "fold",
        when(is_paid, log("salary_per_hour")).alias("log_rate"),
        (unix_date("employment_date") / 365.25).alias("hired"),
        posexplode(cohorts).alias("breadth", "cohort"),
    )


def _fit_cohort_regressions(members: DataFrame) -> DataFrame:
    """Fit a linear regression per fold and cohort on all other folds, excluding outliers."""
    other_folds = array_remove(sequence(lit(0), lit(NUM_FOLDS)), col("fold"))
    training = members.dropna(subset="log_rate").withColumn(
        "fold", explode(other_folds)
    )
    medians = weighted_median(
        training, _COHORT_KEY, F.round("log_rate", 2), lit(1), "median"
    )
    is_inlier = F.abs(col("log_rate") - col("median")) < math.log(OUTLIER_FACTOR)
    cohort_stats = materialize(
        join_lookup(training, medians, _COHORT_KEY, spread_by=["employee_id"])
        .filter(is_inlier)
        .groupBy(*_COHORT_KEY)
        .agg(
            avg("log_rate").alias("level"),
            avg("hired").alias("mean_hired"),
            F.min("hired").alias("first_hired"),
            F.max("hired").alias("last_hired"),
            regr_sxx("log_rate", "hired").alias("sxx"),
            regr_sxy("log_rate", "hired").alias("sxy"),
        )
    )
    trends = (
        cohort_stats.filter(col("breadth") == _POSITION_LEVEL)
        .groupBy("fold")
        .agg(
            (F.sum("sxy") / (F.sum("sxx") + 1)).alias("trend"),
            F.min("first_hired").alias("earliest"),
            F.max("last_hired").alias("latest"),
        )
    )
    return join_lookup(cohort_stats, trends, ["fold"], spread_by=["cohort"])


def predict_rates(employees: DataFrame) -> DataFrame:
    """Predict each employee's `expected_rate` and flag rates over twice or under half of it."""
    members = _explode_cohorts(employees)
    clamped_hire_year = least(greatest("hired", "earliest"), "latest")
    estimate = exp(
        col("level") + col("trend") * (clamped_hire_year - col("mean_hired"))
    )
    most_specific_estimate = min_by(estimate, when(isnotnull("level"), col("breadth")))
    rate = col("salary_per_hour")
    expected = col("expected_rate")
    is_outlier = (rate > expected * OUTLIER_FACTOR) | (rate < expected / OUTLIER_FACTOR)
    return (
        join_lookup(
            members,
            _fit_cohort_regressions(members),
            _COHORT_KEY,
            spread_by=["employee_id"],
            how="left",
        )
        .groupBy("employee_id", "salary_per_hour")
        .agg(F.round(most_specific_estimate, 6).alias("expected_rate"))
        .withColumn("is_suspect", coalesce(is_outlier, lit(False)))
    )


def expected_hourly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored employee's rate and the rate predicted from position and hire date."""
    return predict_rates(open_tables(spark, data_dir).employees())
