"""Exact, deterministic medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_median(
    df: DataFrame,
    group_by: Sequence[str],
    value: Column,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Return each group's lowest `value` whose cumulative weight is at least half the total.

    `value` must be rounded to a bounded set of bins. Rows are then aggregated into a histogram
    before the shuffle, and only the histogram is sorted. Unlike an approximate sketch, the result
    does not depend on row order.
    """
    histogram = df.groupBy(*group_by, value.alias(output_col)).agg(
        F.sum(weight).alias("_weight")
    )
    window = Window.partitionBy(*group_by)
    reaches_half = F.sum("_weight").over(window.orderBy(output_col)) * 2 >= F.sum(
        "_weight"
    ).over(window)
    return (
        histogram.withColumn("_reached", reaches_half)
        .filter("_reached")
        .groupBy(*group_by)
        .agg(F.min(output_col).alias(output_col))
    )
