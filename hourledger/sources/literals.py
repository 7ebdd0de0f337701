"""Small literal DataFrames embedded in the query plan, so they need no Python worker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from hourledger.schemas import Schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    columns = (f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    return spark.range(0).selectExpr(*columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from `rows`, casting each value's string form to its column type."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = [
        struct(
            *(
                lit(None if value is None else str(value)).cast(dtype).alias(name)
                for value, (name, dtype) in zip(row, schema.items(), strict=True)
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))
