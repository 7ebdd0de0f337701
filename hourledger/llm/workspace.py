"""Keeping the disk use of operators that take many steps to that of their largest step."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from hourledger.scratch import materialize, short_lived, create_scratch_folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def leaves_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have an operator run when called, and write its result to the shared checkpoint folder.

    Spark frees each step's shuffle as soon as the step is written, and the working copies that the
    operator made go once the result is.
    """

    @wraps(operator)
    def run(rows: DataFrame, *args, **options) -> DataFrame:
        spark = rows.sparkSession
        path = create_scratch_folder(spark, operator.__name__)
        setting = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            with short_lived():
                return materialize(operator(rows, *args, **options), path)
        finally:
            if setting != "true":
                spark.conf.set(_SHUFFLE_CLEANUP, setting)

    return run
