"""Bounded, deterministic sampling for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64


def sample_by_hash(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample about `limit` rows, never more, by the hash of `key_col`.

    Inputs with at most `limit` rows are returned in full. Rows are filtered within each partition
    first, so the final limit does not collect `limit` rows from every task.
    """
    bucket = pmod(xxhash64(key_col), lit(max(df.count(), 1)))
    return df.filter(bucket < limit).orderBy(bucket, key_col).limit(limit)
