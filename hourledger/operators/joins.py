"""Skew-resistant joins that salt hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, pmod, sequence, when

from hourledger.scratch import materialize

# Maximum number of hot keys to salt, and the number of salt buckets per hot key.
MAX_HOT_KEYS = 32
SALTS = 512

# Capacity of the top-k sketch. It detects every key that accounts for at least 1% of the rows.
_MAX_TRACKED_KEYS = 512


class HotKeys:
    """The most frequent values of a DataFrame's join keys, computed lazily in a single scan."""

    def __init__(self, df: DataFrame, *keys: Sequence[str]) -> None:
        self.rows = df
        self._keys = [tuple(key) for key in keys]

    @cached_property
    def counts(self) -> dict[tuple[str, ...], list[tuple[int, int]]]:
        """The (hash, row count) pairs of the most frequent values of each join key."""
        hashes = (_key_hash(self.rows, key) for key in self._keys)
        sketches = (
            f"approx_top_k({key_hash}, {MAX_HOT_KEYS}, {_MAX_TRACKED_KEYS})"
            for key_hash in hashes
        )
        return dict(
            zip(self._keys, self.rows.selectExpr(*sketches).first(), strict=True)
        )

    def condition(self, key: Sequence[str]) -> Column | None:
        """Return a predicate matching the hot values of `key`, or None if there are none."""
        top_counts = self.counts[tuple(key)]
        if all(row_count < SALTS for _, row_count in top_counts):
            return None
        return _is_hot(_key_hash(self.rows, key), top_counts)


def prepare_lookup_joins(
    df: DataFrame, lookups: Mapping[str, DataFrame]
) -> tuple[DataFrame, HotKeys]:
    """Return `df` and its hot keys for joining to `lookups`, a mapping of join column to table.

    If any lookup is too large to broadcast, `df` is materialized first to avoid recomputing it.
    """
    if not all(map(_fits_broadcast, lookups.values())):
        df = materialize(df)
    return df, HotKeys(df, *zip(lookups))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup` with an inner, left, semi or anti join.

    Uses a plain join if either side is within the session's broadcast threshold. Otherwise, one
    scan finds the hot keys, their rows are salted, and their lookup rows are replicated per salt.
    Adaptive query execution (AQE) is not enough here: it detects skew by compressed size, and hot
    keys compress well. The choice of salted keys does not affect the result.

    Args:
        spread_by: Columns that distinguish rows with the same key, hashed to produce the salt.
        like: A DataFrame that has the same hot keys as `df` and is cheaper to scan, or its
            `HotKeys` to reuse that scan across joins.
    """
    hot_keys = (
        like
        if isinstance(like, HotKeys)
        else HotKeys(df if like is None else like, key)
    )
    if _fits_broadcast(lookup) or _fits_broadcast(hot_keys.rows):
        return df.join(lookup, list(key), how)
    is_hot = _is_hot(_key_hash(hot_keys.rows, key), hot_keys.counts[tuple(key)])
    return _salted_join(df, lookup, key, spread_by, how, is_hot)


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    size: str,
    how: str = "inner",
    may_broadcast: bool = True,
) -> DataFrame:
    """Like `join_lookup`, for a materialized aggregate of `df` with row counts in column `size`.

    The counts identify the hot keys. Disable `may_broadcast` if the aggregate contains long
    strings, since their compressed size is an unreliable estimate.
    """
    if not may_broadcast:
        df = df.hint("merge")
        groups = groups.hint("merge")
    elif _fits_broadcast(groups):
        return df.join(groups, list(key), how)
    key_hash = _key_hash(df, key)
    top_counts = (
        groups.selectExpr(key_hash, size).orderBy(desc(size)).limit(MAX_HOT_KEYS)
    )
    return _salted_join(
        df, groups, key, spread_by, how, _is_hot(key_hash, top_counts.collect())
    )


def _key_hash(df: DataFrame, key: Sequence[str]) -> str:
    types = dict(df.dtypes)
    return (
        f"xxhash64({', '.join(f'try_cast({name} AS {types[name]})' for name in key)})"
    )


def _is_hot(key_hash: str, top_counts: Sequence[tuple[int, int]]) -> Column:
    hot_hashes = [f"{value}L" for value, row_count in top_counts if row_count >= SALTS]
    return expr(f"{key_hash} IN ({', '.join(hot_hashes or ['0L'])})")


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    is_hot: Column,
) -> DataFrame:
    # Add the salt even if no key is hot. It forces a new shuffle on both sides, which lets AQE
    # split the partitions of moderately skewed keys.
    num_salts = when(is_hot, SALTS).otherwise(1)
    salted = df.withColumn("_salt", pmod(F.hash(*spread_by), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def _fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's own estimate of the table is within `autoBroadcastJoinThreshold`."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
