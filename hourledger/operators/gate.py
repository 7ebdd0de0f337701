"""Accept or reject whole batches using an ordered list of data quality rules.

Rows have a `row_id`, and both rows and batches have a `batch_id`. Any number of batches can be
validated in one query plan, and all row-level rules share a single pass. Verdicts are computed from
aggregates, and violation details are then collected only for the rule that rejected each batch:

    flagged = validator.mark(df)
    verdicts = validator.verdicts(flagged, batches)
    details = validator.decisive_violations(flagged, verdicts, failed_rules)
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    coalesce,
    col,
    count_if,
    explode,
    get,
    inline_outer,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from hourledger.functions.text import fill_null_label
from hourledger.operators.constraints import names_where, find_duplicate_keys
from hourledger.operators.joins import join_lookup
from hourledger.operators.keys import any_of, union_all, anti_join

ViolationFinder = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True, eq=False)
class Rule:
    """A validation rule with a short `name` and the `message` logged when it rejects a batch."""

    name: str
    message: str


@dataclass(frozen=True, eq=False)
class RowRule(Rule):
    """A row-level rule, violated by each row where `broken` is true (null counts as passing).

    `details` is an array of strings to log. Null elements are skipped.
    """

    broken: Column
    details: Column


@dataclass(frozen=True, eq=False)
class BatchRule(Rule):
    """A batch-level rule. `find(df, batches)` returns its violations as `batch_id` and `detail`."""

    find: ViolationFinder


@dataclass(frozen=True, eq=False)
class QuotaRule(BatchRule):
    """A batch rule that fails if and only if column `tallied` has too few distinct values.

    `with_quota` adds the required minimum to the batches under a given column name. `find` searches
    only the batches passed to it, all of which are below the minimum. `count` returns `batch_id`
    and `count` rows that sum to each batch's violation count, without enumerating the violations.
    """

    tallied: str
    with_quota: Callable[[DataFrame, str], DataFrame]
    count: ViolationFinder


@dataclass(frozen=True, eq=False)
class UniqueRule(Rule):
    """A uniqueness rule, violated by each non-null `key` that is duplicated within a batch.

    `detail` is an expression over the key columns. If `named_by` is set, it is an expression over
    that column instead, and is reported once per distinct value among the violating rows.
    """

    key: tuple[str, ...]
    detail: Column
    named_by: str | None = None

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is duplicated within their batch."""
        key = ["batch_id", *self.key]
        return join_lookup(
            df, find_duplicate_keys(df, key), key, ["row_id"], "left_semi"
        )

    def find(self, df: DataFrame, _batches: DataFrame) -> DataFrame:
        """Return the violations as `batch_id` and `detail`."""
        if self.named_by:
            duplicates = self.offenders(df).select("batch_id", self.named_by).distinct()
        else:
            duplicates = find_duplicate_keys(df, ["batch_id", *self.key])
        return duplicates.select("batch_id", self.detail.alias("detail"))


def row_rule(name: str, message: str, is_invalid: Column, detail: Column) -> RowRule:
    """Build a rule that logs one detail per invalid row."""
    return RowRule(name, message, is_invalid, array(fill_null_label(detail)))


def field_rule(
    name: str, message: str, fail_conditions: Mapping[str, Column]
) -> RowRule:
    """Build a rule with one condition per column that logs the name of each invalid column."""
    return RowRule(
        name, message, any_of(fail_conditions.values()), names_where(fail_conditions)
    )


def not_empty_rule(name: str, message: str) -> QuotaRule:
    """Build a rule that rejects empty batches, with `message` as its only detail."""

    def find(_df: DataFrame, rejected: DataFrame) -> DataFrame:
        return rejected.withColumn("detail", lit(message))

    def count(df: DataFrame, batches: DataFrame) -> DataFrame:
        return anti_join(batches, df, ["batch_id"]).withColumn("count", lit(1))

    def with_quota(batches: DataFrame, column: str) -> DataFrame:
        return batches.withColumn(column, lit(1))

    return QuotaRule(name, message, find, "batch_id", with_quota, count)


class BatchValidator:
    """Validate batches against rules in priority order. `rule_order` is a rule's 1-based index."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = tuple(rules)

    def only(self, *names: str) -> BatchValidator:
        """Return a validator with only the named rules."""
        return BatchValidator([rule for rule in self.rules if rule.name in names])

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a `findings` column of row rule violations, null for rows that pass every row rule.

        Columns used only by row rules can be dropped afterwards.
        """
        rules = self._of_kind(RowRule)
        if not rules:
            return df
        findings = [
            when(
                rule.broken,
                struct(_rule_order_column(order), rule.details.alias("details")),
            )
            for order, rule in rules
        ]
        has_violation = any_of(rule.broken for _, rule in rules)
        return df.withColumn("findings", when(has_violation, array(*findings)))

    def verdicts(
        self, flagged: DataFrame, batches: DataFrame, **count_filters: Column
    ) -> DataFrame:
        """Add the `rule_order`, `failed_rule` and `message` of each batch's first failed rule.

        All three are null for a batch that passes. Each of `count_filters` adds a column with the
        number of rows in the batch that match the condition.
        """
        quota_rules = self._of_kind(QuotaRule)
        group_key = list(
            dict.fromkeys(["batch_id", *(rule.tallied for _, rule in quota_rules)])
        )
        if len(group_key) > 2:
            raise ValueError(
                "the quota rules of a gate can tally only one column besides batch_id"
            )
        first_failed = (
            array_min("findings.rule_order") if self._of_kind(RowRule) else lit(None)
        )
        metrics = flagged.groupBy(*group_key).agg(
            F.min(first_failed.cast("int")).alias("rule_order"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
        )
        for order, rule in self._of_kind(BatchRule, UniqueRule):
            if not isinstance(rule, QuotaRule):
                failures = rule.find(flagged, batches).select(
                    "batch_id", _rule_order_column(order)
                )
                metrics = metrics.unionByName(failures, allowMissingColumns=True)
        counts = {name: F.sum(name) for name in count_filters}
        counts |= {
            f"_tally{order}": F.count(rule.tallied) for order, rule in quota_rules
        }
        totals = metrics.groupBy("batch_id").agg(
            F.min("rule_order").alias("rule_order"),
            *(count.alias(name) for name, count in counts.items()),
        )

        results = batches.join(totals, "batch_id", "left").fillna(0, list(counts))
        for order, rule in quota_rules:
            failed_order = when(col(f"_tally{order}") < col("_quota"), order)
            results = rule.with_quota(results, "_quota")
            results = results.withColumn(
                "rule_order", least("rule_order", failed_order)
            )
            results = results.drop("_quota", f"_tally{order}")
        message = _lookup_by_rule_order([rule.message for rule in self.rules])
        return results.withColumns(
            {"failed_rule": self._rule_name(), "message": message}
        )

    def decisive_violations(
        self, flagged: DataFrame, verdicts: DataFrame, failed_rules: Collection[str]
    ) -> DataFrame:
        """Join each rejected batch's verdict to its failed rule's violations (`row_id`, `details`).

        `row_id` is null unless the failed rule is a row rule. Only `failed_rules` are re-evaluated,
        each on the batches that it rejected.
        """
        violations = self._findings(flagged)
        for order, rule in self._of_kind(BatchRule, UniqueRule):
            if rule.name in failed_rules:
                rejected = verdicts.filter(col("rule_order") == order).select(
                    "batch_id"
                )
                df = flagged
                if not isinstance(rule, QuotaRule):
                    df = join_lookup(
                        flagged, rejected, ["batch_id"], ["row_id"], "left_semi"
                    )
                null_row_id = lit(None).cast("bigint")
                rule_violations = rule.find(df, rejected).withColumn(
                    "row_id", null_row_id
                )
                violations.append(_as_violations(rule_violations, order))
        if not violations:
            null_columns = ("bigint(NULL) AS row_id", "array(string(NULL)) AS details")
            return verdicts.limit(0).selectExpr("*", *null_columns)
        join_key = ["batch_id", "rule_order"]
        return join_lookup(
            union_all(violations), verdicts, join_key, ["row_id", "details"]
        )

    def scorecard(self, flagged: DataFrame, batches: DataFrame) -> DataFrame:
        """Return the violation count per batch and rule, and whether the rule rejects the batch."""
        unit_count = lit(1).alias("count")
        partial_counts = [
            df.select("batch_id", "rule_order", unit_count)
            for df in self._findings(flagged)
        ]
        for order, rule in self._of_kind(BatchRule, UniqueRule):
            if isinstance(rule, QuotaRule):
                rule_counts = rule.count(flagged, batches)
            else:
                rule_counts = rule.find(flagged, batches).select("batch_id", unit_count)
            partial_counts.append(
                rule_counts.select("batch_id", _rule_order_column(order), "count")
            )
        counts = (
            union_all(partial_counts)
            .groupBy("batch_id", "rule_order")
            .agg(F.sum("count").alias("count"))
            .filter(col("count") > 0)
        )
        rule_orders = explode(sequence(lit(1), lit(len(self.rules))))
        first_failed = F.min(when(isnotnull("count"), col("rule_order")))
        rejects_batch = col("rule_order").eqNullSafe(
            first_failed.over(Window.partitionBy("batch_id"))
        )
        return (
            batches.select("batch_id", rule_orders.alias("rule_order"))
            .join(counts, ["batch_id", "rule_order"], "left")
            .select(
                "batch_id",
                "rule_order",
                self._rule_name().alias("rule_name"),
                coalesce("count", lit(0)).alias("violations"),
                rejects_batch.alias("rejects_batch"),
            )
        )

    def row_violations(self, df: DataFrame) -> DataFrame:
        """Return one record per row and violated rule. Excludes batch rules, which flag no row."""
        duplicates = [
            _as_violations(rule.offenders(df).withColumn("detail", rule.detail), order)
            for order, rule in self._of_kind(UniqueRule)
        ]
        return union_all([*self._findings(self.mark(df)), *duplicates]).select(
            "row_id",
            self._rule_name().alias("rule_name"),
            "batch_id",
            array_join("details", ", ").alias("detail"),
        )

    def first_broken(self, *names: str) -> Column:
        """Return the name of the first row rule in `names` that a row violates, or null if none."""
        rules = {rule.name: rule for _, rule in self._of_kind(RowRule)}
        return coalesce(*(when(rules[name].broken, name) for name in names))

    def _findings(self, flagged: DataFrame) -> list[DataFrame]:
        if not self._of_kind(RowRule):
            return []
        findings = flagged.select("batch_id", "row_id", inline_outer("findings"))
        return [findings.filter(isnotnull("rule_order"))]

    def _of_kind(self, *rule_types: type) -> list[tuple[int, Rule]]:
        return [
            pair for pair in enumerate(self.rules, 1) if isinstance(pair[1], rule_types)
        ]

    def _rule_name(self) -> Column:
        return _lookup_by_rule_order([rule.name for rule in self.rules])


def _as_violations(df: DataFrame, order: int) -> DataFrame:
    details = array(fill_null_label(col("detail"))).alias("details")
    return df.select("batch_id", "row_id", _rule_order_column(order), details)


def _rule_order_column(order: int) -> Column:
    return lit(order).alias("rule_order")


def _lookup_by_rule_order(values: list[str]) -> Column:
    return get(lit(values), col("rule_order") - 1)
