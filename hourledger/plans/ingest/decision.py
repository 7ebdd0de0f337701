"""Validate a feed's batches and derive the rows to insert and the audit logs.

The result matches processing the batches sequentially in `batch_id` order, without a loop.
Validation does not depend on the feed's earlier batches, and each key is inserted by the first
accepted batch that contains it, which can be computed with an aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    when,
)

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from hourledger.functions.dates import year_month
from hourledger.functions.money import total_hours
from hourledger.operators.gate import BatchValidator
from hourledger.operators.keys import all_not_null, first_per_new_key
from hourledger.plans.ingest.messages import ERROR_PREFIX, LOAD_MESSAGES
from hourledger.plans.ingest.policy import DEFAULT_POLICY, Policy
from hourledger.plans.ingest.rows import (
    ReadTable,
    due_month,
    entry_detail,
    join_batches,
    resolve_foreign_keys,
    select_storable_rows,
    raw_column_name,
    with_batch_metadata,
)
from hourledger.plans.ingest.rules import build_file_rules, build_validator
from hourledger.scratch import materialize
from hourledger.sources.deliveries import as_staging_rows
from hourledger.sources.store import Tables

# The column whose distinct count is reported in the load log, by feed.
_COUNTED_COLUMNS = {
    CLIENTS: "client_name",
    PROJECTS: "project_name",
    EMPLOYEES: "pesel",
    TIMESHEETS: "work_date",
}


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a feed's batches.

    Attributes:
        feed: The validated feed.
        gate: The validator that was applied.
        rows: The feed's rows, with foreign keys resolved and rule violations flagged.
        verdicts: The validation outcomes, one row per batch.
        failed_rules: The rules that rejected at least one batch.
        months: The yyyyMM months of the accepted batches.
    """

    feed: Feed
    gate: BatchValidator
    rows: DataFrame
    verdicts: DataFrame
    failed_rules: list[str]
    months: list[str]

    @property
    def accepted(self) -> DataFrame:
        """The batches that passed every rule."""
        return self.verdicts.filter(isnull("failed_rule"))

    @property
    def rejected(self) -> DataFrame:
        """The batches that failed a rule."""
        return self.verdicts.filter(isnotnull("failed_rule"))

    def new_rows(self, tables: Tables) -> DataFrame:
        """Return the rows to append, with `log_id` and `detail` for logging but no ids yet."""
        accepted_rows = join_batches(
            self.rows, self.accepted.select("batch_id", "log_id")
        )
        feed = self.feed
        # An accepted batch has unique keys, and its timesheet rows all fall in the due month.
        if feed is TIMESHEETS:
            detail = entry_detail()
            existing = tables.work(self.months)
        else:
            detail = col(_COUNTED_COLUMNS[feed]).alias("detail")
            existing = tables.read(feed.table)
        candidates = select_storable_rows(accepted_rows, feed, col("log_id"), detail)
        return first_per_new_key(candidates, existing, feed.load_key, "batch_id")

    def error_logs(self) -> dict[str, DataFrame]:
        """Return a log header per rejected batch and details for the rule that rejected it."""
        description = concat(lit(ERROR_PREFIX.format(feed=self.feed.name)), "message")
        violations = self.gate.decisive_violations(
            self.rows, self.rejected, self.failed_rules
        )
        details = violations.select(
            "log_id", "row_id", explode("details").alias("detail")
        )
        return {
            "error_log": self._headers(self.rejected).withColumn(
                "description", description
            ),
            "error_details": details.filter(isnotnull("detail")),
        }

    def load_logs(self, inserted: DataFrame) -> dict[str, DataFrame]:
        """Return a log header per accepted batch and a detail record per row of `inserted`.

        A detail's `stored_id` is the id assigned to its row, if any.
        """
        if self.feed is TIMESHEETS:
            # A batch spans at most one month, so collect_set stays small and avoids a shuffle.
            hours = col("hours_worked")
            distinct_count = size(collect_set(_COUNTED_COLUMNS[self.feed]))
        else:
            hours = lit(0)
            distinct_count = count_distinct(_COUNTED_COLUMNS[self.feed])
        totals = inserted.groupBy("batch_id").agg(
            count("*").alias("rows_added"),
            total_hours(hours).alias("hours_added"),
            distinct_count.alias("counted"),
        )
        headers = (
            self._headers(self.accepted)
            .join(totals, "batch_id", "left")
            .fillna(0, ["rows_added", "hours_added", "counted"])
        )
        description = concat(
            lit(LOAD_MESSAGES[self.feed.name]), col("counted").cast("string")
        )
        stored_id = col(self.feed.id) if self.feed.id in inserted.columns else lit(None)
        details = inserted.withColumn("stored_id", stored_id)
        return {
            "load_log": headers.withColumn("description", description),
            "load_details": details.select("log_id", "row_id", "stored_id", "detail"),
        }

    def _headers(self, batches: DataFrame) -> DataFrame:
        with_feed = batches.withColumn("feed", lit(self.feed.name))
        return with_feed.withColumnRenamed("received_at", "logged_at")


def validate_rows(
    validator: BatchValidator,
    feed: Feed,
    raw_rows: DataFrame,
    batches: DataFrame,
    read_table: ReadTable,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Parse the rows of `batches`, resolve foreign keys and flag row-level rule violations."""
    flagged = validator.mark(
        resolve_foreign_keys(
            with_batch_metadata(raw_rows, batches), feed, read_table, policy
        )
    )
    raw_numeric_columns = (raw_column_name(feed, column) for column in feed.numbers)
    return flagged.drop("received_at", "due_month", "defect_text", *raw_numeric_columns)


def validate_batches(
    feed: Feed,
    raw_rows: DataFrame,
    batches: DataFrame,
    read_table: ReadTable,
    policy: Policy = DEFAULT_POLICY,
    last_log_id: int = 0,
) -> ValidationResult:
    """Validate `batches` against the feed's rules and the parent tables from `read_table`.

    Each batch gets a `log_id` greater than `last_log_id`. Ids are interleaved across feeds, so
    several feeds can be validated concurrently without collisions.
    """
    validator = BatchValidator(
        [*build_file_rules(feed), *build_validator(feed, read_table, policy).rules]
    )
    rows = validate_rows(
        validator, feed, as_staging_rows(raw_rows, feed), batches, read_table, policy
    )
    rows = materialize(rows)
    batch_results = validator.verdicts(
        rows,
        batches,
        rows_staged=~col("defect").eqNullSafe("bad_header"),
        rows_unmatched=~all_not_null(lookup.id for lookup in feed.lookups),
    )
    first_log_id = last_log_id + 1 + ALL_FEEDS.index(feed)
    log_id = monotonically_increasing_id() * len(ALL_FEEDS) + first_log_id
    batch_results = materialize(batch_results.withColumn("log_id", log_id))
    accepted_month = when(isnull("failed_rule"), year_month(due_month()))
    summary = batch_results.agg(
        collect_set("failed_rule"), collect_set(accepted_month)
    ).first()
    return ValidationResult(feed, validator, rows, batch_results, *summary)
