"""Validation rules for each feed's batches, in evaluation order.

The rules expect resolved rows: parsed, with batch metadata and foreign keys added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    isnotnull,
    isnull,
    struct,
)

from hourledger.feeds import CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from hourledger.functions.dates import start_of_day, start_of_month
from hourledger.functions.numbers import without_trailing_zeros
from hourledger.functions.text import full_name, is_email
from hourledger.operators.constraints import find_absences
from hourledger.operators.gate import (
    BatchRule,
    BatchValidator,
    QuotaRule,
    Rule,
    UniqueRule,
    field_rule,
    not_empty_rule,
    row_rule,
)
from hourledger.operators.keys import any_of
from hourledger.plans.ingest.messages import (
    COMMON_REJECTION_MESSAGES,
    REJECTION_MESSAGES,
)
from hourledger.plans.ingest.policy import DEFAULT_POLICY, Policy
from hourledger.plans.ingest.rows import (
    ReadTable,
    missing_field_flags,
    unparseable_field_flags,
    with_known_from,
)


def _rule_name_and_message(feed: Feed, rule_name: str) -> tuple[str, str]:
    """Return a rule's name and its log message."""
    return (
        rule_name,
        {**COMMON_REJECTION_MESSAGES, **REJECTION_MESSAGES[feed.name]}[rule_name],
    )


def _unparseable_value_rule(feed: Feed, detail: Column) -> Rule:
    return row_rule(
        *_rule_name_and_message(feed, "unreadable"),
        any_of(unparseable_field_flags(feed).values()),
        detail,
    )


def _missing_value_rule(feed: Feed, detail: Column) -> Rule:
    return row_rule(
        *_rule_name_and_message(feed, "missing_value"),
        any_of(missing_field_flags(feed).values()),
        detail,
    )


def vat_in_range() -> Column:
    """Check whether a client's VAT rate is between 0 and 100 per cent, inclusive."""
    return col("vat_rate_percent").between(0, 100)


def build_client_validator(policy: Policy = DEFAULT_POLICY) -> BatchValidator:
    """Build a validator requiring complete, unique clients with a valid VAT rate and email."""
    name = col("client_name")
    unique_name_rule = UniqueRule(
        *_rule_name_and_message(CLIENTS, "duplicate_name"), ("client_name",), name
    )
    return BatchValidator(
        [
            not_empty_rule(*_rule_name_and_message(CLIENTS, "empty")),
            _unparseable_value_rule(CLIENTS, name),
            UniqueRule(
                *_rule_name_and_message(CLIENTS, "duplicate"),
                ("nip",),
                name,
                named_by="client_name",
            ),
            *([unique_name_rule] if policy.unique_client_names else []),
            row_rule(
                *_rule_name_and_message(CLIENTS, "vat_range"), ~vat_in_range(), name
            ),
            row_rule(
                *_rule_name_and_message(CLIENTS, "invalid_email"),
                ~is_email(col("email")),
                name,
            ),
            _missing_value_rule(CLIENTS, name),
        ]
    )


def project_gate(client_is_known: Column | None = None) -> BatchValidator:
    """Build a validator requiring unique, not yet started projects with a known client.

    By default, a client is known if it exists in the store.
    """
    name = col("project_name")
    start_date = col("start_date")
    out_of_range = (start_date > col("end_date")) | (
        start_of_day(start_date) < col("received_at")
    )
    has_known_client = (
        isnotnull("client_id") if client_is_known is None else client_is_known
    )
    return BatchValidator(
        [
            not_empty_rule(*_rule_name_and_message(PROJECTS, "empty")),
            _unparseable_value_rule(PROJECTS, name),
            row_rule(
                *_rule_name_and_message(PROJECTS, "date_range"), out_of_range, name
            ),
            row_rule(
                *_rule_name_and_message(PROJECTS, "unknown_client"),
                ~has_known_client,
                name,
            ),
            UniqueRule(
                *_rule_name_and_message(PROJECTS, "duplicate"), ("project_name",), name
            ),
            _missing_value_rule(PROJECTS, name),
        ]
    )


def employee_gate() -> BatchValidator:
    """Build a validator requiring complete, unique employees with a known department."""
    pesel = col("pesel")
    is_unknown_department = isnull("department_id")
    return BatchValidator(
        [
            not_empty_rule(*_rule_name_and_message(EMPLOYEES, "empty")),
            _unparseable_value_rule(EMPLOYEES, pesel),
            UniqueRule(
                *_rule_name_and_message(EMPLOYEES, "duplicate"), ("pesel",), pesel
            ),
            row_rule(
                *_rule_name_and_message(EMPLOYEES, "unknown_department"),
                is_unknown_department,
                full_name(),
            ),
            _missing_value_rule(EMPLOYEES, pesel),
        ]
    )


def find_missing_employees(
    df: DataFrame, batches: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return, per batch, the employees visible to it whose PESEL is missing from its rows."""
    known_employees = with_known_from(employees).select(
        "employee_id", "pesel", "known_from", full_name().alias("detail")
    )
    absences = find_absences(
        known_employees, df, batches, member="pesel", occasion="batch_id"
    )
    missing_employees = absences.filter(col("known_from") <= col("batch_id"))
    return missing_employees.select("batch_id", "employee_id", "detail")


def _with_headcount(
    batches: DataFrame, employees: DataFrame, output_column: str
) -> DataFrame:
    """Add the number of `employees` visible to each batch.

    A scalar subquery supplies one count for existing rows and one per batch of the current load.
    """
    counts = employees.groupBy("known_from").count()
    counts_subquery = counts.agg(collect_list(struct("known_from", "count"))).scalar()
    headcount_sql = f"aggregate({output_column}, 0L, (sum, x) -> sum + if(x.known_from <= batch_id, x.count, 0))"
    return batches.withColumn(output_column, counts_subquery).withColumn(
        output_column, expr(headcount_sql)
    )


def _missing_employee_rule(employees: DataFrame) -> Rule:
    """Build a rule requiring a batch to have as many distinct known PESELs as are visible to it."""

    def with_expected_count(batches: DataFrame, output_column: str) -> DataFrame:
        min_known_from = F.min("known_from").alias("known_from")
        pesels = with_known_from(employees).groupBy("pesel").agg(min_known_from)
        return _with_headcount(batches, pesels, output_column)

    def count_missing_employees(df: DataFrame, batches: DataFrame) -> DataFrame:
        known_employees = with_known_from(employees)
        matched_counts = (
            df.select("batch_id", "pesel")
            .distinct()
            .join(known_employees.groupBy("pesel", "known_from").count(), "pesel")
            .filter(col("known_from") <= col("batch_id"))
        )
        expected_counts = _with_headcount(
            batches.select("batch_id"), known_employees, "count"
        )
        return expected_counts.union(matched_counts.select("batch_id", -col("count")))

    return QuotaRule(
        *_rule_name_and_message(TIMESHEETS, "missing_employee"),
        lambda df, batches: find_missing_employees(df, batches, employees),
        "employee_id",
        with_expected_count,
        count_missing_employees,
    )


def _excess_hours_rule(policy: Policy) -> Rule:
    name, template = _rule_name_and_message(TIMESHEETS, "excess_hours")
    message = template.format(limit=policy.max_hours)
    exceeds_limit = col("hours_worked") > policy.max_hours
    if not policy.max_hours_per_day:
        return row_rule(name, message, exceeds_limit, col("hours_worked_text"))

    def find_days_over_limit(df: DataFrame, _batches: DataFrame) -> DataFrame:
        by_day = df.dropna(subset=["pesel", "work_date"]).groupBy(
            "batch_id", "pesel", "work_date"
        )
        violations = by_day.agg(F.sum("hours_worked").alias("hours_worked")).filter(
            exceeds_limit
        )
        return violations.withColumn(
            "detail", without_trailing_zeros(col("hours_worked"))
        )

    return BatchRule(name, message, find_days_over_limit)


def build_timesheet_validator(
    employees: DataFrame, policy: Policy = DEFAULT_POLICY
) -> BatchValidator:
    """Build a validator requiring timesheets to cover all `employees`.

    Each row must report one day that is in the batch's month and not after its receipt.
    """
    feed = TIMESHEETS
    day = col("work_date")
    day_text = col("work_date_text")
    pesel = col("pesel")
    unique_key = (
        "pesel",
        "work_date",
        *(["project_name"] if policy.split_days else []),
    )
    duplicate_detail = concat(day.cast("string"), pesel)
    is_outside_month = day.isNotNull() & ~start_of_month(day).eqNullSafe(
        col("due_month")
    )
    is_unknown_project = isnull("project_id")
    project_name = col("project_name")
    unknown_employee_rule = row_rule(
        *_rule_name_and_message(feed, "unknown_employee"), isnull("employee_id"), pesel
    )
    return BatchValidator(
        [
            not_empty_rule(*_rule_name_and_message(feed, "empty")),
            field_rule(
                *_rule_name_and_message(feed, "unreadable"),
                unparseable_field_flags(feed),
            ),
            _missing_employee_rule(employees),
            UniqueRule(
                *_rule_name_and_message(feed, "duplicate_day"),
                unique_key,
                duplicate_detail,
            ),
            row_rule(
                *_rule_name_and_message(feed, "future_day"),
                start_of_day(day) > col("received_at"),
                day_text,
            ),
            row_rule(
                *_rule_name_and_message(feed, "outside_month"),
                is_outside_month,
                day_text,
            ),
            row_rule(
                *_rule_name_and_message(feed, "unknown_project"),
                is_unknown_project,
                project_name,
            ),
            _excess_hours_rule(policy),
            field_rule(
                *_rule_name_and_message(feed, "missing_value"),
                missing_field_flags(feed),
            ),
            *([unknown_employee_rule] if policy.reject_unknown_employees else []),
        ]
    )


def build_file_rules(feed: Feed) -> list[Rule]:
    """Build rules requiring a header that maps to the feed's columns and records that match it."""
    return [
        row_rule(
            *_rule_name_and_message(feed, defect),
            col("defect") == defect,
            col("defect_text"),
        )
        for defect in ("bad_header", "ragged")
    ]


def build_validator(
    feed: Feed, read_table: ReadTable, policy: Policy = DEFAULT_POLICY
) -> BatchValidator:
    """Build the content validator for the given feed."""
    builders = {
        CLIENTS: lambda: build_client_validator(policy),
        PROJECTS: project_gate,
        EMPLOYEES: employee_gate,
        TIMESHEETS: lambda: build_timesheet_validator(
            read_table(EMPLOYEES.table), policy
        ),
    }
    return builders[feed]()
