"""Schemas of every table that the library reads or writes."""

from __future__ import annotations

from collections.abc import Mapping

from hourledger.feeds import ALL_FEEDS, Feed

Schema = Mapping[str, str]

HOURS = "decimal(18,4)"
MONEY = "decimal(18,2)"

# The minimum bigint value, and therefore a lower bound for all ids.
LOWEST_ID = -(2**63)


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def text_columns(*names: str) -> dict[str, str]:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


def feed_schema(feed: Feed) -> dict[str, str]:
    """Return the schema of a feed's raw rows."""
    return {"row_id": "bigint", "batch_id": "bigint", **text_columns(*feed.columns)}


def staging_schema(feed: Feed) -> dict[str, str]:
    """Return the schema of a feed's rows as staged from files.

    `defect` is null for a well-formed record and 'ragged' for one with the wrong number of fields.
    A file whose header cannot be mapped to the feed's columns yields a single 'bad_header' row.
    `defect_text` is the offending line.
    """
    return {**feed_schema(feed), **text_columns("defect", "defect_text")}


BATCH_SCHEMA = {
    "batch_id": "bigint",
    "received_at": "timestamp_ntz",
    **text_columns("work_month", "username", "hostname"),
}

# Ingestion channels. Each channel has its own batch id sequence.
DELIVERED, UPLOADED = "delivery", "upload"

# The channel for dry-run log entries, which do not mark their batch as processed.
DRY_RUN_CHANNEL = "rehearsal"

STAGED_BATCH_SCHEMA = {**BATCH_SCHEMA, "channel": "string"}

TYPED_TABLES: dict[str, Schema] = {
    "stored_clients": {
        "client_id": "bigint",
        **text_columns("client_name", "street", "address", "city", "postal_code"),
        "vat_rate_percent": "decimal(7,4)",
        **text_columns("phone", "email", "nip"),
    },
    "stored_projects": {
        "project_id": "bigint",
        "project_name": "string",
        "start_date": "date",
        "end_date": "date",
        "description": "string",
        "client_id": "bigint",
    },
    "stored_employees": {
        "employee_id": "bigint",
        **text_columns("first_name", "last_name"),
        "department_id": "bigint",
        **text_columns("job_position", "phone_number", "email", "pesel"),
        "salary_per_hour": "decimal(12,4)",
        "employment_date": "date",
    },
    "stored_work": {
        "work_id": "bigint",
        "employee_id": "bigint",
        "work_date": "date",
        "project_id": "bigint",
        "hours_worked": "decimal(9,4)",
    },
}

LOOKUP_TABLES: dict[str, Schema] = {
    "departments": {"department_id": "bigint", "department_name": "string"},
    "report_versions": {
        "report_type": "string",
        "from_date": "date",
        "version_name": "string",
    },
}

_LOG_HEADER_SCHEMA = {
    "log_id": "bigint",
    **text_columns("feed", "channel"),
    "batch_id": "bigint",
    "description": "string",
    "logged_at": "timestamp_ntz",
    **text_columns("username", "hostname"),
    "rows_staged": "bigint",
}

# Tables are published in this order. Details come first because a header marks its batch processed.
LOG_TABLES: dict[str, Schema] = {
    "error_details": {"log_id": "bigint", "row_id": "bigint", "detail": "string"},
    "load_details": {
        "log_id": "bigint",
        "row_id": "bigint",
        "stored_id": "bigint",
        "detail": "string",
    },
    "error_log": {**_LOG_HEADER_SCHEMA, "failed_rule": "string"},
    "load_log": {
        **_LOG_HEADER_SCHEMA,
        "rows_added": "bigint",
        "hours_added": HOURS,
        "rows_unmatched": "bigint",
    },
}

STAGING_TABLES: dict[str, Schema] = {
    feed.staging: staging_schema(feed) for feed in ALL_FEEDS
}

_PAY_LINE_SCHEMA = {
    "year_month": "string",
    "project_id": "bigint",
    "employee_id": "bigint",
    **text_columns("project_name", "first_name", "last_name", "job_position", "email"),
    "hours_worked": HOURS,
    "gross": MONEY,
    "net": MONEY,
}

_INVOICE_TOTALS_SCHEMA = {"amount": MONEY, "vat": MONEY, "total": MONEY}

RESULT_TABLES: dict[str, Schema] = {
    "pay_lines": _PAY_LINE_SCHEMA,
    "report_lines": {**text_columns("report_type", "version_name"), **_PAY_LINE_SCHEMA},
    "invoices": {
        "year_month": "string",
        "client_id": "bigint",
        **text_columns("client_name", "nip"),
        "hours_worked": HOURS,
        **_INVOICE_TOTALS_SCHEMA,
    },
    "itemised_invoices": {
        "year_month": "string",
        "client_id": "bigint",
        "invoice_no": "bigint",
        **text_columns("client_name", "address", "city"),
        "invoice_items": (
            "array<struct<project_id:bigint,project_name:string,"
            f"hours_worked:{HOURS},amount:{MONEY}>>"
        ),
        **_INVOICE_TOTALS_SCHEMA,
    },
    "rate_history": {
        "pesel": "string",
        "valid_from": "date",
        "valid_to": "date",
        "salary_per_hour": "decimal(12,4)",
    },
    "quarantined_work": {
        "row_id": "bigint",
        "batch_id": "bigint",
        **text_columns("pesel", "work_date", "project_name", "hours_worked", "reason"),
    },
    "withdrawn_work": {
        "work_id": "bigint",
        "employee_id": "bigint",
        "work_date": "date",
        "project_id": "bigint",
        "batch_id": "bigint",
        "old_hours": "decimal(9,4)",
        "new_batch_id": "bigint",
        "new_hours": "decimal(9,4)",
    },
    "withdrawals": {
        "batch_id": "bigint",
        "logged_at": "timestamp_ntz",
        **text_columns("username", "hostname"),
    },
    "merged_rows": {
        "table_name": "string",
        "removed_id": "bigint",
        "kept_id": "bigint",
        "references_moved": "bigint",
        "removed_row": "string",
    },
    "upload_defects": {
        "file_id": "bigint",
        "record_no": "bigint",
        **text_columns("file_name", "defect", "defect_text"),
    },
    "file_defects": {
        "record_no": "bigint",
        **text_columns("file_name", "defect", "defect_text"),
    },
    "latest_timesheets": {
        "pesel": "string",
        "work_date": "date",
        "project_name": "string",
        "hours_worked": "decimal(9,4)",
        "batch_id": "bigint",
        "times_sent": "bigint",
    },
    "client_accruals": {
        "year_month": "string",
        "client_id": "bigint",
        "entries": "bigint",
        "hours_worked": HOURS,
        "accrued_cost": MONEY,
        "exact_cost": "decimal(31,8)",
        "epoch": "bigint",
    },
    "daily_hours_alerts": {
        "employee_id": "bigint",
        "week_start": "date",
        "work_date": "date",
        "entries": "bigint",
        "hours_worked": HOURS,
    },
    "weekly_member_hours": {
        "project_id": "bigint",
        "week_start": "date",
        "employee_id": "bigint",
        "hours_worked": HOURS,
    },
    "weekly_project_hours": {
        "project_id": "bigint",
        "week_start": "date",
        "hours_worked": HOURS,
        "headcount": "bigint",
    },
}

SNAPSHOT_TABLES: dict[str, Schema] = {
    "batches": BATCH_SCHEMA,
    "feed_files": {
        "file_id": "bigint",
        **text_columns("file_name", "field_sep", "file_text"),
    },
    **{feed.archive: feed_schema(feed) for feed in ALL_FEEDS},
    **TYPED_TABLES,
    **LOOKUP_TABLES,
}

# A stored row's source batch and row. Both are null for rows copied in rather than loaded.
LINEAGE_SCHEMA = {"batch_id": "bigint", "row_id": "bigint"}

STORE_TABLES: dict[str, Schema] = {
    "staged_batches": STAGED_BATCH_SCHEMA,
    **STAGING_TABLES,
    **LOOKUP_TABLES,
    **{name: {**schema, **LINEAGE_SCHEMA} for name, schema in TYPED_TABLES.items()},
    **LOG_TABLES,
    **RESULT_TABLES,
}
