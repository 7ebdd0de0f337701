"""Sequential, pure Python reference implementations of the parsers and the loader."""

from __future__ import annotations

import csv
import io
import re
from datetime import date, datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed

_BOUNDS = {"vat_rate_percent": 10**3, "salary_per_hour": 10**8, "hours_worked": 10**5}


def number(text: str, bound: int) -> Decimal | None:
    text = text.replace(" ", "")
    separators = [char for char in text if char in ",."]
    if len(set(separators)) == 2:
        text = text.replace("," if separators[-1] == "." else ".", "")
    elif len(separators) > 1:
        text = text.replace(separators[0], "")
    text = text.replace(",", ".")
    if not re.fullmatch(r"[+-]?[0-9]*\.?[0-9]*", text) or not re.search("[0-9]", text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200))
    return value if abs(value) < bound else None


def day(text: str) -> date | None:
    normalized = text.replace("-", ".").replace("/", ".")
    year_first = re.fullmatch(r"(\d{4})(\d\d)(\d\d)", text, re.ASCII) or re.match(
        r"(\d{4})\.(\d\d)\.(\d\d)", normalized, re.ASCII
    )
    day_first = re.fullmatch(r"(\d\d?)\.(\d\d?)\.(\d{4})", normalized, re.ASCII)
    if not (year_first or day_first):
        return None
    try:
        return date(
            *map(int, year_first.groups() if year_first else day_first.groups()[::-1])
        )
    except ValueError:
        return None


def parse_upload(
    upload: dict, feed: Feed
) -> tuple[list[str] | None, list[dict | None]]:
    """Return the canonical header (None if invalid) and records (None for a wrong field count)."""
    buffer = io.StringIO(upload["file_text"].removeprefix("\N{BOM}"), newline="")
    records = [
        record for record in csv.reader(buffer, delimiter=upload["field_sep"]) if record
    ]
    header = [feed.header_names.get(name) for name in records[0]] if records else [None]
    if None in header or len(set(header)) < len(header):
        return None, []
    return header, [
        (
            dict.fromkeys(feed.columns)
            | {name: value or None for name, value in zip(header, record)}
            if len(record) == len(header)
            else None
        )
        for record in records[1:]
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def merge_overlapping(sets: list[set]) -> list[set]:
    """Merge sets that overlap, directly or transitively, into disjoint groups."""
    groups = []
    for members in sets:
        overlapping = [group for group in groups if group & members]
        groups = [group for group in groups if not group & members] + [
            members.union(*overlapping)
        ]
    return groups


class ReferenceLoader:
    """In-memory loader that processes one batch and feed at a time into lists of rows."""

    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.tables = {name: list(rows) for name, rows in tables.items()}

    def load(
        self, feed: Feed, raw_rows: list[dict], batch: dict
    ) -> tuple[str | None, int]:
        """Validate and load a batch. Return the first failed rule and the inserted row count."""
        rows = [self._typed(feed, raw_row) for raw_row in raw_rows]
        checks = {
            "empty": not rows,
            "unreadable": any(
                raw_row[name] and row[name] is None
                for raw_row, row in zip(raw_rows, rows)
                for name in feed.parsed
            ),
            **self._own_checks(feed, rows, batch),
            "missing_value": any(
                not raw_row[name] for raw_row in raw_rows for name in feed.required
            ),
        }
        if failed_rule := next(
            (name for name, violated in checks.items() if violated), None
        ):
            return failed_rule, 0

        table = self.tables[feed.table]
        existing_keys = {tuple(row[name] for name in feed.load_key) for row in table}
        keys = [tuple(row[name] for name in feed.load_key) for row in rows]
        new_rows = [
            row
            for row, key in zip(rows, keys)
            if key not in existing_keys and None not in key
        ]
        first_id = max((row[feed.id] for row in table), default=0) + 1
        table += [
            row | {feed.id: new_id} for new_id, row in enumerate(new_rows, first_id)
        ]
        return None, len(new_rows)

    def load_directories(self) -> list[tuple]:
        """Load all batches. Return the outcome, failed rule and insert count per batch and feed."""
        results = []
        for batch in sorted(self.tables["batches"], key=lambda row: row["batch_id"]):
            batch_id, skip_remaining = batch["batch_id"], False
            for feed in ALL_FEEDS:
                rows = [
                    row
                    for row in self.tables[feed.archive]
                    if row["batch_id"] == batch_id
                ]
                failed_rule, num_inserted = (
                    (None, 0) if skip_remaining else self.load(feed, rows, batch)
                )
                outcome = (
                    "skipped"
                    if skip_remaining
                    else "rejected" if failed_rule else "loaded"
                )
                results.append(
                    (batch_id, feed.name, outcome, failed_rule, num_inserted)
                )
                skip_remaining = outcome != "loaded"
        return results

    def _typed(self, feed: Feed, raw_row: dict) -> dict:
        row = {name: raw_row[name] or None for name in feed.columns}
        row |= {name: day(raw_row[name] or "") for name in feed.dates}
        row |= {
            name: number(raw_row[name] or "", _BOUNDS[name]) for name in feed.numbers
        }
        for lookup in feed.lookups:
            parents = self.tables[lookup.table]
            ids = [
                parent[lookup.id]
                for parent in parents
                if parent[lookup.name] == row[lookup.column]
            ]
            row[lookup.id] = min(ids, default=None)
        return row

    def _own_checks(self, feed: Feed, rows: list[dict], batch: dict) -> dict[str, bool]:
        def get_non_null(*columns):
            return [
                key
                for row in rows
                if None not in (key := tuple(row[col] for col in columns))
            ]

        def has_duplicates(*columns):
            return len(set(get_non_null(*columns))) < len(get_non_null(*columns))

        def has_nulls(column):
            return len(get_non_null(column)) < len(rows)

        if feed is CLIENTS:
            email_pattern = re.compile(
                r"[\w.%+-]+@[a-z0-9.-]+\.[a-z]{2,}", re.ASCII | re.IGNORECASE
            )
            return {
                "duplicate": has_duplicates("nip"),
                "vat_range": any(
                    not 0 <= vat <= 100 for (vat,) in get_non_null("vat_rate_percent")
                ),
                "invalid_email": any(
                    not email_pattern.fullmatch(email)
                    for (email,) in get_non_null("email")
                ),
            }
        if feed is EMPLOYEES:
            return {
                "duplicate": has_duplicates("pesel"),
                "unknown_department": has_nulls("department_id"),
            }

        received_at = batch["received_at"]
        if feed is PROJECTS:
            start_times = [
                datetime.combine(start, time())
                for (start,) in get_non_null("start_date")
            ]
            starts_in_past = any(start < received_at for start in start_times)
            ends_before_start = any(
                start > end for start, end in get_non_null("start_date", "end_date")
            )
            return {
                "date_range": starts_in_past or ends_before_start,
                "unknown_client": has_nulls("client_id"),
                "duplicate": has_duplicates("project_name"),
            }

        assert feed is TIMESHEETS
        employee_keys = {(row["pesel"],) for row in self.tables[EMPLOYEES.table]}
        work_dates = [work_date for (work_date,) in get_non_null("work_date")]
        month = batch["work_month"] or f"{received_at:%Y%m}"
        return {
            "missing_employee": not employee_keys <= set(get_non_null("pesel")),
            "duplicate_day": has_duplicates("pesel", "work_date"),
            "future_day": any(
                work_date > received_at.date() for work_date in work_dates
            ),
            "outside_month": any(
                f"{work_date:%Y%m}" != month for work_date in work_dates
            ),
            "unknown_project": has_nulls("project_id"),
            "excess_hours": any(
                hours > 24 for (hours,) in get_non_null("hours_worked")
            ),
        }
