"""Configuration for validating and loading feeds."""

from __future__ import annotations

from dataclasses import dataclass

HOURS_IN_A_DAY = 24


@dataclass(frozen=True)
class Policy:
    """Validation and load settings.

    Attributes:
        notation: The format of numeric strings; see `parse_number`.
        unique_client_names: Reject client batches with duplicate names as well as duplicate NIPs.
        split_days: Allow multiple rows per employee and day if their projects differ.
        max_hours: The maximum hours allowed on a timesheet row.
        max_hours_per_day: Apply `max_hours` to an employee's daily total instead of to each row.
        reject_unknown_employees: Reject a timesheet batch with an unknown PESEL. Otherwise those
            rows are skipped and counted in the load log.
        keep_description: Store a project's delivered description instead of a placeholder.
    """

    notation: str = "auto"
    unique_client_names: bool = False
    split_days: bool = False
    max_hours: int = HOURS_IN_A_DAY
    max_hours_per_day: bool = False
    reject_unknown_employees: bool = False
    keep_description: bool = False


DEFAULT_POLICY = Policy()
