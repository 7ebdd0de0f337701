"""Definitions of the four input feeds: raw columns, data types and target tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Lookup:
    """A foreign key lookup that matches a feed `column` to `name` in `table` to get its `id`."""

    column: str
    table: str
    name: str
    id: str


@dataclass(frozen=True, eq=False)
class Feed:
    """Schema and load configuration for one type of input file.

    Attributes:
        name: Feed name, used in logs and as the file name stem.
        archive: Snapshot table containing every row delivered so far.
        columns: Raw string columns.
        table: Typed target table.
        id: Surrogate key of the target table.
        load_key: Typed columns used to detect rows that are already loaded.
        numbers: Numeric columns, mapped to the decimal type that each must fit.
        dates: Columns to parse as dates.
        optional: Columns that may be missing.
        lookups: Foreign key lookups that resolve columns to IDs.
        spellings: Accepted header names per column; defaults to the column name.
    """

    name: str
    archive: str
    columns: tuple[str, ...]
    table: str
    id: str
    load_key: tuple[str, ...]
    numbers: Mapping[str, str] = field(default_factory=dict)
    dates: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    lookups: tuple[Lookup, ...] = ()
    spellings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """Expected name of the input file."""
        return f"{self.name}.csv"

    @property
    def staging(self) -> str:
        """Name of the staging table that holds the latest incoming rows as strings."""
        return f"staged_{self.name}"

    @property
    def required(self) -> tuple[str, ...]:
        """Columns required to load a row."""
        return tuple(column for column in self.columns if column not in self.optional)

    @property
    def parsed(self) -> tuple[str, ...]:
        """Columns parsed as dates or numbers."""
        return (*self.dates, *self.numbers)

    @property
    def header_names(self) -> dict[str, str]:
        """Mapping from each accepted header name to its canonical column name."""
        return {
            alias: column
            for column in self.columns
            for alias in self.spellings.get(column, (column,))
        }


PROJECT_CLIENT = Lookup("client_name", "stored_clients", "client_name", "client_id")
EMPLOYEE_DEPARTMENT = Lookup(
    "department", "departments", "department_name", "department_id"
)
WORK_EMPLOYEE = Lookup("pesel", "stored_employees", "pesel", "employee_id")
WORK_PROJECT = Lookup("project_name", "stored_projects", "project_name", "project_id")

CLIENTS = Feed(
    name="clients",
    archive="client_feed",
    columns=(
        "client_name",
        "street",
        "address",
        "city",
        "postal_code",
        "vat_rate_percent",
        "phone",
        "email",
        "nip",
        "country",
    ),
    table="stored_clients",
    id="client_id",
    load_key=("nip", "client_name"),
    numbers={"vat_rate_percent": "decimal(7,4)"},
    optional=("country",),
)

PROJECTS = Feed(
    name="projects",
    archive="project_feed",
    columns=("project_name", "client_name", "start_date", "end_date", "description"),
    table="stored_projects",
    id="project_id",
    load_key=("project_name", "client_id"),
    dates=("start_date", "end_date"),
    optional=("description",),
    lookups=(PROJECT_CLIENT,),
)

EMPLOYEES = Feed(
    name="employees",
    archive="employee_feed",
    columns=(
        "first_name",
        "last_name",
        "job_position",
        "phone_number",
        "department",
        "email",
        "pesel",
        "salary_per_hour",
        "employment_date",
    ),
    table="stored_employees",
    id="employee_id",
    load_key=("pesel", "first_name", "last_name"),
    numbers={"salary_per_hour": "decimal(12,4)"},
    dates=("employment_date",),
    lookups=(EMPLOYEE_DEPARTMENT,),
    spellings={
        "job_position": ("position",),
        "employment_date": ("employment_date", "start_date"),
    },
)

TIMESHEETS = Feed(
    name="month_work",
    archive="work_feed",
    columns=("pesel", "work_date", "project_name", "hours_worked"),
    table="stored_work",
    id="work_id",
    load_key=("employee_id", "work_date", "project_id"),
    numbers={"hours_worked": "decimal(9,4)"},
    dates=("work_date",),
    lookups=(WORK_EMPLOYEE, WORK_PROJECT),
    spellings={"work_date": ("date",)},
)

MASTER_FEEDS = (CLIENTS, PROJECTS, EMPLOYEES)

# In dependency order: lookups only reference earlier feeds.
ALL_FEEDS = (*MASTER_FEEDS, TIMESHEETS)
