"""Edge-case test data for a small company. All names, IDs and faults are synthetic.

Values are drawn from small pools, so key collisions are frequent. Each feed mixes valid batches
with one batch per fault type, so every validation rule rejects some batch while many still load.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, PROJECTS, TIMESHEETS, Feed
from tests.helpers import make_batch, client, make_employee, entries, project

EDGE_CASE_TEXTS = [
    " lead",
    "trail ",
    " ",
    'say "hi"',
    "a,b;c",
    "two\nlines",
    "R&D <1>",
    "back\\",
    "Żó🚧",
]

CLIENT_NAMES = [
    "Acme",
    "acme ",
    "Acne",
    "Acmes",
    "Amce",
    "ΟΔΟΣ",
    "οδος",
    "",
    "<null>",
    *EDGE_CASE_TEXTS,
]
PROJECT_NAMES = ["Hub", "Hub ", "Spoke", "Idle", "Late", "cr\r\nlf", *EDGE_CASE_TEXTS]
PESELS = ["0101", "0102", "0111", "2222", "333 "]
DEPARTMENTS = ["Sales", "Development", "Sales", "Legal & Risk"]

_REPEAT = "repeat"
_NOTHING = "nothing"
_ONE_ABSENT = "one absent"

FAULTS = {
    CLIENTS: [
        _NOTHING,
        _REPEAT,
        {"vat_rate_percent": "1e1"},
        {"vat_rate_percent": "100.01", "client_name": None},
        {"email": "a@b.example\n"},
        {"city": ""},
        {"nip": None, "email": None},
        {"vat_rate_percent": "1000", "email": "a@"},
    ],
    PROJECTS: [
        _NOTHING,
        _REPEAT,
        {"end_date": "2025-02-30"},
        {"start_date": "2031-01-01"},
        {"start_date": "1.1.2020", "end_date": None},
        {"client_name": "Nobody", "project_name": ""},
        {"client_name": ""},
        {"end_date": ""},
        {"client_name": "New 4"},
    ],
    EMPLOYEES: [
        _NOTHING,
        _REPEAT,
        {"salary_per_hour": " ", "pesel": None},
        {"employment_date": "0000-01-01"},
        {"department": "sales", "last_name": ""},
        {"department": None},
        {"phone_number": None},
    ],
    TIMESHEETS: [
        _NOTHING,
        _REPEAT,
        _ONE_ABSENT,
        {"hours_worked": "8h", "work_date": "soon"},
        {"work_date": "2024-12-31"},
        {"work_date": "2023-05-02"},
        {"project_name": None},
        {"project_name": "hub"},
        {"hours_worked": "24,00005"},
        {"hours_worked": "", "work_date": None},
        {"project_name": "Fresh 1"},
    ],
}


def _random_date_text(rng: random.Random, day: date) -> str:
    formats = [
        "%Y-%m-%d",
        "%Y%m%d",
        "%d.%m.%Y",
        "%Y/%m/%d 08:30",
        f"{day.day}-{day.month}-%Y",
    ]
    return day.strftime(rng.choice(formats))


def _client_rows(rng: random.Random, _delivery: dict) -> list[dict]:
    return [
        client(
            0,
            client_name=rng.choice(
                [*filter(None, CLIENT_NAMES[:4]), *EDGE_CASE_TEXTS[:3], f"New {nip}"]
            ),
            nip=f"0{nip}",
            address=rng.choice(["Quay 1", "Quay 1", *EDGE_CASE_TEXTS]),
            vat_rate_percent=rng.choice(
                ["23", "23,00", " 2 3", "0", "100.00004", "+7.5"]
            ),
            country=rng.choice(["XA", "", None]),
        )
        for nip in rng.sample(range(6), 4)
    ]


def _project_rows(rng: random.Random, delivery: dict) -> list[dict]:
    earliest_start = (delivery["received_at"] + timedelta(hours=23, minutes=59)).date()
    return [
        {
            "project_name": name,
            "client_name": rng.choice(["Acme", "Acne", "trail "]),
            "start_date": _random_date_text(rng, earliest_start),
            "end_date": _random_date_text(
                rng, earliest_start + timedelta(rng.choice([0, 90]))
            ),
            "description": rng.choice([None, *EDGE_CASE_TEXTS]),
        }
        for name in rng.sample([*PROJECT_NAMES, "Fresh 1", "Fresh 2"], 3)
    ]


def _employee_rows(rng: random.Random, _delivery: dict) -> list[dict]:
    return [
        make_employee(
            0,
            pesel=pesel,
            last_name=rng.choice(["Lee", "Lee", "Lee-Ray"]),
            job_position=rng.choice(["Clerk", "Senior Clerk"]),
            department=rng.choice(DEPARTMENTS),
            salary_per_hour=rng.choice(["50", "50,0", "41.15", "1.234,5"]),
            employment_date=_random_date_text(rng, date(2019, 1, rng.choice([1, 2]))),
        )
        for pesel in rng.sample([*PESELS, "9009"], 2)
    ]


def _timesheet_rows(rng: random.Random, delivery: dict) -> list[dict]:
    month = datetime.strptime(
        delivery["work_month"] or f"{delivery['received_at']:%Y%m}", "%Y%m"
    )
    pesels = [*PESELS, *rng.sample(["9009", "9009", "9009", "101", "0103", "2222 "], 3)]
    return [
        {
            "pesel": pesel,
            "work_date": _random_date_text(rng, month.date().replace(day=day)),
            "project_name": rng.choice(["Hub"] * 12 + PROJECT_NAMES),
            "hours_worked": rng.choice(["8", "8,0", "7.5", "24", "-1", "0", ".33335"]),
        }
        for pesel in dict.fromkeys(pesels)
        for day in rng.sample(range(1, 6), 2)
    ]


def _inject_fault(rows: list[dict], fault: str | dict) -> list[dict]:
    if fault == _NOTHING:
        return []
    if fault == _REPEAT:
        return [*rows, dict(rows[0]), dict(rows[0])]
    if fault == _ONE_ABSENT:
        return [row for row in rows if row["pesel"] != PESELS[0]]
    num_faulty = 2 if len(fault) > 1 else 1
    return [row | fault for row in rows[:num_faulty]] + rows[num_faulty:]


def _make_feed_rows(
    rng: random.Random, feed: Feed, deliveries: list[dict]
) -> list[dict]:
    make_rows = {
        CLIENTS: _client_rows,
        PROJECTS: _project_rows,
        EMPLOYEES: _employee_rows,
        TIMESHEETS: _timesheet_rows,
    }[feed]
    fault_by_index = dict(
        zip(rng.sample(range(len(deliveries) - 1), len(FAULTS[feed])), FAULTS[feed])
    )
    rows = []
    for index, delivery in enumerate(deliveries):
        batch_rows = make_rows(rng, delivery)
        for row in (
            _inject_fault(batch_rows, fault_by_index[index])
            if index in fault_by_index
            else batch_rows
        ):
            fields = {name: row[name] for name in feed.columns}
            rows.append(fields | {"batch_id": delivery["batch_id"]})
    rng.shuffle(rows)
    return [row | {"row_id": row_id} for row_id, row in enumerate(rows)]


def _make_upload(rng: random.Random, feed: Feed, rows: list[dict]) -> dict:
    separator = rng.choice(",;\t")
    columns = rng.sample(feed.columns, len(feed.columns) - (rng.random() < 0.15))
    header = [rng.choice(feed.spellings.get(name, [name])) for name in columns]
    records = [[row[name] for name in columns] for row in rows]
    if rng.random() < 0.15:
        header[-1] = rng.choice(
            [header[0], "remarks", "", "work_date", header[-1].upper()]
        )
    if records and rng.random() < 0.15:
        records.insert(
            1, rng.choice([records[0][:-1], [*records[0], None], [""], [" "]])
        )

    line_end = rng.choice(["\n", "\r\n"])
    lines = []
    for record in [header, *records]:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, delimiter=separator, quoting=quoting).writerow(record)
        lines.append(
            buffer.getvalue().removesuffix("\r\n") + line_end * rng.choice([1, 1, 2])
        )
    text = rng.choice(["", "\N{BOM}", "\n"]) + "".join(lines)
    return {
        "file_name": feed.file_name,
        "field_sep": separator,
        "file_text": rng.choice([text, text.rstrip("\r\n")]),
    }


def _make_store_tables(rng: random.Random) -> dict[str, list[dict]]:
    work_dates = [
        date(2023, 12, 29) + timedelta(offset) for offset in (0, 1, 4, 11, 62)
    ]
    work_dates += [
        date(2024, month, day) for month in (4, 5) for day in (1, 2, 3, 9, 30)
    ]
    end_dates = [
        date(2024, 3, 31),
        date(2024, 4, 1),
        date(2024, 5, 2),
        date(9999, 12, 31),
    ]
    nips = ["01", "0-1", "02", "2", "n/a", "", "03", "XA 04", "04", "05"]
    work_rows = [
        (
            rng.randrange(-1, 9),
            rng.choice(work_dates),
            rng.choice([0, rng.randrange(20), rng.randrange(20)]),
            rng.choice(["8", "7.5", "0", "-8", "0.3333", "25"]),
        )
        for _ in range(300)
    ]
    return {
        "stored_clients": [
            client(
                index - 2,
                client_name=name,
                nip=rng.choice(nips) if index < 12 else f"7{index}",
                vat_rate_percent=Decimal(rng.choice(["23", "0", "7.7777"])),
            )
            for index, name in enumerate([*CLIENT_NAMES, "Acme", "Acme", ""])
        ],
        "stored_projects": [
            project(
                index,
                project_name=name,
                client_id=rng.choice([-2, -2, 0, 1, 5, 99]),
                start_date=rng.choice(
                    [date(1, 1, 1), date(2024, 4, 30), date(2024, 5, 1)]
                ),
                end_date=end_dates[-1 - index % len(end_dates)],
            )
            for index, name in enumerate([*PROJECT_NAMES, "Hub", "", "Spoke"])
        ],
        "stored_employees": [
            make_employee(
                index,
                pesel=pesel,
                first_name="Ada" if index < 4 else rng.choice(["", *EDGE_CASE_TEXTS]),
                last_name="Lee",
                department_id=rng.choice([0, 1, 2, 77]),
                salary_per_hour=Decimal(
                    rng.choice(["41.15", "50", "0", "99999999.9999"])
                ),
            )
            for index, pesel in enumerate([PESELS[0], *PESELS, PESELS[1]])
        ],
        "stored_work": entries(*work_rows, (1, date(1500, 3, 1), 30, 8), first_id=-5),
        "departments": [
            {"department_id": index, "department_name": name}
            for index, name in enumerate(DEPARTMENTS)
        ],
        "report_versions": [
            {"report_type": report_type, "from_date": day, "version_name": name}
            for report_type, day, name in [
                ("standard", date(2024, 4, 1), "new"),
                ("standard", date(2023, 12, 30), "old"),
                ("a/b=c", date(2024, 1, 1), "only"),
                ("a/b=c", date(2024, 4, 2), None),
                ("", date(2024, 1, 1), ""),
                ("later", date(2030, 1, 1), "unused"),
            ]
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all snapshot tables. The feeds include rows for one batch missing from `batches`."""
    rng = random.Random(seed)
    deliveries = [
        make_batch(
            index * 1000 - 3000,
            datetime(2024, 5 + index // 20, 5 + index % 20 // 2, rng.choice([0, 9])),
            rng.choice([None, "202404", "202405"]),
        )
        for index in range(41)
    ]
    feed_tables = {
        feed.archive: _make_feed_rows(rng, feed, deliveries) for feed in ALL_FEEDS
    }
    uploads = [
        _make_upload(
            rng,
            feed,
            [row for row in feed_tables[feed.archive] if row["batch_id"] == batch_id],
        )
        for batch_id in (delivery["batch_id"] for delivery in deliveries)
        for feed in ALL_FEEDS
    ]
    variations = (
        {},
        {"file_text": ""},
        {"file_text": "\N{BOM}\r\n"},
        {"file_name": "Clients.csv"},
    )
    uploads += [uploads[0] | variation for variation in variations]
    return {
        "batches": rng.sample(deliveries[:-1], len(deliveries) - 1),
        "feed_files": [
            upload | {"file_id": index * 3} for index, upload in enumerate(uploads)
        ],
        **feed_tables,
        **_make_store_tables(rng),
    }
