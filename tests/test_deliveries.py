from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest

from hourledger.feeds import ALL_FEEDS, CLIENTS, EMPLOYEES, TIMESHEETS
from hourledger.plans.ingest.loader import load_directory
from hourledger.sources.deliveries import (
    CsvFormat,
    read_deliveries,
    read_delivery,
    write_deliveries,
)
from hourledger.sources.store import open_tables
from tests.helpers import (
    to_multiset,
    max_partition_rows,
    read_snapshot,
    settings,
    write_snapshot,
)

# Parsing must give the same result regardless of input splits and Arrow batch size.
SPLIT_CONFIGS = {
    "whole": {},
    "split": {"spark.sql.files.maxPartitionBytes": "25"},
    "line-by-line": {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"},
}


@pytest.fixture(params=SPLIT_CONFIGS)
def any_cut(request, spark):
    with settings(spark, SPLIT_CONFIGS[request.param]):
        yield


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def make_fuzzed_records(count: int) -> list[tuple]:
    """Generate random timesheet records from characters that exercise CSV parsing edge cases."""
    rng = random.Random(0)
    tokens = [
        *'ab ,;|\t"\\#\n\ré🚧',
        "\r\n",
        "\n\n",
        "\N{BOM}",
        "\N{LINE SEPARATOR}",
        "\0",
    ]
    return [
        tuple(
            "".join(rng.choices(tokens, k=rng.randrange(5))) or None
            for _ in TIMESHEETS.columns
        )
        for _ in range(count)
    ]


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    records = make_fuzzed_records(3000)
    feed = [
        {
            "row_id": row_id,
            "batch_id": row_id % 3,
            **dict(zip(TIMESHEETS.columns, record)),
        }
        for row_id, record in enumerate(records)
    ]
    tables = open_tables(spark, write_snapshot(tmp_path / "input", work_feed=feed))
    write_deliveries(tables.feed(TIMESHEETS), TIMESHEETS, str(tmp_path))
    df = read_deliveries(spark, str(tmp_path), TIMESHEETS)
    assert to_multiset(df.select(*TIMESHEETS.columns)) == to_multiset(records)


@pytest.mark.parametrize("separator", [",", "|"])
def test_large_multiline_csv_is_read_in_parallel(spark, tmp_path, separator):
    records = make_fuzzed_records(3000)
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerows(
        [list(TIMESHEETS.header_names), *records]
    )
    write_file(tmp_path / TIMESHEETS.file_name, buffer.getvalue())

    csv_format = CsvFormat(separator)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_delivery(spark, str(tmp_path), TIMESHEETS, 1, csv_format)
    assert to_multiset(df.select(*TIMESHEETS.columns)) == to_multiset(records)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert max_partition_rows(df) < len(records) / 3


def test_quoted_line_breaks_are_preserved_in_crlf_file(spark, tmp_path):
    records = make_fuzzed_records(3000)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerows(
        [list(TIMESHEETS.header_names), *records]
    )
    write_file(tmp_path / TIMESHEETS.file_name, buffer.getvalue())
    df = read_delivery(spark, str(tmp_path), TIMESHEETS, 1)
    assert to_multiset(df.select(*TIMESHEETS.columns)) == to_multiset(records)


def test_line_endings_spaces_and_stray_quotes_parse_consistently_across_splits(
    spark, tmp_path, any_cut
):
    cases = [
        ("pesel,date\n1,a\r\n2,b\r\n", [("1", "a"), ("2", "b")]),
        ("pesel,date\r\n1,a\n2,b\n3,c\n", [("1", "a"), ("2", "b"), ("3", "c")]),
        ('pesel,date\n"\0""\0",a\0"\n', [('\0"\0', 'a\0"')]),
        ('pesel,date\n"A\rB",a\r', [("A\rB", "a\r")]),
        ("pesel,date\n  \n\n1,a", ["ragged", ("1", "a")]),
        (
            'pesel,date\n1,5" A\n2,b\n3,5" A\n',
            [("1", '5" A'), ("2", "b"), ("3", '5" A')],
        ),
        (
            'pesel,date\n"1"x"y,"""a\n""\n"\n2,"open\n3,c\n',
            [('1x"y', '"a\n"\n'), "ragged"],
        ),
    ]
    for batch_id, (text, _) in enumerate(cases):
        write_file(tmp_path / f"batch_id={batch_id}" / TIMESHEETS.file_name, text)
    rows = read_deliveries(spark, str(tmp_path), TIMESHEETS).orderBy("row_id").collect()
    for batch_id, (_, expected) in enumerate(cases):
        batch_rows = (row for row in rows if row.batch_id == batch_id)
        assert [
            row.defect or (row.pesel, row.work_date) for row in batch_rows
        ] == expected


def parse_csv_reference(text: str) -> list[list[str] | None]:
    """Parse comma-separated text into records, using None for a record with an unclosed quote."""
    records = []
    record = [""]
    state = "new line"
    pos = 0
    while pos < len(text):
        step = 2 if text.startswith('""' if state == "quoted" else "\r\n", pos) else 1
        token, pos = text[pos : pos + step], pos + step
        if state == "quoted" and token == '"':
            state = "text"
        elif state == "quoted":
            record[-1] += token[0]
        elif token.endswith("\n"):
            records += [record] * (state != "new line")
            record, state = [""], "new line"
        elif token == ",":
            record, state = [*record, ""], "new field"
        elif token == '"' and state != "text":
            state = "quoted"
        else:
            record[-1], state = record[-1] + token, "text"
    return records + {"new line": [], "quoted": [None]}.get(state, [record])


def test_client_resent_with_different_line_endings_is_not_duplicated(tmp_path, store):
    header = ",".join(CLIENTS.required)
    for line_ending in ("\n", "\r\n"):
        write_file(
            tmp_path / "clients.csv",
            f"{header}\nA,s,a,c,p,23,0,a@b.example,123{line_ending}",
        )
        assert load_directory(str(tmp_path), store, feeds=[CLIENTS]) == 0
    assert to_multiset(store.clients().select("nip")) == {("123",): 1}


def test_csv_round_trip_preserves_all_feeds(spark, awkward, tmp_path):
    tables = read_snapshot(awkward)
    for feed in ALL_FEEDS:
        write_deliveries(open_tables(spark, awkward).feed(feed), feed, str(tmp_path))
        staged_df = read_deliveries(spark, str(tmp_path), feed)
        actual_df = staged_df.select("batch_id", *feed.columns, "defect")
        expected = [
            (row["batch_id"], *(row[name] or None for name in feed.columns), None)
            for row in tables[feed.archive]
        ]
        assert to_multiset(actual_df) == to_multiset(expected)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, any_cut):
    file_contents = {
        "1/month_work.csv": (
            "date,pesel,project_name,hours_worked\nd1,007,p,8\n\nd2,007\nd3,1,p,8,extra\n"
        ),
        "2/month_work.csv": '\N{BOM}"hours_worked",pesel,date\r\n"7,5",008,d4\r\n',
        "3/month_work.csv/part-0": "pesel,date\n009,d5\n",
        "3/month_work.csv/part-1": "date,pesel\nd6,010\n",
        "4/month_work.csv": "pesel,work_date\n011,d7\n",
        "5/month_work.csv": "",
        "6/month_work.csv": "pesel,date\n",
        "7/month_work.csv": '\N{BOM}\r\n\ndate,hours_worked\r\n"d\r\n\n8",1\r\n\r\n"d\n9"',
    }
    for name, text in file_contents.items():
        write_file(tmp_path / f"batch_id={name}", text)
    df = read_deliveries(spark, str(tmp_path), TIMESHEETS)
    assert to_multiset(
        df.select("batch_id", "pesel", "work_date", "hours_worked", "defect")
    ) == to_multiset(
        [
            (1, "007", "d1", "8", None),
            (1, "007", "d2", None, "ragged"),
            (1, "1", "d3", "8", "ragged"),
            (2, "008", "d4", "7,5", None),
            (3, "009", "d5", None, None),
            (3, "010", "d6", None, None),
            (4, None, None, None, "bad_header"),
            (5, None, None, None, "bad_header"),
            (7, None, "d\r\n\n8", "1", None),
            (7, None, "d\n9", None, "ragged"),
        ]
    )
    assert df.select("row_id").distinct().count() == 10


def test_header_aliases_and_custom_separator(spark, tmp_path):
    def write_and_read(text: str):
        write_file(tmp_path / "employees.csv", text)
        csv_format = CsvFormat(";")
        df = read_delivery(spark, str(tmp_path), EMPLOYEES, 9, csv_format)
        return to_multiset(
            df.select("batch_id", "job_position", "employment_date", "defect")
        )

    assert write_and_read("position;start_date\n a,b ;2020\n") == to_multiset(
        [(9, " a,b ", "2020", None)]
    )
    assert write_and_read("employment_date;start_date\n1;2\n") == to_multiset(
        [(9, None, None, "bad_header")]
    )
