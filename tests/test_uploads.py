"""Tests for Spark's parsing of uploads, using Python's csv module as the reference."""

from __future__ import annotations

from hourledger.feeds import CLIENTS
from hourledger.plans.ingest.replay import ingest_client_files
from tests.brute_force import ReferenceLoader, parse_upload
from tests.helpers import to_multiset, read_snapshot


def parsed_uploads(snapshot_dir: str, feeds):
    """Yield (file_id, feed, header, records) for each upload of the given feeds, in arrival order."""
    feeds_by_file_name = {feed.file_name: feed for feed in feeds}
    for upload in sorted(
        read_snapshot(snapshot_dir)["feed_files"], key=lambda row: row["file_id"]
    ):
        if feed := feeds_by_file_name.get(upload["file_name"]):
            yield upload["file_id"], feed, *parse_upload(upload, feed)


def expected_verdict(header, records) -> str:
    violations = {
        "bad_header": not header,
        "empty": not records,
        "ragged": None in records,
    }
    return next((rule for rule, is_violated in violations.items() if is_violated), "ok")


def test_client_files_are_loaded_sequentially(spark, snapshot, store):
    loader = ReferenceLoader(read_snapshot(snapshot))
    expected = []
    for file_id, _, header, records in parsed_uploads(snapshot, [CLIENTS]):
        parse_status = expected_verdict(header, records)
        failed_rule, rows_added = (
            loader.load(CLIENTS, records, {})
            if parse_status == "ok"
            else (parse_status, 0)
        )
        expected.append((file_id, int(bool(failed_rule)), failed_rule, rows_added))
    assert to_multiset(ingest_client_files(spark, snapshot, store.root)) == to_multiset(
        expected
    )
    expected_clients = [
        [row[name] for name in CLIENTS.required] for row in loader.tables[CLIENTS.table]
    ]
    assert to_multiset(store.clients().select(*CLIENTS.required)) == to_multiset(
        expected_clients
    )
