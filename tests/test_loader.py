from __future__ import annotations

from collections import Counter

import pytest

from hourledger.feeds import ALL_FEEDS, CLIENTS, MASTER_FEEDS, TIMESHEETS
from hourledger.plans.ingest.loader import ingest, load_uploads, get_batch_outcomes
from hourledger.plans.ingest.logs import load_log, master_error_log, timesheet_error_log
from hourledger.plans.ingest.replay import ingest_clients, ingest_directory, work_audit
from hourledger.schemas import LOG_TABLES, LINEAGE_SCHEMA, SNAPSHOT_TABLES, TYPED_TABLES
from hourledger.sources.literals import create_literal_df
from hourledger.sources.store import Store, open_tables
from hourledger.sources.table import Table
from hourledger.sqlcheck import build_sql
from tests.brute_force import ReferenceLoader
from tests.helpers import (
    SMALL_TASKS,
    assert_matches_sql,
    to_multiset,
    logged_events,
    max_shuffle_rows_read,
    read_snapshot,
    run_sql,
    settings,
)


class Stop(Exception):
    """Raised to simulate a crash during a load."""


def assert_audit_is_complete(store: Store) -> None:
    """Assert one header per feed and batch, details per rejection, and one detail per added row."""
    headers = get_batch_outcomes(store).toArrow().to_pylist()
    assert len({row["log_id"] for row in headers}) == len(headers)
    assert len({(row["feed"], row["batch_id"]) for row in headers}) == len(headers)
    error_log_ids = {
        log_id
        for (log_id,) in to_multiset(store.read("error_details").select("log_id"))
    }
    assert error_log_ids == {row["log_id"] for row in headers if row["status"]}
    added_counts = Counter({(row["log_id"],): row["rows_added"] for row in headers})
    assert to_multiset(store.read("load_details").select("log_id")) == +added_counts


def test_edge_case_snapshot_triggers_every_validation_rule(awkward):
    triggered_rules = run_sql(build_sql("gate_verdicts"), awkward).select(
        ["feed", "failed_rule"]
    )
    all_rules = run_sql(build_sql("gate_rules"), awkward).select(["feed", "rule_name"])
    assert set(to_multiset(triggered_rules)) == set(to_multiset(all_rules)) | {
        (feed.name, None) for feed in ALL_FEEDS
    }


def test_backlog_load_matches_sequential_directory_loads(spark, snapshot, store):
    loader = ReferenceLoader(read_snapshot(snapshot))
    assert to_multiset(ingest_directory(spark, snapshot, store.root)) == to_multiset(
        loader.load_directories()
    )
    assert_audit_is_complete(store)
    for feed in ALL_FEEDS:
        stored = store.read(feed.table).toArrow()
        generated_suffixes = ("_id", "description")
        value_cols = [
            name
            for name in TYPED_TABLES[feed.table]
            if not name.endswith(generated_suffixes)
        ]
        expected = [
            [row[name] for name in value_cols] for row in loader.tables[feed.table]
        ]
        assert to_multiset(stored.select(value_cols)) == to_multiset(expected)
        assert len(stored[feed.id].unique()) == len(expected)

        headers_df = store.read("load_log").filter(f"feed = '{feed.name}'")
        lineage_df = (
            store.read("load_details")
            .join(headers_df, "log_id")
            .select("stored_id", *LINEAGE_SCHEMA)
        )
        assert to_multiset(lineage_df) == to_multiset(
            store.table(feed.table).read().select(feed.id, *LINEAGE_SCHEMA).dropna()
        )


@pytest.mark.parametrize(
    ("step", "table"),
    [
        ("prepare_append", "load_log"),
        ("publish", "stored_clients"),
        ("publish", "load_log"),
    ],
)
def test_restart_completes_load_after_crash(
    spark, awkward, store, monkeypatch, step, table
):
    source = open_tables(spark, awkward)
    store.copy_missing(source, CLIENTS.table)
    original_method = getattr(Table, step)

    def run_ingest():
        reopened_store = Store.open(spark, store.root)
        return ingest(reopened_store, source.batches(), {CLIENTS: source.feed(CLIENTS)})

    def crash_on_target_table(self, *args):
        if self.path.endswith(f"/{table}"):
            raise Stop
        return original_method(self, *args)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, step, crash_on_target_table)
        run_ingest()

    log_df = run_ingest().select(
        "batch_id", "status", "failed_rule", "rows_staged", "rows_added"
    )
    assert_matches_sql(log_df, "ingest_clients", awkward)
    assert_audit_is_complete(store)
    assert (
        store.clients().count()
        == source.clients().count() + store.read("load_details").count()
    )


def test_redelivery_with_new_batch_ids_adds_no_rows(spark, awkward, store):
    source = open_tables(spark, awkward)
    feed_df = source.feed(CLIENTS)
    batches_df = source.batches()
    ingest(store, batches_df, {CLIENTS: feed_df})
    loaded_clients = to_multiset(store.clients())

    def offset_batch_ids(df):
        return df.withColumn("batch_id", df.batch_id + 10**6)

    log_df = ingest(
        store, offset_batch_ids(batches_df), {CLIENTS: offset_batch_ids(feed_df)}
    )
    assert loaded_clients and to_multiset(store.clients()) == loaded_clients
    assert to_multiset(log_df.select("rows_added")) == {(0,): batches_df.count()}
    assert_audit_is_complete(store)


def test_upload_does_not_collide_with_delivery_with_same_batch_id(
    spark, awkward, store
):
    source = open_tables(spark, awkward)
    delivery_outcome = ingest(
        store, source.batches(), {CLIENTS: source.feed(CLIENTS)}
    ).first()

    text = f"{','.join(CLIENTS.columns)}\nNewcomer,Quay,Quay 1,Port,1,23,0,a@new.example,77,XA"
    upload = (delivery_outcome.batch_id, CLIENTS.file_name, ",", text)
    uploads_df = create_literal_df(spark, [upload], SNAPSHOT_TABLES["feed_files"])
    for _ in range(2):
        log_df = load_uploads(uploads_df, store, CLIENTS)
        assert to_multiset(log_df.select("channel", "rows_added")) == to_multiset(
            [("upload", 1)]
        )
    assert store.clients().filter("client_name = 'Newcomer'").count() == 1


def test_log_headers(spark, awkward, store):
    master_errors_df = master_error_log(spark, awkward, store.root)
    assert master_errors_df.columns[:3] == ["feed", "batch_id", "log_id"]
    timesheet_errors_df = timesheet_error_log(spark, awkward, store.root)
    errors_df = store.read("error_log")
    expected_df = errors_df.filter(errors_df.feed == TIMESHEETS.name)
    assert to_multiset(timesheet_errors_df) == to_multiset(
        expected_df.select(*timesheet_errors_df.columns)
    )
    assert_matches_sql(
        errors_df.select(*master_errors_df.columns).drop("log_id"),
        "error_log_headers",
        awkward,
    )
    load_log_df = load_log(spark, awkward, store.root)
    assert_matches_sql(load_log_df.drop("log_id"), "load_log_headers", awkward)

    rerun_df = master_error_log(spark, awkward, store.root)
    assert set(to_multiset(rerun_df.select("feed"))) == {
        (feed.name,) for feed in MASTER_FEEDS
    }
    assert_audit_is_complete(store)


def test_dry_run_logs_do_not_prevent_loading_batches(spark, sample, store):
    load_log(spark, sample, store.root)
    rows_added = sum(
        row.rows_added for row in ingest_clients(spark, sample, store.root).collect()
    )
    assert (
        store.clients().count() - open_tables(spark, sample).clients().count()
        == rows_added
        > 0
    )


def test_audit_counts_ids_and_details_with_bounded_shuffle_rows_per_task(
    spark, store, tmp_path
):
    work_df = spark.range(30_001).selectExpr(
        "id % 29000 AS work_id",
        "id AS employee_id",
        "if(id < 30000, DATE '2024-04-01', NULL) AS work_date",
        "1 AS project_id",
        "2 AS hours_worked",
        "if(id < 20000, 1, NULL) AS batch_id",
        "id AS row_id",
    )
    details_df = spark.range(19_999).selectExpr(
        "5 AS log_id", "id AS row_id", "id AS stored_id", "'' AS detail"
    )
    header = dict.fromkeys(LOG_TABLES["load_log"]) | {"log_id": 5, "batch_id": 1}
    header["feed"] = TIMESHEETS.name
    log_df = create_literal_df(spark, [tuple(header.values())], LOG_TABLES["load_log"])
    store.append_all(
        {"stored_work": work_df, "load_details": details_df, "load_log": log_df}
    )

    with settings(spark, SMALL_TASKS), logged_events(spark, tmp_path) as events:
        audit = to_multiset(work_audit(store))
    assert audit == to_multiset(
        [("202404", 30_000, 29_000, 60_000, 20_000, 19_999), (None, 1, 1, 2, 0, 0)]
    )
    assert max_shuffle_rows_read(events) < 5000
