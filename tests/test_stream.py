"""Streaming ingestion: each file once, resumed after a stop, rows without account held back."""

from __future__ import annotations

import pytest

from tests.fixtures import CLIENTS_CSV, FEED_FILES, extract_lines, feed_lines, write_files
from tillflow.plans import audit, loads
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TRANSACTIONS
from tillflow.session import unique_suffix
from tillflow.sources import scan_feed
from tillflow.streaming.ingest import (
    QUARANTINE,
    TransactionStream,
    quarantine_summary,
    start_transaction_stream,
)


@pytest.fixture()
def wh(spark, scratch):
    name = f"retail_{unique_suffix()}"
    warehouse = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    warehouse.create()
    loads.load_clients(warehouse, extract_lines(spark, CLIENTS_CSV))
    return warehouse


def run(wh, landing, checkpoint):
    query = start_transaction_stream(wh, landing, checkpoint, available_now=True)
    query.awaitTermination()
    assert query.exception() is None


def test_stream_resumes_and_takes_each_file_once(spark, wh, scratch):
    names = sorted(FEED_FILES)
    first = {k: FEED_FILES[k] for k in names[:2]}
    rest = {k: FEED_FILES[k] for k in names[2:]}
    landing = f"{scratch}/files/landing"
    checkpoint = f"{scratch}/stream-checkpoint"

    write_files(f"{scratch}/files", first)
    run(wh, landing, checkpoint)
    after_first = wh.read(TRANSACTIONS).count()

    # Restart on the same checkpoint: only new files are taken.
    write_files(f"{scratch}/files", rest)
    run(wh, landing, checkpoint)
    run(wh, landing, checkpoint)

    kept = sorted(r.transaction_id for r in wh.read(TRANSACTIONS).collect())
    held = sorted(r.transaction_id for r in wh.read(QUARANTINE).collect())
    assert kept == ["t1", "t2", "t3", "t4", "t5", "t9"]
    assert held == ["t6", "t7", "t8"]
    assert 0 < after_first < len(kept)
    t9 = wh.read(TRANSACTIONS).where("transaction_id = 't9'").first()
    assert t9.date is None and t9.datetime_ts is None
    appends = audit.list_loads(wh, "transactions").collect()
    assert {r.operation for r in appends} == {"append"}
    assert sum(r.row_count for r in appends) == len(kept)

    # t6 has a client id missing from the clients table, t7 a client without
    # an account and t8 no client id.
    summary = quarantine_summary(wh).collect()
    assert sorted((r.reason, r.rows) for r in summary) == [
        ("no_account", 1), ("null_key", 1), ("unknown_client", 1)
    ]
    held_loads = {r.load_id for r in audit.list_loads(wh, QUARANTINE.name).collect()}
    assert {r.load_id for r in summary} <= held_loads
    assert all(r.source.startswith("stream:") for r in summary)


def test_replayed_batch_is_skipped(spark, wh):
    rows = scan_feed(feed_lines(spark)).drop("line_no", "file_date", "file_hour")
    writer = TransactionStream(wh, "replay")
    writer(rows, 0)
    writer(rows, 0)
    assert wh.read(TRANSACTIONS).count() == 6
    assert wh.read(QUARANTINE).count() == 3
    summary = quarantine_summary(wh).collect()
    assert len({r.load_id for r in summary}) == 1
    assert sum(r.rows for r in summary) == 3


def test_held_rows_turn_linkable_once_the_client_is_known(spark, wh):
    rows = scan_feed(feed_lines(spark)).drop("line_no", "file_date", "file_hour")
    TransactionStream(wh, "late-clients")(rows, 0)
    # The client extract now knows client 404 (made up for the test) with an account.
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV + "404;Dee;;;A4\n"))
    reasons = {r.reason: r.rows for r in quarantine_summary(wh).collect()}
    assert reasons == {"now_linked": 1, "no_account": 1, "null_key": 1}


def test_streams_of_one_name_keep_their_batches_apart(spark, wh, scratch):
    for number, name in enumerate(sorted(FEED_FILES)[1:3]):
        write_files(f"{scratch}/{number}", {name: FEED_FILES[name]})
        run(wh, f"{scratch}/{number}/landing", f"{scratch}/checkpoint-{number}")
    kept = sorted(r.transaction_id for r in wh.read(TRANSACTIONS).collect())
    assert kept == ["t1", "t2", "t3", "t4", "t5"]


@pytest.mark.parametrize("stopped_at", [TRANSACTIONS.name, QUARANTINE.name])
def test_batch_stopped_before_its_log_row_is_loaded_once(spark, wh, monkeypatch, stopped_at):
    rows = scan_feed(feed_lines(spark)).drop("line_no", "file_date", "file_hour")
    writer = TransactionStream(wh, "stopped")
    record = loads.record_load

    def stop(warehouse, entry):
        if entry.table_name == stopped_at:
            raise RuntimeError("stopped")
        record(warehouse, entry)

    monkeypatch.setattr(loads, "record_load", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        writer(rows, 0)
    monkeypatch.setattr(loads, "record_load", record)
    writer(rows, 0)
    assert wh.read(TRANSACTIONS).count() == 6
    assert wh.read(QUARANTINE).count() == 3
    assert wh.spark.table(wh.qualified(audit.history_name(TRANSACTIONS))).count() == 6
