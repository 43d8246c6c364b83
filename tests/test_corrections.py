"""Backfills, corrected days, client refreshes and table upkeep, with results written by hand.

All clients, accounts and transactions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.fixtures import extract_lines, feed_lines, write_files
from tillflow.__main__ import main
from tillflow.operators.quality import LoadAborted
from tillflow.plans import audit, changes, loads, upkeep
from tillflow.plans.backfill import backfill_transactions, reload_corrected_days
from tillflow.plans.refresh import TABLES, apply_client_refresh
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import CLIENTS, TRANSACTIONS
from tillflow.session import READ_BYTES, unique_suffix
from tillflow.sources import read_feed_csv
from tillflow.sources.feed import with_redelivery
from tillflow.streaming.ingest import QUARANTINE, TransactionStream

HEADER = "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id\n"
CLIENTS_CSV = "id;name;job;email;account_id\n1;Ada;;;A1\n2;Ben;;;A2\n3;Cam;;;\n"
NEXT_CLIENTS_CSV = "id;name;job;email;account_id\n1;Ada;;;A9\n3;Cam;;;A3\n"
FILES = {
    "landing/transactions_2023-11-25_8.csv": f"{HEADER}t1;1;x;8;0;10;1;1\nt1;1;x;8;0;10;1;1\nt2;2;x;8;5;10;1;1\n",
    "landing/transactions_2023-11-26_8.csv": f"{HEADER}t3;3;x;8;0;10;1;1\nt4;1;x;8;0;10;1;1\n",
    "landing/transactions_2023-11-27_8.csv": HEADER,
    "landing/retry/transactions_2023-11-29_9.csv": f"{HEADER}t5;2;x;9;0;10;1;1\n",
}
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture()
def wh(spark, scratch):
    name = f"retail_{unique_suffix()}"
    warehouse = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    warehouse.create()
    loads.load_clients(warehouse, extract_lines(spark, CLIENTS_CSV), committed_at=at(0))
    return warehouse


def ids(wh, spec=TRANSACTIONS):
    """Transaction ids with their accounts, repeats kept."""
    return sorted((row.transaction_id, row.account_id) for row in wh.read(spec).collect())


def test_backfill_from_files_judges_each_day_alone(spark, wh, scratch):
    write_files(scratch, FILES)
    old = feed_lines(spark, {"landing/transactions_2023-11-26_3.csv": f"{HEADER}old;1;x;3;0;10;1;1\n"})
    loads.load_transactions_daily(wh, old, "2023-11-26")
    place = ["--database", wh.database, "--location", wh.location]
    days = ["--first", "2023-11-25", "--last", "2023-11-29"]
    expected = [
        ("2023-11-25", "loaded", 1, 3, 0),
        ("2023-11-26", "rejected", 1, 2, 1),
        ("2023-11-27", "loaded", 1, 0, 0),
        ("2023-11-28", "no_files", 0, 0, 0),
        ("2023-11-29", "loaded", 1, 1, 0),
    ]
    for _ in range(2):
        report = main(["transactions-backfill", f"{scratch}/landing", *days, *place])
        assert [(str(row[0]), *row[1:]) for row in sorted(report)] == expected
        assert ids(wh) == [("old", "A1"), ("t1", "A1"), ("t1", "A1"), ("t2", "A2"), ("t5", "A2")]


def test_corrected_files_reload_their_days(spark, wh):
    lines = feed_lines(spark, FILES)
    backfill_transactions(wh, lines, "2023-11-25", "2023-11-30")
    before = Counter(map(str, wh.read(TRANSACTIONS).drop("ingestion_ts").collect()))
    corrected = feed_lines(spark, {
        "landing/transactions_2023-11-25_8.csv": f"{HEADER}t1;1;x;8;0;10;1;1\nt2;2;x;8;5;10;7;1\n",
        "landing/transactions_2023-11-30_8.csv": f"{HEADER}t6;1;x;8;0;10;1;1\n",
        "landing/transactions_2023-11-26_9.csv": f"{HEADER}t7;1;x;9;0;10;1;1\n",
    })
    whole = with_redelivery(lines, corrected)
    changed = reload_corrected_days(wh, whole, corrected).collect()
    assert sorted((row.change, row.transaction_id, row.quantity, row.copies) for row in changed) == [
        ("added", "t2", 7, 1), ("added", "t6", 1, 1), ("removed", "t1", 1, 1), ("removed", "t2", 1, 1),
    ]
    assert ids(wh) == [("t1", "A1"), ("t2", "A2"), ("t5", "A2"), ("t6", "A1")]
    assert sum(before.values()) == 4
    assert reload_corrected_days(wh, whole, corrected).count() == 0


def streamed(spark, wh, scratch):
    write_files(scratch, FILES)
    TransactionStream(wh, "test")(read_feed_csv(spark, f"{scratch}/landing"), 0)
    assert ids(wh, QUARANTINE) == [("t3", None)]


AFTER_REFRESH = [("t1", "A9"), ("t1", "A9"), ("t2", "A2"), ("t3", "A3"), ("t4", "A9"), ("t5", "A2")]


def test_corrected_days_are_written_in_short_reads(spark, wh, monkeypatch):
    """A task sorts what it reads by partition, so it must not read more than it can hold."""
    feed = feed_lines(spark, FILES)
    backfill_transactions(wh, feed, "2023-11-25", "2023-11-25", committed_at=at(1))
    limits = []
    insert = DataFrameWriter.insertInto

    def noted(self, table, overwrite=None):
        if table == wh.name_of(TRANSACTIONS):
            limits.append(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        return insert(self, table, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", noted)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    reload_corrected_days(wh, feed, feed.where("file_path LIKE '%2023-11-25%'"), committed_at=at(2))
    assert limits == [READ_BYTES]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_client_refresh_relinks_and_releases(spark, wh, scratch):
    streamed(spark, wh, scratch)
    for hour in (1, 2):
        apply_client_refresh(wh, extract_lines(spark, NEXT_CLIENTS_CSV), committed_at=at(hour))
        assert (ids(wh), ids(wh, QUARANTINE)) == (AFTER_REFRESH, [])
        assert sorted(row.id for row in wh.read(CLIENTS).collect()) == ["1", "3"]


def test_client_refresh_reads_the_client_file_once(spark, wh, scratch):
    streamed(spark, wh, scratch)
    lines, read = extract_lines(spark, NEXT_CLIENTS_CSV), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    apply_client_refresh(wh, lines.mapInArrow(counted, lines.schema), committed_at=at(1))
    assert (ids(wh), read.value) == (AFTER_REFRESH, 2)


@pytest.mark.parametrize("writes", [1, 2])
def test_client_refresh_can_stop_between_tables(spark, wh, scratch, monkeypatch, writes):
    streamed(spark, wh, scratch)
    commit, done = changes.commit, []

    def stopping(*args, **kwargs):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(1)
        return commit(*args, **kwargs)

    monkeypatch.setattr(changes, "commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        apply_client_refresh(wh, extract_lines(spark, NEXT_CLIENTS_CSV), committed_at=at(1))
    monkeypatch.setattr(changes, "commit", commit)
    changes.finish_changes(wh, TABLES)
    assert (ids(wh), ids(wh, QUARANTINE)) == (AFTER_REFRESH, [])
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("staging")] == []


def test_compaction_leaves_one_file_for_each_partition(spark, wh):
    lines = feed_lines(spark, FILES)
    for hour, day in enumerate(("2023-11-25", "2023-11-25", "2023-11-29"), 1):
        loads.load_transactions_daily(wh, lines, day, committed_at=at(hour))
    rows = sorted(map(str, wh.read(TRANSACTIONS).collect()))
    found = sorted(map(tuple, upkeep.compact(wh).collect()))
    assert found == [("2023-11-25", 8, 6, 2, 1), ("2023-11-29", 9, 1, 1, 1)]
    files = set(spark.table(wh.name_of(TRANSACTIONS)).inputFiles())
    assert sorted(map(str, wh.read(TRANSACTIONS).collect())) == rows
    assert {row.files_before for row in upkeep.compact(wh).collect()} == {1}
    assert set(spark.table(wh.name_of(TRANSACTIONS)).inputFiles()) == files


def test_compaction_deals_rows_out_once(spark, wh, monkeypatch):
    lines = feed_lines(spark, FILES)
    for hour in (1, 2):
        loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(hour))
    plans, write = [], DataFrameWriter.saveAsTable

    def noted(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan().toString())
        return write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", noted)
    upkeep.compact(wh)
    assert [plan for plan in plans if "Rebalance" in plan] == [] != plans


def test_expired_versions_and_restore(spark, wh):
    lines = feed_lines(spark, FILES)
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(1))
    loads.load_transactions_daily(wh, lines, "2023-11-29", committed_at=at(2))
    loads.load_transactions_daily(wh, lines, "2023-11-29", committed_at=at(3))

    with pytest.raises(ValueError, match="no load"):
        upkeep.restore(wh, at(0) - dt.timedelta(hours=1))
    upkeep.restore(wh, at(2), committed_at=at(4))
    assert [row[0] for row in ids(wh)] == ["t1", "t1", "t2", "t5"]
    assert audit.read_as_of(wh, TRANSACTIONS, at(3)).count() == 5

    backfill_transactions(wh, lines, "2023-11-29", "2023-11-29", committed_at=at(5))
    later = [sorted(map(str, audit.read_as_of(wh, TRANSACTIONS, at(hour)).collect())) for hour in (4, 5)]
    for _ in range(2):
        kept = upkeep.expire_versions(wh, at(4)).collect()
        assert [tuple(row)[1:] for row in sorted(kept)] == [(3, 0), (1, 0), (1, 0), (4, 4), (1, 1)]
    assert later == [sorted(map(str, audit.read_as_of(wh, TRANSACTIONS, at(hour)).collect())) for hour in (4, 5)]
    with pytest.raises(ValueError, match="no longer kept"):
        audit.read_as_of(wh, TRANSACTIONS, at(3))
    # At the last load, one of the restored rows was replaced: the rest of that load stays.
    kept = upkeep.expire_versions(wh, at(5)).collect()
    assert [tuple(row)[1:] for row in sorted(kept)][3:] == [(4, 3), (1, 1)]
    assert sorted(map(str, audit.read_as_of(wh, TRANSACTIONS, at(5)).collect())) == later[1]


def test_full_load_after_a_corrected_delivery(spark, wh):
    lines = feed_lines(spark, FILES)
    with pytest.raises(LoadAborted):
        loads.load_transactions_full(wh, lines)
    corrected = feed_lines(spark, {"landing/transactions_2023-11-26_8.csv": f"{HEADER}t4;1;x;8;0;10;1;1\n"})
    loads.load_transactions_full(wh, with_redelivery(lines, corrected))
    assert ids(wh) == [("t1", "A1"), ("t1", "A1"), ("t2", "A2"), ("t4", "A1"), ("t5", "A2")]


def test_quotes_are_plain_text(spark, wh, scratch):
    files = {"landing/transactions_2023-11-25_8.csv": f'{HEADER}a;"002;x;8;0;10;1;1\nb;"003";x;8;0;10;2;1\n'}
    write_files(scratch, files)
    found = read_feed_csv(spark, f"{scratch}/landing").collect()
    assert [(row.client_id, row.quantity) for row in found] == [('"002', 1), ('"003"', 2)]
    loads.load_clients(wh, extract_lines(spark, 'id;name;job;email;account_id\n"002;Q;;;A1\n"003";R;;;A2\n'))
    contents = []
    for rows in (read_feed_csv(spark, f"{scratch}/landing"), feed_lines(spark, files)):
        loads.load_transactions_full(wh, rows)
        contents.append(ids(wh))
    assert contents == [[("a", "A1"), ("b", "A2")]] * 2
