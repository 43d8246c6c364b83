"""Loads into a fresh warehouse: checks, writes, repeatable reloads and the audit log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.fixtures import CLIENTS_CSV, PRODUCTS_CSV, STORES_CSV, extract_lines, feed_lines
from tillflow import session
from tillflow.operators.quality import MissingAccounts, require_accounts_by_date
from tillflow.plans import audit, loads, reload, warehouse
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import CLIENTS, PRODUCTS, STORES, TRANSACTIONS
from tillflow.session import unique_suffix

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(hours: int) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


@pytest.fixture()
def wh(spark, scratch):
    name = f"retail_{unique_suffix()}"
    warehouse = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    warehouse.create()
    return warehouse


@pytest.fixture()
def with_clients(spark, wh):
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV), committed_at=at(0))
    return wh


def content(df):
    return sorted(tuple(r) for r in df.drop("ingestion_ts").collect())


def test_dimension_loads(spark, wh):
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV))
    clients = {r.id: r for r in wh.read(CLIENTS).collect()}
    assert sorted(clients) == ["001", "002", "003"]
    assert (clients["002"].name, clients["002"].account_id) == ("Bea", "A9")
    assert clients["003"].account_id is None
    assert len({r.ingestion_ts for r in clients.values()}) == 1

    loads.load_products(wh, extract_lines(spark, PRODUCTS_CSV))
    assert wh.read(PRODUCTS).count() == 3
    loads.load_products(wh, extract_lines(spark, PRODUCTS_CSV))
    assert wh.read(PRODUCTS).count() == 3

    loads.load_stores(wh, extract_lines(spark, STORES_CSV))
    stores = sorted((r.id, r.lat, r.lng, r.opening, r.closing, r.type) for r in wh.read(STORES).collect())
    assert stores == [
        ("1", 48, 2, 8, 20, 1),
        ("2", 47, -1, 9, 19, 2),
        ("3", 49, 0, 9, None, 1),
        ("4", 43, None, 8, 20, 1),
        ("5", None, None, 8, 20, 3),
        ("6", None, None, 8, 20, None),
    ]
    assert sorted(r.id for r in wh.read(STORES).where(F.col("type") == 1).collect()) == ["1", "3", "4"]


def test_full_load_aborts_and_leaves_table(spark, with_clients):
    wh = with_clients
    with pytest.raises(MissingAccounts) as failed:
        loads.load_transactions_full(wh, feed_lines(spark))
    assert failed.value.rows == 3
    assert wh.read(TRANSACTIONS).count() == 0
    assert audit.list_loads(wh, "transactions").count() == 0
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("staging")] == []


def test_missing_input_and_missing_clients(spark, wh):
    wh.drop(CLIENTS)
    assert not wh.exists(CLIENTS)
    with pytest.raises(ValueError, match="clients"):
        loads.load_transactions_daily(wh, feed_lines(spark), "2023-11-25")
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV))
    with pytest.raises(FileNotFoundError, match="2023-11-27"):
        loads.load_transactions_daily(wh, feed_lines(spark), "2023-11-27")


def test_daily_append_and_repeatable_reloads(spark, with_clients):
    wh = with_clients
    lines = feed_lines(spark)
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(1))
    once = content(wh.read(TRANSACTIONS))
    assert len(once) == 5
    by_id = {r[1]: r for r in once}
    assert by_id["t2"][6] == "2023-11-25" and by_id["t2"][8] == "A9"
    assert by_id["t4"][7] is None
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(2))
    assert wh.read(TRANSACTIONS).count() == 10

    reload.reload_day_partitions(wh, lines, "2023-11-25", committed_at=at(3))
    assert content(wh.read(TRANSACTIONS)) == once
    reload.replace_day(wh, lines, "2023-11-25", committed_at=at(4))
    reload.replace_day(wh, lines, "2023-11-25", committed_at=at(5))
    assert content(wh.read(TRANSACTIONS)) == once
    reload.upsert_transactions(wh, lines, "2023-11-25", committed_at=at(6))
    assert content(wh.read(TRANSACTIONS)) == once


def test_a_day_is_read_by_many_tasks(spark, with_clients, scratch, monkeypatch):
    """A day's lines stand together in the feed, so one task would read them all."""
    monkeypatch.setattr(session, "READ_BYTES", "1k")
    feed_lines(spark).repartition(6).write.parquet(f"{scratch}/feed")
    tasks = []
    save = DataFrameWriter.saveAsTable

    def noted(self, name, *args, **options):
        tasks.append(spark.read.parquet(f"{scratch}/feed").rdd.getNumPartitions())
        return save(self, name, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", noted)
    monkeypatch.setattr(loads, "link_feed", lambda feed, *rest, link=loads.link_feed: (
        tasks.append(feed.rdd.getNumPartitions()) or link(feed, *rest)
    ))
    loads.load_transactions_daily(with_clients, spark.read.parquet(f"{scratch}/feed"), "2023-11-25", at(1))
    assert len(tasks) == 2 and min(tasks) >= 6


def test_staged_files_stay_short(spark, wh, monkeypatch):
    """A task sorts the rows of a staged file, so more rows make more files, not longer ones."""
    monkeypatch.setattr(warehouse, "STAGED_FILE_ROWS", 10)
    rows = spark.range(0, 45, 1, 1).select(
        *[F.lit(None).cast(kind).alias(name) for name, kind in TRANSACTIONS.columns if name != "quantity"],
        F.col("id").alias("quantity"),
    )
    staged = wh.stage(rows, TRANSACTIONS)
    sizes = spark.table(staged).groupBy(F.col("_metadata.file_path")).count()
    assert sorted(row["count"] for row in sizes.collect()) == [5, 10, 10, 10, 10]
    wh.append(staged, TRANSACTIONS)
    assert sorted(row.quantity for row in wh.read(TRANSACTIONS).collect()) == list(range(45))


def test_dedup_ignores_the_stamp_and_keeps_the_earliest(spark, with_clients):
    wh = with_clients
    lines = feed_lines(spark)
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(1))
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(2))
    reload.dedup_transactions(wh, committed_at=at(3))
    rows = wh.read(TRANSACTIONS).collect()
    assert len(rows) == 5
    assert {r.ingestion_ts for r in rows} == {at(1).replace(tzinfo=None)}
    reload.dedup_transactions(wh, committed_at=at(4))
    assert wh.read(TRANSACTIONS).count() == 5


def test_dedup_of_chosen_dates_leaves_other_dates(spark, with_clients):
    wh = with_clients
    lines = feed_lines(spark)
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(1))
    loads.load_transactions_daily(wh, lines, "2023-11-25", committed_at=at(2))
    other = feed_lines(spark, {"landing/transactions_2023-11-20_3.csv": "h\nz;001;2023-11-20;3;0;10;1;1\n"})
    loads.load_transactions_daily(wh, other, "2023-11-20", committed_at=at(3))
    loads.load_transactions_daily(wh, other, "2023-11-20", committed_at=at(4))
    reload.dedup_transactions(wh, committed_at=at(5), dates=["2023-11-25"])
    per_date = {r.date: r.n for r in wh.read(TRANSACTIONS).groupBy("date").agg(F.count("*").alias("n")).collect()}
    assert per_date == {"2023-11-25": 5, "2023-11-20": 2}


def test_replace_day_removes_hours_no_longer_present(spark, with_clients):
    wh = with_clients
    old = feed_lines(spark, {"landing/transactions_2023-11-25_3.csv": "h\nold;001;2023-11-25;3;0;10;1;1\n"})
    other = feed_lines(spark, {"landing/transactions_2023-11-26_3.csv": "h\nkeep;001;2023-11-26;3;0;10;1;1\n"})
    loads.load_transactions_daily(wh, old, "2023-11-25", committed_at=at(1))
    loads.load_transactions_daily(wh, other, "2023-11-26", committed_at=at(2))
    reload.replace_day(wh, feed_lines(spark), "2023-11-25", committed_at=at(3))
    ids = sorted(r.transaction_id for r in wh.read(TRANSACTIONS).collect())
    assert ids == ["keep", "t1", "t2", "t3", "t4", "t5"]


def test_reload_keeps_partitions_absent_from_input(spark, with_clients):
    wh = with_clients
    old = feed_lines(spark, {"landing/transactions_2023-11-25_3.csv": "h\nold;001;2023-11-25;3;0;10;1;1\n"})
    loads.load_transactions_daily(wh, old, "2023-11-25", committed_at=at(1))
    reload.reload_day_partitions(wh, feed_lines(spark), "2023-11-25", committed_at=at(2))
    ids = sorted(r.transaction_id for r in wh.read(TRANSACTIONS).collect())
    assert ids == ["old", "t1", "t2", "t3", "t4", "t5"]


def test_upsert_replaces_matching_ids_wherever_their_date(spark, with_clients):
    wh = with_clients
    moved = feed_lines(spark, {"landing/transactions_2023-11-20_3.csv": "h\nt1;001;2023-11-20;3;0;10;7;1\nz9;001;2023-11-20;3;0;10;1;1\n"})
    loads.load_transactions_daily(wh, moved, "2023-11-20", committed_at=at(1))
    reload.upsert_transactions(wh, feed_lines(spark), "2023-11-25", committed_at=at(2))
    rows = wh.read(TRANSACTIONS).collect()
    assert sorted(r.transaction_id for r in rows) == ["t1", "t2", "t3", "t4", "t5", "z9"]
    t1 = [r for r in rows if r.transaction_id == "t1"][0]
    assert (t1.date, t1.quantity) == ("2023-11-25", 2)


def test_load_log_history_and_reads_as_of(spark, with_clients):
    wh = with_clients
    a = feed_lines(spark, {"landing/transactions_2023-11-20_1.csv": "h\na;001;2023-11-20;1;0;10;1;1\nb;001;2023-11-20;2;0;10;1;1\n"})
    c = feed_lines(spark, {"landing/transactions_2023-11-21_1.csv": "h\nc;001;2023-11-21;1;0;10;1;1\n"})
    d = feed_lines(spark, {"landing/transactions_2023-11-22_1.csv": "h\nd;001;2023-11-22;1;0;10;1;1\n"})
    c2 = feed_lines(spark, {"landing/transactions_2023-11-21_5.csv": "h\nc2;001;2023-11-21;5;0;10;1;1\n"})
    loads.load_transactions(wh, a, loads.FileSelection.all_files(), "overwrite", committed_at=at(1))
    loads.load_transactions_daily(wh, c, "2023-11-21", committed_at=at(2))
    reload.replace_day(wh, c2, "2023-11-21", committed_at=at(3))
    loads.load_transactions(wh, d, loads.FileSelection.all_files(), "overwrite", committed_at=at(4))

    def ids(t):
        return sorted(r.transaction_id for r in audit.read_as_of(wh, TRANSACTIONS, t).collect())

    with pytest.raises(ValueError):
        ids(at(0))
    assert ids(at(1)) == ["a", "b"]
    assert ids(at(2)) == ["a", "b", "c"]
    assert ids(at(3)) == ["a", "b", "c2"]
    assert ids(at(4)) == ["d"]
    assert ids(at(9)) == sorted(r.transaction_id for r in wh.read(TRANSACTIONS).collect())
    assert ids("2024-01-01 03:30:00+01:00") == ids(at(2))

    log = audit.list_loads(wh, "transactions").orderBy("committed_at").collect()
    assert [r.operation for r in log] == ["overwrite", "append", "replace", "overwrite"]
    assert [r.row_count for r in log] == [2, 1, 1, 1]
    assert [r.load_id for r in audit.loads_newest_first(wh, "transactions").collect()] == [
        r.load_id for r in reversed(log)
    ]
    history = audit.load_history(wh, "transactions").orderBy("made_current_at").collect()
    assert [r.parent_id for r in history] == [None] + [r.load_id for r in log[:-1]]
    assert [r.is_current for r in history] == [False, False, False, True]
    summary = {r.load_id: r for r in audit.load_file_summary(wh, TRANSACTIONS).collect()}
    assert summary[log[-1].load_id].live_rows == 1 and summary[log[0].load_id].live_rows == 0
    assert all(r.files >= 1 for r in summary.values())
    profile = audit.file_profile(wh, TRANSACTIONS).collect()
    assert sum(r.record_count for r in profile) == wh.read(TRANSACTIONS).count()
    # The first load wrote two (date, hour) pairs, so at least two files; the
    # last overwrite's files are exactly the files the table holds now.
    assert summary[log[0].load_id].files >= 2
    # The append and the replace each wrote one row, so one file.
    assert summary[log[1].load_id].files == 1 and summary[log[2].load_id].files == 1
    assert summary[log[-1].load_id].files == len({r.file_path for r in profile})


def test_live_rows_belong_to_the_load_that_last_wrote_them(spark, with_clients):
    wh = with_clients
    # The extra hour of 2023-11-25 stays when the day's other hours are reloaded.
    extra = feed_lines(spark, {"landing/transactions_2023-11-25_9.csv": "h\nx;001;2023-11-25;9;0;10;1;1\n"})
    loads.load_transactions_daily(wh, extra, "2023-11-25", committed_at=at(1))
    reload.reload_day_partitions(wh, feed_lines(spark), "2023-11-25", committed_at=at(2))
    loads.load_transactions_daily(wh, feed_lines(spark), "2023-11-25", committed_at=at(3))

    def live():
        rows = audit.load_file_summary(wh, TRANSACTIONS).orderBy("committed_at").collect()
        return [r.live_rows for r in rows]

    assert live() == [1, 5, 5]
    reload.dedup_transactions(wh, committed_at=at(4))
    assert live() == [0, 0, 0, 6]
    assert audit.read_as_of(wh, TRANSACTIONS, at(2)).count() == 6
    assert audit.read_as_of(wh, TRANSACTIONS, at(3)).count() == 11


def test_account_check_gives_rows_per_date(spark):
    schema = "date string, account_id string"
    linked = spark.createDataFrame(
        [("2024-01-01", "A1"), ("2024-01-01", "A2"), ("2024-01-02", "A1"), (None, "A3")], schema
    )
    assert require_accounts_by_date(linked) == {"2024-01-01": 2, "2024-01-02": 1, None: 1}
    missing = linked.union(spark.createDataFrame([("2024-01-02", None), (None, None)], schema))
    with pytest.raises(MissingAccounts) as failed:
        require_accounts_by_date(missing, "a test batch")
    assert failed.value.rows == 2


def test_compacting_the_load_log_keeps_its_rows(spark, with_clients):
    wh = with_clients
    for k in range(1, 4):
        loads.load_products(wh, extract_lines(spark, PRODUCTS_CSV), committed_at=at(k))
    before = sorted(tuple(r) for r in audit.load_log(wh).collect())
    # One file per write: the clients load and three product loads.
    assert len(audit.load_log(wh).inputFiles()) == 4
    assert audit.compact_load_log(wh) == 4
    assert sorted(tuple(r) for r in audit.load_log(wh).collect()) == before
    assert len(audit.load_log(wh).inputFiles()) == 1
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("staging")] == []
