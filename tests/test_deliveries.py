"""Whole deliveries, clients' earlier details and erasure, with results written by hand.

All clients, accounts and transactions are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import PRODUCTS_CSV, STORES_CSV, extract_lines, feed_lines, write_files
from tests.test_corrections import CLIENTS_CSV, FILES, HEADER, NEXT_CLIENTS_CSV, at, ids, wh
from tillflow.__main__ import main
from tillflow.plans import changes, erasure
from tillflow.plans.delivery import load_delivery
from tillflow.schemas import ALL_TABLES
from tillflow.streaming.ingest import QUARANTINE

GOOD = FILES | {"landing/transactions_2023-11-26_8.csv": f"{HEADER}t4;1;x;8;0;10;1;1\n"}


def deliver(spark, wh, files, clients=CLIENTS_CSV, hour=1):
    extracts = [extract_lines(spark, text) for text in (clients, PRODUCTS_CSV, STORES_CSV)]
    found = load_delivery(wh, *extracts, feed_lines(spark, files), committed_at=at(hour)).collect()
    return {row.table_name: tuple(row)[1:] for row in found}


def contents(wh):
    return [sorted(map(str, wh.read(spec).collect())) for spec in ALL_TABLES]


def test_a_delivery_is_published_whole_or_not_at_all(spark, wh):
    before = contents(wh)
    assert set(deliver(spark, wh, FILES).values()) == {("rejected", n, 1) for n in (3, 0)}
    assert contents(wh) == before
    published = {"clients": 3, "products": 3, "stores": 6, "transactions": 5}
    for hour in (2, 3):
        found = deliver(spark, wh, GOOD, hour=hour)
        assert found == {name: ("published", n, 0) for name, n in published.items()}


@pytest.mark.parametrize("earlier", [False, True])
@pytest.mark.parametrize("writes", [0, 1, 3])
def test_a_failed_write_leaves_all_tables_as_they_were(spark, wh, monkeypatch, writes, earlier):
    if earlier:
        deliver(spark, wh, GOOD)
    before, commit, calls = contents(wh), changes.commit, []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == writes + 1:
            raise RuntimeError("disk full")
        return commit(*args, **kwargs)

    monkeypatch.setattr(changes, "commit", failing)
    fewer = {"landing/transactions_2023-11-25_8.csv": f"{HEADER}t9;1;x;8;0;10;1;1\n"}
    with pytest.raises(RuntimeError, match="disk full"):
        deliver(spark, wh, fewer, NEXT_CLIENTS_CSV, hour=2)
    assert contents(wh) == before
    assert [t.name for t in spark.catalog.listTables(wh.database) if t.name.startswith("staging")] == []


def test_a_delivery_from_the_command_line(spark, wh, scratch):
    extracts = {"clients": CLIENTS_CSV, "products": PRODUCTS_CSV, "stores": STORES_CSV}
    write_files(scratch, GOOD | {f"{name}.csv": text for name, text in extracts.items()})
    place = ["--database", wh.database, "--location", wh.location]
    given = [part for name in extracts for part in (f"--{name}", f"{scratch}/{name}.csv")]
    report = main(["delivery", f"{scratch}/landing", *given, *place])
    assert {(row.status, row.rows_without_account) for row in report} == {("published", 0)}
    assert len(ids(wh)) == 5
    with pytest.raises(SystemExit):
        main(["delivery", f"{scratch}/landing", *place])
