"""Current ticket lines and their summaries against results written by hand.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.fixtures import CLIENTS_CSV, PRODUCTS_CSV, STORES_CSV, extract_lines, feed_lines
from tillflow.operators import sales
from tillflow.operators.enrich import clients_table_rows
from tillflow.sources import client_rows, product_rows, scan_feed, store_rows

HEADER = "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id\n"
FILES = {
    "landing/transactions_2024-03-02_9.csv": HEADER
    + "a;001;2024-03-02;9;0;10;5;1\n"  # replaced by the file of hour 10
    + "b;001;2024-03-02;9;0;11;1;1\n"  # repeated on the next line, corrected there
    + "b;001;2024-03-02;9;0;11;2;2\n",
    "landing/transactions_2024-03-02_10.csv": HEADER + "a;001;2024-03-02;9;5;10;4;1\n",
    "landing/transactions_manual.csv": HEADER  # no date in the name: lowest
    + "a;001;2024-03-02;9;0;10;9;1\n"
    + ";002;2024-03-02;9;0;99;;\n"
    + ";002;2024-03-02;9;0;99;;\n",
}


@pytest.fixture()
def latest(spark):
    return sales.latest_versions(scan_feed(feed_lines(spark, FILES)))


def test_the_latest_delivery_counts(latest):
    found = latest.where("transaction_id IS NOT NULL").select("transaction_id", "quantity", "store_id", "versions")
    assert sorted(map(tuple, found.collect())) == [("a", 4, "1", 3), ("b", 2, "2", 2)]


def test_rows_without_an_id_all_stay(spark):
    lines = feed_lines(spark, FILES)
    found = sales.latest_versions(scan_feed(lines.unionAll(lines))).where("transaction_id IS NULL")
    assert [r.versions for r in found.collect()] == [1, 1, 1, 1]


def test_profile_of_each_account(spark, latest):
    clients = clients_table_rows(client_rows(extract_lines(spark, CLIENTS_CSV)))
    found = {r.account_id: tuple(r)[1:] for r in sales.account_profile(latest, clients).collect()}
    first, last = dt.datetime(2024, 3, 2, 9, 0), dt.datetime(2024, 3, 2, 9, 5)
    # One line in each of two stores: the smaller store id is the main one.
    assert found.pop("A1") == (2, 6, 2, 2, first, last, "1")
    # Client 002's lines have no store, quantity or event time.
    assert list(found.values()) == [(2, 0, 0, 0, None, None, None)]


def test_sales_of_each_brand(spark, latest):
    products = product_rows(extract_lines(spark, PRODUCTS_CSV))
    stores = store_rows(extract_lines(spark, STORES_CSV))
    found = sorted(map(tuple, sales.brand_sales(latest, products, stores).collect()), key=str)
    day = dt.date(2024, 3, 2)
    assert found == [
        (None, None, None, 2, 0, 1),
        (day, "Acme", 1, 1, 4, 1),
        (day, "Acme", 2, 1, 2, 1),
    ]
