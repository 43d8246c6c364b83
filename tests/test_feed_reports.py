"""Feed reports against results written by hand. All rows are made up for the tests."""

from __future__ import annotations

from tests.fixtures import CLIENTS_CSV, extract_lines, feed_lines
from tillflow.operators import reports
from tillflow.sources import scan_feed
from tillflow.sources.extracts import client_rows

HEADER = "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id\n"
RESENT = {
    "landing/transactions_2023-11-25_1.csv": HEADER
    + "a;002;2023-11-25;1;5;10;2;1\na;002;2023-11-25;1;5;10;2;1\nb;001;2023-11-25;1;6;10;1;1\n",
    "landing/transactions_2023-11-25_01.csv": HEADER
    + "a;002;2023-11-24;1;5;10;3;1\n;002;2023-11-25;1;7;10;1;1\n;002;2023-11-25;1;7;10;1;1\n",
}


def test_repeated_ids_with_their_copies_files_and_versions(spark):
    found = reports.duplicate_transactions(scan_feed(feed_lines(spark, RESENT)))
    assert [tuple(r) for r in found.collect()] == [("a", 3, 2, 2)]


def test_client_ids_that_would_multiply_rows(spark):
    clients = client_rows(extract_lines(spark, CLIENTS_CSV))
    found = reports.client_join_fanout(clients, scan_feed(feed_lines(spark, RESENT)))
    assert [tuple(r) for r in found.collect()] == [("002", 2, 5)]
