"""Per-store reports on hand-written feed and store lines (all values made up)."""

from __future__ import annotations

import datetime as dt

from tests.fixtures import CLIENTS_CSV, extract_lines, feed_lines
from tillflow.operators import reports
from tillflow.operators.enrich import clients_table_rows, enrich
from tillflow.sources import client_rows, scan_feed, store_rows

# Store 7 is listed twice with different hours, so its window is the widest
# (8 to 18); store 8 has one unreadable hour on each line (window 9 to 20);
# store 9 closes before it opens and store 10 has no readable closing hour,
# so neither has a window.
STORES = """id;latlng;opening;closing;type
7;(1,1);9;18;1
7;(1,1);8;17;1
8;(1,1);x;20;1
8;(1,1);9;;1
9;(1,1);20;8;1
10;(1,1);8;8.5;1
"""

HEADER = "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id\n"

FILES = {
    "landing/transactions_2024-02-01_8.csv": HEADER
    + "a1;001;2024-02-01;8;0;10;2;7\n"  # inside 8-18
    + "a2;001;2024-02-01;18;0;10;3;7\n"  # at closing: outside
    + "a3;002;2024-02-01;8;30;10;-1;8\n"  # before 9: outside
    + "a4;002;2024-02-01;3;0;10;1;9\n"  # store without a window
    + "a5;003;2024-02-01;7;0;10;x;10\n"  # store without a window
    + "a6;001;2024-02-01;7;60;10;1;7\n"  # no event time (minute 60)
    + "a7;001;2024-02-01;;0;10;1;7\n"  # no hour
    + "a8;001;2024-02-01;23;0;10;-4;\n"  # no store
    + "a8;001;2024-02-01;23;0;10;-4;\n",  # repeated line
    "landing/transactions_manual.csv": HEADER + "b1;001;2024-02-01;3;0;10;1;7\n",  # no file date
}


def test_store_windows_are_the_widest_readable_ones(spark):
    windows = reports.store_opening_hours(store_rows(extract_lines(spark, STORES)))
    got = {r.store_id: (r.opening, r.closing) for r in windows.collect()}
    assert got == {"7": (8, 18), "8": (9, 20)}


def test_rows_outside_opening_hours(spark):
    rows = scan_feed(feed_lines(spark, FILES))
    out = reports.store_hours_violations(rows, store_rows(extract_lines(spark, STORES)))
    assert out.columns == ["file_path", "transaction_id", "store_id", "date", "hour", "opening", "closing"]
    got = sorted((r.transaction_id, r.store_id, r.hour, r.opening, r.closing) for r in out.collect())
    assert got == [("a2", "7", 18, 8, 18), ("a3", "8", 8, 9, 20)]


def test_daily_store_units(spark):
    rows = scan_feed(feed_lines(spark, FILES))
    clients = clients_table_rows(client_rows(extract_lines(spark, CLIENTS_CSV)))
    out = reports.daily_store_units(enrich(rows, clients))
    assert out.columns == ["date", "store_id", "transactions", "units_sold", "units_returned", "accounts"]
    got = {(r.date, r.store_id): tuple(r)[2:] for r in out.collect()}
    day = dt.date(2024, 2, 1)
    # Store 7: a1, a2, a6, a7, all client 001 (account A1).
    assert got[(day, "7")] == (4, 7, 0, 1)
    # Store 8: one return by client 002 (one of its lines is kept).
    assert got[(day, "8")] == (1, 0, 1, 1)
    # Store 10: an unreadable quantity counts as a row but not as units.
    assert got[(day, "10")] == (1, 0, 0, 0)
    # No store: its own group; the repeated line counts twice.
    assert got[(day, None)] == (2, 0, 8, 1)
    # A file without a date in its name gives rows without a date.
    assert got[(None, "7")] == (1, 1, 0, 1)
    assert sum(v[0] for v in got.values()) == 10
