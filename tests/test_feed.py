"""Landing-file selection and scanning, on the hand-written files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import feed_lines, write_files
from tillflow.sources import FileSelection, read_feed_csv, scan_feed, selected_files
from tillflow.sources.feed import file_manifest


def test_hour_without_date_is_rejected():
    with pytest.raises(ValueError):
        FileSelection(hour=8)
    with pytest.raises(ValueError):
        FileSelection.hour_of("2023-11-25", 24)
    with pytest.raises(ValueError):
        FileSelection.day("25/11/2023")


def test_selections(spark):
    lines = feed_lines(spark)

    def summary(selection):
        rows = selected_files(lines, selection).collect()
        return len(rows), sum(r.data_rows for r in rows)

    assert summary(FileSelection.all_files()) == (4, 9)
    assert summary(FileSelection.day("2023-11-25")) == (2, 5)
    # Hour 1 is exactly hour 1, not 10-19.
    assert summary(FileSelection.hour_of("2023-11-25", 1)) == (1, 2)
    assert summary(FileSelection.day("2023-11-27")) == (0, 0)


def test_hour_selection_accepts_zero_padding(spark):
    files = {
        "landing/transactions_2023-11-25_08.csv": "h\nt1;001\n",
        "landing/retry/transactions_2023-11-25_8.csv": "h\nt1;001\n",
        "landing/transactions_2023-11-25_18.csv": "h\nt2;001\n",
    }
    rows = selected_files(feed_lines(spark, files), FileSelection.hour_of("2023-11-25", 8)).collect()
    assert sorted(r.file_path for r in rows) == [
        "landing/retry/transactions_2023-11-25_8.csv",
        "landing/transactions_2023-11-25_08.csv",
    ]


def test_scan_skips_comments_blank_lines_and_headers(spark):
    files = {
        "landing/transactions_2025-03-01_8.csv": "\n".join(
            [
                "# first comment",
                "   ",
                "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id",
                "t1;001;2025-03-01;8;5;10;2;1",
                "",
                "  # indented, so data",
                "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id",
                "t2;001;2025-03-01; 8;8h;10;2.0",
            ]
        )
        + "\n",
        "landing/transactions_2025-03-01_9.csv": "# only a comment\n\n",
    }
    rows = scan_feed(feed_lines(spark, files)).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [4, 6, 7, 8]
    assert [r.transaction_id for r in rows] == ["t1", "  # indented, so data", "transaction_id", "t2"]
    last = rows[-1]
    assert (last.hour, last.minute, last.quantity, last.store_id) == (None, None, None, None)
    assert rows[0].date == dt.date(2025, 3, 1) and rows[0].quantity == 2
    manifest = {r.file_path: r for r in file_manifest(feed_lines(spark, files)).collect()}
    first = manifest["landing/transactions_2025-03-01_8.csv"]
    assert (first.lines, first.comment_lines, first.blank_lines, first.header_line, first.data_rows) == (8, 1, 2, 3, 4)
    empty = manifest["landing/transactions_2025-03-01_9.csv"]
    assert (empty.header_line, empty.data_rows) == (None, 0)


def test_csv_files_and_line_table_give_the_same_rows(spark, scratch):
    write_files(scratch)
    from_files = read_feed_csv(spark, f"{scratch}/landing").withColumn(
        "file_path", F.regexp_extract("file_path", "(landing/.*)$", 1)
    )
    from_lines = scan_feed(feed_lines(spark)).drop("line_no", "file_date", "file_hour")
    assert sorted(from_files.collect()) == sorted(from_lines.collect())
    day = read_feed_csv(spark, f"{scratch}/landing", FileSelection.hour_of("2023-11-25", 1))
    assert day.count() == 2


def test_fields_bind_by_position_in_the_line_text(spark):
    # A NULL before a filled field: the file's line is its non-NULL fields
    # joined by ';', so the later fields move left, as a file reader sees them.
    schema = "file_path string, line_no int, " + ", ".join(
        f"{c} string" for c in ("transaction_id", "client_id", "date", "hour", "minute", "product_id", "quantity", "store_id")
    )
    rows = [
        ("landing/transactions_2025-03-01_8.csv", 1, "h", None, None, None, None, None, None, None),
        ("landing/transactions_2025-03-01_8.csv", 2, "t1", None, "2025-03-01", "8", "5", "p", "1", "s"),
    ]
    got = scan_feed(spark.createDataFrame(rows, schema)).first()
    assert (got.client_id, got.date, got.hour, got.minute, got.product_id) == ("2025-03-01", None, 5, None, "1")
    assert got.store_id is None


def test_extract_files_and_line_tables_give_the_same_rows(spark, scratch):
    from tests.fixtures import CLIENTS_CSV, STORES_CSV, extract_lines
    from tillflow.schemas import CLIENT_INPUT, STORE_INPUT
    from tillflow.sources import client_rows, read_extract_csv, store_rows

    for name, text, schema, bind in (
        ("clients.csv", CLIENTS_CSV, CLIENT_INPUT, client_rows),
        ("stores.csv", STORES_CSV, STORE_INPUT, store_rows),
    ):
        path = f"{scratch}/{name}"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(text)
        from_file = read_extract_csv(spark, path, schema).collect()
        from_lines = bind(extract_lines(spark, text)).collect()
        assert sorted(map(tuple, from_file), key=repr) == sorted(map(tuple, from_lines), key=repr)
