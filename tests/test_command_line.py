"""Loads started from the command line, from the landing files themselves."""

from __future__ import annotations

import pytest

from tests.fixtures import CLIENTS_CSV, feed_lines, write_files
from tillflow.__main__ import main
from tillflow.plans import loads
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TRANSACTIONS
from tillflow.session import unique_suffix

# Made up for the test: a date that is not written yyyy-MM-dd, a missing hour, a number with a letter.
FILES = {
    "landing/transactions_2023-11-25_1.csv": """# export header
transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t1;001;2023-1-5;1;5;10;2;1
t2;002;2023;;59;11;1x;2
""",
    "landing/transactions_2023-11-26_8.csv": """transaction_id;client_id;date;hour;minute;product_id;quantity;store_id
t3;001;2023-11-26;8;0;10;1;1
""",
}


def content(wh):
    return sorted(map(str, wh.read(TRANSACTIONS).drop("ingestion_ts").collect()))


def test_files_and_line_table_load_the_same_rows(spark, scratch):
    write_files(scratch, FILES | {"clients.csv": CLIENTS_CSV})
    name = f"retail_{unique_suffix()}"
    place = ["--database", name, "--location", f"{scratch}/{name}.db"]
    wh = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    assert main(["clients", f"{scratch}/clients.csv", *place]).row_count == 3
    landing = f"{scratch}/landing"

    assert main(["transactions-full", landing, *place]).row_count == 3
    from_files = content(wh)
    loads.load_transactions_full(wh, feed_lines(spark, FILES))
    assert from_files == content(wh)

    for job in (["transactions-rerun"], ["transactions-upsert"], ["transactions-hour", "--hour", "1"]):
        assert main([job[0], landing, "--date", "2023-11-25", *job[1:], *place]).row_count == 2
    assert wh.read(TRANSACTIONS).count() == 5


def test_jobs_of_one_day_need_a_date():
    with pytest.raises(SystemExit):
        main(["transactions-daily", "landing"])
