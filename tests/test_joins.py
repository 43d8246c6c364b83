"""Joins of many rows with a table of keys."""

from __future__ import annotations

import pytest

from tests.fixtures import extract_lines, feed_lines
from tillflow.operators.enrich import link_accounts
from tillflow.operators.reports import feed_quality_report
from tillflow.session import BROADCAST_MAX_ROWS_CONF, session_conf
from tillflow.sources.extracts import client_rows

# Made up for the test.
CLIENTS = "id;name;job;email;account_id\n1;Ada;;;A1\n2;Ben;;;\n"
HEADER = "transaction_id;client_id;date;hour;minute;product_id;quantity;store_id\n"
FILES = {"landing/transactions_2023-11-25_8.csv": f"{HEADER}t1;1;2023-11-25;8;0;10;1;1\nt2;2;x;8;0;10;1;1\nt3;;x;8;0;10;1;1\n"}


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("most", ["0", "100"])
def test_many_rows_are_not_sorted_by_client(spark, most):
    """A client with a third of all rows must not have them sorted in one task."""
    clients, lines = client_rows(extract_lines(spark, CLIENTS)), feed_lines(spark, FILES)
    with session_conf(spark, BROADCAST_MAX_ROWS_CONF, most), session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        linked = link_accounts(lines.select("transaction_id", "client_id"), clients)
        assert "SortMergeJoin" not in plan(linked)
        assert {(row.transaction_id, row.account_id) for row in linked.collect()} >= {("t1", "A1"), ("t2", None), ("t3", None)}
    with session_conf(spark, BROADCAST_MAX_ROWS_CONF, most):
        report = feed_quality_report(lines, clients)
        assert "SortMergeJoin [client_id" not in plan(report)
        assert [(row["data_rows"], row["no_account"], row["wrong_dates"]) for row in report.collect()] == [(3, 2, 2)]
