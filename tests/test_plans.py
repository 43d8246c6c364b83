"""Physical plans: filters reach the scan, joins broadcast only counted sides, no Python UDFs."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from tests.fixtures import CLIENTS_CSV, extract_lines, feed_lines
from tillflow import jobs
from tillflow.operators.enrich import enrich
from tillflow.operators.joins import bounded
from tillflow.plans import loads
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import CLIENTS, TRANSACTIONS
from tillflow.session import unique_suffix
from tillflow.sources import FileSelection, RawZone, scan_feed, selected_files

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_day_selection_is_pushed_into_the_scan(spark, sf001):
    lines = RawZone(spark, sf001).feed_lines()
    plan = plan_of(selected_files(lines, FileSelection.day("2025-03-01")))
    assert "StringContains(file_path,transactions_2025-03-01)" in plan


def test_reports_read_only_the_columns_they_need(spark, sf001):
    plan = plan_of(jobs.duplicate_client_ids(spark, sf001))
    assert "ReadSchema: struct<id:string,name:string,job:string,email:string,account_id:string>" in plan
    plan = plan_of(jobs.file_dates(spark, sf001))
    assert "ReadSchema: struct<file_path:string>" in plan


def test_rows_join_the_clients_table_itself(spark, scratch):
    name = f"retail_{unique_suffix()}"
    wh = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    wh.create()
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV))
    plan = plan_of(enrich(scan_feed(feed_lines(spark)), wh.read(CLIENTS)))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 2
    assert "SortMergeJoin" not in plan
    assert re.search(rf"Scan parquet \S*{name}.clients", plan)


def test_side_over_the_limit_is_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = spark.range(10).withColumnRenamed("id", "k")
        large = spark.range(100).withColumnRenamed("id", "k")
        plan = plan_of(large.join(bounded(small, max_rows=5), "k"))
        assert "BroadcastHashJoin" not in plan
        plan = plan_of(large.join(bounded(small, max_rows=50), "k"))
        assert "BroadcastHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    ["scan_feed", "enrich_transactions", "hourly_activity", "feed_quality_report", "malformed_feed_rows",
     "duplicate_transactions", "client_join_fanout", "parse_store_coordinates", "daily_store_units",
     "store_hours_violations", "latest_transactions", "account_profile", "brand_sales"],
)
def test_jobs_run_without_python_udfs(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_reading_one_date_prunes_partitions(spark, scratch):
    name = f"retail_{unique_suffix()}"
    wh = Warehouse(spark, database=name, location=f"{scratch}/{name}.db")
    wh.create()
    loads.load_clients(wh, extract_lines(spark, CLIENTS_CSV))
    loads.load_transactions_daily(wh, feed_lines(spark), "2023-11-25")
    plan = plan_of(wh.where_equals(TRANSACTIONS, "date", "2023-11-25"))
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan


def test_only_rows_with_repeated_ids_reach_the_distinct_counts(spark, sf001):
    plan = plan_of(jobs.duplicate_transactions(spark, sf001)).split("\n\n")[0]
    # Further down in the printed tree is earlier in the plan.
    assert 0 < plan.index("Expand") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    ("name", "readings"), [("malformed_feed_rows", 1), ("duplicate_transactions", 2), ("wrong_row_dates", 1)]
)
def test_fields_are_bound_once_and_line_kinds_reach_the_scan(spark, sf001, name, readings):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    # One binding of the fields per line and reading, which later filters read from.
    assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == readings
    assert len(re.findall(r"\(\d+\) Generate", plan)) == readings
    conditions = [line for line in plan.splitlines() if line.startswith("Condition :")]
    assert not any("split(" in c for c in conditions)
    # Comment and blank lines are dropped by the filter on the scanned columns.
    assert any("StartsWith(concat_ws(;, transaction_id" in c for c in conditions)
