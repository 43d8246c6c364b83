"""Load many past days in one run, each judged alone.

All days are read, linked and staged once. A day with a row without an account is
rejected and keeps what the table holds for it; the stored rows of every other day are
replaced, so a run can be repeated. Corrected files that arrive later reload the days
they belong to, and every row that this changes is listed.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions import base_name
from tillflow.operators.enrich import ENRICHED_COLUMNS
from tillflow.plans.audit import create_audit_tables
from tillflow.plans.loads import commit, date_filter, linked_rows, now, stamp
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TRANSACTION_CONTENT, TRANSACTIONS, TableSpec
from tillflow.session import shared_dir, short_reads
from tillflow.sources.feed import FileSelection, file_dates, name_day, select_lines

# Transactions with the day whose load reads them.
DAY_ROWS = TableSpec("backfill", (*TRANSACTIONS.columns, ("run_date", "STRING")), TRANSACTIONS.partition_by)
REPORT = "run_date date, status string, files bigint, row_count bigint, rows_without_account bigint"


def load_days(
    wh: Warehouse,
    feed_lines: DataFrame,
    days: list[str],
    files: DataFrame | None = None,
    committed_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace the stored rows of ``days`` (yyyy-MM-dd) with those of their landing files.

    ``files`` lists the landing files (``file_path``) where ``feed_lines`` has only
    their rows. Returns a row for each day: its status (``loaded``, ``rejected`` or
    ``no_files``), files, rows, and rows without an account.
    """
    ts = committed_at or now()
    found: dict[str, tuple[int, int, int]] = dict.fromkeys(days, (0, 0, 0))
    if days:
        selection = FileSelection.days(days)
        rows = linked_rows(wh, feed_lines, selection)
        day = name_day(base_name("file_path"))
        named = select_lines(feed_lines if files is None else files, selection)
        n_files = dict(named.groupBy(day).agg(F.count_distinct("file_path")).collect())
        wh.create_table(TRANSACTIONS)
        create_audit_tables(wh)
        staged = wh.stage(stamp(rows.withColumn("run_date", day), ts), DAY_ROWS)
        try:
            without = F.count_if(F.col("account_id").isNull())
            counts = wh.spark.table(staged).groupBy("run_date").agg(F.count("*"), without).collect()
            rows_of = {date: (n, missing) for date, n, missing in counts}
            found |= {date: (n, *rows_of.get(date, (0, 0))) for date, n in n_files.items()}
            _replace(wh, staged, [date for date in n_files if not found[date][2]], ts)
        finally:
            wh.drop_staged(staged)
    status = {date: "no_files" if not n else "rejected" if missing else "loaded" for date, (n, _, missing) in found.items()}
    report = [(dt.date.fromisoformat(date), status[date], *numbers) for date, numbers in found.items()]
    return wh.spark.createDataFrame(report, REPORT)


def _replace(wh: Warehouse, staged: str, days: list[str], ts: dt.datetime) -> None:
    """Give the loaded days their new rows, as one recorded write."""
    if not days:
        return
    rows = wh.spark.table(staged).where(F.col("run_date").isin(days)).drop("run_date")
    per_date = dict(rows.groupBy("date").agg(F.count("*")).collect())
    dates = sorted({*days, *per_date}, key=lambda date: (date is None, date))
    write = functools.partial(wh.replace_dates, rows, dates)
    commit(wh, TRANSACTIONS, rows, "replace", ts, write, dates, rows_per_date=per_date)


def backfill_transactions(
    wh: Warehouse,
    feed_lines: DataFrame,
    first: str | dt.date,
    last: str | dt.date,
    files: DataFrame | None = None,
    committed_at: dt.datetime | None = None,
) -> DataFrame:
    """``load_days`` for every day from ``first`` to ``last``, both included."""
    start, end = (dt.date.fromisoformat(str(day)) for day in (first, last))
    days = [(start + dt.timedelta(n)).isoformat() for n in range((end - start).days + 1)]
    return load_days(wh, feed_lines, days, files, committed_at)


def reload_corrected_days(
    wh: Warehouse, feed_lines: DataFrame, corrected: DataFrame, committed_at: dt.datetime | None = None
) -> DataFrame:
    """Reload every day that has a corrected landing file; list the rows this changed.

    ``feed_lines`` holds the whole landing folder with the corrected files in place,
    ``corrected`` names them (``file_path``). Returns each distinct row, without its load
    stamp, whose number of copies in the transactions table differs from before:
    ``change`` is ``added`` or ``removed``, ``copies`` the difference.
    """
    named = file_dates(corrected).where("file_date IS NOT NULL")
    days = [row[0] for row in named.select(F.col("file_date").cast("string")).distinct().collect()]
    shared_dir(wh.spark)
    touched = date_filter([*days, None])
    earlier = wh.stage(wh.read(TRANSACTIONS).where(touched), TRANSACTIONS, cluster=False)
    try:
        load_days(wh, feed_lines, sorted(days), committed_at=committed_at)
        # Both states are counted in one aggregate, so each row is shuffled once.
        before = wh.spark.table(earlier).select(*TRANSACTION_CONTENT, F.lit(-1).alias("copy"))
        after = wh.read(TRANSACTIONS).where(touched).select(*TRANSACTION_CONTENT, F.lit(1).alias("copy"))
        both = before.unionAll(after).groupBy(*TRANSACTION_CONTENT).agg(F.sum("copy").alias("copies"))
        change = F.when(F.col("copies") > 0, "added").otherwise("removed").alias("change")
        changed = both.where("copies <> 0").select(change, *TRANSACTION_CONTENT, F.abs("copies").alias("copies"))
        with short_reads(wh.spark):
            return changed.checkpoint()
    finally:
        wh.drop_staged(earlier)
