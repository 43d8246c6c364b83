"""Repeatable daily loads and table clean-up.

Appending a day twice doubles it. These writes make a day's load safe to run
again; each one stages and checks the day's rows first, so a failed check
changes nothing:

* ``reload_day_partitions`` replaces exactly the (date, hour) partitions the
  day's rows fall in (dynamic partition overwrite);
* ``replace_day`` replaces everything stored for the date, hours no longer
  present included (static overwrite of the date's partitions);
* ``rerun_daily_load`` is the daily load written by ``replace_day``: any
  number of runs, including after one that stopped midway, leave one copy;
* ``upsert_transactions`` merges the day's rows by ``transaction_id``: every
  target row with a matching id is removed, wherever its date, and the day's
  rows are inserted; all dates it touches are rewritten;
* ``dedup_transactions`` rewrites the table without repeated rows, ignoring
  the load stamp and keeping the earliest one.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import functions as F

from tillflow.operators.joins import bounded
from tillflow.plans.audit import LoadRecord, create_audit_tables
from tillflow.plans.loads import commit, date_filter, now, stage_checked, transaction_batch
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TRANSACTION_CONTENT, TRANSACTIONS
from tillflow.sources.feed import FileSelection


def _day_batch(wh: Warehouse, feed_lines, run_date, committed_at):
    """The day's checked batch: selection, staged table name and rows per date."""
    selection = FileSelection.day(run_date)
    batch = transaction_batch(wh, feed_lines, selection, committed_at)
    staged, rows_per_date = stage_checked(wh, batch, selection.describe())
    return selection, staged, rows_per_date


def reload_day_partitions(
    wh: Warehouse, feed_lines, run_date: str | dt.date, committed_at: dt.datetime | None = None
) -> LoadRecord:
    """Replace only the (date, hour) partitions present in the day's rows."""
    ts = committed_at or now()
    _, staged, rows_per_date = _day_batch(wh, feed_lines, run_date, ts)
    try:
        dates = list(rows_per_date)
        write = functools.partial(wh.overwrite_partitions, staged, TRANSACTIONS)
        # The history gets the touched dates' whole new content (kept hours
        # included), read back after the write.
        return commit(
            wh,
            TRANSACTIONS,
            staged,
            "reload",
            ts,
            write,
            dates,
            history_rows=lambda: wh.read(TRANSACTIONS).where(date_filter(dates)),
            rows_per_date=rows_per_date,
        )
    finally:
        wh.drop_staged(staged)


def replace_day(
    wh: Warehouse, feed_lines, run_date: str | dt.date, committed_at: dt.datetime | None = None
) -> LoadRecord:
    """Replace everything stored for ``run_date`` with the day's rows."""
    ts = committed_at or now()
    selection, staged, rows_per_date = _day_batch(wh, feed_lines, run_date, ts)
    try:
        dates = sorted(set(rows_per_date) | {selection.date}, key=lambda d: (d is None, d))
        write = functools.partial(wh.replace_dates, staged, dates)
        return commit(wh, TRANSACTIONS, staged, "replace", ts, write, dates, rows_per_date=rows_per_date)
    finally:
        wh.drop_staged(staged)


def rerun_daily_load(
    wh: Warehouse, feed_lines, run_date: str | dt.date, committed_at: dt.datetime | None = None
) -> LoadRecord:
    """The daily load, safe to repeat: the day is written by ``replace_day``."""
    return replace_day(wh, feed_lines, run_date, committed_at)


def upsert_transactions(
    wh: Warehouse, feed_lines, run_date: str | dt.date, committed_at: dt.datetime | None = None
) -> LoadRecord:
    """Merge the day's rows into transactions by ``transaction_id``.

    Target rows whose id occurs among the day's rows are removed wherever
    their date; the day's rows (repeats included) are inserted. Every date
    that loses or gains a row is rewritten from a staged copy of its new
    content, since a table cannot be overwritten from a query reading it.
    """
    ts = committed_at or now()
    _, source, _ = _day_batch(wh, feed_lines, run_date, ts)
    merged = None
    try:
        target = wh.read(TRANSACTIONS)
        source_rows = wh.spark.table(source)
        source_ids = bounded(
            source_rows.where(F.col("transaction_id").isNotNull()).select("transaction_id").distinct()
        )
        replaced = target.join(source_ids, "transaction_id", "left_semi")
        # The touched dates are few (the day's date and those of replaced ids).
        touched = source_rows.select("date").union(replaced.select("date")).distinct()
        touched_dates = [r["date"] for r in touched.collect()]
        # A literal date filter prunes the target to the touched partitions.
        in_touched = target.where(date_filter(touched_dates))
        kept = in_touched.join(source_ids, "transaction_id", "left_anti")
        new_content = kept.select(*TRANSACTIONS.column_names).unionByName(
            source_rows.select(*TRANSACTIONS.column_names)
        )
        merged = wh.stage(new_content, TRANSACTIONS)
        write = functools.partial(wh.replace_dates, merged, touched_dates)
        return commit(wh, TRANSACTIONS, merged, "replace", ts, write, touched_dates)
    finally:
        wh.drop_staged(source)
        if merged is not None:
            wh.drop_staged(merged)


def dedup_transactions(
    wh: Warehouse,
    committed_at: dt.datetime | None = None,
    dates: list[str | None] | None = None,
) -> LoadRecord:
    """Rewrite transactions without repeated rows, keeping each row's earliest stamp.

    Rows equal in every column but ``ingestion_ts`` (NULL equal to NULL)
    collapse to one. The aggregate shuffles on the whole row, so no date or
    hour lands in one task, and a map-side partial step collapses hot copies
    before the shuffle. The result is staged before the table is written.

    By default the whole table is rewritten. Given ``dates``, only those
    dates' partitions are read and replaced; repeats never span dates, since
    the date is part of the row. A table loaded twice on one day can then be
    repaired without reading the rest.
    """
    ts = committed_at or now()
    create_audit_tables(wh)
    rows = wh.read(TRANSACTIONS)
    if dates is not None:
        rows = rows.where(date_filter(dates))
    deduped = rows.groupBy(*TRANSACTION_CONTENT).agg(F.min("ingestion_ts").alias("ingestion_ts"))
    staged = wh.stage(deduped, TRANSACTIONS)
    try:
        if dates is None:
            write = functools.partial(wh.overwrite, staged, TRANSACTIONS)
            return commit(wh, TRANSACTIONS, staged, "overwrite", ts, write)
        write = functools.partial(wh.replace_dates, staged, dates)
        return commit(wh, TRANSACTIONS, staged, "replace", ts, write, dates)
    finally:
        wh.drop_staged(staged)
