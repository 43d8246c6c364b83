"""One change across several tables that a stop halfway cannot split.

The new rows of every table are staged first, then the whole change is noted in
``pending_changes``, then each table gets its rows. Each of these writes replaces what it
touches, so it can be repeated. After a stop, ``finish_changes`` carries a noted change
to its end; a change that was not noted yet has touched nothing. ``change_or_keep`` also
takes a change back when one of its writes fails.
"""

from __future__ import annotations

import datetime as dt
import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.audit import create_audit_tables, load_id_of, load_log, read_as_of, recorded
from tillflow.plans.loads import commit
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import TableSpec

PENDING = "pending_changes"
_COLUMNS = "change_id BIGINT, table_name STRING, staged STRING, dates ARRAY<STRING>"


@dataclass(frozen=True)
class NewRows:
    """New rows for a table: all of it, or of ``dates`` only."""

    spec: TableSpec
    rows: DataFrame
    dates: list[str | None] | None = None


def change_tables(wh: Warehouse, parts: list[NewRows], committed_at: dt.datetime) -> None:
    """Give several tables new rows as one change."""
    change_id = load_id_of(committed_at)
    noted = [(change_id, x.spec.name, wh.stage(x.rows, x.spec), x.dates) for x in parts]
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(PENDING)} ({_COLUMNS}) USING parquet")
    # One file, so the change is noted whole or not at all.
    wh.spark.createDataFrame(noted, _COLUMNS).coalesce(1).write.insertInto(wh.qualified(PENDING))
    finish_changes(wh, [x.spec for x in parts])


def change_or_keep(wh: Warehouse, parts: list[NewRows], committed_at: dt.datetime) -> None:
    """``change_tables`` for whole tables; if a write fails, all get their earlier rows back.

    These come from the history of a dated table, so a large one is copied only when it
    has to be put back. Without a history, and for the small tables, they are copied first.
    """
    copies: dict[str, str] = {}
    for part in parts:
        if not (wh.keep_history and "date" in part.spec.column_names):
            copies[part.spec.name] = wh.stage(wh.read(part.spec), part.spec)
    try:
        change_tables(wh, parts, committed_at)
    except Exception:
        _forget_changes(wh)
        before = committed_at - dt.timedelta(microseconds=1)
        earlier = [NewRows(part.spec, _rows_before(wh, part.spec, copies, before)) for part in parts]
        change_tables(wh, earlier, committed_at + dt.timedelta(microseconds=1))
        raise
    finally:
        for copy in copies.values():
            wh.drop_staged(copy)


def _rows_before(wh: Warehouse, spec: TableSpec, copies: dict[str, str], instant: dt.datetime) -> DataFrame:
    if spec.name in copies:
        return wh.spark.table(copies[spec.name])
    loads = load_log(wh).where((F.col("table_name") == spec.name) & (F.col("load_id") <= load_id_of(instant)))
    return wh.read(spec).limit(0) if loads.isEmpty() else read_as_of(wh, spec, instant)


def _forget_changes(wh: Warehouse) -> None:
    if wh.exists(PENDING):
        pending = wh.spark.table(wh.qualified(PENDING)).collect()
        wh.spark.sql(f"TRUNCATE TABLE {wh.qualified(PENDING)}")
        for row in pending:
            wh.drop_staged(row["staged"])


def finish_changes(wh: Warehouse, specs: list[TableSpec]) -> None:
    """Carry out what is noted for the tables ``specs`` and not done yet."""
    if not wh.exists(PENDING):
        return
    create_audit_tables(wh)
    by_name = {spec.name: spec for spec in specs}
    pending = wh.spark.table(wh.qualified(PENDING)).collect()
    for change_id, name, staged, dates in pending:
        source = f"change:{change_id}"
        if recorded(wh, name, source):
            continue
        committed_at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=change_id)
        spec = by_name[name]
        if dates is None:
            write = functools.partial(wh.overwrite, staged, spec)
        else:
            write = functools.partial(wh.replace_dates, staged, dates, spec)
        commit(wh, spec, staged, "overwrite" if dates is None else "replace", committed_at, write, dates, source=source)
    wh.spark.sql(f"TRUNCATE TABLE {wh.qualified(PENDING)}")
    for row in pending:
        wh.drop_staged(row["staged"])
