"""Load pipelines: extracts and landing files into the warehouse tables.

* ``load_clients``  - full refresh, one row per client id;
* ``load_products`` - full refresh, exactly repeated lines removed;
* ``load_stores``   - full refresh, coordinates parsed and stored as whole degrees;
* ``load_transactions_full``  - rebuild from every landing file;
* ``load_transactions_daily`` - append one day's files (default: today);
* ``load_transactions_hour``  - append one hour's files of one day.

Every load stamps its rows with one ``ingestion_ts`` (the commit time, taken
from the caller's clock or the current time), stages them, checks them, then
writes and records the write in the load log. Transaction loads stop before
writing when any row has no client account, reporting how many.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import parse_latlng, whole_degrees
from tillflow.operators.dedup import distinct_rows
from tillflow.operators.enrich import ENRICHED_COLUMNS, clients_table_rows, enrich
from tillflow.operators.quality import (
    require_accounts,
    require_accounts_by_date,
    require_files,
    require_table,
    warn_on_duplicate_ids,
)
from tillflow.plans.audit import (
    REPLACES,
    LoadRecord,
    create_audit_tables,
    load_id_of,
    record_history,
    record_load,
)
from tillflow.plans.warehouse import Staged, Warehouse
from tillflow.schemas import CLIENTS, PRODUCTS, STORES, TRANSACTIONS, TableSpec
from tillflow.session import short_reads
from tillflow.sources.extracts import client_rows, product_rows, store_rows
from tillflow.sources.feed import FileSelection, scan_feed, select_lines


def now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def stamp(df: DataFrame, committed_at: dt.datetime) -> DataFrame:
    return df.withColumn("ingestion_ts", F.lit(committed_at).cast("timestamp"))


def date_filter(dates: list[str | None]) -> Column:
    """True for rows whose date is one of ``dates`` (None stands for a NULL date)."""
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col("date").isNull()
    return cond


def _files(wh: Warehouse, spec: TableSpec, dates: list[str | None]) -> set[str]:
    """The data files of the given dates' partitions (a bounded listing)."""
    table = wh.spark.table(wh.name_of(spec)).where(date_filter(dates))
    return set(table.inputFiles())


def _file_count(wh: Warehouse, spec: TableSpec, where: Column | None = None) -> int:
    """The number of data files holding rows that match ``where``, counted by the executors.

    A table may hold millions of files, so their names never go to the
    driver: each task reports the files it read, and only the count returns.
    """
    table = wh.spark.table(wh.name_of(spec))
    if where is not None:
        table = table.where(where)
    return table.select(F.col("_metadata.file_path").alias("file_path")).distinct().count()


def commit(
    wh: Warehouse,
    spec: TableSpec,
    staged: Staged,
    operation: str,
    committed_at: dt.datetime,
    write: Callable[[], None],
    touched_dates: list[str | None] | None = None,
    history_rows: Callable[[], DataFrame] | None = None,
    source: str | None = None,
    rows_per_date: dict[str | None, int] | None = None,
) -> LoadRecord:
    """Run ``write`` from the staged rows, then record history and the load log.

    The history gets the staged rows, or ``history_rows()`` read after the
    write when the write keeps part of what it touches. ``rows_per_date``,
    when the caller already has it (the account check computes it), saves
    a pass over the staged rows.
    """
    rows = wh.rows_of(staged)
    dated = "date" in spec.column_names
    if dated:
        if rows_per_date is None:
            # One small aggregate: one row per date in the batch.
            per_date = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n")).collect()
            rows_per_date = {r["date"]: r["n"] for r in per_date}
        n = sum(rows_per_date.values())
        known = [d for d in rows_per_date if d is not None]
        lo, hi = (min(known), max(known)) if known else (None, None)
        batch_dates = list(rows_per_date)
    else:
        n, lo, hi, batch_dates = rows.count(), None, None, None
    # Files this write produced, counted by the executors where the rows tell
    # them apart: after an overwrite every file is the write's own, and an
    # append's files hold only its rows, which carry its stamp. A replace
    # may rewrite rows with older stamps (an upsert keeps the rows it does
    # not match), so its few dates are listed before and after instead: file
    # names are unique, so the names not there before are its files.
    listed = dated and operation in REPLACES
    scope = touched_dates if touched_dates is not None else batch_dates
    before = _files(wh, spec, scope) if listed else set()
    write()
    if listed:
        files = len(_files(wh, spec, scope) - before)
    elif dated and operation == "append":
        stamp = F.col("ingestion_ts") == F.lit(committed_at).cast("timestamp")
        files = _file_count(wh, spec, date_filter(batch_dates) & stamp)
    else:
        files = _file_count(wh, spec)
    load_id = load_id_of(committed_at)
    record_history(wh, spec, history_rows() if history_rows else rows, load_id)
    record = LoadRecord(
        table_name=spec.name,
        load_id=load_id,
        committed_at=committed_at,
        operation=operation,
        row_count=n,
        min_date=lo,
        max_date=hi,
        files=files,
        replaced_dates=tuple(touched_dates or ()) if operation in REPLACES else (),
        source=source,
    )
    record_load(wh, record)
    return record


def _refresh_dimension(wh: Warehouse, spec: TableSpec, rows: DataFrame, committed_at: dt.datetime | None) -> LoadRecord:
    ts = committed_at or now()
    wh.create_database()
    wh.create_table(spec)
    create_audit_tables(wh)
    staged = wh.stage(stamp(rows, ts), spec)
    try:
        return commit(wh, spec, staged, "overwrite", ts, lambda: wh.overwrite(staged, spec))
    finally:
        wh.drop_staged(staged)


def clients_rows(client_lines: DataFrame) -> DataFrame:
    """The clients table's rows (without stamp) from the extract's lines."""
    return clients_table_rows(client_rows(client_lines))


def products_rows(product_lines: DataFrame) -> DataFrame:
    """The products table's rows (without stamp): distinct extract lines."""
    return distinct_rows(product_rows(product_lines))


def stores_rows(store_lines: DataFrame) -> DataFrame:
    """The stores table's rows (without stamp).

    Rows collapse on their parsed FLOAT coordinates first, then the
    coordinates are stored as whole degrees (truncated toward zero).
    """
    parsed = store_rows(store_lines).select(
        "id", parse_latlng("latlng").alias("p"), "opening", "closing", "type"
    ).select("id", "p.lat", "p.lng", "opening", "closing", "type")
    return distinct_rows(parsed).select(
        "id",
        whole_degrees("lat").alias("lat"),
        whole_degrees("lng").alias("lng"),
        "opening",
        "closing",
        "type",
    )


def load_clients(wh: Warehouse, client_lines: DataFrame, committed_at: dt.datetime | None = None) -> LoadRecord:
    """Full refresh of clients: one whole extract line per client id."""
    return _refresh_dimension(wh, CLIENTS, clients_rows(client_lines), committed_at)


def load_products(wh: Warehouse, product_lines: DataFrame, committed_at: dt.datetime | None = None) -> LoadRecord:
    """Full refresh of products: the extract without exactly repeated lines."""
    return _refresh_dimension(wh, PRODUCTS, products_rows(product_lines), committed_at)


def load_stores(wh: Warehouse, store_lines: DataFrame, committed_at: dt.datetime | None = None) -> LoadRecord:
    """Full refresh of stores with parsed coordinates in whole degrees."""
    return _refresh_dimension(wh, STORES, stores_rows(store_lines), committed_at)


def link_feed(feed_lines: DataFrame, selection: FileSelection, clients: DataFrame) -> DataFrame:
    """The cleaned rows of the selected files with their clients' accounts, and their file."""
    read = scan_feed if "line_no" in feed_lines.columns else select_lines
    linked = enrich(read(feed_lines, selection), clients)
    return linked.withColumn("date", F.col("date").cast("string"))


def linked_rows(wh: Warehouse, feed_lines: DataFrame, selection: FileSelection) -> DataFrame:
    """The cleaned rows of the selected files, linked to the clients table, with their file.

    ``feed_lines`` is a line table, or typed rows read from the files themselves
    by ``read_feed_csv``. Fails when the clients table is missing; warns when client
    ids repeat in it.
    """
    require_table(wh.spark, f"{wh.database}.{CLIENTS.name}")
    clients = wh.read(CLIENTS)
    warn_on_duplicate_ids(clients, wh.name_of(CLIENTS))
    with short_reads(wh.spark):
        return link_feed(feed_lines, selection, clients)


def transaction_batch(
    wh: Warehouse, feed_lines: DataFrame, selection: FileSelection, committed_at: dt.datetime
) -> DataFrame:
    """The stamped ``linked_rows`` of the selected files.

    Fails when no file is selected; of files read by ``read_feed_csv``, one without
    rows counts as absent.
    """
    require_files(select_lines(feed_lines, selection).select("file_path"), selection.describe())
    return stamp(linked_rows(wh, feed_lines, selection).select(*ENRICHED_COLUMNS), committed_at)


def stage_checked(
    wh: Warehouse, batch: DataFrame, description: str
) -> tuple[str, dict[str | None, int]]:
    """Stage a transaction batch and abort (dropping it) if any row lacks an account.

    Returns the staged table's name and its rows per date.
    """
    staged = wh.stage(batch, TRANSACTIONS)
    try:
        rows_per_date = require_accounts_by_date(wh.spark.table(staged), description)
    except Exception:
        wh.drop_staged(staged)
        raise
    return staged, rows_per_date


def load_transactions(
    wh: Warehouse,
    feed_lines: DataFrame,
    selection: FileSelection,
    operation: str,
    committed_at: dt.datetime | None = None,
) -> LoadRecord:
    """Load the selected files with ``operation``: ``overwrite`` or ``append``."""
    if operation not in ("overwrite", "append"):
        raise ValueError(f"unknown operation {operation!r}")
    ts = committed_at or now()
    batch = transaction_batch(wh, feed_lines, selection, ts)
    if operation == "overwrite":
        # A rebuild stages the whole feed, so a faulty one is found before that.
        require_accounts(batch, selection.describe())
    staged, rows_per_date = stage_checked(wh, batch, selection.describe())
    try:
        wh.create_database()
        wh.create_table(TRANSACTIONS)
        create_audit_tables(wh)
        writer = wh.overwrite if operation == "overwrite" else wh.append
        write = functools.partial(writer, staged, TRANSACTIONS)
        return commit(wh, TRANSACTIONS, staged, operation, ts, write, rows_per_date=rows_per_date)
    finally:
        wh.drop_staged(staged)


def load_transactions_full(wh: Warehouse, feed_lines: DataFrame, committed_at: dt.datetime | None = None) -> LoadRecord:
    """Rebuild transactions from every landing file (whole-table overwrite)."""
    return load_transactions(wh, feed_lines, FileSelection.all_files(), "overwrite", committed_at)


def load_transactions_daily(
    wh: Warehouse,
    feed_lines: DataFrame,
    run_date: str | dt.date | None = None,
    committed_at: dt.datetime | None = None,
) -> LoadRecord:
    """Append one day's files (default: today in the session zone); no duplicate check."""
    if run_date is None:
        run_date = wh.spark.range(1).select(F.current_date().cast("string")).first()[0]
    return load_transactions(wh, feed_lines, FileSelection.day(run_date), "append", committed_at)


def load_transactions_hour(
    wh: Warehouse,
    feed_lines: DataFrame,
    run_date: str | dt.date,
    hour: int,
    committed_at: dt.datetime | None = None,
) -> LoadRecord:
    """Append the files of one date and hour; rows keep the hour written in them."""
    return load_transactions(wh, feed_lines, FileSelection.hour_of(run_date, hour), "append", committed_at)


def rows_of_load(wh: Warehouse, record: LoadRecord, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """The current rows a load wrote, found by its stamp."""
    return wh.read(spec).where(F.col("ingestion_ts") == F.lit(record.committed_at).cast("timestamp"))
