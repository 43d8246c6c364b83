"""Load a complete delivery: all four tables change together, or none does."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from tillflow.operators.quality import MissingAccounts, require_accounts, require_files
from tillflow.plans.changes import NewRows, change_or_keep, finish_changes
from tillflow.plans.loads import clients_rows, link_feed, now, products_rows, stamp, stores_rows
from tillflow.plans.refresh import TABLES
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import ALL_TABLES, CLIENTS, PRODUCTS, STORES, TRANSACTIONS
from tillflow.sources.feed import FileSelection, select_lines

REPORT = "table_name string, status string, row_count bigint, rows_without_account bigint"


def load_delivery(
    wh: Warehouse,
    client_lines: DataFrame,
    product_lines: DataFrame,
    store_lines: DataFrame,
    feed_lines: DataFrame,
    committed_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild clients, products, stores and transactions from one delivery.

    Transactions are linked to the delivery's own clients. If a row has no account, the
    delivery is ``rejected`` and no table changes; else it is ``published``. If a write
    fails, all tables get their earlier rows back and the error is raised. If the
    process itself stops halfway, the next run first finishes what was begun. Returns
    for each table the status, its rows after the run, and the delivery's rows without
    an account.
    """
    ts = committed_at or now()
    wh.create()
    finish_changes(wh, TABLES)
    everything = FileSelection.all_files()
    require_files(select_lines(feed_lines, everything).select("file_path"), everything.describe())
    clients = clients_rows(client_lines)
    linked = link_feed(feed_lines, everything, clients)
    status, missing = "published", 0
    try:
        require_accounts(linked, everything.describe())
    except MissingAccounts as found:
        status, missing = "rejected", found.rows
    else:
        new = {TRANSACTIONS: linked, CLIENTS: clients, PRODUCTS: products_rows(product_lines), STORES: stores_rows(store_lines)}
        change_or_keep(wh, [NewRows(spec, stamp(rows, ts)) for spec, rows in new.items()], ts)
    report = [(spec.name, status, wh.read(spec).count(), missing) for spec in ALL_TABLES]
    return wh.spark.createDataFrame(report, REPORT)
