"""Carry a newer client file through to the rows that were linked with the old one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup
from tillflow.plans.changes import NewRows, change_tables, finish_changes
from tillflow.plans.loads import clients_rows, date_filter, now, stamp
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import ALL_TABLES, CLIENTS, TRANSACTIONS
from tillflow.session import shared_dir
from tillflow.streaming.ingest import QUARANTINE

TABLES = [*ALL_TABLES, QUARANTINE]


def apply_client_refresh(wh: Warehouse, client_lines: DataFrame, committed_at: dt.datetime | None = None) -> None:
    """Replace the clients table and give stored transactions their clients' accounts.

    A transaction whose client is missing from the new file, or has no account there,
    keeps its account. Quarantined rows whose client now has one move to the
    transactions table. Only dates with a changed row are rewritten. The tables change
    together: after a stop halfway, running again first finishes what was begun.
    """
    ts = committed_at or now()
    finish_changes(wh, TABLES)
    shared_dir(wh.spark)
    # Both tables are searched for changed rows first, then read again: one row per client is kept.
    clients = clients_rows(client_lines).checkpoint()
    current = lookup(
        clients.where("account_id IS NOT NULL").select(
            F.col("id").alias("client_id"), F.col("account_id").alias("current")
        )
    )
    stored = wh.read(TRANSACTIONS).join(current, "client_id", "left")
    held = wh.read(QUARANTINE).join(current, "client_id", "left")
    moved, released = F.col("current") != F.coalesce("account_id", F.lit("")), F.col("current").isNotNull()

    freed = [row["date"] for row in held.where(released).select("date").distinct().collect()]
    relinked = [row["date"] for row in stored.where(moved).select("date").distinct().collect()]
    dates = [*{*freed, *relinked}]
    content = stored.where(date_filter(dates)).unionByName(held.where(released))
    content = content.withColumn("account_id", F.coalesce("current", "account_id"))
    parts = [NewRows(CLIENTS, stamp(clients, ts))]
    if dates:
        parts.append(NewRows(TRANSACTIONS, content, dates))
    if freed:
        parts.append(NewRows(QUARANTINE, held.where(date_filter(freed) & ~released), freed))
    change_tables(wh, parts, ts)
