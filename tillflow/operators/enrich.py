"""Cleaning landing rows and linking them to client accounts.

The steps every transaction load shares:

1. the date of each row is replaced by the date in its file's name (till
   clocks are unreliable, file names are not);
2. the event time is built from that date and the row's own hour and minute;
3. each row gets the account of the client with the same id, through a left
   join on the exact id text. A NULL id never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import event_timestamp, file_date, file_hour
from tillflow.operators.dedup import one_row_per_key
from tillflow.operators.joins import lookup

# Columns of a cleaned and linked transaction row, before the load stamp.
ENRICHED_COLUMNS = [
    "client_id",
    "transaction_id",
    "product_id",
    "quantity",
    "store_id",
    "datetime_ts",
    "date",
    "hour",
    "account_id",
]


def clients_table_rows(client_rows: DataFrame) -> DataFrame:
    """One row per client id, as the clients table holds them."""
    return one_row_per_key(client_rows, ["id"])


def account_lookup(clients: DataFrame) -> DataFrame:
    """``client_id -> account_id`` from a clients table (one row per id)."""
    return clients.select(
        F.col("id").alias("client_id"),
        F.col("account_id"),
        F.lit(True).alias("known_client"),
    )


def name_date(rows: DataFrame) -> Column:
    """The date in each row's file name: the scan's per-file column when present."""
    return F.col("file_date") if "file_date" in rows.columns else file_date("file_path")


def name_hour(rows: DataFrame) -> Column:
    """The hour in each row's file name: the scan's per-file column when present."""
    return F.col("file_hour") if "file_hour" in rows.columns else file_hour("file_path")


def with_event_time(rows: DataFrame) -> DataFrame:
    """Replace ``date`` by the file-name date and add ``datetime_ts``."""
    return rows.withColumn("date", name_date(rows)).withColumn(
        "datetime_ts", event_timestamp("date", "hour", "minute")
    )


def link_accounts(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Left-join rows to the clients' accounts; adds ``account_id`` and ``known_client``.

    The row count is kept when client ids are unique in ``clients``. The rows are
    never sorted, so a hot client id needs no more memory than others.
    """
    return rows.join(lookup(account_lookup(clients)), "client_id", "left")


def enrich(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Typed feed rows -> cleaned, linked rows (``file_path`` kept, ``minute`` dropped)."""
    linked = link_accounts(with_event_time(rows), clients)
    return linked.select("file_path", *ENRICHED_COLUMNS, "known_client")


def unknown_client_reason() -> Column:
    """Why a linked row has no account: NULL key, unknown client or no account."""
    return (
        F.when(F.col("client_id").isNull(), "null_key")
        .when(F.col("known_client").isNull(), "unknown_client")
        .otherwise("no_account")
    )
