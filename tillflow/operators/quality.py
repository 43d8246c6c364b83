"""Data-quality checks and load preconditions.

Each check returns its offending rows as a DataFrame; raising or warning is a
separate step, so the same check serves a report and a load gate.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.dedup import repeated_keys
from tillflow.operators.enrich import unknown_client_reason

log = logging.getLogger("tillflow.quality")


class LoadAborted(RuntimeError):
    """A load stopped before writing because a check failed."""


class MissingAccounts(LoadAborted):
    """Rows without an account stopped a transaction load."""

    def __init__(self, rows: int, where: str = "") -> None:
        self.rows = rows
        suffix = f" in {where}" if where else ""
        super().__init__(f"{rows} transaction rows have no client account{suffix}; nothing was written")


def duplicate_ids(client_rows: DataFrame) -> DataFrame:
    """Client ids on two or more lines of the extract, with their line count."""
    return repeated_keys(client_rows, ["id"], "lines")


def warn_on_duplicate_ids(client_ids: DataFrame, table: str) -> bool:
    """Warn, and go on, when an id repeats in the clients table; True if one does."""
    found = not repeated_keys(client_ids, ["id"]).isEmpty()
    if found:
        log.warning("client ids repeat in %s: linked transactions may be multiplied", table)
    return found


def rows_without_account(enriched: DataFrame) -> DataFrame:
    """Linked rows without an account, with why: ``null_key``, ``unknown_client`` or ``no_account``."""
    return enriched.where(F.col("account_id").isNull()).withColumn(
        "reason", unknown_client_reason()
    )


def require_accounts(enriched: DataFrame, where: str = "") -> None:
    """Abort (with the count) when any linked row lacks an account."""
    missing = enriched.where(F.col("account_id").isNull()).count()
    if missing:
        log.error("%d transaction rows without an account%s", missing, f" in {where}" if where else "")
        raise MissingAccounts(missing, where)


def require_accounts_by_date(enriched: DataFrame, where: str = "") -> dict[str | None, int]:
    """The account check of a dated batch, returning its rows per date.

    One aggregate (one row per date, reduced map-side) gives both the rows
    a load log needs and the rows without an account; the load aborts,
    with the count, when there are any.
    """
    per_date = (
        enriched.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("account_id").isNull()).alias("missing"),
        )
        .collect()
    )
    missing = sum(r["missing"] for r in per_date)
    if missing:
        log.error("%d transaction rows without an account%s", missing, f" in {where}" if where else "")
        raise MissingAccounts(missing, where)
    return {r["date"]: r["rows"] for r in per_date}


def require_files(selected: DataFrame, description: str) -> None:
    """Fail with ``FileNotFoundError`` when a selection holds no landing file."""
    if selected.isEmpty():
        raise FileNotFoundError(f"no landing files found for {description}")


def require_table(spark: SparkSession, table: str) -> None:
    """Fail with ``ValueError`` naming ``table`` when it does not exist."""
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
