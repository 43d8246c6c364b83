"""Erase clients from everything the warehouse stores; sales totals stay the same.

Clients' own rows are deleted. Their transactions stay without client and account. Each
table is searched for the ids and only partitions that hold one are rewritten, so a run
that stopped halfway is finished by running it again.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.joins import lookup
from tillflow.plans.audit import history_name
from tillflow.plans.changes import finish_changes
from tillflow.plans.client_history import CLIENT_VERSIONS
from tillflow.plans.refresh import TABLES
from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import CLIENTS, TRANSACTIONS, TableSpec
from tillflow.session import shared_dir
from tillflow.streaming.ingest import QUARANTINE


def _history(spec: TableSpec) -> TableSpec:
    return TableSpec(history_name(spec), (*spec.columns, ("load_id", "BIGINT")), ("load_id",))


def erase_clients(wh: Warehouse, ids: DataFrame) -> None:
    """Erase the clients whose ids (exact text) are in the column ``id`` of ``ids``.

    Covers the clients, transactions and quarantine tables, all their earlier versions and
    the clients' history. Ids that occur nowhere are no error.
    """
    finish_changes(wh, TABLES)
    # The ids may come from the very tables that lose them.
    shared_dir(wh.spark)
    erased = lookup(ids.select("id").where("id IS NOT NULL").distinct().checkpoint())
    for spec in (TRANSACTIONS, QUARANTINE):
        for table in (spec, _history(spec)):
            _rewrite(wh, table, erased, "client_id", delete=False)
    for table in (_history(CLIENTS), CLIENT_VERSIONS, CLIENTS):
        _rewrite(wh, table, erased, "id", delete=True)


def _rewrite(wh: Warehouse, spec: TableSpec, erased: DataFrame, key: str, delete: bool) -> None:
    """Delete the rows of erased clients, or clear their client and account."""
    if not wh.exists(spec):
        return
    marks = erased.select(F.col("id").alias(key), F.lit(True).alias("erased"))
    rows = wh.read(spec).join(marks, key, "left")
    found = rows.where("erased").select(*(F.col(name).alias(f"_{name}") for name in spec.partition_by)).distinct()
    if found.isEmpty():
        return
    if spec.partition_by:
        same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in spec.partition_by]
        # Few partitions, each with many rows: a shuffle by them would send a load to one task.
        found = F.broadcast(found.checkpoint())
        rows = rows.join(found, functools.reduce(lambda a, b: a & b, same), "left_semi")
    if delete:
        rows = rows.where("erased IS NULL")
    else:
        for name in (key, "account_id"):
            rows = rows.withColumn(name, F.when(F.col("erased").isNull(), F.col(name)))
    staged = wh.stage(rows, spec)
    try:
        if not spec.partition_by:
            wh.overwrite(staged, spec)
            return
        wh.overwrite_partitions(staged, spec)
        if delete:
            # A partition that held nothing else has no new rows to replace its old ones.
            first = [None if value is None else str(value) for (value, *_) in found.collect()]
            wh.drop_absent_partitions(wh.spark.table(staged), spec, first)
    finally:
        wh.drop_staged(staged)
