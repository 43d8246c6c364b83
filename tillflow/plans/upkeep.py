"""Keep a long-lived warehouse small and repairable.

* ``compact`` merges the data files of each partition into one;
* ``expire_versions`` deletes stored rows that no as-of read from an instant on needs;
* ``restore`` sets a table back to the rows it held at an instant, as a load of its own.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.plans.audit import (
    READABLE_FROM,
    REPLACES,
    LoadRecord,
    history_name,
    last_replaced,
    load_id_of,
    load_log,
    read_as_of,
    record_history,
)
from tillflow.plans.loads import commit, now
from tillflow.plans.warehouse import PARTITION_MODE, Warehouse
from tillflow.schemas import TRANSACTIONS, TableSpec
from tillflow.session import session_conf, shared_dir


def partition_files(wh: Warehouse, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Rows and data files of each partition that holds rows."""
    rows = wh.spark.table(wh.name_of(spec)).select(*spec.partition_by, F.col("_metadata.file_path").alias("file"))
    # One row for each file first, so that a large partition is counted by many tasks.
    each = rows.groupBy(*spec.partition_by, "file").agg(F.count("*").alias("n"))
    return each.groupBy(*spec.partition_by).agg(F.sum("n").alias("row_count"), F.count("*").alias("files"))


def compact(wh: Warehouse, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Merge each partition's data files into one; partitions of one file are not touched.

    The rows are staged first and a partition's old files go only when its new one is
    written, so a run that fails keeps all rows. Returns for each partition its rows and
    its files before and after.
    """
    shared_dir(wh.spark)
    before = partition_files(wh, spec).checkpoint()
    many = before.where("files > 1").select(*(F.col(c).alias(f"_{c}") for c in spec.partition_by))
    if not many.isEmpty():
        rows, same = wh.read(spec), F.lit(True)
        for column in spec.partition_by:
            same = same & F.col(column).eqNullSafe(F.col(f"_{column}"))
        staged = wh.stage(rows.join(F.broadcast(many), same, "left_semi"), spec, cluster=False)
        try:
            whole = wh.conform(wh.spark.table(staged), spec).repartition(*spec.partition_by)
            with session_conf(wh.spark, PARTITION_MODE, "dynamic"):
                whole.write.insertInto(wh.name_of(spec), overwrite=True)
        finally:
            wh.drop_staged(staged)
    wh.spark.catalog.refreshTable(wh.name_of(spec))
    after = partition_files(wh, spec).select(*(F.col(c).alias(f"_{c}") for c in spec.partition_by), F.col("files").alias("now"))
    same = [F.col(column).eqNullSafe(F.col(f"_{column}")) for column in spec.partition_by]
    return before.join(after, same).select(
        *spec.partition_by, "row_count", F.col("files").alias("files_before"), F.col("now").alias("files")
    )


def expire_versions(wh: Warehouse, instant: dt.datetime, spec: TableSpec = TRANSACTIONS) -> DataFrame:
    """Delete stored rows that were removed from a dated table at or before ``instant``.

    As-of reads give the same rows as before from ``instant`` on, and fail for earlier
    instants. Returns for each load when it was committed, the rows it wrote, and how
    many of them are still stored.
    """
    history = wh.qualified(history_name(spec))
    loads = load_log(wh).where(F.col("table_name") == spec.name)
    past = loads.where(F.col("load_id") <= load_id_of(instant))
    if past.isEmpty():
        raise ValueError(f"{spec.name} has no load committed at or before {instant}")
    # Reads of earlier instants fail from here on, also if the deletion stops halfway.
    current = wh.spark.sql(f"SHOW TBLPROPERTIES {history}").where(F.col("key") == READABLE_FROM).first()
    first = max(load_id_of(instant), int(current["value"]) if current else 0)
    wh.spark.sql(f"ALTER TABLE {history} SET TBLPROPERTIES ('{READABLE_FROM}' = '{first}')")

    overwritten = past.agg(F.max(F.when(F.col("operation") == "overwrite", F.col("load_id")))).first()[0]
    replaced = last_replaced(past.where(F.col("operation").isin(*REPLACES)))
    rows = wh.spark.table(history).where(F.col("load_id") <= load_id_of(instant))
    dated = rows.join(replaced, F.col("date").eqNullSafe(F.col("replaced_date")), "left")
    gone = F.col("load_id") < F.greatest(F.lit(overwritten or 0), F.coalesce("replaced_by", F.lit(0)))
    # One row for each load that loses rows.
    losses = dated.groupBy("load_id").agg(F.count_if(gone).alias("gone"), F.count("*").alias("n"))
    for load_id, n_gone, n in losses.where("gone > 0").collect():
        if n_gone < n:
            kept = wh.stage(dated.where((F.col("load_id") == load_id) & ~gone), spec)
            record_history(wh, spec, wh.spark.table(kept), load_id)
            wh.drop_staged(kept)
        else:
            wh.spark.sql(f"ALTER TABLE {history} DROP IF EXISTS PARTITION (load_id = {load_id})")
    left = wh.spark.table(history).groupBy("load_id").agg(F.count("*").alias("rows_kept"))
    return loads.join(left, "load_id", "left").select(
        "committed_at", F.col("row_count").alias("rows_written"), F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")
    )


def restore(
    wh: Warehouse, instant: dt.datetime, spec: TableSpec = TRANSACTIONS, committed_at: dt.datetime | None = None
) -> LoadRecord:
    """Set a table back to the rows it held at ``instant``; as-of reads keep all versions."""
    staged = wh.stage(read_as_of(wh, spec, instant), spec)
    try:
        write = functools.partial(wh.overwrite, staged, spec)
        return commit(wh, spec, staged, "overwrite", committed_at or now(), write)
    finally:
        wh.drop_staged(staged)
