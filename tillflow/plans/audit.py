"""Load log, table history and reads as of a past time.

Plain Parquet tables keep no versions, so the warehouse records them itself:

* ``load_log`` gets one row per successful write: table, ``load_id`` (the
  commit time in microseconds, so it grows with time), ``committed_at``,
  ``operation`` (``overwrite``, ``append``, ``replace`` of whole dates or
  ``reload`` of some of their hours), the rows written, the dates those rows
  cover, the dates a ``replace`` or ``reload`` touched, the number
  of data files the write produced and, for a streamed micro-batch, its
  source marker. A failed load writes nothing, so it leaves no row.
* ``<table>_history`` (optional, append-only, partitioned by ``load_id``)
  holds the rows each load wrote. A ``replace`` or ``reload`` records the full
  new content of every date it touched.

A table as of time T is then: the history rows of loads committed by T that
no later load committed by T removed, where an overwrite removes everything
before it and a replace removes earlier rows of the dates it rewrote.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.plans.warehouse import Warehouse
from tillflow.schemas import ALL_TABLES, TableSpec
from tillflow.session import short_reads, unique_suffix

LOAD_LOG = "load_log"
# The history's property that holds the first instant, as a load id, that can still be read.
READABLE_FROM = "tillflow.readable_from"
# Operations that give the dates they touch new content.
REPLACES = ("replace", "reload")
LOAD_LOG_COLUMNS = (
    ("table_name", "STRING"),
    ("load_id", "BIGINT"),
    ("committed_at", "TIMESTAMP"),
    ("operation", "STRING"),
    ("row_count", "BIGINT"),
    ("min_date", "STRING"),
    ("max_date", "STRING"),
    ("files", "BIGINT"),
    ("replaced_dates", "ARRAY<STRING>"),
    ("source", "STRING"),
)


@dataclass(frozen=True)
class LoadRecord:
    """What one successful write did."""

    table_name: str
    load_id: int
    committed_at: dt.datetime
    operation: str
    row_count: int
    min_date: str | None = None
    max_date: str | None = None
    files: int | None = None
    replaced_dates: tuple[str | None, ...] = ()
    source: str | None = None


def history_name(spec: TableSpec) -> str:
    return f"{spec.name}_history"


def load_id_of(committed_at: dt.datetime) -> int:
    """Microseconds since the epoch: distinct per commit and increasing with time."""
    if committed_at.tzinfo is None:
        committed_at = committed_at.replace(tzinfo=dt.timezone.utc)
    delta = committed_at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def create_audit_tables(wh: Warehouse) -> None:
    """Create the load log and, when kept, each table's history, if absent."""
    cols = ",\n    ".join(f"`{c}` {t}" for c, t in LOAD_LOG_COLUMNS)
    wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.qualified(LOAD_LOG)} (\n    {cols}\n) USING parquet")
    if wh.keep_history:
        for spec in ALL_TABLES:
            cols = ",\n    ".join(f"`{c}` {t}" for c, t in spec.columns)
            wh.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {wh.qualified(history_name(spec))} (\n    {cols},\n"
                f"    `load_id` BIGINT\n) USING parquet PARTITIONED BY (load_id)"
            )


def record_load(wh: Warehouse, record: LoadRecord) -> None:
    """Append one row to the load log."""
    schema = ", ".join(f"{c} {t}" for c, t in LOAD_LOG_COLUMNS)
    row = (
        record.table_name,
        record.load_id,
        record.committed_at,
        record.operation,
        record.row_count,
        record.min_date,
        record.max_date,
        record.files,
        list(record.replaced_dates),
        record.source,
    )
    # One row, written from one partition: one file per write, not one per core.
    wh.spark.createDataFrame([row], schema).coalesce(1).write.insertInto(wh.qualified(LOAD_LOG))


def record_history(wh: Warehouse, spec: TableSpec, rows: DataFrame, load_id: int) -> None:
    """Append the rows one load wrote to the table's history, under its load id."""
    if not wh.keep_history or not wh.exists(history_name(spec)):
        return
    target = wh.qualified(history_name(spec))
    ordered = wh.spark.table(target).columns
    types = dict(spec.columns)
    # Overwriting the load's own partition leaves one copy when a load is repeated.
    content = rows.select(*[F.col(c).cast(types[c]).alias(c) for c in ordered if c != "load_id"])
    with short_reads(wh.spark):
        wh.spark.sql(
            f"INSERT OVERWRITE TABLE {target} PARTITION (load_id = {load_id}) SELECT * FROM {{content}}",
            content=content,
        )


def load_log(wh: Warehouse) -> DataFrame:
    return wh.spark.table(wh.qualified(LOAD_LOG))


def compact_load_log(wh: Warehouse) -> int:
    """Rewrite the load log into few files; return its row count.

    Each write appends one small file to the log, so a long-lived warehouse
    gathers thousands of them, and every read of the log (a stream checks
    it per micro-batch) lists them all. The log is copied to a staging table
    with the ``rebalance`` hint, so adaptive execution sizes the files, and
    that copy then takes the log's place. Its rows do not change.
    """
    target = wh.qualified(LOAD_LOG)
    staged = wh.qualified(f"staging_{LOAD_LOG}_{unique_suffix()}")
    load_log(wh).hint("rebalance").write.format("parquet").saveAsTable(staged)
    try:
        copy = wh.spark.table(staged)
        wh.replace_content(target, copy.select(*wh.spark.table(target).columns))
        return copy.count()
    finally:
        wh.drop_staged(staged)


def recorded(wh: Warehouse, table: str, source: str) -> bool:
    """True when a write of ``table`` from ``source`` is already in the load log."""
    log = load_log(wh)
    return not log.where((F.col("table_name") == table) & (F.col("source") == source)).isEmpty()


def list_loads(wh: Warehouse, table: str | None = None) -> DataFrame:
    """One row per successful write (of one table, or of every table)."""
    log = load_log(wh)
    if table is not None:
        log = log.where(F.col("table_name") == table)
    return log.select("table_name", "load_id", "committed_at", "operation", "row_count")


def load_history(wh: Warehouse, table: str | None = None) -> DataFrame:
    """When each load became current, the load it followed, and which is current."""
    by_table = Window.partitionBy("table_name").orderBy("committed_at", "load_id")
    latest = Window.partitionBy("table_name")
    return list_loads(wh, table).select(
        "table_name",
        F.col("committed_at").alias("made_current_at"),
        "load_id",
        F.lag("load_id").over(by_table).alias("parent_id"),
        (F.col("load_id") == F.max("load_id").over(latest)).alias("is_current"),
    )


def loads_newest_first(wh: Warehouse, table: str) -> DataFrame:
    """The load ids of a table by commit time, newest first."""
    return list_loads(wh, table).orderBy(F.desc("committed_at"), F.desc("load_id")).select("load_id")


def file_profile(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Per data file of a partitioned table: size, rows, NULL counts and time bounds."""
    rows = wh.spark.table(wh.name_of(spec)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"),
        "date",
        "hour",
        "quantity",
        "datetime_ts",
    )
    return rows.groupBy("file_path", "file_size", "date", "hour").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("datetime_ts").isNull()).alias("null_datetime"),
        F.min("datetime_ts").alias("min_ts"),
        F.max("datetime_ts").alias("max_ts"),
    )


def last_replaced(loads: DataFrame) -> DataFrame:
    """Each date that one of ``loads`` replaced, with the id of the last to do so."""
    return (
        loads.select("load_id", F.explode("replaced_dates").alias("replaced_date"))
        .groupBy("replaced_date")
        .agg(F.max("load_id").alias("replaced_by"))
    )


def load_file_summary(wh: Warehouse, spec: TableSpec) -> DataFrame:
    """Per load of a table: rows and files it wrote, dates covered, rows still live.

    A row is live for the load that last wrote it. That is the load whose stamp
    it carries, or a later one that rewrote the table or the row's date and kept
    the stamp, as a de-duplication does.
    """
    loads = load_log(wh).where(F.col("table_name") == spec.name)
    rewritten = loads.agg(F.max(F.when(F.col("operation") == "overwrite", F.col("load_id")))).first()[0]
    stamped = wh.read(spec).groupBy("date", "ingestion_ts").agg(F.count(F.lit(1)).alias("n"))
    replaced = last_replaced(loads.where(F.col("operation") == "replace"))
    last_writer = F.greatest(
        F.unix_micros("ingestion_ts"), F.lit(rewritten).cast("bigint"), F.col("replaced_by")
    )
    live = (
        stamped.join(replaced, stamped["date"].eqNullSafe(replaced["replaced_date"]), "left")
        .groupBy(last_writer.alias("load_id"))
        .agg(F.sum("n").alias("live_rows"))
    )
    return (
        loads.join(live, "load_id", "left")
        .select(
            "load_id",
            "committed_at",
            F.col("row_count").alias("rows"),
            "files",
            "min_date",
            "max_date",
            F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
        )
    )


def table_properties(wh: Warehouse, spec: TableSpec | str) -> DataFrame:
    """A table's key/value settings."""
    return wh.spark.sql(f"SHOW TBLPROPERTIES {wh.name_of(spec)}")


def read_as_of(wh: Warehouse, spec: TableSpec, instant: dt.datetime | str) -> DataFrame:
    """A table as it stood at ``instant`` (a zoned time, or text Spark parses).

    Fails for an instant before the table's first load, or before the versions that
    are still kept. Needs the history.
    """
    if not wh.keep_history:
        raise ValueError("reading as of a time needs a warehouse that keeps history")
    at = F.lit(instant).cast("timestamp") if isinstance(instant, str) else F.lit(instant)
    expired = table_properties(wh, history_name(spec)).where(F.col("key") == READABLE_FROM)
    if not expired.where(F.col("value").cast("bigint") > F.unix_micros(at)).isEmpty():
        raise ValueError(f"versions of {spec.name} from before {instant} are no longer kept")
    loads = load_log(wh).where((F.col("table_name") == spec.name) & (F.col("committed_at") <= at))
    bounds = loads.agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("operation") == "overwrite", F.col("load_id"))).alias("last_overwrite"),
        F.min("load_id").alias("first"),
        F.max("load_id").alias("last"),
    ).first()
    if bounds is None or bounds["n"] == 0:
        raise ValueError(f"{spec.name} has no load committed at or before {instant}")
    # The range prunes the history to its partitions; the log then leaves out
    # rows of loads that did not finish.
    first = bounds["first"] if bounds["last_overwrite"] is None else bounds["last_overwrite"]
    in_range = F.col("load_id").between(first, bounds["last"])
    replaced = last_replaced(loads.where(F.col("operation").isin(*REPLACES)))
    history = wh.spark.table(wh.qualified(history_name(spec)))
    visible = (
        history.where(in_range)
        .join(loads.select("load_id"), "load_id", "left_semi")
        .join(
            replaced,
            history["date"].eqNullSafe(F.col("replaced_date")),
            "left",
        )
        .where(F.col("replaced_by").isNull() | (F.col("load_id") >= F.col("replaced_by")))
    )
    return visible.select(*spec.column_names)

