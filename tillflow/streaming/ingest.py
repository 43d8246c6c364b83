"""Continuous ingestion of landing files into the transactions table.

The landing folder is read as a Structured Streaming file source: each file
whose base name starts with ``transactions_`` is read once, and the source's
checkpoint remembers which files were taken, so a restarted stream resumes
where it stopped and never takes a file twice.

Each micro-batch gets the cleaning and linking of the batch loads (file-name
date, event time, client account). Rows with an account are appended to the
transactions table; rows without one go to a quarantine table with the same
columns, instead of stopping the whole feed.

Each micro-batch is loaded exactly once. Its load stamp is noted in
``stream_batches`` before anything is written, and each finished write is
recorded in the load log with the stream's id and the batch id. The id comes from
the stream's checkpoint, so streams never take each other's batches for their own. A
batch replayed after a stop skips its finished writes; of an unfinished one it
removes the rows that carry the stamp, then writes them again.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.enrich import ENRICHED_COLUMNS, enrich, link_accounts, unknown_client_reason
from tillflow.operators.quality import require_table
from tillflow.plans.audit import create_audit_tables, load_id_of, load_log, recorded
from tillflow.plans.loads import commit, date_filter, now
from tillflow.plans.warehouse import Warehouse, sql_string
from tillflow.schemas import CLIENTS, TRANSACTIONS, TableSpec
from tillflow.sources.feed import FileSelection, landing_reader, typed_files

QUARANTINE = TableSpec(
    "transactions_quarantine",
    TRANSACTIONS.columns,
    partition_by=TRANSACTIONS.partition_by,
)
# The latest micro-batch of each stream and the load stamp of its rows.
BATCHES = "stream_batches"


def landing_stream(spark, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of typed rows with their file's URI."""
    reader = landing_reader(spark.readStream, FileSelection.all_files())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return typed_files(reader.csv(landing_root))


def remove_stamped(wh: Warehouse, spec: TableSpec, committed_at: dt.datetime) -> None:
    """Remove the rows of a partitioned table that carry one load's stamp."""
    # A stop can leave files in partitions that the catalog does not know yet.
    wh.spark.sql(f"ALTER TABLE {wh.name_of(spec)} RECOVER PARTITIONS")
    stamped = F.col("ingestion_ts").eqNullSafe(F.lit(committed_at).cast("timestamp"))
    dates = [r["date"] for r in wh.read(spec).where(stamped).select("date").distinct().collect()]
    if not dates:
        return
    others = wh.stage(wh.read(spec).where(date_filter(dates) & ~stamped), spec)
    try:
        wh.replace_dates(others, dates, spec)
    finally:
        wh.drop_staged(others)


class TransactionStream:
    """foreachBatch writer: link, split by account, append, record.

    ``stream_id`` names the stream where batches do not come from a running one.
    """

    def __init__(self, wh: Warehouse, stream_id: str | None = None) -> None:
        self.wh = wh
        self.stream_id = stream_id
        require_table(wh.spark, f"{wh.database}.{CLIENTS.name}")
        wh.create_database()
        wh.create_table(TRANSACTIONS)
        wh.create_table(QUARANTINE)
        create_audit_tables(wh)
        wh.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.qualified(BATCHES)} (batch_id BIGINT, committed_at TIMESTAMP,"
            " stream STRING) USING parquet PARTITIONED BY (stream)"
        )

    def _begin(self, stream: str, batch_id: int, todo: list[TableSpec]) -> dt.datetime:
        """The batch's load stamp: a new one, or that of an earlier try, whose rows are removed."""
        wh = self.wh
        same = (F.col("stream") == stream) & (F.col("batch_id") == batch_id)
        tried = wh.spark.table(wh.qualified(BATCHES)).where(same)
        stamp = tried.select(F.unix_micros("committed_at")).first()
        if stamp is not None:
            committed_at = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=stamp[0])
            for spec in todo:
                remove_stamped(wh, spec, committed_at)
            return committed_at
        committed_at = now()
        wh.spark.sql(
            f"INSERT OVERWRITE TABLE {wh.qualified(BATCHES)} PARTITION (stream = {sql_string(stream)})"
            f" SELECT {batch_id}, timestamp_micros({load_id_of(committed_at)})"
        )
        return committed_at

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        context = wh.spark.sparkContext
        stream = self.stream_id or context.getLocalProperty("sql.streaming.queryId")
        source = f"stream:{stream}:{batch_id}"
        todo = [spec for spec in (TRANSACTIONS, QUARANTINE) if not recorded(wh, spec.name, source)]
        if not todo:
            return
        committed_at = self._begin(stream, batch_id, todo)
        linked = enrich(batch, wh.read(CLIENTS)).select(*ENRICHED_COLUMNS)
        stamped = linked.withColumn("date", F.col("date").cast("string")).withColumn(
            "ingestion_ts", F.lit(committed_at).cast("timestamp")
        )
        staged = wh.stage(stamped, TRANSACTIONS)
        try:
            rows = wh.spark.table(staged)
            has_account = F.col("account_id").isNotNull()
            # One small aggregate (a row per date and side) gives both
            # tables' rows per date for the load log.
            rows_per_date: dict[str, dict[str | None, int]] = {TRANSACTIONS.name: {}, QUARANTINE.name: {}}
            sides = rows.groupBy("date", has_account.alias("linked")).agg(F.count(F.lit(1)).alias("n"))
            for r in sides.collect():
                rows_per_date[TRANSACTIONS.name if r["linked"] else QUARANTINE.name][r["date"]] = r["n"]
            for spec in todo:
                part = rows.where(has_account if spec is TRANSACTIONS else ~has_account)
                write = functools.partial(wh.append, part, spec)
                commit(
                    wh, spec, part, "append", committed_at, write,
                    source=source, rows_per_date=rows_per_date[spec.name],
                )
        finally:
            wh.drop_staged(staged)


def start_transaction_stream(
    wh: Warehouse,
    landing_root: str,
    checkpoint_location: str,
    stream_name: str = "landing",
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting ``landing_root`` into transactions, holding back rows without an account.

    ``checkpoint_location`` (a shared folder) keeps the files already taken;
    restarting with the same location resumes from there. With
    ``available_now`` the stream takes every file present and stops.
    """
    writer = (
        landing_stream(wh.spark, landing_root, max_files_per_trigger)
        .writeStream.queryName(stream_name)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(TransactionStream(wh))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def quarantine_summary(wh: Warehouse) -> DataFrame:
    """Per streamed micro-batch that held rows back: how many, and why.

    Each held row is linked again to the clients table as it is now. The
    reason is ``null_key`` (no client id), ``unknown_client`` (the id is not
    in the clients table), ``no_account`` (the client has no account) or
    ``now_linked`` (the client has an account by now, so the row can be
    loaded again). A batch is named by its load id, commit time and stream
    marker from the load log. Columns: ``load_id``, ``committed_at``,
    ``source``, ``reason``, ``rows``.

    The held rows are reduced map-side to one row per (batch, reason)
    before the shuffle; the load log holds one row per write.
    """
    held = wh.read(QUARANTINE).select("client_id", F.col("ingestion_ts").alias("committed_at"))
    relinked = link_accounts(held, wh.read(CLIENTS))
    reason = F.when(F.col("account_id").isNotNull(), F.lit("now_linked")).otherwise(unknown_client_reason())
    per_batch = relinked.groupBy("committed_at", reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    batches = load_log(wh).where(F.col("table_name") == QUARANTINE.name).select(
        "load_id", "committed_at", "source"
    )
    return per_batch.join(batches, "committed_at").select(
        "load_id", "committed_at", "source", "reason", "rows"
    )
