"""Read-only jobs over a raw zone folder.

Each job takes a session and the raw zone folder (see
``tillflow.sources.raw``) and returns a lazy DataFrame; nothing is collected.
They are the checks and reports a data team runs on landed data before and
after loading it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import matching, reports, sales
from tillflow.operators.dedup import distinct_rows
from tillflow.operators.enrich import ENRICHED_COLUMNS, clients_table_rows, enrich
from tillflow.operators.completeness import incomplete_hours as _incomplete_hours
from tillflow.operators.places import nearest_places, store_positions
from tillflow.operators.quality import duplicate_ids, require_files
from tillflow.sources import (
    FileSelection,
    RawZone,
    client_rows,
    feed_data_lines,
    file_manifest,
    product_rows,
    select_lines,
    selected_files,
    store_rows,
)
from tillflow.sources import file_dates as _file_dates
from tillflow.sources import scan_feed as _scan_feed

ALL_FILES = FileSelection.all_files()


def _clients(raw: RawZone) -> DataFrame:
    return clients_table_rows(client_rows(raw.client_lines()))


def _feed(raw: RawZone) -> DataFrame:
    return _scan_feed(raw.feed_lines(), ALL_FILES)


def _enriched(raw: RawZone) -> DataFrame:
    return enrich(_feed(raw), _clients(raw))


# Landing files and their rows -------------------------------------------------


def scan_feed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed rows of every selected landing file, with the file they came from."""
    return _feed(RawZone(spark, raw_dir)).drop("line_no", "file_date", "file_hour")


def select_all_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The files a full load reads, with the data rows each gives."""
    return selected_files(RawZone(spark, raw_dir).feed_lines(), ALL_FILES)


def select_day_files(spark: SparkSession, raw_dir: str, date: str | dt.date) -> DataFrame:
    """The files a daily load reads for ``date``, re-delivered copies included."""
    return selected_files(RawZone(spark, raw_dir).feed_lines(), FileSelection.day(date))


def select_hour_files(spark: SparkSession, raw_dir: str, date: str | dt.date, hour: int) -> DataFrame:
    """The files of one date and hour (hour written with or without a leading zero)."""
    return selected_files(RawZone(spark, raw_dir).feed_lines(), FileSelection.hour_of(date, hour))


def check_input_present(spark: SparkSession, raw_dir: str, date: str | dt.date) -> DataFrame:
    """Fail with ``FileNotFoundError`` when ``date`` has no landing file; else count its files."""
    selection = FileSelection.day(date)
    files = select_lines(RawZone(spark, raw_dir).feed_lines(), selection).select("file_path")
    require_files(files, selection.describe())
    return files.agg(
        F.lit(selection.date).cast("date").alias("run_date"),
        F.count_distinct("file_path").alias("files"),
    )


def file_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each selected file with the date and hour written in its name."""
    return _file_dates(RawZone(spark, raw_dir).feed_lines(), ALL_FILES)


def format_event_clock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each data row's date, hour and minute as the text its event time comes from."""
    return reports.event_clock_text(_feed(RawZone(spark, raw_dir)))


def event_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each data row with its file date and event time."""
    return reports.event_times(_feed(RawZone(spark, raw_dir)))


def enrich_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every cleaned row with its client's account (NULL when none is found)."""
    return _enriched(RawZone(spark, raw_dir)).select(*ENRICHED_COLUMNS)


def unknown_client_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The rows that stop a load for want of an account, with the reason."""
    return reports.unknown_client_rows(_enriched(RawZone(spark, raw_dir)))


def hourly_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per date and hour: rows, distinct accounts and units of the linked feed."""
    return reports.hourly_activity(_enriched(RawZone(spark, raw_dir)))


def daily_store_units(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per date and store: rows, units sold and returned, and distinct accounts."""
    return reports.daily_store_units(_enriched(RawZone(spark, raw_dir)))


def latest_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One current version of every ticket line: the one delivered last."""
    latest = sales.latest_versions(_feed(RawZone(spark, raw_dir)))
    return latest.select(
        "transaction_id", "client_id", "product_id", "quantity", "store_id",
        "datetime_ts", "date", "hour", "file_path", "versions",
    )


def account_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What each account bought, when and where, with clients of the newest extract."""
    raw = RawZone(spark, raw_dir)
    clients = clients_table_rows(client_rows(raw.next_client_lines()))
    return sales.account_profile(sales.latest_versions(_feed(raw)), clients)


def brand_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Units sold per date, brand and store type."""
    raw = RawZone(spark, raw_dir)
    products, stores = product_rows(raw.product_lines()), store_rows(raw.store_lines())
    return sales.brand_sales(sales.latest_versions(_feed(raw)), products, stores)


def store_hours_violations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows sold outside their store's opening hours, with the store's window."""
    raw = RawZone(spark, raw_dir)
    return reports.store_hours_violations(_feed(raw), store_rows(raw.store_lines()))


def feed_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per landing file: line kinds and the faults a load meets."""
    raw = RawZone(spark, raw_dir)
    return reports.feed_quality_report(raw.feed_lines(), _clients(raw))


def wrong_row_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows whose own date disagrees with their file's date."""
    return reports.wrong_row_dates(feed_data_lines(RawZone(spark, raw_dir).feed_lines(), ALL_FILES))


def duplicate_transactions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Transaction ids on several rows: copies, files and versions."""
    return reports.duplicate_transactions(_feed(RawZone(spark, raw_dir)))


def resent_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours delivered by more than one file."""
    return reports.resent_files(_file_dates(RawZone(spark, raw_dir).feed_lines(), ALL_FILES))


def malformed_feed_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Data lines with fields the declared schema cannot hold."""
    return reports.malformed_rows(feed_data_lines(RawZone(spark, raw_dir).feed_lines(), ALL_FILES))


def misfiled_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows filed under another hour than their own."""
    return reports.misfiled_rows(_feed(RawZone(spark, raw_dir)))


def bad_clock_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dated rows that get no event time, with the first reason."""
    return reports.bad_clock_rows(_feed(RawZone(spark, raw_dir)))


def unknown_product_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed rows whose product id is missing or absent from the product extract."""
    raw = RawZone(spark, raw_dir)
    products = product_rows(raw.product_lines()).select("id")
    return reports.unknown_dimension_rows(_feed(raw), "product_id", products, "product")


def unknown_store_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Feed rows whose store id is missing or absent from the store extract."""
    raw = RawZone(spark, raw_dir)
    stores = store_rows(raw.store_lines()).select("id")
    return reports.unknown_dimension_rows(_feed(raw), "store_id", stores, "store")


def landing_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landing file with its line counts, header line and name date."""
    return file_manifest(RawZone(spark, raw_dir).feed_lines(), None)


def incomplete_hours(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every landing hour with its lines, those expected, and the stores that are short."""
    lines = RawZone(spark, raw_dir).feed_lines()
    return _incomplete_hours(_file_dates(lines, ALL_FILES), _scan_feed(lines, ALL_FILES))


def suggest_known_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Client, product and store ids of the feed that no extract has, with likely known ones."""
    raw = RawZone(spark, raw_dir)
    extracts = {"client": raw.client_lines(), "product": raw.product_lines(), "store": raw.store_lines()}
    tables = [lines.select(F.lit(kind).alias("kind"), F.col("id").alias("known_id")) for kind, lines in extracts.items()]
    known = tables[0].unionAll(tables[1]).unionAll(tables[2]).where("known_id IS NOT NULL").distinct()
    ids = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("unknown_id")) for kind in extracts))
    used = _feed(raw).select(F.inline(ids)).where("unknown_id IS NOT NULL")
    used = used.groupBy("kind", "unknown_id").agg(F.count("*").alias("feed_rows"))
    unknown = used.join(known.withColumnRenamed("known_id", "unknown_id"), ["kind", "unknown_id"], "left_anti")
    found = matching.suggest_ids(unknown.select("kind", "unknown_id"), known)
    return unknown.join(found, ["kind", "unknown_id"], "left").select(
        "kind", "unknown_id", "feed_rows", F.col("known_id").alias("suggested_id"), "reason"
    )


# Extracts ---------------------------------------------------------------------


def scan_client_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The client extract bound to its declared text schema."""
    return client_rows(RawZone(spark, raw_dir).client_lines())


def scan_store_extract(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The store extract with integer opening, closing and type."""
    return store_rows(RawZone(spark, raw_dir).store_lines())


def duplicate_client_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Client ids on two or more extract lines, the warning check before linking."""
    return duplicate_ids(client_rows(RawZone(spark, raw_dir).client_lines()))


def client_join_fanout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Client ids that would multiply feed rows if linked to the raw extract."""
    raw = RawZone(spark, raw_dir)
    return reports.client_join_fanout(client_rows(raw.client_lines()), _feed(raw))


def conflicting_product_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product ids left on several different rows after exact repeats are removed."""
    return reports.conflicting_product_rows(product_rows(RawZone(spark, raw_dir).product_lines()))


def parse_store_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each store line's coordinates as FLOAT latitude and longitude."""
    return reports.store_coordinates(store_rows(RawZone(spark, raw_dir).store_lines()))


def unparsed_store_coordinates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store lines whose coordinates could not be read in full."""
    return reports.unparsed_store_coordinates(store_rows(RawZone(spark, raw_dir).store_lines()))


def distinct_product_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The product extract without exactly repeated lines."""
    return distinct_rows(product_rows(RawZone(spark, raw_dir).product_lines()))


def client_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Client ids that share accounts or e-mail addresses, directly or through others."""
    return matching.client_groups(RawZone(spark, raw_dir).client_lines())


def nearest_stores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """For each store the nearest other one, with the distance in metres."""
    return nearest_places(store_positions(parse_store_coordinates(spark, raw_dir)))
