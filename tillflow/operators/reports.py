"""Reports over the landing feed and the extracts.

Each report names a fault that a load would otherwise hide or meet: a date
repaired from the file name, a hour filed in the wrong file, a field the
schema turns into NULL, a resent file, a client id that multiplies rows. All
are plain aggregates and joins; none gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions import (
    base_name,
    clock_fault,
    empty_to_null,
    file_date,
    format_clock,
    is_iso_date,
    iso_date,
    parse_latlng,
    plain_int,
)
from tillflow.operators.dedup import distinct_rows, repeated_keys
from tillflow.operators.enrich import (
    enrich,
    link_accounts,
    name_date,
    name_hour,
    unknown_client_reason,
    with_event_time,
)
from tillflow.operators.joins import bounded
from tillflow.schemas import FEED_FIELDS
from tillflow.sources.extracts import text_fields
from tillflow.sources.feed import (
    FEED_FILE_PREFIX,
    bind_feed,
    classify_lines,
    header_lines,
)


def event_clock_text(rows: DataFrame) -> DataFrame:
    """Each typed row's event time as the text it would be parsed from."""
    return rows.select(
        "file_path",
        "transaction_id",
        format_clock(name_date(rows), "hour", "minute").alias("clock_text"),
    )


def event_times(rows: DataFrame) -> DataFrame:
    """Each typed row with its file date, hour, minute and event time."""
    return with_event_time(rows).select(
        "file_path", "transaction_id", "date", "hour", "minute", "datetime_ts"
    )


def bad_clock_rows(rows: DataFrame) -> DataFrame:
    """Dated rows that get no event time, with the first reason."""
    return (
        event_times(rows)
        .withColumn("reason", clock_fault("date", "hour", "minute"))
        .where(F.col("date").isNotNull() & F.col("datetime_ts").isNull())
        .select("file_path", "transaction_id", "hour", "minute", "reason")
    )


def wrong_row_dates(data_lines: DataFrame) -> DataFrame:
    """Data rows of dated files whose own date is missing, invalid or different."""
    rows = data_lines.select(
        "file_path",
        empty_to_null("transaction_id").alias("transaction_id"),
        empty_to_null("date").alias("row_date_text"),
        iso_date("date").alias("row_date"),
        name_date(data_lines).alias("file_date"),
    )
    return rows.where(
        F.col("file_date").isNotNull()
        & (F.col("row_date").isNull() | (F.col("row_date") != F.col("file_date")))
    )


def misfiled_rows(rows: DataFrame) -> DataFrame:
    """Rows whose own hour differs from the hour in their file's name."""
    return (
        rows.select(
            "file_path",
            "transaction_id",
            F.col("hour").alias("row_hour"),
            name_hour(rows).alias("file_hour"),
        )
        .where(F.col("file_hour").isNotNull() & F.col("row_hour").isNotNull())
        .where(F.col("row_hour") != F.col("file_hour"))
    )


def duplicate_transactions(rows: DataFrame) -> DataFrame:
    """Transaction ids on two or more rows: copies, files and distinct versions.

    A version is the row's content without its date (loads replace the date);
    NULL equals NULL. Ids are counted first, so that only rows with a repeated
    id reach the distinct counts, which copy each row they get.
    """
    version = F.struct("client_id", "hour", "minute", "product_id", "quantity", "store_id")
    repeated = repeated_keys(rows.where(F.col("transaction_id").isNotNull()), ["transaction_id"], "copies")
    return (
        rows.join(repeated.select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct(version).alias("versions"),
        )
    )


def resent_files(files: DataFrame) -> DataFrame:
    """Hours delivered by two or more selected files, with their sorted paths.

    ``files`` holds ``file_path``, ``file_date`` and ``file_hour``, one row
    per file; a group is the copies of one hour, so it stays small.
    """
    return (
        files.where(F.col("file_date").isNotNull() & F.col("file_hour").isNotNull())
        .groupBy("file_date", "file_hour")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.array_sort(F.collect_list("file_path")).alias("paths"),
        )
        .where(F.col("files") > 1)
    )


# Problem labels of a malformed line, in ascending order.
MALFORMED_PROBLEMS = ("bad_date", "bad_hour", "bad_minute", "bad_quantity", "short_line")


def _filled(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def malformed_rows(data_lines: DataFrame) -> DataFrame:
    """Data lines with fields the declared schema cannot hold, problems sorted."""
    checks = [
        F.when(_filled("date") & ~is_iso_date("date"), F.lit("bad_date")),
        # A number the INT column cannot hold (not plain, or out of range).
        F.when(_filled("hour") & plain_int("hour").isNull(), F.lit("bad_hour")),
        F.when(_filled("minute") & plain_int("minute").isNull(), F.lit("bad_minute")),
        F.when(_filled("quantity") & plain_int("quantity").isNull(), F.lit("bad_quantity")),
        F.when(F.col("store_id").isNull(), F.lit("short_line")),
    ]
    return (
        data_lines.select(
            "file_path",
            F.col("line_no").cast("int").alias("line_no"),
            empty_to_null("transaction_id").alias("transaction_id"),
            F.array_compact(F.array(*checks)).alias("problems"),
        ).where(F.size("problems") > 0)
    )


def hourly_activity(enriched: DataFrame) -> DataFrame:
    """Per (date, hour): rows, distinct accounts and units (returns negative)."""
    return enriched.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("account_id").alias("accounts"),
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0)).cast("bigint").alias("units"),
    )


def daily_store_units(enriched: DataFrame) -> DataFrame:
    """Per (date, store): rows, units sold, units returned and distinct accounts.

    Units sold sum the positive quantities, units returned the sizes of the
    negative ones (a positive number); both are 0 when there are none. A NULL
    date or store forms its own group. The distinct accounts are counted by
    Spark's two-step distinct aggregate, reduced map-side, so a walk-in card
    on a tenth of the rows is collapsed inside each task before any shuffle.
    """
    q = F.col("quantity").cast("bigint")
    return enriched.groupBy("date", "store_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("bigint").alias("units_returned"),
        F.count_distinct("account_id").alias("accounts"),
    )


def store_opening_hours(store_rows: DataFrame) -> DataFrame:
    """Per store id, the widest opening window its extract lines give.

    ``opening`` is the earliest opening hour and ``closing`` the latest
    closing hour over the store's lines (unreadable hours ignored). Stores
    without a readable window, or whose window is empty, are left out.
    """
    return (
        store_rows.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("store_id"))
        .agg(F.min("opening").alias("opening"), F.max("closing").alias("closing"))
        .where(F.col("opening") < F.col("closing"))
    )


def store_hours_violations(rows: DataFrame, store_rows: DataFrame) -> DataFrame:
    """Rows with an event time whose hour falls outside their store's opening window.

    A row is outside when its hour is before the opening hour or at or after
    the closing hour. Such rows point at a till clock or at store data that
    is wrong. The store windows (one row per store) are counted before they
    are broadcast; rows of unknown stores or without a store are not listed.
    """
    hours = bounded(store_opening_hours(store_rows))
    return (
        with_event_time(rows)
        .where(F.col("datetime_ts").isNotNull())
        .join(hours, "store_id")
        .where((F.col("hour") < F.col("opening")) | (F.col("hour") >= F.col("closing")))
        .select("file_path", "transaction_id", "store_id", "date", "hour", "opening", "closing")
    )


def unknown_client_rows(enriched: DataFrame) -> DataFrame:
    """Linked rows without an account, with the reason, as a load gate reports them."""
    return enriched.where(F.col("account_id").isNull()).select(
        "file_path", "transaction_id", "client_id", "date", unknown_client_reason().alias("reason")
    )


def feed_quality_report(lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Per landing file, selected or not: line kinds and the faults a load meets.

    Data rows are counted as if every file were selected. One pass over the
    lines joined to each file's header line and to the clients' accounts,
    then one aggregate per file.
    """
    classified = classify_lines(lines)
    headers = bounded(header_lines(classified))
    with_header = text_fields(
        classified.join(headers, "file_path", "left").withColumn(
            "is_data", F.col("is_content") & (F.col("line_no") > F.col("header_line"))
        ),
        FEED_FIELDS,
    )
    fdate = F.col("file_date")
    bad_int = sum(
        (_filled(c) & plain_int(c).isNull()).cast("int") for c in ("hour", "minute", "quantity")
    )
    wrong_date = ~F.coalesce(F.col("date") == F.date_format(fdate, "yyyy-MM-dd"), F.lit(False))
    typed = with_header.select(
        "file_path",
        "is_comment",
        "is_blank",
        "is_data",
        F.when(F.col("is_data"), bad_int).otherwise(0).alias("bad_ints"),
        (F.col("is_data") & wrong_date).alias("is_wrong_date"),
        F.when(F.col("is_data"), empty_to_null("client_id")).alias("client_id"),
    )
    linked = link_accounts(typed, clients)
    per_file = linked.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_comment").alias("comment_lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if("is_data").alias("data_rows"),
        F.sum("bad_ints").cast("bigint").alias("bad_integers"),
        F.count_if("is_wrong_date").alias("wrong_dates"),
        F.count_if(F.col("is_data") & F.col("account_id").isNull()).alias("no_account"),
    )
    return per_file.select(
        "file_path",
        base_name("file_path").startswith(FEED_FILE_PREFIX).alias("selected"),
        file_date("file_path").alias("file_date"),
        "lines",
        "comment_lines",
        "blank_lines",
        "data_rows",
        "bad_integers",
        "wrong_dates",
        "no_account",
    )


def client_join_fanout(client_rows: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Client ids that would multiply feed rows if linked to the raw extract.

    Per id on two or more distinct extract lines and on at least one feed row:
    ``extract_rows`` distinct lines and ``feed_rows`` matching feed rows. Only
    the repeated ids are broadcast (after counting); the feed is reduced by a
    map-side partial count before its shuffle.
    """
    repeated = repeated_keys(distinct_rows(client_rows), ["id"], "extract_rows").withColumnRenamed(
        "id", "client_id"
    )
    matched = feed_rows.select("client_id").join(bounded(repeated), "client_id")
    return matched.groupBy("client_id", "extract_rows").agg(
        F.count(F.lit(1)).alias("feed_rows")
    ).select("client_id", "extract_rows", "feed_rows")


def unknown_dimension_rows(rows: DataFrame, key: str, dimension_ids: DataFrame, what: str) -> DataFrame:
    """Feed rows whose ``key`` is NULL or not an id of the dimension, with the reason.

    ``dimension_ids`` holds one column ``id``; its distinct ids are counted
    and broadcast only when few enough, otherwise the anti-join shuffles.
    """
    known = bounded(dimension_ids.select(F.col("id").alias(key)).where(F.col(key).isNotNull()).distinct())
    missing = rows.join(known, key, "left_anti")
    return missing.select(
        "file_path",
        "transaction_id",
        key,
        F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit(f"unknown_{what}")).alias("reason"),
    )


def conflicting_product_rows(product_rows: DataFrame) -> DataFrame:
    """Product ids left on several rows after removing exact repeats."""
    return repeated_keys(distinct_rows(product_rows), ["id"], "versions")


def store_coordinates(store_rows: DataFrame) -> DataFrame:
    """Each store line's latlng text parsed into FLOAT latitude and longitude."""
    return store_rows.select("id", "latlng", parse_latlng("latlng").alias("_p")).select(
        "id", "latlng", F.col("_p.lat").alias("lat"), F.col("_p.lng").alias("lng")
    )


def unparsed_store_coordinates(store_rows: DataFrame) -> DataFrame:
    """Store lines whose latitude or longitude could not be read."""
    return store_coordinates(store_rows).where(F.col("lat").isNull() | F.col("lng").isNull())


def linked_feed(data_lines: DataFrame, clients: DataFrame) -> DataFrame:
    """Typed, cleaned and linked rows of data lines (a convenience for reports)."""
    return enrich(bind_feed(data_lines), clients)
