"""What was sold: one current version of every ticket line, and summaries over them.

A ticket line can reach the landing folder several times: repeated, corrected or
delivered again in a later file. The latest delivery counts. Every summary reduces
rows inside each input task before it shuffles them, so one account, store or
product may hold a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.enrich import link_accounts, with_event_time

SALE_COLUMNS = ["client_id", "product_id", "quantity", "store_id", "datetime_ts", "date", "hour"]
DELIVERY_ORDER = ["file_date", "file_hour", "file_path", "line_no"]


def latest_versions(rows: DataFrame) -> DataFrame:
    """The row of each transaction id that was delivered last, and how many rows had the id.

    ``rows`` are typed feed rows. Files are ordered by the date and hour in their
    name, then by path, and rows by their line; a missing date or hour is lowest.
    Rows without an id are all kept: each line is a group of its own, and repeated
    copies of a line come out as often as they came in.
    """
    no_id = F.col("transaction_id").isNull()
    versions = (
        with_event_time(rows)
        .groupBy(
            "transaction_id",
            F.when(no_id, F.col("file_path")).alias("own_file"),
            F.when(no_id, F.col("line_no")).alias("own_line"),
        )
        .agg(
            F.max(F.struct(*DELIVERY_ORDER, *SALE_COLUMNS)).alias("latest"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    times = F.when(no_id, F.col("rows")).otherwise(1).cast("int")
    return versions.select(
        "transaction_id",
        F.when(no_id, 1).otherwise(F.col("rows")).cast("bigint").alias("versions"),
        F.explode(F.array_repeat("latest", times)).alias("latest"),
    ).select(
        "transaction_id",
        *[f"latest.{name}" for name in SALE_COLUMNS],
        "latest.file_path",
        "versions",
    )


def account_profile(sales: DataFrame, clients: DataFrame) -> DataFrame:
    """Per account: ticket lines, units, visits, stores, first and last sale, main store.

    ``sales`` holds one row per ticket line; lines without an account are left out. A
    visit is a store and an event time. Rows are reduced to visits, then to stores, then
    to accounts, which gives the distinct counts without copying any row.
    """
    linked = link_accounts(sales, clients).where(F.col("account_id").isNotNull())
    visits = linked.groupBy("account_id", "store_id", "datetime_ts").agg(
        F.count(F.lit(1)).alias("ticket_lines"), F.sum("quantity").alias("units")
    )
    stores = visits.groupBy("account_id", "store_id").agg(
        F.sum("ticket_lines").alias("ticket_lines"),
        F.sum("units").alias("units"),
        F.count("datetime_ts").alias("visits"),
        F.min("datetime_ts").alias("first_ts"),
        F.max("datetime_ts").alias("last_ts"),
    )
    known = F.col("store_id").isNotNull()
    busiest = F.min(F.when(known, F.struct(-F.col("ticket_lines"), "store_id")))
    return stores.groupBy("account_id").agg(
        F.sum("ticket_lines").alias("ticket_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(known, F.col("visits"))), F.lit(0)).alias("visits"),
        F.count("store_id").alias("stores"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        busiest["store_id"].alias("main_store"),
    )


def brand_sales(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Ticket lines, units and distinct products per date, brand and store type.

    An id on several product or store rows counts once, with its smallest brand or
    type. Unknown and missing ids have NULL there, which is a group of its own.
    """
    brands = products.groupBy(F.col("id").alias("product_id")).agg(F.min("brand").alias("brand"))
    types = stores.groupBy(F.col("id").alias("store_id")).agg(F.min("type").alias("store_type"))
    return (
        sales.join(brands, "product_id", "left")
        .join(types, "store_id", "left")
        .groupBy("date", "brand", "store_type")
        .agg(
            F.count(F.lit(1)).alias("ticket_lines"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            F.count_distinct("product_id").alias("products"),
        )
    )
