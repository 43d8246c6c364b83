"""Landing hours with far fewer lines than the same hour of other weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _short(lines: Column, expected: Column) -> Column:
    """Too few lines for chance: counts vary by about the root of what is expected."""
    return lines < expected - 5 * F.sqrt(expected)


def incomplete_hours(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every hour from the first landing day to the last, with its files and lines.

    ``files`` has (file_path, file_date, file_hour), ``rows`` the feed's data rows with
    the date and hour of their file. Lines are distinct transaction ids, so files that
    were delivered twice count once. ``expected`` is the median over the same hour of the
    same weekday, hours without files counting as 0. ``short_stores`` names the stores
    that miss the same test by their own lines.
    """
    named = files.where("file_date IS NOT NULL AND file_hour BETWEEN 0 AND 23")
    span = named.agg(F.min("file_date").alias("first"), F.max("file_date").alias("last")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", "last")).alias("date")).withColumn("weekday", F.weekday("date"))
    hours = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    n_files = named.groupBy(F.col("file_date").alias("date"), F.col("file_hour").alias("hour")).agg(
        F.count_distinct("file_path").alias("files")
    )
    each = rows.where("transaction_id IS NOT NULL AND file_date IS NOT NULL AND file_hour BETWEEN 0 AND 23")
    each = each.select(F.col("file_date").alias("date"), F.col("file_hour").alias("hour"), "store_id", "transaction_id")

    lines = each.groupBy("date", "hour").agg(F.count_distinct("transaction_id").alias("lines"))
    usual = hours.join(n_files, ["date", "hour"], "left").join(lines, ["date", "hour"], "left").fillna(0, ["files", "lines"])
    medians = usual.groupBy("weekday", "hour").agg(F.percentile("lines", 0.5).alias("expected"))

    stores = each.where("store_id IS NOT NULL").groupBy("date", "hour", "store_id")
    stores = stores.agg(F.count_distinct("transaction_id").alias("lines"))
    # A store is expected only where it has lines on some date of the weekday.
    open_ = stores.select(F.weekday("date").alias("weekday"), "hour", "store_id").distinct()
    per_store = open_.join(days, "weekday").join(stores, ["date", "hour", "store_id"], "left").fillna(0, ["lines"])
    by_date = F.collect_list(F.struct("date", "lines"))
    per_store = per_store.groupBy("weekday", "hour", "store_id").agg(
        F.percentile("lines", 0.5).alias("expected"), by_date.alias("dates")
    )
    short = per_store.select("hour", "store_id", "expected", F.inline("dates")).where(_short(F.col("lines"), F.col("expected")))
    short = short.groupBy("date", "hour").agg(F.sort_array(F.collect_list("store_id")).alias("short_stores"))
    return usual.join(medians, ["weekday", "hour"]).join(short, ["date", "hour"], "left").select(
        "date", "hour", "files", "lines", "expected", _short(F.col("lines"), F.col("expected")).alias("incomplete"),
        F.coalesce("short_stores", F.array().cast("array<string>")).alias("short_stores"),
    )
