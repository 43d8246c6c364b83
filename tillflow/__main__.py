"""Command-line entry of the loads, for a scheduler: ``python -m tillflow JOB PATH``.

The session takes its master and settings from Spark's own configuration. PATH is
an extract file for ``clients``, ``products`` and ``stores``, and the landing folder
for the transaction jobs, which open only the files of their date and hour. ``delivery``
takes the landing folder and the three extracts, and loads all of them or nothing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, Row, SparkSession

from tillflow.plans import loads, reload
from tillflow.plans.audit import LoadRecord
from tillflow.plans.backfill import backfill_transactions
from tillflow.plans.delivery import load_delivery
from tillflow.plans.warehouse import Warehouse
from tillflow.sources.feed import FileSelection, landing_files, read_feed_csv

EXTRACT_JOBS = {
    "clients": loads.load_clients,
    "products": loads.load_products,
    "stores": loads.load_stores,
}
DAY_JOBS = {
    "transactions-daily": loads.load_transactions_daily,
    "transactions-rerun": reload.rerun_daily_load,
    "transactions-upsert": reload.upsert_transactions,
}


def parse(arguments: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillflow", description="Load retail files into the warehouse.")
    jobs = [*EXTRACT_JOBS, "transactions-full", *DAY_JOBS, "transactions-hour", "transactions-backfill", "delivery"]
    parser.add_argument("job", choices=jobs)
    parser.add_argument("path", help="extract file, or landing folder")
    parser.add_argument("--date", help="yyyy-MM-dd, for the jobs of one day")
    parser.add_argument("--first", help="yyyy-MM-dd, for transactions-backfill")
    parser.add_argument("--last", help="yyyy-MM-dd, for transactions-backfill")
    parser.add_argument("--hour", type=int, help="0 to 23, for transactions-hour")
    for extract in EXTRACT_JOBS:
        parser.add_argument(f"--{extract}", help="extract file, for delivery")
    parser.add_argument("--database", default="retail")
    parser.add_argument("--location", help="folder of the database, if not Spark's warehouse folder")
    found = parser.parse_args(arguments)
    if (found.job in DAY_JOBS or found.job == "transactions-hour") and found.date is None:
        parser.error(f"{found.job} needs --date")
    if found.job == "transactions-hour" and found.hour is None:
        parser.error("transactions-hour needs --hour")
    if found.job == "transactions-backfill" and not (found.first and found.last):
        parser.error("transactions-backfill needs --first and --last")
    if found.job == "delivery" and not all(getattr(found, extract) for extract in EXTRACT_JOBS):
        parser.error("delivery needs --clients, --products and --stores")
    return found


def main(arguments: list[str] | None = None) -> LoadRecord | list[Row]:
    """Run one job; return what it wrote, or the report of a backfill or delivery."""
    args = parse(arguments)
    spark = SparkSession.builder.appName(f"tillflow {args.job}").getOrCreate()
    wh = Warehouse(spark, database=args.database, location=args.location)

    def extract(path: str) -> DataFrame:
        # The reader gives NULL for an empty field, which a line table has only after a line's end.
        return spark.read.option("sep", ";").option("header", True).option("quote", "").csv(path).na.fill("")

    if args.job in EXTRACT_JOBS:
        return EXTRACT_JOBS[args.job](wh, extract(args.path))
    if args.job == "delivery":
        lines = (extract(getattr(args, name)) for name in EXTRACT_JOBS)
        return load_delivery(wh, *lines, read_feed_csv(spark, args.path)).collect()
    if args.job == "transactions-full":
        return loads.load_transactions_full(wh, read_feed_csv(spark, args.path))
    if args.job == "transactions-backfill":
        rows, files = read_feed_csv(spark, args.path), landing_files(spark, args.path)
        return backfill_transactions(wh, rows, args.first, args.last, files).collect()
    if args.job == "transactions-hour":
        rows = read_feed_csv(spark, args.path, FileSelection.hour_of(args.date, args.hour))
        return loads.load_transactions_hour(wh, rows, args.date, args.hour)
    rows = read_feed_csv(spark, args.path, FileSelection.day(args.date))
    return DAY_JOBS[args.job](wh, rows, args.date)


if __name__ == "__main__":
    print(main())
