"""The raw zone: a folder of Parquet tables holding landed lines as text.

* ``client_extract``, ``product_extract``, ``store_extract``: the lines of the
  three extract files, one text column per field, header excluded.
* ``client_extract_next``: the client extract delivered after ``client_extract``.
* ``txn_feed``: every line of every landing file, with its ``file_path``
  (relative to the landing root) and 1-based ``line_no``; one text column per
  field, NULL where the line ended before that field.
* ``txn_redelivery``: the lines of landing files that were delivered again, corrected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CLIENT_EXTRACT = "client_extract"
NEXT_CLIENT_EXTRACT = "client_extract_next"
PRODUCT_EXTRACT = "product_extract"
STORE_EXTRACT = "store_extract"
TXN_FEED = "txn_feed"
REDELIVERY = "txn_redelivery"

RAW_TABLES = (CLIENT_EXTRACT, PRODUCT_EXTRACT, STORE_EXTRACT, TXN_FEED)


@dataclass(frozen=True)
class RawZone:
    """Reader for the raw tables under one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def client_lines(self) -> DataFrame:
        return self.table(CLIENT_EXTRACT)

    def next_client_lines(self) -> DataFrame:
        return self.table(NEXT_CLIENT_EXTRACT)

    def product_lines(self) -> DataFrame:
        return self.table(PRODUCT_EXTRACT)

    def store_lines(self) -> DataFrame:
        return self.table(STORE_EXTRACT)

    def feed_lines(self) -> DataFrame:
        return self.table(TXN_FEED)

    def redelivery_lines(self) -> DataFrame:
        return self.table(REDELIVERY)
