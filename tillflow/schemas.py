"""Declared schemas of the raw inputs and of the warehouse tables.

Inputs are bound by position to these schemas; nothing is inferred. Identifiers
stay text so that leading zeros survive. The warehouse tables keep the column
order of their DDL; Spark stores partition columns last, so writers conform to
the catalog's order and readers re-select the DDL order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DateType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# Input records, in file order. Fields declared non-nullable are not enforced
# by a CSV read; the flag documents intent only.
CLIENT_INPUT = StructType(
    [
        StructField("id", StringType(), False),
        StructField("name", StringType(), False),
        StructField("job", StringType(), True),
        StructField("email", StringType(), True),
        StructField("account_id", StringType(), True),
    ]
)

PRODUCT_INPUT = StructType(
    [
        StructField("id", StringType(), False),
        StructField("ean", StringType(), False),
        StructField("brand", StringType(), True),
        StructField("description", StringType(), True),
    ]
)

STORE_INPUT = StructType(
    [
        StructField("id", StringType(), False),
        StructField("latlng", StringType(), True),
        StructField("opening", IntegerType(), True),
        StructField("closing", IntegerType(), True),
        StructField("type", IntegerType(), True),
    ]
)

TRANSACTION_INPUT = StructType(
    [
        StructField("transaction_id", StringType(), False),
        StructField("client_id", StringType(), False),
        StructField("date", DateType(), True),
        StructField("hour", IntegerType(), True),
        StructField("minute", IntegerType(), True),
        StructField("product_id", StringType(), False),
        StructField("quantity", IntegerType(), True),
        StructField("store_id", StringType(), False),
    ]
)

# Names of the eight transaction fields, in file order.
FEED_FIELDS = [f.name for f in TRANSACTION_INPUT.fields]


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: name, columns in DDL order and partition columns."""

    name: str
    columns: tuple[tuple[str, str], ...]
    partition_by: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def ddl_columns(self) -> str:
        return ",\n    ".join(f"`{c}` {t}" for c, t in self.columns)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


CLIENTS = TableSpec(
    "clients",
    (
        ("id", "STRING"),
        ("name", "STRING"),
        ("job", "STRING"),
        ("email", "STRING"),
        ("account_id", "STRING"),
        ("ingestion_ts", "TIMESTAMP"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        ("id", "STRING"),
        ("ean", "STRING"),
        ("brand", "STRING"),
        ("description", "STRING"),
        ("ingestion_ts", "TIMESTAMP"),
    ),
)

# Coordinates are stored as whole degrees (truncated toward zero), as the
# table's INT columns require.
STORES = TableSpec(
    "stores",
    (
        ("id", "STRING"),
        ("lat", "INT"),
        ("lng", "INT"),
        ("opening", "INT"),
        ("closing", "INT"),
        ("type", "INT"),
        ("ingestion_ts", "TIMESTAMP"),
    ),
)

TRANSACTIONS = TableSpec(
    "transactions",
    (
        ("client_id", "STRING"),
        ("transaction_id", "STRING"),
        ("product_id", "STRING"),
        ("quantity", "INT"),
        ("store_id", "STRING"),
        ("datetime_ts", "TIMESTAMP"),
        ("date", "STRING"),
        ("hour", "INT"),
        ("account_id", "STRING"),
        ("ingestion_ts", "TIMESTAMP"),
    ),
    partition_by=("date", "hour"),
)

# Transactions columns without the load stamp: the business content of a row.
TRANSACTION_CONTENT = [c for c in TRANSACTIONS.column_names if c != "ingestion_ts"]

ALL_TABLES = (CLIENTS, PRODUCTS, STORES, TRANSACTIONS)
