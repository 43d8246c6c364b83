"""Warehouse tables in Spark's catalog, stored as Parquet.

One database holds the four tables of the retail model, the load log and,
optionally, each table's append-only history (see ``tillflow.plans.audit``).
Every write goes through a staged table in the same database: the rows are
computed and checked once, then copied into the target. That keeps a failed
check from touching the target, lets a job rewrite a table it reads, and
cuts the lineage of long jobs at a file in the shared warehouse folder.

Writes bind by position, and Spark stores partition columns last, so every
write is conformed to the catalog's column order first.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Union
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.schemas import ALL_TABLES, TRANSACTIONS, TableSpec
from tillflow.session import session_conf, short_reads, unique_suffix

PARTITION_MODE = "spark.sql.sources.partitionOverwriteMode"
# How a partition's path names a NULL value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Rows of one staged file. A task reads a file's rows together and sorts them to write partitions.
STAGED_FILE_ROWS = 1_000_000

# Rows to write: the name of a staged table, or a DataFrame read from one.
Staged = Union[str, DataFrame]


def sql_string(value: str | None) -> str:
    """A SQL literal for a partition value: quoted text, or NULL."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class Warehouse:
    """The retail tables of one database.

    ``location`` places the database folder (on a cluster, a shared path);
    without it Spark's warehouse directory is used. ``keep_history`` keeps a
    copy of every load's rows so that tables can be read as of a past time.
    """

    spark: SparkSession
    database: str = "retail"
    location: str | None = None
    keep_history: bool = True
    _created: set[str] = field(default_factory=set, repr=False)

    # Names -----------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def name_of(self, spec: TableSpec | str) -> str:
        return self.qualified(spec if isinstance(spec, str) else spec.name)

    # DDL -------------------------------------------------------------------

    def create_database(self) -> None:
        where = f" LOCATION {sql_string(self.location)}" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{where}")

    def create_table(self, spec: TableSpec) -> None:
        """Create ``spec`` if absent (unpartitioned, or partitioned by its columns)."""
        parts = f"\nPARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(spec)} (\n    {spec.ddl_columns()}\n)"
            f"\nUSING parquet{parts}"
            f"\nTBLPROPERTIES ('tillflow.table' = {sql_string(spec.name)},"
            f" 'tillflow.partition_columns' = {sql_string(','.join(spec.partition_by))},"
            f" 'tillflow.load_stamp' = 'ingestion_ts')"
        )

    def create(self) -> None:
        """Create the database, the four tables, the load log and histories if absent."""
        from tillflow.plans.audit import create_audit_tables

        self.create_database()
        for spec in ALL_TABLES:
            self.create_table(spec)
        create_audit_tables(self)

    def exists(self, spec: TableSpec | str) -> bool:
        name = spec if isinstance(spec, str) else spec.name
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def drop(self, spec: TableSpec | str) -> None:
        """Drop a table; it must exist."""
        self.spark.sql(f"DROP TABLE {self.name_of(spec)}")

    # Reads -----------------------------------------------------------------

    def read(self, spec: TableSpec) -> DataFrame:
        """The table's current rows, columns in DDL order."""
        return self.spark.table(self.name_of(spec)).select(*spec.column_names)

    def catalog_columns(self, spec: TableSpec | str) -> list[str]:
        return self.spark.table(self.name_of(spec)).columns

    def conform(self, df: DataFrame, spec: TableSpec) -> DataFrame:
        """Columns by name, cast to the table's types, in the catalog's order."""
        types = dict(spec.columns)
        return df.select(*[F.col(c).cast(types[c]).alias(c) for c in self.catalog_columns(spec)])

    # Staging ---------------------------------------------------------------

    def stage(self, df: DataFrame, spec: TableSpec, cluster: bool = True) -> str:
        """Write ``df`` (conformed to ``spec``'s columns) to a new staging table; return its name.

        Without ``cluster`` rows stay as they are dealt, for a caller that deals them out later.
        """
        name = self.qualified(f"staging_{spec.name}_{unique_suffix()}")
        types = dict(spec.columns)
        rows = df.select(*[F.col(c).cast(types[c]).alias(c) for c in spec.column_names])
        if spec.partition_by and cluster:
            # The one shuffle of a load: rows are clustered by the table's
            # partition columns here, and adaptive execution splits a busy
            # hour across tasks and merges quiet ones. Staged files are then
            # few and sized for reading, and the copy into the target (and
            # into the history) needs no second shuffle.
            rows = rows.hint("rebalance", *spec.partition_by)
        with short_reads(self.spark):
            rows.write.format("parquet").option("maxRecordsPerFile", STAGED_FILE_ROWS).saveAsTable(name)
        return name

    def drop_staged(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def rows_of(self, staged: Staged) -> DataFrame:
        """The rows of a staged table (by name) or of a DataFrame read from one."""
        return self.spark.table(staged) if isinstance(staged, str) else staged

    # Writes ----------------------------------------------------------------

    def _insert(self, staged: Staged, spec: TableSpec, overwrite: bool) -> None:
        # Staged rows are already clustered by partition (see ``stage``), so
        # each task writes the files of a few partitions without a shuffle.
        # It sorts them by partition, so it reads no more than it can hold.
        rows = self.conform(self.rows_of(staged), spec)
        with short_reads(self.spark):
            rows.write.insertInto(self.name_of(spec), overwrite=overwrite)

    def overwrite(self, staged: Staged, spec: TableSpec) -> None:
        """Replace all rows, partitions absent from the input included.

        A write that fails leaves the old rows in place.
        """
        if spec.partition_by:
            self.overwrite_partitions(staged, spec)
            self.drop_absent_partitions(self.rows_of(staged), spec)
        else:
            self.replace_content(self.name_of(spec), self.conform(self.rows_of(staged), spec))

    def replace_content(self, target: str, rows: DataFrame) -> None:
        """Give an unpartitioned table new rows: write them beside it, then switch names."""
        suffix = unique_suffix()
        new, old = self.qualified(f"staging_new_{suffix}"), self.qualified(f"staging_old_{suffix}")
        self.spark.sql(f"CREATE TABLE {new} LIKE {target}")
        try:
            rows.write.insertInto(new)
        except Exception:
            self.drop_staged(new)
            raise
        self.spark.sql(f"ALTER TABLE {target} RENAME TO {old}")
        try:
            self.spark.sql(f"ALTER TABLE {new} RENAME TO {target}")
        except Exception:
            self.spark.sql(f"ALTER TABLE {old} RENAME TO {target}")
            raise
        self.drop_staged(old)

    def drop_absent_partitions(
        self, rows: DataFrame, spec: TableSpec, dates: list[str | None] | None = None
    ) -> None:
        """Drop partitions (of ``dates``, or all) that ``rows`` has no row for."""
        keys = rows.select(*[F.col(c).cast("string") for c in spec.partition_by]).distinct()
        present = {tuple(key) for key in keys.collect()}
        target, absent = self.name_of(spec), []
        for row in self.spark.sql(f"SHOW PARTITIONS {target}").collect():
            values = [unquote(part.partition("=")[2]) for part in row[0].split("/")]
            key = tuple(None if value == NULL_PARTITION else value for value in values)
            if key not in present and (dates is None or key[0] in dates):
                pairs = zip(spec.partition_by, key, strict=True)
                absent.append(f"PARTITION ({', '.join(f'{c} = {sql_string(v)}' for c, v in pairs)})")
        if absent:
            self.spark.sql(f"ALTER TABLE {target} DROP IF EXISTS {', '.join(absent)}")

    def append(self, staged: Staged, spec: TableSpec) -> None:
        """Add rows without any duplicate check."""
        self._insert(staged, spec, overwrite=False)

    def overwrite_partitions(self, staged: Staged, spec: TableSpec) -> None:
        """Replace exactly the partitions present in the input; keep all others."""
        with session_conf(self.spark, PARTITION_MODE, "dynamic"):
            self._insert(staged, spec, overwrite=True)

    def replace_dates(self, staged: Staged, dates: list[str | None], spec: TableSpec = TRANSACTIONS) -> None:
        """Replace every partition of each date with the staged rows of that date.

        Hours no longer present are removed; other dates are untouched. A
        NULL date stands for the partition of rows without a date. All dates
        are written at once, and a write that fails leaves the old rows in place.
        """
        days = [None if day is None else str(day) for day in dates]
        wanted = F.col("date").isin([day for day in days if day is not None])
        if None in days:
            wanted = F.coalesce(wanted, F.lit(False)) | F.col("date").isNull()
        rows = self.rows_of(staged).where(wanted)
        self.overwrite_partitions(rows, spec)
        self.drop_absent_partitions(rows, spec, days)

    # Reports over a table ----------------------------------------------------

    def preview(self, spec: TableSpec, n: int = 10) -> DataFrame:
        """Any ``n`` whole rows of a table."""
        return self.read(spec).limit(n)

    def row_count(self, spec: TableSpec) -> DataFrame:
        """One row: the number of rows of a table."""
        return self.read(spec).agg(F.count(F.lit(1)).alias("row_count"))

    def where_equals(self, spec: TableSpec, column: str, value) -> DataFrame:
        """Whole rows of a table whose ``column`` equals ``value`` (NULL never matches)."""
        return self.read(spec).where(F.col(column) == F.lit(value))

    def partition_row_counts(self, spec: TableSpec = TRANSACTIONS) -> DataFrame:
        """Rows per (date, hour) partition; a NULL value is its own partition."""
        return (
            self.read(spec)
            .groupBy(*spec.partition_by)
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
