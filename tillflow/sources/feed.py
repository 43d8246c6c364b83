"""The landing feed: hourly till files and the rows they carry.

A landing file is a ``;``-separated text named
``transactions_<yyyy-MM-dd>_<H>.csv``. Per file, blank lines and lines whose
first character is ``#`` are skipped; the first remaining line is the header
and is skipped; every other line is one data row, even an indented ``#`` line
or a header repeated mid-file. Fields bind by position to the declared
transaction schema.

Two readers give the same rows:

* :func:`read_feed_csv` reads the files themselves with Spark's CSV reader,
  which applies exactly these rules (``comment='#'``, ``header=True``).
* :func:`scan_feed` reads a table of the files' lines (``file_path``,
  ``line_no`` and one text column per field). The header of each file is found
  with a per-file aggregate (one row per file), joined back with a counted
  broadcast, so no file is ever gathered into one task.

File selection (:class:`FileSelection`) works on base names only, so copies
in other folders are selected too.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions import FEED_FILE_PREFIX, base_name, file_date, file_hour
from tillflow.operators.joins import bounded
from tillflow.schemas import FEED_FIELDS, TRANSACTION_INPUT
from tillflow.sources.extracts import bind_fields, line_text, text_fields


def _check_date(value: str | dt.date) -> str:
    text = value.isoformat() if isinstance(value, dt.date) else str(value)
    dt.date.fromisoformat(text)  # raises ValueError when not yyyy-MM-dd
    if len(text) != 10:
        raise ValueError(f"run date must be written yyyy-MM-dd: {value!r}")
    return text


def name_day(name: Column) -> Column:
    """The ten characters after a landing file's prefix: the day whose load reads it."""
    return F.substr(name, F.lit(len(FEED_FILE_PREFIX) + 1), F.lit(10))


@dataclass(frozen=True)
class FileSelection:
    """Which landing files a load reads.

    * no date: every base name starting ``transactions_`` (the full load);
    * a date D: base names starting ``transactions_D`` (the daily load);
    * a date and an hour H (0-23): base name ``transactions_D_H.csv`` with H
      written with or without one leading zero. Hour 1 does not select 10-19;
    * several dates: what a daily load of each of them reads.
    An hour without a date is rejected.
    """

    date: str | None = None
    hour: int | None = None
    dates: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.date is not None:
            object.__setattr__(self, "date", _check_date(self.date))
        if self.hour is not None:
            if self.date is None:
                raise ValueError("an hour needs a date")
            if not isinstance(self.hour, int) or not 0 <= self.hour <= 23:
                raise ValueError(f"hour must be an integer from 0 to 23: {self.hour!r}")

    @classmethod
    def all_files(cls) -> FileSelection:
        return cls()

    @classmethod
    def day(cls, date: str | dt.date) -> FileSelection:
        return cls(date=date)

    @classmethod
    def hour_of(cls, date: str | dt.date, hour: int) -> FileSelection:
        return cls(date=date, hour=hour)

    @classmethod
    def days(cls, dates: Iterable[str | dt.date]) -> FileSelection:
        return cls(dates=tuple(sorted({_check_date(date) for date in dates})))

    @property
    def prefix(self) -> str:
        return FEED_FILE_PREFIX + (self.date or "")

    def hour_names(self) -> list[str]:
        names = {f"{self.prefix}_{self.hour}.csv", f"{self.prefix}_{self.hour:02d}.csv"}
        return sorted(names)

    def matches(self, name: Column) -> Column:
        """True for a selected base name."""
        if self.dates:
            return name.startswith(self.prefix) & name_day(name).isin(*self.dates)
        if self.hour is None:
            return name.startswith(self.prefix)
        return name.isin(self.hour_names())

    def path_hint(self, path: Column) -> Column:
        """A necessary condition on the path that Parquet can push down."""
        return path.contains(self.prefix)

    def glob(self) -> str:
        """The same selection as a file-name glob for ``pathGlobFilter``."""
        if self.dates:
            return self.prefix + "{" + ",".join(self.dates) + "}*"
        if self.hour is None:
            return self.prefix + "*"
        spellings = sorted({str(self.hour), f"{self.hour:02d}"})
        return self.prefix + "_{" + ",".join(spellings) + "}.csv"

    def describe(self) -> str:
        if self.dates:
            return f"{len(self.dates)} dates from {self.dates[0]} to {self.dates[-1]}"
        if self.date is None:
            return "all landing files"
        if self.hour is None:
            return f"date {self.date}"
        return f"date {self.date}, hour {self.hour}"


def select_lines(lines: DataFrame, selection: FileSelection | None) -> DataFrame:
    """Lines of the selected files only; ``None`` keeps every file."""
    if selection is None:
        return lines
    path = F.col("file_path")
    return lines.where(selection.path_hint(path) & selection.matches(base_name(path)))


def with_redelivery(lines: DataFrame, redelivery: DataFrame) -> DataFrame:
    """Feed lines after a later delivery: each of its files replaces the one of the same path."""
    resent = bounded(redelivery.select("file_path").distinct())
    return lines.join(resent, "file_path", "left_anti").unionByName(redelivery)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_comment``, ``is_blank`` and ``is_content`` to feed lines.

    A comment line starts with ``#``; a blank line is empty or all spaces.
    Content lines are the header and the data rows. The kind is read from the
    line's text as stored; the field columns are left as they are and bound
    by position later, on the data lines only (see ``text_fields``).
    """
    text = line_text(FEED_FIELDS)
    return (
        lines.withColumn("is_comment", text.startswith("#"))
        .withColumn("is_blank", F.trim(text) == "")
        .withColumn("is_content", ~F.col("is_comment") & ~F.col("is_blank"))
    )


def header_lines(classified: DataFrame) -> DataFrame:
    """One row per file with content: its header's line number and the date
    and hour written in its name (computed once per file, not per row)."""
    return (
        classified.where("is_content")
        .groupBy("file_path")
        .agg(F.min("line_no").alias("header_line"))
        .withColumn("file_date", file_date("file_path"))
        .withColumn("file_hour", file_hour("file_path"))
    )


def feed_data_lines(lines: DataFrame, selection: FileSelection | None = None) -> DataFrame:
    """The data lines of the selected files, fields still as text.

    Columns: ``file_path``, ``line_no``, ``file_date``, ``file_hour`` (from
    the file's name) and the eight field columns.
    """
    classified = classify_lines(select_lines(lines, selection))
    headers = bounded(header_lines(classified))
    data = (
        classified.where("is_content")
        .join(headers, "file_path")
        .where(F.col("line_no") > F.col("header_line"))
    )
    return text_fields(data, FEED_FIELDS).select(
        "file_path", "line_no", "file_date", "file_hour", *FEED_FIELDS
    )


def bind_feed(data_lines: DataFrame) -> DataFrame:
    """Type data lines by the declared transaction schema."""
    return bind_fields(data_lines, TRANSACTION_INPUT, FEED_FIELDS)


def scan_feed(
    lines: DataFrame, selection: FileSelection | None = FileSelection.all_files()
) -> DataFrame:
    """Typed transaction rows of the selected files, each with its source file.

    Columns: ``file_path``, ``line_no``, ``file_date``, ``file_hour``, then the
    declared transaction fields.
    """
    return bind_feed(feed_data_lines(lines, selection))


def file_manifest(lines: DataFrame, selection: FileSelection | None = None) -> DataFrame:
    """One row per landing file: line counts, header, name date and selection.

    Columns: ``file_path``, ``selected`` (base name starts ``transactions_``),
    ``file_date``, ``file_hour``, ``lines``, ``comment_lines``,
    ``blank_lines``, ``header_line`` and ``data_rows``.
    """
    classified = classify_lines(select_lines(lines, selection))
    per_file = classified.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_comment").alias("comment_lines"),
        F.count_if("is_blank").alias("blank_lines"),
        F.count_if("is_content").alias("content_lines"),
        F.min(F.when(F.col("is_content"), F.col("line_no"))).alias("header_line"),
    )
    return per_file.select(
        "file_path",
        base_name("file_path").startswith(FEED_FILE_PREFIX).alias("selected"),
        file_date("file_path").alias("file_date"),
        file_hour("file_path").alias("file_hour"),
        "lines",
        "comment_lines",
        "blank_lines",
        "header_line",
        F.greatest(F.col("content_lines") - 1, F.lit(0)).alias("data_rows"),
    )


def selected_files(lines: DataFrame, selection: FileSelection) -> DataFrame:
    """The selected files with the number of data rows each gives.

    Columns: ``file_path``, ``data_rows`` (BIGINT).
    """
    return file_manifest(lines, selection).select(
        "file_path", F.col("data_rows").cast("bigint").alias("data_rows")
    )


def file_dates(lines: DataFrame, selection: FileSelection = FileSelection.all_files()) -> DataFrame:
    """Each selected file with the date and hour written in its name."""
    return (
        select_lines(lines, selection)
        .select("file_path")
        .distinct()
        .select(
            "file_path",
            file_date("file_path").alias("file_date"),
            file_hour("file_path").alias("file_hour"),
        )
    )


def landing_reader(reader, selection: FileSelection):
    """A batch or stream reader set up for landing files, every field as text."""
    return (
        reader.schema(", ".join(f"{name} STRING" for name in FEED_FIELDS))
        .option("sep", ";")
        .option("header", True)
        .option("comment", "#")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", selection.glob())
    )


def landing_files(
    spark: SparkSession, landing_root: str, selection: FileSelection = FileSelection.all_files()
) -> DataFrame:
    """The URIs (``file_path``) of the selected files, those without rows included; none is opened."""
    found = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", selection.glob())
        .load(landing_root)
    )
    return found.select(F.col("path").alias("file_path"))


def typed_files(rows: DataFrame) -> DataFrame:
    """Rows of ``landing_reader`` with their file's URI, typed as those of a line table."""
    return bind_feed(rows.select(F.col("_metadata.file_path").alias("file_path"), *FEED_FIELDS))


def read_feed_csv(
    spark: SparkSession, landing_root: str, selection: FileSelection = FileSelection.all_files()
) -> DataFrame:
    """Typed rows of the selected landing files, read from the files themselves.

    Files are found recursively under ``landing_root`` and selected by a
    base-name glob, so the scan lists only what it reads. Columns:
    ``file_path`` (the file's URI) then the declared transaction fields.
    """
    return typed_files(landing_reader(spark.read, selection).csv(landing_root))
