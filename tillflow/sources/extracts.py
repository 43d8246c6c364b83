"""Dimension extracts: clients, products and stores.

An extract arrives either as a ``;``-separated CSV file with a header, or as
a table of its lines whose columns hold each field's text (the raw zone). Both
are bound by position to the declared schema: an empty or missing field is
NULL, text is kept exactly as written, and a number that is not a plain
integer becomes NULL instead of failing the read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillflow.functions import typed_field
from tillflow.schemas import CLIENT_INPUT, PRODUCT_INPUT, STORE_INPUT


def line_text(field_columns: list[str]) -> Column:
    """A line's text: its non-NULL fields joined by ``;``."""
    return F.concat_ws(";", *[F.col(c) for c in field_columns])


def text_fields(lines: DataFrame, field_columns: list[str]) -> DataFrame:
    """Re-read each line's fields from its text, by position.

    A line table stores a line's fields in columns, NULL where the line ended.
    The line itself is its non-NULL fields joined by ``;``; binding by
    position means binding the pieces of that text, so a field after a NULL
    takes the NULL's place, exactly as a reader of the file would see it.

    Only a line with a NULL before a filled field reads differently from its
    columns, so only such a line is split; every other line keeps its columns.

    The fields leave through a one-element ``inline``, so they are bound once
    per line. A plain projection would be copied by the optimizer into every
    filter and aggregate that reads a field (each pushed-down predicate gets
    its own copy of the binding per field it names), which measured about
    twice as slow for reports that check several fields.
    """
    cols = [F.col(c) for c in field_columns]
    gap = F.lit(False)
    for before, after in zip(cols, cols[1:]):
        gap = gap | (before.isNull() & after.isNotNull())
    parts = F.split(line_text(field_columns), ";", -1)
    bound = F.struct(
        *[F.when(gap, F.get(parts, i)).otherwise(F.col(c)).alias(c) for i, c in enumerate(field_columns)]
    )
    keep = [c for c in lines.columns if c not in field_columns]
    return lines.select(*keep, F.inline(F.array(bound)))


def bind_fields(lines: DataFrame, schema: StructType, field_columns: list[str]) -> DataFrame:
    """Bind the text fields of ``lines`` by position to ``schema``.

    ``field_columns`` lists the line table's field columns in file order; field
    i takes schema column i. Missing trailing fields are NULL, extra fields are
    dropped, and columns not in ``field_columns`` pass through first.
    """
    keep = [c for c in lines.columns if c not in field_columns]
    bound = []
    for i, field in enumerate(schema.fields):
        if i < len(field_columns):
            bound.append(typed_field(F.col(field_columns[i]), field.dataType).alias(field.name))
        else:
            bound.append(F.lit(None).cast(field.dataType).alias(field.name))
    return lines.select(*keep, *bound)


def bind_extract(lines: DataFrame, schema: StructType) -> DataFrame:
    """An extract line table (one column per field, in file order) as typed rows."""
    fields = list(lines.columns)
    return bind_fields(text_fields(lines, fields), schema, fields)


def client_rows(lines: DataFrame) -> DataFrame:
    return bind_extract(lines, CLIENT_INPUT)


def product_rows(lines: DataFrame) -> DataFrame:
    return bind_extract(lines, PRODUCT_INPUT)


def store_rows(lines: DataFrame) -> DataFrame:
    return bind_extract(lines, STORE_INPUT)


def read_extract_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one extract file: ``;``-separated, header line, declared schema, quotes as plain text.

    The read is permissive: fields bind by position, a bad number becomes
    NULL and the rest of its row survives.
    """
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", True)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
