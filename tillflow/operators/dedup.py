"""Deduplication and key counts.

All of these aggregate with a map-side partial step, so a key held by a third
of the rows is reduced inside each input task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one whole row per key: the smallest by the other columns, NULLs first.

    The choice is repeatable from run to run, and a kept row is never a mix
    of several input rows.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*rest)).alias("_kept"))
        .select(*keys, *[F.col(f"_kept.{c}").alias(c) for c in rest])
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exactly repeated rows; NULL equals NULL."""
    return df.distinct()


def count_by_key(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per key, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Keys carried by two or more rows, with their row count."""
    return count_by_key(df, keys, name).where(F.col(name) > 1)


def count_rows(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))
