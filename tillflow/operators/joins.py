"""Joins whose broadcast side is counted before it is broadcast.

A per-file table grows with the data, so it may not be broadcast blindly, and
Spark cannot estimate its size. The small side is cut from its lineage with a
reliable checkpoint in the shared folder, measured, and broadcast only when it
holds at most ``spark.tillflow.broadcastMaxRows`` rows and ``BROADCAST_MAX_BYTES``
of content. Beyond that the join shuffles
on its key; adaptive execution then splits a hot key (a walk-in card, a huge
file) on the large side instead of sending it to one task.

A table with one row for each key, such as the clients, goes through :func:`lookup`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import broadcast_max_rows, shared_dir

BROADCAST_MAX_BYTES = 128 * 1024 * 1024
# Rows of a key table that are broadcast without a look at their size.
LOOKUP_MAX_ROWS = 500_000


def bounded(small: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``small`` ready to join: broadcast if its counted size allows it."""
    spark = small.sparkSession
    shared_dir(spark)
    limit = broadcast_max_rows(spark) if max_rows is None else max_rows
    fixed = small.checkpoint(eager=True)
    content = F.octet_length(F.to_json(F.struct(*fixed.columns)))
    rows, size = fixed.agg(F.count(F.lit(1)), F.sum(content)).first()
    if rows <= limit and (size or 0) <= BROADCAST_MAX_BYTES:
        return F.broadcast(fixed)
    return fixed


def lookup(keyed: DataFrame) -> DataFrame:
    """``keyed``, which has few rows for each key, ready to be joined to many rows.

    Beyond ``LOOKUP_MAX_ROWS`` both sides are shuffled, and only ``keyed`` is held in memory,
    a partition at a time. A sort-merge join would sort the many rows instead, and those of a
    hot key (a walk-in card) all in one task.
    """
    few = keyed.count() <= min(LOOKUP_MAX_ROWS, broadcast_max_rows(keyed.sparkSession))
    return F.broadcast(keyed) if few else keyed.hint("shuffle_hash")
