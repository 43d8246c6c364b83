"""Session settings the jobs rely on.

Jobs never pick a machine-local folder on a cluster. Lineage cuts and staged
tables go to the shared folder named by ``spark.checkpoint.dir``; only a
local-mode session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Largest side, in rows, that a join may broadcast after counting it. Beyond
# this the join shuffles on its key and adaptive execution splits hot keys.
BROADCAST_MAX_ROWS_CONF = "spark.tillflow.broadcastMaxRows"
BROADCAST_MAX_ROWS_DEFAULT = 2_000_000
READ_BYTES = "8m"


def build_session(
    master: str = "local[*]", app_name: str = "tillflow", shuffle_partitions: int | None = None
) -> SparkSession:
    """A session with adaptive execution on, for interactive use on one machine."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Remove checkpoint files of size-checked join sides once unreferenced.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(BROADCAST_MAX_ROWS_DEFAULT)))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    It is the session's checkpoint directory. A local-mode session without one
    gets a new temporary folder (on one machine, local is shared); any other
    session must name it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor shares"
        )
    folder = tempfile.mkdtemp(prefix="tillflow-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def short_reads(spark: SparkSession) -> contextlib.AbstractContextManager[None]:
    """Let a task read at most ``READ_BYTES`` of files while the block runs.

    A row of these tables takes some 25 bytes of Parquet and ten times as much in memory, so
    a task that reads Spark's default of 128 MB has to sort or group more than it can hold.
    A day's lines also stand together in the feed: short reads deal them out to many tasks.
    """
    return session_conf(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES)


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
