"""Intermediate tables and files in the folder that all executors share."""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillflow.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for a new folder below the session's checkpoint folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet in the shared folder and read back.

    It cuts lineage, so losing an executor later repeats none of this work, and
    everything that reads the result sees the same rows.
    """
    spark = frame.sparkSession
    path = new_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def create_file(uri: str) -> BinaryIO:
    """Open a new file for writing from any executor; parent folders are made."""
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return system.open_output_stream(path, compression=None)


def open_file(uri: str) -> BinaryIO:
    """Open a file for random access from any executor; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        system = fs.LocalFileSystem(use_mmap=True)
    return system.open_input_file(path)
