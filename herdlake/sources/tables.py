"""Parquet tables in a folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of one table as a stream, in arrival (file) order.

    The table may be one file or a folder of files. Its schema is taken from
    the files once; new files of a folder are picked up as they land.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream can only be pointed at a single file by a pattern that matches it.
    return reader.parquet(path[:-1] + f"[{path[-1]}]")
