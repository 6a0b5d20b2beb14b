"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, most: int | None = None) -> DataFrame:
    """At least one partition per core before CPU-heavy per-row work.

    With ``most``, also so many partitions that each holds about that many rows at most. Rows that
    are kept in memory need this: a split of a well compressed file grows many times over there.

    A small table often arrives as a single file split, which would run
    JSON parsing or iterative fits on one core. Inputs that already have as
    many partitions and streaming frames are returned unchanged.
    """
    if df.isStreaming:
        return df
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if most:
        wanted = max(wanted, -(-df.count() // most))
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and continue from it.

    Used where one intermediate feeds several branches of a plan (the hourly
    rollup feeds both the cow side and the herd side of the feature job): the
    expensive scan and aggregation run once, the written table survives lost
    executors, and the lineage is cut. Each call writes a fresh folder.
    """
    from herdlake.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
