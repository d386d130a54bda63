"""Batch readers. A table is ``<base>/<name>.parquet`` (a file or a folder of parts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Full scan of one table; filters and projections reach the Parquet reader."""
    return spark.read.parquet(table_path(base, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread an input read as few splits over all cores before CPU-heavy work.

    A single large Parquet row group is read by one task; the payload parse that
    follows is the costliest step of every job, so such an input is dealt
    round-robin into ``min_partitions`` (default: the cluster's parallelism)
    slices. An input that already has that many splits - any table of real size -
    is returned as read, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
