"""Partition layout for CPU-heavy per-row work.

Short rows that need much work each (page fragments, CSV files) are hash
repartitioned to the session's parallelism. Hash partitioning on a key keeps
the layout deterministic when a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def target_partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_cpu(df: DataFrame, *keys: str) -> DataFrame:
    """Hash repartition to the session's parallelism before CPU-heavy work
    on the output of a shuffle. Adaptive execution coalesces small shuffle
    outputs into few partitions by byte size, which suits cheap rows but
    leaves regex work on a few cores; a repartition to an explicit number
    is kept as asked."""
    return df.repartition(target_partitions(df), *[F.col(k) for k in keys])
