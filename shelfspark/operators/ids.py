"""Dense row numbers in a global order, computed in parallel.

A global ``row_number()`` without a partition key moves every row to one
task. Instead the rows are range-partitioned on the order (with a row hash
as the last key, so repeated keys can still be split), sorted within each
partition and tagged with their position; one small table of per-partition
counts then gives each partition its offset. The tagged rows are
checkpointed first, so the counts and the final ids come from the same
materialised partitions even if a task is retried on another executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir


def assign_dense_ids(df: DataFrame, order_cols: list[str], id_col: str = "id",
                     partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n without gaps in ``order_cols`` order.

    Rows equal in all order columns take consecutive ids in some order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [F.col(c).asc_nulls_first() for c in order_cols] + [tie.asc()]
    ordered = (df.repartitionByRange(n_parts, *keys)
               .sortWithinPartitions(*keys)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = ordered.checkpoint(eager=True)
    # Position inside the partition: monotonically_increasing_id puts the
    # partition index in the upper 31 bits and the row position below.
    tagged = tagged.withColumn("_pos", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), on="_part", how="inner")
    return (numbered.withColumn(id_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
                                .cast("long"))
            .drop("_part", "_mono", "_pos", "_offset"))
