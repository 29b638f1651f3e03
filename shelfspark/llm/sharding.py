"""Uniform shuffle of rows into shards of exact size.

How many rows each partition sends to each shard is drawn first, from the
hypergeometric distribution that a shuffle of all rows would follow. A task
then deals its rows to the shards in random order by those counts, the rows
are exchanged, and every shard is put in random order again. Any order of all
rows is as likely as any other, yet the shard sizes are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir

#: Rows and bytes that a task puts in order at once, on average.
CELL_ROWS, CELL_BYTES = 50_000, 16 << 20
#: Numpy draws hypergeometric counts from populations below this.
LARGE = 1_000_000_000


def draw_counts(rng: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` go to each shard that has ``left`` places."""
    total = int(left.sum())
    if total < LARGE:
        return rng.multivariate_hypergeometric(left, rows, method="marginals")
    # Distinct places among all of them, counted by shard.
    places = np.unique(rng.integers(0, total, rows))
    while len(places) < rows:
        places = np.unique(np.concatenate([places, rng.integers(0, total, rows - len(places))]))
    return np.bincount(np.searchsorted(np.cumsum(left), places, side="right"), minlength=len(left))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (down) sends to each shard (across). Shard sizes
    differ by one at most."""
    rng, total = np.random.default_rng(seed), sum(partition_rows)
    left = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for i, rows in enumerate(partition_rows):
        matrix[i] = draw_counts(rng, left, rows)
        left = left - matrix[i]
    return matrix


def shard_rows(df: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (the row's place in its
    shard, gapless from 0) to every row.

    Shard sizes differ by one row at most. A shard is put in order in cells of
    like size in bytes, so few very long rows make more cells as well. Repeated rows, NULLs and rows
    without any value count like others; an empty table stays empty. Columns
    of those two names are replaced.
    """
    checkpoint_dir(df.sparkSession)
    names = [c for c in df.columns if c not in ("shard", "slot")]
    # Written once, so that every later read finds the same rows in the same partitions.
    rows = df.select(F.struct(*names).alias("row") if names else F.struct(F.lit(0).alias("_")).alias("row")).checkpoint()
    size = sum((F.coalesce(F.octet_length(F.col("row").getField(c).cast("string")), F.lit(0)) for c in names), F.lit(8))
    held = rows.groupBy(F.spark_partition_id().alias("part")).agg(F.count(F.lit(1)).alias("rows"), F.sum(size.cast("long")).alias("bytes")).collect()  # a row for each partition
    if not held:
        return df.select(*names, F.lit(None).cast("int").alias("shard"), F.lit(None).cast("long").alias("slot"))
    counts = {p.part: p.rows for p in held}
    matrix = communication_matrix([counts.get(i, 0) for i in range(max(counts) + 1)], shards, seed)
    shared = df.sparkSession.sparkContext.broadcast(matrix)

    @F.arrow_udf("struct<shard:int,key:bigint>")
    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part = TaskContext.get().partitionId()
        left, rng = shared.value[part:part + 1].sum(axis=0), np.random.default_rng([seed, part])  # no row for empty ones at the end
        for batch in batches:
            sent = draw_counts(rng, left, len(batch))
            left -= sent
            shard = rng.permutation(np.repeat(np.arange(shards, dtype=np.int32), sent))
            yield pa.StructArray.from_arrays([pa.array(shard), pa.array(rng.integers(0, 1 << 62, len(batch)))], ["shard", "key"])

    cells = 1 + max(sum(counts.values()) // (shards * CELL_ROWS), sum(p.bytes for p in held) // (shards * CELL_BYTES))
    dealt = (rows.withColumn("n", F.monotonically_increasing_id()).withColumn("to", deal.asNondeterministic()("n"))
             .select("row", "n", "to.*").withColumn("cell", F.floor(F.col("key") / F.lit((1 << 62) / cells))))
    spread = dealt.repartition(shards * cells, "shard", "cell")  # more tasks for more data
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("key", "n"))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1))
    offsets = dealt.groupBy("shard", "cell").count().select("shard", "cell", F.coalesce(before, F.lit(0)).alias("before"))
    placed = spread.withColumn("place", place).join(F.broadcast(offsets), ["shard", "cell"])  # a row for each cell
    return placed.select(*[F.col("row").getField(c).alias(c) for c in names], "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
