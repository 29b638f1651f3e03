"""How many later changes overtook each change on the way, in near-linear work.

Changes are dealt to ranges of ``seq``, then to ranges of arrival time. Within
one range a task counts exactly, in the manner of a merge sort. Between ranges
only their sizes matter: a table with a row for each pair of ranges tells how
many changes of higher ranges had arrived in earlier ones.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir

# This module's Python runs inside tasks; ship it by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ranges of each kind, at most; their pairs fit in a small table.
MOST_RANGES = 1_000
RANGE_ROWS = 200_000


def greater_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many of those before it are greater.

    Values are told apart bit by bit, the highest first: of two that first
    differ in a bit, the one that has it is greater."""
    ranks = np.unique(values, return_inverse=True)[1].astype(np.int64)
    order, counts = np.arange(len(ranks)), np.zeros(len(ranks), np.int64)
    for bit in reversed(range(int(ranks.max()).bit_length() if len(ranks) else 0)):
        here = ranks[order]
        ones = here >> bit & 1
        block = here >> bit + 1
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        before = np.cumsum(ones) - ones
        before -= np.repeat(before[first], np.diff(np.append(first, len(here))))
        counts[order] += np.where(ones == 0, before, 0)
        order = order[np.argsort(here >> bit, kind="stable")]
    return counts


def _per_range(rows: DataFrame, by: str, ranges: int, out: str, key: Callable[[dict], np.ndarray]) -> DataFrame:
    """Deal rows to ranges of ``by`` and add the range's number and, as ``out``,
    how many rows of the same range have a greater key and arrived before."""
    names = rows.columns

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            columns = {n: np.concatenate([b.column(n).to_numpy(zero_copy_only=False) for b in held]) for n in names}
            order = np.lexsort([key(columns), columns["arrived"]])
            columns = {n: c[order] for n, c in columns.items()}
            columns |= {f"{by}_range": np.full(len(order), TaskContext.get().partitionId()), out: greater_before(key(columns))}
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join(f"{n} long" for n in [*names, f"{by}_range", out])
    return rows.repartitionByRange(ranges, by).mapInArrow(count, schema).checkpoint()


def overtaken_counts(changes: DataFrame) -> DataFrame:
    """(seq, overtaken): for every change that some change with a higher
    ``seq`` overtook, how many did, arriving strictly before it."""
    spark = changes.sparkSession
    checkpoint_dir(spark)
    rows = changes.select("seq", F.unix_micros("arrived_at").alias("arrived")).checkpoint()
    ranges = int(min(MOST_RANGES, max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // RANGE_ROWS)))
    rows = _per_range(rows, "seq", ranges, "near", lambda c: c["seq"])
    rows = _per_range(rows, "arrived", ranges, "beside", lambda c: c["seq_range"])
    sizes = np.zeros((ranges, ranges), np.int64)
    for r in rows.groupBy("seq_range", "arrived_range").count().toArrow().to_pylist():
        sizes[r["seq_range"], r["arrived_range"]] = r["count"]
    higher = np.cumsum(sizes[::-1], axis=0)[::-1] - sizes  # of higher ranges of seq
    earlier = np.cumsum(higher, axis=1) - higher  # that arrived in earlier ranges of time
    at = np.argwhere((sizes > 0) & (earlier > 0))
    far = spark.createDataFrame([(int(s), int(a), int(earlier[s, a])) for s, a in at], "seq_range long, arrived_range long, far long")
    total = F.col("near") + F.col("beside") + F.coalesce("far", F.lit(0))
    return (rows.join(far, ["seq_range", "arrived_range"], "left").select("seq", total.cast("long").alias("overtaken"))
            .where(F.col("overtaken") > 0))
