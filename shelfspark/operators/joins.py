"""Join helpers.

``join_few`` sends a small side to every task after counting it. ``join_on`` joins on key columns where NULL matches NULL (a NULL category is
its own group everywhere in the catalogue). Spark plans ``<=>`` keys as an
ordinary equi-join, so adaptive execution still picks broadcast or
sort-merge at run time from the measured sizes and splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner",
            broadcast_right: bool = False) -> DataFrame:
    """Join on ``keys`` with NULL-safe equality, keeping one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    if broadcast_right:
        renamed = F.broadcast(renamed)
    cond = reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        for k in keys:
            joined = joined.withColumn(k, F.coalesce(left[k], F.col(f"__r_{k}")))
    return joined.drop(*[f"__r_{k}" for k in keys])


#: Rows of short keys that may be sent to every task, about 100 MB.
FEW_ROWS = 1_000_000


def join_few(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join wide rows with a stored table of short ones.

    ``right`` is counted: up to ``FEW_ROWS`` rows are broadcast, so ``left`` stays
    where it is read; more take a shuffled join."""
    few = right.limit(FEW_ROWS + 1).count() <= FEW_ROWS
    return left.join(F.broadcast(right) if few else right, on, how)
