"""Previous and next values within a key, in a given order, without putting a
hot key into one task.

``Window.partitionBy(key)`` sends every row of a key to one task; when one
book holds a tenth of the change log that task holds a tenth of the data.
Here each key's sequence is cut into slices by ranges of the order column
(a deterministic function of the data, so a retried task sees the same
slices). The window runs per (key, slice). The rows at a slice edge take
their neighbour from a summary with one row per (key, slice), where a
window over a key has at most as many rows as there are slices.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICES = 4096


def order_slices(df: DataFrame, order_col: str, slices: int = DEFAULT_SLICES,
                 floor: int | None = None, stored: DataFrame | None = None) -> Column:
    """Slice number of each row: ``slices`` equal ranges of ``order_col``.

    The range comes from one min/max aggregate over ``stored``, the table that
    ``df`` was made from, or over ``df`` itself. Rows below ``floor`` (sentinel values such
    as the snapshot's) are left out of the range and share slice -1."""
    df = df if stored is None else stored
    scope = df if floor is None else df.where(F.col(order_col) >= F.lit(floor))
    lo, hi = scope.agg(F.min(order_col), F.max(order_col)).first()
    if lo is None:
        return F.lit(-1).cast("long")
    width = max(1, math.ceil((int(hi) - int(lo) + 1) / slices))
    return F.greatest(F.floor((F.col(order_col) - F.lit(int(lo))) / F.lit(width)),
                      F.lit(-1)).cast("long")


def neighbour_values(df: DataFrame, key: str, order_col: str, value_cols: list[str],
                     direction: str = "previous", ignore_nulls: bool = False,
                     prefix: str | None = None, slices: int = DEFAULT_SLICES,
                     floor: int | None = None, stored: DataFrame | None = None) -> DataFrame:
    """Add ``<prefix><col>`` for each value column: the value in the previous
    (or next) row of the same key by ``order_col``; with ``ignore_nulls`` the
    nearest non-NULL value instead. ``<prefix>exists`` tells whether such a
    row exists (for ``ignore_nulls``, whether any non-NULL value exists for
    the first value column).

    ``order_col`` must be unique within a key and orderable as a number.
    """
    prefix = prefix or ("prev_" if direction == "previous" else "next_")
    forward = direction == "previous"
    sliced = df.withColumn("_slice", order_slices(df, order_col, slices, floor, stored))
    ordering = F.col(order_col).asc() if forward else F.col(order_col).desc()
    w = Window.partitionBy(key, "_slice").orderBy(ordering)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    inner = {}
    for c in value_cols:
        inner[c] = (F.last(c, ignorenulls=True).over(before) if ignore_nulls
                    else F.lag(c).over(w))
    with_inner = sliced.select(
        "*", F.row_number().over(w).alias("_rn"),
        *[inner[c].alias(f"_in_{c}") for c in value_cols])

    # One row per (key, slice): the slice's edge row toward the next slice.
    pick = F.max_by if forward else F.min_by
    aggs = []
    for c in value_cols:
        rank = F.when(F.col(c).isNotNull(), F.col(order_col)) if ignore_nulls else F.col(order_col)
        aggs.append(pick(F.col(c), rank).alias(f"_edge_{c}"))
    summary = sliced.groupBy(key, "_slice").agg(*aggs)
    sw = Window.partitionBy(key).orderBy(F.col("_slice").asc() if forward else F.col("_slice").desc())
    sw_before = sw.rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        key, "_slice",
        (F.count(F.lit(1)).over(sw_before) > 0).alias("_carry_exists"),
        *[(F.last(f"_edge_{c}", ignorenulls=True).over(sw_before) if ignore_nulls
           else F.lag(f"_edge_{c}").over(sw)).alias(f"_carry_{c}") for c in value_cols])

    joined = with_inner.join(carried, on=[key, "_slice"], how="inner")
    out = []
    for c in value_cols:
        if ignore_nulls:
            value = F.coalesce(F.col(f"_in_{c}"), F.col(f"_carry_{c}"))
        else:
            value = F.when(F.col("_rn") == 1, F.col(f"_carry_{c}")).otherwise(F.col(f"_in_{c}"))
        out.append(value.alias(f"{prefix}{c}"))
    if ignore_nulls:
        exists = F.col(f"{prefix}{value_cols[0]}").isNotNull()
    else:
        exists = (F.col("_rn") > 1) | F.col("_carry_exists")
    result = joined.select(*df.columns, *out,
                           F.col("_rn"), F.col("_carry_exists"))
    return result.withColumn(f"{prefix}exists", exists).drop("_rn", "_carry_exists")
