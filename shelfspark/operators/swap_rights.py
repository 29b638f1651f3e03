"""Which swaps a member had paid for with registered books.

A registered book gives the right to one swap, and rights never fall below
zero. They are therefore the running balance of books and swaps less its lowest
point so far, and both can be carried from one slice of time to the next: a
member who acts for a whole school is spread over as many tasks as there are
slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.sequence import order_slices


def swap_rights(activity: DataFrame) -> DataFrame:
    """(activity_id, member_id, book_id, done_at, backed, rights_left) of every
    swap. ``backed`` is false when the member had no right left. Copies of an
    action count once; other kinds than 'register' and 'swap' don't matter."""
    actions = activity.where(F.col("kind").isin("register", "swap")).dropDuplicates(["activity_id"])
    actions = actions.select("activity_id", "member_id", "book_id", "done_at", "kind", F.unix_micros("done_at").alias("at"))
    sliced = actions.withColumn("slice", order_slices(actions, "at", stored=activity.select(F.unix_micros("done_at").alias("at"))))
    here = Window.partitionBy("member_id", "slice").orderBy("at", "activity_id")
    running = sliced.withColumn("balance", F.sum(F.when(F.col("kind") == "swap", -1).otherwise(1)).over(here))
    running = running.withColumn("lowest", F.min("balance").over(here.rowsBetween(Window.unboundedPreceding, -1)))

    ends = running.groupBy("member_id", "slice").agg(F.max_by("balance", F.struct("at", "activity_id")).alias("total"), F.min("balance").alias("low"))
    earlier = Window.partitionBy("member_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0))).withColumn(
        "low_before", F.least(F.lit(0), F.min(F.col("before") + F.col("low")).over(earlier)))

    balance = F.col("before") + F.col("balance")
    lowest = F.least("low_before", F.col("before") + F.col("lowest"))  # least() passes over a NULL
    swaps = running.where("kind = 'swap'").join(starts.select("member_id", "slice", "before", "low_before"), ["member_id", "slice"])
    return swaps.select("activity_id", "member_id", "book_id", "done_at", (balance >= lowest).alias("backed"), (balance - F.least(lowest, balance)).alias("rights_left"))
