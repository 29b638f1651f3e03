"""When each book entered and left a ranking while the change log went by.

The log is cut into slices. A version of a book that outlasts a slice can only
be in a ranking there if it is among the best of those that do. Slices are
therefore joined in pairs, pairs of pairs and so on, each version is put where
it covers a whole one, and only the first few of each are kept. A slice replays
its own changes on top of these, in a task of its own.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, insort

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.change_log import SNAPSHOT_SEQ, all_events
from shelfspark.operators.ids import assign_dense_ids
from shelfspark.operators.rankings import with_stars_number
from shelfspark.operators.sequence import neighbour_values

# This module's Python runs inside tasks; ship it by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Changes that one slice has, at most, if their numbers have no gaps.
SLICE_ROWS = 50_000


def ranked_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """(list, id, place, seq, at, end_seq, end_at): every version of every book
    with the changes that made and ended it. Lower places rank higher."""
    events = all_events(snapshot, changes).withColumn("end_seq", F.col("seq"))
    versions = neighbour_values(events, "id", "seq", ["end_seq", "event_time"], direction="next", floor=SNAPSHOT_SEQ + 1, stored=changes)
    lists = F.inline(F.array(F.struct(F.lit("top10_liked_books").alias("list"), (-F.col("stars_numbers")).cast("double").alias("first")),
                             F.struct(F.lit("top10_prices").alias("list"), F.col("price").alias("first"))))
    rows = with_stars_number(versions.where("op != 'D'")).select(
        "id", "name", "category", "seq", F.when(F.col("op") != "S", F.col("event_time")).alias("at"), F.col("next_end_seq").alias("end_seq"), F.col("next_event_time").alias("end_at"), lists)
    return assign_dense_ids(rows, ["list", "first", "name", "category", "id"], "place").drop("first", "name", "category")


def _covered(first: str, last: str, levels: int) -> Column:
    """The fewest whole groups of 2**level slices, as (level, number), that make
    up the slices from ``first`` to ``last``."""
    def ends(level):
        size = F.pow(F.lit(2), level)
        low, high = F.ceil(F.col(first) / size), F.floor((F.col(last) + 1) / size)
        own = lambda number, odd: F.when((low < high) & (odd % 2 == 1), F.struct(level.alias("level"), number.alias("number")))
        return F.array(own(low, low), own(high - 1, high))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), ends)))


def replay(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The changes of a slice that brought a book into the first ``k`` or out."""
    rows = rows.sort_values(["seq", "step"])  # a version ends before the next one begins
    places, books, inside, found = [], {}, set(), []
    silent = rows["slice"].iloc[0] > 0  # what stands at the start was reported by the slice before
    steps = list(zip(rows["seq"], rows["at"], rows["step"], rows["place"], rows["id"], strict=True))
    for i, (seq, at, step, place, book) in enumerate(steps):
        where = bisect_left(places, place)
        if step < 0:
            del places[where]
        else:
            insort(places, place)
            books[place] = book
        if i + 1 < len(steps) and steps[i + 1][0] == seq:
            continue
        now = {books[p] for p in places[:k]}
        if not (silent and seq == SNAPSHOT_SEQ):
            found += [(seq, at, b, b in now) for b in now ^ inside]
        inside = now
    out = pd.DataFrame(found, columns=["seq", "at", "id", "entered"])
    return out.assign(list=rows["list"].iloc[0])


def ranking_stays(snapshot: DataFrame, changes: DataFrame, k: int = 10) -> DataFrame:
    """(list, id, entered_seq, entered_at, left_seq, left_at): every unbroken
    stay of a book among the ``k`` best-rated or cheapest ones. The change that
    began it is NULL for those there from the start, the one that ended it for
    those still there. Copies of a change count once."""
    low, high, rows = changes.agg(F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    levels = max(0, rows // SLICE_ROWS).bit_length()
    slices = 1 << levels
    width = ((high or 0) - (low or 0)) // slices + 1
    slice_of = lambda seq: F.floor((F.col(seq) - F.lit(low or 0)) / F.lit(width)).cast("long")
    versions = ranked_versions(snapshot, changes).withColumns({
        "begin": F.when(F.col("seq") == SNAPSHOT_SEQ, -1).otherwise(slice_of("seq")), "end": F.coalesce(slice_of("end_seq"), F.lit(slices))})

    step = lambda here, at_slice, seq, at, n: F.when(here, F.struct(F.col(at_slice).alias("slice"), seq.alias("seq"), at.alias("at"), F.lit(n).alias("step")))
    start, never = F.lit(SNAPSHOT_SEQ).cast("long"), F.lit(None).cast("timestamp")
    ends_here = F.col("end") < slices
    own = versions.select("list", "id", "place", F.inline(F.array_compact(F.array(
        step(F.col("begin") >= 0, "begin", F.col("seq"), F.col("at"), 1), step(ends_here, "end", F.col("end_seq"), F.col("end_at"), -1),
        step(ends_here & (F.col("end") > F.col("begin")), "end", start, never, 1)))))

    whole = versions.withColumns({"first": F.col("begin") + 1, "last": F.col("end") - 1}).where("first <= last")
    groups = whole.select("list", "id", "place", F.inline(_covered("first", "last", levels)))
    best = groups.withColumn("r", F.row_number().over(Window.partitionBy("list", "level", "number").orderBy("place"))).where(F.col("r") <= k)
    size = F.pow(F.lit(2), F.col("level")).cast("long")
    standing = best.select("list", "id", "place", F.explode(F.sequence(F.col("number") * size, (F.col("number") + 1) * size - 1)).alias("slice"),
                           start.alias("seq"), never.alias("at"), F.lit(1).alias("step"))

    moves = own.unionByName(standing).groupBy("list", "slice").applyInPandas(lambda rows: replay(rows, k), "seq long, at timestamp, id long, entered boolean, list string")
    moves = moves.withColumns({"book": F.concat_ws(" ", "list", "id"), "left_seq": F.col("seq"), "left_at": F.col("at")}).checkpoint()
    stays = neighbour_values(moves, "book", "seq", ["left_seq", "left_at"], direction="next", floor=SNAPSHOT_SEQ + 1, stored=changes)
    return stays.where("entered").select("list", "id", F.when(F.col("seq") != SNAPSHOT_SEQ, F.col("seq")).alias("entered_seq"), F.col("at").alias("entered_at"),
                                         F.col("next_left_seq").alias("left_seq"), F.col("next_left_at").alias("left_at"))
