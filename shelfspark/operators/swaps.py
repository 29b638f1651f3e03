"""Books for members of the swap site, from what members took.

Two books belong together when members took them close to each other in their
history. Each swap is paired with the few before it, so a reading club with
thousands of swaps makes pairs in proportion to them. A member's candidates
are the closest books of those they took, scored by how often and how
exclusively they go together; books taken by most members fill short lists.

Both steps make many rows from each swap. What they are made from travels as
arrays of small numbers, and is spread out only where the rows are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.ids import assign_dense_ids
from shelfspark.operators.layout import target_partitions
from shelfspark.session import checkpoint_dir

#: Earlier swaps of a member that each swap is paired with.
HISTORY = 15
#: Closest books kept for each book.
NEIGHBOURS = 50
#: Added to a book's number of members, so that rarely taken books don't lead.
DAMPING = 5
#: Rows that a task adds up, about; a member or book with more has them in one task.
TASK_ROWS = 4_000_000


def member_books(swaps: DataFrame) -> DataFrame:
    """(member_id, book_id, first_at, rating): the books that each member took,
    with the first swap's time and the best known rating."""
    once = swaps.dropDuplicates(["swap_id"])
    return once.groupBy("member_id", "book_id").agg(
        F.min("swapped_at").alias("first_at"), F.max(F.when(F.col("rating") > 0, F.col("rating"))).alias("rating"))


def hold_out(taken: DataFrame) -> DataFrame:
    """(member_id, book_id): of each member with five or more books, the one
    taken last (ties: the highest id)."""
    last = taken.groupBy("member_id").agg(F.max(F.struct("first_at", "book_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    return last.where("n >= 5").select("member_id", "last.book_id")


def _halves(book: str) -> tuple[Column, Column]:
    """A book id as two 32-bit numbers; the upper ones are mostly zero and take no room."""
    return F.shiftright(book, 32).cast("int").alias("high"), (F.col(book).bitwiseAND(0xFFFFFFFF) - (1 << 31)).cast("int").alias("low")


def _whole() -> Column:
    return F.shiftleft(F.col("high").cast("long"), 32) + F.col("low") + (1 << 31)


def _closeness() -> Column:
    return F.col("together") / F.sqrt((F.col("members_a").cast("long") + DAMPING) * (F.col("members_b").cast("long") + DAMPING))


def closest_books(taken: DataFrame, stocked: DataFrame, members: DataFrame, swaps: int) -> DataFrame:
    """(a, members_a) of every book with stocked ones near it in some history, and
    the arrays high, low, members_b and together of its ``NEIGHBOURS`` closest."""
    known = taken.join(members, "book_id").join(stocked.select("book_id", F.lit(True).alias("stocked")).distinct(), "book_id", "left")
    known = known.select("member_id", "first_at", "book_id", "stocked", F.col("members").cast("int").alias("members"), *_halves("book_id"))
    around = Window.partitionBy("member_id").orderBy("first_at", "book_id").rowsBetween(-HISTORY, HISTORY)
    listed = lambda column: F.collect_list(F.when(F.col("stocked"), F.col(column))).over(around)
    rows = known.select(F.col("book_id").alias("a"), F.col("members").alias("members_a"),
                        listed("high").alias("high"), listed("low").alias("low"), listed("members").alias("members_b"))
    rows = rows.repartition(max(target_partitions(taken), 2 * HISTORY * swaps // TASK_ROWS), "a")
    pairs = rows.select("a", "members_a", F.inline(F.arrays_zip("high", "low", "members_b"))).select("a", "members_a", "members_b", _whole().alias("b"))
    both = pairs.where(F.col("a") != F.col("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).cast("int").alias("together"), F.max("members_a").alias("members_a"), F.max("members_b").alias("members_b"))
    near = both.withColumn("r", F.row_number().over(Window.partitionBy("a").orderBy(_closeness().desc(), "b"))).where(F.col("r") <= NEIGHBOURS)
    return near.select("a", "members_a", "members_b", "together", *_halves("b")).groupBy("a").agg(
        F.max("members_a").alias("members_a"), *[F.collect_list(c).alias(c) for c in ("high", "low", "members_b", "together")])


def recommend(taken: DataFrame, stocked: DataFrame, k: int) -> DataFrame:
    """(member_id, rank, book_id): up to ``k`` stocked books that a member
    hasn't taken, best first."""
    checkpoint_dir(taken.sparkSession)
    swaps = taken.count()
    members = taken.groupBy("book_id").agg(F.count(F.lit(1)).alias("members"))
    liked = F.coalesce(F.col("rating"), F.lit(3)) / 3
    lists = taken.select("member_id", F.col("book_id").alias("a"), liked.alias("liked"), *[c.alias(f"own_{i}") for i, c in enumerate(_halves("book_id"))]).join(
        closest_books(taken, stocked, members, swaps), "a", "left")
    # The member's own book goes last in each list, together with nothing: that marks it as taken.
    own = {"high": F.col("own_0"), "low": F.col("own_1"), "members_b": F.lit(0), "together": F.lit(0)}
    lists = lists.select("member_id", "liked", F.coalesce("members_a", F.lit(0)).alias("members_a"),
                         *[F.concat(F.coalesce(c, F.array().cast("array<int>")), F.array(last)).alias(c) for c, last in own.items()])
    lists = lists.repartition(max(target_partitions(taken), NEIGHBOURS * swaps // TASK_ROWS), "member_id")
    found = (lists.select("member_id", "liked", "members_a", F.inline(F.arrays_zip(*own)))
             .select("member_id", _whole().alias("book_id"), "together", (_closeness() * F.col("liked")).alias("score"))
             .groupBy("member_id", "book_id").agg(F.sum("score").alias("score"), F.min("together").alias("together")).where("together > 0"))
    best = found.withColumn("r", F.row_number().over(Window.partitionBy("member_id").orderBy(F.desc("score"), "book_id"))).where(F.col("r") <= k)
    return _filled(best.select("member_id", "book_id", F.col("r").alias("place")).checkpoint(), taken, stocked, members, k)


def _filled(best: DataFrame, taken: DataFrame, stocked: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Complete lists of fewer than ``k`` books by the most taken stocked ones.

    A member with n books lacks at most n of the first n + k, so that many
    suffice."""
    counted = stocked.join(members, "book_id", "left").select("book_id", (-F.coalesce("members", F.lit(0))).alias("fewest"))
    popular = assign_dense_ids(counted, ["fewest", "book_id"], "place").select("book_id", "place")
    short = (taken.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
             .join(best.groupBy("member_id").agg(F.count(F.lit(1)).alias("have")), "member_id", "left")
             .where(F.coalesce("have", F.lit(0)) < k)
             .select("member_id", F.explode(F.sequence(F.lit(1), (F.col("n") + F.coalesce("have", F.lit(0)) + k).cast("int"))).alias("place")))
    more = (short.join(popular, "place").join(taken, ["member_id", "book_id"], "left_anti").join(best, ["member_id", "book_id"], "left_anti")
            .select("member_id", "book_id", (F.col("place") + k).alias("place")))
    order = Window.partitionBy("member_id").orderBy("place")
    return (best.unionByName(more).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("member_id", F.col("rank").cast("int").alias("rank"), "book_id"))


def hit_share(lists: DataFrame, held: DataFrame) -> float:
    """Share of the members with a held-out book whose list has that book."""
    found = held.join(lists, ["member_id", "book_id"], "left").agg(F.avg(F.col("rank").isNotNull().cast("double"))).first()[0]
    return float(found or 0.0)


def popular_lists(taken: DataFrame, stocked: DataFrame, k: int) -> DataFrame:
    """The plain alternative: for every member the ``k`` most taken books."""
    members = taken.groupBy("book_id").agg(F.count(F.lit(1)).alias("members"))
    nothing = taken.limit(0).select("member_id", "book_id", F.lit(0).alias("place"))
    return _filled(nothing, taken, stocked, members, k)
