"""Groups of members who take the same books within a short time.

Members are linked when they read enough books together. Two such members also
share one of the books that few others took: whoever must have half of a
member's books has one of the rarer half. Only takers of the same rarer book
are therefore compared, and the crowd around a popular book isn't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.operators.components import connected_components
from shelfspark.session import checkpoint_dir

DAY = 86_400_000_000


def _rarer_books(taken: DataFrame, books: int, share: float) -> DataFrame:
    """(member_id, book_id, at, n) of the takes by which a linked member can be
    found; n is the member's number of books.

    Books are ranked by how many members took them, in steps of a fifth, so a
    member has few steps however many books."""
    owned = taken.select("member_id", "book_id").distinct()
    crowds = owned.groupBy("book_id").agg(F.floor(4 * F.log2(F.count(F.lit(1)))).alias("crowd"))
    steps = owned.join(crowds, "book_id").groupBy("member_id", "crowd").agg(F.count(F.lit(1)).alias("here"))
    member = Window.partitionBy("member_id")
    steps = steps.withColumn("n", F.sum("here").over(member)).withColumn(
        "rarer", F.coalesce(F.sum("here").over(member.orderBy("crowd").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    needed = F.greatest(F.lit(books), F.ceil(F.col("n") * share))
    steps = steps.where(F.col("rarer") <= F.col("n") - needed).select("member_id", "crowd", "n")
    return taken.join(crowds, "book_id").join(steps, ["member_id", "crowd"]).select("member_id", "book_id", "at", "n")


def linked_members(taken: DataFrame, days: int, books: int, share: float) -> DataFrame:
    """(a, b), a < b: members who took at least ``books`` books within ``days``
    of each other, and these are at least ``share`` of the books of both."""
    span = days * DAY
    together = F.abs(F.col("at_a") - F.col("at_b")) <= span
    rare = _rarer_books(taken, books, share).withColumn("period", F.floor(F.col("at") / max(span, 1)))
    side = lambda df, name: df.withColumnsRenamed({"member_id": name, "at": f"at_{name}", "n": f"n_{name}"})
    nearby = side(rare, "a").withColumn("period", F.explode(F.array(*[F.col("period") + d for d in (-1, 0, 1)])))
    alike = (F.col("n_a") * share <= F.col("n_b")) & (F.col("n_b") * share <= F.col("n_a"))
    pairs = nearby.join(side(rare, "b"), ["book_id", "period"]).where((F.col("a") < F.col("b")) & together & alike).select("a", "b", "n_a", "n_b").distinct()
    read = pairs.join(side(taken, "a"), "a").join(side(taken, "b"), ["b", "book_id"]).where(together)
    read = read.groupBy("a", "b", "n_a", "n_b").agg(F.count_distinct("book_id").alias("read"))
    return read.where((F.col("read") >= books) & (F.col("read") >= F.greatest("n_a", "n_b") * share)).select("a", "b")


def reading_clubs(activity: DataFrame, days: int = 7, books: int = 4, share: float = 0.5) -> DataFrame:
    """(member_id, club_id, club_size) of every member who took a book.

    A club is a connected group of linked members, named by its smallest id; a
    member without links has NULL and 1. Swaps and purchases are takes; copies
    of an action and repeated takes of a book count once."""
    checkpoint_dir(activity.sparkSession)
    taken = activity.where(F.col("kind").isin("swap", "buy")).select("member_id", "book_id", F.unix_micros("done_at").alias("at")).distinct().checkpoint()
    clubs = connected_components(linked_members(taken, days, books, share), "a", "b").select(F.col("node").alias("member_id"), F.col("component").alias("club_id"))
    sizes = clubs.groupBy("club_id").agg(F.count(F.lit(1)).alias("club_size"))
    return taken.select("member_id").distinct().join(clubs.join(sizes, "club_id"), "member_id", "left").select(
        "member_id", "club_id", F.coalesce("club_size", F.lit(1)).cast("long").alias("club_size"))
