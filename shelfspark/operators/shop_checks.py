"""Checks of the catalogue for restocking, pricing and review: when books were
out of stock, which stored prices are outdated, and how categories moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.rating import stars_strict
from shelfspark.functions.text import parse_plain_decimal, title_key
from shelfspark.operators.change_log import SNAPSHOT_SEQ, all_events
from shelfspark.operators.joins import join_on
from shelfspark.operators.sequence import neighbour_values


def stock_outages(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every period in which a book could not be had.

    Only the events at which a book goes out of stock, comes back or is deleted
    matter. In a book's order they take turns, so an outage's end is simply the
    next of them."""
    state = (F.when(F.col("op") == "D", "delete").when(F.col("availability").eqNullSafe(F.lit("In stock")), "restock").otherwise("out"))
    events = all_events(snapshot, changes).select("id", "seq", "event_time", state.alias("state"))
    events = neighbour_values(events, "id", "seq", ["state"], floor=SNAPSHOT_SEQ + 1, stored=changes)
    was_out = F.coalesce(F.col("prev_state") == "out", F.lit(False))
    turns = events.where((F.col("state") == "out") != was_out).select("id", "seq", "event_time", "state")
    ends = neighbour_values(turns, "id", "seq", ["event_time", "state"], direction="next", floor=SNAPSHOT_SEQ + 1, stored=changes)
    micros = F.unix_micros("next_event_time") - F.unix_micros("event_time")
    return ends.where(F.col("state") == "out").select(
        "id", F.when(F.col("seq") != SNAPSHOT_SEQ, F.col("seq")).alias("seq"), F.col("event_time").alias("started_at"),
        F.col("next_event_time").alias("ended_at"), F.col("next_state").alias("ended_by"),
        F.floor(micros / 1_000_000).cast("long").alias("seconds"))


def stale_prices(books: DataFrame, records: DataFrame) -> DataFrame:
    """Each book's stored price beside the prices that the shop's latest records
    give for its title."""
    latest = records.groupBy("url").agg(F.max("scraped_at").alias("scraped_at"))
    current = records.join(latest, ["url", "scraped_at"], "left_semi").select(title_key("name").alias("key"), parse_plain_decimal("price").alias("p"))
    prices = (current.where(F.col("key").isNotNull() & F.col("p").isNotNull()).groupBy("key")
              .agg(F.array_sort(F.collect_set("p")).alias("shop_prices")))
    listed = books.select("id", "price", title_key("name").alias("key")).join(prices, "key", "left").select(
        "id", "price", F.coalesce("shop_prices", F.array().cast("array<double>")).alias("shop_prices"))
    known = F.coalesce(F.array_contains("shop_prices", F.col("price")), F.lit(False))
    return listed.withColumn("status", F.when(F.size("shop_prices") == 0, "unlisted").when(known, "current").otherwise("stale"))


def category_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each category's prices and ratings moved between two states of
    the books table.

    Prices are compared by the largest gap between their cumulative shares,
    ratings by half the sum of the differences between their shares. Both are 1
    when only one state has anything to compare, and 0 when neither has."""
    rows = before.select("category", "price", "stars", F.lit(1).alias("old")).unionByName(
        after.select("category", "price", "stars", F.lit(0).alias("old")))
    old, new = F.sum("old").alias("old"), F.sum(1 - F.col("old")).alias("new")
    mean = lambda flag: F.avg(F.when(F.col("old") == flag, F.col("price")))
    sizes = rows.groupBy("category").agg(old, new, mean(1).alias("avg_price_before"), mean(0).alias("avg_price_after"))
    whole = Window.partitionBy("category")
    upto = whole.orderBy("price")

    def drift(parts: DataFrame, value) -> DataFrame:
        totals = parts.withColumn("all_old", F.sum("old").over(whole)).withColumn("all_new", F.sum("new").over(whole))
        return totals.groupBy("category").agg(F.when((F.max("all_old") == 0) | (F.max("all_new") == 0), 1.0).otherwise(value).alias("drift"))

    gap = lambda o, n: F.abs(F.try_divide(o, F.col("all_old")) - F.try_divide(n, F.col("all_new")))
    by_price = rows.where(F.col("price").isNotNull()).groupBy("category", "price").agg(old, new)
    by_price = by_price.withColumn("old_upto", F.sum("old").over(upto)).withColumn("new_upto", F.sum("new").over(upto))
    prices = drift(by_price, F.max(gap(F.col("old_upto"), F.col("new_upto")))).withColumnRenamed("drift", "price_drift")
    by_rating = rows.groupBy("category", stars_strict("stars").alias("rating")).agg(old, new)
    ratings = drift(by_rating, F.sum(gap(F.col("old"), F.col("new"))) / 2).withColumnRenamed("drift", "rating_drift")
    found = join_on(join_on(sizes, prices, ["category"], "left"), ratings, ["category"], "left")
    price_drift = F.coalesce("price_drift", F.lit(0.0))
    return found.select("category", F.col("old").alias("books_before"), F.col("new").alias("books_after"), "avg_price_before", "avg_price_after",
                        price_drift.alias("price_drift"), "rating_drift", F.greatest(price_drift, "rating_drift").alias("drift"))


STOCK_OUTAGES_SQL = """
WITH log AS (SELECT DISTINCT ON (seq) * FROM book_changes),
e AS (
  SELECT id, NULL::BIGINT AS seq, -1 AS o, updated_at AS t, 'S' AS op, availability FROM book_snapshot
  UNION ALL SELECT id, seq, seq, committed_at, op, availability FROM log),
s AS (SELECT *, CASE WHEN op = 'D' THEN 'delete' WHEN availability = 'In stock' THEN 'restock' ELSE 'out' END AS state FROM e),
p AS (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY o) AS before FROM s)
SELECT id, seq, t AS started_at, x.ended_at, x.ended_by, CAST(floor(epoch_us(x.ended_at - t) / 1000000) AS BIGINT) AS seconds
FROM p LEFT JOIN LATERAL (
  SELECT n.t AS ended_at, n.state AS ended_by FROM s n WHERE n.id = p.id AND n.o > p.o AND n.state <> 'out' ORDER BY n.o LIMIT 1) x ON true
WHERE state = 'out' AND before IS DISTINCT FROM 'out'
"""

CATEGORY_DRIFT_SQL = """
WITH span AS (SELECT min(committed_at) AS t1, max(committed_at) AS t2 FROM book_changes),
e AS (
  SELECT id, -1 AS seq, 'S' AS op, category, stars, price, NULL::TIMESTAMP AS t FROM book_snapshot
  UNION ALL SELECT id, seq, op, category, stars, price, committed_at FROM book_changes),
b AS (
  SELECT w.old, id, arg_max(struct_pack(op, category, stars, price), seq) AS r
  FROM e, span, (VALUES (true), (false)) w(old) WHERE t IS NULL OR t <= CASE WHEN w.old THEN t1 ELSE t2 END GROUP BY ALL),
s AS (
  SELECT old, r.category AS category, r.price AS price,
         CASE r.stars WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3 WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 ELSE 0 END AS stars
  FROM b WHERE r.op <> 'D'),
c AS (
  SELECT category, count(*) FILTER (old) AS books_before, count(*) FILTER (NOT old) AS books_after,
         avg(price) FILTER (old) AS avg_price_before, avg(price) FILTER (NOT old) AS avg_price_after,
         count(price) FILTER (old) AS po, count(price) FILTER (NOT old) AS pn FROM s GROUP BY category),
p AS (
  SELECT c.category, max(abs(
    (SELECT count(*) FROM s WHERE s.category IS NOT DISTINCT FROM c.category AND old AND price <= v.price) / c.po
    - (SELECT count(*) FROM s WHERE s.category IS NOT DISTINCT FROM c.category AND NOT old AND price <= v.price) / c.pn)) AS d
  FROM c JOIN (SELECT DISTINCT category, price FROM s WHERE price IS NOT NULL) v ON v.category IS NOT DISTINCT FROM c.category
  WHERE c.po > 0 AND c.pn > 0 GROUP BY c.category),
r AS (
  SELECT c.category, sum(abs(
    (SELECT count(*) FROM s WHERE s.category IS NOT DISTINCT FROM c.category AND old AND stars = k.k) / c.books_before
    - (SELECT count(*) FROM s WHERE s.category IS NOT DISTINCT FROM c.category AND NOT old AND stars = k.k) / c.books_after)) / 2 AS d
  FROM c, range(6) k(k) WHERE c.books_before > 0 AND c.books_after > 0 GROUP BY c.category),
f AS (
  SELECT c.*, CASE WHEN po = 0 AND pn = 0 THEN 0 WHEN po = 0 OR pn = 0 THEN 1 ELSE p.d END AS price_drift,
         CASE WHEN books_before = 0 OR books_after = 0 THEN 1 ELSE r.d END AS rating_drift
  FROM c LEFT JOIN p ON p.category IS NOT DISTINCT FROM c.category LEFT JOIN r ON r.category IS NOT DISTINCT FROM c.category)
SELECT category, books_before, books_after, avg_price_before, avg_price_after, price_drift, rating_drift, greatest(price_drift, rating_drift) AS drift FROM f
"""
