"""The captured change log of the ``books`` table: de-duplication, merging
into the snapshot, point-in-time views, version history and checks.

Changes carry a commit sequence ``seq``; rows equal in ``seq`` are
redelivered copies. Merging is one grouped aggregate: the snapshot rows
join the log as the oldest event of their id, and ``max_by`` on ``seq``
keeps each id's deciding event. The aggregate combines map-side, so a book
holding a tenth of the log reduces to one row per input partition before
the shuffle, and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import utc_date
from shelfspark.operators.joins import join_on
from shelfspark.operators.overtaking import overtaken_counts
from shelfspark.operators.sequence import neighbour_values

VALUE_COLUMNS = ["name", "category", "stars", "price", "availability"]
BOOK_OUTPUT = ["id", *VALUE_COLUMNS, "updated_at"]
# Sequence given to snapshot rows: older than any captured change.
SNAPSHOT_SEQ = -(2 ** 62)


def dedup_changes(changes: DataFrame) -> DataFrame:
    """One row per seq with its first arrival and the number of copies."""
    cols = ["op", "id", *VALUE_COLUMNS, "committed_at"]
    return (changes.groupBy("seq")
            .agg(*[F.any_value(c).alias(c) for c in cols],
                 F.min("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select("seq", *cols, "arrived_at", "copies"))


def _events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows and changes as one event stream of
    (id, seq, op, values, event_time); snapshot rows have op 'S'."""
    snap = snapshot.select("id", F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"),
                           F.lit("S").alias("op"), *VALUE_COLUMNS,
                           F.col("updated_at").alias("event_time"))
    log = changes.select("id", "seq", "op", *VALUE_COLUMNS,
                         F.col("committed_at").alias("event_time"))
    return snap.unionByName(log)


def all_events(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Snapshot rows and each change once, as events in the order of ``seq``."""
    return _events(snapshot, dedup_changes(changes))


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """The books table after the log: per id the highest seq decides; 'D'
    removes the id, 'I' and 'U' set its row. Copies and arrival order do
    not matter, and applying the same log twice changes nothing."""
    events = _events(snapshot, changes)
    latest = (events.groupBy("id")
              .agg(F.max_by(F.struct("op", *VALUE_COLUMNS, "event_time"), F.col("seq")).alias("e")))
    return (latest.where(F.col("e.op") != "D")
            .select("id", *[F.col(f"e.{c}").alias(c) for c in VALUE_COLUMNS],
                    F.col("e.event_time").alias("updated_at")))


def books_as_of(snapshot: DataFrame, changes: DataFrame, t) -> DataFrame:
    """The books table as it stood at time ``t``: only changes committed at
    or before ``t`` apply. The filter reaches the Parquet scan."""
    return apply_changes(snapshot, changes.where(F.col("committed_at") <= F.lit(t)))


def history_versions(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every book with its validity interval.

    Snapshot rows and 'I'/'U' changes open a version; the id's next event
    (of any kind) closes it. A 'D' opens nothing.
    """
    events = all_events(snapshot, changes)
    with_next = neighbour_values(events, "id", "seq", ["event_time"], direction="next",
                                 floor=SNAPSHOT_SEQ + 1, stored=changes)
    opened = with_next.where(F.col("op") != "D")
    return opened.select(
        "id",
        F.when(F.col("op") != "S", F.col("seq")).alias("seq"),
        F.col("event_time").alias("valid_from"),
        F.col("next_event_time").alias("valid_to"),
        *VALUE_COLUMNS,
        F.col("next_event_time").isNull().alias("is_current"))


def change_anomalies(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Changes that do not fit the table's state when applied in seq order:
    'U' or 'D' of an absent id, 'I' of a present one."""
    events = _events(snapshot.select("id", *VALUE_COLUMNS, "updated_at"),
                     dedup_changes(changes)).select("id", "seq", "op")
    with_prev = neighbour_values(events, "id", "seq", ["op"], direction="previous",
                                 floor=SNAPSHOT_SEQ + 1, stored=changes)
    present = F.col("prev_exists") & F.col("prev_op").isin("S", "I", "U")
    anomaly = (F.when((F.col("op") == "U") & ~present, "update_absent")
               .when((F.col("op") == "D") & ~present, "delete_absent")
               .when((F.col("op") == "I") & present, "insert_present"))
    return (with_prev.where(F.col("op") != "S")
            .select("seq", "id", "op", anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


def price_moves(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Each change of a book's known price, with its size in percent.

    Known prices are the snapshot price and the prices of 'I'/'U' changes,
    NULLs skipped, in seq order."""
    events = (_events(snapshot, dedup_changes(changes).select(
        "seq", "op", "id", *VALUE_COLUMNS, "committed_at"))
              .where((F.col("op") != "D") & F.col("price").isNotNull())
              .select("id", "seq", "op", "price", "event_time"))
    with_prev = neighbour_values(events, "id", "seq", ["price"], direction="previous",
                                 floor=SNAPSHOT_SEQ + 1, stored=changes)
    old, new = F.col("prev_price"), F.col("price")
    return (with_prev.where((F.col("op") != "S") & F.col("prev_exists") & (old != new))
            .select("seq", "id", F.col("event_time").alias("committed_at"),
                    old.alias("old_price"), new.alias("new_price"),
                    F.when(old != 0, (new - old) / old * 100).alias("pct")))


def change_volume_daily(changes: DataFrame) -> DataFrame:
    """Per UTC day of commit and op: distinct changes, redelivered copies,
    late arrivals (first arrival over an hour after commit) and books."""
    per_seq = dedup_changes(changes)
    late = F.col("arrived_at") > F.col("committed_at") + F.expr("INTERVAL 1 HOUR")
    return (per_seq.groupBy(utc_date("committed_at").alias("day"), "op")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum(F.col("copies") - 1).alias("redelivered"),
                 F.count_if(late).alias("late"),
                 F.count_distinct("id").alias("books")))


def most_changed_books(changes: DataFrame, k: int = 20) -> DataFrame:
    """The k books with the most distinct changes, with how many of them
    changed the price relative to the book's previous change. Prices are
    compared for those books only."""
    per_seq = dedup_changes(changes).select("id", "seq", "op", "price", "committed_at")
    top = (per_seq.groupBy("id").agg(F.count(F.lit(1)).alias("changes"), F.max("committed_at").alias("last_committed_at"))
           .orderBy(F.desc("changes"), F.asc("id")).limit(k))
    theirs = per_seq.join(F.broadcast(top.select("id")), "id", "left_semi")  # k rows
    with_prev = neighbour_values(theirs, "id", "seq", ["price"], direction="previous", stored=changes)
    differs = F.when(F.col("prev_exists"), ~F.col("price").eqNullSafe(F.col("prev_price"))) \
        .otherwise(F.col("price").isNotNull())
    moved = with_prev.groupBy("id").agg(F.count_if(F.col("op").isin("U", "I") & differs).alias("price_changes"))
    return top.join(moved, "id").select(
        F.row_number().over(Window.orderBy(F.desc("changes"), F.asc("id"))).cast("int").alias("rank"),
        "id", "changes", "price_changes", "last_committed_at")


def out_of_order_changes(changes: DataFrame) -> DataFrame:
    """Changes that arrived after some later change (higher seq) had arrived,
    with the number of such overtaking changes."""
    per_seq = dedup_changes(changes).select("seq", "id", "op", "committed_at", "arrived_at")
    result = per_seq.join(overtaken_counts(per_seq), on="seq", how="inner")
    return result.select(
        "seq", "id", "op", "committed_at", "arrived_at",
        F.floor((F.unix_micros("arrived_at") - F.unix_micros("committed_at")) / F.lit(1_000_000))
        .cast("long").alias("delay"),
        "overtaken")


def category_price_index(versions: DataFrame) -> DataFrame:
    """Per category and UTC day, the books valid at the end of the day and
    their mean price, from version history rows.

    A version adds its price on the day it opens and removes it on the day
    it closes, so the daily totals are running sums of small per-day
    deltas; versions are never expanded over the days they cover. Days run
    from each category's first to last event, carrying the totals over
    quiet days.
    """
    priced = versions.where(F.col("price").isNotNull())
    opened = priced.select("category", utc_date("valid_from").alias("day"),
                           F.lit(1).alias("dn"), F.col("price").alias("dp"))
    closed = priced.where(F.col("valid_to").isNotNull()).select(
        "category", utc_date("valid_to").alias("day"), F.lit(-1).alias("dn"), (-F.col("price")).alias("dp"))
    deltas = (opened.unionByName(closed).groupBy("category", "day")
              .agg(F.sum("dn").alias("dn"), F.sum("dp").alias("dp")))
    spans = deltas.groupBy("category").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    days = spans.select("category", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = join_on(days, deltas, ["category", "day"], how="left").select(
        "category", "day", F.coalesce("dn", F.lit(0)).alias("dn"),
        F.coalesce("dp", F.lit(0.0)).alias("dp"))
    w = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = filled.select("category", "day", F.sum("dn").over(w).alias("books"),
                           F.sum("dp").over(w).alias("total"))
    return totals.select("category", "day", F.col("books").cast("long").alias("books"),
                         F.when(F.col("books") > 0, F.col("total") / F.col("books")).alias("avg_price"))


def hot_books(changes: DataFrame, share: float = 0.01, max_tracked: int = 100_000) -> DataFrame:
    """Books holding at least ``share`` of all change rows (copies counted),
    with estimated row counts, from one pass and no shuffle of ids.

    ``approx_top_k`` keeps a mergeable frequent-items sketch per partition
    and merges them; with ``max_tracked`` counters its count error is at
    most about 3.5 / max_tracked of all rows. Asking for the top 2 / share
    items is enough to hold every book at or above the share, and the
    threshold is lowered by the error bound so none of them is missed,
    while books under half the share stay out.
    """
    n = changes.count()
    k = max(1, int(2 / share) + 1)
    error = 3.5 / max_tracked * n
    top = changes.agg(F.expr(f"approx_top_k(id, {k}, {int(max_tracked)})").alias("t"))
    items = top.select(F.explode("t").alias("e")).select(
        F.col("e.item").cast("long").alias("id"), F.col("e.count").cast("long").alias("rows"))
    return items.where(F.col("rows") >= F.lit(share * n - error))


DEDUP_CHANGE_LOG_SQL = """
SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(name) AS name,
       any_value(category) AS category, any_value(stars) AS stars, any_value(price) AS price,
       any_value(availability) AS availability, any_value(committed_at) AS committed_at,
       min(arrived_at) AS arrived_at, count(*) AS copies
FROM book_changes GROUP BY seq
"""

APPLY_BOOK_CHANGES_SQL = """
WITH ev AS (
  SELECT id, -4611686018427387904 AS seq, 'S' AS op, name, category, stars, price, availability,
         updated_at AS t FROM book_snapshot
  UNION ALL
  SELECT id, seq, op, name, category, stars, price, availability, committed_at FROM book_changes),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM ev)
SELECT id, name, category, stars, price, availability, t AS updated_at
FROM last WHERE rn = 1 AND op <> 'D'
"""

CHANGE_VOLUME_DAILY_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(committed_at) AS c,
                  min(arrived_at) AS a, count(*) AS copies FROM book_changes GROUP BY seq)
SELECT CAST(c AS DATE) AS day, op, count(*) AS changes, sum(copies - 1) AS redelivered,
       count(*) FILTER (WHERE a > c + INTERVAL 1 HOUR) AS late, count(DISTINCT id) AS books
FROM s GROUP BY 1, 2
"""

PRICE_MOVES_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(price) AS price,
                  any_value(committed_at) AS c FROM book_changes GROUP BY seq),
ev AS (SELECT id, -4611686018427387904 AS seq, 'S' AS op, price, updated_at AS c FROM book_snapshot
       WHERE price IS NOT NULL
       UNION ALL SELECT id, seq, op, price, c FROM s WHERE op <> 'D' AND price IS NOT NULL),
p AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY seq) AS old FROM ev)
SELECT seq, id, c AS committed_at, old AS old_price, price AS new_price,
       CASE WHEN old <> 0 THEN (price - old) / old * 100 END AS pct
FROM p WHERE op <> 'S' AND old IS NOT NULL AND old <> price
"""

CHANGE_ANOMALIES_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id FROM book_changes GROUP BY seq),
ev AS (SELECT id, -4611686018427387904 AS seq, 'S' AS op FROM book_snapshot
       UNION ALL SELECT id, seq, op FROM s),
p AS (SELECT *, lag(op) OVER (PARTITION BY id ORDER BY seq) AS prev FROM ev),
a AS (SELECT seq, id, op,
        CASE WHEN op = 'U' AND coalesce(prev NOT IN ('S','I','U'), true) THEN 'update_absent'
             WHEN op = 'D' AND coalesce(prev NOT IN ('S','I','U'), true) THEN 'delete_absent'
             WHEN op = 'I' AND prev IN ('S','I','U') THEN 'insert_present' END AS anomaly
      FROM p WHERE op <> 'S')
SELECT * FROM a WHERE anomaly IS NOT NULL
"""

MOST_CHANGED_BOOKS_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(price) AS price,
                  any_value(committed_at) AS c FROM book_changes GROUP BY seq),
p AS (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY seq) AS prev,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM s),
g AS (SELECT id, count(*) AS changes,
             count(*) FILTER (WHERE op IN ('U','I') AND
                 CASE WHEN rn > 1 THEN price IS DISTINCT FROM prev ELSE price IS NOT NULL END)
               AS price_changes,
             max(c) AS last_committed_at FROM p GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY changes DESC, id) AS INTEGER) AS rank, id, changes,
       price_changes, last_committed_at
FROM g ORDER BY changes DESC, id LIMIT 20
"""

OUT_OF_ORDER_CHANGES_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(committed_at) AS c,
                  min(arrived_at) AS a FROM book_changes GROUP BY seq),
o AS (SELECT x.seq, count(*) AS overtaken FROM s x JOIN s y ON y.seq > x.seq AND y.a < x.a
      GROUP BY x.seq)
SELECT s.seq, s.id, s.op, s.c AS committed_at, s.a AS arrived_at,
       CAST(floor((epoch_us(s.a) - epoch_us(s.c)) / 1000000) AS BIGINT) AS delay, o.overtaken
FROM s JOIN o ON s.seq = o.seq
"""

BOOK_HISTORY_VERSIONS_SQL = """
WITH s AS (SELECT seq, any_value(op) AS op, any_value(id) AS id, any_value(name) AS name,
                  any_value(category) AS category, any_value(stars) AS stars,
                  any_value(price) AS price, any_value(availability) AS availability,
                  any_value(committed_at) AS t FROM book_changes GROUP BY seq),
ev AS (SELECT id, -4611686018427387904 AS seq, 'S' AS op, name, category, stars, price,
              availability, updated_at AS t FROM book_snapshot
       UNION ALL SELECT id, seq, op, name, category, stars, price, availability, t FROM s),
n AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY seq) AS nt FROM ev)
SELECT id, CASE WHEN op <> 'S' THEN seq END AS seq, t AS valid_from, nt AS valid_to,
       name, category, stars, price, availability, nt IS NULL AS is_current
FROM n WHERE op <> 'D'
"""
