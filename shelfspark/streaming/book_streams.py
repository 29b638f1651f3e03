"""Streaming jobs over the change log and the scraper records.

Every job reads its input with Structured Streaming and keeps its progress
in a checkpoint folder, so it can be stopped and restarted at any point:
a restart resumes after the last committed micro-batch, and a micro-batch
that was cut short is replayed. The sinks are written so that a replay
leaves the same result (keyed upserts, or per-batch folders replaced as a
whole).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import quality, rankings
from shelfspark.operators.change_log import SNAPSHOT_SEQ, VALUE_COLUMNS
from shelfspark.operators.sequence import neighbour_values
from shelfspark.session import scratch_path
from shelfspark.sources.tables import book_snapshot
from shelfspark.streaming.tables import LatestRows, run_available, stream_table

BOOK_COLUMNS = ["id", *VALUE_COLUMNS, "updated_at"]


# ------------------------------------------------------ current books table

def _as_events(changes: DataFrame) -> DataFrame:
    return changes.select("id", "seq", "op", *VALUE_COLUMNS,
                          F.col("committed_at").alias("updated_at"))


def books_target(path: str) -> LatestRows:
    """The maintained table: per id the change with the highest seq, deletes
    included, so a late, lower seq cannot bring a row back."""
    return LatestRows(path, "id BIGINT, seq BIGINT, op STRING, name STRING, category STRING, stars STRING, "
                            "price DOUBLE, availability STRING, updated_at TIMESTAMP", ("id",), ("seq",))


def current_books(spark: SparkSession, target: str) -> DataFrame:
    return books_target(target).read(spark).where(F.col("op") != "D").select(*BOOK_COLUMNS)


def maintain_books(spark: SparkSession, snapshot: DataFrame, changes_stream: DataFrame,
                   target: str, checkpoint: str, publish_top_liked: str | None = None) -> None:
    """Keep ``target`` current from the change stream, starting from the
    snapshot; with ``publish_top_liked`` also replace the published top-10
    list after every micro-batch."""
    books = books_target(target)
    if not books.exists(spark):
        books.add(spark, snapshot.select("id", F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"),
                                         F.lit("S").alias("op"), *VALUE_COLUMNS, "updated_at"), -1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        books.add(spark, _as_events(batch), batch_id)
        if publish_top_liked:
            (rankings.top_liked(current_books(spark, target))
             .write.mode("overwrite").parquet(publish_top_liked))

    run_available(changes_stream.writeStream.foreachBatch(on_batch), checkpoint)


def stream_book_changes(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "books-stream")
    snapshot = book_snapshot(spark, root)
    maintain_books(spark, snapshot, stream_table(spark, root, "book_changes"),
                   f"{base}/books", f"{base}/_checkpoint")
    return current_books(spark, f"{base}/books")


def stream_top_liked(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "top-liked-stream")
    snapshot = book_snapshot(spark, root)
    published = f"{base}/curated/top10_liked_books"
    maintain_books(spark, snapshot, stream_table(spark, root, "book_changes"),
                   f"{base}/books", f"{base}/_checkpoint", publish_top_liked=published)
    return spark.read.parquet(published)


# ------------------------------------------------------------ hourly counts

def hourly_change_counts(changes_stream: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Distinct changes per UTC hour of commit and op. Copies are dropped
    while their seq is within the watermark, and the state of an hour is
    released once the watermark passes it."""
    deduped = (changes_stream.withWatermark("committed_at", lateness)
               .dropDuplicatesWithinWatermark(["seq"]))
    return (deduped.groupBy(F.window("committed_at", "1 hour"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "op", "changes"))


def window_counts(path: str, schema: str, keys: tuple[str, ...]) -> LatestRows:
    """The latest count of each window; ``schema`` declares the counts' columns."""
    return LatestRows(path, f"{schema}, emitted BIGINT", keys, ("emitted",))


def keep_window_counts(spark: SparkSession, counts_stream: DataFrame, target: LatestRows, checkpoint: str) -> None:
    """Store each window's latest count: an update-mode stream emits the
    running count of every changed window; the target keeps the newest."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        target.add(spark, batch.withColumn("emitted", F.lit(batch_id).cast("long")), batch_id)

    run_available(counts_stream.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)


def change_counts_target(path: str) -> LatestRows:
    return window_counts(path, "window_start TIMESTAMP, window_end TIMESTAMP, op STRING, changes BIGINT", ("window_start", "op"))


def stream_change_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "change-counts")
    target = change_counts_target(f"{base}/counts")
    keep_window_counts(spark, hourly_change_counts(stream_table(spark, root, "book_changes")), target, f"{base}/_checkpoint")
    return target.read(spark).select("window_start", "window_end", "op", "changes")


# ------------------------------------------------------------- price alerts

KNOWN_COLUMNS = ["id", "seq", "price", "committed_at"]
KNOWN_SCHEMA = "id BIGINT, seq BIGINT, price DOUBLE, committed_at TIMESTAMP"
ALERT_COLUMNS = ["seq", "id", "committed_at", "old_price", "new_price", "pct"]


def price_tables(base: str) -> tuple[LatestRows, LatestRows, LatestRows]:
    """Each book's latest known price, every known price, and the latest
    judgement of every price: an alert, or no percentage where it is none."""
    return (LatestRows(f"{base}/last", KNOWN_SCHEMA, ("id",), ("seq",)),
            LatestRows(f"{base}/known", KNOWN_SCHEMA, ("id", "seq"), ("committed_at", "price")),
            LatestRows(f"{base}/alerts", "id BIGINT, seq BIGINT, committed_at TIMESTAMP, old_price DOUBLE, "
                                         "new_price DOUBLE, pct DOUBLE, judged BIGINT", ("id", "seq"), ("judged",)))


def alert_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: str, threshold: float) -> None:
    """Raise the alerts of one micro-batch of changes.

    A new price makes a move of its own and alters the move of the price after
    it, so both are judged and added; earlier judgements of them are outdated
    by that. The price before a new one is the book's latest known price when
    the new ones all follow it (the usual, in-order case); all known prices are
    read only for books with a late or redelivered change.
    """
    last, known, alerts = price_tables(base)
    events = (batch.where(F.col("op").isin("I", "U") & F.col("price").isNotNull())
              .groupBy("seq").agg(*[F.any_value(c).alias(c) for c in ["id", "price", "committed_at"]])
              .select(*KNOWN_COLUMNS)).checkpoint(eager=True)
    if events.isEmpty():
        return
    before = last.read(spark).join(events.select("id").distinct(), "id", "left_semi").select(*KNOWN_COLUMNS).checkpoint(eager=True)
    first = events.groupBy("id").agg(F.min("seq").alias("first"))
    late = before.join(first, "id").where(F.col("seq") >= F.col("first")).select("id", "first").checkpoint(eager=True)
    rows = before.join(late, "id", "left_anti")
    if not late.isEmpty():
        stored = known.read(spark).join(late, "id").join(events.select("id", "seq"), ["id", "seq"], "left_anti")
        tail = stored.where(F.col("seq") > F.col("first")).select(*KNOWN_COLUMNS)
        previous = (stored.where(F.col("seq") < F.col("first")).groupBy("id")
                    .agg(F.max_by(F.struct(*KNOWN_COLUMNS), "seq").alias("p")).select("p.*"))
        rows = rows.unionByName(tail).unionByName(previous)
    rows = rows.withColumn("new", F.lit(False)).unionByName(events.withColumn("new", F.lit(True)))
    moves = neighbour_values(rows, "id", "seq", ["price", "new"], floor=SNAPSHOT_SEQ + 1).where("new OR coalesce(prev_new, false)")
    pct = F.when(F.col("prev_exists") & (F.col("prev_price") != 0) & (F.col("prev_price") != F.col("price")),
                 (F.col("price") - F.col("prev_price")) / F.col("prev_price") * 100)
    judged = moves.select("id", "seq", "committed_at", F.col("prev_price").alias("old_price"), F.col("price").alias("new_price"),
                          F.when(F.abs(pct) >= F.lit(float(threshold)), pct).alias("pct"), F.lit(batch_id).cast("long").alias("judged"))
    alerts.add(spark, judged, batch_id)
    known.add(spark, events, batch_id)
    last.add(spark, events, batch_id)


def raise_price_alerts(spark: SparkSession, snapshot: DataFrame, changes_stream: DataFrame,
                       base: str, checkpoint: str, threshold: float = 20.0) -> None:
    """Keep the alerts equal to the large price moves of the change log consumed
    so far, whatever the arrival order and redelivery."""
    last, known, _ = price_tables(base)
    if not last.exists(spark):
        rows = (snapshot.where(F.col("price").isNotNull())
                .select("id", F.lit(SNAPSHOT_SEQ).cast("long").alias("seq"), "price",
                        F.col("updated_at").alias("committed_at")))
        known.add(spark, rows, -1)
        last.add(spark, rows, -1)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        alert_batch(spark, batch, batch_id, base, threshold)

    run_available(changes_stream.writeStream.foreachBatch(on_batch), checkpoint)


def read_alerts(spark: SparkSession, base: str) -> DataFrame:
    """The alerts raised so far; none before the first."""
    return price_tables(base)[2].read(spark).where(F.col("pct").isNotNull()).select(*ALERT_COLUMNS)


def stream_price_alerts(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    base = scratch_path(spark, "price-alerts")
    snapshot = book_snapshot(spark, root)
    raise_price_alerts(spark, snapshot, stream_table(spark, root, "book_changes"),
                       base, f"{base}/_checkpoint", threshold)
    return read_alerts(spark, base)


# ------------------------------------------------------ scraped quarantine

def quarantine_records(spark: SparkSession, records_stream: DataFrame, out: str,
                       checkpoint: str) -> None:
    """Judge each scraped record as it arrives; accepted rows go to
    ``<out>/accepted``, rejected rows with their reasons to
    ``<out>/quarantine``. Each micro-batch writes its own folder and a
    replay replaces it, so no row is lost or written twice."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        judged = quality.split_records(batch).select(
            "url", "run_id", "scraped_at", "name", "category", "stars", "price", "availability",
            "accepted", "reasons").persist()
        for name, cond in (("accepted", F.col("accepted")), ("quarantine", ~F.col("accepted"))):
            judged.where(cond).write.mode("overwrite").parquet(f"{out}/{name}/batch={batch_id}")
        judged.unpersist()

    run_available(records_stream.writeStream.foreachBatch(on_batch), checkpoint)


def stream_scraped_quarantine(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "scraped-quarantine")
    quarantine_records(spark, stream_table(spark, root, "scraped_books"), base, f"{base}/_checkpoint")
    cols = ["url", "run_id", "scraped_at", "name", "accepted", "reasons"]
    parts = [spark.read.parquet(f"{base}/{n}").select(*cols) for n in ("accepted", "quarantine")]
    return parts[0].unionByName(parts[1])
