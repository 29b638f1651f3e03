"""Streaming and incremental jobs over the page store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import pages as P
from shelfspark.operators.catalog import path_exists
from shelfspark.session import scratch_path
from shelfspark.sources.tables import catalogue_pages
from shelfspark.streaming.book_streams import keep_window_counts, window_counts
from shelfspark.streaming.tables import LatestRows, run_available, stream_table

RECORD_COLUMNS = ["url", "fetched_at", "name", "category", "stars", "price", "availability"]
# Among fetches of one URL at the same time, the greatest fields win, so the
# choice does not depend on arrival order.
RECORD_ORDER = ["fetched_at", "name", "category", "stars", "price", "availability"]


def records_target(path: str) -> LatestRows:
    """The latest record of each detail page."""
    return LatestRows(path, "url STRING, fetched_at TIMESTAMP, name STRING, category STRING, stars STRING, "
                            "price STRING, availability STRING", ("url",), tuple(RECORD_ORDER))


def detail_records(pages: DataFrame) -> DataFrame:
    """Extracted records of the usable detail-page fetches among ``pages``."""
    return P.book_fields(pages).select(*RECORD_COLUMNS)


def keep_latest_records(spark: SparkSession, pages_stream: DataFrame, target: str,
                        checkpoint: str) -> None:
    """Extract records from pages as they arrive and keep the latest record
    per detail URL; a fetch arriving late with an earlier time does not
    replace a newer one."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        records_target(target).add(spark, detail_records(batch), batch_id)

    run_available(pages_stream.writeStream.foreachBatch(on_batch), checkpoint)


def stream_catalogue_pages(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "pages-stream")
    keep_latest_records(spark, stream_table(spark, root, "catalogue_pages"),
                        f"{base}/records", f"{base}/_checkpoint")
    return records_target(f"{base}/records").read(spark).select(*RECORD_COLUMNS)


def hourly_fetch_errors(pages_stream: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Fetches and failed fetches (status 400 or more) per UTC hour."""
    return (pages_stream.withWatermark("fetched_at", lateness)
            .groupBy(F.window("fetched_at", "1 hour"))
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_if(F.col("status") >= 400).alias("failed"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "fetches", "failed"))


def fetch_errors_target(path: str) -> LatestRows:
    return window_counts(path, "window_start TIMESTAMP, window_end TIMESTAMP, fetches BIGINT, failed BIGINT", ("window_start",))


def stream_fetch_errors_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "fetch-errors")
    target = fetch_errors_target(f"{base}/counts")
    keep_window_counts(spark, hourly_fetch_errors(stream_table(spark, root, "catalogue_pages")), target, f"{base}/_checkpoint")
    return target.read(spark).select("window_start", "window_end", "fetches", "failed")


# ------------------------------------------------------- incremental ingest

def _mark_path(target: str) -> str:
    return f"{target.rstrip('/')}/_ingest_mark"


def last_mark(spark: SparkSession, target: str):
    """The highest fetch time processed by earlier runs, or None."""
    path = _mark_path(target)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.parquet(path).agg(F.max("mark")).first()[0]


def incremental_ingest(spark: SparkSession, pages: DataFrame, target: str,
                       until: dt.datetime | None = None) -> None:
    """One scheduled run: process the fetches newer than the last run's
    mark (and not after ``until``), upsert their records by URL, then store
    the new mark. The mark is written only after the upsert committed, and
    the upsert keeps the latest fetch per URL, so a run that stopped
    midway can simply be run again."""
    mark = last_mark(spark, target)
    new = pages
    if mark is not None:
        new = new.where(F.col("fetched_at") > F.lit(mark))
    if until is not None:
        new = new.where(F.col("fetched_at") <= F.lit(until))
    top, number = new.agg(F.max("fetched_at"), F.unix_micros(F.max("fetched_at"))).first()
    if top is None:
        return
    # The run's batch number follows from its latest fetch, so a repeated run replaces its own rows.
    records_target(f"{target.rstrip('/')}/records").add(spark, detail_records(new), number)
    spark.createDataFrame([(top,)], "mark TIMESTAMP").write.mode("overwrite") \
        .parquet(_mark_path(target))


def catalogue_incremental_ingest(spark: SparkSession, root: str, runs: int = 3) -> DataFrame:
    """Ingest the page store in ``runs`` scheduled runs, each seeing the
    fetches up to a later time, and return the target."""
    pages = catalogue_pages(spark, root)
    target = scratch_path(spark, "incremental-ingest")
    lo, hi = pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    for i in range(1, runs + 1):
        until = None if i == runs else lo + (hi - lo) * i / runs
        incremental_ingest(spark, pages, target, until)
    return records_target(f"{target}/records").read(spark).select(*RECORD_COLUMNS)
