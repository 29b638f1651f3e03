"""Jobs over scraper records and the typed books table: typing, validation,
rejection reports, dense ids, price changes between runs and title checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import trim_ws
from shelfspark.operators import ids, quality, titles
from shelfspark.sources.tables import book_snapshot, scraped_books

# Load order of scraped records: when they were taken, then page, then run.
LOAD_ORDER = ["scraped_at", "url", "run_id"]


def scraped_records_typed(spark: SparkSession, root: str) -> DataFrame:
    return quality.typed_records(scraped_books(spark, root))


def scraped_records_split(spark: SparkSession, root: str) -> DataFrame:
    split = quality.split_records(scraped_books(spark, root))
    return split.select("url", "run_id", "scraped_at", "name", "accepted", "reasons")


def required_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.required_value_counts(scraped_books(spark, root))


def rejection_summary(spark: SparkSession, root: str) -> DataFrame:
    return quality.rejection_summary(quality.split_records(scraped_books(spark, root)))


def snapshot_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.snapshot_rule_violations(book_snapshot(spark, root))


def assign_book_ids(spark: SparkSession, root: str) -> DataFrame:
    """Accepted scraped records numbered 1..n in load order."""
    accepted = quality.split_records(scraped_books(spark, root)).where(F.col("accepted"))
    keyed = ids.assign_dense_ids(accepted.select("url", "run_id", "scraped_at"), LOAD_ORDER)
    return keyed.select("id", "url", "run_id", "scraped_at")


def scraped_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pages whose trimmed price text changed from one scrape run to the next.

    Each (url, run) is first reduced to its latest record (ties: greatest
    price text), an aggregate that combines map-side; the window then runs
    over a url's runs only.
    """
    records = scraped_books(spark, root)
    latest = (records.groupBy("url", "run_id")
              .agg(F.max(F.struct("scraped_at", "price")).alias("_last"))
              .select("url", "run_id", trim_ws(F.col("_last.price")).alias("price")))
    w = Window.partitionBy("url").orderBy("run_id")
    with_prev = latest.select(
        "url", "run_id", "price",
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("price").over(w).alias("previous_price"))
    changed = F.col("previous_run_id").isNotNull() & ~F.col("price").eqNullSafe(F.col("previous_price"))
    return with_prev.where(changed).select("url", "previous_run_id", "run_id",
                                           "previous_price", "price")


def duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.duplicate_titles(book_snapshot(spark, root))


def approx_distinct_titles(spark: SparkSession, root: str) -> DataFrame:
    return titles.approx_distinct_titles(scraped_books(spark, root))


def near_duplicate_titles(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return titles.near_duplicate_pairs(book_snapshot(spark, root), threshold)


def title_duplicate_clusters(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    return titles.title_clusters(book_snapshot(spark, root), threshold)
