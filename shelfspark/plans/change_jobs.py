"""Jobs over the books snapshot and its captured change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import change_log
from shelfspark.operators import ranking_stays as stays
from shelfspark.operators.catalog import path_exists
from shelfspark.sources.tables import book_changes, book_snapshot


def dedup_change_log(spark: SparkSession, root: str) -> DataFrame:
    return change_log.dedup_changes(book_changes(spark, root))


def merge_into_snapshot(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Merge a change log into the newest snapshot in ``folder`` and return the
    new one, written beside it under the next number. A snapshot counts only
    when it is complete, so a job that stops halfway changes nothing."""
    newest = newest_snapshot(spark, folder)
    target = f"{folder}/{newest + 1}"
    change_log.apply_changes(spark.read.parquet(f"{folder}/{newest}"), changes).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def newest_snapshot(spark: SparkSession, folder: str) -> int:
    """The number of the newest complete snapshot; the first is 0."""
    number = 0
    while path_exists(spark, f"{folder}/{number + 1}/_SUCCESS"):
        number += 1
    return number


def apply_book_changes(spark: SparkSession, root: str) -> DataFrame:
    """The current books table: the change log merged into the snapshot,
    written as the new snapshot in a fresh folder and read back."""
    from shelfspark.session import scratch_path
    target = scratch_path(spark, "books-snapshot")
    change_log.apply_changes(book_snapshot(spark, root), book_changes(spark, root)) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def books_as_of(spark: SparkSession, root: str, t: dt.datetime | None = None) -> DataFrame:
    """The books table at ``t``; by default the middle of the log's span."""
    changes = book_changes(spark, root)
    if t is None:
        from pyspark.sql import functions as F
        lo, hi = changes.agg(F.min("committed_at"), F.max("committed_at")).first()
        t = lo + (hi - lo) / 2 if lo is not None else dt.datetime(1970, 1, 1)
    return change_log.books_as_of(book_snapshot(spark, root), changes, t)


def book_history_versions(spark: SparkSession, root: str) -> DataFrame:
    return change_log.history_versions(book_snapshot(spark, root), book_changes(spark, root))


def change_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return change_log.change_anomalies(book_snapshot(spark, root), book_changes(spark, root))


def price_moves(spark: SparkSession, root: str) -> DataFrame:
    return change_log.price_moves(book_snapshot(spark, root), book_changes(spark, root))


def change_volume_daily(spark: SparkSession, root: str) -> DataFrame:
    return change_log.change_volume_daily(book_changes(spark, root))


def most_changed_books(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return change_log.most_changed_books(book_changes(spark, root), k)


def out_of_order_changes(spark: SparkSession, root: str) -> DataFrame:
    return change_log.out_of_order_changes(book_changes(spark, root))


def approx_hot_books(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    return change_log.hot_books(book_changes(spark, root), share)


def category_price_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily number of priced books and their mean price per category, as
    the snapshot and the change log say the catalogue stood each day."""
    versions = change_log.history_versions(book_snapshot(spark, root), book_changes(spark, root))
    return change_log.category_price_index(versions)


def ranking_stays(spark: SparkSession, root: str) -> DataFrame:
    """When each book entered and left the published rankings, over the whole log."""
    return stays.ranking_stays(book_snapshot(spark, root), book_changes(spark, root))
