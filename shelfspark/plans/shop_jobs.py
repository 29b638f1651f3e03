"""Jobs that serve the shop and its members: the daily refresh from stored
pages to published rankings, recommendations, and catalogue checks."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import change_log, reading_clubs, shop_checks, swap_rights, swaps
from shelfspark.plans import ingest_jobs, lake_jobs
from shelfspark.session import checkpoint_dir, scratch_path
from shelfspark.sources import lake
from shelfspark.sources.tables import book_changes, book_snapshot, catalogue_pages, member_activity, member_swaps, scraped_books

log = logging.getLogger(__name__)


def refresh_from_pages(spark: SparkSession, pages: DataFrame, lake_root: str, database: ingest_jobs.Database | None = None,
                       warehouse: lake_jobs.Warehouse | None = None) -> tuple[DataFrame, list]:
    """Stored pages to the books table, its raw copy, the processed zone and
    both rankings. A stage that fails stops those after it; each stage replaces
    its own target, so the job can be run again from the start."""
    books = ingest_jobs.ingest_pages(spark, pages, database, f"{lake_root}/quarantine/pages").books
    raw = lake_jobs.replicate_full(books, f"{lake_root}/raw")
    copied = lake.scan_csv(spark, raw, lake_jobs.BOOK_CSV_SCHEMA)
    processed = lake_jobs.write_processed_zone_to(spark, copied, f"{lake_root}/processed/books")
    return lake_jobs.publish_both(processed, lake_root, warehouse)


def shop_to_rankings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh into a fresh lake folder, and both rankings."""
    return lake_jobs.all_published(*refresh_from_pages(spark, catalogue_pages(spark, root), scratch_path(spark, "lake")))


def member_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Up to ``k`` books for every member, once from all swaps and once with
    each member's latest book held out; logs how often the second list has it."""
    checkpoint_dir(spark)
    taken = swaps.member_books(member_swaps(spark, root)).checkpoint()
    stocked = book_snapshot(spark, root).where(F.col("availability") == "In stock").select(F.col("id").alias("book_id"))
    held = swaps.hold_out(taken)
    known = taken.join(held, ["member_id", "book_id"], "left_anti")
    backtest = swaps.recommend(known, stocked, k).checkpoint()
    log.info("held-out books found: %.3f of the members, %.3f by the most taken books",
             swaps.hit_share(backtest, held), swaps.hit_share(swaps.popular_lists(known, stocked, k), held))
    both = swaps.recommend(taken, stocked, k).withColumn("backtest", F.lit(False)).unionByName(backtest.withColumn("backtest", F.lit(True)))
    return both.select("backtest", "member_id", "rank", "book_id")


def category_drift(spark: SparkSession, root: str, t1: dt.datetime | None = None, t2: dt.datetime | None = None) -> DataFrame:
    """How far each category moved between ``t1`` and ``t2``; by default over
    the whole change log."""
    snapshot, changes = book_snapshot(spark, root), book_changes(spark, root)
    first, last = changes.agg(F.min("committed_at"), F.max("committed_at")).first()
    return shop_checks.category_drift(change_log.books_as_of(snapshot, changes, t1 or first), change_log.books_as_of(snapshot, changes, t2 or last))


def stale_book_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every stored price against the shop's latest records."""
    return shop_checks.stale_prices(book_snapshot(spark, root), scraped_books(spark, root))


def stock_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every period in which a book was out of stock."""
    return shop_checks.stock_outages(book_snapshot(spark, root), book_changes(spark, root))


def swap_rights_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every swap, with whether a registered book had paid for it."""
    return swap_rights.swap_rights(member_activity(spark, root))


def member_reading_clubs(spark: SparkSession, root: str) -> DataFrame:
    """Every member who took a book, with the club that reads along."""
    return reading_clubs.reading_clubs(member_activity(spark, root))
