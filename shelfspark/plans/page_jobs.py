"""Jobs over the page store of stored shop fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import pages as P
from shelfspark.sources.tables import catalogue_pages


def extract_listing_links(spark: SparkSession, root: str) -> DataFrame:
    return P.listing_links(catalogue_pages(spark, root)).select("page_no", "pos", "url")


def extract_book_fields(spark: SparkSession, root: str) -> DataFrame:
    return P.book_fields(catalogue_pages(spark, root))


def link_page_lookup(spark: SparkSession, root: str) -> DataFrame:
    return P.link_page_lookup(catalogue_pages(spark, root)).drop("listing_fetched_at")


def missing_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_detail_pages(catalogue_pages(spark, root))


def orphan_detail_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.orphan_detail_pages(catalogue_pages(spark, root))


def latest_page_fetch(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_page_fetch(catalogue_pages(spark, root))


def fetch_status_daily(spark: SparkSession, root: str) -> DataFrame:
    return P.fetch_status_daily(catalogue_pages(spark, root))


def page_price_history(spark: SparkSession, root: str) -> DataFrame:
    return P.page_price_history(catalogue_pages(spark, root))


def duplicate_listing_links(spark: SparkSession, root: str) -> DataFrame:
    return P.duplicate_listing_links(catalogue_pages(spark, root))


def listing_page_coverage(spark: SparkSession, root: str) -> DataFrame:
    return P.listing_page_coverage(catalogue_pages(spark, root))


def listing_crawl_chains(spark: SparkSession, root: str) -> DataFrame:
    return P.listing_crawl_chains(catalogue_pages(spark, root))


def missing_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_listing_pages(catalogue_pages(spark, root))
