"""Readers for the catalogue's stored tables.

Each table is a Parquet dataset named after the table under one root
folder. Readers declare nothing beyond the path: Parquet carries the
schema, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOOK_COLUMNS = ["id", "name", "category", "stars", "price", "availability"]
BOOK_TEXT_COLUMNS = ["name", "category", "stars", "availability"]
CHANGE_COLUMNS = ["seq", "op", "id", "name", "category", "stars", "price",
                  "availability", "committed_at", "arrived_at"]

BOOKS_DDL = ("id BIGINT, name STRING, category STRING, stars STRING, "
             "price DOUBLE, availability STRING, updated_at TIMESTAMP")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def book_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_snapshot")


def book_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "book_changes")


def scraped_books(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scraped_books")


def catalogue_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalogue_pages")


def raw_zone_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_zone_files")


def lake_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "lake_listing")


def member_swaps(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_swaps")


def member_activity(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_activity")
