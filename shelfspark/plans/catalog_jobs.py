"""Catalog jobs: register the lake's zones as databases of external tables,
refresh them after a new crawl, and answer ad-hoc SQL against them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import catalog, rankings
from shelfspark.session import checkpoint_dir, scratch_path
from shelfspark.sources import lake
from shelfspark.sources.lake_files import crawl_lake
from shelfspark.sources.tables import book_snapshot, lake_listing


def register_zones(spark: SparkSession, listing: DataFrame, lake_root: str,
                   crawl: int | None = None) -> DataFrame:
    """Register every table of one crawl (the latest by default) and return
    its definitions."""
    crawl = crawl if crawl is not None else catalog.latest_crawl(listing)
    defs = (catalog.table_definitions(listing).where(F.col("crawl_id") == crawl)
            .select(*catalog.DEFINITION_COLUMNS)).persist()
    locs = {(r.database, r.table_name): (r.location, r.file_format)
            for r in catalog.table_locations(listing).where(F.col("crawl_id") == crawl).collect()}
    catalog.register_tables(spark, defs.collect(), locs, lake_root)
    return defs


def catalog_register_zones(spark: SparkSession, root: str) -> DataFrame:
    """Definitions of the latest crawl, registered at a fresh lake folder."""
    return register_zones(spark, lake_listing(spark, root), scratch_path(spark, "lake"))


def catalog_folder(spark: SparkSession, lake_root: str) -> DataFrame:
    """Crawl the files of a lake, register every table found and return its
    columns, with the number of rows that a query on it gives.

    Tables and partition columns follow from the paths, columns and types from
    the files, so nothing has to be known about the lake but its folder."""
    checkpoint_dir(spark)
    defs = register_zones(spark, crawl_lake(spark, lake_root).checkpoint(), lake_root)
    counts = [spark.table(catalog.table_name(r.database, r.table_name)).agg(F.count("*").alias("rows")).select(
        F.lit(r.database).alias("database"), F.lit(r.table_name).alias("table_name"), "rows") for r in defs.select("database", "table_name").distinct().collect()]
    return defs.join(reduce(DataFrame.union, counts), ["database", "table_name"]) if counts else defs.withColumn("rows", F.lit(0).cast("long"))


def refresh_zones(spark: SparkSession, listing: DataFrame, lake_root: str,
                  earlier: int | None = None, later: int | None = None) -> DataFrame:
    """Compare two crawls (by default the two latest), re-register created
    and updated tables and flag deprecated ones."""
    crawls = sorted(r[0] for r in listing.select("crawl_id").distinct().collect())
    later = later if later is not None else crawls[-1]
    earlier = earlier if earlier is not None else (crawls[-2] if len(crawls) > 1 else crawls[-1])
    defs = catalog.table_definitions(listing).persist()
    actions = catalog.compare_crawls(defs, earlier, later).persist()
    changed = {(r.database, r.table_name) for r in
               actions.where(F.col("action").isin("created", "updated")).collect()}
    locs = {(r.database, r.table_name): (r.location, r.file_format)
            for r in catalog.table_locations(listing).where(F.col("crawl_id") == later).collect()}
    rows = [r for r in defs.where(F.col("crawl_id") == later).collect()
            if (r.database, r.table_name) in changed]
    catalog.register_tables(spark, rows, locs, lake_root)
    gone = [(r.database, r.table_name) for r in actions.where(F.col("action") == "deprecated").collect()]
    catalog.mark_deprecated(spark, gone)
    return actions


def catalog_refresh_zones(spark: SparkSession, root: str) -> DataFrame:
    listing = lake_listing(spark, root)
    lake_root = scratch_path(spark, "lake")
    earliest = listing.agg(F.min("crawl_id")).first()[0]
    register_zones(spark, listing, lake_root, earliest)
    return refresh_zones(spark, listing, lake_root)


# Example analyst question over the registered zones: books and mean price
# per rating word in the processed zone.
DEFAULT_ZONE_SQL = """
SELECT stars, count(*) AS books, avg(price) AS avg_price
FROM processed.books
GROUP BY stars
"""


def build_zones(spark: SparkSession, books: DataFrame, listing: DataFrame, lake_root: str) -> None:
    """Write the processed zone and both curated tables, and register every
    table that the lake's listing names."""
    lake_root = lake_root.rstrip("/")
    lake.write_partitioned(books, f"{lake_root}/processed/books", "stars")
    lake.write_table(rankings.top_liked(books), f"{lake_root}/curated/top10_liked_books")
    lake.write_table(rankings.top_cheapest(books), f"{lake_root}/curated/top10_prices")
    register_zones(spark, listing, lake_root)


def zone_sql_query(spark: SparkSession, root: str, sql: str = DEFAULT_ZONE_SQL) -> DataFrame:
    """Build the zones from the books table and run ``sql`` against them by
    table name."""
    build_zones(spark, book_snapshot(spark, root), lake_listing(spark, root), scratch_path(spark, "lake"))
    return spark.sql(sql)
