"""Jobs that move the books table through the lake and publish its rankings.

raw zone (CSV from replication) -> processed zone (books partitioned by
stars) -> curated zone and warehouse (top10_liked_books, top10_prices).

Functions that write take the lake root (or zone path) and the warehouse
connection as arguments. The ``(spark, root)`` entry points write under a
fresh folder below the session's checkpoint folder and return what they
read back.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators import change_log, quality, rankings
from shelfspark.session import checkpoint_dir, scratch_path
from shelfspark.sources import jdbc, lake
from shelfspark.sources.csv_text import typed_csv_rows
from shelfspark.sources.tables import book_changes, book_snapshot, raw_zone_files
from shelfspark.sources.zone import read_zone, replace_partitions

log = logging.getLogger(__name__)

BOOK_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("stars", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("availability", T.StringType()),
])
BOOKS_SCHEMA = T.StructType(BOOK_CSV_SCHEMA.fields + [T.StructField("updated_at", T.TimestampType())])
VALUE_COLUMNS = ["name", "category", "stars", "price", "availability"]
STATUS_SCHEMA = "table_name STRING, sink STRING, status INT"


@dataclass
class Warehouse:
    """A warehouse reachable over JDBC; tables are overwritten on publish."""
    url: str
    options: dict = field(default_factory=dict)


# ---------------------------------------------------------------- raw zone

def raw_copy_rows(files: DataFrame) -> DataFrame:
    """Every data record of the raw-zone CSV files, typed, with ``ok`` and
    the ``reason`` a malformed record is quarantined for."""
    rows = typed_csv_rows(files, BOOK_CSV_SCHEMA)
    return rows.withColumn("ok", F.col("ok") & F.col("id").isNotNull()).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("id").isNull(), F.lit("id_missing"))))


def raw_books(files: DataFrame) -> DataFrame:
    """The well-formed records of all raw-zone files."""
    return raw_copy_rows(files).where("ok").select(*[f.name for f in BOOK_CSV_SCHEMA.fields])


def raw_latest(files: DataFrame) -> DataFrame:
    """One row per id: the record from the latest-written file (ties: the
    greater path, then the later record)."""
    rows = raw_copy_rows(files).where("ok")
    best = rows.groupBy("id").agg(F.max_by(F.struct(*VALUE_COLUMNS),
                                           F.struct("written_at", "path", "record_no")).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS])


# ------------------------------------------------------------- publishing

def ranked(df: DataFrame, list_name: str, order: list) -> DataFrame:
    """Number a ranking's rows 1..k in its order (k is small)."""
    return df.select(F.lit(list_name).alias("list"),
                     F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def liked_order() -> list:
    return [F.desc("stars_numbers"), F.asc_nulls_first("name"), F.asc_nulls_first("category")]


def cheap_order() -> list:
    return [F.asc_nulls_first("price"), F.asc_nulls_first("name"), F.asc_nulls_first("category")]


def publish_tables(tables: dict[str, DataFrame], lake_root: str | None,
                   warehouse: Warehouse | None = None, fmt: str = "parquet") -> list[tuple]:
    """Write each table to ``<lake_root>/curated/<name>`` and, when given,
    overwrite it in the warehouse. Each table is computed once and reused by
    every sink: the tables are persisted here and stay cached for the
    caller. A failed write is reported with status 1 and never stops the
    other writes; a successful one has status 0."""
    statuses = []
    for name, df in tables.items():
        df.persist()
        if lake_root is not None:
            statuses.append((name, "lake", _attempt(
                name, "lake", lambda: lake.write_table(df, f"{lake_root.rstrip('/')}/curated/{name}", fmt))))
        if warehouse is not None:
            statuses.append((name, "warehouse", _attempt(
                name, "warehouse", lambda: jdbc.write_table(df, warehouse.url, name, "overwrite", warehouse.options))))
    return statuses


def _attempt(name: str, sink: str, write) -> int:
    try:
        write()
    except Exception:
        log.exception("%s could not be written to the %s", name, sink)
        return 1
    log.info("%s was written to the %s", name, sink)
    return 0


def top_tables(books: DataFrame) -> dict[str, DataFrame]:
    return {"top10_liked_books": rankings.top_liked(books),
            "top10_prices": rankings.top_cheapest(books)}


def publish_rankings_to(spark: SparkSession, books: DataFrame, lake_root: str,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Build both top-10 tables and publish them; one status row per table
    and sink attempted."""
    statuses = publish_tables(top_tables(books), lake_root, warehouse)
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def publish_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Publish both rankings of the books table to a fresh lake folder."""
    return publish_rankings_to(spark, book_snapshot(spark, root), scratch_path(spark, "lake"))


def refresh_zones(spark: SparkSession, files: DataFrame, lake_root: str,
                  warehouse: Warehouse | None = None, fmt: str = "parquet") -> tuple[DataFrame, list]:
    """raw CSV -> processed zone (partitioned by stars) -> curated zone and
    warehouse. Malformed records go to ``<lake_root>/quarantine/books``.
    Returns both rankings as one table, and the write statuses."""
    lake_root = lake_root.rstrip("/")
    rows = raw_copy_rows(files).persist()
    try:
        lake.write_table(rows.where(~F.col("ok")).select("path", "record_no", "fields", "reason"),
                         f"{lake_root}/quarantine/books", fmt)
        books = rows.where("ok").select(*[f.name for f in BOOK_CSV_SCHEMA.fields])
        processed = f"{lake_root}/processed/books"
        lake.write_partitioned(books, processed, "stars", fmt)
    finally:
        rows.unpersist()
    back = lake.read_table(spark, processed, fmt, BOOK_CSV_SCHEMA)
    # Analysts can query the processed books by name for the session.
    back.createOrReplaceTempView("books")
    return publish_both(back, lake_root, warehouse, fmt)


def publish_both(books: DataFrame, lake_root: str, warehouse: Warehouse | None = None, fmt: str = "parquet") -> tuple[DataFrame, list]:
    """Publish both rankings of ``books``; returns them as one table, and the
    write statuses."""
    tables = top_tables(books)
    statuses = publish_tables(tables, lake_root, warehouse, fmt)
    liked = ranked(tables["top10_liked_books"], "top10_liked_books", liked_order())
    cheap = ranked(tables["top10_prices"], "top10_prices", cheap_order())
    result = liked.select("list", "rank", "name", "category", "stars_numbers",
                          F.lit(None).cast("double").alias("price")).unionByName(
        cheap.select("list", "rank", "name", "category",
                     F.lit(None).cast("int").alias("stars_numbers"), "price"))
    return result, statuses


class PublishingError(RuntimeError):
    """Raised when a published table could not be written to one of its sinks."""


def lake_zones_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh a fresh lake from the raw-zone files; fails if any table could
    not be published, after all writes were tried."""
    return all_published(*refresh_zones(spark, raw_zone_files(spark, root), scratch_path(spark, "lake")))


def all_published(result: DataFrame, statuses: list[tuple]) -> DataFrame:
    """``result``, or an error that names the tables with a failed write."""
    if failed := [f"{name} ({sink})" for name, sink, status in statuses if status]:
        raise PublishingError(f"not written: {', '.join(failed)}")
    return result


# ------------------------------------------------------------- replication

def replicate_full(books: DataFrame, raw_root: str, schema: str = "public",
                   table: str = "books") -> str:
    """Copy a table to ``<raw_root>/<schema>/<table>/`` as CSV with a header,
    replacing an earlier copy. Returns the folder written."""
    target = f"{raw_root.rstrip('/')}/{schema}/{table}"
    lake.write_csv(books, target)
    return target


def replicate_books_to_raw(spark: SparkSession, root: str) -> DataFrame:
    """Replicate the books table to a fresh raw zone and read it back with the
    declared schema."""
    target = replicate_full(book_snapshot(spark, root), scratch_path(spark, "raw"))
    return lake.scan_csv(spark, target, BOOKS_SCHEMA)


def write_processed_zone_to(spark: SparkSession, books: DataFrame, path: str,
                            fmt: str = "parquet", mode: str = "overwrite") -> DataFrame:
    """Write the books table partitioned by stars and read it back in the
    declared column order. An empty stars value comes back NULL, since the
    partition folder cannot tell '' from NULL."""
    lake.write_partitioned(books, path, "stars", fmt, mode)
    return lake.read_table(spark, path, fmt, T.StructType(
        [f for f in BOOKS_SCHEMA.fields if f.name in books.columns]))


def write_processed_zone(spark: SparkSession, root: str) -> DataFrame:
    return write_processed_zone_to(spark, book_snapshot(spark, root),
                                   scratch_path(spark, "processed") + "/books")


def merge_changes_into_zone(spark: SparkSession, zone: str, changes: DataFrame,
                            fmt: str = "parquet") -> DataFrame:
    """Apply a change log to a processed zone partitioned by stars.

    Only partitions in which a row differs are written again, and all of them
    take effect at once (see ``sources.zone``), so a book that changes its
    rating is never in two partitions. An empty stars value becomes NULL,
    since a partition folder can't tell the two apart.
    """
    current = read_zone(spark, zone, BOOKS_SCHEMA, "stars", fmt)
    checkpoint_dir(spark)
    after = without_empty_stars(change_log.apply_changes(current, changes)).select(*BOOKS_SCHEMA.fieldNames()).checkpoint()
    whole = F.struct(*BOOKS_SCHEMA.fieldNames())
    both = current.select("id", whole.alias("old")).join(after.select("id", whole.alias("new")), "id", "full_outer")
    differing = both.where(~F.col("old").eqNullSafe(F.col("new")))
    touched = (differing.where("old IS NOT NULL").select("old.stars")
               .unionByName(differing.where("new IS NOT NULL").select("new.stars")).distinct())
    values = [r.stars for r in touched.collect()]  # a row for each rating
    if values:
        held = F.col("stars").isin([v for v in values if v is not None])
        rows = after.where(F.coalesce(held, F.lit(None in values)))
        replace_partitions(spark, zone, rows, "stars", values, fmt)
    return read_zone(spark, zone, BOOKS_SCHEMA, "stars", fmt)


def without_empty_stars(books: DataFrame) -> DataFrame:
    return books.withColumn("stars", F.nullif("stars", F.lit("")))


def processed_zone_merge(spark: SparkSession, root: str) -> DataFrame:
    zone = scratch_path(spark, "processed") + "/books"
    replace_partitions(spark, zone, without_empty_stars(book_snapshot(spark, root)), "stars")
    return merge_changes_into_zone(spark, zone, book_changes(spark, root))


def restore_books(spark: SparkSession, books: DataFrame, files: DataFrame, lake_root: str) -> DataFrame:
    """Restore broken values of the books table from its raw-zone copy, write the
    result to the processed zone and publish both rankings from it."""
    checkpoint_dir(spark)
    restored = quality.restore_values(books, raw_latest(files)).checkpoint()
    lake.write_partitioned(restored.select(*books.columns), f"{lake_root}/processed/books", "stars")
    all_published(*publish_both(restored.select(*books.columns), lake_root))
    return restored


def restore_book_values(spark: SparkSession, root: str) -> DataFrame:
    """The restored books table, in a fresh lake folder."""
    return restore_books(spark, book_snapshot(spark, root), raw_zone_files(spark, root), scratch_path(spark, "lake"))


# ----------------------------------------------------------- comparisons

def _same(a: str, b: str):
    return F.col(a).eqNullSafe(F.col(b))


def reconcile(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per id that differs between two copies of the books table: status
    'missing_in_raw' (only in ``new``), 'extra_in_raw' (only in ``old``) or
    'different', with the differing columns in declared order."""
    o = old.select("id", *[F.col(c).alias(f"o_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("o_in"))
    n = new.select("id", *[F.col(c).alias(f"n_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("n_in"))
    both = o.join(n, on="id", how="full_outer")
    diff_cols = F.array_compact(F.array(*[F.when(~_same(f"o_{c}", f"n_{c}"), F.lit(c))
                                          for c in VALUE_COLUMNS]))
    status = (F.when(F.col("o_in").isNull(), "missing_in_raw")
              .when(F.col("n_in").isNull(), "extra_in_raw")
              .when(F.size(diff_cols) > 0, "different"))
    cols = F.when(status == "different", diff_cols).otherwise(F.array().cast("array<string>"))
    return (both.select("id", status.alias("status"), cols.alias("columns"),
                        *[F.col(f"n_{c}").alias(c) for c in VALUE_COLUMNS])
            .where(F.col("status").isNotNull()))


def replication_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return reconcile(raw_latest(raw_zone_files(spark, root)),
                     book_snapshot(spark, root)).select("id", "status", "columns")


def snapshot_change_capture(spark: SparkSession, root: str) -> DataFrame:
    """Insert, update and delete records that turn the raw copy into the
    current table; value columns carry the new row, NULL for deletes."""
    diff = reconcile(raw_latest(raw_zone_files(spark, root)), book_snapshot(spark, root))
    op = (F.when(F.col("status") == "missing_in_raw", "I")
          .when(F.col("status") == "extra_in_raw", "D").otherwise("U"))
    return diff.select(op.alias("op"), "id",
                       *[F.when(op != "D", F.col(c)).alias(c) for c in VALUE_COLUMNS])
