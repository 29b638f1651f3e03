"""Load pipelines into the operational ``books`` table.

pages  -> listing links -> latest fetch of each link -> fields -> checks
records ---------------------------------------------------------> checks
checks -> quarantine (rejected, with reasons) and accepted -> dense ids
       -> recreate the database table -> load -> read back

The required-value report and the empty-input check run before anything
is written: empty input fails and leaves the database table as it was.
All checks are one projection. Ids never funnel rows through one task:
records are range-partitioned on their load order and numbered with an
offset per partition. The database is reached over Spark's JDBC source with the connection given by the caller; without one the
pipeline returns the table exactly as it would load it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import parse_plain_decimal
from shelfspark.operators import change_log, ids, pages as P, quality
from shelfspark.session import checkpoint_dir, scratch_path
from shelfspark.sources import jdbc, lake
from shelfspark.sources.tables import book_changes, book_snapshot, catalogue_pages, scraped_books

log = logging.getLogger(__name__)

BOOK_COLUMNS = ["id", "name", "category", "stars", "price", "availability"]
# Declared column types of the books table in the database.
BOOKS_COLUMN_TYPES = ("name VARCHAR(250), category VARCHAR(20), stars VARCHAR(5), "
                      "availability VARCHAR(10)")


class EmptyInputError(ValueError):
    """Raised when a load has no rows; the target is left untouched."""


@dataclass
class Database:
    """The operational database and the books table in it."""
    url: str
    table: str = "books"
    options: dict = field(default_factory=dict)


@dataclass
class LoadResult:
    """The loaded books, the rejected records, and for each required column how
    many values were missing, counted before anything was written."""
    books: DataFrame
    rejected: DataFrame
    required_counts: list[Row]


def _check_not_empty(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"no {what} to load; the books table was not touched")


def load_books(spark: SparkSession, books: DataFrame, database: Database | None) -> DataFrame:
    """Drop and recreate the books table, load ``books`` and read it back.
    Titles are sent as bound values, so quotes and percent signs arrive
    unchanged. Without a database the keyed table is materialised in the
    checkpoint folder and returned."""
    if database is None:
        return books.checkpoint(eager=True)
    jdbc.recreate_table(spark, books, database.url, database.table, database.options,
                        BOOKS_COLUMN_TYPES)
    jdbc.write_table(books, database.url, database.table, "append", database.options)
    return jdbc.read_query(spark, database.url, f"SELECT * FROM {database.table}",
                           database.options, partition_column="id")


def validate_and_key(records: DataFrame, order_cols: list[str],
                     quarantine: str | None = None) -> LoadResult:
    """Count missing required values, judge the records, quarantine the rejected
    ones and number the accepted ones 1..n in ``order_cols`` order."""
    required = quality.required_value_counts(records).collect()  # a row for each required column
    for r in required:
        log.info("%s: %d NULL and %d empty of %d", r.column_name, r.nulls, r.empties, r.rows)
    judged = quality.split_records(records)
    rejected = judged.where(~F.col("accepted"))
    if quarantine is not None:
        lake.write_table(rejected, quarantine)
    accepted = judged.where(F.col("accepted")).withColumn("price", parse_plain_decimal("price"))
    keyed = ids.assign_dense_ids(accepted, order_cols)
    return LoadResult(keyed.select(*BOOK_COLUMNS), rejected, required)


def ingest_records(spark: SparkSession, records: DataFrame, database: Database | None = None,
                   quarantine: str | None = None) -> LoadResult:
    """Validate, type and key scraped records, then load them."""
    checkpoint_dir(spark)
    _check_not_empty(records, "records")
    result = validate_and_key(records, ["scraped_at", "url", "run_id"], quarantine)
    return replace(result, books=load_books(spark, result.books, database))


def scraped_records_load(spark: SparkSession, root: str) -> DataFrame:
    return ingest_records(spark, scraped_books(spark, root),
                          quarantine=scratch_path(spark, "quarantine") + "/scraped").books


def page_records(pages: DataFrame) -> DataFrame:
    """One record per listing link, from the latest status-200 fetch of
    exactly its URL; a link without one gives a record of NULL fields."""
    links = P.listing_links(pages).select("page_no", "pos", "url")
    latest = P.latest_cut(pages.where(F.col("status") == 200), {"fields": P.field_values(F.col("html"))})
    return links.join(latest, on="url", how="left").select("page_no", "pos", "url", *[F.col(f"fields.{c}").alias(c) for c in P.FIELD_COLUMNS])


def ingest_pages(spark: SparkSession, pages: DataFrame, database: Database | None = None,
                 quarantine: str | None = None) -> LoadResult:
    """Stored shop pages to the validated, typed, keyed books table."""
    checkpoint_dir(spark)
    records = page_records(pages).persist()
    try:
        _check_not_empty(records, "listing links")
        result = validate_and_key(records, ["page_no", "pos"], quarantine)
        return replace(result, books=load_books(spark, result.books, database))
    finally:
        records.unpersist()


def catalogue_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_pages(spark, catalogue_pages(spark, root),
                        quarantine=scratch_path(spark, "quarantine") + "/pages").books


def upsert_changes(spark: SparkSession, changes: DataFrame, database: Database) -> DataFrame:
    """Apply a change log to the database table by id.

    The deciding change per id (highest seq) is computed in Spark and
    written to a staging table in parallel; the database then deletes the
    staged ids and inserts the staged rows that are not deletes, in one
    transaction. Running it twice with the same log leaves the same table.
    """
    decided = (changes.groupBy("id")
               .agg(F.max_by(F.struct("op", *change_log.VALUE_COLUMNS, "committed_at"), "seq").alias("c"))
               .select("id", F.col("c.op").alias("op"),
                       *[F.col(f"c.{c}").alias(c) for c in change_log.VALUE_COLUMNS],
                       F.col("c.committed_at").alias("updated_at")))
    staging = f"{database.table}_staging"
    jdbc.write_table(decided, database.url, staging, "overwrite", database.options)
    cols = ", ".join(["id", *change_log.VALUE_COLUMNS, "updated_at"])
    execute_statements(spark, database, [
        f"DELETE FROM {database.table} WHERE id IN (SELECT id FROM {staging})",
        f"INSERT INTO {database.table} ({cols}) SELECT {cols} FROM {staging} WHERE op <> 'D'",
    ])
    return jdbc.read_query(spark, database.url, f"SELECT * FROM {database.table}",
                           database.options, partition_column="id")


def execute_statements(spark: SparkSession, database: Database, statements: list[str]) -> None:
    """Run statements in the database in one transaction (no data moves
    through the driver, only the statement text)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in database.options.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(database.url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for s in statements:
            stmt.executeUpdate(s)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert_books_database(spark: SparkSession, root: str) -> DataFrame:
    """Without a database connection, the table the upsert produces: the
    snapshot with the log applied by id."""
    return change_log.apply_changes(book_snapshot(spark, root), book_changes(spark, root))
