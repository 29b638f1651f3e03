"""Cataloguing lake zones: which tables each zone holds, their columns and
partition columns, and how two crawls of the lake differ.

A listing row is one stored object: its path, format and the column list
read from it. Objects without columns (markers, logs, checksums) and any
object under a folder or file starting with '_' or '.' are skipped. The
zone (first path segment) becomes the database; the object's folders after
the zone, less ``k=v`` partition folders, joined by '_' name the table.

Definitions are computed as grouped aggregates over the listing, so a
listing of millions of objects is handled like any other table; only the
per-table definitions (a few rows each) reach the catalog calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.sources.lake import CSV_OPTIONS

# One column of a listed schema; commas in brackets, as in DECIMAL(10,2) or
# STRUCT<a:INT,b:ARRAY<INT>>, belong to its type.
COLUMN_SPEC = r"(?:[^,(<]|\([^)]*\)|<(?:[^<>]|<(?:[^<>]|<[^<>]*>)*>)*>)+"

DEFINITION_COLUMNS = ["database", "table_name", "column_name", "data_type", "is_partition"]


def _objects(listing: DataFrame) -> DataFrame:
    segs = F.split("path", "/")
    hidden = F.exists(segs, lambda s: s.startswith("_") | s.startswith("."))
    objs = listing.where(F.col("columns").isNotNull() & ~hidden)
    folders = F.slice(segs, 2, F.greatest(F.size(segs) - 2, F.lit(0)))
    return objs.select(
        "crawl_id", "path", "file_format", "columns",
        F.element_at(segs, 1).alias("database"),
        F.array_join(F.filter(folders, lambda s: ~s.contains("=")), "_").alias("table_name"),
        F.filter(folders, lambda s: s.contains("=")).alias("partitions"),
        F.concat_ws("/", F.slice(segs, 1, F.size(segs) - 1)).alias("folder"))


def table_definitions(listing: DataFrame) -> DataFrame:
    """(crawl_id, database, table_name, column_name, data_type, is_partition)
    for every table of every crawl in ``listing``.

    Data columns are the union of the objects' columns; a name listed with
    different types becomes STRING, and CSV header names are STRING. Each
    ``k=v`` folder adds a STRING partition column ``k``."""
    objs = _objects(listing)
    is_csv = F.lower(F.coalesce("file_format", F.lit(""))) == "csv"
    parts = F.regexp_extract_all("columns", F.lit(COLUMN_SPEC), 0)
    typed = objs.select("crawl_id", "database", "table_name",
                        F.explode(parts).alias("spec"), is_csv.alias("csv"))
    typed = typed.where(F.trim("spec") != "").select(
        "crawl_id", "database", "table_name",
        F.when(F.col("csv"), F.trim("spec")).otherwise(F.regexp_extract("spec", r"^\s*(\S+)", 1))
        .alias("column_name"),
        F.when(F.col("csv"), F.lit("STRING"))
        .otherwise(F.upper(F.trim(F.regexp_extract("spec", r"^\s*\S+\s+(.*)$", 1)))).alias("data_type"))
    data_cols = (typed.groupBy("crawl_id", "database", "table_name", "column_name")
                 .agg(F.count_distinct("data_type").alias("n"), F.max("data_type").alias("t"))
                 .select("crawl_id", "database", "table_name", "column_name",
                         F.when(F.col("n") > 1, F.lit("STRING")).otherwise(F.col("t")).alias("data_type"),
                         F.lit(False).alias("is_partition")))
    part_cols = (objs.select("crawl_id", "database", "table_name", F.explode("partitions").alias("p"))
                 .select("crawl_id", "database", "table_name",
                         F.regexp_extract("p", r"^([^=]*)=", 1).alias("column_name"))
                 .distinct()
                 .select("crawl_id", "database", "table_name", "column_name",
                         F.lit("STRING").alias("data_type"), F.lit(True).alias("is_partition")))
    data_only = data_cols.join(part_cols.select("crawl_id", "database", "table_name", "column_name"),
                               on=["crawl_id", "database", "table_name", "column_name"], how="left_anti")
    return data_only.unionByName(part_cols)


def table_locations(listing: DataFrame) -> DataFrame:
    """(crawl_id, database, table_name, location, file_format): the folder
    above a table's partition folders and its data format."""
    objs = _objects(listing)
    base = F.regexp_replace("folder", r"(/[^/=]+=[^/]*)+$", "")
    return (objs.groupBy("crawl_id", "database", "table_name")
            .agg(F.min(base).alias("location"), F.max(F.lower("file_format")).alias("file_format")))


def latest_crawl(listing: DataFrame) -> int:
    return listing.agg(F.max("crawl_id")).first()[0]


def compare_crawls(definitions: DataFrame, earlier: int, later: int) -> DataFrame:
    """Per table found in either crawl: 'created', 'deprecated', 'updated'
    (a different set of column name, type and partition flag) or
    'unchanged'. Added or removed files alone never change a table."""
    def column_sets(crawl: int) -> DataFrame:
        return (definitions.where(F.col("crawl_id") == crawl)
                .groupBy("database", "table_name")
                .agg(F.array_sort(F.collect_set(F.struct("column_name", "data_type", "is_partition")))
                     .alias("cols")))
    a = column_sets(earlier).withColumnRenamed("cols", "before")
    b = column_sets(later).withColumnRenamed("cols", "after")
    both = a.join(b, on=["database", "table_name"], how="full_outer")
    action = (F.when(F.col("before").isNull(), "created")
              .when(F.col("after").isNull(), "deprecated")
              .when(F.col("before") != F.col("after"), "updated")
              .otherwise("unchanged"))
    return both.select("database", "table_name", action.alias("action"))


def _literal(text: str) -> str:
    """A SQL string literal."""
    return "'" + "".join(f"\\u{ord(c):04x}" if ord(c) < 32 else f"\\{c}" if c in "'\\" else c for c in text) + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_name(database: str, table: str) -> str:
    """A registered table's name as SQL needs it."""
    return f"{_quote(database)}.{_quote(table)}"


def register_tables(spark: SparkSession, definitions: list, locations: dict,
                    lake_root: str) -> None:
    """Create one database per zone and an external table per definition at
    ``<lake_root>/<location>``, then discover its partitions.

    ``definitions`` maps (database, table) to its column rows; ``locations``
    maps (database, table) to (folder, format)."""
    by_table: dict[tuple, list] = {}
    for row in definitions:
        by_table.setdefault((row.database, row.table_name), []).append(row)
    for (db, table), cols in sorted(by_table.items()):
        folder, fmt = locations[(db, table)]
        data = [c for c in cols if not c.is_partition]
        parts = [c for c in cols if c.is_partition]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(db)}")
        spark.sql(f"DROP TABLE IF EXISTS {_quote(db)}.{_quote(table)}")
        col_ddl = ", ".join(f"{_quote(c.column_name)} {c.data_type}" for c in data + parts)
        part_ddl = f" PARTITIONED BY ({', '.join(_quote(c.column_name) for c in parts)})" if parts else ""
        opts = f" OPTIONS ({', '.join(f'{k} {_literal(v)}' for k, v in CSV_OPTIONS.items())})" if fmt == "csv" else ""
        spark.sql(f"CREATE TABLE {_quote(db)}.{_quote(table)} ({col_ddl}) USING {fmt or 'parquet'}"
                  f"{opts}{part_ddl} LOCATION '{lake_root.rstrip('/')}/{folder}'")
        if parts and path_exists(spark, f"{lake_root.rstrip('/')}/{folder}"):
            spark.sql(f"ALTER TABLE {_quote(db)}.{_quote(table)} RECOVER PARTITIONS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def mark_deprecated(spark: SparkSession, tables: list[tuple[str, str]]) -> None:
    """Flag tables whose data is gone, keeping their definitions."""
    for db, table in tables:
        if spark.catalog.tableExists(f"{db}.{table}"):
            spark.sql(f"ALTER TABLE {_quote(db)}.{_quote(table)} "
                      f"SET TBLPROPERTIES ('deprecated' = 'true')")
