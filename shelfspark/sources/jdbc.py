"""The operational database, over Spark's JDBC source and sink.

Connection settings (URL, driver class, user, password) are passed by the
caller. Reads of large tables are split into parallel ranges of a numeric
column; writes are batched per partition and the number of connections is
capped by ``numPartitions``. Values are sent as bound parameters, so titles
with quotes or percent signs are stored unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_query(spark: SparkSession, url: str, query: str, options: dict | None = None,
               partition_column: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Run ``query`` in the database and return its rows.

    With ``partition_column`` the query becomes a derived table read in
    ``num_partitions`` parallel ranges between the column's bounds, which
    are fetched with one small query first."""
    opts = dict(options or {})
    reader = spark.read.format("jdbc").option("url", url).options(**opts)
    if partition_column is None:
        return reader.option("query", query).load()
    bounds = (spark.read.format("jdbc").option("url", url).options(**opts)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                               f"FROM ({query}) q").load().first())
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    if lo is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
            .option("numPartitions", str(num_partitions)).load())


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                options: dict | None = None, column_types: str | None = None,
                batch_size: int = 1000, max_connections: int = 8) -> None:
    """Write ``df`` to a database table.

    ``mode='overwrite'`` drops and recreates the table (declared types from
    ``column_types``); 'append' inserts. Both are idempotent to set up on an
    empty database: no statement fails because something is missing."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("numPartitions", str(max_connections))
              .options(**(options or {})).mode(mode))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def recreate_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                   options: dict | None = None, column_types: str | None = None) -> None:
    """Drop and recreate ``table`` empty, with ``df``'s columns."""
    write_table(df.limit(0), url, table, "overwrite", options, column_types)
