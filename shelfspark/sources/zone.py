"""A lake table by partitions that can be replaced while it is read.

New rows of some partitions go to a version folder of their own; one more file
then states which version holds each partition. Readers follow the newest
complete statement, so they see all of a change or none of it, and a job that
stops halfway leaves the table as it was. Older versions stay until someone
removes them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark.operators.catalog import path_exists

COMMITS = "number BIGINT, version STRING, value STRING"


def _state(spark: SparkSession, zone: str) -> tuple[int, list[tuple[str, str | None]]]:
    """The newest commit's number and the version of each partition it lists."""
    path = f"{zone}/commits"
    if not path_exists(spark, path):
        return 0, []
    rows = spark.read.schema(COMMITS).parquet(path)
    number = rows.agg(F.max("number")).first()[0] or 0
    newest = rows.where((F.col("number") == number) & F.col("version").isNotNull())
    return number, [(r.version, r.value) for r in newest.collect()]  # a row for each partition


def read_zone(spark: SparkSession, zone: str, schema: T.StructType, column: str, fmt: str = "parquet") -> DataFrame:
    """The table's rows, with the declared columns in their order."""
    _, held = _state(spark, zone)
    if not held:
        return spark.createDataFrame([], schema)
    stored = spark.read.format(fmt).schema(T.StructType([*schema.fields, T.StructField("version", T.StringType())])).load(f"{zone}/data")
    valid = reduce(lambda a, b: a | b, [(F.col("version") == v) & F.col(column).eqNullSafe(F.lit(value)) for v, value in held])
    return stored.where(valid).select(*schema.fieldNames())


def replace_partitions(spark: SparkSession, zone: str, rows: DataFrame, column: str,
                       replaced: list[str | None] | None = None, fmt: str = "parquet") -> None:
    """Put ``rows`` in place of the partitions ``replaced`` (default: all).
    ``rows`` holds no other partition; one of which it has no row is gone."""
    number, held = _state(spark, zone)
    version = f"{number + 1:06}-{uuid.uuid4().hex[:8]}"
    rows.hint("rebalance", column).write.format(fmt).partitionBy(column).save(f"{zone}/data/version={version}")
    schema = T.StructType([T.StructField(column, T.StringType())])
    written = spark.read.format(fmt).schema(schema).load(f"{zone}/data/version={version}").distinct().collect()
    kept = [] if replaced is None else [(v, value) for v, value in held if value not in replaced]
    state = [(number + 1, v, value) for v, value in [*kept, *((version, r[0]) for r in written)]] or [(number + 1, None, None)]
    spark.createDataFrame(state, COMMITS).coalesce(1).write.mode("append").parquet(f"{zone}/commits")
