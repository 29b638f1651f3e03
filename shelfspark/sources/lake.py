"""Reading and writing the lake's zones.

The raw zone holds CSV with a header, the processed zone the books table
partitioned by ``stars``, the curated zone unpartitioned result tables.
The format is a parameter; Parquet is the default since every format Spark
ships can be read here, while table formats with a transaction log (Delta,
Iceberg) need their own packages on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that let CSV round-trip the books table exactly: padding is kept,
# NULL is written as a control character, so it stays apart from the empty string
# (written "") and from a title such as \N, quotes are doubled and timestamps keep
# their microseconds in UTC. A text of only that character is written one longer.
NULL_MARK = "\x01"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet",
                      mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``column``.

    The rebalance hint clusters rows by the partition value so each value
    gets few files, while adaptive execution splits a value holding many
    rows over several writers instead of one."""
    (df.hint("rebalance", column).write.format(fmt).partitionBy(column)
     .mode(mode).save(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write an unpartitioned table."""
    df.write.format(fmt).mode(mode).save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | None = None) -> DataFrame:
    """Read a lake table. With ``schema``, columns come back in its order,
    partition columns included (a plain read puts them last)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV with a header using ``CSV_OPTIONS``."""
    texts = {c: F.when(F.col(c).rlike(f"^{NULL_MARK}+$"), F.concat(F.col(c), F.lit(NULL_MARK))).otherwise(F.col(c)) for c, kind in df.dtypes if kind == "string"}
    df.withColumns(texts).write.options(**CSV_OPTIONS).mode(mode).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header. Pass the declared schema: inferring
    one costs an extra pass over the data."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.withColumns({c: F.regexp_replace(c, f"^{NULL_MARK}({NULL_MARK}+)$", "$1") for c, kind in df.dtypes if kind == "string"})
