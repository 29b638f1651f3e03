"""Listing the files of a lake with the schema that each one holds.

Spark lists the folder. Tasks then open the files and read only the footer of a
Parquet file or the header of a CSV file, so a lake of any size is crawled in
parallel and no data are scanned.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from shelfspark.operators.layout import target_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 1 << 16
#: Where Spark's writer keeps the schema that it was given.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


def open_stored(path: str) -> pa.NativeFile:
    """Open a file by the path that Spark lists it under."""
    if path.startswith("file:") or ":" not in path.split("/")[0]:
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    system, inner = fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return system.open_input_file(inner)


def parquet_columns(file: pa.NativeFile) -> str:
    """The columns of a Parquet file as ``name TYPE, ...``."""
    schema = pq.read_schema(file)
    own = (schema.metadata or {}).get(SPARK_SCHEMA)
    fields = StructType.fromJson(json.loads(own)) if own else from_arrow_schema(schema)
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in fields)


def csv_columns(file: pa.NativeFile) -> str | None:
    """The names in a CSV file's first record; None for an empty file."""
    text = b""
    while more := file.read(HEADER_BYTES):
        text += more
        line = text.split(b"\n")[0]
        if b"\n" in text and line.count(b'"') % 2 == 0:
            break
    names = next(csv.reader(io.StringIO(text.decode("utf-8", "replace"), newline="")), None)
    return ",".join(names) if names else None


def file_columns(path: str) -> str | None:
    """The schema of a data file; None for files of other kinds and unreadable ones."""
    kind = {"parquet": parquet_columns, "csv": csv_columns}.get(path.rsplit(".", 1)[-1].lower())
    if kind is None:
        return None
    try:
        with open_stored(path) as file:
            return kind(file)
    except pa.ArrowInvalid:  # cut short or not what its name says
        return None


def crawl_lake(spark: SparkSession, root: str, crawl_id: int = 1) -> DataFrame:
    """(crawl_id, path, bytes, modified_at, file_format, columns) of every file
    below ``root``, with paths relative to it. Files and folders whose names
    begin with '_' or '.' aren't listed, nor are empty files."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    whole = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toString().rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select("path", "length", "modificationTime")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = pa.array([file_columns(p) for p in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, columns], names=[*batch.schema.names, "columns"])

    found = files.repartition(target_partitions(files), "path").mapInArrow(read, "path string, length long, modificationTime timestamp, columns string")
    return found.select(F.lit(crawl_id).alias("crawl_id"), F.substr("path", F.lit(len(whole) + 2)).alias("path"), F.col("length").alias("bytes"),
                        F.col("modificationTime").alias("modified_at"), F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("file_format"), "columns")
