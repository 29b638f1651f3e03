"""Sources of shop pages: generated listing URLs and HTML files on storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def listing_urls(spark: SparkSession, template: str, first: int, last: int) -> DataFrame:
    """(page_no, url) for listing pages ``first``..``last``; ``template``
    holds one ``%d`` for the page number, as in '.../catalogue/page-%d.html'."""
    return (spark.range(first, last + 1).select(F.col("id").alias("page_no"))
            .withColumn("url", F.format_string(template, F.col("page_no"))))


def scan_html_files(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """(path, html) for every HTML file under ``path``, one row per file,
    read as whole texts; the file name comes from the file's metadata."""
    return (spark.read.text(path, wholetext=True, pathGlobFilter=pattern, recursiveFileLookup=True)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("html")))
