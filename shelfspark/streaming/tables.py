"""Stream sources, and target tables that keep the latest row of each key.

A target is a folder to which every micro-batch adds a folder of its own rows,
reduced to one per key; older rows are never rewritten. Readers take each key's
latest row. Now and then a batch folder takes in all rows before it, so that
readers open few folders. A batch that is replayed after a stop replaces its
own folder, and which row is the latest depends only on the rows themselves,
so a replay leaves the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.catalog import path_exists
from shelfspark.sources.tables import table_path

#: Batch folders that readers open at most, besides the one with all earlier rows.
MOST_FOLDERS = 32


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the stored table ``<root>/<name>.parquet``, a file or a folder of
    files, as a stream. Files that land in the folder later are picked up."""
    path = table_path(root, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def latest_per_key(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest (order_cols) struct. The
    aggregate combines map-side, so a hot key costs one row per partition."""
    cols = [c for c in df.columns if c not in keys]
    best = (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in order_cols])).alias("_r")))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


@dataclass(frozen=True)
class LatestRows:
    """A target folder, its declared columns, its key and the columns whose
    greatest values mark a key's latest row."""

    path: str
    schema: str
    keys: tuple[str, ...]
    order: tuple[str, ...]

    def exists(self, spark: SparkSession) -> bool:
        """Whether a batch has been written completely."""
        return bool(self._folders(spark))

    def _folders(self, spark: SparkSession) -> list[tuple[int, int]]:
        """(batch, whole) of every folder that holds rows, in order."""
        if not path_exists(spark, self.path):
            return []
        return sorted(map(tuple, self._stored(spark).select("batch", "whole").distinct().collect()))

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.schema}, whole INT, batch BIGINT").parquet(self.path)

    def _rows(self, spark: SparkSession, folders: list[tuple[int, int]]) -> DataFrame:
        if not folders:
            return spark.createDataFrame([], self.schema)
        first = max((b for b, whole in folders if whole), default=folders[0][0])
        rows = self._stored(spark).where(F.col("batch").between(first, folders[-1][0]))
        return rows.where((F.col("whole") == 0) | (F.col("batch") == first)).drop("whole", "batch")

    def add(self, spark: SparkSession, rows: DataFrame, batch: int) -> None:
        """Write a batch's rows; an empty batch leaves no rows and no error."""
        latest = latest_per_key(rows, list(self.keys), list(self.order))
        folders = [f for f in self._folders(spark) if f[0] < batch]
        since = sum(1 for b, _ in folders if b > max((b for b, whole in folders if whole), default=-2))
        whole = int(since >= MOST_FOLDERS)
        if whole:
            names = latest.columns
            latest = latest_per_key(self._rows(spark, folders).select(*names).unionByName(latest), list(self.keys), list(self.order))
        latest.write.mode("overwrite").parquet(f"{self.path}/whole={whole}/batch={batch}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Each key's latest row; no rows before the first batch."""
        return latest_per_key(self._rows(spark, self._folders(spark)), list(self.keys), list(self.order))


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run resumes exactly after it."""
    query = (stream_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
