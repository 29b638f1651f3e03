"""From raw documents to token ids: bad texts go, near copies go, documents
that hold test items go, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe_codec import encode_texts
from shelfspark.llm.decontamination import benchmark_matches
from shelfspark.llm.quality_classifier import THRESHOLD, fit_on_labels, score_quality
from shelfspark.llm.queries import tokenizer_file
from shelfspark.llm.simhash_dedup import drop_near_duplicates
from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_table


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels"))
    score = free_name(docs, "score")
    return score_quality(docs, model, score_col=score).where(F.col(score) >= THRESHOLD).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no test item."""
    matches = free_name(docs, "matches")
    found = benchmark_matches(docs, read_table(spark, sf_dir, "benchmark"), out_col=matches)
    return found.where(F.size(matches) == 0).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    ids = encode_texts(docs.select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each_group),
    ("decontamination", keep_unleaked),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the stored documents; each stage's result is written
    to the shared folder and read back for the next one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
