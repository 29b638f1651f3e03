"""The text-preparation queries over the stored tables: each applies one
operator to its whole table and returns a row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.bpe_codec import round_trip_digests
from shelfspark.llm.collocations import phrase_collocations
from shelfspark.llm.decontamination import benchmark_matches
from shelfspark.llm.license_scan import license_notices, train_license_model
from shelfspark.llm.quality_classifier import THRESHOLD, fit_on_labels, held_out, score_quality
from shelfspark.llm.sequence_packing import pack_texts, packed_sequences, piece_digests
from shelfspark.llm.sharding import shard_rows
from shelfspark.llm.simhash_dedup import near_duplicate_groups
from shelfspark.llm.token_counts import add_token_counts
from shelfspark.llm.token_store import token_digests
from shelfspark.llm.warc import archive_pages
from shelfspark.llm.winnowing import edited_fingerprints
from shelfspark.session import scratch_path
from shelfspark.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and digest both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return round_trip_digests(docs, tokenizer_file("byte_bpe_50k.json")).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones that aren't held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_on_labels(docs, read_table(spark, root, "labels"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a test item, copied or edited, with the item and the alignment."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("m")).select(
        "doc_id", F.col("m.item").alias("item_id"), "m.score", "m.last_word")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it is in."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def uniform_shards(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into eight shards of equal counts.

    Whole texts travel; size and CRC-32 are those of the texts in the shards.
    Shards don't depend on the text, so equal texts lie in different ones, and
    another number of shards deals all documents anew.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    return shard_rows(read_table(spark, root, "documents").select("doc_id", "text"), 8).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write every document's token ids to binary files, and digest what the files hold."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_digests(docs, tokenizer_file("word_bpe_49k.json"), scratch_path(spark, "tokens"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every stored page, and list the records that the archives hold."""
    return archive_pages(read_table(spark, root, "pages"), scratch_path(spark, "archives"))


def winnowed_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return edited_fingerprints(read_table(spark, root, "documents"))


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of words and of unigram tokens of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return add_token_counts(docs, tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_words", "n_tokens")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every paragraph of the documents that is a licence notice, with its family."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return license_notices(docs, train_license_model(docs))


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens, and list the pieces that each holds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return piece_digests(packed_sequences(pack_texts(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrase_collocations(read_table(spark, root, "documents"))
