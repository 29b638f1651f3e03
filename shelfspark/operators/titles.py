"""Title matching: exact duplicates by normalised key, distinct-title
estimates, and near duplicates by word-set Jaccard similarity.

Near duplicates are found without comparing all pairs. Two different word
sets that are alike must share a certain number of words, which follows from
their sizes. With a word too few to spare for each one that differs, they then
share one of a few groups of their rarest words, so only sets with such a group
in common are compared. Every candidate pair is scored exactly, so reported
pairs are exact and none is missed.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.text import title_key
from shelfspark.operators.components import connected_components
from shelfspark.session import checkpoint_dir


def with_title_key(books: DataFrame, name_col: str = "name") -> DataFrame:
    return books.withColumn("title_key", title_key(name_col))


def duplicate_titles(books: DataFrame) -> DataFrame:
    """Keys held by two or more ids, with the ids in ascending order."""
    keyed = with_title_key(books).where(F.col("title_key").isNotNull())
    return (keyed.groupBy("title_key")
            .agg(F.count_distinct("id").alias("books"),
                 F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.col("books") >= 2))


def approx_distinct_titles(records: DataFrame, lg_entries: int = 16) -> DataFrame:
    """Estimated distinct title keys per run, plus a NULL run for all runs.

    Each run gets a theta sketch; the overall row is the union of the run
    sketches, so the data is scanned once. A sketch with 2**lg_entries
    entries is exact below that many distinct keys and has a relative
    standard error of about 1/sqrt(2**lg_entries) beyond it.
    """
    keyed = with_title_key(records).where(F.col("title_key").isNotNull())
    per_run = keyed.groupBy("run_id").agg(
        F.theta_sketch_agg("title_key", lg_entries).alias("sketch"))
    checkpoint_dir(records.sparkSession)
    per_run = per_run.checkpoint()  # a sketch for each run
    runs = per_run.select("run_id", F.theta_sketch_estimate("sketch").alias("distinct_titles"))
    overall = per_run.agg(F.theta_union_agg("sketch", lg_entries).alias("sketch")).select(
        F.lit(None).cast("long").alias("run_id"),
        F.theta_sketch_estimate("sketch").alias("distinct_titles"))
    return runs.unionByName(overall).select(
        "run_id", F.col("distinct_titles").cast("long").alias("distinct_titles"))


#: Sets of more words take looser groups that don't depend on the other set's size.
SHORT = 12
#: Groups of words that a short set has for each size of another one, at most.
MOST_GROUPS = 16


def word_sets(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, node) of every book with a non-empty title key, and (node, words) of
    each different set of words, numbered and stored."""
    checkpoint_dir(books.sparkSession)
    keyed = with_title_key(books).where(F.col("title_key").isNotNull()).select(
        "id", F.array_sort(F.array_distinct(F.split("title_key", " "))).alias("words"))
    sets = keyed.select("words").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    return keyed.join(sets, "words").select("id", "node"), sets


def near_duplicate_pairs(books: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All pairs of ids (id_a < id_b) whose title word sets have Jaccard
    similarity at least ``threshold``, with the exact similarity.

    Equal word sets are compared once; their ids are paired last."""
    titled, sets = word_sets(books)
    alike = similar_set_pairs(sets, threshold).unionByName(
        titled.groupBy("node").count().where("count > 1").select(F.col("node").alias("node_a"), F.col("node").alias("node_b"), F.lit(1.0).alias("similarity")))
    a, b = (titled.select(F.col("id").alias(i), F.col("node").alias(n)) for i, n in (("a", "node_a"), ("b", "node_b")))
    pairs = alike.join(a, "node_a").join(b, "node_b").where((F.col("node_a") != F.col("node_b")) | (F.col("a") < F.col("b")))
    return pairs.select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"), "similarity")


def shared_groups(size: int, sizes: list[int], threshold: float) -> list[tuple[int, int, list[int]]]:
    """The groups of words, as places in a set of ``size`` words, of which one is
    shared with every different set of one of the ``sizes`` that is alike.

    Sets of n and m words share at least s = t / (1 + t) * (n + m) of them. The
    first k of these are among the first n - s + k words of the one set and the
    first m - s + k of the other. Groups of k words meet only under equal tags,
    the two numbers before them: both sizes, or 0 and k where one set is long."""
    groups = set()
    for other in sizes:
        low, high = sorted((size, other))
        if low < threshold * high - 1e-9:
            continue
        if high <= SHORT:
            shared = max(1, ceil(threshold / (1 + threshold) * (low + high) - 1e-9))
            if shared > low or shared == high:  # only equal sets share so many
                continue
            k = max(k for k in range(1, shared + 1) if k == 1 or comb(high - shared + k, k) <= MOST_GROUPS)
            tag = (low, high)
        else:
            shared = max(1, ceil(threshold * size - 1e-9))
            k = min(2, ceil(threshold * (SHORT + 1) - 1e-9))
            tag = (0, k)
        groups.update((*tag, places) for places in combinations(range(min(size, size - shared + k)), k))
    return [(a, b, list(places)) for a, b, places in sorted(groups)]


def similar_set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """(node_a, node_b, similarity) for node_a < node_b whose different word
    sets reach ``threshold`` Jaccard similarity."""
    spark = sets.sparkSession
    exploded = sets.select("node", F.explode("words").alias("word"))
    freq = exploded.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    # Global word order: rarest first, ties by the word itself.
    ordered = exploded.join(freq, "word").groupBy("node").agg(F.array_sort(F.collect_list(F.struct("df", "word"))).getField("word").alias("words"))
    sizes = sorted(r.n for r in sets.select(F.size("words").alias("n")).distinct().collect())  # lengths of titles
    groups = spark.createDataFrame([(n, *g) for n in sizes for g in shared_groups(n, sizes, threshold)], "n int, low int, high int, places array<int>")
    groups = groups.groupBy("n").agg(F.collect_list(F.struct("low", "high", "places")).alias("groups"))
    groups_of = F.transform("groups", lambda g: F.struct(F.xxhash64(g["low"], g["high"], F.transform(g["places"], lambda i: F.get("words", i))).alias("key"),
                                                         g["low"].isin(0, F.col("n")).alias("smaller"), ((g["low"] == 0) | (g["high"] == F.col("n"))).alias("larger")))
    keyed = ordered.withColumn("n", F.size("words")).join(F.broadcast(groups), "n").select("node", F.inline(F.array_distinct(groups_of)))
    # Sets of one size don't meet under the tag for a smaller and a larger one, so a long series stays apart.
    met = keyed.where("smaller").select("key", F.col("node").alias("a")).join(keyed.where("larger").select("key", F.col("node").alias("b")), "key")
    candidates = met.where(F.col("a") != F.col("b")).select(F.least("a", "b").alias("node_a"), F.greatest("a", "b").alias("node_b")).distinct()
    sa = sets.select(F.col("node").alias("node_a"), F.col("words").alias("wa"))
    sb = sets.select(F.col("node").alias("node_b"), F.col("words").alias("wb"))
    scored = candidates.join(sa, "node_a").join(sb, "node_b")
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    return (scored.select("node_a", "node_b", sim.alias("similarity"))
            .where(F.col("similarity") >= F.lit(float(threshold))))


def title_clusters(books: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Books whose titles are transitively near-duplicates, as clusters.

    Books whose titles have the same words are one node, so a title held by many
    books never expands into all their pairs; the similarity graph and its
    components are built over the distinct sets, then mapped back to ids.
    """
    titled, sets = word_sets(books)
    comps = connected_components(similar_set_pairs(sets, threshold).select("node_a", "node_b"))
    with_comp = titled.join(comps, "node", "left").select("id", F.coalesce("component", "node").alias("component"))
    sized = with_comp.groupBy("component").agg(F.min("id").alias("cluster_id"),
                                               F.count(F.lit(1)).alias("size"))
    clustered = with_comp.join(sized.where(F.col("size") >= 2), "component")
    return clustered.select("id", "cluster_id", "size")


# DuckDB's spelling of the Unicode White_Space set, for the title key.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

DUPLICATE_TITLES_SQL = """
WITH k AS (
  SELECT id, regexp_replace(regexp_replace(lower(nfc_normalize(name)), '^{ws}+|{ws}+$', '', 'g'),
                            '{ws}+', ' ', 'g') AS title_key
  FROM book_snapshot)
SELECT title_key, count(DISTINCT id) AS books, list_sort(list(DISTINCT id)) AS ids
FROM k WHERE title_key IS NOT NULL AND title_key <> ''
GROUP BY title_key HAVING count(DISTINCT id) >= 2
""".replace("{ws}", _WS)
