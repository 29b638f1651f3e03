"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint takes one bit from the majority of the hashes of a document's
word shingles, so copies with few edits differ in few bits. Documents with
equal fingerprints are one node. Fingerprints within ``max_bits`` of each
other agree in whole blocks of bits, which deal them into shards; each shard
is searched by a BK-tree, whose children lie at an integer Hamming distance
from their parent, so that only edges within the radius are followed. Every
shard returns a spanning set of links instead of all pairs, and the links
give the groups. Trees are built where their shard's rows are, not sent to
every executor: they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.text_arrays import text_slices
from shelfspark.operators.components import connected_components
from shelfspark.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that a task compares at once; fuller shards are split.
SHARD_ROWS = 50_000
#: Mean fingerprints of a shard at which more, finer shards pay.
FULL_SHARD = 200
LEAF = 48


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends, strict=False)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text_col: str = "text", out_col: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint (long) of every whole text. ASCII letters count as
    lower case and words are parted by ASCII white space. NULL, empty and
    blank texts have fingerprint 0."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(t, shingle_words) for a, b in text_slices(texts) for t in texts.slice(a, b - a).to_pylist()], pa.int64())

    return df.withColumn(out_col, hashed(F.col(text_col)))


class Groups:
    """Disjoint sets over 0..n-1, joined by arrays of links."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def find(self, x: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[x]
            if (up == self.parent[up]).all():
                return up
            self.parent[x] = self.parent[up]

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.find(a), self.find(b)
            apart = x != y
            if not apart.any():
                return
            a, b = np.minimum(x[apart], y[apart]), np.maximum(x[apart], y[apart])
            np.minimum.at(self.parent, b, a)


def near_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all distinct fingerprints (uint64) within ``max_bits``
    of each other, directly or through others.

    The BK-tree is built and searched in one descent: at a node, the others
    are its children by distance, and a query goes on only into children whose
    distance from the node differs from its own by ``max_bits`` at most.
    """
    groups = Groups(len(prints))
    stack = [(np.arange(len(prints)), np.arange(len(prints)))]
    while stack:
        nodes, queries = stack.pop()
        if len(nodes) <= LEAF:
            for at in range(0, len(queries), 65_536):
                part = queries[at:at + 65_536]
                q, n = np.nonzero(np.bitwise_count(prints[part][:, None] ^ prints[nodes][None, :]) <= max_bits)
                groups.join(part[q], nodes[n])
            continue
        top, nodes = nodes[0], nodes[1:]
        far = np.bitwise_count(prints[queries] ^ prints[top]).astype(np.int64)
        near = queries[far <= max_bits]
        groups.join(near, np.full(len(near), top))
        edge = np.bitwise_count(prints[nodes] ^ prints[top])
        for distance in np.unique(edge).tolist():
            follow = queries[np.abs(far - distance) <= max_bits]
            if len(follow):
                stack.append((nodes[edge == distance], follow))
    root = groups.find(np.arange(len(prints)))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return linked, root[linked]


def shard_masks(n: int, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree in
    all bits of one mask. More distinct fingerprints (``n``) get finer masks."""
    blocks = max_bits + 1
    while blocks < max_bits + 4 and n > FULL_SHARD << 64 * (blocks - max_bits) // blocks:
        blocks += 1
    cut = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cut, cut[1:], strict=False)]
    return [sum(c) for c in combinations(bits, blocks - max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(prints: DataFrame, col: str = "fingerprint", max_bits: int = MAX_BITS) -> DataFrame:
    """(node_a, node_b): links between distinct fingerprints that join all
    those within ``max_bits`` bits of each other.

    A shard of over ``SHARD_ROWS`` fingerprints is cut into parts, and a task
    takes each pair of parts, so no task ever holds a whole hot shard.
    """
    distinct = prints.select(F.col(col).alias("p")).distinct()
    masks = shard_masks(distinct.count(), max_bits)
    dealt = distinct.select("p", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("p").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)])).alias("s")) \
        .select("p", "s.mask", "s.key")
    # Shards of one fingerprint have no links; the sizes also tell which shards to split.
    sizes = dealt.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / SHARD_ROWS).cast("int")
    mine = F.pmod(F.xxhash64("p"), F.col("parts")).cast("int")
    cells = (dealt.join(sizes, ["mask", "key"]).withColumn("parts", parts).withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))))
             .select("mask", "key", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"), "p"))
    cell = ["mask", "key", "i", "j"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            rows = [np.concatenate(x) for x in zip(held, batch, strict=True)] if held and batch else held or batch
            if rows is None:
                return
            new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in rows[:4]], axis=0)) + 1
            bounds = [0, *new.tolist(), *([len(rows[0])] if batch is None else [])]
            links = [near_links_of(rows[4][a:b], max_bits) for a, b in zip(bounds, bounds[1:], strict=False) if b - a > 1]
            a, b = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node_a", "node_b"])
            held = [c[bounds[-1]:] for c in rows]  # the last cell may go on in the next batch

    return cells.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(search, "node_a long, node_b long")


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray] | None]:
    """The columns of every batch that has rows, then None."""
    for batch in batches:
        if batch.num_rows:
            yield [c.to_numpy(zero_copy_only=False) for c in batch.columns]
    yield None


def near_links_of(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    a, b = near_links(prints.view(np.uint64), max_bits)
    return prints[a], prints[b]


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint as 16 hex digits, component_id) for every row of ``df``.

    ``component_id`` is the smallest id that links of ``max_bits`` differing
    bits or fewer lead to, the row's own included. Rows without an id keep
    their group's id, or NULL if no row of the group has one.
    """
    checkpoint_dir(df.sparkSession)
    rows = add_fingerprints(df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "p", shingle_words) \
        .select("id", "p").checkpoint()
    nodes = rows.groupBy("p").agg(F.min("id").alias("lowest")).checkpoint()
    groups = connected_components(near_fingerprints(nodes, "p", max_bits))
    lowest = nodes.join(groups, F.col("p") == F.col("node"), "left")
    joined = lowest.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("lowest").alias("group_lowest"))
    ids = lowest.join(joined, "component", "left").select("p", F.coalesce("group_lowest", "lowest").alias("component_id"))
    return rows.join(ids, "p").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("p")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``df`` without near copies: of each group, the row with the
    smallest id stays. Rows that repeat that id are reduced to one; rows
    without an id have no group of their own and stay."""
    groups = near_duplicate_groups(df, id_col, text_col, shingle_words, max_bits).checkpoint()
    gone = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    kept = df.join(gone, id_col, "left_anti").select(*df.columns)
    repeated = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).count().where("count > 1")
    if repeated.isEmpty():
        return kept
    return kept.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).unionByName(kept.where(F.col(id_col).isNull()))
