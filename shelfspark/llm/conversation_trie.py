"""Shared beginnings of conversations as a prefix trie.

Every distinct sequence of first turns is a node. The trie is built by van Emde
Boas recursion: sequences are cut at half their depth, the part above each cut
gets a name, and the upper trie and the forests below the cuts are halved in the
same way. Names of a cut don't depend on each other, so all levels of the
recursion run at once, each as rows of one join, and a conversation of any
length takes part with the logarithm of its length. Totals are grafted back
likewise: what a forest below a cut holds is added to the nodes above that cut.

A name is the XOR of hashes of (turn, position), 128 bits in all, so partial
names are combined before any shuffle and equal beginnings cost one row a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ids whose higher bits agree are joined into one text before the digest.
RUN_BITS = 12


class Trie(NamedTuple):
    """``nodes``: a row for each node, named by (``x``, ``y``). ``ends``: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, pos (from 0), role, text, n_turns of every turn that has a conversation.

    Turns are ordered by ``turn``, NULL first, then by role and text, which are
    empty where they are NULL. A conversation may span many partitions: each
    numbers its own rows and adds those of the partitions before it.
    """
    checkpoint_dir(turns.sparkSession)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    parted = rows.repartitionByRange("conv_id", "turn").withColumn("part", F.spark_partition_id())
    here = Window.partitionBy("part", "conv_id")
    placed = parted.select("*", (F.row_number().over(here.orderBy("turn", "role", "text")) - 1).cast("long").alias("place")).checkpoint()
    counts = placed.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = counts.select("conv_id", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"), F.sum("n").over(whole).alias("n_turns"))
    return placed.join(before, ["conv_id", "part"]).select("conv_id", (F.col("before") + F.col("place")).alias("pos"), "role", "text", "n_turns")


LEVELS = "array<int>"
CUTS = "array<struct<level:int,x:bigint,y:bigint>>"


def _levels(levels: int, below: bool) -> Column:
    """The levels of the recursion at which a position lies below the cut of its
    block, or above a cut that its conversation reaches."""
    def side(k: int) -> Column:
        lower = F.col("pos").bitwiseAND(1 << k) != 0
        return lower if below else ~lower & (F.expr(f"shiftleft(shiftright(pos, {k}) + 1, {k})") < F.col("n_turns"))

    return F.array_compact(F.array(*[F.when(side(k), k) for k in range(levels)]).cast(LEVELS))


def _block() -> Column:
    return F.expr("shiftright(pos, level + 1)").alias("block")


def _named(column: str, cuts: Column | None = None) -> Column:
    """The name of all the blocks in ``cuts`` together."""
    return F.aggregate(F.col("cuts") if cuts is None else cuts, F.lit(0).cast("long"), lambda total, cut: total.bitwiseXOR(cut[column]))


def _paths(turns: DataFrame) -> DataFrame:
    """Every position of every conversation with the names of its node (x, y),
    the node above (up_x, up_y) and the cuts that it lies below."""
    place = F.struct("role", "text", "pos")
    hashed = numbered_turns(turns).select(
        "conv_id", "pos", "n_turns", F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        F.xxhash64(place).alias("x"), F.xxhash64(F.lit("second"), place).alias("y")).checkpoint()
    levels = int(hashed.agg(F.max("pos")).first()[0] or 0).bit_length()
    parts = hashed.select("conv_id", "pos", "x", "y", F.explode(_levels(levels, below=False)).alias("level")).select(
        "conv_id", "level", _block(), "x", "y").groupBy("conv_id", "level", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    below = hashed.select("conv_id", "pos", F.explode(_levels(levels, below=True)).alias("level")).select("conv_id", "pos", "level", _block())
    found = below.join(parts, ["conv_id", "level", "block"]).groupBy("conv_id", "pos").agg(F.collect_list(F.struct("level", "x", "y")).alias("cuts"))
    # A cut is named by its own block and those of higher levels, which end where it begins.
    above = lambda cut: F.filter("cuts", lambda other: other["level"] >= cut["level"])
    return hashed.join(found, ["conv_id", "pos"], "left").withColumn("cuts", F.coalesce("cuts", F.array().cast(CUTS))).select(
        "conv_id", "pos", "n_turns", "words", F.lit(levels).alias("levels"), _named("x").alias("up_x"), _named("y").alias("up_y"),
        F.col("x").bitwiseXOR(_named("x")).alias("x"), F.col("y").bitwiseXOR(_named("y")).alias("y"),
        F.transform("cuts", lambda cut: F.struct(cut["level"].alias("level"), _named("x", above(cut)).alias("x"), _named("y", above(cut)).alias("y"))).alias("cuts")).checkpoint()


def _totals(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over each node's subtree.

    The forest below a cut counts for every node of the block above the cut.
    One conversation through the cut has them all on its path."""
    levels = (paths.select("levels").first() or [0])[0]
    forests = nodes.select("conv_id", "pos", "leaves", "saved", F.explode("cuts").alias("cut")).select(
        "conv_id", "pos", "leaves", "saved", "cut.*").groupBy("level", "x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.min(_block()).alias("block"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    above = paths.select("conv_id", "pos", "x", "y", F.explode(_levels(levels, below=False)).alias("level")).select("conv_id", "level", _block(), "x", "y")
    grafted = above.join(forests.drop("x", "y"), ["conv_id", "level", "block"]).select("x", "y", "leaves", "saved")
    return grafted.union(nodes.select("x", "y", "leaves", "saved")).groupBy("x", "y").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name more, which have no turns and end at the
    root. Rows without a conv_id are left out; repeated rows are turns of their
    own; other columns don't matter. Without conversations the trie is empty.

    Nodes: x, y (the root: 0, 0), depth, conv_id (smallest member),
    parent_conv_id, n_convs, n_children, n_leaves and saved_tokens: the words
    of last turns that members share with another member, over the subtree.
    Ends: conv_id, x, y.
    """
    checkpoint_dir(turns.sparkSession)
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id"))
    ids = (ids if conversations is None else ids.union(conversations.select(F.col("conv_id").cast("long")))).where("conv_id IS NOT NULL").distinct()
    paths = _paths(turns)
    nodes = paths.groupBy("x", "y").agg(F.min(F.struct("conv_id", "pos", "up_x", "up_y", "words", "cuts")).alias("first"), F.count("*").alias("n_convs")).select("x", "y", "first.*", "n_convs")
    children = paths.select("x", "y", "up_x", "up_y").distinct().groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["x", "y"], "left").select(
        "x", "y", "conv_id", "pos", "up_x", "up_y", "cuts", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")).checkpoint()

    top = ids.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).first()
    root = nodes.agg(F.count_if(F.col("pos") == 0).alias("n_children"), F.greatest(F.coalesce(F.sum("leaves"), F.lit(0)), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens")).where(F.lit(top.n_convs > 0)).select(
        *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "depth")], F.lit(top.conv_id).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(top.n_convs).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_tokens")
    parents = nodes.where("n_children > 0").select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id"))
    deeper = nodes.where("pos > 0").join(parents, ["up_x", "up_y"]).select("x", "y", "pos", "conv_id", "parent_conv_id", "n_convs", "n_children")
    first = nodes.where("pos = 0").select("x", "y", "pos", "conv_id", F.lit(top.conv_id).cast("long").alias("parent_conv_id"), "n_convs", "n_children")
    below = deeper.union(first).join(_totals(paths, nodes), ["x", "y"]).select(
        "x", "y", (F.col("pos") + 1).alias("depth"), "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")

    ends = paths.where("pos = n_turns - 1").select("conv_id", "x", "y")
    silent = ids.join(ends.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    return Trie(root.union(below), ends.union(silent))


def ends_digests(ends: DataFrame) -> DataFrame:
    """For each node (x, y) at which conversations end, the SHA-256 of their
    decimal ids in numeric order, joined by commas.

    Ids are joined by runs first, so a node where very many end costs its task
    one short row for thousands of them, and the digest is fed run by run."""
    runs = ends.groupBy("x", "y", F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids")), strict=True):
                if (x, y) == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("x", "y", "ends_sha256"), r, strict=True)) for r in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([{"x": node[0], "y": node[1], "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("x", pa.int64()), ("y", pa.int64()), ("ends_sha256", pa.string())])
    return runs.repartition("x", "y").sortWithinPartitions("x", "y", "run").mapInArrow(digest, "x long, y long, ends_sha256 string")
