"""Documents packed into training sequences of a fixed number of tokens.

How many pieces have each length is all that packing needs to know: a table of
``capacity`` counts, whatever the corpus. Large-item matching fills it. Pieces
above a third of a sequence go in pairs, the largest with the largest partner
that fits; smaller ones go into the tightest gap left, the longest first. Runs
of equal pieces are placed at once, and each task then looks up its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.bpe_codec import ByteBpe, Encoder
from shelfspark.llm.shared_files import read_file, write_file
from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import text_slices
from shelfspark.session import checkpoint_dir, scratch_path

#: Where byte-level BPE parts words, as the tokenizers library does.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"
SEQUENCE = "sequence_id long, ids array<int>, pieces array<struct<offset:bigint,doc_id:bigint,piece:int,start:bigint,length:bigint>>"


class TextEncoder:
    """Encodes whole texts with a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        self.bpe = ByteBpe(path)
        if np.any(np.diff(self.bpe.merged[np.argsort(self.bpe.ranks)]) <= 0):
            raise ValueError("ids must follow the order of merges")
        self.fast, self.slow = None, None
        self.width = "<u2" if len(self.bpe.tokens) <= 1 << 16 else "<u4"

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None:  # built by each worker
            special = self.bpe.special
            ranks = {token: i for i, token in enumerate(self.bpe.tokens) if i not in special.values()}
            self.fast = tiktoken.Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern
            self.slow = self.slow or Encoder(self.bpe)
            return self.slow.encode_batch([text])[0]


class Run(NamedTuple):
    """Pieces of one ``length``, numbered from ``first``: ``per`` side by side
    from ``offset`` in sequence ``sequence``, as many in the next, and so on."""

    length: int
    first: int
    per: int
    sequence: int
    offset: int


def plan_sequences(counts: list[int], capacity: int) -> list[Run]:
    """Place ``counts[n]`` pieces of each length n up to ``capacity``."""
    left, placed = [*counts], [0] * len(counts)
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens at the end: first sequence, number of sequences
    runs, opened = [], 0

    def place(length: int, n: int, per: int, sequence: int, offset: int) -> None:
        runs.append(Run(length, placed[length], per, sequence, offset))
        placed[length] += n
        left[length] -= n

    large = capacity // 3
    for length in range(capacity, large, -1):
        while left[length]:
            partner = next((p for p in range(min(capacity - length, length), large, -1) if left[p] > (p == length)), 0)
            if partner == length:
                n = left[length] // 2
                place(length, 2 * n, 2, opened, 0)
            else:
                n = min(left[length], left[partner]) if partner else left[length]
                place(length, n, 1, opened, 0)
                if partner:
                    place(partner, n, 1, opened, length)
            gaps.setdefault(capacity - length - partner, []).append((opened, n))
            opened += n

    for length in range(large, 0, -1):
        gap = length
        while left[length]:
            while gap < capacity and not gaps.get(gap):
                gap += 1
            if gaps.get(gap):
                sequence, n = gaps[gap].pop()
            else:
                gap, sequence, n = capacity, opened, -(-left[length] // (capacity // length))
                opened += n
            per = min(gap // length, left[length])
            used = min(n, left[length] // per)
            place(length, used * per, per, sequence, capacity - gap)
            gaps.setdefault(gap - per * length, []).append((sequence, used))
            if used < n:
                gaps.setdefault(gap, []).append((sequence + used, n - used))
    return runs


def _cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece: all but a document's first are full."""
    pieces = np.maximum(1, -(-sizes // capacity))
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = sizes - (pieces - 1) * capacity
    return doc, number, np.where(number > 0, first[doc] + (number - 1) * capacity, 0), np.where(number > 0, capacity, first[doc])


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Each piece's number among those of its length; ``seen`` counts them on."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    counts = np.diff(np.append(begin, len(ordered)))
    out = np.empty(len(lengths), np.int64)
    out[order] = np.arange(len(ordered)) - np.repeat(begin, counts) + seen[ordered]
    seen[ordered[begin]] += counts
    return out


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, add ``end_id``, and give each a place in a sequence.

    Returns a row for each piece: doc_id, piece, start (its document's ids
    before it), length, sequence_id, offset and ids (unsigned little-endian, 2
    bytes each if the vocabulary allows, else 4). Only documents longer than
    ``capacity`` are cut; their first piece takes what the full ones leave. NULL
    counts as an empty text, repeated rows are documents of their own, other
    columns don't matter, and an empty table gives no pieces.

    Ids are written to the shared folder once, so that no text is encoded again
    when their places are known.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    folder, encoder = scratch_path(spark, "pieces"), TextEncoder(tokenizer)
    width, shared = encoder.width, share(spark, encoder)
    stored = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("number", pa.int64()), ("ids", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part, end = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId(), np.array([end_id], width)

        def fill(out) -> None:
            with pa.ipc.new_stream(out, stored, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                for batch in batches:
                    for a, b in text_slices(batch.column(1), 1 << 22):
                        ids = []
                        for text in batch.column(1).slice(a, b - a).to_pylist():
                            ids += [shared().encode(text).astype(width), end] if text else [end]
                        flat = np.concatenate(ids)
                        ends = np.flatnonzero(np.fromiter((x is end for x in ids), bool, len(ids)))
                        upto = np.cumsum([len(x) for x in ids])[ends]
                        sizes = np.diff(np.append(0, upto))
                        doc, piece, start, length = _cut(sizes, capacity)
                        bounds = np.append(0, np.cumsum(length) * flat.itemsize)
                        data = pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(flat)])
                        stream.write_batch(pa.record_batch([batch.column(0).slice(a, b - a).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(_numbered(length, seen)), data], schema=stored))

        write_file(folder, f"{part}.arrow", fill)
        have = np.flatnonzero(seen)
        yield pa.record_batch([pa.array([part] * len(have), pa.int64()), pa.array(have), pa.array(seen[have])], names=["part", "length", "n"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    counts = rows.mapInArrow(write, "part long, length long, n long").checkpoint()
    sizes, files = [0] * (capacity + 1), 1
    for row in counts.groupBy("length").agg(F.sum("n").alias("n"), F.max("part").alias("part")).collect():  # a row for each length
        sizes[row.length], files = row.n, max(files, row.part + 1)
    plan = np.array(sorted(plan_sequences(sizes, capacity)), np.int64).reshape(-1, 5)  # its size depends on the capacity only
    places = share(spark, plan)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    parts = counts.select("part", "length", before.alias("before")).groupBy("part").agg(F.collect_list("length").alias("lengths"), F.collect_list("before").alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = places()
        keys = plan[:, 0] << 48 | plan[:, 1]
        for row in (x for b in batches for x in b.to_pylist()):
            offsets = np.zeros(capacity + 1, np.int64)
            offsets[row["lengths"]] = row["before"]
            with pa.ipc.open_stream(read_file(folder, f"{row['part']}.arrow")) as stream:
                for batch in stream:
                    length = batch.column("length").to_numpy()
                    number = batch.column("number").to_numpy() + offsets[length]
                    run = plan[np.searchsorted(keys, length << 48 | number, side="right") - 1]
                    turn, place = np.divmod(number - run[:, 1], run[:, 2])
                    columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length")]
                    yield pa.record_batch([*columns, pa.array(run[:, 3] + turn), pa.array(run[:, 4] + place * length), batch.column("ids")], names=["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"])

    return parts.repartition(files).mapInArrow(read, PIECE)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, ids, and pieces with their places."""
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            last = int(np.flatnonzero(held["offset"].to_numpy() == 0)[-1])  # its sequence may go on in the next batch
            if last:
                yield sequences(held.slice(0, last))
            held = held.slice(last)
        if held is not None:
            yield sequences(held)

    def sequences(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        length, begin = rows["length"].to_numpy(), np.flatnonzero(rows["offset"].to_numpy() == 0)
        data = b"".join(rows["ids"].to_pylist())
        ids = np.frombuffer(data, f"<u{len(data) // int(length.sum())}").astype(np.int32)
        ends = np.append(np.append(0, np.cumsum(length))[begin], len(ids))
        names = ["offset", "doc_id", "piece", "start", "length"]
        parts = pa.StructArray.from_arrays([rows[c].combine_chunks() for c in names], names)
        return pa.record_batch([rows["sequence_id"].combine_chunks().take(pa.array(begin)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                                pa.ListArray.from_arrays(pa.array(np.append(begin, len(length)), pa.int32()), parts)], names=["sequence_id", "ids", "pieces"])

    return pieces.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(assemble, SEQUENCE)


def piece_digests(sequences: DataFrame) -> DataFrame:
    """Every piece as its sequence holds it, with the CRC-32 of its ids (unsigned 32-bit, little-endian)."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, pieces = batch.column("ids"), batch.column("pieces")
            parts, size = pieces.flatten(), np.diff(pieces.offsets.to_numpy())
            offset, length = (parts.field(c).to_numpy() for c in ("offset", "length"))
            begin = np.repeat(ids.offsets.to_numpy()[:-1], size) - ids.offsets[0].as_py() + offset
            data = memoryview(ids.flatten().to_numpy().astype("<u4")).cast("B")
            crcs = [crc32(data[4 * a:4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist(), strict=True)]
            yield pa.record_batch([*(parts.field(c) for c in names[:4]), pa.array(crcs, pa.int64()), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), size)), parts.field("offset")], names=names)

    return sequences.mapInArrow(digest, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
