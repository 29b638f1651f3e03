"""Token ids in grammar-compressed binary files.

Documents are put in order of their ids, encoded, and written by blocks. Each
block is compressed by Re-Pair: frequent pairs of neighbouring symbols are
replaced by new ones again and again, and the file keeps a rule for each new
symbol with the number of ids that it stands for. No symbol reaches from one
document into the next, so any document can be read and decoded alone.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import BinaryIO
from unicodedata import normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfspark.llm.bpe_codec import printable_bytes
from shelfspark.llm.known_pieces import KnownPieces
from shelfspark.llm.shared_files import read_file, write_file
from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import every_other, text_slices

MAGIC = b"TOKENS1\n"
END_ID = 1
#: Ids that one grammar covers, unless a single document has more.
BLOCK_IDS = 2_000_000
#: Bytes of texts that are encoded together, each of their pieces looked up once.
SLICE_BYTES = 1 << 23
#: Symbols are 16-bit numbers: token ids first, then the grammar's.
SYMBOLS = 1 << 16
ROUNDS, RULES_A_ROUND, LEAST_COUNT = 8, 3_000, 8
MULTIPLIER = np.uint32(2_654_435_769)
#: What the vocabulary puts after a word's last letter, and the character that stands for it here.
WORD_END, END_MARK = "</w>", "\x01"
#: The tokenizer's words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
#: Special tokens, the end mark itself, and a letter whose lower case depends on its place.
UNLIKE = re.compile(f"<\\||{END_MARK}|Σ")
RESULT = "doc_id long, start long, n_tokens long, ids_crc32 long"


class PieceEncoder:
    """Encodes texts with a BPE tokenizer that lower-cases, parts words at white
    space and marks their ends, each new piece between spaces or line breaks
    only once.

    The end mark becomes a character of its own after each word. Its merges come
    first, so many words are merged in one call and give the tokenizer's ids.
    Pieces that this doesn't hold for are left to the tokenizers library."""

    def __init__(self, tokenizer: str):
        self.spec, self.known, self.library = tokenizer, KnownPieces(), None

    def _open(self) -> None:
        """Build what a worker needs; none of it can be sent to one."""
        self.library = Tokenizer.from_str(self.spec)
        self.library.no_truncation()
        self.library.no_padding()
        letters, ranks, special = printable_bytes(), {}, {t["content"] for t in json.loads(self.spec)["added_tokens"]}
        for token, i in json.loads(self.spec)["model"]["vocab"].items():
            if token not in special:
                ranks[bytes(letters[c] for c in token.removesuffix(WORD_END)) + END_MARK.encode() * token.endswith(WORD_END)] = i
        self.ends_word = np.zeros(self.library.get_vocab_size(), bool)
        self.ends_word[[i for token, i in ranks.items() if token.endswith(END_MARK.encode()) and len(token) > 1]] = True
        self.merges = tiktoken.Encoding("word-ends", pat_str=f"[^{END_MARK}]+{END_MARK}", mergeable_ranks=ranks, special_tokens={})
        self.words = regex.compile(WORDS).findall

    def _learn(self, pieces: list[str]) -> None:
        plain, words = [], []
        for piece in pieces:
            if UNLIKE.search(piece):
                self.known[piece] = np.array(self.library.encode(piece, add_special_tokens=False).ids, "<u2").tobytes()
            else:
                plain.append(piece)
                words.append(self.words((piece if piece.isascii() else normalize("NFC", piece)).lower()))
        if any(words):
            ids = self.merges.encode_to_numpy(END_MARK.join(chain.from_iterable(words)) + END_MARK)
            ends = np.append(0, np.flatnonzero(self.ends_word[ids]) + 1)[np.cumsum([0, *map(len, words)])] * 2
            data, bounds = ids.astype("<u2").tobytes(), ends.tolist()
            self.known.update((p, data[a:b]) for p, a, b in zip(plain, bounds, bounds[1:], strict=False))
        else:
            self.known.update(dict.fromkeys(plain, b""))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        if self.library is None:
            self._open()
        parted = pa.compute.split_pattern(pa.array([t.replace("\n", " ") for t in texts], pa.string()), " ")
        numbered = parted.flatten().dictionary_encode()
        pieces, known = numbered.dictionary.to_numpy(zero_copy_only=False).tolist(), self.known  # each of the batch's pieces once
        new = [p for p in pieces if p not in known]
        if new:
            self._learn(new)
        found = [*map(known.__getitem__, pieces)]
        known.settle(new)
        ids, sizes = np.frombuffer(b"".join(found), "<u2"), np.fromiter(map(len, found), np.int64, len(found)) // 2
        at, place = np.cumsum(sizes) - sizes, numbered.indices.to_numpy()
        upto = np.append(0, np.cumsum(sizes[place]))
        flat = ids[np.repeat(at[place] - upto[:-1], sizes[place]) + np.arange(upto[-1])]
        bounds = upto[parted.offsets.to_numpy()].tolist()
        return [flat[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def compress(ids: np.ndarray, sizes: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair over documents that lie one after another in ``ids``.

    Returns the symbols, how many each document has, and the rules: row i says
    which two symbols ``first_symbol + i`` stands for. A round replaces many
    frequent pairs at once; where two of them overlap, the more frequent wins.
    """
    symbols, last = ids.astype(np.uint32), np.zeros(len(ids), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    rules = np.empty((0, 2), np.uint32)
    for _ in range(ROUNDS):
        pairs = symbols[:-1] << 16 | symbols[1:]
        ordered = np.sort(pairs[~last[:-1]])
        begin = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.empty(0, np.int64)
        count = np.diff(np.append(begin, len(ordered)))
        room = min(RULES_A_ROUND, SYMBOLS - first_symbol - len(rules))
        top = np.flatnonzero(count >= LEAST_COUNT)
        top = top[np.argsort(-count[top], kind="stable")[:room]]
        if not len(top):
            break
        chosen = ordered[begin[top]]  # the most frequent pair first
        # Pairs find their rank by a hash; of two in one slot, the more frequent one takes it.
        slots = np.zeros(SYMBOLS, np.int32)
        slots[(chosen[::-1] * MULTIPLIER) >> 16] = np.arange(len(chosen), 0, -1)
        found = slots[(pairs * MULTIPLIER) >> 16]
        hit = np.flatnonzero(found)
        hit = hit[(chosen[found[hit] - 1] == pairs[hit]) & ~last[hit]]
        rank = np.full(len(symbols) + 1, len(chosen), np.int32)  # rank[i + 1] is that of the pair at i
        rank[hit + 1] = found[hit] - 1
        here = rank[1:]
        take = every_other(np.flatnonzero((here < len(chosen)) & (here <= rank[:-1]) & (here <= np.append(here[1:], len(chosen)))))
        symbols[take] = first_symbol + len(rules) + here[take]
        last[take] = last[take + 1]
        keep = np.ones(len(symbols), bool)
        keep[take + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules = np.concatenate([rules, np.stack([chosen >> 16, chosen & 0xFFFF], axis=1)])
        if len(take) < len(symbols) // 50:
            break
    counts = np.zeros(len(sizes), np.int64)
    counts[sizes > 0] = np.diff(np.append(-1, np.flatnonzero(last)))
    return symbols.astype("<u2"), counts, rules.astype("<u2")


class Grammar:
    """Expands symbols: ``length`` and ``start`` of each one's ids in ``pool``."""

    def __init__(self, rules: np.ndarray, length: np.ndarray, first_symbol: int):
        self.length = np.concatenate([np.ones(first_symbol, np.int64), length])
        self.start = np.arange(len(self.length))
        self.start[first_symbol:] = first_symbol + np.cumsum(length) - length
        self.pool = np.arange(first_symbol + int(length.sum()))
        for i, (a, b) in enumerate(rules.tolist()):  # a rule names only symbols before its own
            at = self.start[first_symbol + i]
            for part in (a, b):
                size = self.length[part]
                self.pool[at:at + size] = self.pool[self.start[part]:self.start[part] + size]
                at += size

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.length[symbols]
        shift = np.repeat(self.start[symbols] - np.cumsum(sizes) + sizes, sizes)
        return self.pool[shift + np.arange(len(shift))].astype("<u4")


def write_block(out: BinaryIO, doc_ids: list[int | None], ids: list[np.ndarray], first_symbol: int) -> None:
    """Append one block: a line of JSON with the size of each array, then the arrays."""
    sizes = np.array([len(x) for x in ids], "<i8")
    symbols, counts, rules = compress(np.concatenate(ids), sizes, first_symbol)
    length = [1] * first_symbol
    for a, b in rules.tolist():
        length.append(length[a] + length[b])
    arrays = {"has_id": np.array([x is not None for x in doc_ids], "u1"), "doc_id": np.array([x or 0 for x in doc_ids], "<i8"), "n_tokens": sizes,
              "n_symbols": counts.astype("<i8"), "rules": rules, "length": np.array(length[first_symbol:], "<i8"), "symbols": symbols}
    head = json.dumps({"first_symbol": first_symbol, "arrays": {k: [v.dtype.str, v.size] for k, v in arrays.items()}}).encode()
    out.write(MAGIC + head + b"\n" + b"".join(v.tobytes() for v in arrays.values()))


def read_blocks(source: BinaryIO) -> Iterator[tuple[dict[str, np.ndarray], Grammar]]:
    """The arrays and the grammar of each block of a file."""
    while magic := source.read(len(MAGIC)):
        if magic != MAGIC:
            raise ValueError("not a token file")
        head = b""
        while not head.endswith(b"\n"):
            head += source.read(1)
        spec = json.loads(head)
        arrays = {k: np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind) for k, (kind, n) in spec["arrays"].items()}
        yield arrays, Grammar(arrays["rules"].reshape(-1, 2), arrays["length"], spec["first_symbol"])


def read_document(arrays: dict[str, np.ndarray], grammar: Grammar, i: int) -> np.ndarray:
    """The ids of one document of a block, without decoding the others."""
    end = int(arrays["n_symbols"][:i + 1].sum())
    return grammar.expand(arrays["symbols"][end - int(arrays["n_symbols"][i]):end])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID) -> list[tuple[str, int]]:
    """Encode every whole text, add ``end_id`` to each, and write them in order
    of their ids to a shared folder. Returns each file's name and number of ids,
    in order. NULL counts as an empty text; rows without an id come first."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    first_symbol = 1 + max(end_id, Tokenizer.from_str(spec).get_vocab_size() - 1)
    if first_symbol >= SYMBOLS:
        raise ValueError(f"ids of {first_symbol} and more don't fit these files")
    # A vocabulary. Workers keep what they broadcast, so later tasks know the pieces of earlier ones.
    shared = share(docs.sparkSession, PieceEncoder(spec))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, end = shared(), TaskContext.get().partitionId(), np.array([end_id], "<u2")
        name = f"tokens-{part:06}.bin"

        def fill(out: BinaryIO) -> int:
            doc_ids, ids, held, total = [], [], 0, 0
            for batch in batches:
                for a, b in text_slices(batch.column(1), SLICE_BYTES):
                    new = encoder.encode_batch([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                    for doc_id, found in zip(batch.column(0).slice(a, b - a).to_pylist(), new, strict=True):
                        doc_ids.append(doc_id)
                        ids.append(np.concatenate([found, end]))
                        held += len(ids[-1])
                        if held >= BLOCK_IDS:
                            write_block(out, doc_ids, ids, first_symbol)
                            doc_ids, ids, held, total = [], [], 0, total + held
            if ids:
                write_block(out, doc_ids, ids, first_symbol)
            return total + held

        total = write_file(folder, name, fill)
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "ids": [total]}, pa.schema([("part", pa.int64()), ("name", pa.string()), ("ids", pa.int64())]))

    files = rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, "part long, name string, ids long")
    return [(r.name, r.ids) for r in sorted(files.collect(), key=lambda r: r.part) if r.ids]  # a row for each partition


def token_digests(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Write all documents' ids, read the files back, and return for each
    document its first id's place among all ids, its number of ids and their
    CRC-32. Extra columns don't matter; an empty table gives no rows."""
    spark, files = docs.sparkSession, write_token_files(docs, tokenizer, folder)
    starts = accumulate((n for _, n in files), initial=0)
    listed = spark.createDataFrame([(name, at) for (name, _), at in zip(files, starts, strict=False)], "name string, start long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (x for b in batches for x in b.to_pylist()):
            at = row["start"]
            with read_file(folder, row["name"]) as source:
                for arrays, grammar in read_blocks(source):
                    ids, size = grammar.expand(arrays["symbols"]), arrays["n_tokens"]
                    ends = np.cumsum(size)
                    crcs = [crc32(ids[e - n:e]) for e, n in zip(ends.tolist(), size.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(arrays["doc_id"], mask=arrays["has_id"] == 0), pa.array(at + ends - size), pa.array(size), pa.array(crcs, pa.int64())],
                                                     names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    at += len(ids)

    return listed.repartition(max(1, len(files))).mapInArrow(read, RESULT)
