"""Byte-level BPE encoding and decoding of whole texts.

Encoding splits a text into the tokenizer's words and merges the symbols of
many words at once: all symbols lie in one flat array, a binary search over
the sorted pair keys finds each neighbouring pair's rank, and every round
merges each word's lowest-ranked pair. Words repeat, so a worker encodes each
new one once and keeps a bounded table of them beside the vocabulary.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shelfspark.llm.known_pieces import KnownPieces
from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import every_other, text_slices

NO_RANK = np.iinfo(np.int64).max
DIGEST_TYPE = "struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>"


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable bytes are themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """The vocabulary and merges of one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, to_byte = spec["model"]["vocab"], printable_bytes()
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.byte_ids[byte] = vocab[char]
        self.tokens = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.tokens[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)[order]

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols and the symbol that it merges into."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.ranks[at], NO_RANK), self.merged[at]

    def merge_words(self, letters: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie one after another in ``letters``, and how
        many each word has. ``sizes``: bytes of each word, at least 1.

        ``rank`` and ``into`` belong to the pair that starts at a symbol. A
        round merges each word's lowest-ranked pair, then looks up only the
        pairs beside the merged symbols; words without a pair left are done.
        """
        symbols = self.byte_ids[np.frombuffer(letters, np.uint8)]
        owner = np.repeat(np.arange(len(sizes)), sizes)
        rank, into = self._pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(owner[1:] != owner[:-1], True)] = NO_RANK
        done = []
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            keep = lowest != NO_RANK
            done.append((owner[~keep], symbols[~keep]))
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            take = every_other(np.flatnonzero((rank == lowest) & keep))
            symbols[take] = into[take]
            rank[take] = rank[take + 1]
            keep[take + 1] = False
            at = (np.cumsum(keep) - 1)[take]
            symbols, owner, rank, into = symbols[keep], owner[keep], rank[keep], into[keep]
            at = np.concatenate([at, at[at > 0] - 1])
            at = at[at + 1 < len(symbols)]
            at = at[owner[at] == owner[at + 1]]
            rank[at], into[at] = self._pairs(symbols[at], symbols[at + 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (owner, symbols)
        return symbols[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner, minlength=len(sizes))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


class Encoder:
    """Encodes texts with one tokenizer and remembers the pieces it has met.

    A piece is what lies between single spaces or starts at a line break. It
    has the same ids wherever it stands as long as white space doesn't meet
    white space around it; texts where it does are split as a whole.
    """

    def __init__(self, bpe: ByteBpe):
        self.bpe, self.known, self.split = bpe, KnownPieces(), ByteLevel(add_prefix_space=False).pre_tokenize_str

    def _segments(self, text: str) -> Iterator[str | int]:
        """The text between special tokens, and each special token as its id."""
        found = [(text.find(s), -len(s), s) for s in self.bpe.special if s in text]
        while found:
            at, _, special = min(found)
            yield text[:at]
            yield self.bpe.special[special]
            text = text[at + len(special):]
            found = [(text.find(s), -len(s), s) for s in self.bpe.special if s in text]
        yield text

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all texts, the bytes of each word and its number of ids."""
        letters, sizes, special = [], [], {}
        for part in (x for t in texts for x in self._segments(t)):
            if isinstance(part, int):
                special[len(sizes)] = part
                letters.append(b"\0")  # one byte has one id, which is replaced below
                sizes.append(1)
            else:
                letters.append(part.encode())
                sizes.extend(len(word) for word, _ in self.split(part))  # a character for each byte
        sizes = np.array(sizes, np.int64)
        ids, counts = self.bpe.merge_words(b"".join(letters), sizes)
        if special:
            ids[(np.cumsum(counts) - counts)[[*special]]] = [*special.values()]
        return ids, sizes, counts

    def _learn(self, keys: list[str], texts: list[str], joined: bool) -> None:
        """Encode new pieces. ``joined``: each begins with a space or a line
        break, so that no word would reach from one into the next, and they
        are split into words as one text."""
        if not keys:
            return
        ids, sizes, counts = self._encode(["".join(texts)] if joined else texts)
        starts = np.cumsum([0, *(len(t.encode()) for t in texts)])
        owner = np.searchsorted(starts, np.cumsum(sizes) - sizes, side="right") - 1
        ends = np.cumsum(np.bincount(owner, counts, len(texts)).astype(np.int64) * 4).tolist()
        data = ids.tobytes()
        self.known.update((k, data[a:b]) for k, a, b in zip(keys, [0, *ends[:-1]], ends, strict=True))

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        known, pieces = self.known, []
        for text in texts:
            # No piece holds a space: one in front marks a text's first piece, which follows none.
            pieces.append((" " + text.replace("\n", " \n")).split(" ")[1:])
            pieces[-1][0] = " " + pieces[-1][0]
        known[" "] = b""
        out = [[*map(known.get, ps)] for ps in pieces]
        new = {p for ps, ids in zip(pieces, out, strict=True) if None in ids for p, x in zip(ps, ids, strict=True) if x is None}
        alone = [p for p in new if self._stands_alone(p)]
        first, rest = [p for p in alone if p[0] == " "], [p for p in alone if p[0] != " "]
        self._learn(first, [p[1:] for p in first], joined=False)
        self._learn(rest, [p if p[0] == "\n" else " " + p for p in rest], joined=True)
        for i, ids in enumerate(out):
            if None in ids and None in (ids := [*map(known.get, pieces[i])]):
                ids = [self._encode([texts[i]])[0].tobytes()]
            out[i] = np.frombuffer(b"".join(ids), np.int32)
        known.settle(alone)
        return out

    def _stands_alone(self, piece: str) -> bool:
        text = piece[1:] if piece[:1] in (" ", "\n") else piece
        return bool(text) and not (text[0].isspace() or text[-1].isspace() or any(s in text for s in self.bpe.special))


def _encoded(batches: Iterator[pa.Array], encoder: Encoder) -> Iterator[tuple[pa.Array, Iterator[list[np.ndarray]]]]:
    for texts in batches:
        yield texts, (encoder.encode_batch([t or "" for t in texts.slice(a, b - a).to_pylist()]) for a, b in text_slices(texts))


def encode_texts(df: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as ``ids_col`` (array of int).

    ``tokenizer`` is the path of a byte-level BPE file of the tokenizers
    library. NULL and empty texts have no ids; special tokens written out in
    a text are encoded as such. A column named ``ids_col`` is replaced.
    """
    shared = share(df.sparkSession, Encoder(ByteBpe(tokenizer)))  # its size is the vocabulary's

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, slices in _encoded(batches, shared()):
            ids = [x for part in slices for x in part]
            ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32)))

    return df.withColumn(ids_col, encode(F.col(text_col)))


def decode_ids(df: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for; NULL for NULL ids."""
    shared = share(df.sparkSession, ByteBpe(tokenizer))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([None if x is None else shared().decode(x) for x in ids.to_pylist()], pa.string())

    return df.withColumn(text_col, decode(F.col(ids_col)))


def round_trip_digests(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode its ids again, and add the number of
    tokens, the SHA-256 of the ids (decimal, joined by commas) and that of the
    decoded text. One pass in each task: the ids are never stored."""
    shared = share(df.sparkSession, Encoder(ByteBpe(tokenizer)))

    @F.arrow_udf(DIGEST_TYPE)
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = shared().bpe
        decimal = [str(i).encode() for i in range(len(bpe.tokens))]
        for _, slices in _encoded(batches, shared()):
            rows = []
            for ids in (x.tolist() for part in slices for x in part):
                rows.append((len(ids), sha256(b",".join(map(decimal.__getitem__, ids))).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()))
            n, coded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    names = DIGEST_TYPE[7:-1].replace(":", ",").split(",")[::2]
    return df.withColumns({"_digest": digest(F.col(text_col))}).select(
        *[F.col(c) for c in df.columns if c not in names], "_digest.*")
