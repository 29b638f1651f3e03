"""Benchmark passages in training texts, found by rare shared word pairs and
scored by Smith-Waterman alignment.

A document holds a test item if the best local alignment of their words reaches
``MIN_SCORE`` of a verbatim copy's. However the edits lie, such an alignment keeps
a third of the item's word pairs, next to each other or with one word put in
between (see ``kept_pairs``). So the most frequent pairs of an item, fewer than
that third, needn't be looked for: one of the others is always left. Pairs are
counted over all texts first, and the rare ones seed the alignments.

Test items are a stated set. Tasks get them in blocks of bounded size, and no
text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import PRIME, flat_bytes, gram_hashes, mix, text_slices, word_bounds, word_hashes
from shelfspark.session import checkpoint_dir

#: Shorter items can't be told from chance.
LEAST_WORDS = 4
#: Share of the best possible alignment score from which a document holds the item.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
#: Test items that a task holds at once, in words.
BLOCK_WORDS = 2_000_000
#: Bits of a pair's hash that a first look decides by.
FILTER_BITS = 20
#: Words of documents that are aligned at once.
ALIGNED_WORDS = 400_000

_BYTES = np.arange(256)
#: ASCII letters and digits and all bytes of other characters make words.
WORD_BYTES = np.where((_BYTES >= 128) | np.isin(_BYTES, [*b"0123456789abcdefghijklmnopqrstuvwxyz"]), _BYTES, 0).astype(np.uint8)


def text_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word and the text that it is in."""
    flat, offsets = flat_bytes(texts)
    mapped = WORD_BYTES[flat]
    starts, ends = word_bounds(mapped)
    return word_hashes(mapped, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def kept_pairs(words: int) -> int:
    """Neighbouring words of an item that any alignment of ``MIN_SCORE`` keeps, with
    at most one word put between them.

    Of an item's n words, let b breaks skip a word and c breaks put in two or
    more. The score 2 (n - b) - b - 2 c reaches n only if 3 b + 2 c <= n, and then
    n - 1 - 2 b - c pairs are left, which is n / 3 - 1 or more."""
    return max(1, -(-words // 3) - 1)


@dataclass
class Items:
    """Test items as word hashes, one after another from ``first`` on, their
    pairs of neighbouring words sorted by hash, and the sorted keys of the words
    that each holds."""

    ids: list
    words: np.ndarray
    first: np.ndarray
    pairs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    held: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Items:
        words, owner = text_words([t for _, t in rows])
        first = np.searchsorted(owner, np.arange(len(rows) + 1))
        pairs = gram_hashes(words, 2)
        whole = np.flatnonzero((owner[:len(pairs)] == owner[1:][:len(pairs)]) & (np.diff(first)[owner[:len(pairs)]] >= LEAST_WORDS))
        order = whole[np.argsort(pairs[whole], kind="stable")]
        return cls([i for i, _ in rows], words, first, pairs[order], owner[order], order - first[owner[order]], np.unique(item_word_keys(owner, words)))

    def rare(self, counts: dict[int, int]) -> Items:
        """The same items with only those pairs that are needed, the rarest of
        each. ``counts``: how often each pair that occurs at all does, by its
        first place in ``pairs``."""
        found = np.zeros(len(self.pairs), np.int64)
        found[[*counts]] = [*counts.values()]
        found = found[np.searchsorted(self.pairs, self.pairs)]
        order = np.lexsort((found, self.item))
        size = np.diff(self.first)[self.item[order]]
        begin = np.searchsorted(self.item[order], self.item[order])
        needed = size - 1 - np.array([kept_pairs(n) for n in range(size.max(initial=0) + 1)])[size] + 1
        keep = np.sort(order[np.arange(len(order)) - begin < needed])
        return replace(self, pairs=self.pairs[keep], item=self.item[keep], place=self.place[keep])

    def places(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the texts a pair stands, with or without a word between, and
        the pair's first place in ``pairs``."""
        at, low = [], []
        likely = np.zeros(1 << FILTER_BITS, bool)
        likely[self.pairs >> np.uint64(64 - FILTER_BITS)] = True
        for gap in (1, 2):
            pairs = mix(words[:-gap] * PRIME + words[gap:])
            near = np.flatnonzero(likely[pairs >> np.uint64(64 - FILTER_BITS)] & (owner[:-gap] == owner[gap:]))
            found = np.searchsorted(self.pairs, pairs[near])
            same = self.pairs[np.minimum(found, len(self.pairs) - 1)] == pairs[near] if len(self.pairs) else np.zeros(0, bool)
            at.append(near[same])
            low.append(found[same])
        return np.concatenate(at), np.concatenate(low)

    def hits(self, words: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each place in the texts where an item's pair stands, and the pair's
        number; of equal pairs, each one."""
        at, low = self.places(words, owner)
        many = np.searchsorted(self.pairs, self.pairs[low], side="right") - low
        return np.repeat(at, many), np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())


def item_word_keys(item: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each word together with an item's number."""
    return mix(words + item.astype(np.uint64) * PRIME)


def score_bound(held: np.ndarray) -> np.ndarray:
    """The most that any alignment can score in each row, given which of its
    words the item holds: every other word costs at least a mismatch or gap."""
    total = np.cumsum(np.where(held, MATCH, max(MISMATCH, GAP)), axis=1)
    return (total - np.minimum.accumulate(np.minimum(total, 0), axis=1)).max(axis=1)


def align(item: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best Smith-Waterman score of an item's words in each row of ``windows``
    (0 stands for no word), and the column after the alignment's last word.
    ``item`` has a word, or a column with a word for each row, at each place."""
    width = windows.shape[1]
    steps = GAP * np.arange(width + 1)
    score, best, end = np.zeros((len(windows), width + 1), np.int64), np.zeros(len(windows), np.int64), np.zeros(len(windows), np.int64)
    for word in item:
        new = np.zeros_like(score)
        new[:, 1:] = np.maximum(score[:, :-1] + np.where(windows == word, MATCH, MISMATCH), score[:, 1:] + GAP)
        # A gap along the row costs the same for each word, so a running maximum finds the best one.
        score = np.maximum(np.maximum.accumulate(np.maximum(new, 0) - steps, axis=1) + steps, 0)
        top = score.argmax(axis=1)
        peak = score[np.arange(len(score)), top]
        end = np.where(peak > best, top, end)
        best = np.maximum(best, peak)
    return best, end


def found_items(texts: list[bytes], items: Items, min_score: float) -> list[list[tuple]]:
    """For each text, the number, score and last word of every item that it holds."""
    words, owner = text_words(texts)
    at, gram = items.hits(words, owner)
    item, out = items.item[gram], [[] for _ in texts]
    starts = np.searchsorted(owner, np.arange(len(texts) + 1))
    sizes = np.diff(items.first)
    # Seeds of one text and item on nearly the same diagonal share a window.
    begin = at - items.place[gram]
    seeds = np.unique(np.stack([item, owner[at], (begin - starts[owner[at]]) // np.maximum(sizes[item] // 2, 1)]), axis=1) if len(at) else np.empty((3, 0), np.int64)
    # Items of like length are aligned together.
    seeds = seeds[:, np.argsort(sizes[seeds[0]], kind="stable")]
    widths = sizes[seeds[0]] + 3 * np.maximum(sizes[seeds[0]] // 2, 1)
    parts = np.flatnonzero(np.diff(np.cumsum(widths) // ALIGNED_WORDS) | np.diff(np.log2(widths).astype(int))) + 1
    for number, text, block in np.split(seeds, parts, axis=1) if len(at) else []:
        size = sizes[number]
        step = np.maximum(size // 2, 1)
        column = np.arange((size + 3 * step).max())
        place = (starts[text] + block * step - step)[:, None] + column
        inside = (place >= starts[text][:, None]) & (place < starts[text + 1][:, None]) & (column < (size + 3 * step)[:, None])
        windows = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
        keys = item_word_keys(number[:, None], windows)
        held = inside & (items.held[np.minimum(np.searchsorted(items.held, keys), len(items.held) - 1)] == keys)
        near = np.flatnonzero(score_bound(held) / (MATCH * size) >= min_score)
        if not len(near):
            continue
        row = np.arange(size[near].max())[:, None]
        # 1 stands for no word of the item, which equals none of the text.
        wanted = np.where(row < size[near], items.words[np.minimum(items.first[number[near]] + row, len(items.words) - 1)], np.uint64(1))
        best, end = align(wanted[:, :, None], windows[near])
        score = best / (MATCH * size[near])
        good = score >= min_score
        for t, i, s, e in zip(text[near][good].tolist(), number[near][good].tolist(), score[good].tolist(),
                              (place[near, 0] - starts[text[near]] + end)[good].tolist(), strict=True):
            out[t].append((i, s, e))
    return out


def item_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple]]:
    """The items as (id, lower-case bytes), in lists of bounded size."""
    block, words = [], 0
    for item, text in benchmark.select(id_col, F.encode(F.lower(text_col), "utf-8")).where(F.col(text_col).isNotNull()).toLocalIterator():
        size = text.count(b" ") + 1
        if block and words + size > BLOCK_WORDS:
            yield block
            block, words = [], 0
        block.append((item, bytes(text)))
        words += size
    if block:
        yield block


FOUND_TYPE = "array<struct<item:bigint,score:double,last_word:bigint>>"


def pair_counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often each pair of the items stands in all texts (a column of bytes)."""
    shared = share(texts.sparkSession, items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared().pairs), np.int64)
        for batch in batches:
            for a, b in text_slices(batch.column(0)):
                words, owner = text_words([t or b"" for t in batch.column(0).slice(a, b - a).to_pylist()])
                if len(words) > 2:
                    total += np.bincount(shared().places(words, owner)[1], minlength=len(total))
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met), pa.array(total[met])], names=["pair", "n"])

    counted = texts.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return {r.pair: r.n for r in counted.collect()}  # a row for each pair of the block's items at most


def benchmark_matches(df: DataFrame, benchmark: DataFrame, text_col: str = "text", out_col: str = "matches",
                      item_id: str = "item_id", item_text: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """Add the test items that each whole text holds: an array of (item, score,
    last_word), empty for most texts.

    ``score`` is the alignment's share of a verbatim copy's, at least ``min_score``
    (``MIN_SCORE`` or more); ``last_word`` is the number of words up to the copy's
    end. Words are compared in lower case without punctuation. NULL and empty
    texts hold no item. Items of fewer than ``LEAST_WORDS`` words are never found;
    of repeated items each is reported. A column named ``out_col`` is replaced.

    Every block of items but the last takes a pass of its own whose result is
    stored, so a worker holds one block at a time.
    """
    if df.schema[text_col].dataType.typeName() != "string":
        raise TypeError(f"{text_col} isn't text")
    if min_score < MIN_SCORE:
        raise ValueError(f"pairs are chosen for scores of {MIN_SCORE} and more")
    texts, found = F.encode(F.lower(F.col(text_col)), "utf-8"), F.array().cast(FOUND_TYPE)
    for number, rows in enumerate(item_blocks(benchmark, item_id, item_text)):
        if number:
            checkpoint_dir(df.sparkSession)
            df, found = df.withColumn(out_col, found).checkpoint(), F.col(out_col)
        items = Items.of(rows)
        rare = items.rare(pair_counts(df.select(texts), items))
        matched = _matcher(share(df.sparkSession, rare), min_score)(texts)
        found = F.concat(found, matched) if number else matched
    return df.withColumn(out_col, found)


def _matcher(shared, min_score: float):
    @F.arrow_udf(FOUND_TYPE)
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())]))
        for texts in batches:
            rows = []
            for a, b in text_slices(texts):
                for found in found_items([t or b"" for t in texts.slice(a, b - a).to_pylist()], shared(), min_score):
                    best = {}
                    for i, score, end in sorted(found, key=lambda x: x[1]):
                        best[i] = {"item": shared().ids[i], "score": score, "last_word": end}
                    rows.append([*best.values()])
            yield pa.array(rows, kind)

    return match
