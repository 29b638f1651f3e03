"""Phrases whose words stand together more often than apart, by language.

Phrases are counted as in suffix-tree construction by vertical partitioning.
Each place in the corpus starts a suffix, here of four words at most. Suffixes
are grouped by their first words, so that a group fits a memory budget; a first
word with more suffixes than that is extended. Each group's subtree is built
alone by sorting its suffixes, and the counts of all phrases are read from the
totals of its leaves. Equal suffixes are counted before they are sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import PRIME, SLICE_BYTES, mix, text_slices, word_bounds, word_hashes
from shelfspark.session import checkpoint_dir

NO_LANGUAGE = "und"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Longest phrase in words.
DEPTH = 4
#: Suffixes that a task holds at a time, when it counts equal ones and when it builds a subtree.
BUDGET = 1_000_000
#: At most this many first words are extended.
MOST_EXTENDED = 100_000
#: A table of this many bits says which words are frequent; a word that shares a bit is only counted in vain.
FILTER_BITS = 26
GRAM = [f"w{k}" for k in range(1, DEPTH + 1)]


def _byte_table() -> np.ndarray:
    """Each byte as words have it: 0 ends a word, and 0xFF, which UTF-8 never uses, stands for NUL."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[0] = 0xFF
    table[[*b" \t", *BREAKS]] = 0
    return table


LETTERS = _byte_table()
IS_BREAK = np.isin(np.arange(256), [*BREAKS])


class Words:
    """Words that follow one another: ``hashes`` (each language has its own),
    the ``piece`` that each lies in, its language's number in ``languages``, and
    their ``letters`` in one array."""

    def __init__(self, languages: list[str], parts: list[tuple[np.ndarray, ...]]):
        self.languages = languages
        self.hashes, self.piece, self.language, self.sizes, self.letters = (np.concatenate(x) for x in zip(*parts, strict=True))

    def text(self, at: np.ndarray) -> pa.Array:
        """The words at some places."""
        letters = np.where(self.letters == 0xFF, 0, self.letters).astype(np.uint8)
        offsets = np.append(0, np.cumsum(self.sizes))
        return pa.LargeStringArray.from_buffers(len(self.sizes), pa.py_buffer(offsets), pa.py_buffer(letters)).take(pa.array(at)).cast(pa.string())


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of all texts (lang, text), in blocks of about BUDGET."""
    languages, salts, parts, held, pieces = {}, [], [], 0, 0
    for batch in batches:
        for a, b in text_slices(batch.column(1), 1 << 22):
            texts = [(t or "").encode() for t in batch.column(1).slice(a, b - a).to_pylist()]
            for lang in (names := [x or NO_LANGUAGE for x in batch.column(0).slice(a, b - a).to_pylist()]):
                if lang not in languages:
                    languages[lang] = len(languages)
                    salts.append(int.from_bytes(sha256(lang.encode()).digest()[:8], "little"))
            codes, salt = np.array([languages[x] for x in names]), np.array(salts, np.uint64)
            flat = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
            begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
            breaks = np.flatnonzero(IS_BREAK[flat])
            # Parts that stay in a core's cache; each ends at a break, so no phrase is cut.
            ends = np.unique(breaks[np.minimum(np.searchsorted(breaks, np.arange(SLICE_BYTES, len(flat) + SLICE_BYTES, SLICE_BYTES)), len(breaks) - 1)]) + 1
            for start, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                mapped = LETTERS[flat[start:end]]
                first, last = word_bounds(mapped)
                language = codes[np.searchsorted(begin, first + start, side="right") - 1]
                hashes = mix(word_hashes(mapped, first, last) ^ salt[language])
                piece = np.searchsorted(breaks, first + start) + pieces
                parts.append((np.maximum(hashes, np.uint64(1)), piece, language, last - first, mapped[mapped != 0]))
                held += len(first)
                if held >= BUDGET:
                    yield Words([*languages], parts)
                    parts, held = [], 0
            pieces += len(breaks)
    if held:
        yield Words([*languages], parts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's count in a block, and under a NULL word that of all words of a language."""
    for words in _words(batches):
        hashes, at, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        names = pa.array(words.languages)
        yield pa.record_batch([names.take(pa.array(words.language[at])), words.text(at), pa.array(hashes.view(np.int64)), pa.array(counts)], names=["lang", "word", "hash", "n"])
        total = np.bincount(words.language, minlength=len(names))
        yield pa.record_batch([names, pa.nulls(len(names), pa.string()), pa.nulls(len(names), pa.int64()), pa.array(total)], names=["lang", "word", "hash", "n"])


def _frequent_words(words: DataFrame) -> np.ndarray:
    """One bit for each value of the first FILTER_BITS bits of a hash, set if a frequent word has it."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_BITS) + 1
    found = words.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    table = np.zeros((1 << FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in found.collect():  # 2,048 rows of 4 KB at most
        table[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _is_in(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _runs(columns: list[np.ndarray]) -> np.ndarray:
    """Where a run of equal rows begins; rows are in order."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for c in columns:
        change[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(change)


def _suffixes(words: Words, frequent: np.ndarray, extended: np.ndarray, groups: int) -> Iterator[tuple[int, str, bytes]]:
    """The block's suffixes of two frequent words or more, equal ones counted, by group and language."""
    place = words.hashes >> np.uint64(64 - FILTER_BITS)
    known = (frequent[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    _, number = np.unique(words.hashes, return_inverse=True)
    size, start = len(number), np.flatnonzero(known[:-1] & known[1:] & (words.piece[:-1] == words.piece[1:]))
    gram, going = [start, start + 1], np.ones(len(start), bool)
    for k in range(2, DEPTH):
        at = np.minimum(start + k, size - 1)
        going = going & (start + k < size) & known[at] & (words.piece[at] == words.piece[start])
        gram.append(np.where(going, at, -1))
    value = lambda at, of: np.where(at >= 0, of[at], 0)
    number = number + 1
    order = np.lexsort((value(gram[3], number) << 24 | value(gram[2], number), number[gram[0]] << 24 | number[gram[1]]))
    gram = [value(g[order], words.hashes).astype(np.uint64) for g in gram]
    language = words.language[start[order]]
    begin = _runs(gram)
    counts = np.diff(np.append(begin, len(order)))
    gram, language = [g[begin] for g in gram], language[begin]

    wide = _is_in(gram[0], extended)
    group = np.where(wide, mix(mix(gram[0] * PRIME + gram[1]) * PRIME + gram[2]), mix(gram[0]))
    # The pairs that begin with an extended word are groups of their own.
    first = _runs(gram[:2])
    pairs = first[wide[first]]
    sums = np.add.reduceat(counts, first)[wide[first]] if len(first) else counts
    keep = ~wide | (gram[2] != 0)
    none = np.zeros(len(pairs), np.uint64)
    rows = [np.concatenate([c[keep], p]) for c, p in zip([*gram, counts.astype(np.uint64)], [gram[0][pairs], gram[1][pairs], none, none, sums.astype(np.uint64)], strict=True)]
    group = np.concatenate([group[keep], mix(mix(gram[0][pairs] * PRIME + gram[1][pairs]))]) % np.uint64(groups)
    language = np.concatenate([language[keep], language[pairs]])
    key = group.astype(np.int64) * len(words.languages) + language
    order = np.argsort(key, kind="stable")
    key, rows = key[order], np.stack(rows)[:, order]
    begin = _runs([key])
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(key)], strict=True):
        yield int(key[a]) // len(words.languages), words.languages[int(key[a]) % len(words.languages)], rows[:, a:b].tobytes()


def _subtree(rows: np.ndarray, extended: np.ndarray, least: int) -> np.ndarray:
    """The phrases of a group's suffixes that occur ``least`` times or more: a
    column for each, with its words (0 where it has fewer) and its count."""
    rows = rows[:, np.lexsort(rows[DEPTH - 1::-1])]
    gram, counts, out = [*rows[:DEPTH]], rows[DEPTH].astype(np.int64), []
    for depth in range(2, DEPTH + 1):
        begin = _runs(gram[:depth])
        # Pairs of an extended word have leaves of their own.
        leaves = np.where(_is_in(gram[0], extended) & (gram[2] != 0), 0, counts) if depth == 2 else counts
        total = np.add.reduceat(leaves, begin)
        found = (total >= least) & (gram[depth - 1][begin] != 0)
        phrase = np.zeros((DEPTH + 1, int(found.sum())), np.int64)
        phrase[:depth] = [g[begin[found]].view(np.int64) for g in gram[:depth]]
        phrase[DEPTH] = total[found]
        out.append(phrase)
    return np.concatenate(out, axis=1)


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """Words and phrases of two to four words that occur ``least`` times or more
    in a language.

    Returns words (lang, word, hash, n), where a NULL word has the count of all
    words of its language, and phrases (lang, w1 to w4, n) as hashes of their
    words, 0 where there are fewer. A-Z count as a-z; phrases don't reach across
    punctuation, line breaks or texts. NULL texts have no words, a NULL language
    is ``und``, repeated rows count each time, other columns don't matter.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    words = texts.mapInArrow(_count_words, "lang string, word string, hash long, n long").groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("word").isNull()).checkpoint()
    total = words.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    real = words.where("word IS NOT NULL")
    budget = max(BUDGET, total // MOST_EXTENDED)  # so no more words than that can exceed it
    extended = np.sort(np.array([r.hash for r in real.where(F.col("n") > budget).select("hash").collect()], np.int64).view(np.uint64))
    shared, groups = share(spark, (_frequent_words(real), extended)), int(total // BUDGET + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _words(batches):
            if len(block.hashes) > 1:
                for row in _suffixes(block, *shared(), groups):
                    yield pa.record_batch([[x] for x in row], schema=pa.schema([("grp", pa.int64()), ("lang", pa.string()), ("suffixes", pa.binary())]))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby((r for b in batches for r in b.to_pylist()), key=lambda r: (r["grp"], r["lang"])):
            found = _subtree(np.concatenate([np.frombuffer(r["suffixes"], np.uint64).reshape(DEPTH + 1, -1) for r in rows], axis=1), shared()[1], least)
            yield pa.record_batch([pa.array([key[1]] * found.shape[1], pa.string()), *map(pa.array, found)], names=["lang", *GRAM, "n"])

    suffixes = texts.mapInArrow(cut, "grp long, lang string, suffixes binary")
    phrases = suffixes.repartitionById(groups, F.col("grp").cast("int")).sortWithinPartitions("grp", "lang").mapInArrow(build, f"lang string, {', '.join(f'{g} long' for g in GRAM)}, n long")
    return words, phrases.checkpoint()


def _part(first: int, last: int) -> Column:
    """The phrase of a phrase's words from ``first`` to before ``last``, as a key."""
    words = [F.col(g) for g in GRAM[first:last]]
    return F.struct(*[w.alias(g) for w, g in zip([*words, *[F.lit(0).cast("long")] * (DEPTH - len(words))], GRAM, strict=True)])


def phrase_collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases by how firmly their words belong together.

    A phrase that occurs ``a`` times is cut in two where that scores least:
    2,000,000 a / (l + r), with the counts ``l`` and ``r`` of both parts. Phrases
    are left out if a longer one has ``covered`` percent of their occurrences.
    Returns lang, rank, phrase, a, l, r, n (all words of the language), score.
    An empty table has no phrases; see ``frequent_phrases`` for odd rows.
    """
    words, phrases = frequent_phrases(docs, least, text_col, lang_col)
    real = words.where("word IS NOT NULL")
    counts = phrases.select(_part(0, DEPTH).alias("part"), "n").union(
        real.select(F.struct(F.col("hash").alias(GRAM[0]), *[F.lit(0).cast("long").alias(g) for g in GRAM[1:]]), "n"))
    size = sum((F.col(g) != 0).cast("int") for g in GRAM)

    sides = []
    for length in range(2, DEPTH + 1):
        for k in range(1, length):
            sides += [F.when(size == length, F.struct(F.lit(f"{side}{k}").alias("side"), part.alias("part"))) for side, part in (("l", _part(0, k)), ("r", _part(k, length)))]
    cut = phrases.select("lang", *GRAM, F.col("n").alias("a"), F.explode(F.array_compact(F.array(*sides))).alias("cut")).select("lang", *GRAM, "a", "cut.*")
    cut = cut.join(counts, "part").groupBy("lang", *GRAM, "a").agg(*[F.max(F.when(F.col("side") == f"{s}{k}", F.col("n"))).alias(f"{s}{k}") for s in "lr" for k in range(1, DEPTH)])
    score = lambda k: F.expr(f"(CAST(a AS DECIMAL(20, 0)) * 2000000) div (CAST(l{k} AS DECIMAL(20, 0)) + r{k})")
    scored = cut.select("lang", *GRAM, "a", F.array_min(F.array_compact(F.array(*[
        F.when(F.col(f"l{k}").isNotNull(), F.struct(score(k).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in range(1, DEPTH)]))).alias("best"))

    # Any longer phrase has at most the count of the one that is longer by a word.
    inside = [F.when(size == length, F.array(_part(0, length - 1), _part(1, length))) for length in range(3, DEPTH + 1)]
    longer = phrases.where(F.col(GRAM[2]) != 0).select("n", F.explode(F.coalesce(*inside)).alias("part")).groupBy("part").agg(F.max("n").alias("longer"))
    kept = scored.withColumn("part", _part(0, DEPTH)).join(longer, "part", "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    by_score = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"))
    best = kept.select("lang", *GRAM, "a", "best", F.rank().over(by_score).alias("place")).where(F.col("place") <= top)
    spelt = best.select("lang", "a", "best", F.col(GRAM[0]).alias("id"), *GRAM[1:], F.posexplode(F.array(*GRAM)).alias("at", "hash")).where("hash != 0").join(real.select("hash", "word"), "hash")
    named = spelt.groupBy("lang", "a", "best", "id", *GRAM[1:]).agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase"))).where(F.col("rank") <= top)
    totals = words.where("word IS NULL").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
