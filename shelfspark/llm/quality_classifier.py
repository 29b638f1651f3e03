"""Text quality by Naive Bayes support vectors.

A text's features are which n-grams occur in it: of its words, and of the
words' shapes, where letters and digits are reduced to their kind and a mark
tells whether the word and its neighbour occurred together before. Each
feature is scaled by its log-count ratio between good and bad training
texts, counted over all of them; a linear model with hinge loss is then
fitted to a bounded sample by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.sharing import share
from shelfspark.llm.text_arrays import flat_bytes, gram_hashes, mix, text_slices, word_bounds, word_hashes
from shelfspark.session import scratch_path

BITS = 18
#: Labelled texts of each class that the linear model is fitted to, on average.
SAMPLE_PER_CLASS = 2_000
THRESHOLD = 0.7

_BYTES = np.arange(256, dtype=np.uint8)
_SPACE = np.isin(_BYTES, [0, 9, 10, 11, 12, 13, 32])
WORD_BYTES = np.where(_SPACE, 0, _BYTES).astype(np.uint8)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
SHAPES = np.select([_SPACE, _LOWER, (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 48) & (_BYTES <= 57)], [*b"\0aA0"], _BYTES.astype(int)).astype(np.uint8)


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of all texts, ordered by text, and how many
    each text has. A text without words has one feature that says so."""
    flat, offsets = flat_bytes(texts)
    mapped = WORD_BYTES[flat]
    starts, ends = word_bounds(mapped)
    words = word_hashes(mapped, starts, ends)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    shapes = SHAPES[flat]
    # Runs of one kind of character count as one, so that word length doesn't matter.
    kept = np.append(True, shapes[1:] != shapes[:-1]) & (shapes != 0)
    squeezed = np.where(kept, shapes, 0)
    place = np.cumsum(kept) - kept
    packed = np.append(squeezed[kept], 0).astype(np.uint8)
    shape_words = _packed_hashes(packed, place[starts], place[np.minimum(ends, len(place) - 1)])
    # Marks: the word repeats the one before it; the two words were met earlier in the text.
    pair = mix(np.append(np.uint64(0), words[:-1]) * np.uint64(3) + words + owner.astype(np.uint64)) if len(words) else words
    first = np.zeros(len(words), bool)
    order = np.argsort(pair, kind="stable")
    first[order[np.append(True, np.diff(pair[order]) != 0)[:len(order)]]] = True
    again = np.append(False, (words[1:] == words[:-1]) & (owner[1:] == owner[:-1]))[:len(words)]
    marked = mix(shape_words + np.uint64(7) * (~first).astype(np.uint64) + np.uint64(13) * again.astype(np.uint64)) if len(words) else words
    found = [np.arange(len(texts)) << BITS]  # the feature that every text has
    for salt, (grams, n) in enumerate([(words, 1), (marked, 1), (marked, 2), (marked, 3)]):
        whole = owner[:len(owner) - n + 1] == owner[n - 1:]
        slot = mix(gram_hashes(grams, n) + np.uint64(salt + 1))[whole] >> np.uint64(64 - BITS)
        found.append(owner[:len(whole)][whole] << BITS | slot.astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.append(True, np.diff(keys) != 0)] if len(keys) else keys
    return keys & (1 << BITS) - 1, np.bincount(keys >> BITS, minlength=len(texts))


def _packed_hashes(packed: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes, from the difference of running sums of
    powers that begin anew for each stretch."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = np.maximum(ends - starts, 1)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), np.uint64(0x9E3779B97F4A7C15)))
    letters = packed[np.minimum(np.repeat(starts, sizes) + inner, len(packed) - 1)].astype(np.uint64)
    return mix(np.add.reduceat(letters * powers[inner], np.cumsum(sizes) - sizes))


@dataclass
class QualityModel:
    """Weight of each feature slot, and the line from margin to log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        features, sizes = text_features(texts)
        margin = np.add.reduceat(self.weights[features], np.cumsum(sizes) - sizes) / np.sqrt(sizes)
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500)))


def hinge_fit(x: np.ndarray, starts: np.ndarray, scale: np.ndarray, y: np.ndarray, cost: np.ndarray,
              rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear model with squared hinge loss, by dual coordinate
    descent. Text i has the feature slots x[starts[i]:starts[i + 1]], each with
    the value ``scale`` of its slot over the root of their number."""
    rng, w, alpha = np.random.default_rng(seed), np.zeros(len(scale)), np.zeros(len(y))
    rows = [x[a:b] for a, b in zip(starts, starts[1:], strict=False)]
    values = [scale[r] / np.sqrt(len(r)) for r in rows]
    norm = np.array([v @ v for v in values]) + 1 / (2 * cost)
    for _ in range(rounds):
        for i in rng.permutation(len(y)):
            gradient = y[i] * (w[rows[i]] @ values[i]) - 1 + alpha[i] / (2 * cost[i])
            new = max(alpha[i] - gradient / norm[i], 0.0)
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                alpha[i] = new
    return w * scale


def log_odds_line(margin: np.ndarray, label: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into log odds of label 1, by Newton's
    method with a small ridge; labels are smoothed, so the slope stays finite."""
    good = label.sum()
    target = np.where(label == 1, (good + 1) / (good + 2), 1 / (len(label) - good + 2))
    x, line = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * line)
        line -= np.clip(step, -10, 10)
    return max(float(line[0]), 1e-6), float(line[1])


def fit_features(features: np.ndarray, sizes: np.ndarray, label: np.ndarray, ratio: np.ndarray, seed: int = 7) -> QualityModel:
    """Fit the linear model on four fifths of the texts and its log odds on the
    rest. Text i has the next ``sizes[i]`` of the ``features``."""
    ends = np.cumsum(sizes)
    aside = np.random.default_rng(seed).permutation(len(sizes)) % 5 == 0
    if len({*label[~aside]}) < 2 or len({*label[aside]}) < 2:
        aside[:] = False
    train = np.flatnonzero(~aside)
    x = np.concatenate([features[ends[i] - sizes[i]:ends[i]] for i in train])
    y = np.where(label[train] == 1, 1.0, -1.0)
    share = np.array([(y == -1).mean(), (y == 1).mean()]).clip(1e-9)
    weights = hinge_fit(x, np.concatenate([[0], np.cumsum(sizes[train])]), ratio, y, 1 / (2 * share[(y == 1).astype(int)]), seed=seed)
    held = np.flatnonzero(aside) if aside.any() else train
    margin = (np.add.reduceat(weights[features], ends - sizes) / np.sqrt(sizes))[held]
    return QualityModel(weights, *log_odds_line(margin, label[held]))


def class_counts(labelled: DataFrame, text_col: str, label_col: str) -> np.ndarray:
    """How many texts of label 0 and of label 1 hold each feature, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 1 << BITS), np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy(zero_copy_only=False)
            for a, b in text_slices(batch.column(0)):
                features, sizes = text_features([t or b"" for t in batch.column(0).slice(a, b - a).to_pylist()])
                held += np.stack([np.bincount(features[np.repeat(label[a:b] == k, sizes)], minlength=1 << BITS) for k in (0, 1)])
        slots = np.flatnonzero(held.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(held[0, slots]), pa.array(held[1, slots])], names=["slot", "bad", "good"])

    counts = (labelled.select(F.encode(text_col, "utf-8"), label_col).mapInArrow(count, "slot long, bad long, good long")
              .groupBy("slot").agg(F.sum("bad"), F.sum("good")).toArrow())  # a row for each of the 2**BITS slots at most
    out = np.zeros((2, 1 << BITS), np.int64)
    slots, *classes = (c.to_numpy() for c in counts.columns)
    out[:, slots.astype(np.int64)] = classes
    return out


def train_quality_model(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                        sample_per_class: int = SAMPLE_PER_CLASS, seed: int = 7) -> QualityModel:
    """Fit a model to texts labelled 1 (good) and 0 (bad).

    The log-count ratios cover every labelled text; the linear model sees a
    random sample of about ``sample_per_class`` texts of each label. Rows
    with another label or none are left out. Without texts of both labels the
    model scores every text as the share of good ones, or 0.5 without any.
    """
    spark, path = labelled.sparkSession, scratch_path(labelled.sparkSession, "labelled")
    labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")) \
        .where("label in (0, 1)").write.parquet(path)
    rows = spark.read.parquet(path)
    counts = class_counts(rows, "text", "label")
    held = counts.max(axis=1)  # every text has feature 0
    if not held.all():
        share = held[1] / held.sum() if held.sum() else 0.5
        return QualityModel(np.zeros(1 << BITS), 1.0, float(np.clip(np.log(share / (1 - share)), -9, 9)) if 0 < share < 1 else 9.0 * np.sign(share - 0.5))
    ratio = np.log((counts[1] + 1) / (counts[1] + 1).sum()) - np.log((counts[0] + 1) / (counts[0] + 1).sum())

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [text_features([t or b"" for t in texts.slice(a, b - a).to_pylist()]) for a, b in text_slices(texts)]
        flat, sizes = (np.concatenate([p[i] for p in parts]) if parts else np.empty(0, np.int64) for i in (0, 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(flat, pa.int32()))

    # About so many texts of each label, and of each text its distinct features.
    share = F.when(F.col("label") == 1, sample_per_class / int(held[1])).otherwise(sample_per_class / int(held[0]))
    sample = rows.where(F.rand(seed) < share).select(features(F.encode("text", "utf-8")).alias("features"), "label").toArrow()
    lists = sample["features"].combine_chunks()
    return fit_features(lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()), sample["label"].to_numpy(), ratio, seed)


def score_quality(df: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score (0 to 1, higher for better) of every whole text. NULL
    counts as empty; an empty text has a score like any other. A column named
    ``score_col`` is replaced."""
    shared = share(df.sparkSession, model)  # 2**BITS weights

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [shared().scores([t or b"" for t in texts.slice(a, b - a).to_pylist()]) for a, b in text_slices(texts)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return df.withColumn(score_col, score(F.encode(F.col(text_col), "utf-8")))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: CRC-32 of its id as text, modulo 4, is 2."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the documents that have a quality label and aren't held out.

    Labels grow with the documents, so both are always dealt by id; no plan
    relies on few labels."""
    known = labels.where(~held_out()).select(F.col("doc_id").alias("_id"), F.col("quality").alias("_label")).hint("merge")
    return train_quality_model(docs.where(~held_out()).select("doc_id", "text").join(known, F.col("doc_id") == F.col("_id")), "text", "_label")
