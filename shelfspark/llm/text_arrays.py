"""Texts of an Arrow batch as flat arrays: slices of bounded size, word
bounds, word hashes and n-gram hashes, all computed without a loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Arrays over a slice of this size stay in a core's cache and reuse its memory.
SLICE_BYTES = 1 << 17
PRIME = np.uint64(0x9E3779B97F4A7C15)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of an array of texts that hold about ``slice_bytes`` each; a
    longer text has a range of its own."""
    sizes = np.nan_to_num(np.asarray(pa.compute.binary_length(texts).to_numpy(zero_copy_only=False), float))
    start, held = 0, 0.0
    for i, size in enumerate(sizes):
        if i > start and held + size > slice_bytes:
            yield start, i
            start, held = i, 0.0
        held += size
    if len(sizes) > start:
        yield start, len(sizes)


def flat_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one byte array, each followed by a NUL, and the offset of
    each text (one more than there are texts)."""
    flat = np.frombuffer(b"\0".join(texts) + b"\0", dtype=np.uint8)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return flat, np.concatenate([[0], ends])


def word_bounds(mapped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that aren't 0; the last byte is 0."""
    inside = np.concatenate([[False], mapped != 0])
    change = np.flatnonzero(inside[1:] != inside[:-1])
    return change[::2], change[1::2]


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(mapped: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    letters = mapped[mapped != 0].astype(np.uint64)
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(len(letters)) - np.repeat(offsets, sizes)
    powers = np.multiply.accumulate(np.full(int(sizes.max()), PRIME))
    return mix(np.add.reduceat(letters * powers[place], offsets))


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` words in order; callers drop runs that
    cross from one text to the next."""
    out = words[:max(0, len(words) - n + 1)].copy()
    for k in range(1, n):
        out = mix(out * PRIME + words[k:len(words) - n + 1 + k])
    return out


def every_other(places: np.ndarray) -> np.ndarray:
    """Of each run of places that follow one another, the first, third and so on."""
    if not len(places):
        return places
    first = np.flatnonzero(np.append(True, np.diff(places) != 1))
    return places[(np.arange(len(places)) - np.repeat(first, np.diff(np.append(first, len(places))))) % 2 == 0]
