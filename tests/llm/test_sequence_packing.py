"""Packed sequences against the tokenizers library and the least number of sequences."""

import random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfspark.llm.sequence_packing import TextEncoder, pack_texts, packed_sequences, piece_digests, plan_sequences
from tests.llm.test_text_operators import TOKENIZERS, odd, pairs  # noqa: F401

PATH = f"{TOKENIZERS}/byte_bpe_50k.json"


def unrolled(counts, capacity):
    """Length, sequence and offset of every piece that the plan places."""
    runs = sorted(plan_sequences(counts, capacity))
    for run, after in zip(runs, [*runs[1:], None], strict=False):
        end = after.first if after and after.length == run.length else counts[run.length]
        for k in range(end - run.first):
            yield run.length, run.sequence + k // run.per, run.offset + k % run.per * run.length


@pytest.mark.parametrize("seed", range(30))
def test_plan_places_every_piece_once_without_gaps(seed):
    r = random.Random(seed)
    capacity = r.choice([1, 2, 3, 10, 64])
    counts = [0, *(r.choice([0, 0, 1, 2, 7, 40]) for _ in range(capacity))]
    filled, sizes = {}, [0] * (capacity + 1)
    for length, sequence, offset in sorted(unrolled(counts, capacity), key=lambda x: x[1:]):
        assert offset == filled.get(sequence, 0)
        filled[sequence] = offset + length
        sizes[length] += 1
    assert sizes == counts and all(x <= capacity for x in filled.values())
    free = []  # best fit, the longest piece first
    for length in (k for k in range(capacity, 0, -1) for _ in range(counts[k])):
        gap = min((g for g in free if g >= length), default=None)
        if gap is not None:
            free.remove(gap)
        free.append((capacity if gap is None else gap) - length)
    assert len(filled) <= len(free) + 1


def test_pieces_hold_the_ids_of_the_library(spark, odd):  # noqa: F811
    library = Tokenizer.from_file(PATH)
    sequences = packed_sequences(pack_texts(odd, PATH, end_id=2, capacity=100)).cache()
    documents = {}
    for row in sequences.collect():
        at = 0
        for p in sorted(row.pieces, key=lambda p: p.offset):
            assert p.offset == at and (p.length == 100 or p.piece == 0)
            at += p.length
            documents.setdefault(p.doc_id, {}).setdefault(p.piece, []).append((p.start, row.ids[p.offset:at]))
        assert at == len(row.ids) <= 100
    want = {}
    for i, text in pairs(odd):
        want.setdefault(i, []).append(library.encode(text, add_special_tokens=False).ids + [2])
    for i, texts in want.items():
        got = [ids for piece in sorted(documents[i]) for ids in documents[i][piece]]
        assert sorted(x for _, ids in got for x in ids) == sorted(x for ids in texts for x in ids)
        if len(texts) == 1:
            assert [x for _, ids in got for x in ids] == texts[0] and [s for s, _ in got] == [sum(len(x) for _, x in got[:k]) for k in range(len(got))]
    digests = {(r.doc_id, r.piece, r.ids_crc32) for r in piece_digests(sequences).collect()}
    assert digests == {(i, k, crc32(np.array(ids, "<u4").tobytes())) for i, found in documents.items() for k, copies in found.items() for _, ids in copies}


def test_encoder_matches_the_library_on_odd_strings():
    r, library, encoder = random.Random(8), Tokenizer.from_file(PATH), TextEncoder(PATH)
    parts = [" ", "  ", "\n", "\t", "a", "aaa", "'s", "é", "1", "²", "...", "<|endoftext|>", "\x1c", "\x85", "中", "\r\n", "\0", "ǅ", "́", "​", "﻿", "ᴬ", "𝟘"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 9))) for _ in range(4000)] + [" " * 300_000, "a" * 50_000]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_sequences(pack_texts(docs, PATH, end_id=2)).count() == 0
