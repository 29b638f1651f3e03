"""The text-preparation operators against brute force and public libraries, on
small made-up tables with NULL, empty, repeated and very long texts."""

import os
import random
import time
import zlib
from base64 import b32encode
from hashlib import sha1, sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfspark.llm import bpe_codec, decontamination, known_pieces, license_scan, quality_classifier, queries, sharding, simhash_dedup, token_counts, token_store, warc, winnowing
from shelfspark.session import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = "the river runs past old mills and quiet stone bridges where boats wait for rain or sun before market day opens again in town".split()
SCHEMA = "doc_id long, text string, ids string, fingerprint string, slot string, matches string, p int, n int"


def prose(seed, words=60):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", ".\n" if r.random() < 0.3 else ""]) for _ in range(words))


def table(spark, texts, schema=SCHEMA):
    """Rows with columns that the operators use themselves as well."""
    rows = [(i, t, "x", None, "y", None, None, 1) for i, t in texts]
    return spark.createDataFrame(rows, schema).repartition(3)


#: Made up for the tests: each is odd in its own way.
ODD = [None, "", " ", "\n", "word", " two  spaces ", "a\n\n b", "x \n y", "<|endoftext|> in a text", "aaaaaaa", "É è 中文字 😀​", "\x00\x1c'll", "ab " * 30_000, "z" * 20_000]


@pytest.fixture(scope="module")
def odd(spark):
    texts = [*enumerate(ODD + [prose(i) for i in range(12)] + [prose(3), prose(3) + " end"])]
    return table(spark, [*texts, texts[-1], (None, "no id"), (None, None)]).cache()


def pairs(df):
    return [(r.doc_id, r.text or "") for r in df.select("doc_id", "text").collect()]


def test_bpe_matches_the_library_and_decodes_to_the_text(spark, odd):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    want = []
    for i, text in pairs(odd):
        ids = library.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(text.encode()).hexdigest()))
    got = bpe_codec.round_trip_digests(odd, path).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    back = bpe_codec.decode_ids(bpe_codec.encode_texts(odd, path), path)
    assert all(r.decoded == (r.text or "") for r in back.select("text", "decoded").collect())
    assert bpe_codec.encode_texts(odd.limit(0), path).count() == 0


def test_bpe_of_random_strings(spark):
    path, r = f"{TOKENIZERS}/byte_bpe_50k.json", random.Random(4)
    parts = [" ", "  ", "\n", "\t", "a", "b", "aaa", "'s", "é", "1", "...", "<|endoftext|>", " ", "　", "\x1c", "中", "\r\n", "\0"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 9))) for _ in range(5000)]
    library, encoder = Tokenizer.from_file(path), bpe_codec.Encoder(bpe_codec.ByteBpe(path))
    for text, ids in zip(texts, encoder.encode_batch(texts), strict=True):
        assert library.encode(text, add_special_tokens=False).ids == ids.tolist()


def test_quality_model_tells_noise_from_prose(spark):
    def noisy(i):  # made-up junk
        return " ".join(w + "###" for w in prose(i, 40).split())
    rows = [(i, noisy(i) if i % 3 == 0 else prose(i), int(i % 3 != 0)) for i in range(300)] + [(900, None, 1), (901, "", None), (902, "x", 5)]
    model = quality_classifier.train_quality_model(spark.createDataFrame(rows[:200] + rows[300:], "doc_id long, text string, quality int"))
    scored = quality_classifier.score_quality(table(spark, [(i, t) for i, t, _ in rows[200:]]), model).collect()
    wrong = sum((r.score >= 0.7) != bool(rows[r.doc_id][2]) for r in scored if r.doc_id < 300)
    assert wrong <= 2 and all(0 <= r.score <= 1 for r in scored) and len(scored) == 103


def test_quality_model_without_two_classes(spark):
    for rows in ([], [("a", 1), ("b", 1)]):
        model = quality_classifier.train_quality_model(spark.createDataFrame(rows, "text string, quality int"))
        score, = [r.score for r in quality_classifier.score_quality(table(spark, [(1, "some text")]), model).collect()]
        assert (score > 0.7) == bool(rows)


@pytest.mark.parametrize("total", [0, 1, 7, 1000])
def test_shards_are_exact_and_gapless(spark, total):
    rows = sharding.shard_rows(table(spark, [(i % 50, "same") for i in range(total)]), 8).collect()
    sizes = [sorted(r.slot for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == total and all(s == [*range(len(s))] for s in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_few_long_rows_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_BYTES", 100_000)
    dealt = sharding.shard_rows(table(spark, [(i, prose(i) + "x" * 50_000) for i in range(200)]), 2).select("text", "slot", "shard", F.spark_partition_id().alias("task"))
    tasks = {}
    for r in dealt.collect():
        tasks[r.task] = tasks.get(r.task, 0) + 1
    assert sum(tasks.values()) == 200 and len(tasks) > 40 and max(tasks.values()) < 30


def test_shard_digests_show_a_text_altered_on_the_way(spark, tmp_path, monkeypatch):
    texts = {1: "one", 2: "", 3: None, 4: "é two"}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    digests = lambda: {r.doc_id: (r.size, r.text_crc32) for r in queries.uniform_shards(spark, str(tmp_path)).collect()}
    expected = lambda end: {i: (len(b := ((t or "") + end).encode()) + 1, zlib.crc32(b)) for i, t in texts.items()}
    assert digests() == expected("")
    monkeypatch.setattr(queries, "shard_rows", lambda df, n: sharding.shard_rows(df, n).withColumn("text", F.concat(F.coalesce("text", F.lit("")), F.lit("!"))))
    assert digests() == expected("!")


def test_large_draws_keep_their_sum():
    left = np.array([900_000_000, 700_000_000, 5])
    drawn = sharding.draw_counts(np.random.default_rng(1), left, 4000)
    assert drawn.sum() == 4000 and 0.5 < drawn[0] / 4000 < 0.62


def test_winnowing_takes_the_rightmost_least_hash(spark, odd):
    made = winnowing.with_fingerprint(odd, odd.text, "print")
    k, w = winnowing.GRAM_WORDS, winnowing.WINDOW_GRAMS
    for r in made.select("text", "print", winnowing.places("print").alias("places"), winnowing.hashes("print").alias("own")).collect():
        words = [w for x in (r.text or "").lower().split() for w in (x if len(x) > winnowing.WORD_CHARS else [x])]
        if r.text and "\x1c" not in r.text and len(words) < 500:
            hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in words]

            def gram(i):
                value = 0
                for x in (hashes[i:i + k] + [0] * k)[:k]:
                    value = value << 1 & (1 << 64) - 1 ^ x
                return value >> winnowing.PLACE_BITS + 1
            grams = [gram(i) for i in range(max(1, len(words) - k + 1))] if words else []
            want = []
            for i in range(max(1, len(grams) - w + 1) if grams else 0):
                at = min(range(i, min(i + w, len(grams))), key=lambda j: (grams[j], -j))
                if at not in want:
                    want.append(at)
            assert r.places == want and r.own == [*dict.fromkeys(grams[i] for i in want)]


def test_a_half_copied_text_without_spaces_is_alike(spark):
    r = random.Random(4)
    some = lambda n: "".join(chr(r.randrange(0x4E00, 0x9FA5)) for _ in range(n))  # made-up characters in a row
    docs = table(spark, [(1, some(600)), (2, some(600)), (3, some(20) + " " + some(40))])
    got = {x.doc_id: x for x in winnowing.edited_fingerprints(docs).collect()}
    assert 0.25 < got[1].near_edited < 0.45 and got[1].near_next < 0.05 and got[3].near_edited > 0


@pytest.mark.parametrize("outlier", [[], [-(1 << 63), (1 << 63) - 1]])
def test_outlying_ids_leave_even_stretches(spark, monkeypatch, outlier):
    monkeypatch.setattr(winnowing, "STRETCH_ROWS", 100)
    ids = sorted([*range(3000), *range(10**9, 10**9 + 1000), *outlier])
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "id long, text string").repartition(5)
    dealt, _ = winnowing.with_next_text(docs)
    rows = dealt.where(~F.col("copied")).collect()
    assert {r.id: r.next_text for r in rows} == {i: str(n) for i, n in zip(ids, ids[1:] + ids[:1], strict=True)} and len(rows) == len(ids)
    sizes = [sum(r.stretch == s for r in rows) for s in {r.stretch for r in rows}]
    assert len(sizes) > 25 and max(sizes) < 400


def test_edited_texts_take_the_next_document(spark, odd):
    rows = sorted({(i, t) for i, t in pairs(odd) if i is not None})
    got = {r.doc_id: r for r in winnowing.edited_fingerprints(odd.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()}
    assert len(got) == len(rows)
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    assert got[17].fingerprint == got[26].fingerprint and got[17].fingerprint != got[18].fingerprint
    assert winnowing.edited_fingerprints(odd).count() == odd.count()
    assert winnowing.edited_fingerprints(odd.limit(0)).count() == 0


def test_token_counts_match_the_best_of_all_cuts(spark):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    scores = token_counts.piece_scores(path)

    def best(word):
        if not word:
            return 0, 0
        size = len(word[-1].encode())
        found = [(best(word[:-1])[0] + size * token_counts.BYTE_SCORE, best(word[:-1])[1] - size)]
        return max(found + [(best(word[:i])[0] + scores[word[i:]], best(word[:i])[1] - 1) for i in range(len(word)) if word[i:] in scores])
    texts = [None, "", " \n", "the river", "rivers 中😀 mills", "the the the", "thanes"]
    rows = token_counts.add_token_counts(table(spark, [*enumerate(texts)]), path).collect()
    for r in rows:
        words = (texts[r.doc_id] or "").split()
        assert (r.n_words, r.n_tokens) == (len(words), -sum(best("▁" + w)[1] for w in words))
    assert SentencePieceProcessor(model_file=path).get_piece_size() >= len(scores)


def test_copied_and_edited_test_items_are_found(spark):
    items = [(i, " ".join(f"w{i}x{j}" for j in range(30))) for i in range(5)] + [(5, "too short"), (6, None), (7, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = items[2][1].split()
    edited[5], edited[17] = "new", "other"
    del edited[24]
    texts = [prose(1) + " " + items[0][1].upper() + "! " + prose(2), " ".join(edited), prose(3), " ".join(items[1][1].split()[:8]) + prose(4), None, "", "too short", items[0][1] + " and " + items[3][1]]
    rows = decontamination.benchmark_matches(table(spark, [*enumerate(texts)] * 2), benchmark).collect()
    found = {r.doc_id: sorted(m.item for m in r.matches) for r in rows}
    assert found == {0: [0], 1: [2], 2: [], 3: [], 4: [], 5: [], 6: [], 7: [0, 3]} and len(rows) == 16
    assert decontamination.benchmark_matches(table(spark, [(1, "a")]), benchmark.limit(0)).first().matches == []


def test_edited_test_items_are_found_in_any_number_of_documents(spark):
    words = [f"w{j}" for j in range(38)]
    # Made up for the test: every fourth word is changed but for one stretch.
    edited = " ".join("new" if j % 4 == 3 and j != 19 else w for j, w in enumerate(words))
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, prose(9))], "item_id long, text string")
    docs = table(spark, [(i, f"{prose(i, 20)} {edited} {prose(i + 50, 20)}") for i in range(40)])
    found = decontamination.benchmark_matches(docs, benchmark).collect()
    assert [[m.item for m in r.matches] for r in found] == [[1]] * 40


def test_no_alignment_beats_its_bound():
    r = np.random.default_rng(4)
    for _ in range(50):
        item, windows = r.integers(1, 9, 9).astype(np.uint64), r.integers(0, 16, (5, 20)).astype(np.uint64)
        assert (decontamination.align(item, windows)[0] <= decontamination.score_bound(np.isin(windows, item))).all()


def test_alignment_equals_the_plain_recurrence():
    r = np.random.default_rng(3)
    for _ in range(30):
        item, window = r.integers(1, 5, 9).astype(np.uint64), r.integers(0, 5, 20).astype(np.uint64)
        score = np.zeros((10, 21), int)
        for i in range(1, 10):
            for j in range(1, 21):
                same = decontamination.MATCH if item[i - 1] == window[j - 1] else decontamination.MISMATCH
                score[i, j] = max(0, score[i - 1, j - 1] + same, score[i - 1, j] + decontamination.GAP, score[i, j - 1] + decontamination.GAP)
        assert decontamination.align(item, window[None])[0][0] == score.max()


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark, odd):
    rows = pairs(odd)
    prints = [plain_fingerprint(t) for _, t in rows]
    group = [*range(len(rows))]
    for _ in rows:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    lowest = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = [(i, f"{p:016x}", lowest[g]) for (i, _), p, g in zip(rows, prints, group, strict=True)]
    got = simhash_dedup.near_duplicate_groups(odd).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    kept = [r.doc_id for r in simhash_dedup.drop_near_duplicates(odd).collect()]
    assert sorted(i for i in kept if i is not None) == sorted({c for *_, c in want if c is not None}) and kept.count(None) == 2


@pytest.mark.parametrize("shard_rows", [50_000, 40])
def test_near_fingerprints_join_all_close_ones(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(simhash_dedup, "SHARD_ROWS", shard_rows)
    r, prints = random.Random(2), set()
    for _ in range(30):
        p = r.getrandbits(64)
        for _ in range(20):
            prints.add(p)
            for b in r.sample(range(64), r.randint(1, 5)):
                p ^= 1 << b
    prints |= {1 << b | 1 << 63 for b in range(60)}  # one dense group in few shards
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash_dedup.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()

    def groups(edges):
        label = {p: p for p in signed}
        for _ in signed:
            new = dict(label)
            for a, b in edges:
                new[a] = new[b] = min(new[a], new[b])
            if new == label:
                return label
            label = new
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    assert groups([(x.node_a, x.node_b) for x in links]) == groups(close)


@pytest.mark.parametrize("n", [10, 10**6, 10**9, 10**12])
def test_finer_shards_lose_no_pair(n):
    masks, r = simhash_dedup.shard_masks(n, 4), random.Random(n)
    for _ in range(3000):
        changed = sum(1 << b for b in r.sample(range(64), 4))
        assert any(not changed & m for m in masks)


def test_token_files_hold_the_librarys_ids(spark, odd):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library, want, start = Tokenizer.from_file(path), [], 0
    rows = pairs(odd.where("doc_id is not null").dropDuplicates(["doc_id"]))
    for i, text in sorted(rows):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_store.token_digests(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), path, scratch_path(spark, "tokens"))
    assert sorted(map(tuple, got.collect())) == want
    assert token_store.token_digests(odd, path, scratch_path(spark, "tokens")).count() == odd.count()
    assert token_store.token_digests(odd.limit(0), path, scratch_path(spark, "tokens")).count() == 0


def test_pieces_have_the_librarys_ids():
    path, r = f"{TOKENIZERS}/word_bpe_49k.json", random.Random(6)
    parts = [" ", "  ", "\n", "\t", "a", "Bridge", "aaa", "'s", "é", "E\u0301", "\u0301", "1", "...", "<|endoftext|>", "\u00a0", "\x1c", "\x85", "中", "ΑΣ", "İ", "\0", "ﬁ"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 9))) for _ in range(6000)]
    with open(path, encoding="utf-8") as file:
        encoder = token_store.PieceEncoder(file.read())
    library = Tokenizer.from_file(path)
    for at in range(0, len(texts), 20):
        for text, ids in zip(texts[at:at + 20], encoder.encode_batch(texts[at:at + 20]), strict=True):
            assert library.encode(text, add_special_tokens=False).ids == ids.tolist(), text


def test_repeated_pieces_are_looked_up_once_in_a_batch():
    class Counted(known_pieces.KnownPieces):
        lookups = 0

        def get(self, piece, default=None):
            self.lookups += 1
            return super().get(piece, default)

        def __getitem__(self, piece):
            self.lookups += 1
            return super().__getitem__(piece)

    path, texts = f"{TOKENIZERS}/word_bpe_49k.json", ["the old mill\nby the river " * 500, "", "the mill " * 700]
    with open(path, encoding="utf-8") as file:
        encoder = token_store.PieceEncoder(file.read())
    encoder.known, library = Counted(), Tokenizer.from_file(path)
    assert [x.tolist() for x in encoder.encode_batch(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert encoder.known.lookups < 20


def test_grammar_expands_to_its_ids(tmp_path):
    r = np.random.default_rng(1)
    docs = [np.concatenate([np.tile(r.integers(0, 9, 5), 40), r.integers(0, 30, n), [1]]).astype("<u2") for n in range(0, 60, 3)] + [np.array([1] * 99, "<u2")]
    with open(tmp_path / "block", "wb") as out:
        token_store.write_block(out, [*range(len(docs))], docs, 30)
    with open(tmp_path / "block", "rb") as source:
        (arrays, grammar), = token_store.read_blocks(source)
    assert len(arrays["rules"]) and len(arrays["symbols"]) < sum(map(len, docs)) / 2
    for i, ids in enumerate(docs):
        assert token_store.read_document(arrays, grammar, i).tolist() == ids.tolist()


def test_licence_notices_are_told_from_prose(spark):
    texts = [prose(i) for i in range(40)]
    texts[3] += "\nReleased under the MIT License.\n" + prose(50)
    texts[4] += "\nThis work is licensed under the GNU General Public License, version 3."
    texts[5] = "The licence of the old mills\nis under the river."
    docs = table(spark, [*enumerate(texts), (40, None), (41, ""), (42, "Licensed under CC BY-NC 4.0.")])
    model = license_scan.train_license_model(docs)
    found = {(r.doc_id, r.family) for r in license_scan.license_notices(docs, model).collect()}
    assert found == {(3, "MIT"), (4, "GPL-3.0"), (42, "CC-BY-NC-4.0")}


@pytest.fixture(scope="module")
def license_model(spark):
    return license_scan.train_license_model(table(spark, [(i, prose(i)) for i in range(40)]))


def test_licence_versions_and_unknown_licences(spark, license_model):
    lines = {"All rights reserved.": "all-rights-reserved", "Released under the ISC License.": "ISC",
             "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
             "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
             "This work is licensed under the GNU General Public License, version 7.": "unknown",
             "Released under the Old Mill License.": "unknown", "Licensed under CC BY-NC-SA 3.0.": "CC-BY-NC-SA-3.0",
             "The rights of the mill and its licence are old.": None}
    docs = table(spark, [(i, prose(i) + "\n" + line) for i, line in enumerate(lines)])
    found = {r.doc_id: r.family for r in license_scan.license_notices(docs, license_model).collect()}
    assert [found.get(i) for i in range(len(lines))] == [*lines.values()]


def test_licence_training_reads_every_document(spark, monkeypatch):
    read, predict = [], license_scan.LicenseModel.predict
    monkeypatch.setattr(license_scan.LicenseModel, "predict", lambda model, rows: read.append(rows.agg(F.sum("times")).first()[0]) or predict(model, rows))
    license_scan.train_license_model(table(spark, [(i, f"Mill {i // 2} lost its licence") for i in range(3000)]))  # made-up texts
    assert read == [3000]


def test_every_known_notice_is_found_as_its_family(spark, license_model):
    known = license_scan.TEMPLATES
    docs = table(spark, [(i, notice) for i, (_, notice) in enumerate(known)])
    found = {r.doc_id: r.family for r in license_scan.license_notices(docs, license_model).collect()}
    assert [found.get(i) for i in range(len(known))] == [family for family, _ in known]


def test_archives_hold_every_page_once(spark):
    html = ["<p>a</p>", "<p>b</p>\r\n\r\nWARC/1.1", None, "", "<p>a</p>", "é" * 70_000, "<p>a</p>"]  # made-up pages
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://example.org/ {i}\r\n", h, "x") for i, h in enumerate(html)] + [(None, None, "<p>a</p>", None), (None, None, "alone", None)],
                                  "page_id long, url string, html string, digest string").repartition(2)
    folder = scratch_path(spark, "archives")
    first = {h or "": i for i, h in reversed([*enumerate(html)])}
    want = [(i, len(b := (h or "").encode()), b32encode(sha1(b).digest()).decode(), *(("response", None) if first[h or ""] == i else ("revisit", first[h or ""]))) for i, h in enumerate(html)]
    got = [tuple(r) for r in warc.archive_pages(pages, folder).collect()]
    assert sorted(r for r in got if r[0] is not None) == want
    assert {r[3:] for r in got if r[0] is None} == {("revisit", 0), ("response", None)}
    assert warc.archive_pages(pages.limit(0), scratch_path(spark, "archives")).count() == 0


def test_known_pieces_stay_within_their_bytes(monkeypatch):
    monkeypatch.setattr(known_pieces, "MOST_BYTES", 100_000)
    r = random.Random(2)
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as file:
        encoders = [token_store.PieceEncoder(file.read()), bpe_codec.Encoder(bpe_codec.ByteBpe(f"{TOKENIZERS}/byte_bpe_50k.json"))]
    # Made-up paragraphs without spaces beside made-up words.
    for texts in ([["".join(chr(r.randint(0x4E00, 0x9000)) for _ in range(2000)) for _ in range(5)] for _ in range(20)], [[f"word{i} other{i}" for i in range(k, k + 50)] for k in range(0, 2000, 50)]):
        for batch in texts:
            for encoder in encoders:
                encoder.encode_batch(batch)
                assert sum(len(k) * 2 + len(v) for k, v in encoder.known.items()) < 100_000


def edited(words, every, kind, r):
    """A made-up edit: every so-many-th word changed, left out, or followed by another."""
    out = []
    for i, word in enumerate(words):
        hit = i % every == every - 1
        out += [] if hit and kind == "drop" else [r.choice(WORDS) + "x"] if hit and kind == "change" else [word, "added"] if hit else [word]
    return " ".join(out)


def test_edited_copies_are_found_as_by_aligning_everything(spark):
    r = random.Random(9)
    items = [" ".join(r.choice(WORDS) + r.choice("abc") for _ in range(r.randint(12, 50))) for _ in range(30)]
    edits = [(every, kind) for every in (2, 3, 4, 5, 9) for kind in ("change", "drop", "add")]
    texts = [f"{prose(i, 70)} {edited(item.split(), *edits[(i + k) % len(edits)], r)} {prose(i + 1, 90)}" for i, item in enumerate(items) for k in range(5)]
    hashes = [decontamination.text_words([t.encode()])[0] for t in texts]
    want = set()
    for i, item in enumerate(items):
        words = decontamination.text_words([item.encode()])[0]
        windows = np.zeros((len(texts), max(map(len, hashes))), np.uint64)
        for row, text in zip(windows, hashes, strict=True):
            row[:len(text)] = text
        best = decontamination.align(words, windows)[0] / (2 * len(words))
        want |= {(int(d), i) for d in np.flatnonzero(best >= 0.5)}
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    got = {(d.doc_id, m.item) for d in decontamination.benchmark_matches(table(spark, [*enumerate(texts)]), benchmark).collect() for m in d.matches}
    assert len(want) > 100 and got <= want and len(got) >= 0.98 * len(want), (len(want), want - got)


def test_a_phrase_of_many_items_stays_cheap(spark, monkeypatch):
    r = random.Random(1)
    items = [(i, "choose the best answer to the question " + " ".join(f"w{r.randint(0, 9999)}" for _ in range(20))) for i in range(20_000)]
    text = " ".join("choose the best answer to the question " + prose(i, 8) for i in range(60)) + " " + items[77][1]
    began = time.time()
    found, = decontamination.benchmark_matches(table(spark, [(1, text)]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [m.item for m in found.matches] == [77] and time.time() - began < 30
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 200_000)
    found, = decontamination.benchmark_matches(table(spark, [(1, text)]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert [m.item for m in found.matches] == [77]


def test_wrapped_notices_and_talk_of_licences(spark, license_model):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:"""
    apache = """   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License."""
    lines = {mit: "MIT", gpl: "GPL-3.0", bsd: "BSD", apache: "Apache-2.0", "SPDX-License-Identifier: MIT": "MIT", "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
             "The album was released under an exclusive distribution licence in 1990": None, "Some halls have the rights reserved for members": None}
    docs = table(spark, [(i, prose(i) + "\n\n" + line + "\n\n" + prose(i + 9)) for i, line in enumerate(lines)] + [(99, prose(1) + "\n" * 3000 + prose(2))])
    found = {}
    for r in license_scan.license_notices(docs, license_model).collect():
        found.setdefault(r.doc_id, set()).add(r.family)
    assert [found.get(i) for i in range(len(lines))] == [f and {f} for f in lines.values()] and 99 not in found
