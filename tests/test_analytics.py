import math
import os
import random
import unicodedata
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import category_model, titles
from shelfspark.plans import book_reports as br
from shelfspark.plans import change_jobs as cj
from shelfspark.plans import record_checks as rc
from tests.oracle import assert_same_rows

SCALES = ["sf0.01", "odd"]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _key(name):
    if name is None:
        return None
    k = " ".join(unicodedata.normalize("NFC", name).lower().split())
    return k or None


def _pairs(books, t=0.8):
    sets = [(b.id, set(_key(b.name).split(" "))) for b in books if _key(b.name)]
    out = {}
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            (a, wa), (b, wb) = sets[i], sets[j]
            sim = len(wa & wb) / len(wa | wb)
            if sim >= t:
                out[(min(a, b), max(a, b))] = sim
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_near_duplicates_and_clusters_match_brute_force(spark, scale):
    root = _root(scale)
    books = spark.read.parquet(f"{root}/book_snapshot.parquet").collect()
    want = _pairs(books)
    got = {(r.id_a, r.id_b): r.similarity for r in rc.near_duplicate_titles(spark, root).collect()}
    assert set(got) == set(want)
    assert all(abs(got[p] - want[p]) < 1e-12 for p in want)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for x in g}
    clusters = {r.id: (r.cluster_id, r.size) for r in rc.title_duplicate_clusters(spark, root).collect()}
    assert clusters == expected


@pytest.mark.parametrize("scale", SCALES)
def test_duplicate_titles_match_duckdb(spark, scale):
    root = _root(scale)
    assert_same_rows(rc.duplicate_titles(spark, root), root, titles.DUPLICATE_TITLES_SQL)


def test_title_key_ignores_case_spacing_and_unicode_form(spark):
    # Made-up titles: composed and decomposed accents, odd spacing and case.
    rows = [(1, "Café  Noir "), (2, "  café noir"), (3, "CAFÉ\tNOIR"), (4, ""), (5, None)]
    df = spark.createDataFrame(rows, "id long, name string")
    got = titles.duplicate_titles(df).collect()
    assert len(got) == 1 and got[0].books == 3 and got[0].ids == [1, 2, 3]


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_approx_distinct_titles_within_bounds(spark, scale):
    root = _root(scale)
    rows = spark.read.parquet(f"{root}/scraped_books.parquet").select("run_id", "name").collect()
    per_run, overall = {}, set()
    for r in rows:
        k = _key(r.name)
        if k:
            per_run.setdefault(r.run_id, set()).add(k)
            overall.add(k)
    got = {r.run_id: r.distinct_titles for r in rc.approx_distinct_titles(spark, root).collect()}
    exact = {**{k: len(v) for k, v in per_run.items()}, None: len(overall)}
    assert set(got) == set(exact)
    for k, v in exact.items():
        if v < 1000:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.03 * v


@pytest.mark.parametrize("scale", SCALES + ["sf0.1"])
def test_hot_books_guarantees(spark, scale):
    root = _root(scale)
    ids = [r.id for r in spark.read.parquet(f"{root}/book_changes.parquet").select("id").collect()]
    n, counts = len(ids), Counter(ids)
    got = {r.id: r.rows for r in cj.approx_hot_books(spark, root).collect()}
    for i, c in counts.items():
        if c >= 0.01 * n:
            assert i in got
        if c < 0.005 * n:
            assert i not in got
    for i, est in got.items():
        assert abs(est - counts[i]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_category_predictions_cover_targets(spark, scale):
    root = _root(scale)
    books = spark.read.parquet(f"{root}/book_snapshot.parquet")
    preds, acc = category_model.fill_categories(spark, books)
    labelled = books.where(category_model.labelled_mask())
    cats = {r.category for r in labelled.select("category").distinct().collect()}
    held = {r.id for r in labelled.where(F.pmod("id", F.lit(5)) == 0).collect()}
    unl = {r.id for r in books.where(~category_model.labelled_mask() & (F.trim("name") != "")).collect()}
    rows = preds.collect()
    assert {r.id for r in rows} == held | unl
    assert all(r.predicted_category in cats and 0.0 <= r.confidence <= 1.0 for r in rows)
    assert labelled.count() >= 800 and acc >= category_model.majority_share(books) + 0.05


def test_category_predictions_gain_on_many_titles(spark):
    books = spark.read.parquet(f"{_root('sf0.1')}/book_snapshot.parquet")
    _, acc = category_model.fill_categories(spark, books)
    assert acc >= category_model.majority_share(books) + 0.15


def test_category_confidence_matches_direct_softmax(spark):
    # Made-up training titles with clear category words.
    train_rows = [(i, ["alpha", "beta"] if i % 2 else ["gamma"], "A" if i % 2 else "B") for i in range(1, 41)]
    training = spark.createDataFrame(train_rows, "id long, words array<string>, category string")
    model = category_model.train(spark, training, 1.0, 10)
    probe = spark.createDataFrame([(100, ["alpha"]), (101, ["gamma", "zzz"]), (102, [])],
                                  "id long, words array<string>")
    got = {r.id: r for r in category_model.predict(spark, model, probe).collect()}
    vocab = {"alpha", "beta", "gamma"}
    counts = {"A": Counter(), "B": Counter()}
    for _, ws, c in train_rows:
        counts[c].update(ws)
    for pid, ws in [(100, ["alpha"]), (101, ["gamma", "zzz"]), (102, [])]:
        scores = {}
        for c in "AB":
            tot = sum(counts[c].values())
            scores[c] = math.log(20 / 40) + sum(math.log((counts[c][w] + 1) / (tot + len(vocab)))
                                                for w in ws if w in vocab)
        best = max(scores, key=scores.get)
        z = sum(math.exp(s - scores[best]) for s in scores.values())
        assert got[pid].predicted_category == best or scores["A"] == scores["B"]
        assert abs(got[pid].confidence - 1 / z) < 1e-9


def test_recommendations_are_per_book_and_in_category(spark, root):
    recs = br.recommend_books(spark, root, 5)
    books = {r.id: r for r in spark.read.parquet(f"{root}/book_snapshot.parquet").collect()}
    per = Counter()
    for r in recs.collect():
        assert r.id != r.recommended_id
        assert books[r.id].category == books[r.recommended_id].category
        assert books[r.recommended_id].availability == "In stock"
        per[r.id] += 1
    sizes = Counter(b.category for b in books.values() if b.category is not None and b.availability == "In stock")
    for i, n in per.items():
        assert n == min(5, sizes[books[i].category] - (books[i].availability == "In stock"))


def test_filled_categories_keep_labelled_rows(spark, root, tmp_path):
    out = str(tmp_path / "filled")
    preds = {r.id: r.predicted_category for r in br.fill_book_categories(spark, root, out).collect()}
    books = {r.id: r for r in spark.read.parquet(f"{root}/book_snapshot.parquet").collect()}
    labelled = {r.id for r in spark.read.parquet(f"{root}/book_snapshot.parquet")
                .where(category_model.labelled_mask()).collect()}
    for r in spark.read.parquet(out).collect():
        if r.id in labelled:
            assert r.category == books[r.id].category
        elif r.id in preds:
            assert r.category == preds[r.id]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9])
def test_alike_word_sets_share_a_group_and_others_rarely_meet(threshold):
    r, sizes, alike = random.Random(3), list(range(1, 25)), 0
    keys = lambda words: {(a, b, *(words[i] for i in places)) for a, b, places in titles.shared_groups(len(words), sizes, threshold)}
    meet = lambda a, b: {k for k in keys(a) & keys(b) if k[0] == 0 or sorted((len(a), len(b))) == [*k[:2]]}
    for _ in range(2000):
        a = set(r.sample(range(40), r.randrange(1, 19)))
        b = (a - set(r.sample(range(40), r.randrange(12)))) | set(r.sample(range(40), r.randrange(3)))
        if b and a != b and len(a & b) / len(a | b) >= threshold:
            alike += 1
            assert meet(sorted(a), sorted(b))
    assert alike > 50
    # Made-up series: the volumes share all words but one, the rarest of them too.
    volumes = [[0, 1, 2, 3, 4, volume] for volume in range(5, 50)]
    assert threshold < 0.7 or not any(meet(a, b) for a, b in combinations(volumes, 2))


def test_clusters_compare_each_set_of_words_once(spark, monkeypatch):
    compared, search = [], titles.similar_set_pairs
    monkeypatch.setattr(titles, "similar_set_pairs", lambda sets, t: compared.append(sets.count()) or search(sets, t))
    words = ["mill", "old", "river", "stone", "quiet"]  # made-up titles
    books = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(permutations(words))] + [(500, " ".join(words[:4])), (501, "mill")], "id long, name string")
    got = {tuple(r) for r in titles.title_clusters(books).collect()}
    assert compared == [3] and got == {(i, 0, 121) for i in [*range(120), 500]}
