"""Ranked phrases against a brute-force count of every phrase."""

import re
from collections import Counter, defaultdict

import pytest

from shelfspark.llm import collocations
from shelfspark.llm.collocations import phrase_collocations
from shelfspark.sources.tables import read_table
from tests.llm.test_text_operators import ODD, prose


def expected(rows, least, top, covered=80):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        longer, ranked = Counter(), []
        for phrase, a in found.items():
            for n in range(2, len(phrase)):
                for i in range(len(phrase) - n + 1):
                    longer[phrase[i:i + n]] = max(longer[phrase[i:i + n]], a if a >= least else 0)
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= least and 100 * longer[phrase] < covered * a:
                score, _, left, right = min((2_000_000 * a // (found[phrase[:k]] + found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


def rows_of(df):
    return sorted(map(tuple, df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()))


@pytest.mark.parametrize("budget", [None, 3000])
def test_phrases_of_odd_texts(spark, budget, monkeypatch):
    if budget:  # words with more suffixes than this are extended
        monkeypatch.setattr(collocations, "BUDGET", budget)
        monkeypatch.setattr(collocations, "SLICE_BYTES", 100)
    texts = [*ODD, *(prose(i) for i in range(40)), prose(3), "A b\x00c, a B\x00C d", "É a b. É A b"] * 2
    rows = [(None if i % 5 == 0 else "en" if i % 3 else "fr", t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "lang string, text string, n long, hash string").repartition(3)
    for least, top in ((2, 2000), (4, 7)):
        assert rows_of(phrase_collocations(docs, least, top)) == expected([r[:2] for r in rows], least, top)


def test_phrases_of_stored_documents(spark, root):
    docs = read_table(spark, root, "documents")
    assert rows_of(phrase_collocations(docs)) == expected([tuple(r) for r in docs.select("lang", "text").collect()], 30, 2000)


def test_empty_table_has_no_phrases(spark):
    assert phrase_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
