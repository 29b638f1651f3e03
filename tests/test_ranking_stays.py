import heapq
import os

import pytest

from shelfspark.operators import ranking_stays

NUMBERS = {"One": 1, "Two": 2, "Three": 3, "Four": 4}


def null_first(x):
    return x is not None, x  # Python compares text by code points, as the binary order does


def replayed(books, changes):
    """Every stay, from both rankings after each change."""
    rows = {r.id: r for r in books}
    text = lambda r: (null_first(r.name), null_first(r.category), r.id)
    orders = {"top10_liked_books": lambda r: (-NUMBERS.get(r.stars, 5), *text(r)), "top10_prices": lambda r: (null_first(r.price), *text(r))}
    stays, here = set(), {name: {} for name in orders}
    for change in [None, *sorted({r.seq: r for r in changes}.values(), key=lambda r: r.seq)]:
        now = (change.seq, change.committed_at) if change else (None, None)
        if change and change.op == "D":
            rows.pop(change.id, None)
        elif change:
            rows[change.id] = change
        for name, order in orders.items():
            top = {r.id for r in heapq.nsmallest(10, rows.values(), key=order)}
            stays |= {(name, b, *here[name].pop(b), *now) for b in here[name].keys() - top}
            here[name] |= {b: now for b in top - here[name].keys()}
    return stays | {(name, b, *since, None, None) for name in here for b, since in here[name].items()}


@pytest.mark.parametrize("scale, slice_rows", [("sf0.001", 50_000), ("sf0.001", 9), ("odd", 40), ("sf0.01", 300)])
def test_stays_match_a_replay(spark, monkeypatch, scale, slice_rows):
    monkeypatch.setattr(ranking_stays, "SLICE_ROWS", slice_rows)
    table = lambda name: spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))
    got = [tuple(r) for r in ranking_stays.ranking_stays(table("book_snapshot"), table("book_changes")).collect()]
    want = replayed(table("book_snapshot").collect(), table("book_changes").collect())
    assert len(got) == len(set(got)) and set(got) == want


def test_stays_without_changes_or_books(spark, small_root):
    books, changes = (spark.read.parquet(f"{small_root}/{n}.parquet") for n in ("book_snapshot", "book_changes"))
    still = ranking_stays.ranking_stays(books, changes.limit(0)).collect()
    assert len(still) == 20 and all(r.entered_seq is None and r.left_seq is None for r in still)
    assert ranking_stays.ranking_stays(books.limit(0), changes.limit(0)).count() == 0
