import os

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import change_log
from shelfspark.operators.sequence import neighbour_values
from shelfspark.plans import change_jobs as cj
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (cj.dedup_change_log, change_log.DEDUP_CHANGE_LOG_SQL),
    (cj.apply_book_changes, change_log.APPLY_BOOK_CHANGES_SQL),
    (cj.change_volume_daily, change_log.CHANGE_VOLUME_DAILY_SQL),
    (cj.price_moves, change_log.PRICE_MOVES_SQL),
    (cj.change_anomalies, change_log.CHANGE_ANOMALIES_SQL),
    (cj.most_changed_books, change_log.MOST_CHANGED_BOOKS_SQL),
    (cj.out_of_order_changes, change_log.OUT_OF_ORDER_CHANGES_SQL),
    (cj.book_history_versions, change_log.BOOK_HISTORY_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), root, sql)


def test_apply_is_idempotent(spark, root):
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    once = change_log.apply_changes(snap, changes)
    twice = change_log.apply_changes(once, changes)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_as_of_laws(spark, root):
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    lo, hi = changes.agg(F.min("committed_at"), F.max("committed_at")).first()
    import datetime as dt
    before = change_log.books_as_of(snap, changes, lo - dt.timedelta(seconds=1))
    assert sorted(before.collect()) == sorted(snap.collect())
    after = change_log.books_as_of(snap, changes, hi)
    assert sorted(after.collect()) == sorted(change_log.apply_changes(snap, changes).collect())


def test_update_then_delete_and_delete_then_insert(spark):
    snap = spark.createDataFrame(
        [(1, "a", "c", "One", 1.0, "In stock", None)],
        "id long, name string, category string, stars string, price double, availability string, updated_at timestamp")
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [(10, "U", 1, "a2", "c", "One", 2.0, "In stock", t, t),
            (11, "D", 1, None, None, None, None, None, t, t),
            (12, "D", 2, None, None, None, None, None, t, t),
            (13, "I", 2, "b", "c", "Two", 3.0, "In stock", t, t),
            (13, "I", 2, "b", "c", "Two", 3.0, "In stock", t, t)]
    changes = spark.createDataFrame(rows, "seq long, op string, id long, name string, category string, stars string, price double, availability string, committed_at timestamp, arrived_at timestamp")
    got = {r.id: r for r in change_log.apply_changes(snap, changes).collect()}
    assert set(got) == {2} and got[2].name == "b"


def test_neighbour_values_match_plain_window_on_a_hot_key(spark):
    # A made-up key holding most rows, spread over many slices.
    rows = [(7, i, float(i % 5) if i % 3 else None) for i in range(1, 3001)]
    rows += [(k, i, float(i)) for k in range(1, 6) for i in range(1, 40)]
    df = spark.createDataFrame(rows, "k long, o long, v double")
    got = neighbour_values(df, "k", "o", ["v"], slices=64).collect()
    got_nn = neighbour_values(df, "k", "o", ["v"], ignore_nulls=True, slices=64).collect()
    nxt = neighbour_values(df, "k", "o", ["v"], direction="next", slices=64).collect()
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    prev, prev_nn, following = {}, {}, {}
    for k, seq in by_key.items():
        seq.sort()
        last_nn = None
        for i, (o, v) in enumerate(seq):
            prev[(k, o)] = (seq[i - 1][1] if i else None, i > 0)
            prev_nn[(k, o)] = last_nn
            following[(k, o)] = (seq[i + 1][1] if i + 1 < len(seq) else None, i + 1 < len(seq))
            if v is not None:
                last_nn = v
    for r in got:
        assert (r.prev_v, r.prev_exists) == prev[(r.k, r.o)]
    for r in got_nn:
        assert r.prev_v == prev_nn[(r.k, r.o)]
    for r in nxt:
        assert (r.next_v, r.next_exists) == following[(r.k, r.o)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_price_index_matches_day_by_day_count(spark, scale):
    import datetime as dt
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    versions = cj.book_history_versions(spark, root).where(F.col("price").isNotNull()).collect()
    got = {(r.category, r.day): r for r in cj.category_price_index_daily(spark, root).collect()}
    spans = {}
    for v in versions:
        days = [v.valid_from.date()] + ([v.valid_to.date()] if v.valid_to else [])
        lo, hi = spans.get(v.category, (min(days), max(days)))
        spans[v.category] = (min(lo, *days), max(hi, *days))
    assert {k[0] for k in got} == set(spans)
    live = {}
    for v in versions:
        day = v.valid_from.date()
        end = v.valid_to.date() if v.valid_to else spans[v.category][1] + dt.timedelta(days=1)
        while day < end:
            n, total = live.get((v.category, day), (0, 0.0))
            live[(v.category, day)] = (n + 1, total + v.price)
            day += dt.timedelta(days=1)
    for cat, (lo, hi) in spans.items():
        day = lo
        while day <= hi:
            n, total = live.get((cat, day), (0, 0.0))
            r = got[(cat, day)]
            assert r.books == n
            if n:
                assert abs(r.avg_price - total / n) < 1e-6
            day += dt.timedelta(days=1)


def test_daily_reports_use_utc_days_in_any_session_zone(spark, root):
    before = sorted(cj.change_volume_daily(spark, root).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = sorted(cj.change_volume_daily(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_merge_into_snapshot_adds_a_new_one_and_is_idempotent(spark, root):
    import tempfile
    path = tempfile.mkdtemp(prefix="shelfspark-snap-") + "/books"
    spark.read.parquet(f"{root}/book_snapshot.parquet").write.parquet(f"{path}/0")
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    once = sorted(cj.merge_into_snapshot(spark, path, changes).collect())
    expected = sorted(cj.apply_book_changes(spark, root).collect())
    assert once == expected
    assert sorted(cj.merge_into_snapshot(spark, path, changes).collect()) == once


def test_overtaking_counts_match_plain_counting(spark):
    import random

    from shelfspark.operators import overtaking
    r = random.Random(5)
    rows = [(i, r.choice([i, i, i + 40, r.randrange(900)])) for i in range(600)]
    changes = spark.createDataFrame(rows, "seq long, t long").select("seq", F.timestamp_micros("t").alias("arrived_at"))
    got = {x.seq: x.overtaken for x in overtaking.overtaken_counts(changes).collect()}
    want = {s: n for s, t in rows if (n := sum(s2 > s and t2 < t for s2, t2 in rows))}
    assert got == want
