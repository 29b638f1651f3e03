import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import quality, reading_clubs, shop_checks, swaps
from shelfspark.plans import ingest_jobs, lake_jobs, record_checks, shop_jobs
from tests.oracle import assert_same_rows

SCALES = ["sf0.01", "odd"]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_outages_and_drift_match_duckdb(spark, scale):
    assert_same_rows(shop_jobs.stock_outages(spark, _root(scale)), _root(scale), shop_checks.STOCK_OUTAGES_SQL)
    assert_same_rows(shop_jobs.category_drift(spark, _root(scale)), _root(scale), shop_checks.CATEGORY_DRIFT_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_stale_prices_match_plain_lookup(spark, scale):
    root = _root(scale)
    typed = record_checks.scraped_records_typed(spark, root).collect()
    latest = {}
    for r in typed:
        latest[r.url] = max(latest.get(r.url, r.scraped_at), r.scraped_at)
    from shelfspark.functions.text import title_key
    names = spark.createDataFrame([(r.name,) for r in typed] + [(r.name,) for r in spark.read.parquet(f"{root}/book_snapshot.parquet").collect()], "name string").distinct()
    key = {r.name: r.k for r in names.select("name", title_key("name").alias("k")).collect()}
    prices = defaultdict(set)
    for r in typed:
        if r.scraped_at == latest[r.url] and r.price is not None and key[r.name] is not None:
            prices[key[r.name]].add(r.price)
    names = {r.id: r.name for r in spark.read.parquet(f"{root}/book_snapshot.parquet").collect()}
    rows = shop_jobs.stale_book_prices(spark, root).collect()
    assert len(rows) == len(names)
    for r in rows:
        want = sorted(prices.get(key[names[r.id]], ()))
        assert r.shop_prices == want
        assert r.status == ("unlisted" if not want else "current" if r.price in want else "stale")


@pytest.mark.parametrize("scale", SCALES)
def test_recommendations_are_new_stocked_and_better_than_popular_ones(spark, scale):
    root = _root(scale)
    rows = shop_jobs.member_recommendations(spark, root).collect()
    taken = swaps.member_books(spark.read.parquet(f"{root}/member_swaps.parquet"))
    held = {(r.member_id, r.book_id) for r in swaps.hold_out(taken).collect()}
    all_taken = {(r.member_id, r.book_id) for r in taken.collect()}
    stocked = {r.id for r in spark.read.parquet(f"{root}/book_snapshot.parquet").where(F.col("availability") == "In stock").collect()}
    lists = defaultdict(list)
    for r in rows:
        lists[r.backtest, r.member_id].append((r.rank, r.book_id))
        known = all_taken - held if r.backtest else all_taken
        assert r.book_id in stocked and (r.member_id, r.book_id) not in known
    members = {m for m, _ in all_taken}
    assert set(lists) == {(b, m) for b in (True, False) for m in members}
    for (backtest, member), found in lists.items():
        assert [r for r, _ in sorted(found)] == list(range(1, 11)) and len({b for _, b in found}) == 10
    frame = spark.createDataFrame([(r.member_id, r["rank"], r.book_id) for r in rows if r.backtest], "member_id long, rank int, book_id long")
    known = taken.join(swaps.hold_out(taken), ["member_id", "book_id"], "left_anti")
    popular = swaps.popular_lists(known, spark.createDataFrame([(b,) for b in stocked], "book_id long"), 10)
    hold = swaps.hold_out(taken)
    assert swaps.hit_share(frame, hold) >= 2 * swaps.hit_share(popular, hold)


def test_closest_books_match_plain_counting_and_pairs_stay_in_their_task(spark):
    r, ids = random.Random(4), [-7, 0, 3, (1 << 31) + 5, (1 << 40) + 1, -(1 << 50), *range(10, 40)]  # made-up histories
    rows = [(m, b, n) for m in range(30) for n, b in enumerate(r.sample(ids, r.randrange(1, 30)))]
    taken = spark.createDataFrame(rows, "member_id long, book_id long, first_at long")
    stocked, members = spark.createDataFrame([(b,) for b in ids[::2]], "book_id long"), taken.groupBy("book_id").agg(F.count("*").alias("members"))
    together, histories = Counter(), defaultdict(list)
    for m, b, _ in rows:
        together.update((x, y) for a in histories[m][-swaps.HISTORY:] for x, y in ((a, b), (b, a)) if y in ids[::2])
        histories[m].append(b)
    near = swaps.closest_books(taken, stocked, members, len(rows))
    got = {(x.a, (h << 32) + low + (1 << 31)): n for x in near.collect() for h, low, n in zip(x.high, x.low, x.together, strict=True)}
    assert got == together
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")  # pairs of books aren't sent anywhere


def test_refresh_from_pages_publishes_the_ingested_books(spark, root):
    got = shop_jobs.shop_to_rankings_refresh(spark, root).collect()
    books = ingest_jobs.catalogue_ingest(spark, root)
    liked = lake_jobs.top_tables(books)["top10_liked_books"].collect()
    cheap = lake_jobs.top_tables(books)["top10_prices"].collect()
    assert [r.stars_numbers for r in got if r.list == "top10_liked_books"] == [r.stars_numbers for r in liked]
    assert [(r.name, r.price) for r in got if r.list == "top10_prices"] == [(r.name, r.price) for r in cheap]


@pytest.mark.parametrize("scale", SCALES)
def test_swap_rights_match_a_replay(spark, scale):
    root, rights, want = _root(scale), defaultdict(int), set()
    rows = {r.activity_id: r for r in spark.read.parquet(f"{root}/member_activity.parquet").collect()}
    for r in sorted(rows.values(), key=lambda r: (r.done_at, r.activity_id)):
        if r.kind == "register":
            rights[r.member_id] += 1
        elif r.kind == "swap":
            backed = rights[r.member_id] > 0
            rights[r.member_id] -= backed
            want.add((r.activity_id, r.member_id, r.book_id, r.done_at, backed, rights[r.member_id]))
    got = [tuple(r) for r in shop_jobs.swap_rights_ledger(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("scale, days, books, share", [("sf0.01", 7, 4, 0.5), ("odd", 7, 4, 0.5), ("sf0.01", 20, 2, 0.3)])
def test_reading_clubs_match_comparing_all_members(spark, scale, days, books, share):
    activity = spark.read.parquet(f"{_root(scale)}/member_activity.parquet")
    takes = defaultdict(lambda: defaultdict(set))
    for r in activity.where("kind in ('swap', 'buy')").select("member_id", "book_id", F.unix_micros("done_at").alias("at")).collect():
        takes[r.member_id][r.book_id].add(r.at)
    club = {m: m for m in takes}

    def find(m):
        while club[m] != m:
            m = club[m]
        return m
    for a, b in combinations(sorted(takes), 2):
        both = takes[a].keys() & takes[b].keys()
        need = max(books, share * len(takes[a]), share * len(takes[b]))
        if len(both) >= need and sum(any(abs(x - y) <= days * reading_clubs.DAY for x in takes[a][k] for y in takes[b][k]) for k in both) >= need:
            low, high = sorted((find(a), find(b)))
            club[high] = low
    sizes = Counter(map(find, takes))
    want = {(m, find(m) if sizes[find(m)] > 1 else None, sizes[find(m)]) for m in takes}
    got = [tuple(r) for r in reading_clubs.reading_clubs(activity, days, books, share).collect()]
    assert len(got) == len(want) and set(got) == want and any(c for _, c, _ in want)


@pytest.mark.parametrize("scale", SCALES)
def test_restored_values(spark, scale):
    root = _root(scale)
    columns = ["name", "category", "stars", "price", "availability"]
    broken = lambda df: {r.id: {x.split("_")[0] for x in r.reasons} for r in quality.snapshot_rule_violations(df).collect()}
    books = spark.read.parquet(f"{root}/book_snapshot.parquet")
    copy = lake_jobs.raw_latest(spark.read.parquet(f"{root}/raw_zone_files.parquet"))
    spare, bad, bad_spare = {r.id: r for r in copy.collect()}, broken(books), broken(copy)
    got = lake_jobs.restore_book_values(spark, root)
    rows = {r.id: r for r in got.collect()}
    assert len(rows) == books.count() and any(r.restored for r in rows.values())
    for old in books.collect():
        new = rows[old.id]
        for c in columns:
            replace = c in bad.get(old.id, ()) and old.id in spare and c not in bad_spare.get(old.id, ())
            assert new[c] == (spare[old.id] if replace else old)[c] and (c in new.restored) == replace and (c in new.still_broken) == (c in bad.get(old.id, ()) and not replace)
        assert new.updated_at == old.updated_at
    assert not any(r.restored for r in quality.restore_values(got.select(*books.columns), copy).collect())
