import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfspark.operators import change_log, pages as P, quality, rankings
from shelfspark.streaming import book_streams as bs
from shelfspark.streaming import page_streams as ps
from shelfspark.streaming import tables
from shelfspark.streaming.tables import stream_table

SCALES = ["sf0.01", "odd"]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class Landing:
    """Lands a stored table in a folder piece by piece, in stored order."""

    def __init__(self, root, name, parts):
        self.table = pq.read_table(os.path.join(root, f"{name}.parquet"))
        self.name = name
        self.dir = tempfile.mkdtemp(prefix="shelfspark-landing-")
        n = self.table.num_rows
        self.cuts = [round(n * i / parts) for i in range(parts + 1)]
        self.landed = 0

    def land_next(self):
        i = self.landed
        piece = self.table.slice(self.cuts[i], self.cuts[i + 1] - self.cuts[i])
        folder = os.path.join(self.dir, f"{self.name}.parquet")
        os.makedirs(folder, exist_ok=True)
        pq.write_table(piece, os.path.join(folder, f"part-{i:04d}.parquet"))
        self.landed += 1

    def pending(self):
        return self.landed < len(self.cuts) - 1


def _drive(landing, run):
    """Land the pieces two at a time, restarting the query after each."""
    while landing.pending():
        landing.land_next()
        if landing.pending():
            landing.land_next()
        run()
    run()


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_stream_book_changes_and_top_liked_match_batch(spark, scale):
    root = _root(scale)
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    landing = Landing(root, "book_changes", 5)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")
    published = f"{work}/top"

    def run():
        stream = stream_table(spark, landing.dir, "book_changes", max_files_per_trigger=1)
        bs.maintain_books(spark, snap, stream, f"{work}/books", f"{work}/ckpt",
                          publish_top_liked=published)
    _drive(landing, run)
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    expected = change_log.apply_changes(snap, changes)
    assert _rows(bs.current_books(spark, f"{work}/books")) == _rows(expected)
    assert spark.read.parquet(published).collect() == rankings.top_liked(expected).collect()


@pytest.mark.parametrize("scale", SCALES)
def test_stream_price_alerts_match_batch(spark, scale):
    root = _root(scale)
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    landing = Landing(root, "book_changes", 4)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")

    def run():
        stream = stream_table(spark, landing.dir, "book_changes", max_files_per_trigger=1)
        bs.raise_price_alerts(spark, snap, stream, work, f"{work}/_ckpt")
    _drive(landing, run)
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    expected = change_log.price_moves(snap, changes).where(F.abs("pct") >= 20)
    got = bs.read_alerts(spark, work).select(*expected.columns)
    assert _rows(got) == _rows(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_scraped_quarantine_keeps_every_row_once(spark, scale):
    root = _root(scale)
    landing = Landing(root, "scraped_books", 4)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")

    def run():
        stream = stream_table(spark, landing.dir, "scraped_books", max_files_per_trigger=1)
        bs.quarantine_records(spark, stream, work, f"{work}/_ckpt")
    _drive(landing, run)
    cols = ["url", "run_id", "scraped_at", "name", "accepted", "reasons"]
    got = (spark.read.parquet(f"{work}/accepted").select(*cols)
           .unionByName(spark.read.parquet(f"{work}/quarantine").select(*cols)))
    expected = quality.split_records(spark.read.parquet(f"{root}/scraped_books.parquet")).select(*cols)
    norm = lambda df: Counter((r.url, r.run_id, r.scraped_at, r.name, r.accepted, tuple(r.reasons))
                              for r in df.collect())
    assert norm(got) == norm(expected)
    assert spark.read.parquet(f"{work}/accepted").where(~F.col("accepted")).count() == 0


def _latest_records(spark, root):
    fields = P.book_fields(spark.read.parquet(f"{root}/catalogue_pages.parquet"))
    best = {}
    for r in fields.collect():
        key = (r.fetched_at, r.name or "", r.category or "", r.stars or "", r.price or "",
               r.availability or "")
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r)
    return Counter(tuple(v[1][c] for c in ps.RECORD_COLUMNS) for v in best.values())


@pytest.mark.parametrize("scale", SCALES)
def test_stream_pages_and_incremental_ingest_keep_latest_record(spark, scale):
    root = _root(scale)
    landing = Landing(root, "catalogue_pages", 4)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")

    def run():
        stream = stream_table(spark, landing.dir, "catalogue_pages", max_files_per_trigger=1)
        ps.keep_latest_records(spark, stream, f"{work}/records", f"{work}/ckpt")
    _drive(landing, run)
    expected = _latest_records(spark, root)
    got = ps.records_target(f"{work}/records").read(spark).select(*ps.RECORD_COLUMNS)
    assert _rows(got) == expected
    incremental = ps.catalogue_incremental_ingest(spark, root, runs=4)
    assert _rows(incremental) == expected


def test_incremental_ingest_repeat_of_a_run_changes_nothing(spark, root):
    pages = spark.read.parquet(f"{root}/catalogue_pages.parquet")
    target = tempfile.mkdtemp(prefix="shelfspark-ingest-")
    lo, hi = pages.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    mid = lo + (hi - lo) / 2
    ps.incremental_ingest(spark, pages, target, mid)
    records = ps.records_target(f"{target}/records")
    first = _rows(records.read(spark))
    # A stopped run repeated: the same fetches again, before the mark moved.
    again = ps.detail_records(pages.where(F.col("fetched_at") <= F.lit(mid)))
    records.add(spark, again, 7)
    assert _rows(records.read(spark)) == first
    ps.incremental_ingest(spark, pages, target)
    assert _rows(records.read(spark).select(*ps.RECORD_COLUMNS)) == \
        _latest_records(spark, root)


def _late_flags(rows, time_col, lateness):
    """Per stored row: is it later than ``lateness`` behind the highest time
    among the rows stored before it?"""
    flags, high = [], None
    for r in rows:
        t = r[time_col]
        flags.append(high is not None and t < high - lateness)
        high = t if high is None else max(high, t)
    return flags


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_change_counts_within_bounds(spark, scale):
    root = _root(scale)
    landing = Landing(root, "book_changes", 4)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")
    counts = bs.change_counts_target(f"{work}/counts")

    def run():
        stream = stream_table(spark, landing.dir, "book_changes", max_files_per_trigger=1)
        bs.keep_window_counts(spark, bs.hourly_change_counts(stream), counts, f"{work}/ckpt")
    _drive(landing, run)
    rows = landing.table.to_pylist()
    late = _late_flags(rows, "committed_at", dt.timedelta(hours=2))
    all_seqs, on_time = {}, {}
    for r, is_late in zip(rows, late):
        t = r["committed_at"].replace(tzinfo=None)
        key = (t.replace(minute=0, second=0, microsecond=0), r["op"])
        all_seqs.setdefault(key, set()).add(r["seq"])
        if not is_late:
            on_time.setdefault(key, set()).add(r["seq"])
    got = {(r.window_start, r.op): r.changes for r in counts.read(spark).collect()}
    for key, seqs in all_seqs.items():
        lo = len(on_time.get(key, ()))
        if lo == 0 and key not in got:
            continue
        assert lo <= got[key] <= len(seqs), (key, got.get(key), lo, len(seqs))
    assert set(got) <= set(all_seqs)


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_fetch_errors_within_bounds(spark, scale):
    root = _root(scale)
    landing = Landing(root, "catalogue_pages", 3)
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")
    counts = ps.fetch_errors_target(f"{work}/counts")

    def run():
        stream = stream_table(spark, landing.dir, "catalogue_pages", max_files_per_trigger=1)
        bs.keep_window_counts(spark, ps.hourly_fetch_errors(stream), counts, f"{work}/ckpt")
    _drive(landing, run)
    rows = landing.table.select(["fetched_at", "status"]).to_pylist()
    late = _late_flags(rows, "fetched_at", dt.timedelta(hours=1))
    tot, tot_ok = Counter(), Counter()
    fail, fail_ok = Counter(), Counter()
    for r, is_late in zip(rows, late):
        key = r["fetched_at"].replace(tzinfo=None).replace(minute=0, second=0, microsecond=0)
        tot[key] += 1
        fail[key] += r["status"] >= 400
        if not is_late:
            tot_ok[key] += 1
            fail_ok[key] += r["status"] >= 400
    got = {r.window_start: r for r in counts.read(spark).collect()}
    for key in tot:
        if tot_ok[key] == 0 and key not in got:
            continue
        assert tot_ok[key] <= got[key].fetches <= tot[key]
        assert fail_ok[key] <= got[key].failed <= fail[key]


def test_targets_without_rows_and_with_many_batches(spark, monkeypatch):
    monkeypatch.setattr(tables, "MOST_FOLDERS", 3)
    target = tables.LatestRows(tempfile.mkdtemp(prefix="shelfspark-target-") + "/t", "k BIGINT, v BIGINT", ("k",), ("v",))
    rows = lambda pairs: spark.createDataFrame(pairs, "k BIGINT, v BIGINT")
    assert target.read(spark).count() == 0
    target.add(spark, rows([]), 0)
    assert target.read(spark).count() == 0
    for batch in range(1, 12):
        target.add(spark, rows([(batch % 4, batch), (9, 100 - batch)]), batch)
        target.add(spark, rows([(batch % 4, batch), (9, 100 - batch)]), batch)  # replayed
    assert sorted(map(tuple, target.read(spark).collect())) == [(0, 8), (1, 9), (2, 10), (3, 11), (9, 99)]


def test_price_alerts_of_batches_without_any(spark):
    snap = spark.read.parquet(f"{_root('sf0.001')}/book_snapshot.parquet")
    work = tempfile.mkdtemp(prefix="shelfspark-stream-")
    stream = stream_table(spark, _root("sf0.001"), "book_changes")
    bs.raise_price_alerts(spark, snap, stream, work, f"{work}/_ckpt", threshold=1e12)
    assert bs.read_alerts(spark, work).count() == 0


def test_streams_read_tables_stored_as_folders(spark):
    landing = Landing(_root("sf0.001"), "book_changes", 3)
    while landing.pending():
        landing.land_next()
    os.symlink(os.path.join(_root("sf0.001"), "book_snapshot.parquet"), f"{landing.dir}/book_snapshot.parquet")
    assert _rows(bs.stream_book_changes(spark, landing.dir)) == _rows(bs.stream_book_changes(spark, _root("sf0.001")))
