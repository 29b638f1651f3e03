import csv
import datetime as dt
import io
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import change_log, rankings
from shelfspark.plans import lake_jobs as lj
from shelfspark.sources import lake
from shelfspark.sources.csv_text import csv_records
from shelfspark.sources.zone import read_zone, replace_partitions
from tests.csv_reader import tokenize

BOOKS_DDL = ("id bigint, name string, category string, stars string, price double, "
             "availability string, updated_at timestamp")


def _tmp():
    return tempfile.mkdtemp(prefix="shelfspark-test-")


def test_lone_carriage_return_stays_in_its_field():
    # Made-up line with a quote elsewhere, which takes the slower path.
    assert tokenize('id,a,b\n1,x\ry,"z"\r\n2,x\ry,z\n')[1:] == [(["1", "x\ry", "z"], None), (["2", "x\ry", "z"], None)]


def test_replication_keeps_a_backslash_n_title(spark):
    at = dt.datetime(2026, 2, 1)
    books = spark.createDataFrame([(1, "\\N", "", None, 1.0, None, at)], BOOKS_DDL)
    back = lake.scan_csv(spark, lj.replicate_full(books, _tmp()), lj.BOOKS_SCHEMA)
    assert back.collect() == books.collect()


def test_failed_lake_write_has_a_status(spark, tmp_path):
    (tmp_path / "curated").write_text("a file where the folder should be")
    statuses = lj.publish_tables({"t": spark.range(1)}, str(tmp_path))
    assert statuses == [("t", "lake", 1)]


def test_tokenizer_matches_csv_module_on_well_formed_text():
    # Made-up CSV text with the awkward cases: quotes, commas, line breaks, CRLF.
    text = 'id,name\r\n1,"a, ""b"""\r\n2,"two\nlines"\n3,plain\n4,""\n5,\n'
    ours = [[f if f is not None else "" for f in fields] for fields, err in tokenize(text)]
    theirs = list(csv.reader(io.StringIO(text, newline="")))
    assert ours == theirs
    kinds = tokenize(text)
    assert kinds[4][0] == ["4", ""] and kinds[5][0] == ["5", None]


def test_tokenizer_flags_unterminated_quote():
    recs = tokenize('h1,h2\n1,ok\n2,"never closed\n')
    assert recs[1] == (["1", "ok"], None)
    assert recs[2][1] == "unterminated_quote"


FILES = "path string, written_at timestamp, content string"


def test_records_of_odd_texts_match_the_reader(spark):
    # Made-up CSV texts: random pieces, then long ones.
    r = random.Random(5)
    parts = [",", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r", "a", "é 中", " ", "1"]
    texts = ["h\n" + "".join(r.choice(parts) for _ in range(r.randint(0, 14))) for _ in range(3000)]
    texts += ['h1,h2\n1,"never closed\n', "h\n" + '"' + '""' * 200_000 + '"\nx', "h\n" + "a," * 50_000, "h\n" + "a\n" * 50_000]
    files = spark.createDataFrame([(str(i), None, t) for i, t in enumerate(texts)], FILES)
    plan = files.transform(csv_records)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    got = {i: [] for i in range(len(texts))}
    for row in csv_records(files).orderBy("record_no").collect():
        got[int(row.path)].append((row.fields, row.error))
    assert got == {i: tokenize(t)[1:] for i, t in enumerate(texts)}


def test_bad_files_and_numbers_are_quarantined(spark):
    # Made-up files: two with unusable headers beside a good one.
    head, row = "id,name,category,stars,price,availability", "1,a,b,One,9.5,In stock"
    texts = {"comma": f"{head},\n{row},\n", "twice": f"{head},name\n{row},x\n", "quote": f'"id,name\n{row}\n',
             "good": f"{head}\n{row}\n2,a,b,One,9.5f,x\n3,a,b,One, 9.5,x\n4,a,b,One,1.0E-5,x\n5f,a,b,One,,x\n6,a,b\n,a,b,One,1,x\n"}
    got = lj.raw_copy_rows(spark.createDataFrame([(p, None, t) for p, t in texts.items()], FILES)).collect()
    assert sorted((r.path, r.record_no, r.reason or "") for r in got) == [
        ("comma", 1, "bad_header"), ("good", 1, ""), ("good", 2, "price_invalid"), ("good", 3, "price_invalid"), ("good", 4, ""), ("good", 5, "id_invalid"),
        ("good", 6, "field_count"), ("good", 7, "id_missing"), ("twice", 1, "bad_header")]
    assert [r.price for r in sorted(got) if r.ok] == [9.5, 1e-5]


def test_csv_round_trip_is_exact(spark):
    # Made-up rows with the values a CSV copy tends to damage.
    t = dt.datetime(2026, 1, 2, 3, 4, 5, 123456)
    rows = [(1, "  padded  ", "", "One", 0.1, None, t),
            (2, 'quote " and, comma', None, "Two", 1e-7, "In stock", t),
            (3, "line\nbreak\r\nand crlf", "x", None, None, "", None),
            (4, "It's 100%", "Poetry", "Five", 12.5, "Out of s", t),
            (5, "\x01", "\x01\x01", "a\x01", 1.0, None, t)]
    df = spark.createDataFrame(rows, BOOKS_DDL)
    target = lj.replicate_full(df, _tmp())
    back = lake.scan_csv(spark, target, lj.BOOKS_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    lj.replicate_full(df, os.path.dirname(os.path.dirname(target)))
    assert sorted(lake.scan_csv(spark, target, lj.BOOKS_SCHEMA).collect()) == sorted(df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_replicate_books_to_raw_equals_source(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    back = lj.replicate_books_to_raw(spark, root)
    src = spark.read.parquet(f"{root}/book_snapshot.parquet")
    assert sorted(back.collect()) == sorted(src.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_processed_zone_round_trip(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    back = lj.write_processed_zone(spark, root)
    src = spark.read.parquet(f"{root}/book_snapshot.parquet")
    expected = src.withColumn("stars", F.when(F.col("stars") != "", F.col("stars")))
    assert back.columns == src.columns
    assert sorted(back.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_processed_zone_merge_equals_apply(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    zone = os.path.join(_tmp(), "books")
    snap = spark.read.parquet(f"{root}/book_snapshot.parquet")
    changes = spark.read.parquet(f"{root}/book_changes.parquet")
    replace_partitions(spark, zone, lj.without_empty_stars(snap), "stars")
    merged = lj.merge_changes_into_zone(spark, zone, changes)
    expected = change_log.apply_changes(
        snap.withColumn("stars", F.when(F.col("stars") != "", F.col("stars"))), changes)
    expected = expected.withColumn("stars", F.when(F.col("stars") != "", F.col("stars")))
    assert sorted(merged.collect()) == sorted(expected.collect())
    ids = [r.id for r in merged.select("id").collect()]
    assert len(ids) == len(set(ids))


def _zone(spark, rows):
    zone = os.path.join(_tmp(), "books")
    replace_partitions(spark, zone, spark.createDataFrame(rows, BOOKS_DDL), "stars")
    return zone


def _versions(zone):
    return sorted(os.listdir(f"{zone}/data"))


def test_merge_keeps_unrated_books_and_odd_ratings(spark):
    at = dt.datetime(2026, 2, 1)
    book = lambda i, stars: (i, f"book {i}", "Art", stars, 1.0, "In stock", at)
    change = "seq bigint, op string, id bigint, name string, category string, stars string, price double, availability string, committed_at timestamp, arrived_at timestamp"
    zone = _zone(spark, [book(1, None), book(2, "Five"), book(3, "4:5"), book(4, "One"), book(5, "Two words/ü")])
    log = spark.createDataFrame([(1, "U", 2, "book 2", "Art", "", 1.0, "In stock", at, at), (2, "D", 3, *[None] * 5, at, at)], change)
    merged = lj.merge_changes_into_zone(spark, zone, log)
    assert sorted((r.id, r.stars) for r in merged.collect()) == [(1, None), (2, None), (4, "One"), (5, "Two words/ü")]
    before = _versions(zone)
    lj.merge_changes_into_zone(spark, zone, log)
    assert _versions(zone) == before  # nothing differs, so nothing is written again


def test_unfinished_replacement_leaves_the_zone_as_it_was(spark):
    zone = _zone(spark, [(1, "a", "Art", "One", 1.0, "In stock", dt.datetime(2026, 2, 1))])
    rows = read_zone(spark, zone, lj.BOOKS_SCHEMA, "stars")
    rows.drop("stars").write.parquet(f"{zone}/data/version=000002-stopped/stars=One")  # written, never stated
    assert read_zone(spark, zone, lj.BOOKS_SCHEMA, "stars").count() == 1


def test_publish_reports_failed_warehouse_and_keeps_going(spark, root):
    books = spark.read.parquet(f"{root}/book_snapshot.parquet")
    lake_root = _tmp()
    status = lj.publish_rankings_to(spark, books, lake_root,
                                    lj.Warehouse("jdbc:nosuchdriver://nowhere/db"))
    got = {(r.table_name, r.sink): r.status for r in status.collect()}
    assert got == {("top10_liked_books", "lake"): 0, ("top10_liked_books", "warehouse"): 1,
                   ("top10_prices", "lake"): 0, ("top10_prices", "warehouse"): 1}
    back = spark.read.parquet(f"{lake_root}/curated/top10_liked_books")
    assert back.collect() == rankings.top_liked(books).collect()


def _python_raw_rows(spark, root):
    rows = []
    for r in spark.read.parquet(f"{root}/raw_zone_files.parquet").collect():
        recs = tokenize(r.content)
        header = recs[0][0]
        for fields, err in recs[1:]:
            if err or len(fields) != len(header):
                continue
            d = dict(zip(header, fields))
            try:
                d["id"] = int(d["id"])
                d["price"] = float(d["price"]) if d["price"] is not None else None
            except (TypeError, ValueError):
                continue
            rows.append(d)
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lake_zones_refresh_matches_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = lj.lake_zones_refresh(spark, root).collect()
    books = _python_raw_rows(spark, root)
    words = {"One": 1, "Two": 2, "Three": 3, "Four": 4}
    for b in books:
        b["stars_numbers"] = words.get(b["stars"], 5)

    def key_null_first(v):
        return (v is not None, v if v is not None else "")
    liked = sorted(books, key=lambda b: (-b["stars_numbers"], key_null_first(b["name"]),
                                         key_null_first(b["category"])))[:10]
    cheap = sorted(books, key=lambda b: (key_null_first(b["price"]), key_null_first(b["name"]),
                                         key_null_first(b["category"])))[:10]
    want = [("top10_liked_books", i + 1, b["name"], b["category"], b["stars_numbers"], None)
            for i, b in enumerate(liked)]
    want += [("top10_prices", i + 1, b["name"], b["category"], None, b["price"])
             for i, b in enumerate(cheap)]
    assert sorted(tuple(r) for r in got) == sorted(want, key=lambda x: (x[0], x[1]))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_capture_turns_raw_copy_into_snapshot(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    files = spark.read.parquet(f"{root}/raw_zone_files.parquet")
    old = {r.id: tuple(r)[1:] for r in lj.raw_latest(files).collect()}
    new = {r.id: (r.name, r.category, r.stars, r.price, r.availability)
           for r in spark.read.parquet(f"{root}/book_snapshot.parquet").collect()}
    state = dict(old)
    for r in lj.snapshot_change_capture(spark, root).collect():
        if r.op == "D":
            state.pop(r.id)
        else:
            state[r.id] = (r.name, r.category, r.stars, r.price, r.availability)
    assert state == new
    recon = {r.id: (r.status, r.columns) for r in lj.replication_reconcile(spark, root).collect()}
    for i in set(old) | set(new):
        if i in old and i in new and old[i] == new[i]:
            assert i not in recon
        elif i not in old:
            assert recon[i] == ("missing_in_raw", [])
        elif i not in new:
            assert recon[i] == ("extra_in_raw", [])
        else:
            cols = [c for c, a, b in zip(lj.VALUE_COLUMNS, old[i], new[i]) if a != b]
            assert recon[i] == ("different", cols)


def test_header_only_and_empty_files_give_no_rows(spark):
    # Made-up raw-zone objects: one holds only the header, one is empty.
    files = spark.createDataFrame(
        [("raw/public/books/LOAD1.csv", dt.datetime(2026, 1, 1), "id,name,category,stars,price,availability\n"),
         ("raw/public/books/LOAD2.csv", dt.datetime(2026, 1, 2), "")],
        "path string, written_at timestamp, content string")
    assert lj.raw_copy_rows(files.repartition(4)).count() == 0


def test_processed_zone_overwrite_replaces_every_partition(spark):
    # Made-up books: the second write has no 'One' books at all.
    first = spark.createDataFrame([(1, "a", "c", "One", 1.0, "In stock", None),
                                   (2, "b", "c", "Two", 2.0, "In stock", None)], BOOKS_DDL)
    second = spark.createDataFrame([(3, "c", "c", "Two", 3.0, "In stock", None)], BOOKS_DDL)
    path = os.path.join(_tmp(), "books")
    lj.write_processed_zone_to(spark, first, path)
    back = lj.write_processed_zone_to(spark, second, path)
    assert [r.id for r in back.collect()] == [3]
    assert sorted(p for p in os.listdir(path) if not p.startswith((".", "_"))) == ["stars=Two"]
