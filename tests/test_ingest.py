import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from shelfspark.operators import ids
from shelfspark.plans import ingest_jobs as ij
from shelfspark.plans import record_checks as rc
from tests import html_tree as ref

SCALES = ["sf0.01", "odd"]
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
LIMITS = {"name": 250, "category": 20, "stars": 5, "availability": 10}


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _blank(v):
    return v is None or v.strip() == ""


def _accept(rec):
    if _blank(rec["name"]) or _blank(rec["category"]) or _blank(rec["price"]):
        return False
    if not DECIMAL.fullmatch(rec["price"].strip()):
        return False
    return all(rec[c] is None or len(rec[c]) <= n for c, n in LIMITS.items())


def _book(rec):
    return (rec["name"], rec["category"], rec["stars"], float(rec["price"].strip()), rec["availability"])


@pytest.mark.parametrize("scale", SCALES)
def test_scraped_records_load_matches_brute_force(spark, scale):
    root = _root(scale)
    rows = [r.asDict() for r in spark.read.parquet(f"{root}/scraped_books.parquet").collect()]
    rows.sort(key=lambda r: (r["scraped_at"], r["url"], r["run_id"]))
    want = [_book(r) for r in rows if _accept(r)]
    got = ij.scraped_records_load(spark, root).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == want


@pytest.mark.parametrize("scale", SCALES)
def test_catalogue_ingest_matches_brute_force(spark, scale):
    root = _root(scale)
    pages = spark.read.parquet(f"{root}/catalogue_pages.parquet").collect()
    listing, detail = {}, {}
    for p in pages:
        if p.status != 200:
            continue
        if ref.page_no(p.url) is not None and p.html:
            key = (p.fetched_at, len(p.html), p.html)
            if p.url not in listing or key > listing[p.url][0]:
                listing[p.url] = (key, p.html)
        key = (p.fetched_at, len(p.html) if p.html is not None else -1, p.html or "")
        if p.url not in detail or key > detail[p.url][0]:
            detail[p.url] = (key, p.html)
    links = []
    for url, (_, html) in listing.items():
        base = url[: url.rfind("/") + 1]
        for i, h in enumerate(ref.listing_hrefs(html), start=1):
            links.append((ref.page_no(url), i, base + h))
    links.sort()
    want = []
    for _, _, url in links:
        html = detail.get(url, (None, None))[1]
        rec = ref.book_fields(html) if html else dict.fromkeys(["name", "category", "stars", "price",
                                                                  "availability"])
        if _accept(rec):
            want.append(_book(rec))
    got = ij.catalogue_ingest(spark, root).orderBy("id").collect()
    assert [r.id for r in got] == list(range(1, len(want) + 1))
    assert [tuple(r)[1:] for r in got] == want


def test_empty_input_fails(spark):
    empty = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/scraped_books.parquet").limit(0)
    with pytest.raises(ij.EmptyInputError):
        ij.ingest_records(spark, empty)


def test_dense_ids_do_not_depend_on_partitioning(spark, root):
    base = spark.read.parquet(f"{root}/scraped_books.parquet").select("url", "run_id", "scraped_at")
    order = ["scraped_at", "url", "run_id"]
    results = []
    for parts in (1, 3, 11):
        keyed = ids.assign_dense_ids(base.repartition(parts), order, partitions=parts + 2)
        got = keyed.orderBy("id").collect()
        assert [r.id for r in got] == list(range(1, base.count() + 1))
        results.append([(r.scraped_at, r.url, r.run_id) for r in got])
    assert results[0] == results[1] == results[2]


def test_assign_book_ids_covers_accepted_rows(spark, root):
    got = rc.assign_book_ids(spark, root)
    n = rc.scraped_records_split(spark, root).where(F.col("accepted")).count()
    assert sorted(r.id for r in got.collect()) == list(range(1, n + 1))


def test_required_values_are_counted_before_the_load(spark):
    # Made-up records: one without a name, one without a price.
    rows = [("u1", 1, dt.datetime(2026, 2, 1), None, "Art", "One", "1.5", "In stock"), ("u2", 1, dt.datetime(2026, 2, 1), "b", "Art", "One", "", "In stock")]
    records = spark.createDataFrame(rows, "url string, run_id bigint, scraped_at timestamp, name string, category string, stars string, price string, availability string")
    report = {r.column_name: (r.nulls, r.empties) for r in ij.ingest_records(spark, records).required_counts}
    assert report == {"name": (1, 0), "category": (0, 0), "price": (0, 1)}
