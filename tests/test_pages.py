import datetime as dt
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfspark.functions import html as H
from shelfspark.operators import joins
from shelfspark.operators import pages as P
from shelfspark.plans import page_jobs as pj
from tests import html_tree as ref
from tests.oracle import assert_same_rows

SCALES = ["sf0.01", "odd"]


def _root(scale):
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.mark.parametrize("scale", SCALES)
def test_book_fields_match_tree_parser(spark, scale):
    root = _root(scale)
    pages = spark.read.parquet(f"{root}/catalogue_pages.parquet")
    cols = ["url", "fetched_at", "name", "category", "stars", "price", "availability"]
    got = Counter(tuple(r[c] for c in cols) for r in pj.extract_book_fields(spark, root).collect())
    src = (pages.where((F.col("status") == 200) & (F.col("html") != "") & F.col("url").endswith("/index.html"))
           .select("url", "fetched_at", "html").collect())
    want = Counter()
    for r in src:
        f = ref.book_fields(r.html)
        want[(r.url, r.fetched_at, *[f[c] for c in cols[2:]])] += 1
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


@pytest.mark.parametrize("scale", SCALES)
def test_listing_links_match_tree_parser(spark, scale):
    root = _root(scale)
    got = sorted(tuple(r) for r in pj.extract_listing_links(spark, root).collect())
    pages = spark.read.parquet(f"{root}/catalogue_pages.parquet")
    latest = {}
    for r in pages.where((F.col("status") == 200) & (F.col("html") != "")).collect():
        if ref.page_no(r.url) is None:
            continue
        key = (r.fetched_at, len(r.html), r.html)
        if r.url not in latest or key > latest[r.url][0]:
            latest[r.url] = (key, r.html)
    want = []
    for url, (_, html) in latest.items():
        base = url[: url.rfind("/") + 1]
        for i, h in enumerate(ref.listing_hrefs(html), start=1):
            want.append((ref.page_no(url), i, base + h))
    assert got == sorted(want)


def test_decoding_is_single_and_tags_removed():
    # Made-up markup fragments for the test.
    texts = {"A &amp;lt; <em>B</em>": "A &lt; B", "&pound;9.50": "£9.50", "&pound12.50": "£12.50", "Caf&eacute au lait": "Café au lait", "a &#150; b": "a – b",
             "&#38;amp; &#x41;&#39;s": "&amp; A's", "caf&eacute; &unknown; & plain &amp;eacute;": "café &unknown; & plain &eacute;", "&#0; &#xD800;": "\ufffd \ufffd"}
    assert {t: H.element_text(t) for t in texts} == texts


def test_elements_have_depth_and_content():
    # Made-up markup: void elements, unclosed ones, end tags of nothing.
    page = H.read_page("<main>a<br>b<P>one<p>two<DIV class=x>d<img src='a>b'></div></b><ul><li>1<li>2<ol><li>3</ol></ul>z")
    assert [(e.name, e.depth, page.content(i)) for i, e in enumerate(page.elements)] == [
        ("main", 0, "abonetwod123z"), ("br", 1, ""), ("p", 1, "one"), ("p", 1, "two"), ("div", 1, "d"), ("img", 2, ""), ("ul", 1, "123"),
        ("li", 2, "1"), ("li", 2, "23"), ("ol", 3, "3"), ("li", 4, "3")]
    assert [*page.where("li", inside=6)] == [7, 8, 10] and [*page.where("li", inside=8)] == [10]
    assert H.read_page("").elements == [] and len(H.read_page("<b>" * 100_000).elements) == 100_000


@pytest.mark.parametrize("name", ["div", "aside", "main", "h3", "td", "x-card", "img"])
def test_links_belong_to_their_container(name):
    # Made-up listing: nested containers, one without a link, one of any name.
    page = (f'<{name} class="image_container">no link</{name}><a href="outside.html">x</a>'
            f'<{name} class="a image_container"><span class="image_container"><a HREF=both.html>1</a></span></{name}>'
            f'<{name} class="image_container"><a name=first>no href</a><a href="second.html">2</a></{name}>')
    assert H.product_links(page) == (["both.html"] if name == "img" else ["both.html", "both.html"]) == ref.listing_hrefs(page)


def test_previous_price_of_a_fetch_stored_twice(spark):
    # Made-up fetches: the second one is stored three times.
    page = '<div class="col-sm-6 product_main"><p class="price_color">£{}</p></div>'
    rows = [("a/index.html", dt.datetime(2026, 1, day), 200, page.format(price)) for day, price in ((1, 5), (2, 7), (2, 7), (2, 7), (3, 7))]
    pages = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")
    assert sorted((r.fetched_at.day, r.price, r.previous_price, r.changed) for r in P.page_price_history(pages).collect()) == [
        (1, 5.0, None, False), *[(2, 7.0, 5.0, True)] * 3, (3, 7.0, 7.0, False)]


def test_main_block_skips_comment_decoys_and_aside(spark):
    # Made-up product page: a decoy block in a comment, a header price, an aside.
    html = ("<header><h1>Shop</h1><p class='price_color'>£0.01</p></header>"
            "<!-- <div class=\"col-sm-6 product_main\"><h1>Draft</h1></div> -->"
            "<script>var x = '<p class=\"price_color\">£0.00</p>';</script>"
            "<ul class=\"breadcrumb\"><li><a>Home</a></li><li><a>Books</a></li><li><a>Poetry</a></li>"
            "<li class=\"active\">T</li></ul>"
            "<DIV class='col-sm-6 product_main'><H1>It&#39;s 100%</H1>"
            "<p class=\"price_color\">&pound;9.50<p class=\"star-rating Three\"></p></DIV>"
            "<aside><p class=\"instock availability\">Sold out</p></aside>")
    df = spark.createDataFrame([("u/index.html", html)], "url string, html string")
    r = P.extract_fields(df, ["url"]).first()
    assert (r.name, r.category, r.stars, r.price, r.availability) == ("It's 100%", "Poetry", "Three", "9.50", None)


def test_inner_elements_and_quoted_brackets_lose_nothing(spark):
    # Made-up pages: elements within the wanted ones, '>' in attribute values.
    html = ("<ul class=breadcrumb><li>a<ul><li>x</li></ul></li></ul>"
            "<div title='a > b' class=\"col-sm-6 product_main\"><div><div>deep</div></div><h1 title=\"x>y\">Caf&eacute;</h1>"
            "<div class=row><p>other</p></div><p class='price_color' data-a='>'>&pound;9.50</p></div><p class=\"instock availability\">Out</p>")
    r = P.extract_fields(spark.createDataFrame([("u/index.html", html)], "url string, html string"), ["url"]).first()
    assert (r.name, r.price, r.availability) == ("Café", "9.50", None)
    listing = ("<div class=\"image_container\"><div class=badge>new</div><a title='5 > 4' href='one.html'>1</a></div>"
               "<DIV class='x image_container'><div><div></div></div></DIV><a href=\"none.html\">no</a>"
               "<article class=image_container><article></article><a class=c href=two.html>2</a></article>")
    assert H.product_links(listing) == ["one.html", "two.html"] == ref.listing_hrefs(listing)


def _exchanged(df):
    """The columns of every exchange of a plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange" in line], plan


def test_no_page_body_is_shuffled(spark, root):
    for job in (pj.extract_listing_links, pj.listing_page_coverage):
        _, plan = _exchanged(job(spark, root))
        # A body would stand in an aggregate's buffer or a join's output.
        assert not re.search(r"(max|first)\(struct\([^)]*html", plan) and not re.search(r"Exchange hashpartitioning\(html", plan)


@pytest.mark.parametrize("job", [pj.link_page_lookup, pj.latest_page_fetch])
def test_only_bodies_of_chosen_fetches_leave_the_scan(spark, root, job, monkeypatch):
    plan = _exchanged(job(spark, root))[1].split("== Initial Plan ==")[-1]
    scan = plan[:plan.index("FileScan")].splitlines()
    # From the scan upwards: the semi join comes before any exchange.
    above = next(line for line in reversed(scan) if "Exchange" in line or "Join" in line)
    assert "BroadcastHashJoin" in above or "BroadcastExchange" in above, plan
    few = sorted(map(str, job(spark, root).collect()))
    monkeypatch.setattr(joins, "FEW_ROWS", 3)
    assert sorted(map(str, job(spark, root).collect())) == few


@pytest.mark.parametrize("scale", SCALES)
def test_fetch_reports_match_duckdb(spark, scale):
    root = _root(scale)
    assert_same_rows(pj.fetch_status_daily(spark, root), root, P.FETCH_STATUS_DAILY_SQL)
    assert_same_rows(pj.latest_page_fetch(spark, root), root, P.LATEST_PAGE_FETCH_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_link_reports_are_consistent(spark, scale):
    root = _root(scale)
    links = pj.extract_listing_links(spark, root)
    lookup = pj.link_page_lookup(spark, root)
    assert lookup.count() == links.count()
    cov = pj.listing_page_coverage(spark, root)
    assert cov.agg(F.sum("links")).first()[0] == links.count()
    missing = pj.missing_detail_pages(spark, root)
    missing_urls = {r.url for r in missing.collect()}
    null_urls = {r.url for r in lookup.where(F.col("html").isNull()).collect()}
    assert missing_urls == null_urls
    dups = pj.duplicate_listing_links(spark, root).collect()
    counts = {}
    for r in links.collect():
        counts[r.url] = counts.get(r.url, 0) + 1
    assert {r.url: r.occurrences for r in dups} == {u: n for u, n in counts.items() if n > 1}


def test_missing_listing_pages_and_generated_urls(spark):
    from shelfspark.sources.pages import listing_urls
    # Made-up listing pages of a shop with four pages; page 3 was never
    # stored and page 4 only failed.
    base = "https://shop.test/catalogue/"
    page = '<ul class="pager"><li class="current">Page {n} of 4</li></ul>'
    rows = [(f"{base}page-{n}.html", dt.datetime(2026, 1, n), 200, page.format(n=n)) for n in (1, 2)]
    rows.append((f"{base}page-4.html", dt.datetime(2026, 1, 4), 503, None))
    pages = spark.createDataFrame(rows, "url string, fetched_at timestamp, status int, html string")
    got = sorted((r.page_no, r.url, r.attempts, r.last_status) for r in P.missing_listing_pages(pages).collect())
    assert got == [(3, f"{base}page-3.html", 0, None), (4, f"{base}page-4.html", 1, 503)]
    urls = [r.url for r in listing_urls(spark, base + "page-%d.html", 1, 3).collect()]
    assert urls == [f"{base}page-{n}.html" for n in (1, 2, 3)]


def test_html_files_are_read_whole(spark, tmp_path):
    from shelfspark.sources.pages import scan_html_files
    # Made-up pages written to a folder for the test.
    (tmp_path / "a.html").write_text("<html>\n<h1>A</h1>\n</html>")
    (tmp_path / "b.html").write_text("<p>B</p>")
    got = {os.path.basename(r.path): r.html for r in scan_html_files(spark, str(tmp_path)).collect()}
    assert got == {"a.html": "<html>\n<h1>A</h1>\n</html>", "b.html": "<p>B</p>"}


def _latest_usable(rows, keep):
    best = {}
    for r in rows:
        if r.status != 200 or not r.html or not keep(r.url):
            continue
        key = (r.fetched_at, len(r.html), r.html)
        if r.url not in best or key > best[r.url][0]:
            best[r.url] = (key, r)
    return {u: v[1] for u, v in best.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_crawl_chains_match_brute_force(spark, scale):
    root = _root(scale)
    rows = spark.read.parquet(f"{root}/catalogue_pages.parquet").collect()
    listing = _latest_usable(rows, lambda u: ref.page_no(u) is not None)
    page_of = {u: ref.page_no(u) for u in listing}
    nxt, broken = {}, {}
    for u, r in listing.items():
        h = ref.next_href(r.html)
        target = u[: u.rfind("/") + 1] + h if h is not None else None
        broken[page_of[u]] = target is not None and target not in listing
        if target in listing:
            nxt[page_of[u]] = page_of[target]
    heads = set(page_of.values()) - set(nxt.values())
    want = set()
    for h in heads:
        seen, p, d = set(), h, 0
        while p is not None and p not in seen:
            seen.add(p)
            want.add((h, p, d, broken[p]))
            p, d = nxt.get(p), d + 1
    got = {tuple(r) for r in pj.listing_crawl_chains(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_price_history_and_orphans_match_brute_force(spark, scale):
    root = _root(scale)
    rows = spark.read.parquet(f"{root}/catalogue_pages.parquet").collect()
    detail = [r for r in rows if r.status == 200 and r.html and r.url.endswith("/index.html")]
    per_url = {}
    for r in detail:
        text = ref.book_fields(r.html)["price"]
        t = text.strip() if text is not None else None
        price = float(t) if t is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None
        per_url.setdefault(r.url, []).append((r.fetched_at, price))
    want = Counter()
    for url, fetches in per_url.items():
        fetches.sort(key=lambda x: x[0])
        prev = None
        for i, (t, p) in enumerate(fetches):
            prev = fetches[i - 1][1] if i else None
            want[(url, t, p, prev, p is not None and prev is not None and p != prev)] += 1
    got = Counter(tuple(r) for r in pj.page_price_history(spark, root).collect())
    if got != want:
        # Fetches of one URL at the same time may pair in either order.
        same_time = {(u, t) for u, f in per_url.items() for t, n in Counter(x[0] for x in f).items() if n > 1}
        assert {k for k in got if (k[0], k[1]) not in same_time} == \
            {k for k in want if (k[0], k[1]) not in same_time}
    listing = _latest_usable(rows, lambda u: ref.page_no(u) is not None)
    linked = {u[: u.rfind("/") + 1] + h for u, r in listing.items() for h in ref.listing_hrefs(r.html)}
    orphans = {}
    for r in detail:
        if r.url not in linked:
            n, last = orphans.get(r.url, (0, None))
            orphans[r.url] = (n + 1, max(last, r.fetched_at) if last else r.fetched_at)
    got_o = {r.url: (r.fetches, r.last_fetched_at) for r in pj.orphan_detail_pages(spark, root).collect()}
    assert got_o == orphans


@pytest.mark.parametrize("scale", SCALES)
def test_link_lookup_missing_and_coverage_match_brute_force(spark, scale):
    root = _root(scale)
    rows = spark.read.parquet(f"{root}/catalogue_pages.parquet").collect()
    listing = _latest_usable(rows, lambda u: ref.page_no(u) is not None)
    usable = _latest_usable(rows, lambda u: True)
    links = []
    for u, r in listing.items():
        for i, h in enumerate(ref.listing_hrefs(r.html), start=1):
            links.append((ref.page_no(u), i, u[: u.rfind("/") + 1] + h, r.fetched_at))
    want = {(p, i): (url, usable[url].fetched_at if url in usable else None,
                     usable[url].html if url in usable else None) for p, i, url, _ in links}
    got = {(r.page_no, r.pos): (r.url, r.fetched_at, r.html) for r in pj.link_page_lookup(spark, root).collect()}
    assert got == want
    by_url = {}
    for r in rows:
        by_url.setdefault(r.url, []).append(r)
    missing = {}
    for _, _, url, _ in links:
        if url in usable:
            continue
        n, attempts, last = missing.get(url, (0, 0, None))
        fetches = by_url.get(url, [])
        latest = max(fetches, key=lambda f: (f.fetched_at, f.status)) if fetches else None
        missing[url] = (n + 1, len(fetches), latest.status if latest else None)
    got_m = {r.url: (r.links, r.attempts, r.last_status) for r in pj.missing_detail_pages(spark, root).collect()}
    assert got_m == missing
    cov = {}
    for p, i, url, fetched in links:
        n, ok, t = cov.get(p, (0, 0, fetched))
        cov[p] = (n + 1, ok + (url in usable), fetched)
    got_c = {r.page_no: (r.links, r.fetched_links, r.listing_fetched_at)
             for r in pj.listing_page_coverage(spark, root).collect()}
    assert got_c == cov
