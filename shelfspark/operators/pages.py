"""Jobs over the page store: which stored fetch of each URL counts, the
product links of listing pages, the fields of detail pages, and reports on
crawl coverage and health.

A fetch is usable when its status is 200 and its body is not empty. Which
fetch of a URL counts is decided from short columns, with one grouped ``max``
that keeps one candidate per URL per partition before the shuffle. Page bodies
are read beside the scan, or only once their fetch is chosen.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import html as H
from shelfspark.functions.text import parse_plain_decimal, utc_date
from shelfspark.operators.joins import join_few
from shelfspark.operators.sequence import neighbour_values
from shelfspark.session import checkpoint_dir

LISTING_URL = r"/page-([0-9]+)\.html$"
DETAIL_URL = r"/index\.html$"
FIELD_COLUMNS = ["name", "category", "stars", "price", "availability"]


def is_listing(url: Column) -> Column:
    return url.rlike(LISTING_URL)


def is_detail(url: Column) -> Column:
    return url.rlike(DETAIL_URL)


def usable(pages: DataFrame) -> Column:
    return (F.col("status") == 200) & F.col("html").isNotNull() & (F.col("html") != "")


def page_kind(url: Column) -> Column:
    return F.when(is_listing(url), "listing").when(is_detail(url), "detail").otherwise("other")


def listing_url(base: Column, page_no: Column) -> Column:
    """The URL of listing page ``page_no`` under the folder ``base``."""
    return F.format_string("%spage-%d.html", base, page_no)


def base_url(url: Column) -> Column:
    """The URL up to and including its last '/'."""
    return F.regexp_extract(url, r"^(.*/)", 1)


def body_size(html: Column) -> Column:
    return F.coalesce(F.length(html), F.lit(-1))


def latest_fetches(pages: DataFrame, *reports: Column) -> DataFrame:
    """(url, fetched_at, status, n, reports...): the latest fetch of each URL
    (ties: the higher status, then the longer body), found without its body."""
    short = pages.select("url", "fetched_at", "status", body_size(F.col("html")).alias("n"))
    best = short.groupBy("url").agg(F.max(F.struct("fetched_at", "status", "n")).alias("b"), *reports)
    return best.select("url", "b.*", *[c for c in best.columns if c not in ("url", "b")])


def with_bodies(pages: DataFrame, fetches: DataFrame) -> DataFrame:
    """Add ``html`` to chosen fetches; of several bodies, the greatest.

    The stored pages are read again and only bodies of chosen fetches leave the
    scan, as long as the fetches are few enough to be sent to every task."""
    checkpoint_dir(pages.sparkSession)
    chosen = fetches.checkpoint()
    keys = chosen.select(F.struct("url", "fetched_at", "status", "n").alias("fetch"))
    bodies = pages.select(F.struct("url", "fetched_at", "status", body_size(F.col("html")).alias("n")).alias("fetch"), "html")
    found = join_few(bodies, keys, "fetch", "left_semi").groupBy("fetch.url").agg(F.max("html").alias("html"))
    return chosen.join(found, "url")


def latest_cut(pages: DataFrame, cuts: dict[str, Column]) -> DataFrame:
    """(url, fetched_at, cuts...): what ``cuts`` take from the latest fetch of
    each URL (ties: the longer body, then the greater cuts).

    The cuts are made beside the scan, so only short values are shuffled, never
    a page body."""
    cut = pages.select("url", "fetched_at", F.length("html").alias("n"), *[c.alias(name) for name, c in cuts.items()])
    best = cut.groupBy("url").agg(F.max(F.struct("fetched_at", "n", *cuts)).alias("b"))
    return best.select("url", "b.fetched_at", *[f"b.{name}" for name in cuts])


def listing_pages(pages: DataFrame, **cuts: Column) -> DataFrame:
    """Latest usable fetch of each listing URL with its page number and what
    ``cuts`` take from it."""
    listing = pages.where(is_listing(F.col("url")) & usable(pages))
    return latest_cut(listing, cuts).withColumn("page_no", F.regexp_extract("url", LISTING_URL, 1).cast("long"))


def listing_links(pages: DataFrame) -> DataFrame:
    """(page_no, pos, url, listing_fetched_at): product links in page and
    document order; a URL listed twice gives two rows."""
    lp = listing_pages(pages, hrefs=H.from_page(H.product_links, F.col("html"), "array<string>"))
    exploded = lp.select("page_no", base_url(F.col("url")).alias("base"),
                         F.col("fetched_at").alias("listing_fetched_at"),
                         F.posexplode("hrefs").alias("i", "href"))
    return exploded.select("page_no", (F.col("i") + 1).cast("int").alias("pos"),
                           F.concat("base", "href").alias("url"), "listing_fetched_at")


def field_values(html: Column) -> Column:
    """The five product fields of a detail page as a struct."""
    return H.from_page(H.book_fields, html, f"struct<{','.join(f'{c}:string' for c in FIELD_COLUMNS)}>")


def extract_fields(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the five product fields extracted from ``html``."""
    keep = keep if keep is not None else pages.columns
    found = pages.select(*keep, field_values(F.col("html")).alias("_fields"))
    return found.select(*keep, *[F.col(f"_fields.{c}").alias(c) for c in FIELD_COLUMNS])


def book_fields(pages: DataFrame) -> DataFrame:
    """Fields of every usable detail-page fetch."""
    detail = pages.where(usable(pages) & is_detail(F.col("url"))).select("url", "fetched_at", "html")
    return extract_fields(detail, ["url", "fetched_at"])


def link_page_lookup(pages: DataFrame) -> DataFrame:
    """Every link with the latest usable fetch of exactly its URL; NULL
    fetched_at and html mark a missing page. Repeated links stay."""
    checkpoint_dir(pages.sparkSession)
    links = listing_links(pages).checkpoint()
    stored = pages.where(usable(pages))
    linked = latest_fetches(stored).join(links.select("url").distinct(), "url", "left_semi")
    joined = links.join(with_bodies(stored, linked), on="url", how="left")
    return joined.select("page_no", "pos", "url", "fetched_at", "html", "listing_fetched_at")


def missing_detail_pages(pages: DataFrame) -> DataFrame:
    """Linked URLs without a usable fetch, with link count, fetch attempts
    and the status of the latest fetch."""
    links = listing_links(pages).groupBy("url").agg(F.count(F.lit(1)).alias("links"))
    ok = pages.where(usable(pages)).select("url").distinct()
    missing = links.join(ok, on="url", how="left_anti")
    attempts = (pages.groupBy("url")
                .agg(F.count(F.lit(1)).alias("attempts"),
                     F.max(F.struct("fetched_at", "status")).alias("last")))
    out = missing.join(attempts, on="url", how="left")
    return out.select("url", "links", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                      F.col("last.status").alias("last_status"))


def orphan_detail_pages(pages: DataFrame) -> DataFrame:
    """Usable detail-page URLs that no listing links to."""
    detail = pages.where(usable(pages) & is_detail(F.col("url")))
    linked = listing_links(pages).select("url").distinct()
    orphans = detail.join(linked, on="url", how="left_anti")
    return orphans.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"),
                                      F.max("fetched_at").alias("last_fetched_at"))


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """The newest fetch of each URL (ties: higher status, longer body,
    greater body), the fetch count and the last usable fetch time."""
    ok_at = F.when((F.col("status") == 200) & (F.col("n") > 0), F.col("fetched_at"))
    best = latest_fetches(pages, F.count(F.lit(1)).alias("fetches"), F.max(ok_at).alias("last_ok_at"))
    return with_bodies(pages, best).select("url", "fetched_at", "status", "html", "fetches", "last_ok_at")


def fetch_status_daily(pages: DataFrame) -> DataFrame:
    """Fetches per UTC day, page kind and status."""
    empty = F.col("html").isNull() | (F.col("html") == "")
    return (pages.groupBy(utc_date("fetched_at").alias("day"),
                          page_kind(F.col("url")).alias("kind"), "status")
            .agg(F.count(F.lit(1)).alias("fetches"),
                 F.count_distinct("url").alias("distinct_urls"),
                 F.count_if(empty).alias("empty_bodies")))


def page_price_history(pages: DataFrame) -> DataFrame:
    """Each detail fetch's price with the same URL's price at the fetch time
    before. A fetch that is stored more than once has the same one in each copy;
    of different prices at one time the highest counts."""
    fields = book_fields(pages).select("url", "fetched_at", parse_plain_decimal("price").alias("price")).withColumn("_t", F.unix_micros("fetched_at"))
    times = fields.groupBy("url", "_t").agg(F.max("price").alias("price"))
    before = neighbour_values(times, "url", "_t", ["price"], direction="previous", stored=pages.select(F.unix_micros("fetched_at").alias("_t")))
    changed = F.coalesce(F.col("price") != F.col("prev_price"), F.lit(False))
    return fields.join(before.select("url", "_t", "prev_price"), ["url", "_t"]).select("url", "fetched_at", "price", F.col("prev_price").alias("previous_price"),
                            changed.alias("changed"))


def duplicate_listing_links(pages: DataFrame) -> DataFrame:
    """Product URLs listed more than once across listing pages."""
    return (listing_links(pages).groupBy("url")
            .agg(F.count(F.lit(1)).alias("occurrences"),
                 F.min("page_no").alias("first_page_no"),
                 F.max("page_no").alias("last_page_no"))
            .where(F.col("occurrences") > 1))


def listing_page_coverage(pages: DataFrame) -> DataFrame:
    """Per listing page: links, links with a usable detail page, and the
    listing fetch the links came from."""
    stored = pages.where(usable(pages)).select(F.col("url").alias("stored_url")).distinct()
    lookup = listing_links(pages).join(stored, F.col("url") == F.col("stored_url"), "left")
    return (lookup.groupBy("page_no")
            .agg(F.count(F.lit(1)).alias("links"),
                 F.count("stored_url").alias("fetched_links"),
                 F.max("listing_fetched_at").alias("listing_fetched_at"))
            .select("page_no", "links", "fetched_links",
                    (F.col("links") - F.col("fetched_links")).alias("missing_links"),
                    "listing_fetched_at"))


def missing_listing_pages(pages: DataFrame) -> DataFrame:
    """Listing pages the shop has but the store holds no usable copy of.

    Each stored listing page states the total ('Page 3 of 50'); the highest
    total per site folder gives the expected pages 1..N, generated as URLs
    and matched against the usable listing fetches. One row per missing
    page with its fetch attempts and the status of the latest one."""
    total = F.regexp_extract(F.regexp_replace("html", "(?s)<!--.*?(?:-->|$)", ""), r"Page\s+[0-9]+\s+of\s+([0-9]+)", 1).try_cast("long")
    lp = listing_pages(pages, total=total)
    totals = (lp.select(base_url(F.col("url")).alias("base"), F.col("total").alias("n"))
              .groupBy("base").agg(F.max("n").alias("n"))
              .where(F.col("n").isNotNull()))
    expected = (totals.select("base", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("page_no"))
                .select("page_no", listing_url(F.col("base"), F.col("page_no")).alias("url")))
    stored = lp.select("url")
    missing = expected.join(stored, on="url", how="left_anti")
    attempts = (pages.groupBy("url").agg(F.count(F.lit(1)).alias("attempts"),
                                         F.max(F.struct("fetched_at", "status")).alias("last")))
    return (missing.join(attempts, on="url", how="left")
            .select("page_no", "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
                    F.col("last.status").alias("last_status")))


def listing_crawl_chains(pages: DataFrame) -> DataFrame:
    """Chains of listing pages joined by their 'next' links.

    Each page has at most one next page, so every head starts one path.
    Paths are expanded by doubling: after round i every (head, page) pair
    within 2**i steps is known, and each round also squares the jump table,
    so a chain of n pages takes about log2(n) rounds of joins rather than n.
    Each round's result is checkpointed to keep the plan short.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    lp = listing_pages(pages, next=H.from_page(H.next_link, F.col("html"), "string"))
    nxt = F.col("next")
    with_next = lp.select("page_no", "url",
                          F.when(nxt.isNotNull(), F.concat(base_url(F.col("url")), nxt)).alias("next_url"))
    stored = lp.select(F.col("url").alias("next_url"), F.col("page_no").alias("next_page_no"))
    linked = with_next.join(stored, on="next_url", how="left").checkpoint()
    edges = linked.where(F.col("next_page_no").isNotNull()).select(
        F.col("page_no").alias("src"), F.col("next_page_no").alias("dst"))
    broken = linked.select("page_no",
                           (F.col("next_url").isNotNull() & F.col("next_page_no").isNull()).alias("broken"))
    heads = linked.select("page_no").join(edges.select(F.col("dst").alias("page_no")).distinct(),
                                          on="page_no", how="left_anti")
    n = max(linked.count(), 1)
    reach = heads.select(F.col("page_no").alias("head_page_no"), "page_no",
                         F.lit(0).cast("int").alias("depth"))
    jump = edges.select("src", "dst", F.lit(1).cast("int").alias("span"))
    for _ in range(int(math.ceil(math.log2(n))) + 1):
        step = (reach.join(jump, reach.page_no == jump.src, "inner")
                .select("head_page_no", F.col("dst").alias("page_no"),
                        (F.col("depth") + F.col("span")).cast("int").alias("depth")))
        reach = (reach.unionByName(step).groupBy("head_page_no", "page_no")
                 .agg(F.min("depth").alias("depth"))).checkpoint()
        j1, j2 = jump.alias("j1"), jump.alias("j2")
        jump = (j1.join(j2, F.col("j1.dst") == F.col("j2.src"))
                .select(F.col("j1.src").alias("src"), F.col("j2.dst").alias("dst"),
                        (F.col("j1.span") + F.col("j2.span")).cast("int").alias("span"))).checkpoint()
    result = reach.join(broken, on="page_no", how="inner")
    return result.select("head_page_no", "page_no", "depth", "broken")


FETCH_STATUS_DAILY_SQL = """
SELECT CAST(fetched_at AS DATE) AS day,
       CASE WHEN regexp_matches(url, '/page-[0-9]+[.]html$') THEN 'listing'
            WHEN regexp_matches(url, '/index[.]html$') THEN 'detail' ELSE 'other' END AS kind,
       status, count(*) AS fetches, count(DISTINCT url) AS distinct_urls,
       count(*) FILTER (WHERE html IS NULL OR html = '') AS empty_bodies
FROM catalogue_pages GROUP BY 1, 2, 3
"""

LATEST_PAGE_FETCH_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC,
                               coalesce(length(html), -1) DESC, html DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY url) AS fetches,
         max(fetched_at) FILTER (WHERE status = 200 AND html <> '') OVER (PARTITION BY url) AS last_ok_at
  FROM catalogue_pages)
SELECT url, fetched_at, status, html, fetches, last_ok_at FROM r WHERE rn = 1
"""
