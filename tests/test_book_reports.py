import pytest
from pyspark.sql import functions as F

from shelfspark.operators import rankings
from shelfspark.plans import book_reports as br
from tests.oracle import assert_same_rows

ORACLE_CASES = [
    (br.top_liked_books, rankings.TOP_LIKED_BOOKS_SQL, True),
    (br.top_cheapest_books, rankings.TOP_CHEAPEST_BOOKS_SQL, True),
    (br.top_liked_per_category, rankings.TOP_LIKED_PER_CATEGORY_SQL, False),
    (br.cheapest_per_category, rankings.CHEAPEST_PER_CATEGORY_SQL, False),
    (br.preview_books, rankings.PREVIEW_BOOKS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", ORACLE_CASES, ids=[c[0].__name__ for c in ORACLE_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, ordered, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, root), root, sql, ordered=ordered)


def test_top_liked_is_fused_top_k(spark, root):
    plan = br.top_liked_books(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_top_liked_reads_only_needed_columns(spark, root):
    plan = br.top_liked_books(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<name:string,category:string,stars:string>" in plan


def test_binary_title_order_and_default_rating(spark):
    rows = [(1, "apple", "x", "Five", 1.0), (2, "Zebra", "x", "Five", 1.0),
            (3, "#tag", "x", "Five", 1.0), (4, "b", "x", None, 2.0),
            (5, "c", "x", "one", 3.0), (6, "d", "x", "Zero", 4.0), (7, "e", "x", "Two", None)]
    books = spark.createDataFrame(rows, "id long, name string, category string, stars string, price double")
    got = [r.name for r in rankings.top_liked(books, 10).collect()]
    assert got[:3] == ["#tag", "Zebra", "apple"]
    assert set(got[3:6]) == {"b", "c", "d"}
    assert got[-1] == "e"
    cheap = rankings.top_cheapest(books, 3).collect()
    assert cheap[0].price is None and cheap[0].name == "e"


def test_cheapest_ties_broken_by_name_under_any_partitioning(spark):
    rows = [(i, f"t{i:02d}", "c", "One", 1.0) for i in range(12)] + [(99, "z", "c", "One", 5.0)]
    books = spark.createDataFrame(rows, "id long, name string, category string, stars string, price double")
    for parts in (1, 3, 7):
        got = [r.name for r in rankings.top_cheapest(books.repartition(parts), 10).collect()]
        assert got == [f"t{i:02d}" for i in range(10)]


def test_stratified_sample_bounds_and_repeatable(spark, root):
    a = br.stratified_sample_by_stars(spark, root, 0.1, 7)
    b = br.stratified_sample_by_stars(spark, root, 0.1, 7)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    sizes = {r.stars_numbers: r["count"] for r in
             br.rating_numbers(spark, root).groupBy("stars_numbers").count().collect()}
    got = {r.stars_numbers: r["count"] for r in a.groupBy("stars_numbers").count().collect()}
    for s, n in sizes.items():
        k = got.get(s, 0)
        assert k >= 1 and 0.8 * 0.1 * n - 3 <= k <= 1.2 * 0.1 * n + 3
    assert a.select("id").distinct().count() == a.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_approx_quantiles_within_rank_error(spark, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    q = br.approx_price_quantiles(spark, root).collect()
    prices = {}
    books = spark.read.parquet(f"{root}/book_snapshot.parquet").where(F.col("price").isNotNull())
    for r in books.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    import math
    for r in q:
        vals = sorted(prices[r.category])
        n = len(vals)
        exact = math.ceil(r.level * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.price]
        assert ranks, r
        assert min(abs(x - exact) for x in ranks) <= 0.01 * n, (r, n)


def test_field_profile_counts(spark, odd_root):
    prof = {r.column_name: r for r in br.book_field_profile(spark, odd_root).collect()}
    books = spark.read.parquet(f"{odd_root}/book_snapshot.parquet")
    n = books.count()
    for c in ["name", "category", "stars", "availability", "price"]:
        assert prof[c].rows == n
        assert prof[c].nulls == books.where(F.col(c).isNull()).count()
        assert prof[c].distinct_values == books.where(F.col(c).isNotNull()).select(c).distinct().count()
