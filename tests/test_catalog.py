import datetime as dt
import os

import pytest

from shelfspark.operators import catalog
from shelfspark.plans import catalog_jobs as cj
from shelfspark.sources.lake import CSV_OPTIONS
from shelfspark.sources.lake_files import crawl_lake
from tests.oracle import assert_same_rows


def _python_definitions(rows):
    tables = {}
    for r in rows:
        segs = r.path.split("/")
        if r.columns is None or any(s.startswith(("_", ".")) for s in segs):
            continue
        folders = segs[1:-1]
        key = (r.crawl_id, segs[0], "_".join(s for s in folders if "=" not in s))
        t = tables.setdefault(key, {"data": {}, "parts": set()})
        for s in folders:
            if "=" in s:
                t["parts"].add(s.split("=", 1)[0])
        for spec in r.columns.split(","):
            spec = spec.strip()
            if not spec:
                continue
            if (r.file_format or "").lower() == "csv":
                name, typ = spec, "STRING"
            else:
                name, typ = spec.split(None, 1)
                typ = typ.strip().upper()
            t["data"].setdefault(name, set()).add(typ)
    out = set()
    for (crawl, db, table), t in tables.items():
        for name, types in t["data"].items():
            if name not in t["parts"]:
                out.add((crawl, db, table, name, "STRING" if len(types) > 1 else next(iter(types)), False))
        for p in t["parts"]:
            out.add((crawl, db, table, p, "STRING", True))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_definitions_match_brute_force(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    listing = spark.read.parquet(f"{root}/lake_listing.parquet")
    got = {tuple(r) for r in catalog.table_definitions(listing).collect()}
    assert got == _python_definitions(listing.collect())


def test_compare_crawls_actions(spark, root):
    listing = spark.read.parquet(f"{root}/lake_listing.parquet")
    defs = _python_definitions(listing.collect())
    per = {}
    for crawl, db, table, name, typ, part in defs:
        per.setdefault((db, table), {}).setdefault(crawl, set()).add((name, typ, part))
    want = {}
    for key, crawls in per.items():
        a, b = crawls.get(1), crawls.get(2)
        want[key] = ("created" if a is None else "deprecated" if b is None
                     else "updated" if a != b else "unchanged")
    got = {(r.database, r.table_name): r.action
           for r in catalog.compare_crawls(catalog.table_definitions(listing), 1, 2).collect()}
    assert got == want
    assert "deprecated" in got.values()


def test_registered_tables_are_queryable_by_name(spark, root):
    got = cj.zone_sql_query(spark, root)
    assert_same_rows(got, root, """
        SELECT CASE WHEN stars = '' THEN NULL ELSE stars END AS stars, count(*) AS books,
               avg(price) AS avg_price
        FROM book_snapshot GROUP BY 1""")
    liked = spark.sql("SELECT * FROM curated.top10_liked_books").count()
    assert liked == 10


def test_refresh_marks_deprecated_tables(spark, root):
    actions = {(r.database, r.table_name): r.action for r in cj.catalog_refresh_zones(spark, root).collect()}
    for (db, table), action in actions.items():
        if action == "deprecated":
            props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.{table}").collect()}
            assert props.get("deprecated") == "true"


def test_types_with_commas_stay_whole(spark):
    # Made-up listing of one object.
    row = (1, "raw/books/part-0.parquet", 10, dt.datetime(2026, 2, 1), "parquet", "id BIGINT, price DECIMAL(10,2), tags struct<a:int,b:array<int>>")
    listing = spark.createDataFrame([row], "crawl_id int, path string, bytes bigint, modified_at timestamp, file_format string, columns string")
    got = {r.column_name: r.data_type for r in catalog.table_definitions(listing).collect()}
    assert got == {"id": "BIGINT", "price": "DECIMAL(10,2)", "tags": "STRUCT<A:INT,B:ARRAY<INT>>"}


def test_crawl_of_stored_files(spark, tmp_path):
    # Made-up lake: older files lack a column or hold it as another type, a title has a line break.
    lake = str(tmp_path)
    spark.sql("SELECT 1L AS id, 'a' AS name, 1.5D AS price, 'x y' AS kind").write.partitionBy("kind").parquet(f"{lake}/tidy/shop/books")
    spark.sql("SELECT 2L AS id, 7 AS price, 'z' AS kind, map('k', 1) AS more, timestamp'2026-01-01' AS at").write.mode("append").partitionBy("kind").parquet(f"{lake}/tidy/shop/books")
    (tmp_path / "raw/notes").mkdir(parents=True)
    (tmp_path / "raw/notes/1.csv").write_text('id,"long\nname"\n1,"two\nlines"\n')
    (tmp_path / "raw/notes/2.csv").write_text("")
    for name in ("_SUCCESS", ".1.csv.crc", "notes.txt", "_old/3.csv"):
        (tmp_path / "raw/notes" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "raw/notes" / name).write_text("no,data\n")
    (tmp_path / "raw/notes/broken.parquet").write_text("not parquet")
    listing = {r.path: (r.file_format, r.columns) for r in crawl_lake(spark, lake).collect() if "parquet" not in r.path}
    assert listing == {"raw/notes/1.csv": ("csv", "id,long\nname"), "raw/notes/notes.txt": ("txt", None)}
    got = {tuple(r) for r in catalog.table_definitions(crawl_lake(spark, lake)).collect()}
    books = {("id", "BIGINT", False), ("name", "STRING", False), ("price", "STRING", False), ("more", "MAP<STRING,INT>", False), ("at", "TIMESTAMP", False), ("kind", "STRING", True)}
    assert got == {(1, "tidy", "shop_books", *b) for b in books} | {(1, "raw", "notes", "id", "STRING", False), (1, "raw", "notes", "long\nname", "STRING", False)}


def test_folder_is_registered_with_its_rows(spark, tmp_path):
    # Made-up lake: files without the second column give NULL there.
    lake = str(tmp_path)
    spark.sql("SELECT id, 'n' AS name, id % 2 AS part FROM range(5)").write.partitionBy("part").parquet(f"{lake}/zone_a/books")
    spark.sql("SELECT id, 7 AS part FROM range(3)").write.mode("append").partitionBy("part").parquet(f"{lake}/zone_a/books")
    spark.createDataFrame([(1, "two\nlines"), (2, "x")], "id long, name string").write.options(**CSV_OPTIONS).csv(f"{lake}/zone_b/books")
    got = {tuple(r) for r in cj.catalog_folder(spark, lake).collect()}
    assert got == {("zone_a", "books", "id", "BIGINT", False, 8), ("zone_a", "books", "name", "STRING", False, 8), ("zone_a", "books", "part", "STRING", True, 8),
                   ("zone_b", "books", "id", "STRING", False, 2), ("zone_b", "books", "name", "STRING", False, 2)}
    assert spark.sql("SELECT count(*) FROM zone_a.books WHERE name IS NULL AND part = '7'").first()[0] == 3
    (tmp_path / "empty").mkdir()
    assert cj.catalog_folder(spark, f"{lake}/empty").count() == 0
