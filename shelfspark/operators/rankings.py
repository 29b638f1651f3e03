"""Rankings over the books table: the two published top-10 lists, per-category
top-k lists and a repeatable preview.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each partition keeps its own k best rows and only
those reach the final merge, so the cost is one scan and no full sort.
Per-group top-k filters a ``row_number`` window; Spark inserts a partial
group limit before the shuffle, so a hot category ships at most k rows per
map partition instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.rating import stars_to_number


def with_stars_number(books: DataFrame) -> DataFrame:
    """Add ``stars_numbers`` as the publishing job computes it."""
    return books.withColumn("stars_numbers", stars_to_number("stars"))


def top_liked(books: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated books: rating number descending, then name and
    category ascending in binary order, NULL first."""
    return (with_stars_number(books)
            .select("name", "category", "stars_numbers")
            .orderBy(F.desc("stars_numbers"), F.asc_nulls_first("name"),
                     F.asc_nulls_first("category"))
            .limit(k))


def top_cheapest(books: DataFrame, k: int = 10) -> DataFrame:
    """The k cheapest books; a NULL price counts as cheapest. Ties are broken
    by name, then category, so every sink receives the same rows."""
    return (books.select("name", "category", "price")
            .orderBy(F.asc_nulls_first("price"), F.asc_nulls_first("name"),
                     F.asc_nulls_first("category"))
            .limit(k))


def top_liked_per_category(books: DataFrame, k: int = 10) -> DataFrame:
    """The k best-rated books of each category (NULL is its own category)."""
    w = Window.partitionBy("category").orderBy(
        F.desc("stars_numbers"), F.asc_nulls_first("name"), F.asc("id"))
    return (with_stars_number(books)
            .select("category", "id", "name", "stars_numbers")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "id", "name",
                    "stars_numbers"))


def cheapest_per_category(books: DataFrame, k: int = 10) -> DataFrame:
    """The k cheapest priced books of each category."""
    w = Window.partitionBy("category").orderBy(
        F.asc("price"), F.asc_nulls_first("name"), F.asc("id"))
    return (books.where(F.col("price").isNotNull())
            .select("category", "id", "name", "price")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("category", F.col("rank").cast("int").alias("rank"), "id", "name", "price"))


def schema_ddl(df: DataFrame) -> str:
    """A table's schema as 'name TYPE, ...' in column order."""
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in df.schema.fields)


def preview(df: DataFrame, key: str = "id", n: int = 5) -> DataFrame:
    """The n rows with the lowest key, all columns unchanged, plus the
    table's schema text on every row. Ordering by a key makes the preview
    repeatable, unlike ``show(n)`` on an unordered scan."""
    ddl = schema_ddl(df)
    return df.orderBy(F.asc_nulls_first(key)).limit(n).withColumn("schema_ddl", F.lit(ddl))


TOP_LIKED_BOOKS_SQL = """
SELECT name, category,
       CASE stars WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
                  WHEN 'Four' THEN 4 ELSE 5 END AS stars_numbers
FROM book_snapshot
ORDER BY stars_numbers DESC, name NULLS FIRST, category NULLS FIRST
LIMIT 10
"""

TOP_CHEAPEST_BOOKS_SQL = """
SELECT name, category, price
FROM book_snapshot
ORDER BY price NULLS FIRST, name NULLS FIRST, category NULLS FIRST
LIMIT 10
"""

TOP_LIKED_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, id, name, stars_numbers FROM (
  SELECT category, id, name, stars_numbers,
         row_number() OVER (PARTITION BY category
                            ORDER BY stars_numbers DESC, name NULLS FIRST, id) AS rank
  FROM (SELECT *, CASE stars WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
                             WHEN 'Four' THEN 4 ELSE 5 END AS stars_numbers
        FROM book_snapshot))
WHERE rank <= 10
"""

CHEAPEST_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, id, name, price FROM (
  SELECT category, id, name, price,
         row_number() OVER (PARTITION BY category ORDER BY price, name NULLS FIRST, id) AS rank
  FROM book_snapshot WHERE price IS NOT NULL)
WHERE rank <= 10
"""

PREVIEW_BOOKS_SQL = """
SELECT *, 'id BIGINT, name STRING, category STRING, stars STRING, price DOUBLE, '
          || 'availability STRING, updated_at TIMESTAMP' AS schema_ddl
FROM book_snapshot ORDER BY id LIMIT 5
"""
