"""Validation of book records against the rules of the ``books`` table.

The table declares ``name VARCHAR(250)``, ``category VARCHAR(20)``,
``stars VARCHAR(5)``, ``price FLOAT`` and ``availability VARCHAR(10)``, and
requires name, category and price. Every rule a record breaks is reported,
so rejected rows can be repaired in one go. All checks are column
expressions evaluated in one projection; nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.rating import RATING_WORDS
from shelfspark.functions.text import (PLAIN_DECIMAL, code_points, is_blank, is_empty_text,
                                       parse_plain_decimal, trim_ws)

# Column length limits of the books table, in code points.
LENGTH_LIMITS = {"name": 250, "category": 20, "stars": 5, "availability": 10}
REQUIRED_COLUMNS = ["name", "category", "price"]


def _reasons(pairs: list[tuple[Column, str]]) -> Column:
    flagged = [F.when(cond, F.lit(reason)) for cond, reason in pairs]
    return F.array_sort(F.array_compact(F.array(*flagged)))


def record_rule_checks(price_is_text: bool = True) -> list[tuple[Column, str]]:
    """(condition, reason) pairs for one record of the books table."""
    checks = [
        (is_blank("name"), "name_missing"),
        (is_blank("category"), "category_missing"),
    ]
    if price_is_text:
        checks += [
            (is_blank("price"), "price_missing"),
            (~is_blank("price") & ~trim_ws("price").rlike(PLAIN_DECIMAL), "price_invalid"),
        ]
    else:
        checks += [(F.col("price").isNull(), "price_missing")]
    for column, limit in LENGTH_LIMITS.items():
        checks.append((F.coalesce(code_points(column) > limit, F.lit(False)),
                       f"{column}_too_long"))
    return checks


def rejection_reasons(price_is_text: bool = True) -> Column:
    """Sorted array of every rule the record breaks; empty when accepted."""
    return _reasons(record_rule_checks(price_is_text))


def split_records(records: DataFrame) -> DataFrame:
    """Judge each scraped record: ``accepted`` plus the sorted ``reasons``.
    Every input row gives exactly one output row."""
    return (records.withColumn("reasons", rejection_reasons(True))
            .withColumn("accepted", F.size("reasons") == 0))


def typed_records(records: DataFrame) -> DataFrame:
    """Scraped records with their declared types: ``price`` becomes a number
    (NULL when the text is not a plain decimal), other fields unchanged."""
    return records.select("url", "run_id", "scraped_at", "name", "category", "stars",
                          F.col("price").alias("price_text"),
                          parse_plain_decimal("price").alias("price"), "availability")


def required_value_counts(records: DataFrame) -> DataFrame:
    """NULL and empty counts of the required columns, from one aggregate.
    A global aggregate returns one row even for empty input, so the report
    always has its three rows."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in REQUIRED_COLUMNS:
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                 F.count_if(is_empty_text(c)).alias(f"{c}__empties")]
    wide = records.agg(*aggs)
    rows = []
    for c in REQUIRED_COLUMNS:
        nulls, empties = F.col(f"{c}__nulls"), F.col(f"{c}__empties")
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col("rows").alias("rows"),
                             nulls.alias("nulls"), empties.alias("empties"),
                             ((F.col("rows") > 0) & (nulls + empties == 0)).alias("valid")))
    return wide.select(F.inline(F.array(*rows)))


class MissingRequiredValues(ValueError):
    """Raised by ``check_required`` when input is empty or a required
    column holds NULL or empty values."""


def check_required(records: DataFrame) -> DataFrame:
    """The required-value report, raising when the input is empty or any
    required column has a NULL or empty value. One aggregate pass."""
    report = required_value_counts(records)
    bad = [r for r in report.collect() if not r.valid]
    if bad:
        detail = ", ".join(f"{r.column_name}: {r.nulls} NULL, {r.empties} empty of {r.rows}" for r in bad)
        raise MissingRequiredValues(f"required values missing ({detail})")
    return report


def records_to_columns(df: DataFrame, column: str, names: list[str]) -> DataFrame:
    """Name the positions of an array column holding one record per row."""
    return df.select(*[c for c in df.columns if c != column],
                     *[F.get(F.col(column), i).alias(n) for i, n in enumerate(names)])


def rejection_summary(split: DataFrame) -> DataFrame:
    """Rejected rows per run and reason, with their share of the run."""
    per_run = split.groupBy("run_id").agg(F.count(F.lit(1)).alias("_total"))
    per_reason = (split.where(~F.col("accepted"))
                  .select("run_id", F.explode("reasons").alias("reason"))
                  .groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("rejected")))
    joined = per_reason.join(per_run, on="run_id", how="inner")
    return joined.select("run_id", "reason", "rejected",
                         (F.col("rejected") / F.col("_total")).alias("share"))


def stored_rule_checks() -> list[tuple[Column, str]]:
    """The rules of a stored book, whose price is a number and whose rating is a known word."""
    return [*record_rule_checks(price_is_text=False), (F.coalesce(~F.col("stars").isin(*RATING_WORDS), F.lit(True)), "stars_unknown")]


def restore_values(books: DataFrame, copy: DataFrame) -> DataFrame:
    """Replace values that break a rule by those of the same book in ``copy``.

    A value is replaced only if the copy's breaks no rule; all others stay as
    they are. ``restored`` and ``still_broken`` name the columns concerned."""
    columns = ["name", "category", "stars", "price", "availability"]
    breaks = lambda reasons, c: F.exists(reasons, lambda r: r.startswith(f"{c}_"))
    spare = copy.select("id", _reasons(stored_rule_checks()).alias("spare_reasons"), F.struct(*columns).alias("spare"))
    both = books.withColumn("reasons", _reasons(stored_rule_checks())).join(spare, "id", "left")
    usable = {c: F.col("spare_reasons").isNotNull() & ~breaks("spare_reasons", c) for c in columns}
    named = lambda chosen: F.array_compact(F.array(*[F.when(breaks("reasons", c) & chosen(c), F.lit(c)) for c in columns]))
    values = [F.when(breaks("reasons", c) & usable[c], F.col(f"spare.{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in books.columns]
    return both.select(*values, named(lambda c: usable[c]).alias("restored"), named(lambda c: ~usable[c]).alias("still_broken"))


def snapshot_rule_violations(books: DataFrame) -> DataFrame:
    """Rows of the typed books table that break a declared rule, including a
    rating word outside 'One'..'Five'."""
    return (books.select("id", _reasons(stored_rule_checks()).alias("reasons"))
            .where(F.size("reasons") > 0))


def accepted_books(split: DataFrame) -> DataFrame:
    """Accepted records with the books table's types: price as a number and
    the text fields exactly as scraped."""
    return (split.where(F.col("accepted"))
            .withColumn("price", parse_plain_decimal("price")))


# White space as DuckDB's regular expressions spell the Unicode White_Space set.
_WS = r"[\s\x{000B}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"



SCRAPED_RECORDS_TYPED_SQL = """
SELECT url, run_id, scraped_at, name, category, stars, price AS price_text,
       CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+([.][0-9]+)?$')
            THEN CAST({t} AS DOUBLE) END AS price,
       availability
FROM scraped_books
""".replace("{t}", _trim_sql("price"))

REQUIRED_VALUE_COUNTS_SQL = """
SELECT c.column_name, count(s.url) AS rows,
       count(*) FILTER (WHERE s.url IS NOT NULL AND s.v IS NULL) AS nulls,
       count(*) FILTER (WHERE s.v IS NOT NULL AND {t} = '') AS empties,
       count(s.url) > 0 AND count(*) FILTER (WHERE s.url IS NOT NULL AND (s.v IS NULL OR
           {t} = '')) = 0 AS valid
FROM (VALUES ('name'), ('category'), ('price')) c(column_name)
LEFT JOIN (SELECT url, 'name' AS k, name AS v FROM scraped_books
           UNION ALL SELECT url, 'category', category FROM scraped_books
           UNION ALL SELECT url, 'price', price FROM scraped_books) s ON s.k = c.column_name
GROUP BY c.column_name
""".replace("{t}", _trim_sql("s.v"))

_REASONS_SQL = """
list_sort(list_filter([
  CASE WHEN name IS NULL OR {t_name} = '' THEN 'name_missing' END,
  CASE WHEN category IS NULL OR {t_category} = '' THEN 'category_missing' END,
  {price_rules},
  CASE WHEN length(name) > 250 THEN 'name_too_long' END,
  CASE WHEN length(category) > 20 THEN 'category_too_long' END,
  CASE WHEN length(stars) > 5 THEN 'stars_too_long' END,
  CASE WHEN length(availability) > 10 THEN 'availability_too_long' END{extra}], lambda x: x IS NOT NULL))
"""

_TEXT_PRICE_RULES = """CASE WHEN price IS NULL OR {t_price} = '' THEN 'price_missing' END,
  CASE WHEN price IS NOT NULL AND {t_price} <> ''
        AND NOT regexp_matches({t_price}, '^[+-]?[0-9]+([.][0-9]+)?$') THEN 'price_invalid' END"""


def _reasons_sql(price_rules: str, extra: str = "") -> str:
    return (_REASONS_SQL.replace("{price_rules}", price_rules).replace("{extra}", extra)
            .replace("{t_name}", _trim_sql("name")).replace("{t_category}", _trim_sql("category"))
            .replace("{t_price}", _trim_sql("price")))


SCRAPED_RECORDS_SPLIT_SQL = """
SELECT url, run_id, scraped_at, name, len(r) = 0 AS accepted, r AS reasons
FROM (SELECT *, """ + _reasons_sql(_TEXT_PRICE_RULES) + """ AS r FROM scraped_books)
"""

REJECTION_SUMMARY_SQL = """
WITH s AS (SELECT run_id, """ + _reasons_sql(_TEXT_PRICE_RULES) + """ AS r FROM scraped_books),
t AS (SELECT run_id, count(*) AS total FROM s GROUP BY run_id),
e AS (SELECT run_id, unnest(r) AS reason FROM s)
SELECT e.run_id, reason, count(*) AS rejected, count(*) / any_value(t.total) AS share
FROM e JOIN t USING (run_id) GROUP BY e.run_id, reason
"""

SNAPSHOT_RULE_VIOLATIONS_SQL = """
SELECT id, r AS reasons FROM (
  SELECT id, """ + _reasons_sql("CASE WHEN price IS NULL THEN 'price_missing' END",
                                ", CASE WHEN stars IS NULL OR stars NOT IN ('One', 'Two', 'Three', 'Four', 'Five')"
                                " THEN 'stars_unknown' END") + """ AS r
  FROM book_snapshot)
WHERE len(r) > 0
"""

SCRAPED_PRICE_CHANGES_SQL = """
WITH l AS (
  SELECT url, run_id, """ + _trim_sql("arg_max(price, (scraped_at, price))") + """ AS price,
         max(scraped_at) AS m
  FROM scraped_books GROUP BY url, run_id),
p AS (SELECT url, run_id, price, lag(run_id) OVER w AS previous_run_id,
             lag(price) OVER w AS previous_price
      FROM l WINDOW w AS (PARTITION BY url ORDER BY run_id))
SELECT url, previous_run_id, run_id, previous_price, price
FROM p WHERE previous_run_id IS NOT NULL AND price IS DISTINCT FROM previous_price
"""
