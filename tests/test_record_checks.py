import os

import pytest

from shelfspark.operators import quality


def test_reasons_cover_every_rule(spark):
    # Made-up scraped records, one per rule, plus a clean one.
    rows = [("u", 1, None, "", "Poetry", "One", "1.00", "In stock"),
            ("u", 1, None, "A", None, "One", "1.00", "In stock"),
            ("u", 1, None, "A", "Poetry", "One", " ", "In stock"),
            ("u", 1, None, "A", "Poetry", "One", "£1.00", "In stock"),
            ("u", 1, None, "A" * 251, "Poetry", "One", "1,250.00", "In stock"),
            ("u", 1, None, "A" * 250, "C" * 21, "Three3", "1.5", "In stock  x"),
            ("u", 1, None, "It's 100%", "Poetry", "One", " 12.50 ", "In stock")]
    df = spark.createDataFrame(rows, "url string, run_id long, scraped_at timestamp, name string, "
                                     "category string, stars string, price string, availability string")
    got = [r.reasons for r in quality.split_records(df).collect()]
    assert got == [["name_missing"], ["category_missing"], ["price_missing"], ["price_invalid"],
                   ["name_too_long", "price_invalid"],
                   ["availability_too_long", "category_too_long", "stars_too_long"], []]


def test_check_required_raises_and_records_get_names(spark):
    from shelfspark.operators.quality import MissingRequiredValues, check_required, records_to_columns
    # Made-up scraper records as positional lists.
    df = spark.createDataFrame([(["A", "Poetry", "One", "1.00", "In stock"],),
                                (["B", None, "Two", "2.00", "In stock"],)], "r array<string>")
    named = records_to_columns(df, "r", ["name", "category", "stars", "price", "availability"])
    assert named.columns == ["name", "category", "stars", "price", "availability"]
    with pytest.raises(MissingRequiredValues):
        check_required(named)
    assert len(check_required(named.where("category IS NOT NULL")).collect()) == 3
    with pytest.raises(MissingRequiredValues):
        check_required(named.limit(0))
