"""Jobs over the operational books table: each reads the stored tables under
``root`` and returns its report as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import book_stats, rankings
from shelfspark.sources.tables import book_snapshot


def top_liked_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten best-rated books, published as ``top10_liked_books``."""
    return rankings.top_liked(book_snapshot(spark, root), k)


def top_cheapest_books(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten cheapest books, published as ``top10_prices``."""
    return rankings.top_cheapest(book_snapshot(spark, root), k)


def top_liked_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.top_liked_per_category(book_snapshot(spark, root), k)


def cheapest_per_category(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return rankings.cheapest_per_category(book_snapshot(spark, root), k)


def preview_books(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    return rankings.preview(book_snapshot(spark, root), "id", n)


def rating_numbers(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.rating_numbers(book_snapshot(spark, root))


def rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.rating_distribution(book_snapshot(spark, root))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.category_summary(book_snapshot(spark, root))


def price_band_counts(spark: SparkSession, root: str, width: float = 10.0) -> DataFrame:
    return book_stats.price_band_counts(book_snapshot(spark, root), width)


def price_rank_in_category(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.price_rank_in_category(book_snapshot(spark, root))


def category_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.category_price_outliers(book_snapshot(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.approx_price_quantiles(book_snapshot(spark, root))


def stratified_sample_by_stars(spark: SparkSession, root: str, fraction: float = 0.1,
                               seed: int = 42) -> DataFrame:
    return book_stats.stratified_sample(book_snapshot(spark, root), fraction, seed)


def book_field_profile(spark: SparkSession, root: str) -> DataFrame:
    return book_stats.book_field_profile(book_snapshot(spark, root))


def category_from_title(spark: SparkSession, root: str) -> DataFrame:
    """Predicted categories; the filled books table is written to a fresh
    folder."""
    from shelfspark.session import scratch_path
    return fill_book_categories(spark, root, scratch_path(spark, "books-filled"))


def fill_book_categories(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predicted categories for the hold-out and for books whose category is
    missing or invalid. The hold-out accuracy is logged, and with ``output``
    the books table is written there with those categories filled in;
    labelled rows keep their category."""
    import logging

    from pyspark.sql import functions as F

    from shelfspark.operators import category_model

    books = book_snapshot(spark, root)
    predictions, accuracy = category_model.fill_categories(spark, books)
    logging.getLogger("shelfspark").info("category_from_title hold-out accuracy %.4f", accuracy)
    if output is not None:
        fill = predictions.select("id", F.col("predicted_category").alias("_p"))
        filled = (books.join(fill, "id", "left")
                  .withColumn("category", F.when(category_model.labelled_mask(), F.col("category"))
                              .otherwise(F.coalesce("_p", "category")))
                  .drop("_p"))
        filled.write.mode("overwrite").parquet(output)
    return predictions


def recommend_books(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    from shelfspark.operators import recommend
    return recommend.similar_books(book_snapshot(spark, root), k)
