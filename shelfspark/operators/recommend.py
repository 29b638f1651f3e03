"""Book recommendations for members of the swap site.

Recommendations by item, for visitors without a history of swaps: for each
book, the best-rated other books of its category in its
price band, topped up from the category's best-rated books when the band
has too few. Candidate lists are computed per (category, band) and per
category with a group limit (k + 1 rows each, so the book itself can be
skipped), then joined back to the books on those keys. The work is linear
in the number of books: no pairs of books are formed beyond k per book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.rating import stars_strict


def _band(width: float):
    return F.floor(F.col("price") / F.lit(float(width)))


def similar_books(books: DataFrame, k: int = 5, band_width: float = 10.0) -> DataFrame:
    """(id, rank, recommended_id, reason): up to k recommendations per book,
    all of them in stock; books of unknown rating come last."""
    base = books.where(F.col("category").isNotNull()).select("id", "category", _band(band_width).alias("band"))
    scored = (books.where(F.col("category").isNotNull() & (F.col("availability") == "In stock"))
              .select("id", "category", "price", stars_strict("stars").alias("stars_numbers"),
                      _band(band_width).alias("band")))
    order = [F.desc_nulls_last("stars_numbers"), F.asc_nulls_last("price"), F.asc("id")]
    in_band = (scored.where(F.col("band").isNotNull())
               .withColumn("r", F.row_number().over(Window.partitionBy("category", "band").orderBy(*order)))
               .where(F.col("r") <= k + 1)
               .select("category", "band", F.col("id").alias("rec_id"), "r",
                       F.lit(0).alias("tier")))
    in_cat = (scored.withColumn("r", F.row_number().over(Window.partitionBy("category").orderBy(*order)))
              .where(F.col("r") <= 2 * k + 2)
              .select("category", F.col("id").alias("rec_id"), "r", F.lit(1).alias("tier")))
    a = base.join(in_band, on=["category", "band"], how="inner").select("id", "rec_id", "tier", "r")
    b = base.join(in_cat, on="category", how="inner").select("id", "rec_id", "tier", "r")
    cands = a.unionByName(b).where(F.col("id") != F.col("rec_id"))
    best = cands.groupBy("id", "rec_id").agg(F.min(F.struct("tier", "r")).alias("o"))
    w = Window.partitionBy("id").orderBy(F.col("o.tier"), F.col("o.r"), F.col("rec_id"))
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("id", F.col("rank").cast("int").alias("rank"),
                         F.col("rec_id").alias("recommended_id"),
                         F.when(F.col("o.tier") == 0, "same category and price band")
                         .otherwise("best rated in category").alias("reason"))
