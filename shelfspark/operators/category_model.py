"""Predicting a book's category from its title.

A multinomial Naive Bayes model over title words, trained and applied with
grouped aggregates and equi-joins only:

* training counts words per category (one aggregate, combined map-side);
* a title's score for category c is log P(c) + sum over its words of
  log P(word | c) with add-alpha smoothing. Words a category never saw all
  share that category's smoothed floor, so the score splits into a part
  that depends only on the number of known words (the same for every
  title of that length) and a bonus from the (word, category) pairs that
  were seen. Only the seen pairs are joined to titles; categories a title
  shares no word with are covered by the per-length part, so titles are
  never paired with every category.

The per-category table (one row per category) is small by construction
and is the only thing read on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.text import is_blank, title_key
from shelfspark.session import checkpoint_dir


@dataclass
class CategoryModel:
    word_bonus: DataFrame      # (word, category, bonus)
    by_length: DataFrame       # (m, best_category, best_base, log_norm)
    base: dict                 # category -> (log_prior, log_floor)


def title_words(df: DataFrame, name_col: str = "name") -> Column:
    """What a title tells about its category: its words, its pairs of
    neighbouring words, the first and last word and the number of words."""
    words = F.array_remove(F.split(F.regexp_replace(title_key(name_col), r"[^\p{L}\p{N} ]", ""), " +"), "")
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, 1 << 30),
                       lambda a, b: F.concat(a, F.lit("_"), b))
    ends = F.array_compact(F.array(F.concat(F.lit("^"), F.get(words, F.lit(0))), F.concat(F.lit("$"), F.try_element_at(words, F.lit(-1))),
                                   F.when(F.size(words) > 0, F.concat(F.lit("#"), F.size(words).cast("string")))))
    return F.array_distinct(F.concat(words, pairs, ends))


def labelled_mask(category: str = "category"):
    c = F.col(category)
    return ~is_blank(c) & (F.char_length(c) <= 20)


def word_counts(training: DataFrame) -> DataFrame:
    """(category, word, n): how many training titles of a category hold a word."""
    tokens = training.select("category", F.explode("words").alias("word")).where(F.col("word") != "")
    return tokens.groupBy("category", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()


def train(spark: SparkSession, training: DataFrame, alpha: float, max_words: int,
          counts: DataFrame | None = None) -> CategoryModel:
    """Fit the model on (words, category) rows; no title has more than
    ``max_words`` words. ``counts`` may be given when fitting the same rows with several smoothings."""
    counts = counts if counts is not None else word_counts(training)
    vocab = counts.select("word").distinct().count()
    per_cat = {r.category: (r.docs, r.tokens or 0) for r in
               training.groupBy("category").agg(F.count(F.lit(1)).alias("docs")).join(
                   counts.groupBy("category").agg(F.sum("n").alias("tokens")), "category", "left")
               .collect()}
    total_docs = sum(d for d, _ in per_cat.values())
    base = {}
    for cat, (docs, toks) in per_cat.items():
        base[cat] = (math.log(docs / total_docs), math.log(alpha / (toks + alpha * max(vocab, 1))))
    floors = spark.createDataFrame([(c, v[1]) for c, v in base.items()], "category STRING, floor DOUBLE")
    word_bonus = (counts.join(floors, "category")
                  .select("word", "category",
                          (F.log((F.col("n") + F.lit(alpha)) / F.lit(alpha))).alias("bonus")))
    rows = []
    for m in range(0, max_words + 1):
        scores = {c: lp + m * fl for c, (lp, fl) in base.items()}
        best = max(scores, key=lambda c: (scores[c], c))
        top = scores[best]
        norm = math.log(sum(math.exp(s - top) for s in scores.values()))
        rows.append((m, best, top, norm))
    by_length = spark.createDataFrame(rows, "m INT, best_category STRING, best_base DOUBLE, log_norm DOUBLE")
    return CategoryModel(word_bonus, by_length, base)


def predict(spark: SparkSession, model: CategoryModel, rows: DataFrame) -> DataFrame:
    """(id, predicted_category, confidence) for (id, words) rows."""
    cats = spark.createDataFrame([(c, lp, fl) for c, (lp, fl) in model.base.items()],
                                 "category STRING, log_prior DOUBLE, floor DOUBLE")
    known_words = model.word_bonus.select("word").distinct()
    words = rows.select("id", F.explode("words").alias("word")).join(known_words, "word", "left_semi")
    m = words.groupBy("id").agg(F.count(F.lit(1)).cast("int").alias("m"))
    rows_m = rows.select("id").join(m, "id", "left").select("id", F.coalesce("m", F.lit(0)).alias("m"))
    matched = (words.join(model.word_bonus, "word")
               .groupBy("id", "category").agg(F.sum("bonus").alias("bonus")))
    matched = (matched.join(rows_m, "id").join(cats, "category")
               .select("id", "category", "m", "bonus",
                       (F.col("log_prior") + F.col("m") * F.col("floor")).alias("base")))
    with_len = rows_m.join(model.by_length, "m")
    # Best matched category per title (ties: the smaller name).
    best_matched = (matched.groupBy("id")
                    .agg(F.max_by(F.struct("category", "base", "bonus"),
                                  F.struct(F.col("base") + F.col("bonus"),
                                           F.lit(0) - F.hash("category"))).alias("b"),
                         F.collect_list(F.struct("base", "bonus")).alias("all_matched")))
    joined = with_len.join(best_matched, "id", "left")
    matched_score = F.col("b.base") + F.col("b.bonus")
    use_matched = matched_score.isNotNull() & (matched_score >= F.col("best_base"))
    best_score = F.when(use_matched, matched_score).otherwise(F.col("best_base"))
    best_cat = F.when(use_matched, F.col("b.category")).otherwise(F.col("best_category"))
    # Sum over all categories of exp(score - best): the per-length sum, with
    # matched categories moved up by their bonus.
    base_sum = F.exp(F.col("best_base") + F.col("log_norm") - best_score)
    adjust = F.aggregate(
        F.coalesce(F.col("all_matched"), F.array().cast("array<struct<base:double,bonus:double>>")),
        F.lit(0.0),
        lambda acc, x: acc + F.exp(x["base"] + x["bonus"] - best_score) - F.exp(x["base"] - best_score))
    confidence = F.lit(1.0) / (base_sum + adjust)
    return joined.select("id", best_cat.alias("predicted_category"),
                         F.least(F.greatest(confidence, F.lit(0.0)), F.lit(1.0)).alias("confidence"))


ALPHA_GRID = [0.1, 0.2, 0.5, 1.0]


def accuracy(spark: SparkSession, model: CategoryModel, rows: DataFrame) -> float:
    """Share of (id, words, category) rows predicted right."""
    pred = predict(spark, model, rows.select("id", "words"))
    scored = pred.join(rows.select("id", "category"), "id")
    return float(scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double")))
                 .first()[0] or 0.0)


def choose_alpha(spark: SparkSession, training: DataFrame, longest: int, grid: list[float] | None = None) -> float:
    """The smoothing that predicts best on a validation fifth of the
    training rows (chosen by a hash of the id, never the hold-out)."""
    grid = grid or ALPHA_GRID
    fold = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    fit, check = training.where(~fold), training.where(fold)
    if check.isEmpty() or fit.isEmpty():
        return 1.0
    counts = word_counts(fit)
    scores = {a: accuracy(spark, train(spark, fit, a, longest, counts), check) for a in grid}
    return max(grid, key=lambda a: (scores[a], a))


def fill_categories(spark: SparkSession, books: DataFrame, holdout_mod: int = 5) -> tuple[DataFrame, float]:
    """Train on labelled books outside the hold-out (id % holdout_mod == 0),
    predict the hold-out and the unlabelled books with a title, and report
    the hold-out accuracy."""
    checkpoint_dir(spark)
    words = books.select("id", "category", "name", title_words(books).alias("words"))
    labelled = words.where(labelled_mask())
    holdout = F.pmod(F.col("id"), F.lit(holdout_mod)) == 0
    training = labelled.where(~holdout).select("id", "words", "category").checkpoint()
    longest = words.agg(F.max(F.size("words"))).first()[0] or 0
    model = train(spark, training, choose_alpha(spark, training, longest), longest)
    unlabelled = words.where(~labelled_mask() & ~is_blank("name"))
    targets = labelled.where(holdout).select("id", "words").unionByName(unlabelled.select("id", "words"))
    predictions = predict(spark, model, targets).checkpoint()
    scored = predictions.join(labelled.where(holdout).select("id", "category"), "id")
    acc = scored.agg(F.avg((F.col("predicted_category") == F.col("category")).cast("double"))).first()[0]
    return predictions, float(acc or 0.0)


def majority_share(books: DataFrame) -> float:
    """Share of the most common category among labelled hold-out books."""
    held = books.where(labelled_mask() & (F.pmod(F.col("id"), F.lit(5)) == 0))
    n = held.count()
    if n == 0:
        return 0.0
    top = held.groupBy("category").count().agg(F.max("count")).first()[0]
    return top / n
