"""Licence notices in documents: a trained paragraph classifier, confirmed by
comparison with known notices.

A paragraph is a line, or a run of lines when a notice is wrapped. It is described
by which words and word pairs of the training notices it holds. A logistic
regression over these names its family: one of the known ones, some other
licence, or no notice. How sure it must be follows from paragraphs that are
known to be no notices. A known notice of that family must then be like the
paragraph and agree in names and version; otherwise the licence is ``unknown``.
All of it runs on DataFrames in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.llm.license_templates import CUES, NAMES, NOT_NOTICES, OTHER_LICENSES, TEMPLATES, WRITTEN_CUES

UNKNOWN, NO_NOTICE = "unknown", ""
#: What the paragraphs of other text weigh in training, all together; a made-up example weighs 1.
OTHER_WEIGHT = 2_000
#: Lines over which a notice may be wrapped.
RUN_LINES = 8
#: Share of the paragraphs of other text with a cue that may be taken for a notice before the comparison.
FALSE_ALARMS = 0.001
#: Share of a notice's word pairs that a paragraph must hold.
MIN_LIKENESS = 0.6


def word_ngrams(text: Column) -> Column:
    """The distinct words and pairs of neighbouring words of a text, in lower case."""
    words = F.array_remove(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+|(?<=\bv)(?=\d)"), "")
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: F.contains(p, F.lit(" ")))))


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, paragraph, lines, text): the lines that can be notices, and each with
    those that follow it up to a blank one, ``RUN_LINES`` at most."""
    split = docs.where(has_cue(F.col(text_col))).select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("all"))
    placed = F.filter(F.transform("all", lambda line, i: F.when(has_cue(line), i)), lambda i: i.isNotNull())
    run = F.slice("all", F.col("paragraph") + 1, RUN_LINES)
    blank = F.array_position(F.transform(run, lambda line: F.trim(line) == ""), True)
    run = F.when(blank > 0, F.slice(run, F.lit(1), blank.cast("int") - 1)).otherwise(run)
    starts = split.select("id", "all", F.explode(placed).alias("paragraph")).select("id", "paragraph", run.alias("run"))
    alone, together = F.struct(F.lit(1).alias("lines"), F.get("run", F.lit(0)).alias("text")), F.struct(F.size("run").alias("lines"), F.array_join("run", " ").alias("text"))
    return starts.select("id", "paragraph", F.inline(F.when(F.size("run") > 1, F.array(alone, together)).otherwise(F.array(alone))))


def has_cue(text: Column) -> Column:
    """Whether a text can be a notice at all; spares other texts the n-grams."""
    lower = F.lower(text)
    return reduce(Column.__or__, [*(F.contains(lower, F.lit(c)) for c in CUES), *(F.contains(text, F.lit(c)) for c in WRITTEN_CUES)])


@dataclass
class LicenseModel:
    """The vocabulary of the notices, the regression with its families, and how
    sure it must be that a paragraph is a notice."""

    words: CountVectorizerModel
    regression: LogisticRegressionModel
    families: list[str]
    least_sure: float = 0.5

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``probability``, that of a notice, and ``predicted``, the likeliest
        family, to rows with the array ``ngrams``."""
        scored = self.regression.transform(self.words.transform(rows)).withColumn("chance", vector_to_array("chance"))
        named = F.slice("chance", 2, len(self.families))  # the first class is no notice
        families = F.array(*map(F.lit, self.families[1:]))
        return scored.withColumns({"probability": 1 - F.get("chance", F.lit(0)), "predicted": F.get(families, (F.array_position(named, F.array_max(named)) - 1).cast("int"))}).drop("counts", "raw", "chance", "best_class")


def notices(spark: SparkSession) -> DataFrame:
    """(known_family, notice, ngrams) of the known notices."""
    return spark.createDataFrame(TEMPLATES, "known_family string, notice string").withColumn("ngrams", word_ngrams(F.col("notice")))


def train_license_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Fit the classifier to the known notices, each whole and with a word left
    out, to notices of made-up licences, to sentences that only speak of rights,
    and to the documents' own paragraphs, alone and around notices.

    All paragraphs of all documents that the classifier will be asked about are
    read for that, and how sure it must be follows from all of them. Equal ones
    are one example with their number as weight. However many there are, they weigh
    ``OTHER_WEIGHT`` together, so notices don't fade in a large corpus. Those that
    hold a quarter of a known notice's n-grams may be notices and are left out.
    """
    spark = docs.sparkSession
    known = notices(spark).persist()
    listed = F.broadcast(known.agg(F.collect_list("ngrams").alias("known")))  # a fixed list
    others = candidates(docs, id_col, text_col).select(F.array_sort(word_ngrams(F.col("text"))).alias("ngrams")).groupBy("ngrams").agg(F.count(F.lit(1)).alias("times"))
    others = others.crossJoin(listed).where(~F.exists("known", lambda h: F.size(F.array_intersect("ngrams", h)) >= 0.25 * F.size(h))).drop("known").persist()
    share = OTHER_WEIGHT / (others.agg(F.sum("times")).first()[0] or 1)
    others_weighed = others.select(F.lit(NO_NOTICE).alias("family"), "ngrams", (F.col("times") * F.lit(share)).alias("weight"))

    words = F.split("notice", " ")
    cut = known.withColumn("w", words).select(F.col("known_family").alias("family"), F.explode(F.sequence(F.lit(0), F.size("w"))).alias("out"), "w").select(
        "family", word_ngrams(F.array_join(F.filter("w", lambda x, i: i != F.col("out")), " ")).alias("ngrams"))
    names = ["Old Mill", "Riverside", "Quiet Stone", "Harbour 7", "Meadow", "members", "1990", "poets", "Lantern 5", "swim"]
    spoken = [(family, text.format(name, i)) for family, texts in ((UNKNOWN, OTHER_LICENSES), (NO_NOTICE, NOT_NOTICES)) for text in texts for i, name in enumerate(names)]
    spoken = spark.createDataFrame(spoken, "family string, text string").select("family", word_ngrams(F.col("text")).alias("ngrams"))
    numbered = known.withColumn("n", F.pmod(F.row_number().over(Window.orderBy("notice")), F.lit(len(TEMPLATES))))
    beside = others_weighed.unionByName(spoken.where(F.col("family") == NO_NOTICE).withColumn("weight", F.lit(1.0)))
    around = beside.select(F.pmod(F.xxhash64("ngrams"), F.lit(len(TEMPLATES))).alias("n"), F.col("ngrams").alias("around"), "weight").join(F.broadcast(numbered), "n").select(
        F.col("known_family").alias("family"), F.array_union("ngrams", "around").alias("ngrams"), "weight")
    families = [NO_NOTICE, UNKNOWN, *sorted({f for f, _ in TEMPLATES})]
    examples = cut.unionByName(spoken).coalesce(4).withColumn("weight", F.lit(1.0)).unionByName(around).unionByName(others_weighed).select(
        "ngrams", "weight", (F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1).cast("double").alias("class")).persist()
    vocabulary = CountVectorizer(inputCol="ngrams", outputCol="counts", binary=True).fit(known.select("ngrams").unionByName(spoken.select("ngrams")))
    regression = LogisticRegression(featuresCol="counts", labelCol="class", weightCol="weight", probabilityCol="chance", rawPredictionCol="raw",
                                    predictionCol="best_class", family="multinomial", regParam=1e-4, maxIter=60).fit(vocabulary.transform(examples))
    model = LicenseModel(vocabulary, regression, families)
    sure = model.predict(others).groupBy(F.round("probability", 4).alias("probability")).agg(F.sum("times").alias("times"))
    model.least_sure = max(0.5, sure.agg(F.percentile("probability", F.lit(1 - FALSE_ALARMS), F.col("times"))).first()[0] or 0.0)
    for table in (known, others, examples):
        table.unpersist()
    return model


def closest_notice(ngrams: Column, known: Column, family: Column) -> Column:
    """(likeness, size, notice) of the family's closest notice whose names and
    numbers are all among the n-grams; of equally close ones, the longest."""
    agree = F.filter(known, lambda k: (k["known_family"] == family) & (F.size(F.array_except(k["names"], ngrams)) == 0))
    return F.array_max(F.transform(agree, lambda k: F.struct(
        (F.size(F.array_intersect(ngrams, k["held"])) / F.size(k["held"])).alias("likeness"), F.size(k["held"]).alias("size"), k["notice"].alias("notice"))))


def classify(rows: DataFrame, model: LicenseModel) -> DataFrame:
    """The rows whose ``ngrams`` are those of a notice, with family, probability,
    notice and likeness; the last two are NULL for unknown licences."""
    names = F.filter("ngrams", lambda g: g.isin(*NAMES) | g.rlike(r"^\w*\d\w*( \d+)?$"))
    known = notices(rows.sparkSession).select(F.struct("known_family", "notice", F.col("ngrams").alias("held"), names.alias("names")).alias("k"))
    listed = F.broadcast(known.agg(F.collect_list("k").alias("known")))  # a fixed list
    found = model.predict(rows).where(F.col("probability") >= model.least_sure)
    found = found.crossJoin(listed).withColumn("best", closest_notice(F.col("ngrams"), F.col("known"), F.col("predicted")))
    close = F.coalesce(F.col("best.likeness") >= MIN_LIKENESS, F.lit(False))
    return found.select(*[c for c in rows.columns if c != "ngrams"], F.when(close, F.col("predicted")).otherwise(UNKNOWN).alias("family"), "probability",
                        F.when(close, F.col("best.notice")).alias("notice"), F.when(close, F.col("best.likeness")).alias("likeness"))


def license_notices(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every paragraph that is a licence notice: id, paragraph (its first line's
    number), family, probability, the closest known notice and the likeness to it.

    The family of a notice that is like no known one, or states another version,
    is ``unknown``. A run of lines counts only where none of its lines is a known
    notice by itself and no run beside it is closer to one; runs that aren't like
    a known notice don't count. NULL, empty and blank texts hold none; repeated
    rows are reported each. Extra columns don't matter.
    """
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("at"), text_col)
    parts = candidates(texts, "at", text_col)
    found = classify(parts.select("id", "paragraph", "lines", word_ngrams(F.col("text")).alias("ngrams")), model)
    found = found.where((F.col("lines") == 1) | F.col("likeness").isNotNull())
    near = Window.partitionBy("id").orderBy("paragraph")
    known = F.coalesce("likeness", F.lit(0)) + F.when(F.col("lines") == 1, F.when(F.col("likeness").isNotNull(), 1).otherwise(-1)).otherwise(0)
    ranked = found.withColumn("rank", known).select("*", F.max("rank").over(near.rangeBetween(-RUN_LINES + 1, -1)).alias("before"),
                                                    F.max("rank").over(near.rangeBetween(0, RUN_LINES - 1)).alias("after"))
    whole = (F.col("lines") > 1) & (F.col("rank") >= F.col("after")) & (F.coalesce("before", F.lit(-1)) < F.col("rank"))
    alone = (F.col("lines") == 1) & (F.col("likeness").isNotNull() | (F.greatest("after", F.coalesce("before", F.lit(-1))) <= 0))
    return ranked.where(whole | alone).select(F.col("id.id").alias(id_col), "paragraph", "family", "probability", "notice", "likeness")
