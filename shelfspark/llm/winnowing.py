"""Document fingerprints by winnowing, on built-in functions alone.

Every run of ``k`` words has a hash. Of each window of ``w`` neighbouring
hashes the smallest is chosen, of equal ones the rightmost, and kept with its
place. Two texts that share ``w + k - 1`` words in a row therefore share a
fingerprint hash, wherever the words stand.

A run's hash is a rolling one: the words' own hashes, each shifted a bit further
than the next word's, and joined by exclusive or. Each word is hashed once,
however many runs it is in.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
WINDOW_GRAMS = 6
#: Longer words are read character by character, as text without spaces is.
WORD_CHARS = 32
#: A hash and its place share a number: the place has the lower bits, counted down.
PLACE_BITS = 27
LAST_PLACE = (1 << PLACE_BITS) - 1
#: Documents that lie in one stretch of ids, and stretches at most.
STRETCH_ROWS = 4_000
MOST_STRETCHES = 50_000
#: Ids drawn for each stretch to find where it begins, on average.
DRAWN_IDS = 20


def with_fingerprint(df: DataFrame, text: Column, out_col: str, k: int = GRAM_WORDS, w: int = WINDOW_GRAMS) -> DataFrame:
    """Add the fingerprint of a text: an array of (hash, place) numbers in the
    order of their places; see ``hashes`` and ``places``.

    Case doesn't count and words are parted by white space; of a word of more
    than ``WORD_CHARS`` characters, each character counts as a word. A text of
    fewer than ``k`` words has the hash of all its words; one without words has
    an empty fingerprint, as has NULL.
    """
    words, hashes, grams = f"_{out_col}_words", f"_{out_col}_hashes", f"_{out_col}_grams"
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), "")
    long = lambda x: F.char_length(x) > WORD_CHARS
    cut = F.when(F.exists(words, long), F.flatten(F.transform(words, lambda x: F.when(long(x), F.split(x, "")).otherwise(F.array(x))))).otherwise(F.col(words))
    hashed = F.transform(words, lambda x: F.xxhash64(x))
    last = F.size(hashes) - k
    rolling = lambda i: reduce(Column.bitwiseXOR, [F.shiftleft(F.get(F.col(hashes), i + j), k - 1 - j) for j in range(k - 1)] + [F.get(F.col(hashes), i + k - 1)])
    gram = lambda i: F.shiftleft(F.shiftrightunsigned(rolling(i), PLACE_BITS + 1), PLACE_BITS)
    window = lambda i: F.array_min(F.slice(F.col(grams), i + 1, w))
    chosen = F.transform(F.sequence(F.lit(0), F.greatest(F.size(grams) - w, F.lit(0))), window)
    # Each step uses the one before it more than once, so it stays a step of its own in the plan.
    return (df.withColumn(words, split)
            .withColumn(words, cut)
            .withColumn(hashes, F.when(F.size(words).between(1, k - 1), F.concat(hashed, F.array_repeat(F.lit(0).cast("long"), k - F.size(words)))).otherwise(hashed))
            .withColumn(grams, F.when(F.size(hashes) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: gram(i) + (F.lit(LAST_PLACE) - i)))
                        .otherwise(F.array().cast("array<bigint>")))
            .withColumn(out_col, F.when(F.size(grams) > 0, F.array_distinct(chosen)).otherwise(F.array().cast("array<bigint>")))
            .drop(words, hashes, grams))


def hashes(fingerprint: str) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, PLACE_BITS)))


def places(fingerprint: str) -> Column:
    """The number of the first word of each chosen gram."""
    return F.transform(fingerprint, lambda x: F.lit(LAST_PLACE) - x.bitwiseAND(F.lit(LAST_PLACE)))


def likeness(a: str, b: str) -> Column:
    """Share of common hashes among all of two arrays of them; 1 if both are empty."""
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / (F.size(a) + F.size(b) - common))


def stretch_starts(ids: DataFrame) -> list[int]:
    """Ids at which stretches of about equally many rows begin, ascending.

    They are taken from a random draw of the ids, ``DRAWN_IDS`` for each stretch
    however many there are, so ids may lie as unevenly as they like.
    """
    rows = ids.count()
    stretches = min(MOST_STRETCHES, max(1, rows // STRETCH_ROWS))
    drawn = ids.where(F.rand(3) * rows < stretches * DRAWN_IDS).agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return drawn.select(F.filter("ids", lambda x, i: i % DRAWN_IDS == DRAWN_IDS - 1)).first()[0]


def stretch_of(starts: list[int]) -> Column:
    """Number of the stretch that an id lies in: first among groups of starts, then within one."""
    if not starts:
        return F.lit(0)
    group = math.isqrt(len(starts)) + 1
    listed = lambda numbers: F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")  # a constant
    upto = lambda some: F.size(F.filter(some, lambda x: x <= F.col("id")))
    whole = F.greatest(upto(listed(starts[::group])) - 1, F.lit(0)) * group
    return whole + upto(F.slice(listed(starts), whole + 1, group))


def with_next_text(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Deal (id, text) rows to stretches of neighbouring ids, so that one window
    finds each row's successor: the next higher id, after the last the first.

    The first rows of a stretch are sent to the stretch before as well, marked
    by ``copied``. There are ``MOST_STRETCHES`` stretches at most, so the table
    of their first ids is small whatever the input.
    """
    stretch = F.when(F.col("id").isNull(), -1).otherwise(stretch_of(stretch_starts(docs.select("id")))).cast("long")
    firsts = docs.groupBy(stretch.alias("at")).agg(F.min("id").alias("first"))
    # One row for each stretch; the first one follows the last.
    order = Window.orderBy("at")
    edges = firsts.select("first", F.coalesce(F.lag("at").over(order), F.max("at").over(Window.partitionBy())).alias("before"))
    marked = docs.withColumn("stretch", stretch).join(F.broadcast(edges), F.col("id").eqNullSafe(F.col("first")), "left")
    copies = F.when(F.col("before").isNull(), F.array(F.struct(F.col("stretch"), F.lit(False).alias("copied")))).otherwise(
        F.array(F.struct(F.col("stretch"), F.lit(False).alias("copied")), F.struct(F.col("before").alias("stretch"), F.lit(True).alias("copied"))))
    dealt = marked.select("id", "text", F.explode(copies).alias("to")).select("id", "text", "to.*")
    order = Window.partitionBy("stretch").orderBy("copied", "id", F.xxhash64("text"))
    return dealt.withColumn("next_text", F.lead("text").over(order)), order


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every whole text and an edited one, whose second half is
    replaced by as many characters of the next document, and compare them.

    Returns the id, n_chars, edited_sha256, both fingerprints as text (hash and
    place in hexadecimal digits), and the likeness of the fingerprint to the
    edited text's and to the next document's. NULL counts as an empty text.
    Rows without an id come before all others; of rows with the same id, any
    may come first. Extra columns don't matter.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found, order = with_next_text(rows)
    found = with_fingerprint(found, F.col("text"), "print").withColumn("own", hashes("print"))
    found = found.withColumn("next_own", F.lead("own").over(order)).where(~F.col("copied")).withColumn("n_chars", F.char_length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring("next_text", F.lit(1), half))
    found = found.withColumn("edited", edited)
    found = with_fingerprint(found, F.col("edited"), "edited_print").withColumn("edited_own", hashes("edited_print"))
    digits = lambda c: F.array_join(F.transform(c, lambda x: F.lower(F.hex(x))), " ")
    return found.select(
        F.col("id").alias(id_col), "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digits("print").alias("fingerprint"), digits("edited_print").alias("edited_fingerprint"),
        likeness("own", "edited_own").alias("near_edited"), likeness("own", "next_own").alias("near_next"))
