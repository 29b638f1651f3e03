"""Number of unigram tokens of whole texts, without the tokens themselves.

The best way to cut a word into pieces follows from the best ways to cut its
prefixes. New words are therefore taken as a trie, in the order of a walk
through it: the scores of a prefix that words share are computed once, and
each word's end keeps its number of tokens. Texts then add up those numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shelfspark.llm.text_arrays import text_slices

#: Marks the start of a word in the vocabulary.
WORD_START = "▁"
#: Score of one byte of a character that no piece covers, in millionths.
BYTE_SCORE = -20_000_000
#: Words whose counts a task keeps before it starts a new table.
MAX_WORDS = 500_000


def piece_scores(model_file: str) -> dict[str, int]:
    """The pieces of a sentencepiece vocabulary with their log probabilities in
    millionths. The vocabulary is ordered by frequency, so a piece's share
    follows from its rank by Zipf's law."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {p: round(-1e6 * log(rank * total)) for rank, p in enumerate(pieces, 1)}


def count_words(words: list[str], scores: dict[str, int], longest: int) -> Iterator[tuple[str, int]]:
    """Each word with the number of tokens of its best cut; of equally good
    cuts, the one with fewer tokens counts.

    ``best`` holds the score and minus the number of tokens for every prefix on
    the path from the trie's root to the present word.
    """
    best, before, get = [(0, 0)], "", scores.get
    for word in sorted(words):
        del best[len(commonprefix((before, word))) + 1:]
        for end in range(len(best), len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = best[end - 1]
            top = (score + size * BYTE_SCORE, tokens - size)
            for start in range(max(0, end - longest), end):
                piece = get(word[start:end])
                if piece is not None:
                    score, tokens = best[start]
                    if (found := (score + piece, tokens - 1)) > top:
                        top = found
            best.append(top)
        yield word, -best[-1][1]
        before = word


def add_token_counts(df: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` of every whole text.

    Words are parted by white space. NULL, empty and blank texts have neither
    words nor tokens. Columns of those names are replaced.
    """
    scores = piece_scores(model_file)
    shared = df.sparkSession.sparkContext.broadcast((scores, max(map(len, scores))))  # a vocabulary

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for texts in batches:
            words, tokens = [], []
            for a, b in text_slices(texts, 1 << 20):
                parts = [(t or "").split() for t in texts.slice(a, b - a).to_pylist()]
                if len(known) > MAX_WORDS:
                    known.clear()
                new = set().union(*parts).difference(known)
                known.update((w[1:], n) for w, n in count_words([WORD_START + w for w in new], *shared.value))
                words += map(len, parts)
                tokens += [sum(map(known.__getitem__, p)) for p in parts]
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["n_words", "n_tokens"])

    kept = [F.col(c) for c in df.columns if c not in ("n_words", "n_tokens")]
    return df.withColumn("_counts", count(F.col(text_col))).select(*kept, "_counts.*")
