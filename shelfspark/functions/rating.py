"""Rating words to numbers.

The publishing job maps the words 'One' to 'Four' to 1..4 and everything
else (NULL, 'Five', lower-case words, 'Zero', any other text) to 5, with an
exact, case-sensitive comparison. The strict form maps exactly 'One' to
'Five' to 1..5 and anything else to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five rating words in order, as the shop's markup spells them.
RATING_WORDS = ["One", "Two", "Three", "Four", "Five"]


def stars_to_number(stars: Column | str) -> Column:
    """Published rating number: 'One'..'Four' -> 1..4, anything else -> 5."""
    c = F.col(stars) if isinstance(stars, str) else stars
    return (F.when(c == "One", 1).when(c == "Two", 2).when(c == "Three", 3)
            .when(c == "Four", 4).otherwise(5).cast("int"))


def stars_strict(stars: Column | str) -> Column:
    """Strict rating number: 'One'..'Five' -> 1..5, anything else -> NULL."""
    c = F.col(stars) if isinstance(stars, str) else stars
    expr = F.lit(None).cast("int")
    for number, word in reversed(list(enumerate(RATING_WORDS, start=1))):
        expr = F.when(c == word, F.lit(number)).otherwise(expr)
    return expr.cast("int")
