"""Text helpers shared by validation, profiling and title matching.

White space follows the Unicode White_Space property (space, tab, line
breaks, no-break space and the other Unicode spaces), not just ASCII space
as Spark's ``trim`` does.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Python code of this module runs inside tasks; ship it by value so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"
# A plain decimal number: optional sign, digits, optional '.' and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def is_blank(c: Column | str) -> Column:
    """True when the value is NULL or empty after trimming white space."""
    x = _col(c)
    return x.isNull() | (trim_ws(x) == "")


def is_empty_text(c: Column | str) -> Column:
    """True when the value is non-NULL and empty after trimming white space."""
    x = _col(c)
    return F.coalesce(x.isNotNull() & (trim_ws(x) == ""), F.lit(False))


def parse_plain_decimal(c: Column | str) -> Column:
    """Trimmed text read as a plain decimal number, else NULL.

    '12.50', '-3' and ' 12.50' parse; '£12.50', 'abc', '' and '1,250.00'
    give NULL.
    """
    t = trim_ws(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def code_points(c: Column | str) -> Column:
    """Length in Unicode code points (Spark counts characters that way)."""
    return F.char_length(_col(c))


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: Column | str) -> Column:
    """Unicode NFC form. ASCII values, which have no other, go to Python as NULL."""
    x = _col(c)
    return F.coalesce(_nfc(F.when(x.rlike(r"[^\x00-\x7F]"), x)), x)


def title_key(c: Column | str) -> Column:
    """Matching key of a title: NFC, lower-cased, trimmed, inner white space
    collapsed to one space. NULL when the key would be empty."""
    key = F.regexp_replace(trim_ws(F.lower(nfc(c))), _INNER_WS, " ")
    return F.when(key != "", key)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
