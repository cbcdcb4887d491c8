"""Text expressions.

Raw ids and channel names arrive padded with spaces, tabs or other Unicode
white space. Journeys strip them; reports keep the raw text (so a padded
channel forms its own report row and a padded session id misses its credit).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space as Python's str.strip sees it: Unicode White_Space plus the
# four information separators U+001C..U+001F. (?U) makes Java's \s Unicode-aware.
_WS = r"[\s\x1c-\x1f]"
_OUTER_WS = rf"(?U)^{_WS}+|{_WS}+$"
_HAS_OUTER_WS = rf"(?U)^{_WS}|{_WS}$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _OUTER_WS, "")


def has_outer_ws(c: Column | str) -> Column:
    """True when the text starts or ends with white space; null for null."""
    return (F.col(c) if isinstance(c, str) else c).rlike(_HAS_OUTER_WS)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form, for the few distinct names it is applied to."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def channel_normal_form(c: Column | str) -> Column:
    """NFC, then outer white space removed, then lower case."""
    return F.lower(strip_ws(nfc(F.col(c) if isinstance(c, str) else c)))
