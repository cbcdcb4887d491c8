"""Date and time expressions.

Sessions and conversions carry a date text and a time text with no zone. A
row's time is ``date + ' ' + time`` read as an ISO timestamp, fraction allowed,
cut to the whole second; anything else (null, ``n/a``, ``25:10:00``,
``2026/02/02``, an empty time) gives no time and the row joins no journey.

Spark's own string casts are lenient (``7:5`` or a bare date parse), so the
text is first checked against the ISO shape, then cast with ``try_cast`` to a
zone-less timestamp, which rejects impossible dates and times.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2}(\.\d+)?)?$"


def joined_timestamp_text(date_col: str, time_col: str) -> Column:
    """``date + ' ' + time``; null when either part is null."""
    return F.concat(F.col(date_col), F.lit(" "), F.col(time_col))


def event_time(date_col: str, time_col: str) -> Column:
    """Parsed time of a row, whole seconds, ``TIMESTAMP_NTZ``; null when unreadable."""
    text = joined_timestamp_text(date_col, time_col)
    whole = F.regexp_replace(text, r"\.\d+$", "")
    return F.when(text.rlike(_ISO_TIMESTAMP), whole.try_cast("timestamp_ntz"))


def iso_date(c: str | Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date; null when missing or malformed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_ISO_DATE), col.try_cast("date"))


def parse_bound(value: str | _dt.date | None, name: str = "bound") -> _dt.date | None:
    """A date-range bound: ``None`` or ``''`` means no bound; else an ISO date.

    A malformed bound raises before anything is read or written.
    """
    if value is None or value == "":
        return None
    if isinstance(value, _dt.date):
        return value
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", value):
        raise ValueError(f"{name} must be an ISO date YYYY-MM-DD, got {value!r}")
    try:
        return _dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a valid date: {value!r}") from exc


def date_in_range(date_text: str, start: _dt.date | None, end: _dt.date | None) -> Column:
    """Keep rows whose date text is a valid ISO date within ``[start, end]``.

    The extra comparisons on the raw text are equivalent for ISO dates and let
    the predicate reach the Parquet scan as a pushed filter.
    """
    cond = F.lit(True)
    raw = F.col(date_text)
    day = iso_date(date_text)
    if start is not None:
        cond = cond & (raw >= F.lit(start.isoformat())) & (day >= F.lit(start))
    if end is not None:
        cond = cond & (raw <= F.lit(end.isoformat())) & (day <= F.lit(end))
    return cond
