"""Parsing of the exchange's day-first wall-clock times.

Fill times are exported as India wall-clock text, day first, to the minute:
``dd-MM-yyyy HH:mm``, sometimes without zero padding (``9-1-2023 7:36``).  The
text is matched against a strict pattern and the parts are assembled with
``try_make_timestamp_ntz``, which yields null for impossible dates and times
(31 February, month 13, hour 25, minute 61).  No time zone is applied: the
result is a ``timestamp_ntz`` holding the wall-clock reading.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first time with optional zero padding: d-M-yyyy H:m.
DAY_FIRST_PATTERN = r"^(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})\z"
# The fully padded export layout: dd-MM-yyyy HH:mm.
PADDED_PATTERN = r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first_time(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of a ``d-M-yyyy H:m`` text, or null if invalid."""
    t = _col(text)
    matched = t.rlike(DAY_FIRST_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_FIRST_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(
        years=part(3),
        months=part(2),
        days=part(1),
        hours=part(4),
        mins=part(5),
        secs=F.lit(0),
    )
    return F.when(matched, ts)


def is_blank(text: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    t = _col(text)
    return t.isNull() | t.rlike(r"^\s*$")


def is_padded_time(text: Column | str) -> Column:
    """True when the text has the exact ``dd-MM-yyyy HH:mm`` layout."""
    return F.coalesce(_col(text).rlike(PADDED_PATTERN), F.lit(False))
