"""Strict, zone-free parsing of the date and time texts the inputs carry.

Parsing goes through a full-match regular expression and
``try_make_timestamp_ntz`` instead of a datetime pattern: the result is a
wall-clock value with no time zone involved, impossible dates or times give
null, and the job never fails on bad text, whatever the session's ANSI or
parser-policy settings are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Invoice export time text: month/day/year hour:minute, 24-hour clock.
# Month, day and hour take 1 or 2 digits, the year 4 and the minute 2.
INVOICE_TS_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"

# ISO calendar date text: four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _part(col: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(col, pattern, group).cast("int")


def parse_invoice_ts(col: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text to ``timestamp_ntz``; anything else gives null.

    One full-match test validates the shape; the fields then come from a
    single split on the three separators.
    """
    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, "[/ :]", -1)

    def field(i: int) -> Column:
        return F.get(parts, i).cast("int")

    return F.when(
        c.rlike(INVOICE_TS_PATTERN),
        F.try_make_timestamp_ntz(field(2), field(0), field(1), field(3), field(4), F.lit(0)),
    )


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text naming a real date to ``date``; anything else gives null."""
    c = F.col(col) if isinstance(col, str) else col
    p = ISO_DATE_PATTERN
    ts = F.try_make_timestamp_ntz(_part(c, p, 1), _part(c, p, 2), _part(c, p, 3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(p), F.to_date(ts))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days ``end - start`` of two dates; null if either is null."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.datediff(e, s)


def month_start(date_col: Column | str) -> Column:
    """First day of the calendar month of a date."""
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.trunc(c, "month")
