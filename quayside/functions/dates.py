"""Lenient order-date parsing and calendar parts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A usable order date: ISO year-month-day, optionally followed by one space and a
# time of day, which is ignored.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove surrounding white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_order_date(c: Column | str, fmt: str | None = None) -> Column:
    """Parse date text leniently: NULL for anything that is not a real calendar day.

    Without ``fmt`` the text must be an ISO date (``YYYY-MM-DD``, optionally followed
    by `` HH:MM:SS``); surrounding blanks are ignored. With ``fmt`` the stripped text
    is parsed with that Spark datetime pattern. No input raises an error.
    """
    text = strip_blanks(c)
    if fmt is not None:
        return F.try_to_date(text, fmt)
    return F.when(text.rlike(ISO_DATE_TEXT), F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def month_of(c: Column | str) -> Column:
    """Calendar month 1-12 of a date, as a 64-bit integer."""
    return F.month(_col(c)).cast("bigint")


def year_of(c: Column | str) -> Column:
    """Calendar year of a date, as a 64-bit integer."""
    return F.year(_col(c)).cast("bigint")


def iso_date_text(c: Column | str) -> Column:
    """Render a date or timestamp as ``YYYY-MM-DD``."""
    return F.date_format(_col(c), "yyyy-MM-dd")
