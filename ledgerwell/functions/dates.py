"""Strict parsing of date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_FORMAT = "yyyy-MM-dd"


def strict_date(text: Column | str, name: str | None = None, date_format: str = ISO_FORMAT) -> Column:
    """Parse ``YYYY-MM-DD`` text, or text in another ``date_format``, into a date.

    Null and ``''`` give null. Any other text that is not a valid date written
    that way makes the query fail, so bad input is never silently turned into
    nulls.
    """
    label = name or (text if isinstance(text, str) else "date")
    text = F.col(text) if isinstance(text, str) else text
    # try_to_date gives null for a day outside the calendar whatever the ANSI setting.
    if date_format == ISO_FORMAT:
        parsed = F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, ISO_FORMAT))
    else:
        day = F.try_to_date(text, date_format)
        parsed = F.when(F.date_format(day, date_format) == text, day)
    failure = F.raise_error(F.concat(F.lit(f"malformed {label}: '"), text, F.lit("'"))).cast("date")
    return F.when(text != F.lit(""), F.coalesce(parsed, failure))


def iso_date(text: Column | str, name: str | None = None) -> Column:
    """Parse ``YYYY-MM-DD`` text into a date as ``strict_date`` does."""
    return strict_date(text, name)


DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"


def day_first_date(text: Column | str) -> Column:
    """Parse ``DD-MM-YYYY`` text into a date; null for null, ``''`` and any
    other text, which ``is_no_day_first_date`` tells apart."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "dd-MM-yyyy"))


def is_no_day_first_date(text: Column | str) -> Column:
    """True for text that is neither empty nor a calendar date ``DD-MM-YYYY``."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != F.lit("")) & day_first_date(text).isNull()
