"""Calendar days and ages, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(moment: str | Column) -> Column:
    """The UTC date of a timestamp."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def date_from_text(text: str | Column) -> Column:
    """The date that ``text`` is when written exactly YYYY-MM-DD; NULL for other text and for days that don't exist."""
    text = F.col(text) if isinstance(text, str) else text
    written = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.length(text) == 10)
    return F.when(written, text.try_cast("date"))


def full_years(since: Column, until: Column) -> Column:
    """Birthdays from ``since`` up to and including ``until``; one on 29 February is on 1 March in other years."""
    def in_year(day: Column) -> Column:
        return F.month(day) * 100 + F.day(day)

    return (F.year(until) - F.year(since) - (in_year(until) < in_year(since)).cast("int")).cast("long")
