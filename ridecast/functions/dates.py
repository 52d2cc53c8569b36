"""Calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_parts(date: Column | str = "date") -> dict[str, Column]:
    """Return the calendar features of a date, keyed by column name. Monday is day 0."""
    return {
        "day_of_week": F.weekday(date),
        "month": F.month(date),
        "year": F.year(date),
    }


def format_year_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``, or return ``undated`` if it is null."""
    return F.coalesce(F.date_format(date, "yyyy-MM"), F.lit("undated"))


def days_in_range(start: Column | str, end: Column | str) -> Column:
    """Count the days in an inclusive range, returning 0 if it is reversed or a bound is null."""
    return F.greatest(F.datediff(end, start) + 1, F.lit(0))
