"""String and array column expressions for operators that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_all_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def map_sliding_windows(
    items: Column, width: int, combine: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``combine(window, start)`` to each ``width``-item window of a ``let``-bound array."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, start: combine(
            [first, *(items[start + i] for i in range(1, width))], start
        ),
    )
