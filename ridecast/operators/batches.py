"""Splitting a backlog into batches."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(df: DataFrame, order: str, count: int) -> Iterator[DataFrame]:
    """Split rows into consecutive batches of roughly equal size by a non-null numeric column."""
    boundaries = df.approxQuantile(
        order, [n / count for n in range(1, count)], relativeError=0.01
    )
    for lower, upper in pairwise([-math.inf, *boundaries, math.inf]):
        yield df.where((F.col(order) > lower) & (F.col(order) <= upper))
