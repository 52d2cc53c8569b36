"""Shared document columns and the join key that maps operator results back to input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Non-null composite key. Identifies a document even if its id is null or shared with another text.
DOCUMENT_KEY = ["doc", "variant"]


def document_text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which sort by id. Null ids get a surrogate >= 2**62."""
    surrogate_id = F.shiftrightunsigned(F.xxhash64(document_text()), 2) + 2**62
    return [
        F.coalesce(document_id(), surrogate_id).alias("doc"),
        F.hash(document_text()).alias("variant"),
    ]


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_id(), document_text())


def select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(*document_key(), document_text())


def select_key_and_row(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), F.struct("*").alias("row"))
