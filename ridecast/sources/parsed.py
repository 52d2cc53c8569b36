"""Results of parsing untrusted input: accepted records, and rejected records with reasons."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.storage.outputs import write_table
from ridecast.storage.workspace import materialize


@dataclass(frozen=True)
class ParsedRecords:
    """Typed records with a rejection ``reason`` column that is null for valid records.

    A file or response without records still has one row, with a null ``position``, so that it
    can be audited and rejected as a whole.
    """

    rows: DataFrame
    values: tuple[str, ...]
    origin: tuple[str, ...] = ("file_id", "path")
    position: str = "record_no"

    @property
    def accepted(self) -> DataFrame:
        valid_df = self.rows.where(f"reason IS NULL AND {self.position} IS NOT NULL")
        return valid_df.select(*self.origin, self.position, *self.values)

    @property
    def rejected(self) -> DataFrame:
        invalid_df = self.rows.where("reason IS NOT NULL")
        return invalid_df.select(*self.origin, self.position, "reason", "raw")

    def distinct(self) -> ParsedRecords:
        """Deduplicate rows so that an input saved twice is counted once."""
        return replace(self, rows=self.rows.distinct())

    def materialized(self, reader_session: SparkSession | None = None) -> ParsedRecords:
        """Materialize the rows to avoid reparsing, keeping raw text only for rejected records."""
        rows = self.rows.withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)"))
        columns = (*self.origin, self.position, *self.values, "reason", "raw")
        return replace(self, rows=materialize(rows.select(*columns), reader_session))

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected records to ``path`` and return the accepted ones."""
        parsed = self.materialized()
        write_table(parsed.rejected, path)
        return parsed.accepted


def convert_columns(
    records: DataFrame, conversions: Mapping[str, tuple[Column, str]]
) -> DataFrame:
    """Convert string columns using a mapping of column -> (typed expression, rejection reason).

    A record not already rejected gets the reason of the first non-null column that fails to convert.
    """
    typed_df = records.withColumns(
        {f"typed_{name}": conversion[0] for name, conversion in conversions.items()}
    )
    when_clauses = " ".join(
        f"WHEN {name} IS NOT NULL AND typed_{name} IS NULL THEN '{reason}'"
        for name, (_, reason) in conversions.items()
    )
    return (
        typed_df.withColumn(
            "reason", F.expr(f"coalesce(reason, CASE {when_clauses} END)")
        )
        .drop(*conversions)
        .withColumnsRenamed({f"typed_{name}": name for name in conversions})
    )
