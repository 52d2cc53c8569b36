"""Train all large fits together by aggregating shard summaries, one Spark job per iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridecast.models.examples import Examples
from ridecast.models.fits import EncodedFits, replicate_per_shard
from ridecast.models.tasks import FIT_ERRORS, apply_per_part
from ridecast.storage.workspace import discard_materialized, materialize

SummarizeFn = Callable[[Examples], np.ndarray]
UpdateStateFn = Callable[[Mapping[str, Any], np.ndarray], Mapping[str, Any]]

_INITIAL_PROGRESS = {"done": "false", "seconds": "0D", "error": "CAST(NULL AS STRING)"}


def iterate_until_done(
    fits: EncodedFits,
    summarize: SummarizeFn,
    update_state: UpdateStateFn,
    num_tasks: int,
) -> DataFrame:
    """Iterate until every fit is ``done`` and return the encoders with their final state columns.

    Each iteration summarises every training shard using its fit's current state. ``update_state``
    takes that state and the summed summaries, and returns the column values to update. A failed
    fit stops and records its ``error`` while the others continue.
    """
    shards = fits.where("NOT is_holdout").in_shards(num_tasks)
    default_exprs = (
        f"{sql} AS {name}"
        for name, sql in _INITIAL_PROGRESS.items()
        if name not in fits.encoders.columns
    )
    state_df = materialize(fits.encoders.selectExpr("*", *default_exprs))
    # Cache the partitioned rows to avoid reshuffling them on every iteration.
    shards.rows.persist()
    try:
        while not (active_df := state_df.where("NOT done")).isEmpty():
            active_shards = replace(shards, encoders=replicate_per_shard(active_df))
            summaries_df = apply_per_part(
                active_shards,
                lambda shard: {"summary": [summarize(shard)]},
                "summary array<double>",
            )
            updated_df = _update_states(
                active_df, summaries_df.drop("shard"), fits.key, update_state
            )
            previous_df, state_df = state_df, materialize(
                state_df.where("done").unionByName(updated_df)
            )
            discard_materialized(previous_df)
    finally:
        shards.rows.unpersist()
    return state_df.drop("done")


def _update_states(
    state_df: DataFrame,
    summaries_df: DataFrame,
    key: tuple[str, ...],
    update_state: UpdateStateFn,
) -> DataFrame:
    def aggregate_and_update(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total, seconds, errors = 0.0, 0.0, []
        for batch in batches:
            if len(
                state_rows := batch.drop_columns("summary").filter(
                    batch["done"].is_valid()
                )
            ):
                (fit,), schema = state_rows.to_pylist(), state_rows.schema
            total = sum(
                (summary.values.to_numpy() for summary in batch["summary"].drop_null()),
                total,
            )
            seconds = max(seconds, *batch["seconds"].to_pylist())
            errors += batch["error"].drop_null().to_pylist()
        try:
            updates = (
                {"done": True, "error": min(errors)}
                if errors
                else update_state(fit, total)
            )
        except FIT_ERRORS as exc:
            updates = {"done": True, "error": repr(exc)}
        yield pa.RecordBatch.from_pylist(
            [{**fit, **updates, "seconds": seconds}], schema
        )

    combined_df = state_df.unionByName(summaries_df, allowMissingColumns=True)
    return combined_df.groupBy(*key).applyInArrow(aggregate_and_update, state_df.schema)
