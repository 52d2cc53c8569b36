"""Run model computations as grouped Arrow UDFs on Spark groups of bounded size.

``func`` takes a group's ``Examples`` and returns the columns declared in ``output_fields``, or None
to emit no rows. The result also includes the group key, elapsed ``seconds`` and an ``error``. If a
group's computation fails, it emits a single error row without affecting other groups. Any
``seconds`` or ``error`` recorded in a fit's settings by an earlier step is propagated.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridecast.columns import PASSAGES, ROW_ORDER, FeatureSet
from ridecast.models.examples import Examples, fit_encoder
from ridecast.models.fits import ROW_HASH, EncodedFits, Fits

ExamplesFn = Callable[[Examples], Mapping[str, Iterable] | None]
CogroupFn = Callable[[Examples, pa.Table], Mapping[str, Iterable] | None]
TableFn = Callable[[pa.Table, Mapping[str, Any]], Mapping[str, Iterable] | None]

# Errors that a single fit's data can cause. Any other exception is a job-level fault and is fatal.
FIT_ERRORS = (ArithmeticError, MemoryError, ValueError)

_SORT_KEYS = [(name, "ascending") for name in ("is_holdout", *ROW_ORDER)]


def apply_per_small_fit(
    fits: Fits,
    func: ExamplesFn,
    output_fields: str,
    slow: bool = False,
    min_rows_per_task: int = 1,
) -> DataFrame:
    """Apply ``func`` to all rows of each small fit, fitting its encoder in the same task.

    Set ``slow`` if ``func`` takes about a second or more per fit. This spreads the fits across
    many tasks, provided each gets ``min_rows_per_task`` rows to justify its startup overhead.
    """
    key = fits.key
    features = fits.features
    min_train_rows = fits.min_train_rows
    source_df, split_fn = fits.overlap or (fits.small, None)
    group_key = key[:-1] if split_fn else key
    shared_cols = (*group_key, *fits.settings)
    schema = _build_result_schema(fits.small, key, output_fields)
    arrow_schema = to_arrow_schema(schema)

    def run_fit(table_fn: TableFn, group: pa.Table, **extra_keys: int) -> pa.Table:
        training = group.filter(pc.invert(group["is_holdout"]))
        if len(training) < min_train_rows:
            return arrow_schema.empty_table()
        fit = fit_encoder(training, features) | {
            name: group[name][0].as_py() for name in shared_cols
        }
        return _run_capturing_errors(
            table_fn, group, fit | extra_keys, key, arrow_schema
        )

    def apply_presorted(
        group: pa.Table, fit: Mapping[str, Any]
    ) -> Mapping[str, Iterable] | None:
        return func(Examples(group, fit))

    def process_group(group: pa.Table) -> pa.Table:
        if split_fn is None:
            return run_fit(_as_table_fn(func), group)
        splits = enumerate(
            split_fn(group.drop_columns("is_holdout").sort_by(_SORT_KEYS[1:])), start=1
        )
        results = (
            run_fit(
                apply_presorted,
                _concat_with_holdout_flag(*split),
                **{key[-1]: split_id},
            )
            for split_id, split in splits
        )
        return pa.concat_tables([arrow_schema.empty_table(), *results]).combine_chunks()

    partitioned_df = _repartition_fits(
        _select_task_columns(source_df, shared_cols, features),
        fits,
        group_key,
        slow,
        min_rows_per_task,
    )
    return (
        _with_row_hash(partitioned_df)
        .groupBy(*group_key)
        .applyInArrow(process_group, schema)
    )


def _concat_with_holdout_flag(training: pa.Table, holdout: pa.Table) -> pa.Table:
    is_holdout = pa.chunked_array(
        [pa.repeat(False, len(training)), pa.repeat(True, len(holdout))]
    )
    combined = pa.concat_tables([training, holdout])
    return combined.append_column("is_holdout", is_holdout).combine_chunks()


def _repartition_fits(
    df: DataFrame, fits: Fits, key: Sequence[str], slow: bool, min_rows_per_task: int
) -> DataFrame:
    if slow:
        # Hash partitioning would skew fits onto a few cores. Balanced ranges justify the sampling.
        return df.repartitionByRange(fits.short_tasks(min_rows_per_task), *key)
    if fits.keeps_all_cores_busy and fits.overlap is None:
        # Let Spark size the partitions; no extra shuffle is needed after a join on the station.
        return df
    return df.repartition(fits.tasks(), *key)


def apply_per_part(
    parts: EncodedFits, func: ExamplesFn, output_fields: str
) -> DataFrame:
    """Apply ``func`` to each part (shard or tile) of the large fits."""
    df = _with_row_hash(_select_task_columns(parts.rows, parts.key, parts.features))
    return apply_per_group(
        df, parts.encoders, parts.key, _as_table_fn(func), output_fields
    )


def apply_per_part_cogrouped(
    parts: EncodedFits, side_df: DataFrame, func: CogroupFn, output_fields: str
) -> DataFrame:
    """Like ``apply_per_part``, but also pass the matching ``side_df`` rows as an Arrow table."""
    key = parts.key
    df = _with_row_hash(_select_task_columns(parts.rows, parts.key, parts.features))
    encoders_df = parts.encoders.withColumn("is_encoder", F.lit(True))
    metadata_df = encoders_df.unionByName(side_df, allowMissingColumns=True)
    schema = _build_result_schema(df, key, output_fields)
    encoder_cols = parts.encoders.columns
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table, metadata: pa.Table) -> pa.Table:
        if not len(group) or not len(metadata):
            return arrow_schema.empty_table()
        (fit,) = (
            metadata.filter(metadata["is_encoder"]).select(encoder_cols).to_pylist()
        )
        side_rows = metadata.filter(metadata["is_encoder"].is_null())
        return _run_capturing_errors(
            _as_table_fn(lambda part: func(part, side_rows)),
            group,
            fit,
            key,
            arrow_schema,
        )

    return (
        df.groupBy(*key)
        .cogroup(metadata_df.groupBy(*key))
        .applyInArrow(process_group, schema)
    )


def apply_per_group(
    df: DataFrame,
    metadata_df: DataFrame | None,
    key: Sequence[str],
    func: TableFn,
    output_fields: str,
) -> DataFrame:
    """Apply ``func`` to each group and its metadata row (its first row if no ``metadata_df``)."""
    schema = _build_result_schema(df, key, output_fields)
    arrow_schema = to_arrow_schema(schema)

    def process_group(group: pa.Table, metadata: pa.Table) -> pa.Table:
        if not len(group) or not len(metadata):
            return arrow_schema.empty_table()
        return _run_capturing_errors(
            func, group, metadata.slice(0, 1).to_pylist()[0], key, arrow_schema
        )

    if metadata_df is None:
        return df.groupBy(*key).applyInArrow(
            lambda group: process_group(group, group), schema
        )
    return (
        df.groupBy(*key)
        .cogroup(metadata_df.groupBy(*key))
        .applyInArrow(process_group, schema)
    )


def encoder_fields(fits: Fits) -> dict[str, str]:
    """Map a stored model's encoder and seed column names to their DDL definitions."""
    input_types = dict(fits.small.dtypes)
    numeric_struct = (
        f"struct<{', '.join(f'{name}: double' for name in fits.features.numeric)}>"
    )
    vocabulary_fields = ", ".join(
        f"{name}: array<{input_types[name]}>" for name in fits.features.categorical
    )
    encoder_types = {
        "seed": "int",
        "train_rows": "bigint",
        "label_mean": "double",
        "label_deviation": "double",
        "means": numeric_struct,
        "deviations": numeric_struct,
        "vocabulary": f"struct<{vocabulary_fields}>",
        "length": "int",
    }
    return {
        name: f"{name} {dtype}"
        for name, dtype in encoder_types.items()
        if name not in fits.key
    }


def _as_table_fn(func: ExamplesFn) -> TableFn:
    return lambda group, fit: func(Examples(group.sort_by(_SORT_KEYS), fit))


def _with_row_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("row_hash", F.expr(ROW_HASH))


def _select_task_columns(
    df: DataFrame, shared_cols: Sequence[str], features: FeatureSet
) -> DataFrame:
    columns = (
        *shared_cols,
        *ROW_ORDER,
        "is_holdout",
        PASSAGES,
        *features.numeric,
        *features.categorical,
    )
    return df.selectExpr(*dict.fromkeys(columns))


def _build_result_schema(
    df: DataFrame, key: Sequence[str], output_fields: str
) -> StructType:
    value_schema = StructType.fromDDL(f"{output_fields}, seconds double, error string")
    return StructType([*(df.schema[name] for name in key), *value_schema])


def _run_capturing_errors(
    func: TableFn,
    group: pa.Table,
    fit: Mapping[str, Any],
    key: Sequence[str],
    schema: pa.Schema,
) -> pa.Table:
    start_time = time.perf_counter()
    error = fit.get("error")
    columns = dict.fromkeys(schema.names, [None])
    try:
        if error is None:
            columns = func(group, fit)
    except FIT_ERRORS as exc:
        error = repr(exc)
    if columns is None:
        return schema.empty_table()
    seconds = fit.get("seconds", 0.0) + time.perf_counter() - start_time
    constants = {
        **{name: fit[name] for name in key},
        "seconds": seconds,
        "error": error,
    }
    num_rows = len(next(iter(columns.values())))
    constant_columns = {
        name: pa.repeat(value, num_rows) for name, value in constants.items()
    }
    return pa.table({**columns, **constant_columns}, schema)


def value_or_raise(column: str) -> Column:
    """Select a UDF output column, failing the job if its group recorded an error."""
    return F.expr(f"IF(error IS NULL, {column}, raise_error(error)) AS {column}")


def sum_arrays(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Sum any number of equal-length arrays element-wise for each key."""
    return (
        df.select(*key, F.posexplode(column).alias("place", "value"))
        .groupBy(*key, "place")
        .agg(F.sum("value").alias("value"))
        .groupBy(*key)
        .agg(
            F.expr(f"sort_array(collect_list(struct(place, value))).value AS {column}")
        )
    )
