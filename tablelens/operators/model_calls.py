"""Batch model inference with per-row error handling, so that one bad row doesn't fail the job."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.models.interfaces import Loader, cache_per_worker
from tablelens.operators.batches import slice_batches
from tablelens.workspace import ship_package

BATCH_SIZE = 32


def call_model[Model](
    df: DataFrame,
    load_model: Loader[Model],
    predict_fn: Callable[..., Sequence[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    consumed: Sequence[str] = (),
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run a model on ``df``, append the ``output_ddl`` columns and ``error``, and drop the ``consumed`` columns.

    ``predict_fn`` takes the model and one list per input column, and returns one tuple per row. A failure
    to load the model fails the job, since it is not a row-level error. Spark reruns inference for every
    action on the result, so materialize it.
    """
    ship_package(df.sparkSession)
    load_model = cache_per_worker(load_model)
    output_schema = StructType.fromDDL(f"{output_ddl}, error string")
    arrow_schema = to_arrow_schema(output_schema)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = []
            for input_rows in batched(
                zip(*(batch[name].to_pylist() for name in input_cols)), batch_size
            ):
                results += call_with_row_fallback(
                    load_model(), predict_fn, input_rows, len(output_schema) - 1
                )
            batch = batch.drop_columns(list(consumed))
            for index, field in enumerate(arrow_schema):
                batch = batch.append_column(
                    field, pa.array([result[index] for result in results], field.type)
                )
            yield batch

    return df.mapInArrow(
        predict_partition, StructType([*df.drop(*consumed).schema, *output_schema])
    )


def call_with_row_fallback(
    model: object,
    predict_fn: Callable[..., Sequence[tuple]],
    rows: Sequence[tuple],
    num_outputs: int,
) -> list[tuple]:
    """Return ``num_outputs`` values and an error message (or None) per row. A failed batch is retried row by row."""
    try:
        results = predict_fn(model, *map(list, zip(*rows)))
        return [(*result, None) for result, _ in zip(results, rows, strict=True)]
    except Exception as error:
        if len(rows) == 1:
            return [(*[None] * num_outputs, f"{type(error).__name__}: {error}")]
    return [
        result
        for row in rows
        for result in call_with_row_fallback(model, predict_fn, [row], num_outputs)
    ]
