"""Streaming, row-by-row processing of sorted groups, so that no group has to fit in memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.workspace import ship_package

ROWS_PER_SLICE = 512


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of consecutive rows with equal ``keys``. The caller must partition and sort ``df``.

    Output rows inherit the group keys that appear in ``schema``; any other missing fields are null.
    """
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_results(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for key_values, group in groupby(_iter_records(batches), itemgetter(*keys)):
            group_key = dict(zip(keys, key_values if len(keys) > 1 else [key_values]))
            yield from (group_key | result for result in func(group))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(iter_results(batches), ROWS_PER_SLICE):
            yield pa.RecordBatch.from_pylist(list(chunk), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def _iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from batch.slice(start, ROWS_PER_SLICE).to_pylist()
