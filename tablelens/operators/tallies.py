"""Compute hundreds of aggregates in one scan, without exploding each row once per aggregate it contributes to.

This handles single-step ladders, i.e. aggregation specs with at most an equality filter. A spec
``(ladder, equated, key, group_column, counted, measured)`` selects the rows whose column ``equated`` equals ``key``,
or all rows. Each task aggregates one bounded chunk of rows at a time, column by column, and Spark merges the
partial aggregates by ladder and group.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.functions.columns import (
    format_value,
    column,
    column_types,
    finite,
    is_number_like,
    nan_as_null,
    number,
)
from tablelens.operators.joins import get_broadcast_threshold
from tablelens.operators.sorted_runs import pack_runs, compute_run_quartiles
from tablelens.workspace import materialize, ship_package

CHUNK_BYTES = 24 << 20
CHUNK_ROWS = 1 << 18

_COLUMN_ROLES = ("equated", "group_column", "counted", "measured")
_SERIES_KEYS = ("ladder", "group_value")
# Specs are broadcast and split across scans to fit the session's broadcast threshold. This is the minimum per-scan budget.
_FEWEST_SCAN_BYTES = 1 << 20
_BYTES_PER_SWEEP = 32
_MOMENTS_SCHEMA = "rows long, present long, numbers long, total double, squares double, min_value double, max_value double"


def tallied_moments(table: DataFrame, ladders: DataFrame) -> DataFrame:
    """Compute the same statistics as ``running_moments`` for each non-empty ``ladder`` and ``group_value``."""
    numeric_count = F.col("numbers")
    chunk_mean = F.try_divide("total", "numbers")
    mean = F.try_divide(F.sum("total"), F.sum(numeric_count))
    # Sum of numeric_count * (chunk_mean - mean)**2. Uses covariances, as raw squares risk catastrophic cancellation.
    between_chunk_ss = F.abs(
        F.count("total")
        * (
            F.covar_pop("total", chunk_mean)
            - mean * F.covar_pop(numeric_count, chunk_mean)
        )
    )
    partials = _compute_partial_aggregates(
        table, ladders, _RowChunk.moments, _MOMENTS_SCHEMA
    )
    return partials.groupBy(*_SERIES_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("rows", "present", "total")),
        (F.sum("rows") - F.sum("present")).alias("missing"),
        mean.alias("mean"),
        F.sqrt(
            F.try_divide(F.sum("squares") + between_chunk_ss, F.sum(numeric_count) - 1)
        ).alias("std"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def tallied_quartiles(table: DataFrame, ladders: DataFrame) -> DataFrame:
    """Compute the exact ``QUARTILES`` for each non-empty ``ladder`` and ``group_value``."""
    return compute_run_quartiles(
        materialize(
            _compute_partial_aggregates(table, ladders, _RowChunk.runs, "run binary")
        ),
        _SERIES_KEYS,
    )


class _RowChunk:
    """A chunk of ``_cells`` rows. Aggregation methods group the selected ``rows`` by ``group_ids``, one result per group."""

    def __init__(self, cells: pa.Table):
        self.cells = cells.combine_chunks()
        self._coded = {}

    def column(self, role: str, name: str | None) -> pa.Array:
        if name is None:
            return pa.nulls(
                len(self.cells), pa.float64() if role == "measured" else pa.string()
            )
        return self.cells[_role_column_name(role, name)].chunk(0)

    def coded(self, role: str, name: str | None) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode a column: return its distinct values (ascending, nulls last) and each row's index into them."""
        if (role, name) not in self._coded:
            encoded = self.column(role, name).dictionary_encode("encode")
            order = pc.sort_indices(encoded.dictionary).to_numpy()
            codes = order.argsort().astype(np.int32)[encoded.indices.to_numpy()]
            self._coded[role, name] = encoded.dictionary.take(order), codes
        return self._coded[role, name]

    def moments(
        self,
        roles: dict,
        rows: np.ndarray | slice,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> dict:
        row_counts = np.bincount(group_ids, minlength=num_groups)
        non_null_counts, numeric_counts, stats = (
            np.zeros_like(row_counts),
            np.zeros_like(row_counts),
            np.zeros((4, num_groups)),
        )
        if roles["counted"] is not None:
            is_present = self.column("counted", roles["counted"]).to_numpy(
                zero_copy_only=False
            )
            non_null_counts = np.bincount(
                group_ids[is_present[rows]], minlength=num_groups
            )
        if roles["measured"] is not None:
            dictionary, codes = self.coded("measured", roles["measured"])
            values = dictionary.to_numpy(zero_copy_only=False).take(codes[rows])
            if dictionary.null_count:
                is_number = ~np.isnan(values)
                values = values[is_number]
                group_ids = group_ids[is_number]
            numeric_counts, sums = np.bincount(
                group_ids, minlength=num_groups
            ), np.bincount(group_ids, values, num_groups)
            deviations = values - (sums / np.maximum(numeric_counts, 1))[group_ids]
            stats[:2], stats[2], stats[3] = (
                (sums, np.bincount(group_ids, deviations**2, num_groups)),
                np.inf,
                -np.inf,
            )
            np.minimum.at(stats[2], group_ids, values)
            np.maximum.at(stats[3], group_ids, values)
        named_stats = zip(("total", "squares", "min_value", "max_value"), stats)
        counts = {
            "rows": row_counts,
            "present": non_null_counts,
            "numbers": numeric_counts,
        }
        return counts | {
            name: pa.array(stat, mask=numeric_counts == 0) for name, stat in named_stats
        }

    def runs(
        self,
        roles: dict,
        rows: np.ndarray | slice,
        group_ids: np.ndarray,
        num_groups: int,
    ) -> dict:
        dictionary, codes = self.coded("measured", roles["measured"])
        pairs = (group_ids * len(dictionary) + codes[rows]).astype(
            np.int32 if num_groups * len(dictionary) < 1 << 31 else "i8"
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        group_ids, codes = np.divmod(pairs, len(dictionary))
        values = dictionary.to_numpy(zero_copy_only=False)[codes]
        is_number = ~np.isnan(values)
        end_offsets = np.bincount(group_ids[is_number], minlength=num_groups).cumsum()
        return {"run": pack_runs(values[is_number], counts[is_number], end_offsets)}


def _compute_partial_aggregates(
    table: DataFrame, ladders: DataFrame, agg_func: Callable[..., dict], schema: str
) -> DataFrame:
    """Apply ``agg_func`` to every chunk, returning one row per ladder and group that has rows in that chunk."""
    spark, ladders = (
        table.sparkSession,
        ladders.select("ladder", "key", *_COLUMN_ROLES).distinct(),
    )
    ship_package(spark)
    [estimated_bytes] = ladders.agg(
        F.sum(F.zeroifnull(F.octet_length("key")) + _BYTES_PER_SWEEP)
    ).first()
    num_scans = (estimated_bytes or 0) // max(
        get_broadcast_threshold(spark), _FEWEST_SCAN_BYTES
    ) + 1

    def build_scan(scan_index: int) -> DataFrame:
        scan_ladders = ladders.filter(
            F.pmod("ladder", F.lit(num_scans)) == scan_index
        ).groupBy(*_COLUMN_ROLES)
        specs = scan_ladders.agg(
            F.collect_list(F.struct("key", "ladder")).alias("ladders")
        ).toArrow()
        broadcast_specs = spark.sparkContext.broadcast(
            specs.sort_by([(role, "ascending") for role in _COLUMN_ROLES])
        )

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in _iter_chunks(batches):
                yield from _aggregate_chunk(chunk, broadcast_specs.value, agg_func)
                del chunk

        return _cells(table, specs).mapInArrow(
            aggregate_partition, f"ladder long, group_value string, {schema}"
        )

    return reduce(DataFrame.union, map(build_scan, range(num_scans)))


def _cells(table: DataFrame, specs: pa.Table) -> DataFrame:
    """Select the columns that the specs reference, converted as each role requires."""
    types = column_types(table)

    def normalize_key(name: str) -> Column:
        """Normalize a column for equality comparison. Adding zero converts -0.0 to 0.0."""
        is_number = is_number_like(types[name])
        return (
            nan_as_null(number(name), DoubleType()) + 0.0
            if is_number
            else column(name).cast("string")
        )

    converters: dict[str, Callable[[str], Column]] = {
        "equated": normalize_key,
        "group_column": lambda name: format_value(column(name), types[name]),
        "counted": lambda name: nan_as_null(column(name), types[name]).isNotNull(),
        "measured": finite,
    }
    used_columns = (
        (role, name)
        for role in _COLUMN_ROLES
        for name in specs[role].unique().drop_null().to_pylist()
    )
    return table.select(
        F.lit(True),
        *(
            converters[role](name).alias(_role_column_name(role, name))
            for role, name in used_columns
        ),
    )


def _role_column_name(role: str, name: str) -> str:
    return f"{role}_{name.encode().hex()}"


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_RowChunk]:
    def read_next_chunk() -> list[pa.RecordBatch]:
        buffer, num_rows, num_bytes = [], 0, 0
        while (
            num_rows < CHUNK_ROWS
            and num_bytes < CHUNK_BYTES
            and (batch := next(non_empty_batches, None)) is not None
        ):
            buffer.append(batch)
            num_rows = num_rows + len(batch)
            num_bytes = num_bytes + batch.nbytes
        return buffer

    non_empty_batches = filter(len, batches)
    return map(_RowChunk, map(pa.Table.from_batches, iter(read_next_chunk, [])))


def _aggregate_chunk(
    chunk: _RowChunk, specs: pa.Table, agg_func: Callable[..., dict]
) -> Iterator[pa.RecordBatch]:
    """Aggregate one chunk. Specs with the same filter and group columns reuse its distinct (key, group) pairs."""
    spec_rows = zip(specs.select(_COLUMN_ROLES).to_pylist(), specs["ladders"])
    for (filter_column, group_column), spec_group in groupby(
        spec_rows, lambda spec: (spec[0]["equated"], spec[0]["group_column"])
    ):
        (keys, key_codes), (labels, label_codes) = chunk.coded(
            "equated", filter_column
        ), chunk.coded("group_column", group_column)
        pairs = pa.array(
            key_codes.astype(np.int64) * len(labels) + label_codes
        ).dictionary_encode()
        pair_keys, pair_labels = np.divmod(pairs.dictionary.to_numpy(), len(labels))
        row_pairs = pairs.indices.to_numpy().astype(np.int64)
        for roles, ladders in spec_group:
            requested_keys, ladder_ids = ladders.values.flatten()
            ladder_indices = (
                pc.index_in(keys, requested_keys.cast(keys.type))
                .fill_null(-1)
                .to_numpy()[pair_keys]
            )
            is_requested = ladder_indices >= 0
            if not is_requested.any():
                continue
            rows, group_ids = slice(None), row_pairs
            if not is_requested.all():
                rows = np.flatnonzero(is_requested[row_pairs])
                group_ids = (is_requested.cumsum() - 1)[row_pairs[rows]]
            series_keys = {
                "ladder": ladder_ids.take(ladder_indices[is_requested]),
                "group_value": labels.take(pair_labels[is_requested]),
            }
            yield pa.record_batch(
                series_keys
                | agg_func(chunk, roles, rows, group_ids, int(is_requested.sum()))
            )
