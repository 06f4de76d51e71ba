"""Exact per-group quartiles from sorted *runs*: ascending distinct values and their counts, packed as bytes.

A small group's runs are merged in one task; a large group's stay distributed. Rounding its values down and up to a
few bins per run gives bounds on the true quartiles, and only the values within those bounds are then resolved exactly.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.batches import slice_batches
from tablelens.operators.joins import with_join_hint
from tablelens.operators.quantiles import (
    MAX_SORTED_VALUES,
    QUARTILES,
    summarize_counted_values,
)
from tablelens.workspace import materialize, ship_package, get_task_count

_RUN_ENTRY_DTYPE = np.dtype([("value", "<f8"), ("size", "<i4")])


def pack_runs(values: np.ndarray, counts: np.ndarray, run_ends: np.ndarray) -> pa.Array:
    """Pack values and their counts into binary runs, delimited by the exclusive end indices in ``run_ends``."""
    entries = np.empty(len(values), _RUN_ENTRY_DTYPE)
    entries["value"], entries["size"] = values, counts
    offsets = (np.append(0, run_ends) * _RUN_ENTRY_DTYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(run_ends),
        [None, pa.py_buffer(offsets), pa.py_buffer(entries.tobytes())],
    )


def compute_run_quartiles(
    runs: DataFrame, keys: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute ``QUARTILES`` per group from materialized ``(*keys, run)`` rows; null if all of its runs are empty."""
    ship_package(runs.sparkSession)
    runs = runs.select(F.struct(*keys).alias("series"), "run")
    entry_count = (
        (F.sum(F.octet_length("run")) / _RUN_ENTRY_DTYPE.itemsize)
        .cast("long")
        .alias("entries")
    )
    group_sizes = materialize(runs.groupBy("series").agg(entry_count))
    total_entries, max_entries = group_sizes.agg(
        F.zeroifnull(F.sum("entries")), F.zeroifnull(F.max("entries"))
    ).first()
    num_tasks = get_task_count(runs.sparkSession, total_entries, max_sorted)
    if max_entries <= max_sorted:
        return _quartiles_by_merging(runs, num_tasks).select("series.*", *QUARTILES)
    large_groups = with_join_hint(
        group_sizes.filter(F.col("entries") > max_sorted).select("series")
    )
    large_quartiles = _quartiles_by_narrowing(
        runs.join(large_groups, "series", "left_semi"), max_sorted
    )
    return (
        _quartiles_by_merging(runs.join(large_groups, "series", "left_anti"), num_tasks)
        .union(large_quartiles)
        .select("series.*", *QUARTILES)
    )


def _quartiles_by_merging(runs: DataFrame, num_tasks: int) -> DataFrame:
    @F.arrow_udf("array<double>")
    def quartiles_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(batches):
            yield pa.array(
                list(map(_compute_quartiles, _unpack_runs(batch))),
                pa.list_(pa.float64()),
            )

    merged_runs = (
        runs.repartition(num_tasks, "series")
        .groupBy("series")
        .agg(F.listagg("run").alias("runs"))
    )
    quartiles = merged_runs.select("series", quartiles_udf("runs").alias("quartiles"))
    return quartiles.select(
        "series",
        *(F.get("quartiles", i).alias(name) for i, name in enumerate(QUARTILES))
    )


def _compute_quartiles(entries: np.ndarray) -> np.ndarray | None:
    if not len(entries):
        return None
    order = entries["value"].argsort()
    values = entries["value"][order]
    cumulative_counts = entries["size"][order].cumsum(dtype=np.int64)
    positions = (cumulative_counts[-1] - 1) * np.array([*QUARTILES.values()])
    lower, upper = values[
        cumulative_counts.searchsorted(
            [np.floor(positions), np.ceil(positions)], "right"
        )
    ]
    return lower + (upper - lower) * (positions % 1)


def _quartiles_by_narrowing(runs: DataFrame, max_sorted: int) -> DataFrame:
    def aggregate_quartiles(entries: DataFrame, *keys: str) -> DataFrame:
        counts = materialize(
            entries.groupBy(*keys, "value").agg(F.sum("size").alias("size"))
        )
        return summarize_counted_values(counts, keys, max_sorted).select(
            *keys, *QUARTILES
        )

    bin_edges = _split_runs(runs, _evenly_spaced_starts).unpivot(
        ["series", "size"], ["low", "high"], "side", "value"
    )
    bound_exprs = (
        F.max(F.when(F.col("side") == side, F.array(*QUARTILES))).alias(side)
        for side in ("low", "high")
    )
    bounds = materialize(
        aggregate_quartiles(bin_edges, "series", "side")
        .groupBy("series")
        .agg(*bound_exprs)
    )
    refined_bins = _split_runs(
        runs.join(with_join_hint(bounds), "series"), _starts_within_bounds
    )
    return aggregate_quartiles(refined_bins.withColumnRenamed("low", "value"), "series")


def _split_runs(
    runs: DataFrame, get_bin_starts: Callable[..., np.ndarray]
) -> DataFrame:
    """Split each run into ``(series, low, high, size)`` bins at the indices from ``get_bin_starts(values, *bounds)``."""

    def split_into_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, slice_batches(batches)):
            bins = []
            bounds = (
                values.to_pylist()
                for values in batch.drop_columns(["series", "run"]).columns
            )
            for row, (run, *run_bounds) in enumerate(
                zip(_unpack_runs(batch["run"]), *bounds)
            ):
                starts = get_bin_starts(run["value"], *run_bounds)
                low = run["value"][starts]
                high = run["value"][np.append(starts[1:], len(run)) - 1]
                bins.append(
                    (
                        np.full(len(starts), row),
                        low,
                        high,
                        np.add.reduceat(run["size"], starts, dtype="i8"),
                    )
                )
            rows, low, high, size = map(np.concatenate, zip(*bins))
            yield pa.record_batch(
                {
                    "series": batch["series"].take(rows),
                    "low": low,
                    "high": high,
                    "size": size,
                }
            )

    schema = (
        runs.select("series")
        .schema.add("low", "double")
        .add("high", "double")
        .add("size", "long")
    )
    return runs.filter(F.octet_length("run") > 0).mapInArrow(split_into_bins, schema)


def _evenly_spaced_starts(values: np.ndarray) -> np.ndarray:
    return np.arange(0, len(values), math.isqrt(len(values)))


def _starts_within_bounds(
    values: np.ndarray, lows: list[float], highs: list[float]
) -> np.ndarray:
    """Start a bin at each value within the bounds and one beyond each side, since quartiles may be interpolated."""
    is_start = np.arange(len(values)) == 0
    for first, last in zip(
        values.searchsorted(lows) - 1, values.searchsorted(highs, "right")
    ):
        is_start[max(first, 0) : last + 1] = True
    return np.flatnonzero(is_start)


def _unpack_runs(runs: pa.Array) -> Iterator[np.ndarray]:
    return (np.frombuffer(run, _RUN_ENTRY_DTYPE) for run in runs.to_pylist())
