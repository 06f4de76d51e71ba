"""K-means on unscaled columns.

Lloyd's iterations run over the whole table as Spark aggregations. Unlike MLlib's estimator, they start
from centers that don't depend on the partitioning, never leave a cluster empty, and fit several
values of k in the same scan. Converging on a fixed-size sample first keeps the iteration count low.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import column, column_types, nested_literal, number
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.filters import sample_rows
from tablelens.operators.geometry import (
    as_matrix,
    nearest_center,
    refine_centers,
    squared_norms,
)
from tablelens.sources.tables import create_local_table
from tablelens.workspace import ship_package

log = logging.getLogger(__name__)

INIT_SAMPLE_SIZE = 4096
# The fit has converged when every center is this close to its cluster's mean, relative to the points' spread.
TOLERANCE = 0.003
MAX_ITERATIONS = 300

_CLUSTER_STATS_SCHEMA = "k long, cluster long, size long, pull array<double>, cost double, reach double, outlier array<double>"


@dataclass(frozen=True)
class Clusters:
    """Cluster centers, sorted ascending and indexed from 0, with the number of rows assigned to each."""

    columns: list[str]
    centers: list[list[float]]
    sizes: list[int]

    SCHEMA: ClassVar[str] = (
        "columns array<string>, centers array<array<double>>, sizes array<long>"
    )

    def label(self, table: DataFrame) -> DataFrame:
        """Return the valid rows, each with its nearest ``cluster`` and that cluster's ``center_<column>`` values."""
        distances = []
        for center in self.centers:
            diffs = [number(name) - value for name, value in zip(self.columns, center)]
            distances.append(
                sum((diff * diff for diff in diffs[1:]), diffs[0] * diffs[0])
            )
        distances = F.array(distances).cast("array<double>")
        center = F.get(
            nested_literal(self.centers, "array<array<double>>"), F.col("cluster")
        )
        return (
            table.filter(is_usable(table, self.columns))
            .withColumn(
                "cluster",
                F.array_position(distances, F.array_min(distances)).cast("int") - 1,
            )
            .withColumns(
                {
                    f"center_{name}": center[axis]
                    for axis, name in enumerate(self.columns)
                }
            )
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``cluster``, with its ``center_<column>`` values and ``size``."""
        rows = [
            (cluster, center, size)
            for cluster, (center, size) in enumerate(zip(self.centers, self.sizes))
        ]
        coordinates = [
            F.col("center")[axis].alias(f"center_{name}")
            for axis, name in enumerate(self.columns)
        ]
        return create_local_table(
            spark, rows, "cluster int, center array<double>, size long"
        ).select("cluster", *coordinates, "size")


def select_valid_points(
    table: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Select ``key`` and ``point``, an array of doubles, for the rows that have a finite value in every column."""
    validate_model_columns(column_types(table), columns)
    point = F.array([number(name) for name in columns])
    return table.filter(is_usable(table, columns)).select(
        column(key).alias("key"), point.alias("point")
    )


def sample_points(
    points: DataFrame, dimension: int, count: int, seed: int
) -> np.ndarray:
    return as_matrix(
        sample_rows(points, ["key"], count, seed).toArrow()["point"], dimension
    )[1]


def fit_kmeans(
    table: DataFrame, columns: Sequence[str], key: str, k: int = 2, seed: int = 42
) -> Clusters:
    """Fit ``k`` clusters, or one per distinct point if there are fewer than ``k`` distinct points."""
    return fit_kmeans_multi_k(table, columns, key, [k], seed)[k]


def fit_kmeans_multi_k(
    table: DataFrame,
    columns: Sequence[str],
    key: str,
    k_values: Sequence[int],
    seed: int = 42,
) -> dict[int, Clusters]:
    """Run ``fit_kmeans`` for several k at once. Each iteration scans ``table``, so persist it if costly to compute."""
    points = select_valid_points(table, columns, key)
    sample = sample_points(points, len(columns), INIT_SAMPLE_SIZE, seed)
    if not len(sample):
        return {k: Clusters(list(columns), [], []) for k in k_values}

    unconverged = {
        k: _init_centers(sample, k, np.random.default_rng(seed)) for k in k_values
    }
    fitted = {}
    for _ in range(MAX_ITERATIONS):
        # np.unique sorts the centers, which determines the cluster indices, and removes duplicates.
        centers_by_k = {
            k: np.unique(centers, axis=0) for k, centers in unconverged.items()
        }
        cluster_stats = _compute_cluster_stats(points, centers_by_k)
        for k, centers in centers_by_k.items():
            stats_for_k = [stats for stats in cluster_stats if stats.k == k]
            centers = centers[[stats.cluster for stats in stats_for_k]]
            fitted[k] = Clusters(
                list(columns), centers.tolist(), [stats.size for stats in stats_for_k]
            )
            unconverged[k] = _update_centers(centers, stats_for_k, k)
        unconverged = {
            k: centers for k, centers in unconverged.items() if centers is not None
        }
        if not unconverged:
            break
    else:
        log.warning(
            "k-means has not settled after %d passes for k in %s",
            MAX_ITERATIONS,
            sorted(unconverged),
        )
    return fitted


def profile_clusters(
    table: DataFrame, clusters: Clusters, means: Sequence[str], modes: Sequence[str]
) -> DataFrame:
    """Summarize each cluster with ``mean_<column>`` for ``means`` and the mode, ``top_<column>``, for ``modes``."""
    labelled = clusters.label(table)
    profile = clusters.summary(table.sparkSession)
    if means:
        finite_means = (
            F.avg(F.when(is_usable(table, [name]), number(name))).alias(f"mean_{name}")
            for name in means
        )
        profile = profile.join(
            labelled.groupBy("cluster").agg(*finite_means), "cluster", "left"
        )
    for name in modes:
        counts = (
            labelled.filter(column(name).isNotNull())
            .groupBy("cluster", column(name).alias("value"))
            .count()
        )
        mode = F.min(F.struct(-F.col("count"), "value"))["value"].alias(f"top_{name}")
        profile = profile.join(counts.groupBy("cluster").agg(mode), "cluster", "left")
    return profile


def _init_centers(sample: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Initialize centers with k-means++ (Arthur and Vassilvitskii, 2007), then refine them on the same sample."""
    centers = sample[:1]
    while len(centers) < k:
        _, distances = nearest_center(sample, centers)
        if not distances.any():
            break
        centers = np.vstack(
            [centers, sample[rng.choice(len(sample), p=distances / distances.sum())]]
        )
    return (
        refine_centers(sample, centers, MAX_ITERATIONS)
        if len(centers) == k
        else centers
    )


def _compute_cluster_stats(
    points: DataFrame, centers_by_k: Mapping[int, np.ndarray]
) -> list[Row]:
    """Compute each non-empty cluster's size, summed offsets and squared distances, and farthest point in one scan."""
    dimension = next(iter(centers_by_k.values())).shape[1]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, block = as_matrix(batch["point"], dimension)
            if len(block):
                block_stats = [
                    stats
                    for k, centers in centers_by_k.items()
                    for stats in _compute_block_stats(block, k, centers)
                ]
                yield pa.RecordBatch.from_pylist(block_stats)

    ship_package(points.sparkSession)
    totals = (
        points.select("point")
        .mapInArrow(aggregate_batches, _CLUSTER_STATS_SCHEMA)
        .groupBy("k", "cluster")
        .agg(
            F.sum("size").alias("size"),
            F.array([F.sum(F.col("pull")[axis]) for axis in range(dimension)]).alias(
                "pull"
            ),
            F.sum("cost").alias("cost"),
            F.max(F.struct("reach", "outlier")).alias("farthest"),
        )
    )
    return sorted(totals.collect())


def _compute_block_stats(
    block: np.ndarray, k: int, centers: np.ndarray
) -> Iterator[dict]:
    labels, distances = nearest_center(block, centers)
    for cluster, center in enumerate(centers):
        members = np.flatnonzero(labels == cluster)
        if len(members):
            max_distance = distances[members].max()
            farthest = block[members[distances[members] == max_distance]]
            yield {
                "k": k,
                "cluster": cluster,
                "size": len(members),
                "pull": (block[members] - center).sum(axis=0).tolist(),
                "cost": distances[members].sum(),
                "reach": max_distance,
                "outlier": farthest[np.lexsort(farthest.T[::-1])[-1]].tolist(),
            }


def _update_centers(
    centers: np.ndarray, cluster_stats: Sequence[Row], k: int
) -> np.ndarray | None:
    """Return the centers for the next iteration, or None if they have converged."""
    sizes = np.array([stats.size for stats in cluster_stats])
    shifts = np.array([stats.pull for stats in cluster_stats]) / sizes[:, None]
    means = centers + shifts
    max_distance, farthest_point = max(stats.farthest for stats in cluster_stats)
    if len(centers) < k and max_distance > 0:
        return np.vstack([means, farthest_point])

    within_ss = sum(stats.cost for stats in cluster_stats) - sizes @ squared_norms(
        shifts
    )
    between_ss = sizes @ squared_norms(means - sizes @ means / sizes.sum())
    total_variance = max(within_ss + between_ss, 0) / sizes.sum()
    return (
        None if squared_norms(shifts).max() <= TOLERANCE**2 * total_variance else means
    )
