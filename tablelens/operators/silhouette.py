"""Silhouette scores for clusters and groups, computed without all-pairs distances.

A point's silhouette is ``(b - a) / max(a, b)``, where a is its mean distance to the other points in its group
and b is its smallest mean distance to another group. A point in a singleton group scores 0.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import column, column_types, number
from tablelens.functions.vectors import squared_distance
from tablelens.operators.block_search import Search
from tablelens.operators.clustering import (
    Clusters,
    fit_kmeans_multi_k,
    sample_points,
    select_valid_points,
)
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.geometry import (
    as_matrix,
    as_vectors,
    nearest_center,
    row_slices,
    squared_distances,
    squared_norms,
    sums_by_label,
)
from tablelens.operators.joins import with_join_hint
from tablelens.operators.neighbours import nearest
from tablelens.workspace import materialize, ship_package

NUM_LANDMARKS = 512
# Points are bucketed into rings by distance from their landmark. Each ring is twice as wide as the previous one.
MAX_RINGS = 32


def select_k(
    table: DataFrame,
    columns: Sequence[str],
    key: str,
    ks: Sequence[int] = range(2, 10),
    seed: int = 42,
) -> DataFrame:
    """Fit k-means for each k up to the number of distinct points, and flag the smallest k with the best silhouette.

    Returns one row per ``k`` and cluster, with the cluster summary, the ``silhouette`` for that k, and ``chosen``.
    """
    if min(ks) < 2:
        raise InvalidRequest("a silhouette needs at least two clusters")
    spark = table.sparkSession
    fits = fit_kmeans_multi_k(table, columns, key, ks, seed)
    valid_fits = {
        k: clusters for k, clusters in fits.items() if len(clusters.centers) == k
    }
    scores = (
        euclidean_silhouettes(
            select_valid_points(table, columns, key), valid_fits, seed
        )
        if valid_fits
        else {}
    )
    best_k = max(sorted(scores), key=scores.get, default=None)

    def summarize_fit(k: int) -> DataFrame:
        silhouette = F.lit(scores.get(k)).cast("double").alias("silhouette")
        summary = fits[k].summary(spark).filter(F.lit(k in valid_fits))
        return summary.select(
            F.lit(k).alias("k"), "*", silhouette, F.lit(k == best_k).alias("chosen")
        )

    return reduce(DataFrame.union, map(summarize_fit, ks))


def euclidean_silhouettes(
    points: DataFrame, clusterings: Mapping[int, Clusters], seed: int = 42
) -> dict[int, float]:
    """Approximate the mean Euclidean silhouette of each clustering, to about two decimal places.

    A single scan aggregates the points into small cells around fixed landmarks; a cell never spans clusters.
    Distances between cells are then estimated from their sizes, means and variances. All points contribute.
    """
    centers_by_k = {
        k: np.array(clusters.centers) for k, clusters in clusterings.items()
    }
    dimension = next(iter(centers_by_k.values())).shape[1]
    landmarks = np.unique(sample_points(points, dimension, NUM_LANDMARKS, seed), axis=0)
    neighbour_distances = np.sort(squared_distances(landmarks, landmarks), axis=1)[
        :, 1:2
    ]
    sq_radius = (
        4 * float(np.median(neighbour_distances)) if neighbour_distances.any() else 1.0
    )

    def aggregate_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, matrix = as_matrix(batch["point"], dimension)
            landmark, distance = nearest_center(matrix, landmarks)
            ring = (
                np.ceil(np.log2(np.maximum(distance / sq_radius, 1)) / 2)
                .clip(max=MAX_RINGS - 1)
                .astype(np.int64)
            )
            moments = np.column_stack(
                [np.ones(len(matrix)), distance, matrix - landmarks[landmark]]
            )
            for k, centers in centers_by_k.items():
                point_cell_ids = (
                    nearest_center(matrix, centers)[0] * MAX_RINGS + ring
                ) * len(landmarks) + landmark
                cell_ids, cell_indices = np.unique(point_cell_ids, return_inverse=True)
                sums = as_vectors(sums_by_label(moments, cell_indices, len(cell_ids)))
                yield pa.record_batch(
                    {"k": np.full(len(cell_ids), k), "cell": cell_ids, "sums": sums}
                )

    def score_clustering(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        cluster_and_ring, landmark = np.divmod(cells["cell"].to_numpy(), len(landmarks))
        _, sums = as_matrix(cells["sums"], dimension + 2)
        sizes = sums[:, 0]
        offsets = sums[:, 2:] / sums[:, :1]
        variances = np.maximum(sums[:, 1] / sizes - squared_norms(offsets), 0)
        silhouette = _cell_silhouette(
            cluster_and_ring // MAX_RINGS,
            sizes,
            landmarks[landmark] + offsets,
            variances,
        )
        return pa.table({"k": cells["k"][:1], "silhouette": [silhouette]})

    ship_package(points.sparkSession)
    scores = (
        points.select("point")
        .mapInArrow(aggregate_cells, "k long, cell long, sums array<double>")
        .groupBy("k", "cell")
        .agg(
            F.array([F.sum(F.col("sums")[i]) for i in range(dimension + 2)]).alias(
                "sums"
            )
        )
        .groupBy("k")
        .applyInArrow(score_clustering, "k long, silhouette double")
    )
    return dict(scores.collect())


def _cell_silhouette(
    labels: np.ndarray, sizes: np.ndarray, means: np.ndarray, variances: np.ndarray
) -> float:
    membership = np.eye(labels.max() + 1)[labels] * sizes[:, None]
    distance_sums = np.empty_like(membership)
    for rows in row_slices(len(means), len(means)):
        sq_distances = squared_distances(means[rows], means)
        pair_variances = variances[rows, None] + variances
        mean_squared = np.maximum(sq_distances + pair_variances, np.finfo(float).tiny)
        # Second-order correction: the mean distance is slightly below the root mean square distance.
        correction = (
            (pair_variances / mean_squared)
            * (1 + sq_distances / mean_squared)
            / (4 * means.shape[1])
        )
        distance_sums[rows] = (np.sqrt(mean_squared) * (1 - correction)) @ membership

    is_own_cluster = membership > 0
    cluster_sizes = membership.sum(axis=0)
    num_peers = cluster_sizes[labels] - 1
    a = distance_sums[is_own_cluster] / np.maximum(num_peers, 1)
    b = np.where(is_own_cluster, np.inf, distance_sums / cluster_sizes).min(axis=1)
    return float(
        np.average(
            np.where(num_peers > 0, (b - a) / np.maximum(a, b), 0), weights=sizes
        )
    )


def silhouette_by_group(
    table: DataFrame, columns: Sequence[str], group: str, key: str
) -> DataFrame:
    """Compute the exact squared-distance silhouette: ``size`` and ``silhouette`` per group, plus ``overall``.

    A point's mean squared distance to a group is its squared distance to the group's centroid plus the
    group's total variance. Appending the square root of that variance as an extra coordinate turns finding the
    nearest other group into a nearest-neighbour search, which takes one scan for few groups and scales to many.
    """
    validate_model_columns(column_types(table), columns, labels=[group])
    features = [number(name) for name in columns]
    valid_rows = table.filter(is_usable(table, [group, *columns]))
    center = F.array(
        *map(F.avg, features), F.sqrt(sum(map(F.var_pop, features), F.lit(0.0)))
    )
    groups = valid_rows.groupBy(column(group).alias("own")).agg(
        F.count("*").alias("size"), center.alias("center")
    )
    groups = materialize(groups)

    point = F.array(*features, F.lit(0.0))
    points = valid_rows.select(
        column(key).alias("key"), column(group).alias("own"), point.alias("point")
    )
    neighbours = nearest(
        points.withColumn("embedding", F.col("point")),
        groups.select(F.col("own").alias("other"), F.col("center").alias("embedding")),
        Search(
            k=1,
            query_key=["key"],
            item_key=["other"],
            dimension=len(columns) + 1,
            unlike="own",
        ),
        few_items=True,
    )

    a = F.try_divide(
        squared_distance(F.col("point"), F.col("center")) * F.col("size"),
        F.col("size") - 1,
    )
    b = F.col("distance")
    score = F.zeroifnull(F.try_divide(b - a, F.greatest(a, b)))
    totals = materialize(
        neighbours.join(with_join_hint(groups), "own")
        .groupBy("own")
        .agg(F.sum(score).alias("total"))
    )
    group_scores = groups.join(totals, "own", "left")
    return group_scores.select(
        F.col("own").alias(group),
        "size",
        (F.col("total") / F.col("size")).alias("silhouette"),
        group_scores.agg(F.sum("total") / F.sum("size")).scalar().alias("overall"),
    )
