"""Find all pairs of 64-bit fingerprints within a given Hamming distance using a vantage-point tree.

Each node computes the distance from its fingerprints to one of them, the vantage point. By the triangle inequality,
these distances differ by at most ``r`` for two fingerprints within ``r`` of each other. If the outer child takes the
fingerprints beyond a threshold (the cut) and the inner child takes those up to ``r`` past it, every close pair shares
at least one child, so the children never have to be compared with each other.

The tree has three tiers. The top levels use random vantage points, so they are traversed in a single expression.
Nodes that are still oversized are split level by level, using their own members as vantage points. Each resulting
shard is split further within a task. At a distance of 2, every level replicates a fifth of its rows, so n fingerprints
produce about ``n * (n / shard_size) ** 0.35`` shard rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize, ship_package

FINGERPRINT_BITS = 64
SHARD_SIZE = 50_000
LEAF_SIZE = 384
# A split is only worthwhile if the two children together hold at most this fraction of their parent's pairs.
MAX_SPLIT_COST_RATIO = 0.9
COMPARISONS_PER_BATCH = 1 << 21

PairBatches = Iterator[tuple[np.ndarray, np.ndarray]]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return distinct ``(left, right)`` pairs of ``fingerprint`` values within ``max_distance``, with left < right."""
    return _search_shards(
        fingerprints, max_distance, shard_size, _iter_close_pairs
    ).distinct()


def find_spanning_links(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as the close pairs.

    At most one edge is emitted per fingerprint and shard.
    """
    return _search_shards(fingerprints, max_distance, shard_size, _spanning_forest)


def _search_shards(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int,
    search_fn: Callable[[np.ndarray, int], PairBatches],
) -> DataFrame:
    if radius < 0 or shard_size < 1:
        raise ValueError(
            "the distance must not be negative, and a shard must hold a fingerprint"
        )
    ship_package(fingerprints.sparkSession)

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = np.sort(
            np.concatenate([batch["fingerprint"].to_numpy() for batch in batches])
        )
        for left, right in search_fn(values.view(np.uint64), radius):
            yield pa.record_batch({"left": values[left], "right": values[right]})

    leaves = _assign_leaves(
        fingerprints.select("fingerprint").dropna().distinct(), radius, shard_size
    )
    # A leaf too dense to split is hash-partitioned into blocks, and each pair of blocks forms a shard.
    num_blocks = F.col("blocks")
    block = F.pmod(F.xxhash64("fingerprint"), num_blocks)
    other_block = F.col("other")
    shards = leaves.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        F.xxhash64(
            "node", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("shard"),
        "fingerprint",
    )
    return shards.groupBy("shard").applyInArrow(search_shard, "left long, right long")


def _assign_leaves(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Return ``(fingerprint, node, blocks)`` per leaf assignment, where ``blocks`` is the leaf's size in shards."""
    assignments = assign_top_nodes(materialize(fingerprints), radius, shard_size)
    nodes = assignments.groupBy("node").agg(
        F.count("*").alias("size"),
        F.min_by("fingerprint", F.xxhash64("fingerprint")).alias("vantage"),
    )
    oversized_nodes = materialize(nodes.filter(F.col("size") > shard_size))
    lookup = with_join_hint(oversized_nodes)
    leaves = assignments.join(lookup, "node", "left_anti").select(
        "fingerprint", "node", F.lit(1).alias("blocks")
    )
    if oversized_nodes.isEmpty():
        return leaves
    split_leaves = _split_oversized_nodes(
        materialize(assignments.join(lookup, "node")), radius, shard_size
    )
    return leaves.union(
        split_leaves.select("fingerprint", "node", F.ceil(F.col("size") / shard_size))
    )


def assign_top_nodes(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return ``(fingerprint, node)`` at the depth where the average node fits in a shard, without a join or shuffle.

    A node's id is a hash that also serves as its vantage point. Distances to a random point are binomially distributed
    for any input, so the median and overlap are known in advance and the tree does not need to be fitted or stored.
    """
    cut = (FINGERPRINT_BITS - radius) // 2
    overlap = (
        sum(
            math.comb(FINGERPRINT_BITS, distance)
            for distance in range(max(cut + 1, 0), cut + radius + 1)
        )
        / 2**FINGERPRINT_BITS
    )
    child_fraction = (1 + overlap) / 2
    node_size = fingerprints.count()
    depth = 0
    while node_size > shard_size and 2 * child_fraction**2 <= MAX_SPLIT_COST_RATIO:
        node_size = node_size * child_fraction
        depth = depth + 1

    def descend(node: Column) -> Column:
        inner = _child_id(node, 0)
        outer = _child_id(node, 1)
        distance = _hamming_distance(node)
        single_child = F.when(distance <= cut, F.array(inner)).when(
            distance > cut + radius, F.array(outer)
        )
        return single_child.otherwise(F.array(inner, outer))

    root = F.array(F.xxhash64(F.lit("root")))
    node_ids = F.aggregate(
        F.array_repeat(F.lit(0), depth),
        root,
        lambda acc, _: F.flatten(F.transform(acc, descend)),
    )
    return fingerprints.select("fingerprint", F.explode(node_ids).alias("node"))


def _split_oversized_nodes(
    members: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Split the nodes in ``(fingerprint, node, size, vantage)`` level by level until they fit or cannot be split."""
    distance = _hamming_distance(F.col("vantage"))
    needs_split = (F.col("size") > shard_size) & F.col("vantage").isNotNull()
    unsplit_node = F.struct("node", "size", F.lit(None).cast("long").alias("vantage"))
    children = F.array(
        F.when(distance <= F.col("cut") + radius, F.col("inner")),
        F.when(distance > F.col("cut"), F.col("outer")),
        F.when(F.col("cut").isNull(), unsplit_node),
    )
    leaves = []
    while not (members := members.filter(needs_split)).isEmpty():
        with_splits = members.join(
            with_join_hint(materialize(_find_best_splits(members, radius))),
            "node",
            "left",
        )
        members = materialize(
            with_splits.select("fingerprint", F.inline(F.array_compact(children)))
        )
        leaves.append(members.filter(~needs_split))
    return reduce(DataFrame.union, leaves)


def _hamming_distance(vantage: Column) -> Column:
    return F.bit_count(F.col("fingerprint").bitwiseXOR(vantage))


def _child_id(node: Column, side: int) -> Column:
    return F.xxhash64(node, F.lit(side))


def _find_best_splits(members: DataFrame, radius: int) -> DataFrame:
    """Find each node's near-median ``cut`` that minimizes the pair count, from a histogram of at most 65 rows.

    The histogram also provides the size and a random vantage point for the ``inner`` and ``outer`` children.
    """
    sample_key = F.xxhash64("node", "fingerprint")
    distance_window = Window.partitionBy("node").orderBy("distance")
    histogram = members.groupBy(
        "node", "size", _hamming_distance(F.col("vantage")).alias("distance")
    ).agg(
        F.count("*").alias("count"),
        F.min(sample_key).alias("ticket"),
        F.min_by("fingerprint", sample_key).alias("drawn"),
    )

    def build_child(side: int, start: int, end: int) -> Column:
        frame = distance_window.rangeBetween(start, end)
        size = F.sum("count").over(frame)
        vantage = F.min_by("drawn", "ticket").over(frame)
        return F.struct(
            _child_id(F.col("node"), side).alias("node"),
            size.alias("size"),
            vantage.alias("vantage"),
        )

    inner = build_child(0, Window.unboundedPreceding, radius)
    outer = build_child(1, 1, Window.unboundedFollowing)
    cuts = histogram.select(
        "node",
        "size",
        F.col("distance").alias("cut"),
        inner.alias("inner"),
        outer.alias("outer"),
    )
    cost_ratio = (F.col("inner.size") ** 2 + F.col("outer.size") ** 2) / F.col(
        "size"
    ) ** 2
    best = F.min(F.struct(cost_ratio, "cut", "inner", "outer")).alias("best")
    best_splits = (
        cuts.filter(cost_ratio <= MAX_SPLIT_COST_RATIO).groupBy("node").agg(best)
    )
    return best_splits.select("node", "best.cut", "best.inner", "best.outer")


def _iter_close_pairs(values: np.ndarray, radius: int) -> PairBatches:
    """The positions of one shard's close pairs, lower first, in bounded batches. A pair may come more than once."""
    stack = [np.arange(len(values))]
    rng = np.random.default_rng(0)
    while stack:
        indices = stack.pop()
        node = values[indices]
        if len(node) > LEAF_SIZE:
            distances = np.bitwise_count(node ^ rng.choice(node))
            cdf = np.cumsum(np.bincount(distances, minlength=65 + radius)) / len(node)
            cost_ratios = cdf[radius:] ** 2 + (1 - cdf[:65]) ** 2
            cut = cost_ratios.argmin()
            if cost_ratios[cut] <= MAX_SPLIT_COST_RATIO:
                stack += [indices[distances <= cut + radius], indices[distances > cut]]
                continue
        step = COMPARISONS_PER_BATCH // len(node) + 1
        for start in range(0, len(node), step):
            left, right = np.nonzero(
                np.bitwise_count(node[start : start + step, None] ^ node[start:])
                <= radius
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _spanning_forest(values: np.ndarray, radius: int) -> PairBatches:
    """Stream a shard's pairs through union-find, linking each fingerprint to the smallest one in its component."""
    root = np.arange(len(values))
    for left, right in _iter_close_pairs(values, radius):
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(values)))
    yield root[non_roots], non_roots
