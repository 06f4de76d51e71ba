"""Range-partition a corpus by a sort key into shards of roughly equal byte size.

Keys are sampled in proportion to their size, and the sample quantiles split the key space into many more ranges than
shards. Exact range sizes are then computed, and oversized ranges are resampled and split again. Adjacent ranges are
combined into shards. Rows are numbered within each range, so no task has to sort an entire shard.
"""

from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapreplace
from itertools import accumulate, count, groupby, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import nested_literal
from tablelens.llm.arrays import count_at_most
from tablelens.llm.documents import (
    unused_column_names,
    stored_size_bytes,
    disambiguate_duplicates,
    deterministic_uniform,
)
from tablelens.workspace import PARTITIONS_SETTING, materialize

# Ranges per shard is ``USUAL_RANGES // num_shards``, clamped to these bounds. Shard size error is about one range.
MOST_RANGES_PER_SHARD = 128
FEWEST_RANGES_PER_SHARD = 4
USUAL_RANGES = 1 << 15
SAMPLES_PER_RANGE = 16
# A range is oversized if, excluding its largest record, it exceeds this multiple of the target range size.
OVERFULL = 2
# A key group larger than this fraction of a shard would skew shard sizes if it had to be placed in key order.
BULKY_SHARE = 1 / 32
# Maximum duplicates of a row that one task numbers when scattering. Larger sets are numbered in blocks.
REPEATS_PER_TASK = 1 << 16

_BEFORE_ALL_TIES = -(1 << 63)
_KEY_EDGES = (_BEFORE_ALL_TIES, (1 << 63) - 1)

RangeBoundary = tuple[int | str | None, int]


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    scatter: bool = False,
) -> DataFrame:
    """Add a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard, both ordered by ``key``.

    ``key`` is an integer or string column, with nulls sorted first. It defaults to a hash of the text, which
    randomises the order and groups identical texts; since that order is arbitrary, large groups then go to any shard
    with spare capacity. Rows with the same key share a shard unless they exceed its capacity, in which case they are
    split by a hash of id and text. Duplicate rows that together exceed the target range size are salted so that they
    can be split too. Row size is ``stored_size_bytes``, with no upper limit. With too few rows some shards stay empty,
    and empty input returns no rows.

    With ``scatter``, duplicate rows are numbered and the key becomes a hash of the row and its number. This costs an
    extra shuffle, but spreads out the copies in an upsampled corpus. Sets of duplicates with a high row count or byte
    size are numbered in blocks.

    The result is independent of input partitioning and row order. The amount collected to the driver depends on
    ``num_shards``, not on the input size.
    """
    if num_shards < 1 or (scatter and key is not None):
        raise ValueError("there must be a shard, and scattered rows follow no key")
    tie_col, size_col, position_col, range_col, task_col = unused_column_names(
        documents, 5
    )
    preserve_order = key is not None
    if key is None:
        key = F.col(tie_col) if scatter else F.xxhash64("text")
    sized = documents.withColumns(
        {tie_col: F.xxhash64("doc_id", "text"), size_col: stored_size_bytes()}
    ).withColumn(position_col, key)
    num_ranges = num_shards * min(
        max(USUAL_RANGES // num_shards, FEWEST_RANGES_PER_SHARD), MOST_RANGES_PER_SHARD
    )

    def compute_position_weights(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        with_position = df.withColumn(
            position_col,
            F.struct(F.col(position_col).alias("key"), F.col(tie_col).alias("tie")),
        )
        by_position = with_position.groupBy(F.col(position_col).alias("position"))
        return with_position, materialize(
            by_position.agg(F.sum(size_col).alias("bytes"), F.count("*").alias("rows"))
        )

    keyed, weights = compute_position_weights(sized)
    if not (
        heavy_duplicates := _find_heavy_duplicates(weights, num_ranges, scatter)
    ).isEmpty():
        keyed, weights = compute_position_weights(
            disambiguate_duplicates(sized, tie_col, materialize(heavy_duplicates))
        )
    if scatter:
        salt = F.row_number().over(Window.partitionBy(tie_col).orderBy(size_col))
        keyed = keyed.withColumn(position_col, _salted_position(F.col(tie_col), salt))
        weights = _salted_weights(weights)
    boundaries, range_sizes, row_counts = _compute_range_boundaries(weights, num_ranges)
    shard_by_range = _assign_ranges_to_shards(
        boundaries, range_sizes, num_shards, preserve_order
    )
    slot_offsets = _range_slot_offsets(shard_by_range, row_counts)

    num_tasks = min(
        int(documents.sparkSession.conf.get(PARTITIONS_SETTING)), len(range_sizes)
    )
    row_number = F.row_number().over(
        Window.partitionBy(task_col, range_col).orderBy(position_col)
    )
    return (
        keyed.withColumn(range_col, _range_index(keyed, position_col, boundaries))
        .withColumn(
            task_col,
            F.floor(F.col(range_col) / len(range_sizes) * num_tasks).cast("int"),
        )
        .repartitionById(num_tasks, task_col)
        .withColumns(
            {
                "shard": nested_literal(shard_by_range, "array<int>")[F.col(range_col)],
                "slot": nested_literal(slot_offsets, "array<long>")[F.col(range_col)]
                + row_number
                - 1,
            }
        )
        .drop(tie_col, size_col, position_col, range_col, task_col)
    )


def write_shards(
    documents: DataFrame, folder: str, num_shards: int, key: Column | None = None
) -> DataFrame:
    """Write the output of ``assign_shards`` as Parquet to ``folder``, which must not exist, and read it back.

    Each shard is a ``shard=N`` partition directory. Reading its files in name order yields its rows in slot order.
    """
    assigned = assign_shards(documents, num_shards, key)
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return documents.sparkSession.read.schema(assigned.schema).parquet(folder)


def _find_heavy_duplicates(
    weights: DataFrame, num_ranges: int, scatter: bool
) -> DataFrame:
    """Return the ``tie`` hash of duplicates that exceed the target range size or are too many to scatter in one task."""
    is_heavy = F.col("bytes") > weights.agg(F.sum("bytes")).scalar() / num_ranges
    if scatter:
        is_heavy |= F.col("rows") > REPEATS_PER_TASK
    return weights.filter((F.col("rows") > 1) & is_heavy).select("position.tie")


def _salted_position(tie: Column, repeat: Column) -> Column:
    return F.struct(F.xxhash64(tie, repeat).alias("key"), tie.alias("tie"))


def _salted_weights(weights: DataFrame) -> DataFrame:
    """Expand ``weights`` to one salted position per duplicate, using the row counts to avoid rescanning the texts."""
    exploded = weights.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))
    )
    return exploded.select(
        _salted_position(F.col("position.tie"), F.col("repeat")).alias("position"),
        F.expr("bytes div rows").alias("bytes"),
        F.lit(1).alias("rows"),
    )


def _compute_range_boundaries(
    weights: DataFrame, target_ranges: int
) -> tuple[list[RangeBoundary], list[int], list[int]]:
    """Return boundaries that leave no range oversized, along with each range's exact byte size and row count."""
    boundaries = []
    for attempt in count():
        with_range = weights.withColumn(
            "range", _range_index(weights, "position", boundaries)
        )
        totals = (
            with_range.groupBy("range")
            .agg(F.sum("bytes"), F.sum("rows"), F.max("bytes"))
            .collect()
        )
        stats_by_range = {range_id: stats for range_id, *stats in totals}
        sizes, row_counts, max_sizes = zip(
            *(
                stats_by_range.get(range_id, (0, 0, 0))
                for range_id in range(len(boundaries) + 1)
            )
        )
        target_size = sum(sizes) / target_ranges
        is_oversized = [
            size - max_size > OVERFULL * target_size
            for size, max_size in zip(sizes, max_sizes)
        ]
        if not any(is_oversized):
            return boundaries, list(sizes), list(row_counts)
        bytes_per_sample = target_size / SAMPLES_PER_RANGE
        is_sampled = deterministic_uniform(
            "position", F.lit(attempt)
        ) * bytes_per_sample < F.col("bytes")
        sample = with_range.filter(
            is_sampled & nested_literal(is_oversized, "array<boolean>")[F.col("range")]
        ).select(
            "position.key",
            "position.tie",
            "range",
            F.greatest("bytes", F.lit(bytes_per_sample)).alias("weight"),
        )
        boundaries = sorted(
            {
                *boundaries,
                *_quantile_boundaries(
                    sorted(sample.collect(), key=_position_sort_key), target_size
                ),
            },
            key=_position_sort_key,
        )


def _quantile_boundaries(
    sample: Sequence[Row], target_size: float
) -> Iterator[RangeBoundary]:
    """Yield a key-aligned boundary after every ``target_size`` sampled bytes. Hot keys get their own ranges."""
    key_weights = Counter()
    for row in sample:
        key_weights[row.key] += row.weight
    for _, range_rows in groupby(sample, lambda row: row.range):
        current_size = 0.0
        for row in range_rows:
            if current_size >= target_size:
                ties = (
                    (row.tie, *_KEY_EDGES)
                    if key_weights[row.key] > target_size
                    else (_BEFORE_ALL_TIES,)
                )
                yield from ((row.key, tie) for tie in ties)
                current_size = 0.0
            current_size += row.weight


def _position_sort_key(position: Sequence) -> tuple:
    return position[0] is not None, position[0], position[1]


def _range_index(
    table: DataFrame, position: str, boundaries: Sequence[RangeBoundary]
) -> Column:
    boundary_structs = [{"key": key, "tie": tie} for key, tie in boundaries]
    sorted_boundaries = nested_literal(
        boundary_structs, f"array<{table.schema[position].dataType.simpleString()}>"
    )
    # On in-memory tables, Spark evaluates plain projections before constant folding. Using a generator avoids that.
    return F.explode(F.array(count_at_most(sorted_boundaries, F.col(position))))


def _assign_ranges_to_shards(
    boundaries: Sequence[RangeBoundary],
    sizes: Sequence[int],
    num_shards: int,
    preserve_order: bool,
) -> list[int]:
    """Return the shard for each range. Ranges with the same key form a group that stays together if it fits in a shard.

    Unless ``preserve_order`` is set, large groups are assigned first, each to the least loaded shard. The other groups
    fill the remaining capacity in key order, each going to the shard that contains its byte midpoint.
    """
    capacity = max(sum(sizes), 1) / num_shards
    key_starts = (
        range_id for range_id, (_, tie) in enumerate(boundaries, 1) if tie in _KEY_EDGES
    )
    group_sizes = {}
    for start, end in pairwise([0, *key_starts, len(sizes)]):
        edges = (
            (start, end) if sum(sizes[start:end]) <= capacity else range(start, end + 1)
        )
        group_sizes |= {(lo, hi): sum(sizes[lo:hi]) for lo, hi in pairwise(edges)}

    shard_by_group = {}
    free_bytes = [capacity] * num_shards
    large_groups = (
        []
        if preserve_order
        else [
            group
            for group, size in group_sizes.items()
            if size > BULKY_SHARE * capacity
        ]
    )
    load_heap = [(0, shard) for shard in range(num_shards)]
    for group in sorted(large_groups, key=group_sizes.get, reverse=True):
        load, shard_by_group[group] = load_heap[0]
        free_bytes[shard_by_group[group]] -= group_sizes[group]
        heapreplace(load_heap, (load + group_sizes.pop(group), shard_by_group[group]))
    shard_ends = list(accumulate(max(free, 0) for free in free_bytes))
    for (group, size), end in zip(
        group_sizes.items(), accumulate(group_sizes.values())
    ):
        shard_by_group[group] = min(bisect(shard_ends, end - size / 2), num_shards - 1)
    return [
        shard for group, shard in sorted(shard_by_group.items()) for _ in range(*group)
    ]


def _range_slot_offsets(
    shard_by_range: Sequence[int], rows: Sequence[int]
) -> list[int]:
    offsets, next_slot = [], Counter()
    for shard, row_count in zip(shard_by_range, rows):
        offsets.append(next_slot[shard])
        next_slot[shard] += row_count
    return offsets
