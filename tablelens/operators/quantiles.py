"""Exact summary statistics and quartiles per group, for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task. Here the input is scanned once to count
each distinct value, and no task sorts more than ``MAX_SORTED_VALUES`` of a group's values. Larger groups
are narrowed first: a histogram identifies the value ranges that contain the quartile positions, and only
those ranges are refined. Each iteration shrinks them by a factor of about ``HISTOGRAM_CELLS``.

A *range* is a row ``(group, low, high, below, present)`` covering the values from ``low`` to ``high``.
``present`` is the group's non-null count, and ``below`` is the number of its values less than ``low``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

MAX_SORTED_VALUES = 200_000
HISTOGRAM_CELLS = 4096


def summarize_values(
    df: DataFrame, keys: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute ``row_count``, ``present`` and the ``STATISTICS`` of ``value`` per group. Keys may be null.

    ``value`` must be a finite double or null. Quartiles are interpolated linearly at the zero-based
    position ``p * (present - 1)`` of the sorted values.
    """
    value_counts = materialize(
        df.groupBy(*keys, "value").agg(F.count("*").alias("size"))
    )
    return summarize_counted_values(value_counts, keys, max_sorted)


def summarize_counted_values(
    value_counts: DataFrame, keys: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Like ``summarize_values``, for materialized value counts where ``size`` is the frequency of ``value``."""
    summary = _aggregate_moments(value_counts, keys)
    large_groups = summary.filter(F.col("distinct") > max_sorted)
    value_counts = value_counts.filter(F.isnotnull("value"))
    if large_groups.isEmpty():
        candidates = value_counts.withColumns(
            {name: F.lit(None).cast("long") for name in ("below", "present")}
        )
    else:
        candidates = _assign_ranges(
            value_counts,
            keys,
            _narrow_ranges(value_counts, keys, large_groups, max_sorted),
            "left",
        )

    quartiles = (
        select_quartile_bins(candidates, keys, "value")
        .groupBy(F.struct(*keys).alias("group"))
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )
    joined = summary.join(quartiles, F.struct(*keys) == F.col("group"), "left")
    return joined.select(*keys, "row_count", "present", *STATISTICS)


def _aggregate_moments(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    value, frequency = F.col("value"), F.col("size")
    distinct_count = F.count(value)
    non_null_count = F.sum(F.when(value.isNotNull(), frequency).otherwise(0))
    mean = F.when(distinct_count == 1, F.min(value)).otherwise(
        F.try_divide(F.sum(value * frequency), non_null_count)
    )
    # Derive sum(frequency * (value - mean)**2) from covariances; raw squares would cause catastrophic cancellation.
    sum_of_squares = F.abs(
        distinct_count
        * (F.covar_pop(value * frequency, value) - mean * F.covar_pop(frequency, value))
    )
    return value_counts.groupBy(*keys).agg(
        F.sum(frequency).alias("row_count"),
        non_null_count.alias("present"),
        distinct_count.alias("distinct"),
        mean.alias("mean"),
        F.sqrt(F.try_divide(sum_of_squares, non_null_count - 1)).alias("std"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )


def _narrow_ranges(
    value_counts: DataFrame,
    keys: Sequence[str],
    large_groups: DataFrame,
    max_sorted: int,
) -> DataFrame:
    """Find ranges of at most ``max_sorted`` distinct values that cover each large group's quartile positions."""
    bounds = F.col("min_value").alias("low"), F.col("max_value").alias("high")
    ranges = materialize(
        large_groups.select(
            *keys, *bounds, F.lit(0).cast("long").alias("below"), "present"
        )
    )
    # Halve the operands so that the range width cannot overflow. The maximum always gets its own bin.
    scaled_value = F.try_divide(
        F.col("value") / 2 - F.col("low") / 2, F.col("high") / 2 - F.col("low") / 2
    )
    bin_index = F.when(
        F.col("value") < F.col("high"),
        F.floor(F.zeroifnull(scaled_value) * HISTOGRAM_CELLS),
    )
    agg_exprs = {
        "size": F.sum("size"),
        "distinct": F.count("*"),
        "low": F.min("value"),
        "high": F.max("value"),
    }
    while True:
        histogram = (
            _assign_ranges(value_counts, keys, ranges, "inner")
            .groupBy(*keys, "below", "present", bin_index.alias("cell"))
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        ranges = materialize(select_quartile_bins(histogram, keys, "low"))
        if ranges.filter(F.col("distinct") > max_sorted).isEmpty():
            return ranges


def _assign_ranges(
    value_counts: DataFrame, keys: Sequence[str], ranges: DataFrame, how: str
) -> DataFrame:
    """Join each value to its range. In groups that have ranges, drop the values outside all of them."""
    aliased_keys = [F.col(key).alias(f"_range_{key}") for key in keys]
    lookup = with_join_hint(
        ranges.select(*aliased_keys, "low", "high", "below", "present")
    )
    join_condition = [F.col(key).eqNullSafe(F.col(f"_range_{key}")) for key in keys]
    in_range = F.isnull("low") | F.col("value").between(F.col("low"), F.col("high"))
    return value_counts.join(lookup, join_condition, how).filter(in_range)


def select_quartile_bins(
    bins: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Compute cumulative bin offsets per range (or per small group) and keep the bins needed for a quartile."""
    window = Window.partitionBy(*keys, "below").orderBy(order_by)
    running_total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_offsets = bins.withColumns(
        {
            "below": F.zeroifnull("below") + running_total - F.col("size"),
            "present": F.coalesce("present", total),
        }
    )
    is_quartile_bin = F.lit(False)
    for probability in QUARTILES.values():
        is_quartile_bin |= _borders_quantile(probability)
    return with_offsets.filter(is_quartile_bin)


def _quantile_position(probability: float) -> Column:
    return (F.col("present") - 1) * probability


def _borders_quantile(probability: float) -> Column:
    """Check whether a bin contains the value at the floor or ceiling of the quantile's position."""
    position = _quantile_position(probability)
    offset = F.col("below")
    return (position > offset - 1) & (position < offset + F.col("size"))


def interpolate_quantile(probability: float) -> Column:
    """Return an aggregate that interpolates a quantile from the single-value bins of ``select_quartile_bins``."""
    adjacent_value = F.when(_borders_quantile(probability), F.col("value"))
    lower = F.min(adjacent_value)
    upper = F.max(adjacent_value)
    weight = F.max(_quantile_position(probability) % 1)
    return lower + (upper - lower) * weight
