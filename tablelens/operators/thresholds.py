"""Compute aggregates for any number of range conditions at the cost of one.

A column's sorted thresholds split its values into buckets, and a binary search assigns each row to one of them.
Conditions with the same direction are nested, forming a sequence called a *ladder*: a row is counted at the first
``step`` whose condition it meets, and each step's aggregate is cumulative. Steps run from 1 to the ladder's ``top``.

The ``running_`` functions take rows ``(*keys, top, step, ...)``, where the keys identify a ladder and optionally a
group within it. They return one row per key and step, starting at the first non-empty step. All results are exact.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelens.functions.columns import nested_literal
from tablelens.operators.joins import with_join_hint
from tablelens.operators.moments import squared_deviation_increment
from tablelens.operators.quantiles import (
    QUARTILES,
    interpolate_quantile,
    select_quartile_bins,
)
from tablelens.workspace import materialize

# Thresholds are embedded in the query plan as literals, so each scan is limited to roughly this many.
THRESHOLDS_PER_SCAN = 100_000


def bucketize_by_thresholds(
    rows: DataFrame, thresholds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Replace each named double column with its bucket index among the ascending thresholds. Nulls are preserved.

    A value equal to the n-th threshold maps to bucket 2n - 1, and values between it and the next map to bucket 2n.
    """
    threshold_arrays = {
        name: nested_literal(list(values), "array<double>")
        for name, values in thresholds.items()
    }
    position_columns = {name: f"_passed_{name}" for name in thresholds}

    def advance_position(name: str, stride: int) -> Column:
        position = F.col(position_columns[name])
        return position + F.when(
            F.get(threshold_arrays[name], position + (stride - 1)) <= F.col(name),
            stride,
        ).otherwise(0)

    def bucket_index(name: str) -> Column:
        position = F.col(position_columns[name])
        is_threshold = F.get(threshold_arrays[name], position - 1).eqNullSafe(
            F.col(name)
        )
        return F.when(F.isnotnull(name), 2 * position - is_threshold.cast("int"))

    # Use one projection per binary search iteration to stay in codegen, which higher-order functions don't support.
    rows = rows.withColumns(dict.fromkeys(position_columns.values(), F.lit(0)))
    for bit in reversed(
        range(max(map(len, thresholds.values()), default=0).bit_length())
    ):
        rows = rows.withColumns(
            {
                position_column: advance_position(name, 1 << bit)
                for name, position_column in position_columns.items()
            }
        )
    return rows.withColumns({name: bucket_index(name) for name in thresholds}).drop(
        *position_columns.values()
    )


def running_moments(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute cumulative ``rows``, ``present`` and ``missing`` counts of ``text``, and summary statistics of ``number``."""
    numeric_count = F.count("number")
    additive_aggs = {
        "rows": F.count("*"),
        "present": F.count("text"),
        "numbers": numeric_count,
        "total": F.sum("number"),
        "squares": F.var_pop("number") * numeric_count,
    }
    min_max_funcs = {"min_value": F.min, "max_value": F.max}
    steps = rows.groupBy(*keys, "top", "step").agg(
        *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
        *(agg_func("number").alias(name) for name, agg_func in min_max_funcs.items()),
    )
    steps = steps.withColumn(
        "squares",
        squared_deviation_increment(
            Window.partitionBy(*keys).orderBy("step"), "numbers"
        ),
    )
    return _accumulate_steps(
        steps, keys, dict.fromkeys(additive_aggs, F.sum) | min_max_funcs
    ).withColumns(
        {
            "missing": F.col("rows") - F.col("present"),
            "mean": F.try_divide("total", "numbers"),
            "std": F.sqrt(F.try_divide("squares", F.col("numbers") - 1)),
        }
    )


def running_distinct_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative ``distinct_count`` of ``text``. Values count only at their first step, so counts are additive."""
    first_occurrences = rows.groupBy(*keys, "top", "text").agg(
        F.min("step").alias("step")
    )
    new_value_counts = first_occurrences.groupBy(*keys, "top", "step").agg(
        F.count("text").alias("distinct_count")
    )
    return _accumulate_steps(new_value_counts, keys, {"distinct_count": F.sum})


def running_quartiles(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the cumulative ``QUARTILES`` of ``number``.

    Sampled edges split the n distinct entries into about sqrt(n) bins. Cumulative bin counts locate the bins containing
    a step's quartiles, and only those are expanded. Each step costs about sqrt(n) rows, and no task sorts more than that.
    """
    value_counts = rows.groupBy(
        *keys, "top", "step", F.col("number").alias("value")
    ).agg(F.count("number").alias("size"))
    entries = materialize(
        value_counts.select(
            F.struct(*keys).alias("series"), "top", "step", "value", "size"
        )
    )
    bin_edges = sample_bin_edges(entries, ["series", "step"])
    binned = bucketize_by_thresholds(
        entries.dropna(subset="value").withColumn("cell", F.col("value")),
        {"cell": bin_edges},
    )

    group_keys = ["series", "step"]
    rank_placeholders = dict.fromkeys(("below", "present"), F.lit(None).cast("long"))
    bin_counts = binned.groupBy("series", "cell", "top", "step").agg(
        F.sum("size").alias("size")
    )
    quartile_bins = select_quartile_bins(
        _accumulate_steps(bin_counts, ["series", "cell"], {"size": F.sum}).withColumns(
            rank_placeholders
        ),
        group_keys,
        "cell",
    )
    candidate_values = (
        binned.withColumnRenamed("step", "first_step")
        .join(
            with_join_hint(
                materialize(
                    quartile_bins.select(*group_keys, "cell", *rank_placeholders)
                )
            ),
            ["series", "cell"],
        )
        .filter(F.col("first_step") <= F.col("step"))
        .groupBy(*group_keys, *rank_placeholders, "value")
        .agg(F.sum("size").alias("size"))
    )
    null_entries = _accumulate_steps(entries.filter(F.isnull("value")), ["series"], {})
    return (
        select_quartile_bins(candidate_values, group_keys, "value")
        .unionByName(null_entries, allowMissingColumns=True)
        .groupBy(group_keys)
        .agg(
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
        .select("series.*", "step", *QUARTILES)
    )


def sample_bin_edges(entries: DataFrame, keys: Sequence[str]) -> list[float]:
    """Sample about sqrt(n) ascending equal-frequency bin edges from n materialized entries, unique by ``keys`` and ``value``."""
    num_entries = entries.count()
    is_sampled = (
        F.xxhash64(*keys, "value")
        % max(math.isqrt(num_entries), num_entries // THRESHOLDS_PER_SCAN, 1)
        == 0
    )
    return (
        entries.filter(is_sampled).agg(F.sort_array(F.collect_set("value"))).first()[0]
    )


def _accumulate_steps(
    steps: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Compute cumulative aggregates over the steps, and forward-fill them into steps that have no rows."""
    window = Window.partitionBy(*keys).orderBy("step")
    cumulative_aggs = {
        name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
    }
    step_ranges = steps.withColumns(
        cumulative_aggs | {"top": F.coalesce(F.lead("step").over(window) - 1, "top")}
    )
    return step_ranges.withColumn("step", F.explode(F.sequence("step", "top"))).drop(
        "top"
    )
