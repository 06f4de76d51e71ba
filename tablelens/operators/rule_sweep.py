"""Exact metrics for any number of *rules*, each of which sets its own thresholds for the same few conditions.

The thresholds of each range condition are sorted, strictest first. Each rule gets the *rank* of its threshold, and each
row a *step*: the number of thresholds it fails. A row matches the rules whose ranks all exceed its steps. Rows are
aggregated by step, then into the nodes of a Fenwick (1994) tree along each condition. With t thresholds for each of d
conditions, a rule's rows are covered by at most (log t)^d disjoint nodes, which are looked up with an equi-join. This
avoids a cross join of rows and rules. The equality condition values form a ``key``, and each key has its own tree.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    nested_literal,
    finite,
    is_number_like,
    nan_as_null,
)
from tablelens.operators.figures import AMOUNTS, COUNTS, validate_metric
from tablelens.operators.filters import Condition, require_columns
from tablelens.operators.joins import with_join_hint, fits_broadcast
from tablelens.operators.quantiles import (
    QUARTILES,
    interpolate_quantile,
    select_quartile_bins,
)
from tablelens.operators.thresholds import (
    THRESHOLDS_PER_SCAN,
    bucketize_by_thresholds,
    sample_bin_edges,
)
from tablelens.workspace import materialize, run_concurrently

# For each moment: the function that aggregates raw values, and the function that merges partial aggregates.
_MOMENT_AGGREGATES = {
    "numbers": (F.count, F.sum),
    "total": (F.sum, F.sum),
    "squares": (lambda value: F.var_pop(value) * F.count(value), F.sum),
    "min_value": (F.min, F.min),
    "max_value": (F.max, F.max),
}
_MOMENTS_BY_METRIC = {
    **dict.fromkeys(("rows", "present", "missing"), ("numbers",)),
    **{metric: (metric,) for metric in ("total", "min_value", "max_value")},
    "mean": ("total", "numbers"),
    "std": ("squares", "numbers", "total"),
}

type Merge = Callable[[DataFrame, Sequence[str]], DataFrame]


class Criterion(NamedTuple):
    """The condition ``column op limit``, where ``limit`` names a threshold column in the rules table."""

    column: str
    op: str
    limit: str


def sweep_rules(
    table: DataFrame,
    criteria: Sequence[Criterion],
    rules: DataFrame,
    figures: Mapping[str, tuple[str, str | None]],
    limits_per_scan: int = THRESHOLDS_PER_SCAN,
) -> DataFrame:
    """Return each distinct rule's thresholds and the metrics of the rows that match all its ``criteria``.

    ``figures`` specifies the metrics as in ``sweep_thresholds``. Comparisons follow ``Condition``, with numbers cast
    to double. At least one range condition is required, and distinct counts support at most two. A threshold that is
    missing, or non-numeric where a number is required, is returned as null and matches no rows. If no rows match,
    counts are 0 and other metrics are null.
    """
    types = column_types(table)
    _validate_sweep(types, criteria, rules, figures)
    criteria_by_alias = {f"limit{i}": criterion for i, criterion in enumerate(criteria)}
    metric_specs = {f"figure{i}": spec for i, spec in enumerate(figures.values())}
    thresholds = (
        _normalize_for_comparison(column(limit), types[name]).alias(alias)
        for alias, (name, _, limit) in criteria_by_alias.items()
    )
    distinct_rules = materialize(
        rules.select(*thresholds)
        .distinct()
        .withColumn("rule", F.monotonically_increasing_id())
    )

    range_cols = [
        name for name, criterion in criteria_by_alias.items() if criterion.op != "="
    ]
    rule_count, *threshold_counts = distinct_rules.agg(
        F.count("*"), *map(F.count_distinct, range_cols)
    ).first()
    num_scans = (
        rule_count // limits_per_scan + 1
        if max(threshold_counts) > limits_per_scan
        else 1
    )
    batches = (
        distinct_rules.dropna().filter(
            F.pmod(F.xxhash64("rule"), F.lit(num_scans)) == scan
        )
        for scan in range(num_scans)
    )
    metric_dfs = (
        df
        for batch in batches
        for df in _compute_rule_metrics(table, criteria_by_alias, batch, metric_specs)
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        metric_dfs,
        distinct_rules,
    )

    def finalize_metric(name: str) -> Column:
        return (
            F.zeroifnull(F.max(name))
            if metric_specs[name][0] in COUNTS
            else F.max(name)
        )

    output_cols = [
        F.max(name).alias(criterion.limit)
        for name, criterion in criteria_by_alias.items()
    ]
    output_cols += (
        finalize_metric(name).alias(label) for name, label in zip(metric_specs, figures)
    )
    return (
        combined.groupBy("rule")
        .agg(F.struct(*output_cols).alias("row"))
        .select("row.*")
    )


def _validate_sweep(
    types: ColumnTypes,
    criteria: Sequence[Criterion],
    rules: DataFrame,
    figures: Mapping[str, tuple[str, str | None]],
) -> None:
    for name, op, limit in criteria:
        Condition(name, op, 0).check(types)
        require_columns(column_types(rules), [limit])
    if not (num_range_conditions := sum(criterion.op != "=" for criterion in criteria)):
        raise InvalidRequest(
            "rules need a range condition; for equalities alone, group the table"
        )
    for metric, name in figures.values():
        validate_metric(metric, name, types)
        if metric == "distinct_count" and num_range_conditions > 2:
            raise InvalidRequest(
                "distinct values can be counted under at most two range conditions"
            )


def _normalize_for_comparison(value: Column, data_type: DataType) -> Column:
    """Cast a value or threshold for comparison with a ``data_type`` column. Adding 0.0 normalizes -0.0 to 0.0."""
    if is_number_like(data_type):
        return nan_as_null(value.try_cast("double"), DoubleType()) + 0.0
    return value.cast("string")


class _RangeTree:
    """Fenwick tree over ranked rules ``(rule, key, *ranks)``. Each rank runs from 1 to its ``max_ranks`` entry."""

    def __init__(self, ranked_rules: DataFrame, max_ranks: Mapping[str, int]):
        self.ranked = ranked_rules
        self.tops = max_ranks
        self.place = ["key", *max_ranks]
        self.probes = materialize(
            reduce(partial(self._nodes, 1), max_ranks, ranked_rules)
        )
        self.small = fits_broadcast(self.probes)

    def gather(
        self, parts: DataFrame, merge_fn: Merge, apart: Sequence[str] = ()
    ) -> DataFrame:
        """Merge the partial aggregates in ``parts`` that match each rule, also grouping by the ``apart`` columns.

        ``parts`` has one row per ``place`` and ``apart`` value. No merge combines more rows than a condition has thresholds.
        """
        for depth, name in enumerate(self.tops, 2):
            parts = self._nodes(0, parts, name)
            if self.small:
                join_keys = self.place[:depth]
                parts = parts.join(
                    with_join_hint(self.probes.select(join_keys), small=True),
                    join_keys,
                    "left_semi",
                )
            parts = merge_fn(parts, [*self.place, *apart])
        # Many rules share the same large nodes, skewing the join. Spark splits skewed keys only if both sides are plain shuffles.
        nodes = parts if self.small else materialize(parts)
        return merge_fn(
            nodes.join(with_join_hint(self.probes, self.small), self.place),
            ["rule", *apart],
        )

    def _nodes(self, bit_value: int, rows: DataFrame, col_name: str) -> DataFrame:
        """Explode a rank into one node per set bit, or a step into one node per unset bit.

        A step is less than a rank if and only if they share a node: that of their most significant differing bit.
        """
        max_rank = self.tops[col_name]
        return (
            rows.withColumn(
                "level",
                F.explode(
                    F.sequence(F.lit(0), F.lit(max(max_rank.bit_length() - 1, 0)))
                ),
            )
            .filter(F.getbit(col_name, "level") == bit_value)
            .withColumn(
                col_name, F.expr(f"shiftleft(shiftright({col_name}, level) | 1, level)")
            )
            .filter(F.col(col_name) <= max_rank)
            .drop("level")
        )


def _compute_rule_metrics(
    table: DataFrame,
    criteria_by_alias: Mapping[str, Criterion],
    rules: DataFrame,
    metric_specs: Mapping[str, tuple[str, str | None]],
) -> list[DataFrame]:
    """Return materialized DataFrames of ``rule`` and a subset of the metrics, for rules that match at least one row."""
    types = column_types(table)
    range_ops = {
        name: op for name, (_, op, _) in criteria_by_alias.items() if op != "="
    }
    key = (
        F.struct(*equality_cols)
        if (
            equality_cols := [
                name for name in criteria_by_alias if name not in range_ops
            ]
        )
        else F.lit(0)
    )
    # Negate lower bounds so that the strictest threshold is always the smallest.
    normalized_cols = {"key": key} | {
        name: 0.0 - F.col(name) for name, op in range_ops.items() if op.startswith(">")
    }
    rules = rules.withColumns(normalized_cols)
    thresholds = (
        rules.agg(
            *(F.sort_array(F.collect_set(name)).alias(name) for name in range_ops)
        )
        .first()
        .asDict()
    )
    ranks = (F.shiftright(F.col(name) + 1, 1).alias(name) for name in range_ops)
    ranked_rules = materialize(
        bucketize_by_thresholds(rules, thresholds).select("rule", "key", *ranks)
    )
    tree = _RangeTree(
        ranked_rules, {name: len(values) for name, values in thresholds.items()}
    )

    rows = table.select(
        *(
            _normalize_for_comparison(column(name), types[name]).alias(alias)
            for alias, (name, _, _) in criteria_by_alias.items()
        ),
        *(
            _metric_input(metric, name, types).alias(alias)
            for alias, (metric, name) in metric_specs.items()
        ),
    )
    steps = (
        F.shiftright(F.col(name) + int(op in ("<", ">")), 1).alias(name)
        for name, op in range_ops.items()
    )
    # Emit the steps through a generator; otherwise Spark would inline the whole bucket search into every downstream filter.
    bucketed = bucketize_by_thresholds(
        rows.dropna(subset=list(criteria_by_alias)).withColumns(normalized_cols),
        thresholds,
    )
    bucketed = bucketed.select(
        "key", *metric_specs, F.inline(F.array(F.struct(*steps)))
    )

    def run_aggregation(
        agg_fn: Callable[..., DataFrame], figures: Mapping[str, str]
    ) -> DataFrame:
        return materialize(agg_fn(bucketed, tree, figures))

    return run_concurrently(
        table.sparkSession,
        [partial(run_aggregation, *args) for args in _plan_aggregations(metric_specs)],
    )


def _metric_input(metric: str, col_name: str | None, types: ColumnTypes) -> Column:
    """Return a row's input value for a metric, or null if the row doesn't contribute to it."""
    if metric in AMOUNTS:
        return finite(col_name)
    if metric == "rows":
        return F.lit(True)
    value = nan_as_null(column(col_name), types[col_name])
    return F.when(value.isNull(), True) if metric == "missing" else value


def _plan_aggregations(
    metric_specs: Mapping[str, tuple[str, str | None]],
) -> Iterator[tuple[Callable, Mapping[str, str]]]:
    """Group the metrics into passes over the table. All moments share one pass, as do the quartiles of a column."""
    passes: dict[tuple[Callable, str | None], dict[str, str]] = {}
    for alias, (metric, name) in metric_specs.items():
        column_agg_fn = (
            _aggregate_quartiles if metric in QUARTILES else _aggregate_distinct_counts
        )
        passes.setdefault(
            (
                (_aggregate_moments, None)
                if metric in _MOMENTS_BY_METRIC
                else (column_agg_fn, name)
            ),
            {},
        )[alias] = metric
    return ((agg_fn, figures) for (agg_fn, _), figures in passes.items())


def _aggregate_moments(
    rows: DataFrame, tree: _RangeTree, figures: Mapping[str, str]
) -> DataFrame:
    moment_fns = {
        (name, moment): _MOMENT_AGGREGATES[moment]
        for name in figures
        for moment in _MOMENTS_BY_METRIC[figures[name]]
    }

    def get_moment_columns(name: str) -> list[Column]:
        return [
            F.col(f"{name}_{moment}") for moment in _MOMENTS_BY_METRIC[figures[name]]
        ]

    def merge_moments(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge partial moments, first recentring each sum of squares on the combined mean for numerical stability."""
        window = Window.partitionBy(*keys)
        for name in (name for name, metric in figures.items() if metric == "std"):
            sum_of_squares, count, total = get_moment_columns(name)
            delta = F.try_divide(total, count) - F.try_divide(
                F.sum(total).over(window), F.sum(count).over(window)
            )
            parts = parts.withColumn(
                f"{name}_squares", sum_of_squares + count * delta * delta
            )
        merge_exprs = (
            merge_fn(f"{name}_{moment}").alias(f"{name}_{moment}")
            for (name, moment), (_, merge_fn) in moment_fns.items()
        )
        return parts.groupBy(*keys).agg(*merge_exprs)

    def finalize_metric(name: str) -> Column:
        first, *rest = get_moment_columns(name)
        if figures[name] == "std":
            return F.sqrt(F.when(rest[0] > 1, first / (rest[0] - 1)))
        return F.try_divide(first, *rest) if figures[name] == "mean" else first

    partial_aggs = (
        agg_fn(name).alias(f"{name}_{moment}")
        for (name, moment), (agg_fn, _) in moment_fns.items()
    )
    merged = tree.gather(rows.groupBy(tree.place).agg(*partial_aggs), merge_moments)
    return merged.select(
        "rule", *(finalize_metric(name).alias(name) for name in figures)
    )


def _aggregate_distinct_counts(
    rows: DataFrame, tree: _RangeTree, figures: Mapping[str, str]
) -> DataFrame:
    """Count distinct values per rule from each value's *skyline*: its points that no other dominates in both steps.

    Each skyline point has weight +1, and each corner between adjacent points has weight -1. A rule matches a contiguous
    run of points and the corners between them, so the weights sum to 1 if it matches the value at all
    (Kaplan, Rubin, Sharir and Verbin, 2007).
    """
    *leading_dims, last_dim = tree.place
    min_steps = (
        _select_non_null_values(rows, tree, figures)
        .groupBy(*leading_dims, "value")
        .agg(F.min(last_dim).alias(last_dim))
    )
    preceding_window = (
        Window.partitionBy("key", "value")
        .orderBy(*tree.tops)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    corner = F.col("corner")
    skyline = min_steps.withColumn(
        "corner", F.min(last_dim).over(preceding_window)
    ).filter(corner.isNull() | (F.col(last_dim) < corner))
    weighted = skyline.select(
        *leading_dims,
        F.stack(F.lit(2), last_dim, F.lit(1), corner, F.lit(-1)).alias(
            last_dim, "size"
        ),
    )
    distinct_counts = tree.gather(
        _sizes(weighted.dropna(subset=last_dim), tree.place), _sizes
    )
    return distinct_counts.select(
        "rule", *(F.col("size").alias(name) for name in figures)
    )


def _aggregate_quartiles(
    rows: DataFrame, tree: _RangeTree, figures: Mapping[str, str]
) -> DataFrame:
    """Compute each rule's quartiles from a histogram of about sqrt(n) bins, expanding only the bins that contain one.

    Each bin edge is a single-value bin and needs no expansion. Values that occur at many steps are very likely to be edges.
    """
    value_counts = materialize(
        _select_non_null_values(rows, tree, figures)
        .groupBy(*tree.place, "value")
        .agg(F.count("*").alias("size"))
    )
    bin_edges = sample_bin_edges(value_counts, tree.place)
    bin_index = F.col("cell")
    binned = materialize(
        bucketize_by_thresholds(
            value_counts.withColumn("cell", F.col("value")), {"cell": bin_edges}
        )
    )
    position_cols = dict.fromkeys(("below", "present"), F.lit(None).cast("long"))
    histogram = tree.gather(
        _sizes(binned, [*tree.place, "cell"]), _sizes, apart=["cell"]
    )
    quartile_bins = materialize(
        select_quartile_bins(histogram.withColumns(position_cols), ["rule"], "cell")
    )

    edge_value = F.get(
        nested_literal(bin_edges, "array<double>"), F.shiftright(bin_index, 1)
    )
    edge_counts = quartile_bins.filter(bin_index % 2 == 1).select(
        "rule", *position_cols, edge_value.alias("value"), "size"
    )
    rule_ranks = with_join_hint(
        tree.ranked.select("rule", "key", F.struct(*tree.tops).alias("ranks")),
        tree.small,
    )
    interior_bins = materialize(
        quartile_bins.filter(bin_index % 2 == 0).drop("size").join(rule_ranks, "rule")
    )
    matches_rule = reduce(
        and_, (F.col(name) < F.col("ranks")[name] for name in tree.tops)
    )
    interior_counts = _sizes(
        binned.join(with_join_hint(interior_bins), ["key", "cell"]).filter(
            matches_rule
        ),
        ["rule", *position_cols, "value"],
    )
    quartile_exprs = (
        interpolate_quantile(QUARTILES[metric]).alias(name)
        for name, metric in figures.items()
    )
    return (
        select_quartile_bins(interior_counts.union(edge_counts), ["rule"], "value")
        .groupBy("rule")
        .agg(*quartile_exprs)
    )


def _select_non_null_values(
    rows: DataFrame, tree: _RangeTree, figures: Mapping[str, str]
) -> DataFrame:
    """Select the non-null values of the input column shared by all the given metrics."""
    return rows.select(*tree.place, F.col(next(iter(figures))).alias("value")).filter(
        F.isnotnull("value")
    )


def _sizes(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return parts.groupBy(*keys).agg(F.sum("size").alias("size"))
