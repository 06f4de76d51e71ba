"""Compute exact metrics for a DataFrame of requests (``asks``), with a scan cost independent of the request count.

Each request has a unique ``ask`` ID and the ``ARGUMENTS``: a metric of a column, with optional grouping and filter.
Requests that differ only in their threshold share a ``ladder``, a series of cumulative threshold steps (see the
``thresholds`` module); any other request is a single-step ladder. Rows are joined to ladders on their value or bucket
in each filter column, and match each ladder at most once. Moments and quartiles without a range filter are delegated
to the ``tallies`` module, since one row may contribute to hundreds of them.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    format_value,
    column,
    column_types,
    nested_literal,
    finite,
    is_finite,
    is_number_like,
    nan_as_null,
    number,
)
from tablelens.functions.literals import parse_as
from tablelens.operators.filters import Condition, require_columns
from tablelens.operators.joins import with_join_hint
from tablelens.operators.quantiles import QUARTILES, STATISTICS
from tablelens.operators.tallies import tallied_moments, tallied_quartiles
from tablelens.operators.thresholds import (
    THRESHOLDS_PER_SCAN,
    bucketize_by_thresholds,
    running_distinct_counts,
    running_moments,
    running_quartiles,
)
from tablelens.workspace import materialize, run_concurrently

COUNTS = ("rows", "present", "missing", "distinct_count")
AMOUNTS = ("total", *STATISTICS)
ARGUMENTS = (
    "figure",
    "column_name",
    "group_column",
    "filter_column",
    "filter_op",
    "filter_value",
)

_AGGREGATES = {
    "moments": running_moments,
    "distinct": running_distinct_counts,
    "quartiles": running_quartiles,
}
_TALLIES = {"moments": tallied_moments, "quartiles": tallied_quartiles}
# Roles a column can have in a request: projected for aggregation (_TAKEN) or used in a filter (_FILTERED).
_TAKEN = ("group_column", "counted", "measured")
_FILTERED = ("equated", "bounded")


def compute_metrics(
    table: DataFrame, asks: DataFrame, thresholds_per_scan: int = THRESHOLDS_PER_SCAN
) -> DataFrame:
    """Add ``group_value`` and ``value`` to materialized, validated requests, with one row per non-empty group.

    An ungrouped request always returns a row: if no rows match, ``COUNTS`` metrics are 0 and ``AMOUNTS`` are null.
    """
    requests_df = _with_column_roles(
        asks.filter(F.col("figure").isin(*COUNTS, *AMOUNTS)), table
    )
    [num_thresholds] = requests_df.agg(F.count_distinct("bounded", "threshold")).first()
    num_scans = num_thresholds // thresholds_per_scan + 1
    scan_no = F.pmod(F.xxhash64("bounded", "threshold"), F.lit(num_scans))
    empty_df = asks.select(
        "ask", F.lit("").alias("group_value"), F.lit(0.0).alias("value")
    ).limit(0)
    partial_dfs = (
        df
        for scan in range(num_scans)
        for df in _compute_aggregates(table, requests_df.filter(scan_no == scan))
    )
    results_df = reduce(DataFrame.union, partial_dfs, empty_df).withColumn(
        "_found", F.lit(True)
    )
    return (
        asks.join(results_df.hint("merge"), "ask", "left")
        .filter(F.isnull("group_column") | F.col("_found"))
        .withColumn(
            "value", F.coalesce("value", F.when(F.col("figure").isin(*COUNTS), 0.0))
        )
        .drop("_found")
    )


def sweep_thresholds(
    table: DataFrame,
    name: str,
    op: str,
    thresholds: DataFrame,
    metrics: Mapping[str, tuple[str, str | None]],
) -> DataFrame:
    """Compute metrics over the rows matching ``name op threshold``, for each distinct, finite ``threshold``.

    ``metrics`` maps each output column name to a ``(metric, input column)`` pair.
    """
    types = column_types(table)
    Condition(name, op, 0).check(types)
    for metric, input_col in [("mean", name), *metrics.values()]:
        validate_metric(metric, input_col, types)
    metric_specs = [
        {"label": label, "figure": metric, "column_name": input_col}
        for label, (metric, input_col) in metrics.items()
    ]
    threshold = F.col("threshold")
    requests_df = (
        thresholds.select(threshold.cast("double"))
        .filter(is_finite(threshold))
        .distinct()
        .select(
            threshold,
            F.inline(
                nested_literal(
                    metric_specs,
                    "array<struct<label string, figure string, column_name string>>",
                )
            ),
        )
        .withColumns(
            {
                "ask": F.struct(threshold, "label"),
                "group_column": F.lit(None).cast("string"),
            }
        )
        .withColumns(
            {
                "filter_column": F.lit(name),
                "filter_op": F.lit(op),
                "filter_value": threshold.cast("string"),
            }
        )
    )
    pivot_exprs = (
        F.max(F.when(F.col("label") == label, F.col("value"))).alias(label)
        for label in metrics
    )
    count_casts = {
        label: column(label).cast("long")
        for label, (metric, _) in metrics.items()
        if metric in COUNTS
    }
    return (
        compute_metrics(table, materialize(requests_df))
        .groupBy(threshold)
        .agg(*pivot_exprs)
        .withColumns(count_casts)
    )


def validate_metric(figure: str, name: str | None, types: ColumnTypes) -> None:
    """Raise ``InvalidRequest`` if the metric is unknown or can't be computed on the given column."""
    if figure not in (*COUNTS, *AMOUNTS):
        raise InvalidRequest(f"unknown figure {figure!r}")
    if figure != "rows" or name is not None:
        require_columns(types, [name])
    if figure in AMOUNTS and not is_number_like(types[name]):
        raise InvalidRequest(f"column {name!r} is not numeric")


def get_numeric_columns(table: DataFrame) -> list[str]:
    return [
        name
        for name, data_type in column_types(table).items()
        if is_number_like(data_type)
    ]


def select_metric_by_name(names: Iterable[str]) -> Column:
    """Select the column in ``names`` that matches the row's ``figure`` value, cast to double."""
    return F.coalesce(
        *(F.when(F.col("figure") == name, F.col(name).cast("double")) for name in names)
    )


def _with_column_roles(asks: DataFrame, table: DataFrame) -> DataFrame:
    metric = F.col("figure")
    is_equality = F.col("filter_op") == "="
    literal = parse_as(F.col("filter_value"), DoubleType()) + 0.0
    numeric_key = F.when(
        F.col("filter_column").isin(get_numeric_columns(table)), literal.cast("string")
    )
    agg_type = F.when(metric.isin(*QUARTILES), "quartiles").when(
        metric == "distinct_count", "distinct"
    )
    return asks.select(
        *("ask", "figure", "group_column", "filter_op"),
        agg_type.otherwise("moments").alias("aggregate"),
        F.when(metric.isin(*COUNTS[1:]), F.col("column_name")).alias("counted"),
        F.when(metric.isin(*AMOUNTS), F.col("column_name")).alias("measured"),
        F.when(is_equality, F.col("filter_column")).alias("equated"),
        F.when(~is_equality, F.col("filter_column")).alias("bounded"),
        F.when(
            is_equality & F.isnotnull("filter_column"),
            numeric_key.otherwise(F.col("filter_value")),
        ).alias("key"),
        F.when(~is_equality, literal).alias("threshold"),
    )


def _compute_aggregates(table: DataFrame, asks: DataFrame) -> list[DataFrame]:
    """Return one materialized ``(ask, group_value, value)`` DataFrame per aggregation type that the requests need."""
    steps = materialize(_with_threshold_steps(asks))
    sorted_sets = {
        name: F.sort_array(F.collect_set(name)).alias(name)
        for name in (*_TAKEN, *_FILTERED, "threshold")
    }
    thresholds = dict(
        steps.dropna(subset="bounded")
        .groupBy("bounded")
        .agg(sorted_sets.pop("threshold"))
        .collect()
    )
    # Safe to collect: unfiltered requests produce at most one ladder per pair of columns.
    unfiltered_ladders = F.collect_set(
        F.when(F.isnull(F.coalesce(*_FILTERED)), F.struct("ladder", *_TAKEN))
    )
    is_tallied = F.col("aggregate").isin(*_TALLIES) & F.isnull("bounded")

    def run_aggregation(agg_spec: Row) -> DataFrame:
        agg_steps_df = steps.filter(
            (F.col("aggregate") == agg_spec.aggregate)
            & (is_tallied == agg_spec.is_tallied)
        )
        if agg_spec.is_tallied:
            metrics_df = _TALLIES[agg_spec.aggregate](table, agg_steps_df).withColumn(
                "step", F.lit(1)
            )
        else:
            matched_df = _rows_by_step(table, agg_steps_df, agg_spec, thresholds)
            metrics_df = _AGGREGATES[agg_spec.aggregate](
                matched_df, ["ladder", "group_value"]
            )
        value = select_metric_by_name(
            name for name in metrics_df.columns if name in (*COUNTS, *AMOUNTS)
        ).alias("value")
        requests_df = with_join_hint(
            agg_steps_df.select("ladder", "step", "ask", "figure")
        )
        return materialize(
            metrics_df.join(requests_df, ["ladder", "step"]).select(
                "ask", "group_value", value
            )
        )

    by_agg_type = steps.groupBy("aggregate", is_tallied.alias("is_tallied"))
    agg_specs = by_agg_type.agg(
        *sorted_sets.values(), unfiltered_ladders.alias("unfiltered")
    ).collect()
    return run_concurrently(
        table.sparkSession,
        [partial(run_aggregation, agg_spec) for agg_spec in agg_specs],
    )


def _with_threshold_steps(asks: DataFrame) -> DataFrame:
    """Add each request's ``ladder`` ID, its ``step`` and the ladder's highest step, ``top``.

    Range filters also get the buckets that their step adds, from ``first`` to ``last``. For lower-bound filters,
    bucket indices are negated through ``sign`` so that every ladder accumulates in ascending order.
    """
    column_window = Window.partitionBy("bounded")
    ladder_window = Window.partitionBy("bounded", "ladder")
    sign = F.col("sign")
    threshold_bucket = F.col("own_interval")
    min_bucket = F.when(sign > 0, 0).otherwise(
        -F.max(threshold_bucket).over(column_window) - 1
    )
    preceding_window = ladder_window.orderBy("last").rangeBetween(
        Window.unboundedPreceding, -1
    )
    asks = asks.withColumn(
        "sign",
        F.when(
            F.isnotnull("bounded") & F.col("filter_op").startswith(">"), -1
        ).otherwise(1),
    )
    asks = asks.withColumn(
        "ladder",
        F.xxhash64(F.to_json(F.struct("aggregate", *_TAKEN, *_FILTERED, "key", sign))),
    )
    range_df = (
        asks.dropna(subset="bounded")
        .withColumn(
            "own_interval",
            2 * F.dense_rank().over(column_window.orderBy("threshold")) - 1,
        )
        .withColumn(
            "last",
            sign * threshold_bucket - F.col("filter_op").isin("<", ">").cast("int"),
        )
        .withColumn(
            "first", F.coalesce(F.max("last").over(preceding_window) + 1, min_bucket)
        )
        .withColumn("step", F.dense_rank().over(ladder_window.orderBy("last")))
        .withColumn("top", F.max("step").over(ladder_window))
    )
    non_range_df = asks.filter(F.isnull("bounded")).withColumns(
        {"step": F.lit(1), "top": F.lit(1)}
    )
    return range_df.unionByName(non_range_df, allowMissingColumns=True)


def _rows_by_step(
    table: DataFrame,
    steps: DataFrame,
    agg_spec: Row,
    thresholds: Mapping[str, Sequence],
) -> DataFrame:
    """Return one record per ladder and matching row, with its step, group and input value (``number`` or ``text``)."""
    types = column_types(table)

    def build_role_array(
        role: str, to_expr: Callable[[str], Column], data_type: str
    ) -> Column:
        return F.array(*map(to_expr, agg_spec[role])).cast(f"array<{data_type}>")

    def get_column_index(role: str) -> Column:
        return (
            F.array_position(build_role_array(role, F.lit, "string"), F.col(role)).cast(
                "int"
            )
            - 1
        )

    def normalize_filter_column(name: str) -> Column:
        """Normalize a column for comparison. Adding 0.0 converts -0.0 to 0.0."""
        return (
            nan_as_null(number(name), DoubleType()) + 0.0
            if is_number_like(types[name])
            else column(name)
        )

    filter_cols = {
        f"key{key_no}": name
        for key_no, name in enumerate([*agg_spec.equated, *agg_spec.bounded])
    }
    projected_df = table.select(
        build_role_array(
            "group_column",
            lambda name: format_value(column(name), types[name]),
            "string",
        ).alias("groups"),
        build_role_array(
            "counted",
            lambda name: nan_as_null(column(name), types[name]).cast("string"),
            "string",
        ).alias("texts"),
        build_role_array("measured", finite, "double").alias("numbers"),
        *(
            normalize_filter_column(name).alias(key)
            for key, name in filter_cols.items()
        ),
    )
    matched_dfs = []
    if filter_cols:
        thresholds_by_key = {
            key: thresholds[filter_cols[key]]
            for key in list(filter_cols)[len(agg_spec.equated) :]
        }
        join_keys = F.posexplode(
            F.array(*(F.col(key).cast("string") for key in filter_cols))
        ).alias("key_no", "key")
        lookup_df = (
            steps.dropna("all", subset=_FILTERED)
            .dropDuplicates(["ladder", "step"])
            .withColumn("interval", F.explode_outer(F.sequence("first", "last")))
            .select(
                F.coalesce(
                    get_column_index("equated"),
                    len(agg_spec.equated) + get_column_index("bounded"),
                ).alias("key_no"),
                F.coalesce("key", F.abs("interval").cast("string")).alias("key"),
                *(
                    "ladder",
                    "step",
                    "top",
                    *(get_column_index(role).alias(role) for role in _TAKEN),
                ),
            )
        )
        matched_dfs.append(
            bucketize_by_thresholds(projected_df, thresholds_by_key)
            .select("*", join_keys)
            .join(with_join_hint(lookup_df), ["key_no", "key"])
        )
    if agg_spec.unfiltered:
        unfiltered_ladders = [
            {"ladder": request.ladder, "step": 1, "top": 1}
            | {
                role: agg_spec[role].index(request[role])
                for role in _TAKEN
                if request[role] is not None
            }
            for request in agg_spec.unfiltered
        ]
        fields_ddl = ", ".join(f"{name} int" for name in ("step", "top", *_TAKEN))
        matched_dfs.append(
            projected_df.select(
                "*",
                F.inline(
                    nested_literal(
                        unfiltered_ladders, f"array<struct<ladder long, {fields_ddl}>>"
                    )
                ),
            )
        )
    value_exprs = (
        F.get("groups", F.col("group_column")).alias("group_value"),
        F.get("numbers", F.col("measured")).alias("number"),
        F.get("texts", F.col("counted")).alias("text"),
    )
    return reduce(
        DataFrame.union,
        (df.select("ladder", "step", "top", *value_exprs) for df in matched_dfs),
    )
