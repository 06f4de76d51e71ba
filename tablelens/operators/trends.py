"""Prepare data for plots of Y against X: points, previews, density grids and per-category summaries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    finite,
    is_finite,
    nan_as_null,
    number,
)
from tablelens.operators.filters import (
    Condition,
    any_present,
    drop_all_missing,
    filter_rows,
    require_columns,
)
from tablelens.operators.ordering import top_n_per_group
from tablelens.operators.quantiles import summarize_values


@dataclass(frozen=True)
class Trend:
    """A plot of numeric ``y`` against ``x``. Without a condition, only rows missing both values are dropped."""

    x: str | None
    y: str | None
    condition: Condition | None = None

    def check(self, types: ColumnTypes) -> None:
        require_columns(types, [self.x, self.y])
        if not isinstance(types[self.y], NumericType):
            raise InvalidRequest(f"the Y column {self.y!r} is not numeric")
        if self.condition:
            self.condition.check(types)

    def matches(self, types: ColumnTypes) -> Column:
        self.check(types)
        return (
            self.condition.matches(types)
            if self.condition
            else any_present(types, [self.x, self.y])
        )


def select_trend_points(table: DataFrame, trend: Trend, key: str) -> DataFrame:
    """Select ``key`` and both axis columns from matching rows, keeping their names and converting NaN to null."""
    types = column_types(table)
    trend.check(types)
    rows = (
        filter_rows(table, trend.condition)
        if trend.condition
        else drop_all_missing(table, [trend.x, trend.y])
    )
    names = dict.fromkeys([key, trend.x, trend.y])
    return rows.select(
        [nan_as_null(column(name), types[name]).alias(name) for name in names]
    )


def select_points_by_request(
    table: DataFrame, trends: Mapping[int, Trend], key: str
) -> DataFrame:
    """Select the points of several trends, keyed by request ID, in a single scan. Supports streaming DataFrames.

    Returns ``request_id``, ``key``, ``x_number``, ``x_text`` and ``y``; the data type of X determines which
    of its two columns is populated.
    """
    types = column_types(table)
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    fields = []
    for request_id, trend in trends.items():
        matched_id = F.when(trend.matches(types), F.lit(request_id).cast("long"))
        x, y = (nan_as_null(column(name), types[name]) for name in (trend.x, trend.y))
        if isinstance(types[trend.x], NumericType):
            fields += [matched_id, x.cast("double"), null_string, y.cast("double")]
        else:
            fields += [matched_id, null_double, x.cast("string"), y.cast("double")]
    fields = fields or [F.lit(None).cast("long"), null_double, null_string, null_double]
    points = F.stack(F.lit(len(trends) or 1), *fields).alias(
        "request_id", "x_number", "x_text", "y"
    )
    return (
        table.select(column(key), points)
        .filter(F.col("request_id").isNotNull())
        .select("request_id", column(key), "x_number", "x_text", "y")
    )


def preview_matches(
    table: DataFrame,
    conditions: Mapping[int, Condition],
    key: str,
    display_columns: Sequence[str],
    limit: int = 10,
) -> DataFrame:
    """Return each condition's first ``limit`` rows by ``key``, with their ``row_no`` and the total ``matches``."""
    types = column_types(table)
    matched_ids = [
        F.when(condition.matches(types), request_id)
        for request_id, condition in conditions.items()
    ]
    output_columns = [column(name) for name in (key, *display_columns)]
    rows = table.select(
        F.explode(F.array(matched_ids).cast("array<long>")).alias("request_id"),
        *output_columns,
    )
    rows = rows.filter(F.col("request_id").isNotNull())
    match_counts = rows.groupBy("request_id").agg(F.count("*").alias("matches"))
    top_rows = top_n_per_group(rows, ["request_id"], [column(key)], limit, "row_no")
    return top_rows.join(match_counts, "request_id").select(
        "request_id", "row_no", *output_columns, "matches"
    )


def compute_density_grid(table: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """Bin the finite points into a 2D grid over their full range, and return each non-empty bin's count and means."""
    require_columns(column_types(table), [x, y])
    points = table.select(number(x).alias("x"), number(y).alias("y"))
    points = points.filter(is_finite(F.col("x")) & is_finite(F.col("y")))
    x_min, x_max, y_min, y_max = points.agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    ).first()

    def bin_index(axis: str, low: float | None, high: float | None) -> Column:
        position = (
            F.lit(0)
            if low == high
            else F.floor(bins * (F.col(axis) - low) / (high - low))
        )
        return F.least(position, F.lit(bins - 1)).cast("int").alias(f"{axis}_bin")

    return points.groupBy(
        bin_index("x", x_min, x_max), bin_index("y", y_min, y_max)
    ).agg(
        F.count("*").alias("points"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
    )


def summarize_by_category(table: DataFrame, x: str, y: str) -> DataFrame:
    """Compute box plot statistics: the mean, range and quartiles of ``y`` for each value of ``x``, including null."""
    require_columns(column_types(table), [x, y])
    values = table.select(column(x).alias("category"), finite(y).alias("value"))
    return summarize_values(values, ["category"]).select(
        F.col("category").alias(x),
        "row_count",
        F.col("present").alias("points"),
        *("mean", "min_value", "q25", "q50", "q75", "max_value"),
    )
