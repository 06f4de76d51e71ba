"""Compute metrics with multiple filter conditions, multiple grouping columns, a top-N limit or a correlation.

Requests in a batch share table scans: each row is exploded into one record per matching request, and the records are
aggregated in the same task. Rows that match no request are filtered out at the scan.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    is_floating,
    nan_as_null,
    number,
)
from tablelens.operators.covariances import pearson
from tablelens.operators.features import is_usable
from tablelens.operators.figures import AMOUNTS, validate_metric, select_metric_by_name
from tablelens.operators.filters import Condition, require_columns
from tablelens.operators.quantiles import QUARTILES, summarize_values
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently

CORRELATION = "correlation"
# Number of input columns each metric takes.
METRIC_ARITY = {
    "rows": 0,
    "distinct_count": 1,
    **dict.fromkeys(AMOUNTS, 1),
    CORRELATION: 2,
}
ANSWER_SCHEMA = "request_no long, groups array<string>, row_count long, figure double"


@dataclass(frozen=True)
class CompoundRequest:
    """A request for a ``METRIC_ARITY`` metric of ``columns``, per group, over the rows matching all ``conditions``.

    Rows with null, NaN or infinity in a filter or metric column are skipped, but null is a valid grouping key.
    ``top`` keeps the N groups with the highest values; ties are broken by grouping key, ascending with nulls first.
    """

    figure: str
    columns: Sequence[str] = ()
    group_by: Sequence[str] = ()
    conditions: Sequence[Condition] = ()
    top: int | None = None

    def check(self, types: ColumnTypes) -> None:
        if self.figure not in METRIC_ARITY:
            raise InvalidRequest(f"unknown figure {self.figure!r}")
        if len(self.columns) != METRIC_ARITY[self.figure]:
            raise InvalidRequest(
                f"{self.figure} takes {METRIC_ARITY[self.figure]} columns, not {len(self.columns)}"
            )
        for name in self.columns:
            validate_metric(
                "mean" if self.figure == CORRELATION else self.figure, name, types
            )
        require_columns(types, self.group_by)
        for name in self.group_by:
            if not isinstance(types[name], AtomicType):
                raise InvalidRequest(
                    f"column {name!r} is nested, so rows can't be grouped by it"
                )
        for condition in self.conditions:
            condition.check(types)
            if condition.value is None or condition.warning(types):
                raise InvalidRequest(
                    f"column {condition.column!r} can't be compared with {condition.value!r}"
                )
        if self.top is not None and self.top < 1:
            raise InvalidRequest(f"a top list needs at least one place, not {self.top}")


def compute_compound_answers(
    table: DataFrame, requests: Mapping[int, CompoundRequest]
) -> DataFrame:
    """Return one ``ANSWER_SCHEMA`` row per request and non-empty group. ``requests`` is keyed by request number."""
    spark = table.sparkSession
    types = column_types(table)
    by_aggregator: dict[Callable, dict[int, CompoundRequest]] = {}
    for request_no, request in requests.items():
        request.check(types)
        aggregators = dict.fromkeys(QUARTILES, _aggregate_quartiles) | {
            "distinct_count": _aggregate_distinct_counts
        }
        by_aggregator.setdefault(
            aggregators.get(request.figure, _aggregate_moments), {}
        )[request_no] = request

    def compute_batch(
        aggregator: Callable, batch: Mapping[int, CompoundRequest]
    ) -> DataFrame:
        group_cols = [
            f"group{i}"
            for i in range(max(len(request.group_by) for request in batch.values()))
        ]
        metrics_df = materialize(
            aggregator(
                _match_rows_to_requests(table, batch, group_cols),
                ["request_no", "figure", *group_cols],
            )
        )
        request_dfs = (
            _select_request_results(metrics_df, request_no, request, group_cols, types)
            for request_no, request in batch.items()
        )
        return reduce(DataFrame.union, request_dfs)

    answer_dfs = run_concurrently(
        spark, [partial(compute_batch, *entry) for entry in by_aggregator.items()]
    )
    return reduce(
        DataFrame.union, answer_dfs, create_local_table(spark, [], ANSWER_SCHEMA)
    )


def _match_rows_to_requests(
    table: DataFrame, requests: Mapping[int, CompoundRequest], group_cols: Sequence[str]
) -> DataFrame:
    """Return one record per row and matching request, with its grouping keys as strings and its metric inputs."""
    types = column_types(table)

    def to_string(name: str) -> Column:
        value = nan_as_null(column(name), types[name])
        return (value + 0.0 if is_floating(types[name]) else value).cast("string")

    def build_predicate(request: CompoundRequest) -> Column:
        is_valid = is_usable(
            table,
            [*request.columns, *(condition.column for condition in request.conditions)],
        )
        return reduce(
            and_,
            (condition.matches(types) for condition in request.conditions),
            is_valid,
        )

    def build_record(request_no: int, request: CompoundRequest) -> Column:
        fields = {
            "request_no": F.lit(request_no).cast("long"),
            "figure": F.lit(request.figure),
        }
        fields |= dict.fromkeys([*group_cols, "text"], F.lit(None).cast("string"))
        fields |= dict.fromkeys(["value", "other"], F.lit(None).cast("double"))
        fields.update(zip(group_cols, map(to_string, request.group_by)))
        if request.figure == "distinct_count":
            fields["text"] = to_string(*request.columns)
        else:
            fields.update(zip(["value", "other"], map(number, request.columns)))
        return F.struct(*(expr.alias(name) for name, expr in fields.items()))

    predicates = [build_predicate(request) for request in requests.values()]
    records = F.array(
        *(
            F.when(predicate, build_record(*entry))
            for predicate, entry in zip(predicates, requests.items())
        )
    )
    return (
        table.filter(reduce(or_, predicates))
        .select(F.inline(records))
        .dropna(subset="request_no")
    )


def _aggregate_moments(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    agg_funcs = {
        "total": F.sum,
        "mean": F.avg,
        "std": F.stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    both_vary = (F.min("value") < F.max("value")) & (F.min("other") < F.max("other"))
    metrics = {name: agg_func("value") for name, agg_func in agg_funcs.items()} | {
        "rows": F.count("*"),
        CORRELATION: F.when(
            both_vary,
            pearson(
                F.covar_pop("value", "other"), F.var_pop("value"), F.var_pop("other")
            ),
        ),
    }
    summary_df = offers.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return summary_df.select(
        *keys,
        F.col("rows").alias("row_count"),
        select_metric_by_name(metrics).alias("result"),
    )


def _aggregate_distinct_counts(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    distinct_count = F.count_distinct("text").cast("double")
    return offers.groupBy(*keys).agg(
        F.count("*").alias("row_count"), distinct_count.alias("result")
    )


def _aggregate_quartiles(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summarize_values(offers, keys).select(
        *keys, "row_count", select_metric_by_name(QUARTILES).alias("result")
    )


def _select_request_results(
    metrics_df: DataFrame,
    request_no: int,
    request: CompoundRequest,
    group_cols: Sequence[str],
    types: ColumnTypes,
) -> DataFrame:
    """Return the result rows of one request. For a top-N request, each task emits only its local top N."""
    request_df = metrics_df.filter(F.col("request_no") == request_no)
    if request.top:
        sort_keys = (
            F.col(group_col).cast(types[name])
            for group_col, name in zip(group_cols, request.group_by)
        )
        request_df = request_df.orderBy(F.desc("result"), *sort_keys).limit(request.top)
    return request_df.select(
        "request_no",
        F.array(*group_cols[: len(request.group_by)]),
        "row_count",
        "result",
    )
