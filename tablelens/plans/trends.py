"""Compute the plot points for trend requests."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tablelens.functions.columns import column_types
from tablelens.operators.requests import get_validation_error, paginate_trends
from tablelens.operators.trends import Trend, select_points_by_request
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.sources.tables import create_local_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "request_id long, status string, points long, reason string, warning string"
)


class TrendOutcome(NamedTuple):
    """Result of a trend request. ``status`` is "ok", "no_points" or "invalid"; ``reason`` is the validation error."""

    request_id: int
    status: str
    points: int | None = None
    reason: str | None = None
    warning: str | None = None


def answer_trend_requests(
    table: DataFrame, requests: DataFrame, output_path: str, key: str
) -> OutputFolder:
    """Run all trend requests and write ``points`` (partitioned by request) and ``report``. A rerun overwrites both."""
    pages = paginate_trends(requests)
    answer_trends(table, next(pages, {}), output_path, key)
    for trends in pages:
        answer_trends(table, trends, output_path, key, append=True)
    return OutputFolder(table.sparkSession, output_path)


def answer_trends(
    table: DataFrame,
    trends: Mapping[int, Trend],
    output_path: str,
    key: str,
    append: bool = False,
) -> list[TrendOutcome]:
    """Validate a batch of trends keyed by request id, and write the points of the valid ones in a single scan."""
    tables = OutputFolder(table.sparkSession, output_path)
    data_types = column_types(table)
    write_table = StoredTable.append if append else StoredTable.replace
    validation_errors = {
        request_id: get_validation_error(trend, data_types)
        for request_id, trend in trends.items()
    }
    valid_trends = {
        request_id: trend
        for request_id, trend in trends.items()
        if not validation_errors[request_id]
    }

    points_df = select_points_by_request(table, valid_trends, key)
    observation = Observation()
    count_exprs = [
        F.count_if(F.col("request_id") == request_id).alias(str(request_id))
        for request_id in valid_trends
    ]
    write_table(
        tables.table("points"),
        points_df.observe(observation, *count_exprs) if valid_trends else points_df,
        partition_by=["request_id"],
    )
    point_counts = observation.get if valid_trends else {}

    outcomes = [
        TrendOutcome(request_id, "invalid", reason=error)
        for request_id, error in validation_errors.items()
        if error
    ]
    for request_id, trend in valid_trends.items():
        warning = trend.condition.warning(data_types) if trend.condition else None
        if warning:
            log.warning("request %d: %s", request_id, warning)
        point_count = point_counts[str(request_id)]
        outcomes.append(
            TrendOutcome(
                request_id,
                "ok" if point_count else "no_points",
                point_count,
                warning=warning,
            )
        )
    write_table(
        tables.table("report"),
        create_local_table(tables.spark, outcomes, REPORT_SCHEMA),
    )
    return sorted(outcomes)
