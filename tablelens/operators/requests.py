"""Schema and helpers for the analysis requests table: one row per request, with unused arguments set to null."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import ColumnTypes
from tablelens.operators.filters import Condition
from tablelens.operators.trends import Trend
from tablelens.sources.tables import pages

# Allowed values of the ``analysis`` column.
TREND_ANALYSIS = "Trend Analysis"
DATA_CLEANING = "Data Cleaning"
MACHINE_LEARNING = "Machine Learning tasks"
CHAT = "GPT Analysis"
ANALYSES = (TREND_ANALYSIS, DATA_CLEANING, MACHINE_LEARNING, CHAT)

# Allowed values of the ``task`` column.
CLASSIFICATION = "Predictive Classification"
REGRESSION = "Regression Model"
CLUSTERING = "Cluster Model"
TASKS = (CLASSIFICATION, REGRESSION, CLUSTERING)

ARGUMENT_SCHEMA = (
    "analysis string, x_column string, y_column string, filter_column string, filter_op string, "
    "filter_value string, task string, targets array<string>, features array<string>"
)
REQUEST_SCHEMA = f"request_id long, session_id long, {ARGUMENT_SCHEMA}"

# Requests are used to build Spark plans, so they are collected to the driver in pages of this size.
PAGE_REQUESTS = 48


def paginate_requests(
    requests: DataFrame, analysis: str | None = None
) -> Iterator[list[Row]]:
    """Yield pages of requests ordered by ``request_id``, optionally filtered by analysis type."""
    filtered = (
        requests if analysis is None else requests.filter(F.col("analysis") == analysis)
    )
    return pages(filtered, "request_id", PAGE_REQUESTS)


def parse_trend_request(request: Row) -> Trend:
    condition = Condition(
        request.filter_column, request.filter_op, request.filter_value
    )
    return Trend(
        request.x_column,
        request.y_column,
        None if request.filter_column is None else condition,
    )


def paginate_trends(requests: DataFrame) -> Iterator[dict[int, Trend]]:
    """Yield pages of parsed trend requests, keyed by request ID."""
    for page in paginate_requests(requests, TREND_ANALYSIS):
        yield {request.request_id: parse_trend_request(request) for request in page}


def paginate_valid_trends(
    requests: DataFrame, types: ColumnTypes
) -> Iterator[dict[int, Trend]]:
    """Like ``paginate_trends``, but skip requests that fail validation against the column types."""
    for trends in paginate_trends(requests):
        yield {
            request_id: trend
            for request_id, trend in trends.items()
            if get_validation_error(trend, types) is None
        }


def get_validation_error(trend: Trend, types: ColumnTypes) -> str | None:
    """Validate a trend against the column types and return the error message, or None if it is valid."""
    try:
        trend.check(types)
    except InvalidRequest as error:
        return str(error)
    return None
