"""Replay analyst sessions in request order, applying each cleaning request to the requests that follow it.

All sessions start from the same table and use the same cleaning rules, so a request's input depends only on its
``version``: the number of preceding cleaning requests in its session. Each version is computed, counted and written
once, and requests on the same version share scans and model fits across sessions.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from tablelens.operators.cleaning import (
    Cleaner,
    confirm_formats,
    get_applicable_formats,
)
from tablelens.operators.ordering import with_offset
from tablelens.operators.requests import (
    CHAT,
    DATA_CLEANING,
    MACHINE_LEARNING,
    TREND_ANALYSIS,
    paginate_requests,
    parse_trend_request,
)
from tablelens.plans.model_requests import ModelFitCache, answer_model_request
from tablelens.plans.trends import answer_trends
from tablelens.sources.stored import OutputFolder, StoredTable, filter_unprocessed_rows
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently

STATUS_SCHEMA = (
    "request_id long, session_id long, status string, input_rows long, output_rows long, reason string, "
    "version long, cleans boolean"
)


def replay_sessions(
    table: DataFrame,
    requests: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output_path: str,
    key: str,
) -> OutputFolder:
    """Run the requests not yet recorded in the ``status`` table. Every session starts from ``table``.

    A request's status is "ok", "invalid", "chat" (handled by the chat jobs) or "ignored". A request with ``cleans``
    set produces the table ``cleaned-<its version + 1>``. Models are written to ``session-<id>/request-<id>``, and
    the plot points of each batch of trend requests to ``trends-<first request id>``.
    """
    tables = OutputFolder(table.sparkSession, output_path)
    status_table = tables.table("status")
    versions = _TableVersions(table, format_rules, variant_rules, key, tables)
    for page in paginate_requests(materialize(_pending(requests, status_table))):
        for version in sorted({request.version for request in page}):
            versions.run(
                [request for request in page if request.version == version], version
            )
    status_table.create_if_absent(STATUS_SCHEMA)
    return tables


def _pending(requests: DataFrame, status_table: StoredTable) -> DataFrame:
    """Return unprocessed requests with their ``version``, which also counts cleaning requests from earlier runs."""
    is_cleaning = F.col("analysis").eqNullSafe(DATA_CLEANING)
    history = filter_unprocessed_rows(
        status_table, requests, ["request_id"]
    ).withColumns({"cleans": is_cleaning, "_pending": F.lit(True)})
    if status_table.exists():
        completed_cleanings = (
            status_table.read()
            .filter("cleans")
            .select("request_id", "session_id", "cleans")
        )
        history = history.unionByName(completed_cleanings, allowMissingColumns=True)
    return with_offset(
        history, "version", F.col("cleans").cast("long"), ["session_id"], "request_id"
    ).filter("_pending")


class _RequestOutcome(NamedTuple):
    request: Row
    status: str
    output_rows: int | None = None
    reason: str | None = None


@dataclass
class _TableVersions:
    original: DataFrame
    format_rules: DataFrame
    variant_rules: DataFrame
    key: str
    tables: OutputFolder
    _sizes: dict[int, int] = field(default_factory=dict)
    _cleaner: Cleaner | None = None

    def table(self, version: int) -> DataFrame:
        """Return the table after ``version`` cleaning passes, computing and writing it on first access."""
        if not version:
            return self.original
        stored_table = self.tables.table(f"cleaned-{version}")
        if not stored_table.exists():
            previous_df = self.table(version - 1)
            observation = Observation()
            cleaned_df = self._cleaner_for(previous_df).clean(previous_df, self.key)
            stored_table.replace(
                cleaned_df.observe(observation, F.count("*").alias("rows"))
            )
            self._sizes[version] = observation.get["rows"]
        return stored_table.read()

    def size(self, version: int) -> int:
        """Return a version's cached row count, observed on write if this run wrote it and otherwise counted once."""
        table = self.table(version)
        if version not in self._sizes:
            self._sizes[version] = table.count()
        return self._sizes[version]

    def run(self, requests: Sequence[Row], version: int) -> None:
        """Run one version's requests concurrently. Cleaning requests are recorded last to match session order."""
        table = self.table(version)
        requests_by_type = defaultdict(dict)
        record_outcomes = partial(self._record, input_rows=self.size(version))
        for request in requests:
            is_runnable = request.analysis in (
                TREND_ANALYSIS,
                DATA_CLEANING,
                MACHINE_LEARNING,
            )
            requests_by_type[request.analysis if is_runnable else None][
                request.request_id
            ] = request
        trend_requests, cleaning_requests, model_requests, other_requests = (
            requests_by_type[analysis]
            for analysis in (TREND_ANALYSIS, DATA_CLEANING, MACHINE_LEARNING, None)
        )
        fit_cache = ModelFitCache(table, model_requests.values(), self.key)

        def run_trend_requests() -> None:
            trends = {
                request_id: parse_trend_request(request)
                for request_id, request in trend_requests.items()
            }
            record_outcomes(
                _RequestOutcome(
                    trend_requests[outcome.request_id],
                    "invalid" if outcome.reason else "ok",
                    outcome.points,
                    outcome.reason,
                )
                for outcome in answer_trends(
                    table,
                    trends,
                    f"{self.tables.path}/trends-{min(trend_requests)}",
                    self.key,
                )
            )

        def run_model_request(request: Row) -> None:
            outcome = answer_model_request(
                fit_cache, request, f"{self.tables.path}/session-{request.session_id}"
            )
            record_outcomes(
                [
                    _RequestOutcome(
                        request, outcome.status, outcome.scored_rows, outcome.reason
                    )
                ]
            )

        def record_skipped_requests() -> None:
            record_outcomes(
                _RequestOutcome(
                    skipped, "chat" if skipped.analysis == CHAT else "ignored"
                )
                for skipped in other_requests.values()
            )

        batch_tasks = {
            partial(self.table, version + 1): cleaning_requests,
            run_trend_requests: trend_requests,
            record_skipped_requests: other_requests,
        }
        tasks = [task for task, batch in batch_tasks.items() if batch] + [
            partial(run_model_request, model_request)
            for model_request in model_requests.values()
        ]
        run_concurrently(self.tables.spark, tasks)
        if cleaning_requests:
            cleaned_row_count = self.size(version + 1)
            record_outcomes(
                _RequestOutcome(request, "ok", cleaned_row_count)
                for request in cleaning_requests.values()
            )

    def _cleaner_for(self, table: DataFrame) -> Cleaner:
        """Return a cleaner for ``table``. Variant rules resolve once, as versions share a schema; formats depend on the data."""
        if self._cleaner is None:
            self._cleaner = Cleaner.prepare(
                table, self.format_rules, self.variant_rules
            )
            return self._cleaner
        return replace(
            self._cleaner,
            formats=confirm_formats(
                table, get_applicable_formats(table, self.format_rules)
            ),
        )

    def _record(self, outcomes: Iterable[_RequestOutcome], input_rows: int) -> None:
        rows = [
            (
                request.request_id,
                request.session_id,
                status,
                input_rows,
                *results,
                request.version,
                request.cleans,
            )
            for request, status, *results in outcomes
        ]
        self.tables.table("status").append(
            create_local_table(self.tables.spark, rows, STATUS_SCHEMA)
        )
