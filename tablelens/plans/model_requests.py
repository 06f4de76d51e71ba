"""Run model requests, each of which specifies a task, targets and features."""

import threading
from collections.abc import Callable, Hashable, Iterable, Sequence
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import column_types
from tablelens.operators.classification import fit_logistic
from tablelens.operators.clustering import fit_kmeans
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.filters import select_columns
from tablelens.operators.regression import (
    LinearModel,
    validate_regression_columns,
    fit_regressions,
)
from tablelens.operators.requests import (
    CLASSIFICATION,
    CLUSTERING,
    MACHINE_LEARNING,
    REGRESSION,
    paginate_requests,
)
from tablelens.operators.splits import is_test_row
from tablelens.plans.modelling import (
    ModelReport,
    cluster_rows,
    train_classifier,
    train_regression,
)
from tablelens.sources.stored import OutputFolder, filter_unprocessed_rows
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently

RESULT_SCHEMA = "request_id long, status string, fit_rows long, scored_rows long, metric double, reason string"


class ModelOutcome(NamedTuple):
    """Result of a model request. ``status`` is "ok" or "invalid"; ``reason`` explains a rejection or a missing metric."""

    request_id: int
    status: str
    fit_rows: int | None = None
    scored_rows: int | None = None
    metric: float | None = None
    reason: str | None = None


class ModelFitCache:
    """Model cache for requests on one table. All regressions share one scan, and identical requests share one fit.

    Each model is fitted lazily by the first thread that needs it. The test rows and unusable rows for classifiers
    and regressions are also selected in a single scan.
    """

    def __init__(self, table: DataFrame, requests: Iterable[Row], key: str):
        self.table, self.key = table, key
        self._supervised = list(filter(self._is_supervised, requests))
        self._fitted, self._locks = {}, {}

    def model(self, request: Row) -> object:
        targets, features = _get_request_columns(request)
        if request.task == REGRESSION:
            return self._once(REGRESSION, self._fit_regressions)[targets, features]
        if request.task == CLASSIFICATION:
            return self._once(
                (targets, features),
                lambda: fit_logistic(self._training_rows(), *targets, features),
            )
        return self._once(targets, lambda: fit_kmeans(self.table, targets, self.key))

    def rows_for(self, request: Row) -> DataFrame:
        """Return a DataFrame containing every row the request's job reads after its ``model`` is fitted."""
        if len(self._supervised) > 1 and request in self._supervised:
            return self._once("held out", self._held_out_rows)
        return self.table

    def _is_supervised(self, request: Row) -> bool:
        """Return whether the request is a classification or regression that is valid for the table's schema."""
        types, (targets, features) = column_types(self.table), _get_request_columns(
            request
        )
        with suppress(InvalidRequest):
            if request.task == REGRESSION:
                validate_regression_columns(types, targets, features)
                return True
            if request.task == CLASSIFICATION and len(targets) == 1:
                validate_model_columns(types, features, labels=targets)
                return True
        return False

    def _once[T](self, name: Hashable, fit: Callable[[], T]) -> T:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._fitted:
                self._fitted[name] = fit()
            return self._fitted[name]

    def _fit_regressions(self) -> dict[tuple, LinearModel]:
        model_specs = list(
            {
                _get_request_columns(request)
                for request in self._supervised
                if request.task == REGRESSION
            }
        )
        return dict(
            zip(model_specs, fit_regressions(self._training_rows(), model_specs))
        )

    def _training_rows(self) -> DataFrame:
        return self.table.filter(~is_test_row(self.key))

    def _held_out_rows(self) -> DataFrame:
        """Return the test rows, plus rows that are unusable for at least one supervised request."""
        required_cols = sorted(
            {
                name
                for request in self._supervised
                for name in (*request.targets, *request.features)
            }
        )
        df = select_columns(self.table, list(dict.fromkeys([self.key, *required_cols])))
        return materialize(
            df.filter(~is_usable(df, required_cols) | is_test_row(self.key))
        )


def run_model(
    table: DataFrame,
    task: str | None,
    targets: Sequence[str],
    features: Sequence[str],
    output: str,
    key: str,
    fit: Callable[[], object] | None = None,
) -> ModelReport:
    """Run the job for ``task``. Clustering uses the target columns and ignores the features."""
    if task == CLASSIFICATION:
        if len(targets) != 1:
            raise InvalidRequest(
                f"a classification needs exactly one target, not {len(targets)}"
            )
        return train_classifier(table, targets[0], features, output, key, fit=fit)
    if task == REGRESSION:
        return train_regression(table, targets, features, output, key, fit=fit)
    if task == CLUSTERING:
        return cluster_rows(table, targets, output, key, fit=fit)
    raise InvalidRequest(f"unknown task {task!r}")


def answer_model_request(
    fit_cache: ModelFitCache, request: Row, output: str
) -> ModelOutcome:
    """Run one request from ``fit_cache`` and write to the ``request-<id>`` folder, or report why it is invalid."""
    folder = f"{output}/request-{request.request_id}"
    fit = partial(fit_cache.model, request)
    try:
        report = run_model(
            fit_cache.rows_for(request),
            request.task,
            *_get_request_columns(request),
            folder,
            fit_cache.key,
            fit,
        )
    except InvalidRequest as error:
        return ModelOutcome(request.request_id, "invalid", reason=str(error))
    is_metric_missing = report.metric is None and request.task != CLUSTERING
    reason = (
        "there are too few usable rows or classes to fit and test a model"
        if is_metric_missing
        else None
    )
    return ModelOutcome(
        request.request_id,
        "ok",
        report.fit_rows,
        report.scored_rows,
        report.metric,
        reason,
    )


def answer_model_requests(
    table: DataFrame, requests: DataFrame, output: str, key: str
) -> OutputFolder:
    """Concurrently run the model requests that are not yet in the ``results`` table."""
    tables = OutputFolder(table.sparkSession, output)
    results = tables.table("results")

    def process_request(fit_cache: ModelFitCache, request: Row) -> None:
        results.append(
            create_local_table(
                tables.spark,
                [answer_model_request(fit_cache, request, output)],
                RESULT_SCHEMA,
            )
        )

    for page in paginate_requests(
        filter_unprocessed_rows(results, requests, ["request_id"]), MACHINE_LEARNING
    ):
        fit_cache = ModelFitCache(table, page, key)
        run_concurrently(
            tables.spark,
            [partial(process_request, fit_cache, request) for request in page],
        )
    results.create_if_absent(RESULT_SCHEMA)
    return tables


def _get_request_columns(request: Row) -> tuple[tuple[str, ...], tuple[str, ...]]:
    return tuple(request.targets or ()), tuple(request.features or ())
