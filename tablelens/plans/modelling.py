"""Train, evaluate and save models, and score data with saved models.

Every training job validates its columns before writing anything. It saves its ``model``, writes
rows it cannot use to ``unusable``, and writes a single-row ``report`` last. To share fitting
across jobs, pass a ``fit`` callable that returns the job's model.
"""

from collections.abc import Callable, Sequence
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column, column_types
from tablelens.operators.class_table import ClassTable
from tablelens.operators.classification import Classifier, LogisticModel, fit_logistic
from tablelens.operators.clustering import Clusters, fit_kmeans
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.filters import select_columns
from tablelens.operators.metrics import accuracy, confusion_matrix, mean_squared_error
from tablelens.operators.regression import (
    LinearModel,
    validate_regression_columns,
    fit_least_squares,
)
from tablelens.operators.splits import SEED, split_usable_rows
from tablelens.sources.saved_models import load_model, save_model
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.sources.tables import create_local_table
from tablelens.workspace import run_concurrently

REPORT_SCHEMA = "fit_rows long, scored_rows long, unusable_rows long, metric double"


class ModelReport(NamedTuple):
    """Job summary. ``metric`` is the test accuracy, the test MSE averaged over targets, or None if neither is available."""

    fit_rows: int
    scored_rows: int
    unusable_rows: int
    metric: float | None


def train_classifier(
    table: DataFrame,
    target: str,
    features: Sequence[str],
    output: str,
    key: str,
    classes: Sequence | None = None,
    multinomial: bool = False,
    seed: int = SEED,
    fit: Callable[[], Classifier] | None = None,
) -> ModelReport:
    """Fit a logistic regression on 80% of the rows and evaluate it on the rest.

    If ``classes`` is given, rows with any other label are unusable. Also writes ``predictions``, ``accuracy``
    and ``confusion_matrix``. No predictions are made if the training set has fewer than two classes.
    """
    validate_model_columns(column_types(table), features, labels=[target])
    tables = OutputFolder(table.sparkSession, output)
    required_cols = [target, *features]
    label_filter = None if classes is None else column(target).isin(list(classes))
    split = split_usable_rows(
        _project(table, key, required_cols), required_cols, key, seed, label_filter
    )
    fit = fit or partial(fit_logistic, split.train, target, features, multinomial)
    model, unusable_count = run_concurrently(
        tables.spark, [fit, lambda: _save_unusable_rows(split.unusable, tables)]
    )

    scored_df = model.predict(split.test.withColumn("_actual", column(target))).filter(
        F.lit(model.fitted)
    )
    predictions = tables.table("predictions").replace(
        scored_df.select(
            column(key), F.col("_actual").alias("actual"), "predicted", "probability"
        )
    )
    metrics, *_ = run_concurrently(
        tables.spark,
        [
            lambda: tables.table("accuracy").replace(accuracy(predictions)).first(),
            lambda: tables.table("confusion_matrix").replace(
                confusion_matrix(predictions)
            ),
            lambda: _save_classifier(model, tables.table("model")),
        ],
    )
    test_count = metrics.scored_rows if model.fitted else split.test.count()
    return _save_report(
        ModelReport(model.fit_rows, test_count, unusable_count, metrics.accuracy),
        tables,
    )


def train_regression(
    table: DataFrame,
    targets: Sequence[str],
    features: Sequence[str],
    output: str,
    key: str,
    seed: int = SEED,
    fit: Callable[[], LinearModel] | None = None,
) -> ModelReport:
    """Fit a least-squares regression for each target on 80% of the rows and evaluate it on the rest.

    Also writes ``predictions`` (actual vs. predicted) and ``errors`` (test MSE per target).
    """
    validate_regression_columns(column_types(table), targets, features)
    tables = OutputFolder(table.sparkSession, output)
    required_cols = [*targets, *features]
    split = split_usable_rows(
        _project(table, key, required_cols), required_cols, key, seed
    )
    fit = fit or partial(fit_least_squares, split.train, targets, features)
    model, unusable_count = run_concurrently(
        tables.spark, [fit, lambda: _save_unusable_rows(split.unusable, tables)]
    )

    scored_df = model.actual_vs_predicted(split.test, key).filter(F.lit(model.fitted))
    predictions = tables.table("predictions").replace(scored_df)
    errors, _ = run_concurrently(
        tables.spark,
        [
            lambda: tables.table("errors")
            .replace(mean_squared_error(predictions, by=["target"]))
            .collect(),
            lambda: save_model(model, tables.table("model")),
        ],
    )
    test_count = errors[0].scored_rows if errors else split.test.count()
    metric = fmean(error.mse for error in errors) if errors else None
    return _save_report(
        ModelReport(model.fit_rows, test_count, unusable_count, metric), tables
    )


def cluster_rows(
    table: DataFrame,
    columns: Sequence[str],
    output: str,
    key: str,
    k: int = 2,
    seed: int = SEED,
    fit: Callable[[], Clusters] | None = None,
) -> ModelReport:
    """Group all usable rows into ``k`` clusters with k-means. Also writes ``labels`` and ``centers``."""
    validate_model_columns(column_types(table), columns)
    tables = OutputFolder(table.sparkSession, output)
    df = _project(table, key, columns)
    unusable_df = df.filter(~is_usable(df, columns))
    fit = fit or partial(fit_kmeans, df, columns, key, k, seed)
    clusters, unusable_count = run_concurrently(
        tables.spark, [fit, lambda: _save_unusable_rows(unusable_df, tables)]
    )
    run_concurrently(
        tables.spark,
        [
            lambda: tables.table("labels").replace(clusters.label(df)),
            lambda: tables.table("centers").replace(clusters.summary(tables.spark)),
            lambda: save_model(clusters, tables.table("model")),
        ],
    )
    return _save_report(
        ModelReport(sum(clusters.sizes), sum(clusters.sizes), unusable_count, None),
        tables,
    )


def score_with_classifier(
    table: DataFrame, model: StoredTable, output: str, key: str
) -> DataFrame:
    """Write and return ``probability`` and ``predicted`` for every row. Both are null if a feature is missing."""
    classifier = load_classifier(model)
    validate_model_columns(column_types(table), classifier.features)
    scores = classifier.predict(table).select(column(key), "probability", "predicted")
    return StoredTable(table.sparkSession, output).replace(scores)


def load_classifier(model_table: StoredTable) -> Classifier:
    """Load a classifier saved either as a single row or as one row per class."""
    return (
        load_model(LogisticModel, model_table)
        if "classes" in model_table.schema().names
        else ClassTable(model_table.read())
    )


def _save_classifier(model: Classifier, model_table: StoredTable) -> None:
    if isinstance(model, ClassTable):
        model_table.replace(model.table)
    else:
        save_model(model, model_table)


def _project(table: DataFrame, key: str, required_cols: Sequence[str]) -> DataFrame:
    return select_columns(table, list(dict.fromkeys([key, *required_cols])))


def _save_unusable_rows(unusable_df: DataFrame, tables: OutputFolder) -> int:
    return tables.table("unusable").replace(unusable_df).count()


def _save_report(report: ModelReport, tables: OutputFolder) -> ModelReport:
    tables.table("report").replace(
        create_local_table(tables.spark, [report], REPORT_SCHEMA)
    )
    return report
