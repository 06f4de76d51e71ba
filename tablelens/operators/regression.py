"""Ordinary least squares with an intercept, solved from covariances that Spark aggregates in a single scan.

One scan can fit any number of models, targets or groups, without caching the input.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    finite,
    number,
)
from tablelens.operators.covariances import moment_matrices
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.joins import with_join_hint
from tablelens.operators.splits import SEED, is_test_row
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize

# Relative eigenvalue cutoff for the correlation matrix, below which features are treated as collinear.
COLLINEAR = 1e-12
# Per-group results within this tolerance of zero are treated as rounding error and reported as 0.
NOISE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A weight vector and an intercept per target. Both lists are empty if there were no training rows."""

    features: list[str]
    targets: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    fit_rows: int

    SCHEMA: ClassVar[str] = (
        "features array<string>, targets array<string>, "
        "weights array<array<double>>, intercepts array<double>, fit_rows long"
    )

    @property
    def fitted(self) -> bool:
        return bool(self.weights)

    def value(self, target: str) -> Column:
        """Return the prediction for ``target``, or null if the model is unfitted or a feature is null or non-finite."""
        if not self.fitted:
            return F.lit(None).cast("double")
        target_index = self.targets.index(target)
        terms = (
            finite(name) * weight
            for name, weight in zip(self.features, self.weights[target_index])
        )
        return sum(terms, F.lit(self.intercepts[target_index]))

    def actual_vs_predicted(
        self, table: DataFrame, key: str, targets: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per input row and ``target`` (all by default). Supports streaming and unlabelled input."""
        targets, stack_args = targets or self.targets, []
        for target in targets:
            actual = (
                F.nanvl(number(target), F.lit(None))
                if target in table.columns
                else F.lit(None)
            )
            stack_args += [F.lit(target), actual.cast("double"), self.value(target)]
        return table.select(
            column(key),
            F.stack(F.lit(len(targets)), *stack_args).alias(
                "target", "actual", "predicted"
            ),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one unstandardized coefficient per ``target`` and ``term`` (a feature name or "intercept")."""
        rows = [
            (target, term, coefficient)
            for target, weights, intercept in zip(
                self.targets, self.weights, self.intercepts
            )
            for term, coefficient in zip(
                [*self.features, "intercept"], [*weights, intercept]
            )
        ]
        return create_local_table(
            spark, rows, "target string, term string, coefficient double"
        )


def validate_regression_columns(
    types: ColumnTypes, targets: Sequence[str], features: Sequence[str]
) -> None:
    if not targets:
        raise InvalidRequest("a regression needs a target")
    validate_model_columns(types, features, targets)


def fit_least_squares(
    rows: DataFrame, targets: Sequence[str], features: Sequence[str]
) -> LinearModel:
    """Fit each target on the rows valid for all targets. Collinear features yield one of the optimal solutions."""
    [model] = fit_regressions(rows, [(targets, features)])
    return model


def fit_regressions(
    rows: DataFrame, model_specs: Sequence[tuple[Sequence[str], Sequence[str]]]
) -> list[LinearModel]:
    """Fit a model as in ``fit_least_squares`` for each ``(targets, features)`` pair, in a single scan.

    Models that use the same columns have the same valid rows, so they share one moment matrix.
    """
    for targets, features in model_specs:
        validate_regression_columns(column_types(rows), targets, features)
    required_columns = [
        tuple(sorted([*targets, *features])) for targets, features in model_specs
    ]
    column_sets = sorted(set(required_columns))
    moments = {
        column_sets[row.set_no]: row
        for row in moment_matrices(rows, column_sets).collect()
    }
    return [
        _solve_least_squares(moments.get(columns), columns, *spec)
        for columns, spec in zip(required_columns, model_specs)
    ]


def _solve_least_squares(
    moments: Row | None,
    columns: Sequence[str],
    targets: Sequence[str],
    features: Sequence[str],
) -> LinearModel:
    if moments is None:
        return LinearModel(list(features), list(targets), [], [], 0)
    indices = [columns.index(name) for name in [*features, *targets]]
    num_features = len(features)
    means = np.array(moments.means, float)[indices]
    has_variance = np.array(moments.varies, bool)[indices[:num_features]]
    covariance = np.array(moments.covariances, float)[np.ix_(indices, indices)]
    # Standardize so that the system stays well conditioned when feature scales differ. Constant features get weight 0.
    scale = np.divide(
        1,
        np.sqrt(np.diag(covariance)[:num_features]),
        out=np.zeros(num_features),
        where=has_variance,
    )[:, None]
    correlation = scale * covariance[:num_features, :num_features] * scale.T
    weights = (
        scale
        * np.linalg.lstsq(
            correlation,
            scale * covariance[:num_features, num_features:],
            rcond=COLLINEAR,
        )[0]
    )
    intercepts = means[num_features:] - means[:num_features] @ weights
    return LinearModel(
        list(features),
        list(targets),
        weights.T.tolist(),
        intercepts.tolist(),
        moments.row_count,
    )


def fit_regression_by_group(
    table: DataFrame, group_col: str, x: str, y: str, key: str, seed: int = SEED
) -> DataFrame:
    """Regress ``y`` on ``x`` over each group's training rows and compute the MSE on its test rows.

    Test rows are joined to their group's coefficients, because an MSE derived from their variances would be
    dominated by rounding error when the fit is good. Both aggregations use map-side partial aggregation.
    """
    validate_model_columns(column_types(table), [x], [y], [group_col])
    rows = table.filter(is_usable(table, [x, y])).select(
        column(group_col).alias("group"),
        number(x).alias("x"),
        number(y).alias("y"),
        is_test_row(key, seed).alias("test"),
    )
    slope = F.when(F.min("x") < F.max("x"), F.regr_slope("y", "x"))
    fit_exprs = (
        F.count("*").alias("fit_rows"),
        slope.alias("slope"),
        (F.avg("y") - slope * F.avg("x")).alias("intercept"),
    )
    coefficients = materialize(
        rows.filter(~F.col("test"))
        .groupBy(F.col("group").alias("fitted"))
        .agg(*fit_exprs)
    )

    residual = F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")
    test_rows = rows.filter("test").join(
        with_join_hint(coefficients), F.col("group").eqNullSafe(F.col("fitted")), "left"
    )
    combined = test_rows.select(
        "group", "test", (residual * residual).alias("error")
    ).unionByName(
        coefficients.withColumnRenamed("fitted", "group"), allowMissingColumns=True
    )
    agg_exprs = {
        "slope": F.max("slope"),
        "intercept": F.max("intercept"),
        "test_mse": F.avg("error"),
    }
    return combined.groupBy(F.col("group").alias(group_col)).agg(
        F.zeroifnull(F.max("fit_rows")).alias("fit_rows"),
        F.count("test").alias("scored_rows"),
        *(
            F.when(F.abs(expr) <= NOISE, 0.0).otherwise(expr).alias(name)
            for name, expr in agg_exprs.items()
        ),
    )
