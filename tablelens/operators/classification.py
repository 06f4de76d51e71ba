"""Logistic regression, fitted with Newton's method (or MLlib for large models) and applied as a column expression."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import (
    column,
    column_types,
    nested_literal,
    finite,
    number,
)
from tablelens.operators.class_table import ClassTable, fit_class_table
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.operators.filters import select_columns
from tablelens.operators.joins import fits_broadcast
from tablelens.operators.newton import fit_newton
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize

log = logging.getLogger(__name__)

# The optimizer holds about this many model-sized vectors, and broadcasts one per iteration.
OPTIMIZER_VECTORS = 24
# Models up to this size are broadcast even if the session's broadcast threshold is lower.
SMALL_MODEL_BYTES = 1 << 20
# Tight enough that slow progress, as with a rare or separable class, isn't mistaken for convergence.
TOLERANCE = 1e-12
MAX_ITERATIONS = 1000
# Up to this many coefficients, computing the Hessian in each scan costs less than the extra scans it avoids.
NEWTON_COEFFICIENTS = 256


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. ``weights`` has one row if binary, one per class if multinomial, none if unfitted."""

    features: list[str]
    class_type: str
    classes: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    fit_rows: int

    SCHEMA: ClassVar[str] = (
        "features array<string>, class_type string, classes array<string>, "
        "weights array<array<double>>, intercepts array<double>, fit_rows long"
    )

    @property
    def fitted(self) -> bool:
        return bool(self.weights)

    def predict(self, table: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``probability``, both null if the model is unfitted or a feature is null or non-finite.

        The probability is that of the positive (greater) class for a binary model, otherwise of the predicted class.
        """
        if not self.fitted:
            probability = F.lit(None).cast("double")
            class_index = F.lit(None).cast("int")
        elif len(self.weights) == 1:
            probability = 1 / (
                1 + F.exp(-self._margin([*self.weights[0], self.intercepts[0]]))
            )
            class_index = (probability > 0.5).cast("int")
        else:
            terms = [
                [*weights, intercept]
                for weights, intercept in zip(self.weights, self.intercepts)
            ]
            table = table.withColumn(
                "_margins",
                F.transform(
                    nested_literal(terms, "array<array<double>>"), self._margin
                ),
            )
            table = table.withColumn("_best", F.array_max("_margins"))
            margins = F.col("_margins")
            max_margin = F.col("_best")
            probability = 1 / F.aggregate(
                margins,
                F.lit(0.0),
                lambda acc, margin: acc + F.exp(margin - max_margin),
            )
            class_index = F.array_position(margins, max_margin).cast("int") - 1
        predicted = F.get(_class_array(self.classes, self.class_type), class_index)
        return table.withColumns(
            {"predicted": predicted, "probability": probability}
        ).drop("_margins", "_best")

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` (each unscaled feature, plus "intercept") for every class that has weights."""
        rows = [
            (label, term, coefficient, self.fit_rows)
            for label, weights, intercept in zip(
                self.classes[-len(self.weights) :], self.weights, self.intercepts
            )
            for term, coefficient in zip(
                [*self.features, "intercept"], [*weights, intercept]
            )
        ]
        return create_local_table(
            spark, rows, "class string, term string, coefficient double, fit_rows long"
        )

    def _margin(self, terms: Column | list[float]) -> Column:
        products = (
            finite(name) * terms[index] for index, name in enumerate(self.features)
        )
        return sum(products, F.lit(terms[len(self.features)]))


type Classifier = LogisticModel | ClassTable


def fit_logistic(
    rows: DataFrame, target: str, features: Sequence[str], multinomial: bool = False
) -> Classifier:
    """Minimize the total log loss plus an L2 penalty of half the squared weights, on unscaled features.

    Intercepts aren't penalized. Two classes give a binary model unless ``multinomial`` is set, and
    fewer give an unfitted one. Invalid rows are skipped. A model that would exceed the session's
    broadcast threshold, e.g. when the target is an ID column, is fitted and stored as a ``ClassTable``.
    """
    validate_model_columns(column_types(rows), features, labels=[target])
    required_columns = [target, *features]
    return _fit(
        select_columns(rows, required_columns).filter(
            is_usable(rows, required_columns)
        ),
        target,
        features,
        multinomial,
    )


def _fit(
    rows: DataFrame, target: str, features: Sequence[str], multinomial: bool
) -> Classifier:
    class_type = rows.schema[target].dataType.simpleString()
    means = F.array([F.avg(number(name)) for name in features]).alias("means")
    class_stats = materialize(
        rows.groupBy(column(target).alias("class")).agg(
            F.count("*").alias("size"), means
        )
    )
    labelled = rows.select(
        column(target).alias("class"), F.array(*map(number, features)).alias("features")
    )
    bytes_per_class = OPTIMIZER_VECTORS * 8 * (len(features) + 1)
    if (
        not fits_broadcast(class_stats, bytes_per_class, at_least=SMALL_MODEL_BYTES)
        and class_stats.count() > 2
    ):
        return fit_class_table(class_stats, labelled, features)
    local_stats = (
        class_stats.orderBy("class")
        .withColumn("class", F.col("class").cast("string"))
        .toArrow()
        .to_pydict()
    )
    classes = local_stats["class"]
    sizes = np.array(local_stats["size"])
    fit_rows = sum(local_stats["size"])
    if len(classes) < 2:
        log.warning("no model of %r is fitted: it needs two classes", target)
        return LogisticModel(list(features), class_type, [], [], [], fit_rows)

    label_lookup = create_local_table(
        rows.sparkSession, enumerate(classes), "label int, class string"
    )
    label_lookup = F.broadcast(
        label_lookup.withColumn("class", F.col("class").cast(class_type))
    )
    examples = labelled.join(label_lookup, "class").drop("class")
    binary = len(classes) == 2 and not multinomial
    if (len(classes) - 1) * (len(features) + 1) <= NEWTON_COEFFICIENTS:
        terms = fit_newton(
            examples,
            sizes,
            np.average(local_stats["means"], axis=0, weights=sizes),
            binary,
        )
    else:
        terms = _fit_with_mllib(examples, fit_rows, binary)
    return LogisticModel(
        list(features),
        class_type,
        classes,
        terms[:, :-1].tolist(),
        terms[:, -1].tolist(),
        fit_rows,
    )


def _fit_with_mllib(examples: DataFrame, fit_rows: int, binary: bool) -> np.ndarray:
    # MLlib averages the loss over the rows, so the penalty has to be divided by the row count too.
    model = LogisticRegression(
        family="binomial" if binary else "multinomial",
        regParam=1 / fit_rows,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(examples.withColumn("features", array_to_vector("features")))
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning("the logistic fit has not converged in %d scans", MAX_ITERATIONS)
    return np.column_stack(
        [model.coefficientMatrix.toArray(), model.interceptVector.toArray()]
    )


def _class_array(classes: list[str], class_type: str) -> Column:
    return nested_literal(classes, "array<string>").cast(f"array<{class_type}>")
