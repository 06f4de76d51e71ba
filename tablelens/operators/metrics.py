"""Evaluation metrics for predictions. Rows with a missing actual or predicted value are skipped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column, finite
from tablelens.workspace import materialize, get_task_count

CLASSES_PER_BLOCK = 1024
CELLS_PER_TASK = 1 << 20


def accuracy(
    predictions: DataFrame, actual: str = "actual", predicted: str = "predicted"
) -> DataFrame:
    """Return a single row with ``scored_rows``, ``correct`` and ``accuracy`` (correct / scored_rows)."""
    is_correct = column(actual) == column(predicted)
    scored = F.count(is_correct)
    correct = F.count_if(is_correct)
    return predictions.agg(
        scored.alias("scored_rows"),
        correct.alias("correct"),
        F.try_divide(correct, scored).alias("accuracy"),
    )


def confusion_matrix(
    predictions: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    block_classes: int = CLASSES_PER_BLOCK,
) -> DataFrame:
    """Return ``row_count`` for every (actual, predicted) pair of classes seen in either column, including zeros.

    Zero-count cells are generated in blocks of about ``block_classes`` classes, so no task collects all classes.
    """
    counts = materialize(
        predictions.filter(column(actual).isNotNull() & column(predicted).isNotNull())
        .groupBy(column(actual).alias("actual"), column(predicted).alias("predicted"))
        .agg(F.count("*").alias("row_count"))
    )
    classes = counts.select(
        F.explode(F.array("actual", "predicted")).alias("label")
    ).distinct()
    num_classes = classes.count()
    num_blocks = num_classes // block_classes + 1
    block = F.pmod(F.hash("label"), F.lit(num_blocks)).alias("block")
    labels_by_block = classes.groupBy(block).agg(
        F.collect_list("label").alias("labels")
    )
    empty_cells = (
        classes.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        )
        .join(labels_by_block.hint("merge"), "block")
        .repartition(
            get_task_count(
                counts.sparkSession, num_classes * num_classes, CELLS_PER_TASK
            ),
            "label",
            "block",
        )
        .select("label", F.explode("labels"), F.lit(0).cast("long"))
    )
    return (
        counts.union(empty_cells)
        .groupBy("actual", "predicted")
        .agg(F.sum("row_count").alias("row_count"))
    )


def mean_squared_error(
    predictions: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``scored_rows`` and ``mse`` over the rows where both values are finite, overall or per group."""
    error = finite(actual) - finite(predicted)
    return predictions.groupBy(*by).agg(
        F.count(error).alias("scored_rows"), F.avg(error * error).alias("mse")
    )
