"""Mergeable counts, means and standard deviations, for updating a profile incrementally without rereading old rows."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablelens.functions.columns import finite, numeric_columns
from tablelens.operators.ordering import top_row_per_group
from tablelens.operators.profile import unpivot


def compute_batch_moments(table: DataFrame, batch: Column) -> DataFrame:
    """Compute counts, min, max, sum and the sum of squared deviations per ``batch`` and numeric column."""
    values = unpivot(
        table, {name: finite(name) for name in numeric_columns(table)}, batch=batch
    )
    present_count = F.count("value")
    return values.groupBy("batch", "column_name").agg(
        present_count.alias("present"),
        (F.count("*") - present_count).alias("missing"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("total"),
        (F.var_pop("value") * present_count).alias("squares"),
    )


def accumulate_moments(
    batch_moments: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Compute cumulative moments in batch order, and add ``mean`` and ``std``.

    ``previous`` is an earlier result to resume from; ``step`` numbers the batches consecutively across calls.
    """
    moments = batch_moments.withColumns(
        {"step": F.lit(1).cast("long"), "is_new": F.lit(True)}
    )
    if previous is not None:
        latest = top_row_per_group(
            previous, ["column_name"], [F.desc("step")]
        ).withColumn("is_new", F.lit(False))
        moments = moments.union(latest.select(moments.columns))

    window = Window.partitionBy("column_name").orderBy("is_new", "batch")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    present_count = F.col("present")
    sums = {
        name: F.sum(name).over(running_window)
        for name in ("present", "missing", "total", "squares", "step")
    }
    min_max = {
        "min_value": F.min("min_value").over(running_window),
        "max_value": F.max("max_value").over(running_window),
    }
    return (
        moments.withColumn("squares", squared_deviation_increment(window, "present"))
        .withColumns(sums | min_max)
        .withColumn("mean", F.try_divide("total", present_count))
        .withColumn("std", F.sqrt(F.try_divide("squares", present_count - 1)))
        .filter("is_new")
        .drop("is_new")
    )


def squared_deviation_increment(window: WindowSpec, count_col: str) -> Column:
    """Return each partial aggregate's contribution to the running sum of squared deviations over ``window``.

    Rows must have ``count_col``, ``total`` and ``squares``. Uses the pairwise formula of Chan, Golub and LeVeque
    (1979), which avoids the catastrophic cancellation of summing squared values.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    count = F.col(count_col)
    prior_count = F.sum(count_col).over(preceding)
    delta = F.try_divide("total", count) - F.try_divide(
        F.sum("total").over(preceding), prior_count
    )
    return F.col("squares") + F.zeroifnull(
        delta * delta * count * F.try_divide(prior_count, prior_count + count)
    )
