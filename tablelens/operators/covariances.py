"""Compute means, covariances and correlations for many column sets at once, each over its own complete rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column_types, nested_literal, finite, number
from tablelens.operators.features import validate_model_columns, is_usable
from tablelens.sources.tables import create_local_table

CORRELATION_DECIMALS = 9


def moment_matrices(
    table: DataFrame, column_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute ``(set_no, row_count, means, covariances, varies)`` for each column set in a single scan.

    A set uses only the rows in which all its columns are finite, and is omitted if there are none. The arrays follow
    the set's column order and are padded with nulls to the size of the largest set. Each task shuffles one row per set.
    """
    names = sorted({name for columns in column_sets for name in columns})
    column_indices = [
        [names.index(name) for name in columns] for columns in column_sets
    ]
    value_cols = [f"x{i}" for i in range(max(map(len, column_indices)))]
    common_cols = [
        name for name in names if all(name in columns for columns in column_sets)
    ]
    value_exprs = {
        value_col: F.get("cells", F.get("places", i))
        for i, value_col in enumerate(value_cols)
    }
    is_complete = reduce(
        and_,
        (
            F.isnotnull(value_col) | (F.size("places") <= i)
            for i, value_col in enumerate(value_cols)
        ),
    )
    valid_df = table.filter(is_usable(table, common_cols))
    moments = (
        F.count("*").alias("row_count"),
        F.array(*map(F.avg, value_cols)).alias("means"),
        F.array(
            *(
                F.array(*(F.covar_pop(*sorted([x, y])) for y in value_cols))
                for x in value_cols
            )
        ).alias("covariances"),
        F.array(
            *(F.min(value_col) < F.max(value_col) for value_col in value_cols)
        ).alias("varies"),
    )
    if len(column_sets) == 1:
        moments_df = (
            valid_df.select(*map(number, *column_sets))
            .toDF(*value_cols)
            .agg(F.lit(0).alias("set_no"), *moments)
        )
        return moments_df.filter(F.col("row_count") > 0)
    return (
        valid_df.select(F.array(*map(finite, names)).alias("cells"))
        .select(
            "cells",
            F.posexplode(nested_literal(column_indices, "array<array<int>>")).alias(
                "set_no", "places"
            ),
        )
        .withColumns(value_exprs)
        .filter(is_complete)
        .groupBy("set_no")
        .agg(*moments)
    )


def correlation_matrix(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``(x_column, y_column, row_count, correlation)`` for every ordered pair of numeric or boolean columns.

    Each pair uses all rows in which both columns are finite. The correlation is null if either is constant over them.
    """
    validate_model_columns(column_types(table), names)
    pairs = list(combinations_with_replacement(names, 2))
    ordered_pairs = {
        (set_no, *pair[::step]) for set_no, pair in enumerate(pairs) for step in (1, -1)
    }
    cov_matrix = F.col("covariances")
    both_vary = F.array_min("varies")
    return (
        create_local_table(
            table.sparkSession,
            sorted(ordered_pairs),
            "set_no int, x_column string, y_column string",
        )
        .join(moment_matrices(table, pairs), "set_no", "left")
        .select(
            "x_column",
            "y_column",
            F.zeroifnull("row_count").alias("row_count"),
            F.when(
                both_vary, pearson(cov_matrix[0][1], cov_matrix[0][0], cov_matrix[1][1])
            ).alias("correlation"),
        )
    )


def pearson(covariance: Column, x_variance: Column, y_variance: Column) -> Column:
    return F.round(
        F.try_divide(covariance, F.sqrt(x_variance) * F.sqrt(y_variance)),
        CORRELATION_DECIMALS,
    )
