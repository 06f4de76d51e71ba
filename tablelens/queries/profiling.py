"""Queries that profile the applicants table."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import numeric_columns
from tablelens.operators import profile, sketches
from tablelens.operators.quantiles import QUARTILES
from tablelens.plans.profiling import refresh_distributions, refresh_profile
from tablelens.queries.lender import ROW_KEY, applicant_profile
from tablelens.sources.tables import read_table, create_local_table
from tablelens.workspace import materialize, new_scratch_path

# Placeholder name for the single batch of an empty table. It is longer than any month key, so it cannot collide.
_EMPTY_BATCH_NAME = "no applications"


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type, missing and distinct counts, and whether it is categorical."""
    return profile.column_cardinality(read_table(spark, data_dir, "applicants"))


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that are strings or have fewer than ten distinct values."""
    categorical = profile.categorical_columns(read_table(spark, data_dir, "applicants"))
    return categorical.select("column_name", "data_type", "distinct_count")


def categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column, with their count and first occurrence."""
    return profile.categorical_values(
        read_table(spark, data_dir, "applicants"), ROW_KEY
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return profile.describe_numeric(read_table(spark, data_dir, "applicants"))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string or boolean column."""
    return profile.describe_categorical(read_table(spark, data_dir, "applicants"))


def describe_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the monetary columns for each branch."""
    amount_columns = ["income", "savings", "debt", "credit_limit"]
    return profile.describe_numeric_by(
        read_table(spark, data_dir, "applicants"), "branch", amount_columns
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the full profile, excluding ID columns, as a single string for a language model."""
    return create_local_table(
        spark, [(applicant_profile(spark, data_dir),)], "text string"
    )


def profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the numeric profile incrementally by month, and return the cumulative statistics per batch."""
    applicants = read_table(spark, data_dir, "applicants")
    output_path = new_scratch_path(spark, "profile")
    for month, batch_df in _iter_monthly_batches(
        applicants, numeric_columns(applicants)
    ):
        profile_df = refresh_profile(batch_df, F.lit(month), output_path).read()
    return profile_df.select(
        "batch",
        "column_name",
        "present",
        "missing",
        "mean",
        "std",
        "min_value",
        "max_value",
    )


def distribution_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh distinct counts and quartiles incrementally by month, and return the cumulative estimates per batch."""
    applicants = read_table(spark, data_dir, "applicants")
    output_path = new_scratch_path(spark, "distributions")
    for month, batch_df in _iter_monthly_batches(applicants, applicants.columns):
        distribution_table = refresh_distributions(batch_df, month, output_path)
    distributions = distribution_table.read().filter(
        F.col("batch") != _EMPTY_BATCH_NAME
    )
    return distributions.select(
        "batch",
        "column_name",
        "present",
        "distinct_estimate",
        "categorical",
        *QUARTILES
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column."""
    return sketches.approx_cardinality(
        read_table(spark, data_dir, "applicants", spread=True)
    )


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column."""
    return sketches.approx_quartiles(
        read_table(spark, data_dir, "applicants", spread=True)
    )


def approx_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent values that make up at least 1% of a string column."""
    return sketches.approx_top_values(read_table(spark, data_dir, "applicants"))


def _iter_monthly_batches(
    applicants: DataFrame, columns: Sequence[str]
) -> Iterator[tuple[str, DataFrame]]:
    """Iterate over ``(month, batch)`` pairs in month order, selecting only the given columns."""
    month = F.coalesce(F.substring("submitted_on", 1, 7), F.lit("unknown")).alias(
        "month"
    )
    # Sort by month before materializing so each refresh can skip the other months' rows.
    sorted_df = materialize(
        applicants.select(*columns, month).sortWithinPartitions("month")
    )
    [months] = sorted_df.agg(F.sort_array(F.collect_set("month"))).first()
    return (
        (name, sorted_df.filter(F.col("month") == name).drop("month"))
        for name in months or [_EMPTY_BATCH_NAME]
    )
