"""Column profiling: distinct values, frequencies and summary statistics.

Columns are unpivoted into ``(column_name, value)`` and partially aggregated before the shuffle, so the number
of Spark jobs doesn't grow with the number of columns and frequent values don't cause skew.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, DoubleType, NumericType, StringType

from tablelens.functions.columns import (
    format_value,
    column,
    column_types,
    finite,
    is_floating,
    nan_as_null,
    non_numeric_columns,
    numeric_columns,
    string_columns,
)
from tablelens.operators.quantiles import (
    STATISTICS,
    summarize_counted_values,
    summarize_values,
)
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize

# A column with fewer distinct values than this is categorical, regardless of its type.
CATEGORY_LIMIT = 10


def unpivot(
    table: DataFrame, values: Mapping[str, Column], **id_cols: Column
) -> DataFrame:
    """Return one ``(column_name, value)`` row per input row and entry of ``values``, along with the ``id_cols``."""
    if not values:
        return unpivot(table, {"": F.lit(None).cast("double")}, **id_cols).filter(
            F.lit(False)
        )
    alias_to_name = {f"_carried_{name}": name for name in id_cols}
    wide = table.select(
        *(id_cols[name].alias(alias) for alias, name in alias_to_name.items()),
        *(value.alias(name) for name, value in values.items()),
    )
    return wide.unpivot(
        list(alias_to_name), None, "column_name", "value"
    ).withColumnsRenamed(alias_to_name)


def add_missing_column_stats(
    stats: DataFrame, names: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Add a row for each named column that is absent from ``stats``, with its ``count_cols`` set to 0."""
    all_columns = create_local_table(
        stats.sparkSession, [(name,) for name in names], "column_name string"
    )
    return all_columns.join(stats, "column_name", "left").fillna(0, list(count_cols))


def value_counts(
    table: DataFrame,
    names: Sequence[str] | None = None,
    key: str | None = None,
    **groups: Column,
) -> DataFrame:
    """Count each distinct value of the named columns (default: all) within ``groups``. NaN is treated as null.

    Returns the group columns, ``column_name``, ``is_missing``, ``value_text`` (except for floats),
    ``value_number`` (for numbers), ``row_count`` and, if ``key`` is given, its minimum as ``first_row_id``.
    """
    columns_by_type: dict[DataType, dict[str, Column]] = defaultdict(dict)
    for name, (value, data_type) in _to_groupable_columns(
        table, table.columns if names is None else names
    ).items():
        columns_by_type[data_type][name] = value
    null = F.lit(None)
    row_id = column(key) if key else null.cast("long")

    def count_values(data_type: DataType, values: Mapping[str, Column]) -> DataFrame:
        value = F.col("value")
        return (
            unpivot(table, values, row_id=row_id, **groups)
            .groupBy(*groups, "column_name", "value")
            .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
            .select(
                *groups,
                "column_name",
                value.isNull().alias("is_missing"),
                (null if is_floating(data_type) else value)
                .cast("string")
                .alias("value_text"),
                (value if isinstance(data_type, NumericType) else null)
                .cast("double")
                .alias("value_number"),
                "row_count",
                *(["first_row_id"] if key else []),
            )
        )

    return reduce(
        DataFrame.union,
        (
            count_values(*entry)
            for entry in (columns_by_type or {StringType(): {}}).items()
        ),
    )


def format_profile_value() -> Column:
    """Format the value of a ``value_counts`` row for display in a profile."""
    return F.coalesce("value_text", format_value(F.col("value_number"), DoubleType()))


def text_value_counts(table: DataFrame, key: str) -> DataFrame:
    """Return the count and first row ID of each non-null value in the non-numeric columns. Supports streaming."""
    text_cols = {
        name: column(name).cast("string") for name in non_numeric_columns(table)
    }
    return (
        unpivot(table, text_cols, row_id=column(key))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").cast("string").alias("value_text"))
        .agg(F.count("*").alias("row_count"), F.min("row_id").alias("first_row_id"))
    )


def column_cardinality(table: DataFrame) -> DataFrame:
    """Return each column's position, type, missing and distinct counts, and whether it is categorical."""
    summary = build_column_summary(table, value_counts(table))
    return summary.select(
        "column_name",
        "column_no",
        "data_type",
        "missing",
        "distinct_count",
        "categorical",
    )


def categorical_columns(table: DataFrame) -> DataFrame:
    """Return ``column_cardinality`` for categorical columns, without shuffling high-cardinality non-string columns."""
    string_cols = string_columns(table)
    candidates = string_cols + _find_low_cardinality_candidates(
        table, [name for name in table.columns if name not in string_cols]
    )
    return (
        column_cardinality(table.select(*map(column, candidates)))
        .filter("categorical")
        .drop("column_no")
    )


def categorical_values(table: DataFrame, key: str | None = None) -> DataFrame:
    """Return every value of each categorical column, including null, with its count and minimum ``key``."""
    string_cols = string_columns(table)
    distinct_count = F.count_if(~F.col("is_missing")).over(
        Window.partitionBy("column_name")
    )
    non_string_counts = (
        value_counts(
            table,
            _find_low_cardinality_candidates(
                table, [name for name in table.columns if name not in string_cols]
            ),
            key,
        )
        .withColumn("distinct_count", distinct_count)
        .filter(F.col("distinct_count") < CATEGORY_LIMIT)
        .drop("distinct_count")
    )
    counts = value_counts(table, string_cols, key).union(non_string_counts)
    return counts.withColumn("value_text", format_profile_value()).drop(
        "is_missing", "value_number"
    )


def describe_numeric(table: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    counts = value_counts(table, numeric_columns(table)).select(
        "column_name", "value_number", "row_count"
    )
    return numeric_statistics(table, materialize(counts))


def describe_numeric_by(
    table: DataFrame, group_col: str, names: Sequence[str]
) -> DataFrame:
    """Return ``describe_numeric`` statistics of the named columns for each value of ``group_col``, including null."""
    values = unpivot(
        table, {name: finite(name) for name in names}, segment=column(group_col)
    )
    summary = summarize_values(values, ["segment", "column_name"])
    return summary.select(
        F.col("segment").alias(group_col), "column_name", "present", *STATISTICS
    )


def describe_categorical(table: DataFrame) -> DataFrame:
    """Return the count, distinct count and mode of each non-numeric column. Ties go to the smallest value."""
    non_numeric_df = table.select([column(name) for name in non_numeric_columns(table)])
    summary = build_column_summary(non_numeric_df, value_counts(non_numeric_df))
    return summary.select(
        "column_name", "present", "distinct_count", "top_value", "top_count"
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Return one row per column with its cardinality and the statistics that apply to its type, from one scan."""
    counts = materialize(value_counts(table))
    return (
        build_column_summary(table, counts)
        .join(numeric_statistics(table, counts).drop("present"), "column_name", "left")
        .select(
            *(
                "column_name",
                "data_type",
                "present",
                "missing",
                "distinct_count",
                "categorical",
            ),
            *(*STATISTICS, "top_value", "top_count"),
        )
    )


def aggregate_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``value_counts`` into present, missing and distinct counts, plus the mode of non-numeric values."""
    is_missing = F.col("is_missing")
    row_count = F.col("row_count")
    mode = F.min(
        F.when(
            ~is_missing & F.isnull("value_number"),
            F.struct((-row_count).alias("rarity"), "value_text"),
        )
    )
    return counts.groupBy(*keys).agg(
        F.sum(F.when(~is_missing, row_count)).alias("present"),
        F.sum(F.when(is_missing, row_count)).alias("missing"),
        F.count_if(~is_missing).alias("distinct_count"),
        mode["value_text"].alias("top_value"),
        (-mode["rarity"]).alias("top_count"),
    )


def build_column_summary(table: DataFrame, counts: DataFrame) -> DataFrame:
    """Combine each column's position and type with ``aggregate_value_counts``, and flag categorical columns."""
    schema_df = create_local_table(
        table.sparkSession,
        [
            (name, position, data_type)
            for position, (name, data_type) in enumerate(table.dtypes)
        ],
        "column_name string, column_no int, data_type string",
    )
    return (
        schema_df.join(
            aggregate_value_counts(counts, ["column_name"]), "column_name", "left"
        )
        .fillna(0, ["present", "missing", "distinct_count"])
        .withColumn(
            "categorical",
            (F.col("data_type") == "string")
            | (F.col("distinct_count") < CATEGORY_LIMIT),
        )
    )


def numeric_statistics(table: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute ``describe_numeric`` statistics from a table's materialized ``value_counts``."""
    names = numeric_columns(table)
    numeric_counts = counts.filter(F.col("column_name").isin(names)).select(
        "column_name",
        finite("value_number").alias("value"),
        F.col("row_count").alias("size"),
    )
    summary = summarize_counted_values(numeric_counts, ["column_name"])
    return add_missing_column_stats(summary, names, ["present"]).select(
        "column_name", "present", *STATISTICS
    )


def value_hashes(table: DataFrame) -> list[Column]:
    """Return a 64-bit hash expression per column, for distinct-count sketches. Missing values yield null."""
    return [
        F.when(value.isNotNull(), F.xxhash64(value))
        for value, _ in _to_groupable_columns(table, table.columns).values()
    ]


def _to_groupable_columns(
    table: DataFrame, names: Sequence[str]
) -> dict[str, tuple[Column, DataType]]:
    """Normalize the named columns for grouping: convert NaN to null and cast nested types to string."""
    types = column_types(table)
    return {
        name: (
            (nan_as_null(column(name), types[name]), types[name])
            if isinstance(types[name], AtomicType)
            else (column(name).cast("string"), StringType())
        )
        for name in names
    }


def _find_low_cardinality_candidates(
    table: DataFrame, names: Sequence[str]
) -> list[str]:
    """Exclude high-cardinality columns, such as IDs and measurements, without shuffling their values.

    Nine distinct values fill at most nine HyperLogLog registers, so a categorical column is never excluded.
    """
    approx_counts = [
        F.approx_count_distinct(value, rsd=0.15)
        for value, _ in _to_groupable_columns(table, names).values()
    ]
    estimates = table.agg(*approx_counts).first() if names else ()
    return [
        name
        for name, estimate in zip(names, estimates)
        if estimate < 3 * CATEGORY_LIMIT
    ]
