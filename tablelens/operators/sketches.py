"""Approximate column profiles in a single scan. Tasks shuffle a fixed-size sketch per column instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import (
    column,
    column_types,
    finite,
    is_floating,
    numeric_columns,
    string_columns,
)
from tablelens.operators.profile import (
    CATEGORY_LIMIT,
    add_missing_column_stats,
    unpivot,
    value_hashes,
)
from tablelens.operators.quantiles import QUARTILES
from tablelens.sources.tables import create_local_table

# A theta sketch with 2**14 entries is exact up to that many distinct values, with a 0.8% standard error beyond that.
DISTINCT_SKETCH_BITS = 14
# Each column's per-task sketches are pre-aggregated into this many buckets before the final merge.
MERGE_PARTS = 64
# A KLL sketch of this size retains at most three times as many values, with rank error within 0.0002 at 99% confidence.
RANK_SKETCH_SIZE = 16384


def approx_cardinality(table: DataFrame) -> DataFrame:
    """Return each column's exact value count, approximate distinct count, and whether it is categorical."""
    sketches = [
        F.struct(
            F.count(value).alias("present"),
            F.theta_sketch_agg(value, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for value in value_hashes(table)
    ]
    partials = table.groupBy(F.spark_partition_id() % MERGE_PARTS).agg(
        F.array(sketches).alias("sketches")
    )
    merged = F.theta_union_agg("value.sketch", DISTINCT_SKETCH_BITS)
    estimates = (
        unpivot(
            partials,
            {name: F.col("sketches")[i] for i, name in enumerate(table.columns)},
        )
        .groupBy("column_name")
        .agg(
            F.sum("value.present").alias("present"),
            F.theta_sketch_estimate(merged).alias("distinct_estimate"),
        )
    )
    is_categorical = F.col("column_name").isin(string_columns(table)) | (
        F.col("distinct_estimate") < CATEGORY_LIMIT
    )
    return add_missing_column_stats(
        estimates, table.columns, ["present", "distinct_estimate"]
    ).withColumn("categorical", is_categorical)


def approx_quartiles(table: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Return each numeric column's exact count, min and max, and quartiles within ``rank_error`` of the true rank."""
    numeric_names = numeric_columns(table)
    summary = (
        unpivot(table, {name: finite(name) for name in numeric_names})
        .groupBy("column_name")
        .agg(
            F.count("value").alias("present"),
            F.min("value").alias("min_value"),
            F.percentile_approx(
                "value", list(QUARTILES.values()), round(1 / rank_error)
            ).alias("quartiles"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles = [F.col("quartiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
    return add_missing_column_stats(summary, numeric_names, ["present"]).select(
        "column_name", "present", "min_value", *quartiles, "max_value"
    )


def approx_top_values(table: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the frequent values of each string column, with estimated counts.

    Reports every value that accounts for at least ``min_support`` of a column's non-null values, and none below
    half that threshold. The sketch has enough counters to keep each error within a quarter of ``min_support``.
    """
    k = round(2 / min_support)
    num_counters = round(20 / min_support)
    top_k = F.call_function(
        "approx_top_k", F.col("value").cast("string"), F.lit(k), F.lit(num_counters)
    )
    return (
        unpivot(table, {name: column(name) for name in string_columns(table)})
        .filter(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count("*").alias("present"), top_k.alias("top"))
        .select(
            "column_name",
            F.inline("top").alias("value_text", "count_estimate"),
            "present",
        )
        .filter(F.col("count_estimate") >= 0.75 * min_support * F.col("present"))
    )


def distribution_sketches(
    table: DataFrame, previous: DataFrame | None = None
) -> DataFrame:
    """Sketch each column's distribution in ``table``, merging in a ``previous`` result if given.

    Returns the exact value count (``present``), the ``distinct_estimate``, a ``categorical`` flag and, for numeric
    columns, approximate quartiles. Nulls, NaNs and infinities are skipped. ``distinct_sketch`` and ``rank_sketch``
    hold the state needed for the next incremental update, in at most 0.6 MB per column.
    """
    floats = {
        name: finite(name) + 0.0
        for name, data_type in column_types(table).items()
        if is_floating(data_type)
    }
    numeric_names = numeric_columns(table)
    null_sketch = F.lit(None).cast("binary")

    def sketch_column(name: str, value_hash: Column) -> Column:
        rank_sketch = (
            F.kll_sketch_agg_double(finite(name), RANK_SKETCH_SIZE)
            if name in numeric_names
            else null_sketch
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(value_hash).alias("present"),
            F.theta_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias(
                "distinct_sketch"
            ),
            rank_sketch.alias("rank_sketch"),
        )

    sketches = F.array(*map(sketch_column, table.columns, value_hashes(table))).alias(
        "sketches"
    )
    partials = (
        table.withColumns(floats)
        .groupBy(F.spark_partition_id() % MERGE_PARTS)
        .agg(sketches)
    )
    flags = [(name, name in string_columns(table)) for name in table.columns]
    partials = partials.select(F.inline("sketches")).unionByName(
        create_local_table(
            table.sparkSession, flags, "column_name string, is_text boolean"
        ),
        allowMissingColumns=True,
    )
    if previous is not None:
        partials = partials.union(previous.select(partials.columns))

    has_numeric_values = F.bool_or(F.isnotnull("rank_sketch") & (F.col("present") > 0))
    merged = partials.groupBy("column_name").agg(
        F.bool_or("is_text").alias("is_text"),
        F.zeroifnull(F.sum("present")).alias("present"),
        F.theta_union_agg("distinct_sketch", DISTINCT_SKETCH_BITS).alias(
            "distinct_sketch"
        ),
        F.when(
            has_numeric_values, F.kll_merge_agg_double("rank_sketch", RANK_SKETCH_SIZE)
        ).alias("rank_sketch"),
    )
    estimate = F.theta_sketch_estimate("distinct_sketch")
    cardinality_stats = {
        "distinct_estimate": estimate,
        "categorical": F.col("is_text") | (estimate < CATEGORY_LIMIT),
    }
    quartiles = {
        name: F.kll_sketch_get_quantile_double("rank_sketch", F.lit(q))
        for name, q in QUARTILES.items()
    }
    return merged.withColumns(cardinality_stats | quartiles)
