"""Size checks that guard every broadcast, and a salted many-to-many join for outputs far larger than the inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from tablelens.functions.columns import column
from tablelens.workspace import materialize, get_task_count

BROADCAST_CONFIG_KEY = "spark.tablelens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
TILE_ROWS = 512

_FIELD_BYTES = 16


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, extra_row_bytes: int = 0, at_least: int = -1) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast threshold.

    ``at_least`` bytes are allowed even if the session's threshold is lower.
    """
    threshold = max(get_broadcast_threshold(df.sparkSession), at_least)
    fixed_bytes = extra_row_bytes + _FIELD_BYTES * len(df.columns)
    variable_bytes = (
        _estimate_variable_bytes(column(field.name), field.dataType)
        for field in df.schema
    )
    row_bytes = sum(variable_bytes, F.lit(fixed_bytes).cast("long"))
    # This many rows exceed the threshold regardless of content, so the limit avoids a full scan of a large table.
    row_limit = max(threshold, 0) // fixed_bytes + 1
    [total_bytes] = (
        df.select(row_bytes.alias("bytes")).limit(row_limit).agg(F.sum("bytes")).first()
    )
    return (total_bytes or 0) <= threshold


def with_join_hint(df: DataFrame, small: bool | None = None) -> DataFrame:
    """Add a hint to the right side of a join: broadcast if it is small, otherwise sort-merge.

    In a sort-merge join, adaptive query execution splits skewed partitions. Pass ``small`` to skip the
    size check if ``df``, or a superset of it, has already been measured.
    """
    if small is None:
        small = fits_broadcast(df)
    return F.broadcast(df) if small else df.hint("merge")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Left join on a many-to-many ``key``, salting both sides to distribute the output evenly across tasks.

    Spark sizes tasks by their input, so a single task would produce all row pairs for a key. Instead, each key's rows
    on both sides are split into blocks of about ``tile_rows``, and each pair of blocks becomes a separate join key.
    """
    block_cols = ("_left_block", "_right_block")
    counts = [
        side.groupBy(key).agg(F.count("*").alias(name))
        for side, name in zip((left, right), block_cols)
    ]
    key_counts = materialize(counts[0].join(counts[1].hint("merge"), key))
    [num_pairs] = key_counts.agg(
        F.zeroifnull(F.sum(F.col(block_cols[0]) * F.col(block_cols[1])))
    ).first()
    hot_keys = key_counts.filter(F.greatest(*block_cols) > tile_rows)
    block_counts = with_join_hint(
        hot_keys.withColumns(
            {name: F.ceil(F.col(name) / tile_rows) for name in block_cols}
        )
    )
    num_tasks = get_task_count(left.sparkSession, num_pairs, tile_rows**2)

    def add_salt(side: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        row_hash = F.xxhash64(*(column(name).cast("string") for name in side.columns))
        return (
            side.join(block_counts, key, "left")
            .fillna(1, list(block_cols))
            .withColumn(salt_col, F.pmod(row_hash, F.col(salt_col)))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
            )
            .repartition(num_tasks, key, *block_cols)
        )

    joined = add_salt(left, *block_cols).join(
        add_salt(right, *reversed(block_cols)).hint("merge"), [key, *block_cols], "left"
    )
    return joined.select(
        *map(column, left.columns), *map(column, right.drop(key).columns)
    )


def _estimate_variable_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(data_type, AtomicType):
        return 0
    if isinstance(data_type, StructType):
        return sum(
            _FIELD_BYTES + _estimate_variable_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return (F.zeroifnull(F.array_size(value)).cast("long") + 1) * _FIELD_BYTES
    return (
        F.zeroifnull(F.octet_length(value.cast("string"))).cast("long") * _FIELD_BYTES
    )
