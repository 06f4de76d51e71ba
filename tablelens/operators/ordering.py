"""Top-N and running-total operations that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIONS_PER_BLOCK = 1 << 14


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in the new column ``rank_col``.

    For ``n`` up to 1,000, Spark also applies the limit in each task before the shuffle, so a skewed
    group shuffles at most ``n`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def with_offset(
    df: DataFrame,
    output_col: str,
    size: Column,
    keys: Sequence[str],
    position_col: str,
    block_positions: int = POSITIONS_PER_BLOCK,
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` per group, ordered by integer ``position_col``. Keys must not be null.

    Groups are split into blocks of consecutive positions. One window runs within each block, and
    another over the block totals.
    """
    with_block = df.withColumn("_block", F.floor(F.col(position_col) / block_positions))
    block_keys = [*keys, "_block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(position_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        with_block.groupBy(block_keys)
        .agg(F.sum(size).alias("_total"))
        .select(*block_keys, F.sum("_total").over(preceding_blocks).alias("_carried"))
    )
    return (
        with_block.join(block_offsets, block_keys)
        .withColumn(
            output_col,
            F.zeroifnull("_carried") + F.zeroifnull(F.sum(size).over(preceding_rows)),
        )
        .drop("_block", "_carried")
    )
