"""Deterministic train/test splits that depend only on row keys and a seed, not on partitioning or row order."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablelens.functions.columns import column
from tablelens.operators.features import is_usable

SEED = 42
TEST_PERCENT = 20

_DIGITS_PER_PASS = 3


class Split(NamedTuple):
    train: DataFrame
    test: DataFrame
    unusable: DataFrame


def is_test_row(key: str, seed: int = SEED, test_percent: int = TEST_PERCENT) -> Column:
    """Return a predicate matching about ``test_percent`` of the keys. Assignments are stable as the table grows."""
    return (
        F.conv(F.substring(_digest(key, seed), 1, 8), 16, 10).cast("long") % 100
        < test_percent
    )


def train_test_split(
    table: DataFrame, key: str, seed: int = SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add a ``side`` column ("test" or "train") without a shuffle."""
    return _with_split_label(table, is_test_row(key, seed, test_percent))


def train_test_split_exact(
    table: DataFrame, key: str, seed: int = SEED, test_percent: int = TEST_PERCENT
) -> DataFrame:
    """Add a ``side`` column that assigns exactly ``test_percent`` of the rows, rounded up, to the test set.

    The test rows are those whose unique keys have the lowest digests. Only the cutoff row is looked
    up, so the table is neither sorted nor shuffled.
    """
    digest = _digest(key, seed)
    cutoff = _find_test_cutoff_row(
        table.select(digest.alias("digest"), column(key).alias("key")), test_percent
    )
    if cutoff is None:
        return _with_split_label(table, F.lit(False))
    return _with_split_label(
        table,
        (digest < cutoff.digest)
        | ((digest == cutoff.digest) & (column(key) <= cutoff.key)),
    )


def split_usable_rows(
    table: DataFrame,
    required_columns: Sequence[str],
    key: str,
    seed: int = SEED,
    row_filter: Column | None = None,
) -> Split:
    """Split rows into train and test sets. Rows that lack a required value or fail ``row_filter`` are ``unusable``."""
    usable = is_usable(table, required_columns)
    if row_filter is not None:
        usable &= row_filter.eqNullSafe(True)
    is_test = is_test_row(key, seed)
    return Split(
        table.filter(usable & ~is_test),
        table.filter(usable & is_test),
        table.filter(~usable),
    )


def _digest(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), column(key).cast("string")))


def _with_split_label(table: DataFrame, is_test: Column) -> DataFrame:
    return table.withColumn("side", F.when(is_test, "test").otherwise("train"))


def _find_test_cutoff_row(digests: DataFrame, test_percent: int) -> Row | None:
    """Find the row at the cutoff rank by radix selection over digest prefixes, using 4,096 buckets per pass."""

    def filter_by_prefix(prefix: str) -> DataFrame:
        return digests.filter(F.col("digest").startswith(prefix))

    def collect_histogram(prefix: str) -> list[Row]:
        next_prefix = F.substring("digest", 1, len(prefix) + _DIGITS_PER_PASS)
        return sorted(filter_by_prefix(prefix).groupBy(next_prefix).count().collect())

    buckets = collect_histogram("")
    rank = (sum(size for _, size in buckets) * test_percent + 99) // 100
    while rank:
        for prefix, size in buckets:
            if rank <= size:
                break
            rank -= size
        if size <= 16 ** _DIGITS_PER_PASS or len(buckets) == 1:
            return (
                filter_by_prefix(prefix)
                .orderBy("digest", "key")
                .offset(rank - 1)
                .first()
            )
        buckets = collect_histogram(prefix)
    return None
