"""Checkpoint the results of expensive model calls so that a restarted job does not repeat them."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column
from tablelens.sources.stored import StoredTable, filter_unprocessed_rows
from tablelens.workspace import materialize

ROWS_PER_COMMIT = 5_000_000
# Each commit may rescan the tables joined to the input, so very large jobs use larger commits rather than more of them.
MAX_COMMITS = 16


def append_missing_rows(
    table: StoredTable,
    input_df: DataFrame,
    key: Sequence[str],
    compute: Callable[[DataFrame], DataFrame],
    rows_per_commit: int = ROWS_PER_COMMIT,
    retry_failed: bool = False,
) -> None:
    """Apply ``compute`` to the input rows whose key is not in ``table`` and append the results.

    Results are committed in batches so that progress survives an interruption. With ``retry_failed``, keys that
    have a stored row with an ``error`` are recomputed.
    """
    if retry_failed:
        delete_failed_keys(table, F.isnotnull("error"), key)
    pending_df = filter_unprocessed_rows(table, input_df, key)
    pending_count = pending_df.count()
    if pending_count <= rows_per_commit:
        if pending_count or not table.exists():
            table.append(compute(pending_df))
        return
    num_commits = min(MAX_COMMITS, math.ceil(pending_count / rows_per_commit))
    batched_df = materialize(
        pending_df.withColumn(
            "_commit", F.pmod(F.xxhash64(F.lit(num_commits), *key), F.lit(num_commits))
        )
    )
    for commit_id in range(num_commits):
        table.append(
            compute(batched_df.filter(F.col("_commit") == commit_id).drop("_commit"))
        )


def delete_failed_keys(
    table: StoredTable, is_failed: Column, key: Sequence[str]
) -> None:
    """Rewrite the table without the keys that have a row matching ``is_failed``. Do nothing if there are none."""
    if (
        table.exists()
        and not (failed_keys := table.read().filter(is_failed).select(*key)).isEmpty()
    ):
        existing_df = table.read()
        table.replace(
            existing_df.join(failed_keys, list(key), "left_anti").select(
                *map(column, existing_df.columns)
            )
        )
