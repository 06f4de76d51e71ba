"""Keep the latest version of each record in a stored table, even when changes arrive out of order.

The table is bucketed by key, so a merge reads and rewrites only the buckets that contain changed keys.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.cleaning import apply_formats
from tablelens.operators.joins import with_join_hint
from tablelens.operators.ordering import top_row_per_group
from tablelens.sources.buckets import ROWS_PER_BUCKET, BucketSpec
from tablelens.sources.stored import StoredTable
from tablelens.workspace import materialize

# Rebucket the whole table when it exceeds its planned row count by the growth factor, or when the number of merges
# reaches both the threshold and the bucket count. Amortized, this costs one extra bucket rewrite per merge.
REBUCKET_GROWTH_FACTOR = 2
MERGE_COUNT_THRESHOLD = 64


def select_newer_versions(
    changes: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return the latest change for each ``key``, if the key is new or the change is newer than the stored version.

    Changes are ranked by the ``precedence`` columns, highest first and nulls last. These columns are added as a
    ``version`` struct, which must be stored with the row. Keys must not be null.
    """
    key = list(key)
    latest_df = top_row_per_group(
        changes.withColumn("version", F.struct(*precedence)), key, [F.desc("version")]
    )
    if not table.exists():
        return latest_df
    stored_versions = (
        table.read_for(changes)
        .select(*key, F.col("version").alias("_stored"))
        .distinct()
    )
    is_newer = F.isnull("_stored") | (F.col("version") > F.col("_stored"))
    return latest_df.join(stored_versions, key, "left").filter(is_newer).drop("_stored")


def upsert_rows(
    df: DataFrame,
    table: StoredTable,
    key: Sequence[str],
    bucket_rows: int = ROWS_PER_BUCKET,
    batch: str | None = None,
) -> None:
    """Atomically upsert ``df`` into ``table``, replacing all stored rows with matching keys."""
    updates_df = materialize(df)
    update_count = updates_df.count()
    if not table.exists():
        table.replace(
            updates_df,
            batch,
            buckets=BucketSpec.for_rows(key, update_count, bucket_rows),
        )
    elif update_count:
        buckets = _find_affected_buckets(updates_df, update_count, table, key)
        existing_df = table.read_buckets(buckets) if buckets else table.read()
        unchanged_df = existing_df.join(
            with_join_hint(updates_df.select(*key)), list(key), "left_anti"
        )
        buckets = buckets or BucketSpec.for_rows(
            key, existing_df.count() + update_count, bucket_rows
        )
        table.replace(updates_df.unionByName(unchanged_df), batch, buckets=buckets)


def merge_latest(
    changes: DataFrame,
    output: str,
    key: Sequence[str],
    precedence: Sequence[str],
    formats: Mapping[str, str],
) -> StoredTable:
    """Merge one batch of changes, standardizing the upserted rows with the ``{column: label}`` mapping in ``formats``.

    Replayed or stale batches write nothing. The table's ``folders()`` contain exactly the
    current rows.
    """
    table = StoredTable(changes.sparkSession, output)
    upsert_rows(
        apply_formats(select_newer_versions(changes, table, key, precedence), formats),
        table,
        key,
    )
    return table


def _find_affected_buckets(
    updates_df: DataFrame, update_count: int, table: StoredTable, key: Sequence[str]
) -> BucketSpec | None:
    """Return the buckets to rewrite, or None if the whole table needs rebucketing."""
    base_spec, *merge_specs = table.bucketings()
    if (
        base_spec is None
        or base_spec.key != list(key)
        or any(spec.only is None for spec in merge_specs)
    ):
        return None
    if (
        len(merge_specs) >= max(base_spec.total, MERGE_COUNT_THRESHOLD)
        or updates_df.schema.simpleString() != table.schema().simpleString()
    ):
        return None
    affected = base_spec.holding(updates_df)
    bucket_capacity = REBUCKET_GROWTH_FACTOR * base_spec.rows_each
    exceeds_capacity = table.read_buckets(
        affected
    ).count() + update_count > bucket_capacity * len(affected.numbers())
    return (
        None
        if exceeds_capacity
        and table.read().count() + update_count > bucket_capacity * base_spec.total
        else affected
    )
