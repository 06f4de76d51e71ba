"""Hash bucketing by key, so that the cost of reading or rewriting a few keys is independent of table size.

The leading bits of the key hash determine a row's *bucket* directory. As a table grows, the bucket count increases
rather than the bucket size. Buckets used for point lookups are *paged*: their files store the hash as an extra column,
are sorted by it and use small Parquet pages, so a filter on a few hashes can skip all other pages.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column

BUCKET_COLUMN = "key_bucket"
KEY_HASH_COLUMN = "key_hash"
ROWS_PER_BUCKET = 1 << 19
PAGES_PER_BUCKET = 1024
MIN_PAGE_ROWS = 16
# Maximum number of keys pushed down per scan. With more keys per bucket, few pages could be skipped.
MAX_PUSHDOWN_KEYS = 256
# Lookups that need more scans than this fall back to bucket pruning only, which keeps the query plan small.
MAX_SCANS = 32


class KeyLookup(NamedTuple):
    """The key ``hashes`` to look up in a single scan."""

    hashes: Sequence[int]

    def numbers(self, num_buckets: int) -> set[int]:
        """Return the bucket IDs of the hashes in a table with ``num_buckets`` buckets."""
        return {key_hash >> (64 - num_buckets.bit_length()) for key_hash in self.hashes}

    def page_filter(self) -> Column:
        """Build a balanced OR tree of equality predicates, since Parquet pushdown reduces an IN list to its range."""
        conditions = [
            f"{KEY_HASH_COLUMN} = {key_hash}L" for key_hash in self.hashes
        ] or ["false"]
        while len(conditions) > 1:
            conditions = [*conditions[2:], f"({conditions[0]} OR {conditions[1]})"]
        return F.expr(conditions[0])


class BucketSpec(NamedTuple):
    """A layout of ``total`` buckets hashed by ``key``, each with up to roughly ``rows_each`` rows.

    If set, ``only`` restricts the spec to a subset of bucket IDs.
    """

    key: Sequence[str]
    total: int
    rows_each: int
    paged: bool = False
    only: Sequence[int] | None = None

    @classmethod
    def for_rows(
        cls,
        key: Sequence[str],
        row_count: int,
        rows_each: int = ROWS_PER_BUCKET,
        paged: bool = False,
    ) -> Self:
        """Create a spec with enough buckets for ``row_count`` rows, rounded up to a power of two."""
        return cls(
            list(key),
            1 << (max(row_count - 1, 0) // rows_each).bit_length(),
            rows_each,
            paged,
        )

    def holding(self, df: DataFrame) -> Self:
        """Restrict the spec to the buckets of the keys in ``df``. Key column types must match the stored types."""
        if self.total == 1:
            return self
        [bucket_ids] = df.agg(F.sort_array(F.collect_set(self._number()))).first()
        return self._replace(only=bucket_ids if len(bucket_ids) < self.total else None)

    def numbers(self) -> set[int]:
        return set(range(self.total) if self.only is None else self.only)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``BUCKET_COLUMN`` and rebalance for writing. A skewed bucket is split across several tasks."""
        bucketed = df.withColumn(BUCKET_COLUMN, self._number()).hint(
            "rebalance", BUCKET_COLUMN
        )
        if not self.paged:
            return bucketed
        return bucketed.withColumn(KEY_HASH_COLUMN, self._hash()).sortWithinPartitions(
            BUCKET_COLUMN, KEY_HASH_COLUMN
        )

    def write_options(self) -> dict[str, object]:
        """Return the Parquet write options.

        Reading any page also loads dictionaries and page statistics, so paged files keep only what lookups need.
        """
        if not self.paged:
            return {}
        return {
            "parquet.page.row.count.limit": max(
                self.rows_each // PAGES_PER_BUCKET, MIN_PAGE_ROWS
            ),
            "parquet.page.size.row.check.min": MIN_PAGE_ROWS,
            "parquet.enable.dictionary": False,
            "compression": "zstd",
            "parquet.size.statistics.enabled": False,
            "parquet.column.statistics.enabled": False,
            f"parquet.column.statistics.enabled#{KEY_HASH_COLUMN}": True,
        }

    def lookups(self, keys_df: DataFrame) -> list[KeyLookup] | None:
        """Plan scans that cover each key in ``keys_df`` exactly once, or return None if page skipping would not help.

        Each scan covers a contiguous range of hashes, so only its first and last bucket can overlap with other scans.
        """
        max_keys = MAX_PUSHDOWN_KEYS * min(self.total, MAX_SCANS)
        if (
            not self.paged
            or len(hashes := keys_df.select(self._hash()).distinct().take(max_keys + 1))
            > max_keys
        ):
            return None
        return list(
            map(
                KeyLookup,
                batched(sorted(value for (value,) in hashes), MAX_PUSHDOWN_KEYS),
            )
        ) or [KeyLookup(())]

    def _hash(self) -> Column:
        return F.shiftrightunsigned(F.xxhash64(*map(column, self.key)), 1)

    def _number(self) -> Column:
        return F.shiftright(self._hash(), 64 - self.total.bit_length()).cast("int")
