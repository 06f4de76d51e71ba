"""Tables written in atomic batches, so jobs can be stopped and rerun safely.

Each batch is a regular Spark write to its own directory. It is committed once Spark writes the
``_SUCCESS`` marker, so readers never see a partial batch. Files are never overwritten or deleted.
A batch appends to the table, replaces the whole table, or replaces a subset of its ``buckets``.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelens.functions.columns import column
from tablelens.sources.buckets import BUCKET_COLUMN, KEY_HASH_COLUMN, BucketSpec
from tablelens.sources.filesystem import FileSystem

_BATCH_COLUMN = "stored_batch"
_BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_LAYOUT_FILE = "_layout.json"


class FileFormat(NamedTuple):
    name: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str]


PARQUET = FileFormat("parquet", {}, {})


class _BatchLayout(NamedTuple):
    """A batch's schema, format and bucketing, stored alongside the data so readers only need the table path."""

    schema: StructType
    file_format: FileFormat
    buckets: BucketSpec | None


class Batch(NamedTuple):
    """A committed write, stored in a directory named ``stored_batch=<number>.<mode>.<name>.<attempt>``."""

    number: int
    mode: str
    name: str
    folder: str


@dataclass(frozen=True)
class StoredTable:
    """A table stored at ``path``. Supports only one writer at a time."""

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return list(self._newest_first())[::-1]

    def newest(self, batch_name: str = "*") -> Batch | None:
        """Return the latest committed batch, or the one with the given name."""
        return next(self._newest_first(batch_name), None)

    def exists(self) -> bool:
        return self.newest() is not None

    def has(self, batch_name: str) -> bool:
        return self.newest(batch_name) is not None

    def append(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows, read back from storage. Named batches are idempotent."""
        return self._write(df, "append", batch_name, partition_by, buckets)

    def replace(
        self,
        df: DataFrame,
        batch_name: str | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Replace the whole table, or just the given ``buckets``, with ``df`` and return the written rows.

        Readers see the previous version until the write commits.
        """
        mode = "replace" if buckets is None or buckets.only is None else "patch"
        return self._write(df, mode, batch_name, partition_by, buckets)

    def create_if_absent(self, schema: str) -> None:
        """Create an empty table if none exists, so a job with no input still leaves readable output."""
        if not self.exists():
            self.append(self.spark.createDataFrame([], schema))

    def schema(self) -> StructType:
        return self._layout(self._current()[-1]).schema

    def bucketings(self) -> list[BucketSpec | None]:
        """Return the bucket spec of each current batch, oldest first."""
        return list(self._bucketings(self._current()).values())

    def read(self) -> DataFrame:
        current_batches = self._current()
        is_patched = any(batch.mode == "patch" for batch in current_batches)
        return self._load(current_batches, self.folders() if is_patched else None)

    def read_buckets(self, buckets: BucketSpec) -> DataFrame:
        """Read the current rows of the given buckets. All batches must have the same bucket count."""
        current_batches = self._current()
        bucket_ids = buckets.numbers()
        return self._load(
            current_batches,
            self._bucket_folders(
                self._bucketings(current_batches), lambda _: bucket_ids
            ),
        )

    def read_for(self, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the current rows whose key appears in ``lookup_df``.

        For a bucketed table, this prunes to the buckets of those keys, and to their Parquet pages when worthwhile.
        """
        current_batches = self._current()
        schema, _, latest_spec = self._layout(current_batches[-1])
        if latest_spec is None or not set(latest_spec.key) <= set(lookup_df.columns):
            return self.read()
        keys_df = lookup_df.select(
            *(
                column(name).try_cast(schema[name].dataType).alias(name)
                for name in latest_spec.key
            )
        )
        bucket_specs = self._bucketings(current_batches)
        get_bucket_dirs = partial(self._bucket_folders, bucket_specs)
        if lookups := max(
            bucket_specs.values(), key=lambda buckets: buckets.total
        ).lookups(keys_df):
            scans = (
                self._load(
                    current_batches,
                    get_bucket_dirs(lookup.numbers),
                    lookup.page_filter(),
                )
                for lookup in lookups
            )
            return reduce(DataFrame.union, scans)
        get_bucket_ids = cache(
            lambda total: latest_spec._replace(total=total, only=None)
            .holding(keys_df)
            .numbers()
        )
        return self._load(current_batches, get_bucket_dirs(get_bucket_ids))

    def folders(self) -> list[str]:
        """Return the data directories that contain exactly the current rows, for use by external readers."""
        current_batches = self._current()
        if self._layout(current_batches[-1]).buckets is None:
            return [batch.folder for batch in current_batches]
        return self._bucket_folders(
            self._bucketings(current_batches), cache(lambda total: set(range(total)))
        )

    def folder(self) -> str:
        """Return the table's only data directory, raising an error unless there is exactly one."""
        data_dirs = self.folders()
        if len(data_dirs) != 1:
            raise ValueError(
                f"{self.path} consists of {len(data_dirs)} folders, not of one"
            )
        return data_dirs[0]

    def read_batch(self, batch: Batch) -> DataFrame:
        return self._load([batch])

    def superseded_folders(self) -> list[str]:
        """Return directories that are no longer read, so the table owner can apply a retention policy."""
        current_batches = self._current()
        active_dirs = set(self.folders())
        fs = FileSystem(self.spark, self.path)
        bucket_dirs = (
            path
            for batch in current_batches
            for path in fs.glob_descending(f"{batch.folder}/{BUCKET_COLUMN}=*")
        )
        old_batch_dirs = [
            batch.folder
            for batch in self.batches()
            if batch.number < current_batches[0].number
        ]
        return old_batch_dirs + [
            path for path in bucket_dirs if path not in active_dirs
        ]

    def _newest_first(self, name_pattern: str = "*") -> Iterator[Batch]:
        marker_pattern = f"{self.path}/{_BATCH_COLUMN}=*.*.{name_pattern}.*/_SUCCESS"
        for marker in FileSystem(self.spark, self.path).glob_descending(marker_pattern):
            batch_dir = marker.removesuffix("/_SUCCESS")
            number, mode, batch_name, _ = batch_dir.rpartition("=")[2].split(".")
            yield Batch(int(number), mode, batch_name, batch_dir)

    def _current(self) -> list[Batch]:
        """Return the latest full replacement and all subsequent batches, oldest first."""
        current_batches = []
        for batch in self._newest_first():
            current_batches.append(batch)
            if batch.mode == "replace":
                break
        if not current_batches:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return current_batches[::-1]

    def _bucketings(self, batches: Sequence[Batch]) -> dict[Batch, BucketSpec | None]:
        return {batch: self._layout(batch).buckets for batch in batches}

    def _bucket_folders(
        self,
        bucket_specs: Mapping[Batch, BucketSpec],
        get_bucket_ids: Callable[[int], set[int]],
    ) -> list[str]:
        """Return the current directories of the buckets that ``get_bucket_ids`` selects for each batch's bucket count."""
        fs = FileSystem(self.spark, self.path)
        bucket_dirs = []
        replaced_ids = set()
        for batch, buckets in reversed(bucket_specs.items()):
            bucket_ids = (
                get_bucket_ids(buckets.total)
                if buckets.only is None
                else get_bucket_ids(buckets.total) & buckets.numbers()
            )
            bucket_dirs += (
                f"{batch.folder}/{BUCKET_COLUMN}={bucket_id}"
                for bucket_id in sorted(bucket_ids - replaced_ids)
            )
            replaced_ids.update(buckets.only or ())
        return list(filter(fs.exists, bucket_dirs))

    def _write(
        self,
        df: DataFrame,
        mode: str,
        batch_name: str | None,
        partition_by: Sequence[str],
        buckets: BucketSpec | None,
    ) -> DataFrame:
        attempt_id = uuid.uuid4().hex[:12]
        if batch_name is None:
            batch_name = attempt_id
        elif not _BATCH_NAME_PATTERN.fullmatch(batch_name):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_' and '-': {batch_name!r}"
            )
        elif existing_batch := self.newest(batch_name):
            return self._load([existing_batch])

        previous_batch = self.newest()
        if previous_batch and mode != "replace":
            schema, _, previous_spec = self._layout(previous_batch)
            if (incoming_schema := df.schema.simpleString()) != schema.simpleString():
                raise ValueError(
                    f"{self.path} has the columns {schema.simpleString()}, not {incoming_schema}"
                )
            if (previous_spec and previous_spec.key) != (buckets and buckets.key):
                raise ValueError(
                    f"all batches of {self.path} must be bucketed by the same key, or none"
                )

        number = previous_batch.number + 1 if previous_batch else 0
        batch_dir = f"{self.path}/{_BATCH_COLUMN}={number:010d}.{mode}.{batch_name}.{attempt_id}"
        layout = {
            "schema": df.schema.jsonValue(),
            "format": self.file_format,
            "buckets": buckets,
        }
        FileSystem(self.spark, batch_dir).write_new(
            f"{batch_dir}/{_LAYOUT_FILE}", json.dumps(layout).encode()
        )
        options = dict(self.file_format.write_options)
        if buckets:
            df = buckets.arrange(df)
            partition_by = [BUCKET_COLUMN]
            options = options | buckets.write_options()
        (
            df.write.format(self.file_format.name)
            .options(**options)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .save(batch_dir, mode="append", partitionBy=list(partition_by) or None)
        )
        return self._load([Batch(number, mode, batch_name, batch_dir)])

    def _layout(self, batch: Batch) -> _BatchLayout:
        layout = json.loads(
            FileSystem(self.spark, self.path).read_bytes(
                f"{batch.folder}/{_LAYOUT_FILE}"
            )
        )
        buckets = layout.get("buckets") and BucketSpec(*layout["buckets"])
        return _BatchLayout(
            StructType.fromJson(layout["schema"]),
            FileFormat(*layout["format"]),
            buckets,
        )

    def _load(
        self,
        batches: Sequence[Batch],
        data_dirs: list[str] | None = None,
        hash_filter: Column | None = None,
    ) -> DataFrame:
        """Read the given batches, optionally restricted to ``data_dirs`` within them and filtered by key hash."""
        schema, (format_name, _, options), _ = self._layout(batches[-1])
        if data_dirs is None:
            data_dirs = [batch.folder for batch in batches]
        read_schema = (
            schema
            if hash_filter is None
            else StructType([*schema]).add(KEY_HASH_COLUMN, "long")
        )
        df = self.spark.read.load(
            data_dirs, format_name, read_schema, basePath=self.path, **options
        )
        return (df if hash_filter is None else df.filter(hash_filter)).select(
            [column(name) for name in schema.names]
        )


@dataclass(frozen=True)
class OutputFolder:
    """A job's output directory, with one subdirectory per table."""

    spark: SparkSession
    path: str

    def table(self, name: str, file_format: FileFormat = PARQUET) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", file_format)

    def read(self, name: str) -> DataFrame:
        """Read a stored table, falling back to plain Parquet files written by a streaming sink."""
        table = self.table(name)
        return table.read() if table.exists() else self.spark.read.parquet(table.path)


def filter_unprocessed_rows(
    table: StoredTable, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not yet in ``table``, so a job can resume after a restart."""
    if not table.exists():
        return df
    return df.join(
        table.read().select(*key_columns).distinct(), list(key_columns), "left_anti"
    ).select(*map(column, df.columns))
