"""Parquet streaming sources: watch a landing directory or replay a static table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelens.sources.files import build_stream_options
from tablelens.sources.filesystem import FileSystem
from tablelens.workspace import new_scratch_path


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(schema)
        .options(**build_stream_options(files_per_batch))
        .parquet(input_dir)
    )


def replay(table: DataFrame, min_batches: int = 3) -> DataFrame:
    """Replay a table as a stream of at least ``min_batches`` micro-batches, given enough rows. Intended for backfills."""
    spark = table.sparkSession
    staging_dir = new_scratch_path(spark, "replay")
    table.write.option(
        "maxRecordsPerFile", batch_size(table.count(), min_batches)
    ).parquet(staging_dir)
    file_count = FileSystem(spark, staging_dir).count(f"{staging_dir}/*.parquet")
    return read_parquet_stream(
        spark, staging_dir, table.schema, batch_size(file_count, min_batches)
    )


def batch_size(item_count: int, min_batches: int) -> int:
    """Return a batch size that splits ``item_count`` items into at least ``min_batches`` roughly equal batches."""
    return (
        math.ceil(item_count / min_batches)
        if item_count > min_batches**2
        else max(1, item_count // min_batches)
    )
