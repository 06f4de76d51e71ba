"""Streaming ingestion, cleaning, value counts, trend points and scoring for tabular data.

``trigger_interval`` is the micro-batch interval (see ``start_foreach_batch_sink``), and ``partitions`` is the
number of state store partitions (see ``with_rocksdb_state_store``).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablelens.functions.columns import column_types, string_columns
from tablelens.functions.literals import MISSING_TOKENS
from tablelens.operators.cleaning import apply_formats
from tablelens.operators.features import validate_model_columns
from tablelens.operators.profile import text_value_counts
from tablelens.operators.regression import LinearModel
from tablelens.operators.trends import Trend, select_points_by_request
from tablelens.operators.variants import VariantMapping
from tablelens.plans.loading import record_empty_files, store_csv_batch
from tablelens.plans.merging import upsert_rows
from tablelens.sources.csv_records import skip_large_file_content
from tablelens.sources.files import FileSource
from tablelens.sources.saved_models import load_model
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.streaming.sinks import (
    start_foreach_batch_sink,
    start_parquet_sink,
    start_update_sink,
    with_rocksdb_state_store,
)
from tablelens.workspace import cached

VALUES_PER_BUCKET = 1 << 15

# JSON serialization would otherwise truncate timestamps to milliseconds, giving distinct rows the same hash.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def load_csv_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    output_dir: str,
    files_per_batch: int | None = None,
    trigger_interval: str | None = None,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> StreamingQuery:
    """Ingest arriving CSV files into ``records``, ``rejected`` and ``ledger``, like the batch loader.

    Spark's file source skips zero-byte files, so they are recorded separately at startup and, when a trigger
    interval is set, after each micro-batch.
    """
    source = FileSource(spark, input_dir, "csv")
    tables = OutputFolder(spark, output_dir)
    record_empty_files(source, tables)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Column pruning doesn't apply to a micro-batch, so without caching each use would reread the files.
        with cached(batch_df):
            store_csv_batch(
                source, batch_df, schema, missing_tokens, tables, batch_name
            )
        if trigger_interval:
            record_empty_files(source, tables)

    files_df = skip_large_file_content(source.stream(files_per_batch))
    return start_foreach_batch_sink(files_df, output_dir, write_batch, trigger_interval)


def clean_stream(
    stream: DataFrame,
    formats: Mapping[str, str],
    variant_rules: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate rows, apply the ``{column: label}`` formats and variant rules, and append to ``cleaned``.

    Duplicates can arrive arbitrarily late, so there is no watermark; the state holds one hash per distinct row.
    """
    row_hash = F.unhex(
        F.sha2(F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS), 256)
    )
    deduplicated_df = (
        stream.withColumn("_digest", row_hash)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
    cleaned_df = VariantMapping.resolve(variant_rules, string_columns(stream)).apply(
        apply_formats(deduplicated_df, formats)
    )
    return start_parquet_sink(
        with_rocksdb_state_store(cleaned_df, partitions),
        output_dir,
        "cleaned",
        trigger_interval,
    )


def count_stream_values(
    stream: DataFrame,
    key: str,
    output_dir: str,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Maintain ``value_counts`` for the non-numeric columns. Each micro-batch rewrites only the affected buckets."""
    table = OutputFolder(stream.sparkSession, output_dir).table("value_counts")

    def upsert_batch(updates_df: DataFrame, batch_name: str) -> None:
        upsert_rows(
            updates_df,
            table,
            ["column_name", "value_text"],
            VALUES_PER_BUCKET,
            batch_name,
        )

    return start_update_sink(
        with_rocksdb_state_store(text_value_counts(stream, key), partitions),
        output_dir,
        table,
        upsert_batch,
        trigger_interval,
    )


def append_stream_trend_points(
    stream: DataFrame,
    trends: Mapping[int, Trend],
    key: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append data points to ``points`` for a fixed set of ``trends``, keyed by request ID."""
    return start_parquet_sink(
        select_points_by_request(stream, trends, key),
        output_dir,
        "points",
        trigger_interval,
    )


def score_stream(
    stream: DataFrame,
    model: StoredTable,
    key: str,
    output_dir: str,
    targets: Sequence[str] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append actual and predicted values for a saved regression model's ``targets`` (all by default) to ``scores``."""
    regression = load_model(LinearModel, model)
    validate_model_columns(column_types(stream), regression.features)
    return start_parquet_sink(
        regression.actual_vs_predicted(stream, key, targets),
        output_dir,
        "scores",
        trigger_interval,
    )
