"""Compute and store data profiles for CSV files with no known schema and for tables loaded in batches."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.literals import MISSING_TOKENS
from tablelens.operators.filters import head_rows
from tablelens.operators.moments import accumulate_moments, compute_batch_moments
from tablelens.operators.profile import categorical_values, profile_columns
from tablelens.operators.sketches import distribution_sketches
from tablelens.sources.csv import ROW_KEY, accepted, infer_schema, validate_records
from tablelens.sources.csv_records import read_splits
from tablelens.sources.files import FileSource
from tablelens.sources.stored import OutputFolder, StoredTable, filter_unprocessed_rows
from tablelens.workspace import materialize, run_concurrently


def profile_csv_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> OutputFolder:
    """Infer the schema from all records in the CSV files and profile every column.

    Writes ``records`` (typed, with ``row_key``), ``profile``, ``categorical_values`` and ``head``.
    Only records with too many fields are dropped.
    """
    tables = OutputFolder(spark, output)
    splits = read_splits(FileSource(spark, folder, "csv"))
    schema = infer_schema(splits, missing_tokens)
    records = tables.table("records").replace(
        accepted(validate_records(splits, schema, missing_tokens))
    )
    df = records.drop(ROW_KEY)
    headers = {field.name: field.metadata["header"] for field in schema}

    def write_stats(table_name: str, stats_df: DataFrame) -> None:
        tables.table(table_name).replace(
            stats_df.replace(headers, subset="column_name")
        )

    run_concurrently(
        spark,
        [
            lambda: write_stats("profile", profile_columns(df)),
            lambda: write_stats("categorical_values", categorical_values(df)),
            lambda: tables.table("head").replace(head_rows(records, [ROW_KEY])),
        ],
    )
    return tables


def refresh_profile(df: DataFrame, batch: Column, output: str) -> StoredTable:
    """Add the batches in ``df`` to a stored numeric profile, in ascending order of batch name.

    The rows appended for each ``batch`` hold cumulative statistics over it and all previously added batches.
    Only the new rows and the latest stored statistics are needed. Batches that are already stored are skipped.
    """
    profile = StoredTable(df.sparkSession, output)
    if not profile.exists():
        profile.append(accumulate_moments(compute_batch_moments(df, batch)))
    elif not (
        new_moments := materialize(
            filter_unprocessed_rows(
                profile, compute_batch_moments(df, batch), ["batch"]
            )
        )
    ).isEmpty():
        profile.append(accumulate_moments(new_moments, profile.read()))
    return profile


def refresh_distributions(df: DataFrame, batch: str, output: str) -> StoredTable:
    """Update each column's stored distinct count and quartiles with one ``batch``, unless it is already stored.

    Appends cumulative ``distribution_sketches`` over this batch and all previously added batches. A refresh reads
    only the new rows and the previous batch's sketches, whose size does not grow with the row count.
    """
    summary = StoredTable(df.sparkSession, output)
    batch_hash = sha256(batch.encode()).hexdigest()
    if not summary.has(batch_hash):
        latest_batch = summary.newest()
        sketches = distribution_sketches(
            df, latest_batch and summary.read_batch(latest_batch)
        )
        summary.append(sketches.select(F.lit(batch).alias("batch"), "*"), batch_hash)
    return summary
