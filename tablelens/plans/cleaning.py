"""Rule-based cleaning of a table or a folder of CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablelens.functions.literals import MISSING_TOKENS
from tablelens.operators.cleaning import Cleaner, skipped_rules
from tablelens.sources.csv import (
    CSV_FORMAT,
    ROW_KEY,
    accepted,
    rejected,
    validate_records,
)
from tablelens.sources.csv_records import read_splits
from tablelens.sources.files import FileSource
from tablelens.sources.stored import PARQUET, FileFormat, OutputFolder
from tablelens.workspace import materialize, run_concurrently


def clean_by_rules(
    table: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
    key: str | None = None,
    file_format: FileFormat = PARQUET,
) -> OutputFolder:
    """Deduplicate rows, standardize the columns that pass their format check, then replace variant spellings.

    Writes the ``cleaned`` and ``skipped_rules`` tables. A rerun overwrites both; the input is never modified.
    """
    tables = OutputFolder(table.sparkSession, output)
    cleaner = Cleaner.prepare(table, format_rules, variant_rules)
    skipped = skipped_rules(table, cleaner, format_rules, variant_rules)
    run_concurrently(
        tables.spark,
        [
            lambda: tables.table("cleaned", file_format=file_format).replace(
                cleaner.clean(table, key)
            ),
            lambda: tables.table("skipped_rules").replace(skipped),
        ],
    )
    return tables


def export_clean_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> OutputFolder:
    """Clean the valid records of all files as one table, and write ``cleaned`` as UTF-8 CSV files with headers.

    The result's ``table("cleaned").folder()`` contains only these files, so any CSV reader can load it; a rerun
    writes to a new folder. Also writes the ``rejected`` and ``skipped_rules`` tables.
    """
    splits = read_splits(FileSource(spark, folder, "csv"))
    validated = materialize(validate_records(splits, schema, missing_tokens))
    OutputFolder(spark, output).table("rejected").replace(rejected(validated))
    records = accepted(validated).drop(ROW_KEY)
    return clean_by_rules(
        records, format_rules, variant_rules, output, file_format=CSV_FORMAT
    )
