"""Load a folder of CSV files into a single typed table."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.functions.literals import MISSING_TOKENS
from tablelens.sources.csv import (
    ROW_KEY,
    accepted,
    rejected,
    extract_source_file,
    validate_records,
)
from tablelens.sources.csv_records import read_splits
from tablelens.sources.files import (
    FileSource,
    list_file_metadata,
    claim_pending_batches,
)
from tablelens.sources.stored import OutputFolder, filter_unprocessed_rows
from tablelens.sources.tables import create_local_table
from tablelens.workspace import cached

LEDGER_SCHEMA = "source_file string, accepted long, rejected long"
SKIPPED_FILES_PER_WRITE = 100_000


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    output: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
) -> OutputFolder:
    """Incrementally load the CSV files that previous runs have not loaded.

    Writes ``records`` (with ``row_key``), ``rejected`` (with location and reason), ``ledger`` (accepted and rejected
    counts per file, including empty files) and ``claims`` (the files claimed by each run). Files whose names start
    with ``_`` or ``.`` are treated as incomplete uploads and recorded in the ledger with null counts.
    """
    tables = OutputFolder(spark, output)
    source = FileSource(spark, folder, "csv")
    files = source.files(include_empty=True)
    for batch, claimed_files in claim_pending_batches(
        files, tables.table("claims"), done=tables.table("ledger")
    ):
        store_csv_batch(source, claimed_files, schema, missing_tokens, tables, batch)
    for file_names in batched(source.hidden_files(), SKIPPED_FILES_PER_WRITE):
        _add_to_ledger(
            create_local_table(spark, zip(file_names), "source_file string"),
            None,
            tables,
        )
    return tables


def record_empty_files(source: FileSource, tables: OutputFolder) -> None:
    """Record zero-byte files in the ledger, for loads that never receive them as input."""
    _add_to_ledger(source.empty_files(), 0, tables)


def store_csv_batch(
    source: FileSource,
    files: DataFrame,
    schema: StructType,
    missing_tokens: Sequence[str],
    tables: OutputFolder,
    batch: str,
) -> None:
    """Append one batch of files. Ledger counts come from the stored rows, so any batch in the ledger is complete."""
    with cached(
        validate_records(read_splits(source, files), schema, missing_tokens)
    ) as validated_df:
        accepted_df = tables.table("records").append(accepted(validated_df), batch)
        rejected_df = tables.table("rejected").append(rejected(validated_df), batch)
    outcomes = (
        list_file_metadata(files)
        .select("source_file", F.lit(None).cast("boolean").alias("is_fit"))
        .union(accepted_df.select(extract_source_file(F.col(ROW_KEY)), F.lit(True)))
        .union(rejected_df.select("source_file", F.lit(False)))
    )
    counts = F.count_if("is_fit").alias("accepted"), F.count_if(~F.col("is_fit")).alias(
        "rejected"
    )
    tables.table("ledger").append(outcomes.groupBy("source_file").agg(*counts), batch)


def _add_to_ledger(files: DataFrame, count: int | None, tables: OutputFolder) -> None:
    ledger = tables.table("ledger")
    counts = dict.fromkeys(("accepted", "rejected"), F.lit(count).cast("long"))
    if not (
        new_files := filter_unprocessed_rows(
            ledger, files.select("source_file"), ["source_file"]
        )
    ).isEmpty():
        ledger.append(new_files.withColumns(counts))
