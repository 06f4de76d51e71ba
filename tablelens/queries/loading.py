"""Queries that load the uploaded CSV and PDF files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.plans.cleaning import export_clean_csv
from tablelens.plans.loading import load_csv_folder
from tablelens.plans.profiling import profile_csv_folder
from tablelens.queries.lender import (
    read_cleaning_rules,
    unpack_csv_uploads,
    get_export_schema,
    unpack_pdf_uploads,
)
from tablelens.sources import csv
from tablelens.sources.csv_records import files_to_splits
from tablelens.sources.files import number_in_name
from tablelens.sources.pdf import scan_pdfs
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all well-formed records from the CSV exports, merging their columns and inferring types."""
    return csv.read_csv(spark, unpack_csv_uploads(spark, data_dir)).drop(csv.ROW_KEY)


def csv_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table, quarantining malformed records."""
    tables = load_csv_folder(
        spark,
        unpack_csv_uploads(spark, data_dir),
        get_export_schema(),
        new_scratch_path(spark, "load"),
    )
    file_id = number_in_name(csv.extract_source_file(F.col(csv.ROW_KEY))).alias(
        "file_id"
    )
    return tables.read("records").select(file_id, *get_export_schema().names)


def csv_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports without a schema, then write and return a profile of every column."""
    return profile_csv_folder(
        spark, unpack_csv_uploads(spark, data_dir), new_scratch_path(spark, "profile")
    ).read("profile")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV export separately to detect schema drift."""
    files = read_table(spark, data_dir, "csv_files", spread=True).select(
        "file_id", "content"
    )
    return csv.infer_file_schemas(files_to_splits(files))


def csv_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail validation, with their location and reason so the sender can fix them."""
    files = read_table(spark, data_dir, "csv_files", spread=True).select(
        "file_id", "path", "content"
    )
    rejected = csv.rejected(
        csv.validate_records(files_to_splits(files), get_export_schema())
    )
    return rejected.select(
        "file_id", "record_no", "path", "reason", "column_name", "raw_value"
    )


def csv_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the exports, write them as CSV files and read the result back."""
    input_dir = unpack_csv_uploads(spark, data_dir)
    rules = read_cleaning_rules(spark, data_dir)
    return export_clean_csv(
        spark, input_dir, get_export_schema(), *rules, new_scratch_path(spark, "export")
    ).read("cleaned")


def pdf_text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted text of each uploaded PDF, or the reason extraction failed."""
    uploads = read_table(spark, data_dir, "pdf_files").select("doc_id", "path")
    extracted = scan_pdfs(spark, unpack_pdf_uploads(spark, data_dir)).withColumn(
        "doc_id", number_in_name(F.col("source_file"))
    )
    return uploads.join(extracted.drop("source_file"), "doc_id")
