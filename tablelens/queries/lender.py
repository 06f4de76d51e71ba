"""Column definitions and shared helpers for queries over the lender's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.functions.vectors import nonzero_count
from tablelens.operators.profile_text import profile_text
from tablelens.operators.retrieval import retrieve_from_documents
from tablelens.sources.files import unpack_files
from tablelens.sources.tables import read_table

ROW_KEY = "row_id"
ID_COLUMNS = (ROW_KEY, "applicant_id")

CREDIT_FEATURES = ("income", "family_size", "days_birth", "debt")
CREDIT_TERMS = ("credit_limit", "interest_rate")
BALANCES = ("savings", "debt")

CONTACT_FORMATS = {
    "phone": "phone number format",
    "email": "email format",
    "birth_date": "date format",
}

EXPORT_COLUMNS = (
    "applicant_id bigint, income double, savings double, family_size bigint, days_birth bigint, "
    "owns_house string, has_email boolean, phone string, email string, birth_date string, "
    "company string, note string"
)


def get_export_schema() -> StructType:
    """Return the schema of the application exports in ``csv_files``."""
    return StructType.fromDDL(EXPORT_COLUMNS)


def applicant_profile(spark: SparkSession, data_dir: str) -> str:
    return profile_text(
        read_table(spark, data_dir, "applicants"), order_by=[ROW_KEY], hidden=ID_COLUMNS
    )


def read_cleaning_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "format_rules"), read_table(
        spark, data_dir, "variant_rules"
    )


def unpack_csv_uploads(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV uploads into a new directory as ``<file_id>.csv``."""
    file_name = F.format_string("%d.csv", "file_id")
    return unpack_files(
        read_table(spark, data_dir, "csv_files").withColumn("source_file", file_name)
    )


def unpack_pdf_uploads(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived document uploads into a new directory as ``<doc_id>`` plus the original file extension."""
    file_name = F.format_string(
        "%d%s", "doc_id", F.regexp_extract("path", r"\.[A-Za-z0-9]{1,16}\z", 0)
    )
    return unpack_files(
        read_table(spark, data_dir, "pdf_files").withColumn("source_file", file_name)
    )


def retrieve_report_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = read_table(spark, data_dir, "reports", spread=True)
    return retrieve_from_documents(read_table(spark, data_dir, "questions"), reports)


def read_open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions").filter(F.isnull("doc_id"))


def describe_vectors(index_df: DataFrame) -> DataFrame:
    embedding = F.col("embedding")
    return index_df.withColumns(
        {
            "dimension": F.size(embedding),
            "nonzero": nonzero_count(embedding),
            "peak": F.array_max(embedding),
        }
    )
