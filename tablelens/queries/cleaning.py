"""Data cleaning queries for the applications and contact details."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions import formats
from tablelens.operators import cleaning, variants
from tablelens.operators.suggestions import as_rule_tables, suggest_rules
from tablelens.plans.cleaning import clean_by_rules
from tablelens.plans.merging import merge_latest
from tablelens.queries.lender import CONTACT_FORMATS, ROW_KEY, read_cleaning_rules
from tablelens.sources.tables import read_table
from tablelens.workspace import materialize, new_scratch_path

CONTACT_DETAILS = ("phone", "email", "birth_date", "company", "country")
# Keep the latest record per applicant, using the raw contact values as tiebreakers.
CONTACT_PRECEDENCE = ("updated_at", *CONTACT_DETAILS)
# Contact changes are upserted in one batch per month range. Rows with a null timestamp go in the first batch.
MERGE_MONTH_RANGES = ((1, 4), (5, 8), (9, 12))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the applications with zero."""
    return cleaning.fill_missing(read_table(spark, data_dir, "applicants"))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the applications, keeping the first occurrence."""
    return cleaning.drop_duplicates(read_table(spark, data_dir, "applicants"), ROW_KEY)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in the applications with zero, then deduplicate."""
    return cleaning.clean_table(read_table(spark, data_dir, "applicants"), ROW_KEY)


def standardize_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each phone number with its standardized form."""
    return _standardize_contact_column(
        spark, data_dir, "phone", formats.standardize_phone
    )


def standardize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each email address with its standardized form."""
    return _standardize_contact_column(
        spark, data_dir, "email", formats.standardize_email
    )


def standardize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each birth date with its standardized ``yyyy-MM-dd`` form."""
    return _standardize_contact_column(
        spark, data_dir, "birth_date", formats.standardize_date
    )


def detect_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which contact columns contain any value matching a phone, email or date format."""
    return cleaning.detect_formats(read_table(spark, data_dir, "contacts", spread=True))


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the format rules to the contact columns that contain values matching the rule's format label."""
    contacts = read_table(spark, data_dir, "contacts")
    rules = read_table(spark, data_dir, "format_rules")
    return cleaning.standardize_columns(
        contacts, cleaning.get_applicable_formats(contacts, rules)
    )


def canonicalize_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of the applications' company, occupation and house ownership to canonical values."""
    applicants = read_table(spark, data_dir, "applicants").select(
        ROW_KEY, "company", "occupation", "owns_house"
    )
    return variants.canonicalize_values(
        applicants, read_table(spark, data_dir, "variant_rules")
    )


def resolve_variant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten chained variant rules into a single mapping for review."""
    return variants.resolve_variant_rules(read_table(spark, data_dir, "variant_rules"))


def cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the contacts with the format and variant rules and write the result."""
    contacts = read_table(spark, data_dir, "contacts")
    rules = read_cleaning_rules(spark, data_dir)
    return clean_by_rules(contacts, *rules, new_scratch_path(spark, "cleaning")).read(
        "cleaned"
    )


def cleaning_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values the rules would change, merge or set to null in each contact column."""
    contacts = read_table(spark, data_dir, "contacts")
    rules = read_cleaning_rules(spark, data_dir)
    return cleaning.measure_cleaning_impact(
        contacts, cleaning.Cleaner.prepare(contacts, *rules)
    )


def suggest_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest format and variant rules inferred from the contact data."""
    return suggest_rules(read_table(spark, data_dir, "contacts"))


def clean_by_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the contacts by applying all suggested rules instead of hand-written ones."""
    contacts = read_table(spark, data_dir, "contacts")
    rules = as_rule_tables(materialize(suggest_rules(contacts)))
    return clean_by_rules(contacts, *rules, new_scratch_path(spark, "cleaning")).read(
        "cleaned"
    )


def contacts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each applicant's latest standardized contact details into a stored table, one batch per month range."""
    contacts = read_table(spark, data_dir, "contacts").select(
        "applicant_id", *CONTACT_DETAILS, "updated_at"
    )
    output_path = new_scratch_path(spark, "contacts")
    month = F.coalesce(F.month("updated_at"), F.lit(1))
    for month_range in MERGE_MONTH_RANGES:
        changes = contacts.filter(month.between(*month_range))
        merged_table = merge_latest(
            changes, output_path, ["applicant_id"], CONTACT_PRECEDENCE, CONTACT_FORMATS
        )
    return merged_table.read().drop("version")


def _standardize_contact_column(
    spark: SparkSession,
    data_dir: str,
    column_name: str,
    standardize_fn: Callable[[Column], Column],
) -> DataFrame:
    contacts = read_table(spark, data_dir, "contacts")
    return contacts.select(
        "applicant_id",
        column_name,
        standardize_fn(F.col(column_name)).alias("standardized"),
    )
