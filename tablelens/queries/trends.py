"""Filter, preview and trend plot queries over the applicants table."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tablelens.functions.columns import column_types
from tablelens.operators import filters, trends
from tablelens.operators.features import is_usable
from tablelens.operators.filters import Condition, filter_rows
from tablelens.operators.requests import paginate_valid_trends
from tablelens.operators.variants import canonicalize_values
from tablelens.plans.trends import answer_trend_requests
from tablelens.queries.lender import CREDIT_FEATURES, ROW_KEY
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

# days_birth is a negative offset from the application date; an age under 3,000 days is a data entry error.
PLAUSIBLE_AGE = Condition("days_birth", "<", -3000)
PLOT_SAMPLE_SIZE = 2000


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature and label columns of the approval model."""
    applicants = read_table(spark, data_dir, "applicants")
    return filters.select_columns(applicants, [ROW_KEY, *CREDIT_FEATURES, "approved"])


def drop_all_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size, dropping rows where both are null."""
    return _get_income_by_family_size(spark, data_dir, None)


def filter_string_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size for homeowners."""
    return _get_income_by_family_size(
        spark, data_dir, Condition("owns_house", "=", "Y")
    )


def filter_numeric_eq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size for applicants with two children."""
    return _get_income_by_family_size(
        spark, data_dir, Condition("children", "=", "2.0")
    )


def filter_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size for applicants with savings above 20,000."""
    return _get_income_by_family_size(
        spark, data_dir, Condition("savings", ">", 20_000)
    )


def filter_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size for applicants with an income of at most 30,000."""
    return _get_income_by_family_size(
        spark, data_dir, Condition("income", "<=", 30_000)
    )


def trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return income vs. family size for applicants with a plausible age."""
    return _get_income_by_family_size(spark, data_dir, PLAUSIBLE_AGE)


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five applications in load order."""
    return filters.head_rows(read_table(spark, data_dir, "applicants"), [ROW_KEY])


def trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all trend requests, then write and return the data points of the valid ones."""
    applicants = read_table(spark, data_dir, "applicants")
    requests = read_table(spark, data_dir, "analysis_requests")
    return answer_trend_requests(
        applicants, requests, new_scratch_path(spark, "trends"), ROW_KEY
    ).read("points")


def equality_filter_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten matching rows and the total match count for each requested equality filter."""
    applicants = read_table(spark, data_dir, "applicants")
    requests = read_table(spark, data_dir, "analysis_requests")
    pages = [
        {
            request_id: trend.condition
            for request_id, trend in page.items()
            if trend.condition and trend.condition.op == "="
        }
        for page in paginate_valid_trends(requests, column_types(applicants))
    ]
    previews = (
        trends.preview_matches(applicants, page, ROW_KEY, ["applicant_id"])
        for page in pages or [{}]
    )
    return reduce(DataFrame.union, previews)


def trend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the income distribution per occupation, after canonicalizing spelling variants."""
    incomes = filter_rows(
        read_table(spark, data_dir, "applicants"), PLAUSIBLE_AGE
    ).select("occupation", "income")
    canonicalized = canonicalize_values(
        incomes, read_table(spark, data_dir, "variant_rules")
    )
    return trends.summarize_by_category(canonicalized, "occupation", "income")


def trend_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50 x 50 histogram of income vs. age for homeowners."""
    homeowners = filter_rows(
        read_table(spark, data_dir, "applicants"), Condition("owns_house", "=", "Y")
    )
    return trends.compute_density_grid(homeowners, "days_birth", "income")


def trend_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of income vs. debt that is small enough to plot."""
    applicants = filter_rows(
        read_table(spark, data_dir, "applicants"), Condition("days_birth", "<=", -3000)
    )
    points = applicants.filter(is_usable(applicants, ["debt", "income"])).select(
        ROW_KEY, "debt", "income"
    )
    return filters.sample_rows(points, [ROW_KEY], PLOT_SAMPLE_SIZE)


def _get_income_by_family_size(
    spark: SparkSession, data_dir: str, condition: Condition | None
) -> DataFrame:
    trend = trends.Trend("family_size", "income", condition)
    return trends.select_trend_points(
        read_table(spark, data_dir, "applicants"), trend, ROW_KEY
    )
