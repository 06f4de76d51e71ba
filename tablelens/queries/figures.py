"""Application metrics that involve multiple columns or filter conditions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import finite
from tablelens.operators import covariances
from tablelens.operators.compound import CORRELATION, CompoundRequest
from tablelens.operators.figures import get_numeric_columns, sweep_thresholds
from tablelens.operators.filters import Condition
from tablelens.operators.rule_sweep import Criterion, sweep_rules
from tablelens.plans.compound import answer_compound_requests, create_request_table
from tablelens.queries.lender import ID_COLUMNS
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

_HIGH_INCOME_OWNERS = [
    Condition("income", ">=", 50000),
    Condition("owns_house", "=", "Y"),
]
_PARENTS = [Condition("days_birth", "<", -3000), Condition("children", ">", 0)]
_MODERATE_DEBTORS = [Condition("debt", ">", 0), Condition("debt", "<=", 40000)]
_REJECTED_FAMILIES = [
    Condition("approved", "=", 0),
    Condition("family_size", ">=", 2),
    Condition("savings", "<", 20000),
]
COMPOUND_REQUESTS = {
    1: CompoundRequest("total", ["debt"], ["company"], _HIGH_INCOME_OWNERS, top=10),
    2: CompoundRequest("q50", ["income"], ["branch", "risk_grade"], _PARENTS),
    3: CompoundRequest(
        CORRELATION, ["income", "credit_limit"], ["occupation"], _MODERATE_DEBTORS
    ),
    4: CompoundRequest(
        "max_value", ["income"], ["applicant_id"], _REJECTED_FAMILIES, top=100
    ),
}

INCOME_STEP = 1000
CUTOFF_METRICS = {
    "applications": ("rows", None),
    "approval_rate": ("mean", "approved"),
    "total_limit": ("total", "credit_limit"),
    "median_debt": ("q50", "debt"),
    "companies": ("distinct_count", "company"),
}
RULE_STEP = 5000
LENDING_CRITERIA = [
    Criterion("bureau_grade", "=", "bureau_grade"),
    Criterion("income", ">=", "min_income"),
    Criterion("debt", "<", "debt_below"),
]


def compound_answers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the answers to four multi-condition requests, returning one row per request and group."""
    applicants = read_table(spark, data_dir, "applicants")
    requests = create_request_table(spark, COMPOUND_REQUESTS)
    answers = answer_compound_requests(
        applicants, requests, new_scratch_path(spark, "answers")
    ).read("answers")
    group_cols = (
        F.get("groups", index).alias(f"group_{index + 1}") for index in range(2)
    )
    return answers.select(
        F.col("request_no").cast("int"), *group_cols, "row_count", "figure"
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric and boolean non-ID columns, for choosing plots and features."""
    applicants = read_table(spark, data_dir, "applicants", spread=True).drop(
        *ID_COLUMNS
    )
    return covariances.correlation_matrix(applicants, get_numeric_columns(applicants))


def income_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lending metrics per minimum income threshold, using applicant incomes truncated to multiples of 1,000."""
    applicants = read_table(spark, data_dir, "applicants")
    income = F.col("income")
    thresholds = applicants.select((income - income % INCOME_STEP).alias("threshold"))
    cutoffs = sweep_thresholds(applicants, "income", ">=", thresholds, CUTOFF_METRICS)
    return cutoffs.withColumnRenamed("threshold", "min_income")


def lending_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lending metrics for rules that combine a bureau grade, a minimum income and a debt ceiling.

    Each applicant contributes the strictest rule they satisfy, with thresholds in steps of 5,000.
    """
    applicants = read_table(spark, data_dir, "applicants")
    income = finite("income")
    debt = finite("debt")
    rules = applicants.select(
        "bureau_grade",
        (income - income % RULE_STEP).alias("min_income"),
        (debt - debt % RULE_STEP + RULE_STEP).alias("debt_below"),
    )
    return sweep_rules(applicants, LENDING_CRITERIA, rules.dropna(), CUTOFF_METRICS)
