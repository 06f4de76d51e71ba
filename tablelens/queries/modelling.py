"""Queries that model approval, risk, credit terms and customer segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import clustering, metrics, silhouette, splits
from tablelens.operators.classification import fit_logistic
from tablelens.operators.cleaning import clean_table, drop_duplicates
from tablelens.operators.regression import (
    LinearModel,
    fit_least_squares,
    fit_regression_by_group,
)
from tablelens.operators.requests import REGRESSION
from tablelens.plans.model_requests import answer_model_requests, run_model
from tablelens.plans.modelling import (
    cluster_rows,
    score_with_classifier,
    train_classifier,
    train_regression,
)
from tablelens.plans.sessions import replay_sessions
from tablelens.queries.lender import (
    BALANCES,
    CREDIT_FEATURES,
    CREDIT_TERMS,
    ROW_KEY,
    read_cleaning_rules,
)
from tablelens.sources.stored import OutputFolder
from tablelens.sources.tables import read_table
from tablelens.workspace import materialize, new_scratch_path

APPROVAL_LABELS = (0, 1)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the applications to the test set. Assignments stay stable as the table grows."""
    return splits.train_test_split(
        _read_applicants(spark, data_dir).select(ROW_KEY), ROW_KEY
    )


def train_test_split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the applications, rounded up, to the test set."""
    return splits.train_test_split_exact(
        _read_applicants(spark, data_dir).select(ROW_KEY), ROW_KEY
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression for approval on all labeled applications and return its coefficients."""
    return (
        fit_logistic(
            _read_labeled_applicants(spark, data_dir), "approved", CREDIT_FEATURES
        )
        .coefficients(spark)
        .drop("class")
    )


def logistic_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict approval for the test set without saving the model or its predictions."""
    split = splits.split_usable_rows(
        _read_labeled_applicants(spark, data_dir), CREDIT_FEATURES, ROW_KEY
    )
    scored = fit_logistic(split.train, "approved", CREDIT_FEATURES).predict(split.test)
    return scored.select(
        ROW_KEY, F.col("approved").alias("actual"), "probability", "predicted"
    )


def classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the approval model, and return its test predictions."""
    return _read_approval_predictions(
        _train_approval_model(_read_applicants(spark, data_dir))
    )


def clean_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the approval model on imputed, deduplicated applications so no test row leaks into training."""
    cleaned = clean_table(_read_labeled_applicants(spark, data_dir), ROW_KEY).select(
        ROW_KEY, "approved", *CREDIT_FEATURES
    )
    return _read_approval_predictions(_train_approval_model(materialize(cleaned)))


def score_undecided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the approval model, then use it to score the unlabeled applications."""
    applicants = _read_applicants(spark, data_dir)
    model = _train_approval_model(applicants).table("model")
    unlabeled = applicants.filter(F.isnull("approved"))
    return score_with_classifier(
        unlabeled, model, new_scratch_path(spark, "scores"), ROW_KEY
    )


def multiclass_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save a risk grade classifier, and return its test predictions."""
    applicants = _read_applicants(spark, data_dir)
    output_path = new_scratch_path(spark, "risk")
    train_classifier(
        applicants,
        "risk_grade",
        CREDIT_FEATURES,
        output_path,
        ROW_KEY,
        multinomial=True,
    )
    return OutputFolder(spark, output_path).read("predictions")


def classification_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the credit bureau's risk grade predictions."""
    return metrics.accuracy(
        _read_applicants(spark, data_dir), "risk_grade", "bureau_grade"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of the credit bureau's risk grade predictions."""
    return metrics.confusion_matrix(
        _read_applicants(spark, data_dir), "risk_grade", "bureau_grade"
    )


def regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean squared error of the credit bureau's credit limit predictions."""
    return metrics.mean_squared_error(
        _read_applicants(spark, data_dir), "credit_limit", "bureau_limit"
    )


def regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the credit terms model, and return its test predictions."""
    output_path = new_scratch_path(spark, "terms")
    train_regression(
        _read_applicants(spark, data_dir),
        CREDIT_TERMS,
        CREDIT_FEATURES,
        output_path,
        ROW_KEY,
    )
    return OutputFolder(spark, output_path).read("predictions")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and test MSE for each credit term, plus the mean MSE across terms."""
    model, predictions = _fit_credit_terms_model(spark, data_dir, CREDIT_TERMS)
    mse_by_target = metrics.mean_squared_error(predictions, by=["target"]).select(
        "target", F.col("mse").alias("test_mse")
    )
    mse_summary = mse_by_target.agg(
        F.collect_list(F.struct("*")).alias("errors"),
        F.avg("test_mse").alias("mean_test_mse"),
    )
    return model.coefficients(spark).join(
        mse_summary.select(F.inline("errors"), "mean_test_mse"), "target", "left"
    )


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted credit limits of the test set for plotting."""
    _, predictions = _fit_credit_terms_model(spark, data_dir, ("credit_limit",))
    return predictions.drop("target")


def regression_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of credit limit on income for each branch."""
    return fit_regression_by_group(
        _read_applicants(spark, data_dir), "branch", "income", "credit_limit", ROW_KEY
    )


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=2) on savings and debt, and return the cluster centers and sizes."""
    return clustering.fit_kmeans(
        _read_applicants(spark, data_dir), BALANCES, ROW_KEY
    ).summary(spark)


def clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the applications into two clusters by savings and debt, and write the labeled rows."""
    output_path = new_scratch_path(spark, "clusters")
    cluster_rows(_read_applicants(spark, data_dir), BALANCES, output_path, ROW_KEY)
    return OutputFolder(spark, output_path).read("labels")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile four clusters of the deduplicated applications by mean income and most frequent occupation."""
    deduplicated = drop_duplicates(_read_applicants(spark, data_dir), ROW_KEY)
    applicants = materialize(
        deduplicated.select(ROW_KEY, *BALANCES, "income", "occupation")
    )
    model = clustering.fit_kmeans(applicants, BALANCES, ROW_KEY, k=4)
    return clustering.profile_clusters(
        applicants, model, means=["income"], modes=["occupation"]
    )


def silhouette_select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster on savings and debt for k from 2 to 9, and select the best k by silhouette score."""
    return silhouette.select_k(_read_applicants(spark, data_dir), BALANCES, ROW_KEY)


def silhouette_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores that measure how well savings and debt separate the risk grades."""
    return silhouette.silhouette_by_group(
        _read_applicants(spark, data_dir), BALANCES, "risk_grade", ROW_KEY
    )


def model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a credit terms regression, selected by task name, and return its report."""
    output_path = new_scratch_path(spark, "model")
    run_model(
        _read_applicants(spark, data_dir),
        REGRESSION,
        CREDIT_TERMS,
        CREDIT_FEATURES,
        output_path,
        ROW_KEY,
    )
    return OutputFolder(spark, output_path).read("report")


def model_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all model requests, rejecting the invalid ones."""
    requests = read_table(spark, data_dir, "analysis_requests")
    output_path = new_scratch_path(spark, "models")
    tables = answer_model_requests(
        _read_applicants(spark, data_dir), requests, output_path, ROW_KEY
    )
    return tables.read("results").drop("reason")


def analysis_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each analyst's session, carrying cleaning steps over to later requests."""
    requests = read_table(spark, data_dir, "analysis_requests")
    output_path = new_scratch_path(spark, "sessions")
    rules = read_cleaning_rules(spark, data_dir)
    tables = replay_sessions(
        _read_applicants(spark, data_dir), requests, *rules, output_path, ROW_KEY
    )
    return tables.read("status").drop("reason", "version", "cleans")


def _read_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applicants")


def _read_labeled_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_applicants(spark, data_dir).filter(
        F.col("approved").isin(*APPROVAL_LABELS)
    )


def _train_approval_model(applicants: DataFrame) -> OutputFolder:
    output_path = new_scratch_path(applicants.sparkSession, "approval")
    train_classifier(
        applicants,
        "approved",
        CREDIT_FEATURES,
        output_path,
        ROW_KEY,
        classes=APPROVAL_LABELS,
    )
    return OutputFolder(applicants.sparkSession, output_path)


def _read_approval_predictions(tables: OutputFolder) -> DataFrame:
    return tables.read("predictions").select(
        ROW_KEY, "actual", "probability", "predicted"
    )


def _fit_credit_terms_model(
    spark: SparkSession, data_dir: str, targets: tuple[str, ...]
) -> tuple[LinearModel, DataFrame]:
    split = splits.split_usable_rows(
        _read_applicants(spark, data_dir), [*targets, *CREDIT_FEATURES], ROW_KEY
    )
    model = fit_least_squares(split.train, targets, CREDIT_FEATURES)
    return model, model.actual_vs_predicted(split.test, ROW_KEY)
