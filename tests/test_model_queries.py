"""Tests for the modelling queries against NumPy, using the provided and edge-case datasets."""

import math
from collections import Counter

import numpy as np
import pytest

from tablelens.queries import cleaning_sql, modelling, streams, trends_sql
from tablelens.queries.lender import BALANCES, CREDIT_FEATURES, CREDIT_TERMS
from tablelens.queries.lender_sql import get_applicant_columns
from tests import brute_force
from tests.brute_force import (
    ReferenceLogisticRegression,
    fit_least_squares,
    to_matrix,
    split,
    filter_complete_records,
    add_intercept_column,
)
from tests.compare import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module", params=["given", "odd"])
def data_dir(folders, request):
    return folders[request.param]


@pytest.fixture(scope="module")
def applicants(data_dir):
    return read_records(data_dir, "applicants")


@pytest.fixture(scope="module")
def decided(applicants):
    return [record for record in applicants if record["approved"] in (0, 1)]


def expected_approval_predictions(records):
    train, test = split(records, CREDIT_FEATURES)
    probabilities = (
        ReferenceLogisticRegression(train, "approved", CREDIT_FEATURES)
        .probabilities(test)[:, 1]
        .tolist()
    )
    return [
        (row["row_id"], row["approved"], probability, int(probability > 0.5))
        for row, probability in zip(test, probabilities)
    ]


def expected_term_predictions(records, targets, features=CREDIT_FEATURES):
    train, test = split(records, [*targets, *features])
    if not train:
        return []
    return [
        (row["row_id"], target, float(row[target]), predicted)
        for target in targets
        for row, predicted in zip(
            test,
            add_intercept_column(to_matrix(test, features))
            @ fit_least_squares(train, target, features),
        )
    ]


def mean_squared_error(predictions):
    squared_errors = [
        (actual - predicted) ** 2 for _, _, actual, predicted in predictions
    ]
    return float(np.mean(squared_errors)) if squared_errors else None


@pytest.mark.parametrize(
    "query", [modelling.classification_job, modelling.logistic_classify]
)
def test_approval_predictions_match_regularized_reference(
    spark, data_dir, decided, query
):
    assert_same_rows(
        query(spark, data_dir), expected_approval_predictions(decided), rel=1e-5
    )


def test_clean_then_classify_includes_imputed_rows(spark, data_dir):
    sql = cleaning_sql.CLEAN_TABLE.replace(
        "FROM applicants", "FROM applicants WHERE approved IN (0, 1)"
    )
    expected = expected_approval_predictions(run_sql(data_dir, sql).to_pylist())
    assert_same_rows(modelling.clean_then_classify(spark, data_dir), expected, rel=1e-5)


def test_logistic_coefficients(spark, data_dir, decided):
    rows = filter_complete_records(decided, CREDIT_FEATURES)
    expected = dict(
        zip(
            [*CREDIT_FEATURES, "intercept"],
            ReferenceLogisticRegression(rows, "approved", CREDIT_FEATURES).terms[1],
        )
    )
    actual = collect_rows(modelling.logistic_coefficients(spark, data_dir))
    assert {term: value for term, value, _ in actual} == pytest.approx(
        expected, rel=1e-5, abs=0
    )
    assert {fit_rows for _, _, fit_rows in actual} == {len(rows)}


def test_score_undecided_returns_nulls_for_incomplete_rows(
    spark, data_dir, applicants, decided
):
    model = ReferenceLogisticRegression(
        split(decided, CREDIT_FEATURES)[0], "approved", CREDIT_FEATURES
    )
    expected = []
    for row in (row for row in applicants if row["approved"] is None):
        probability = (
            model.probabilities([row])[0, 1]
            if filter_complete_records([row], CREDIT_FEATURES)
            else None
        )
        expected.append(
            (
                row["row_id"],
                probability,
                None if probability is None else int(probability > 0.5),
            )
        )
    assert_same_rows(modelling.score_undecided(spark, data_dir), expected, rel=1e-5)


def test_multiclass_predictions(spark, data_dir, applicants):
    train, test = split(applicants, ["risk_grade", *CREDIT_FEATURES])
    model = ReferenceLogisticRegression(
        train, "risk_grade", CREDIT_FEATURES, multinomial=True
    )
    expected = [
        (
            row["row_id"],
            row["risk_grade"],
            model.classes[probabilities.argmax()],
            probabilities.max(),
        )
        for row, probabilities in zip(test, model.probabilities(test))
    ]
    assert_same_rows(modelling.multiclass_classify(spark, data_dir), expected, rel=1e-5)


def test_regression_predictions(spark, data_dir, applicants):
    assert_same_rows(
        modelling.regression_job(spark, data_dir),
        expected_term_predictions(applicants, CREDIT_TERMS),
    )
    expected = [
        (row_id, *values)
        for row_id, _, *values in expected_term_predictions(
            applicants, ["credit_limit"]
        )
    ]
    assert_same_rows(modelling.actual_vs_predicted(spark, data_dir), expected)


def test_regression_coefficients_and_errors(spark, data_dir, applicants):
    train, test = split(applicants, [*CREDIT_TERMS, *CREDIT_FEATURES])
    predictions = expected_term_predictions(applicants, CREDIT_TERMS)
    overall_mse = mean_squared_error(predictions)
    expected = [
        (
            target,
            term,
            value,
            mean_squared_error([row for row in predictions if row[1] == target]),
            overall_mse,
        )
        for target in CREDIT_TERMS
        for term, value in zip(
            [*CREDIT_FEATURES, "intercept"],
            fit_least_squares(train, target, CREDIT_FEATURES),
        )
    ]
    assert_same_rows(
        modelling.linear_regression(spark, data_dir), expected if train else []
    )
    report = (
        len(train),
        len(test),
        len(applicants) - len(train) - len(test),
        overall_mse,
    )
    assert_same_rows(modelling.model_job(spark, data_dir), [report])


def test_stream_scores_every_row_with_batch_trained_model(spark, data_dir, applicants):
    coefficients = fit_least_squares(
        split(applicants, [*CREDIT_TERMS, *CREDIT_FEATURES])[0],
        "credit_limit",
        CREDIT_FEATURES,
    )
    predicted = (
        add_intercept_column(to_matrix(applicants, CREDIT_FEATURES)) @ coefficients
    )
    expected = [
        (
            row["row_id"],
            None if math.isnan(actual) else actual,
            value if math.isfinite(value) else None,
        )
        for row, [actual], value in zip(
            applicants, to_matrix(applicants, ["credit_limit"]), predicted
        )
    ]
    assert_same_rows(streams.stream_score(spark, data_dir), expected)


def test_clustering_assigns_complete_rows_to_nearest_center(
    spark, data_dir, applicants
):
    rows = filter_complete_records(applicants, BALANCES)
    centers = np.array(sorted(collect_rows(modelling.kmeans_cluster(spark, data_dir))))[
        :, 1:3
    ]
    labels = brute_force.assert_converged(
        to_matrix(rows, BALANCES), centers, 2
    ).tolist()
    expected = [
        (row["row_id"], row["savings"], row["debt"], label, *centers[label])
        for row, label in zip(rows, labels)
    ]
    assert_same_rows(modelling.clustering_job(spark, data_dir), expected)


def test_cluster_profile_is_consistent_with_centers(spark, data_dir, applicants):
    rows = filter_complete_records(
        brute_force.deduplicate_records(applicants), BALANCES
    )
    profiles = sorted(
        collect_records(modelling.cluster_profile(spark, data_dir)),
        key=lambda profile: profile["cluster"],
    )
    labels = brute_force.assert_converged(
        to_matrix(rows, BALANCES),
        to_matrix(profiles, ["center_savings", "center_debt"]),
        4,
    )
    for profile in profiles:
        members = [
            row for row, label in zip(rows, labels) if label == profile["cluster"]
        ]
        occupations = Counter(
            row["occupation"]
            for row in filter_complete_records(members, ["occupation"])
        )
        assert profile["size"] == len(members)
        assert profile["mean_income"] == pytest.approx(
            to_matrix(filter_complete_records(members, ["income"]), ["income"]).mean()
        )
        assert profile["top_occupation"] == min(
            occupations, key=lambda name: (-occupations[name], name)
        )


def test_selected_k_maximizes_silhouette_score(spark, data_dir, applicants):
    points = to_matrix(filter_complete_records(applicants, BALANCES), BALANCES)
    actual = sorted(collect_rows(modelling.silhouette_select_k(spark, data_dir)))
    by_k = {k: [row for row in actual if row[0] == k] for k in range(2, 10)}
    labelings = [
        brute_force.assert_converged(points, np.array(rows)[:, 2:4], k)
        for k, rows in by_k.items()
    ]
    for rows, labels, scores in zip(
        by_k.values(), labelings, brute_force.compute_silhouettes(points, labelings)
    ):
        assert [row[4] for row in rows] == np.bincount(labels).tolist()
        assert rows[0][5] == pytest.approx(scores.mean(), abs=0.005)
    assert {row[0] for row in actual if row[6]} == {
        max(by_k, key=lambda k: by_k[k][0][5])
    }


def expected_model_result(records, request):
    """Return the expected ``(status, fit_rows, scored_rows, metric)`` for a model request."""
    task = request["task"]
    targets = request["targets"] or []
    features = [] if task == "Cluster Model" else request["features"] or []
    required_cols = [*targets, *features]
    numeric_cols = get_applicant_columns("bigint", "double", "boolean")
    if (
        not targets
        or len(set(required_cols)) < len(required_cols)
        or not set(required_cols) <= set(records[0])
    ):
        return "invalid", None, None, None
    train, test = split(records, required_cols)
    if task == "Cluster Model" and set(required_cols) <= set(numeric_cols):
        return "ok", len(train + test), len(train + test), None
    if (
        task == "Regression Model"
        and features
        and set(required_cols) <= set(numeric_cols)
    ):
        return (
            "ok",
            len(train),
            len(test),
            mean_squared_error(expected_term_predictions(records, targets, features)),
        )
    if (
        task == "Predictive Classification"
        and len(targets) == 1
        and features
        and set(features) <= set(numeric_cols)
    ):
        model = ReferenceLogisticRegression(train, targets[0], features)
        class_indices = model.probabilities(test).argmax(axis=1)
        return (
            "ok",
            len(train),
            len(test),
            np.mean(
                [
                    model.classes[i] == row[targets[0]]
                    for i, row in zip(class_indices, test)
                ]
            ),
        )
    return "invalid", None, None, None


def test_model_requests(spark, data_dir, applicants):
    requests = [
        row
        for row in read_records(data_dir, "analysis_requests")
        if row["analysis"] == "Machine Learning tasks"
    ]
    expected = [
        (request["request_id"], *expected_model_result(applicants, request))
        for request in requests
    ]
    assert_same_rows(modelling.model_requests_job(spark, data_dir), expected)


def test_cleaning_applies_to_later_requests_in_same_session(spark, data_dir):
    versions = [run_sql(data_dir, "FROM applicants")]
    version_by_session = Counter()
    expected = []
    clean_sql = cleaning_sql.cleaned(
        cleaning_sql.DROP_DUPLICATES, get_applicant_columns("string")
    )
    valid_trend_ids = run_sql(data_dir, trends_sql.VALID_TRENDS)[
        "request_id"
    ].to_pylist()
    for request in sorted(
        read_records(data_dir, "analysis_requests"),
        key=lambda request: request["request_id"],
    ):
        request_id = request["request_id"]
        session_id = request["session_id"]
        table = versions[version_by_session[session_id]]
        status = "ok"
        output_rows = None
        if request["analysis"] == "Data Cleaning":
            versions.append(run_sql(data_dir, clean_sql, applicants=versions[-1]))
            version_by_session[session_id] += 1
            output_rows = len(versions[version_by_session[session_id]])
        elif request_id in valid_trend_ids:
            points_sql = (
                f"FROM ({trends_sql.TREND_JOB}) WHERE request_id = {request_id}"
            )
            output_rows = len(run_sql(data_dir, points_sql, applicants=table))
        elif request["analysis"] == "Machine Learning tasks":
            status, _, output_rows, _ = expected_model_result(
                table.to_pylist(), request
            )
        else:
            status = {"Trend Analysis": "invalid", "GPT Analysis": "chat"}.get(
                request["analysis"], "ignored"
            )
        expected.append((request_id, session_id, status, len(table), output_rows))
    assert_same_rows(modelling.analysis_session_job(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        modelling.classification_job,
        modelling.logistic_classify,
        modelling.clean_then_classify,
        modelling.logistic_coefficients,
        modelling.score_undecided,
        modelling.multiclass_classify,
        modelling.regression_job,
        modelling.actual_vs_predicted,
        modelling.linear_regression,
        modelling.kmeans_cluster,
        modelling.clustering_job,
        modelling.cluster_profile,
        modelling.silhouette_select_k,
        modelling.model_requests_job,
        modelling.analysis_session_job,
        streams.stream_score,
    ],
)
def test_queries_return_no_rows_for_empty_input(spark, folders, query):
    assert query(spark, folders["empty"]).collect() == []


def test_model_job_reports_zero_counts_and_null_metric_for_empty_input(spark, folders):
    assert_same_rows(modelling.model_job(spark, folders["empty"]), [(0, 0, 0, None)])
