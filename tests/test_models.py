import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.operators import splits
from tablelens.operators.classification import LogisticModel, fit_logistic
from tablelens.operators.clustering import Clusters, fit_kmeans
from tablelens.operators.regression import (
    LinearModel,
    fit_least_squares,
    fit_regression_by_group,
)
from tablelens.operators.requests import REQUEST_SCHEMA
from tablelens.operators.silhouette import select_k, silhouette_by_group
from tablelens.operators.variants import variant_rules
from tablelens.plans.model_requests import answer_model_requests, run_model
from tablelens.plans.modelling import cluster_rows, train_classifier, train_regression
from tablelens.plans.sessions import replay_sessions
from tablelens.sources.saved_models import load_model
from tablelens.sources.stored import OutputFolder
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import INF, NAN


@pytest.fixture
def examples(table):
    rows = [
        (
            key,
            float(key),
            key % 3,
            3.0 + 2 * key - key % 3,
            key > 25,
            f"class {key // 20}",
        )
        for key in range(60)
    ]
    invalid_rows = [
        (100, NAN, 0, 1.0, True, "x"),
        (101, INF, 0, 1.0, True, "x"),
        (102, 1.0, 0, None, None, None),
    ]
    return table(
        "row_id long, x double, cycle long, y double, high boolean, label string",
        rows + invalid_rows,
    )


def make_points_df(table, points):
    columns = [f"c{axis}" for axis in range(points.shape[1])]
    schema = ", ".join(["id long", *(f"{name} double" for name in columns)])
    return (
        table(schema, [(key, *point) for key, point in enumerate(points.tolist())]),
        columns,
    )


@pytest.mark.parametrize(("count", "digits"), [(1, 3), (5, 3), (6, 3), (20_001, 1)])
def test_exact_split_assigns_lowest_hashes_to_test_set(
    spark, monkeypatch, count, digits
):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", digits)
    test_df = splits.train_test_split_exact(spark.range(count), "id").filter(
        "side = 'test'"
    )
    expected = sorted(
        range(count), key=lambda key: brute_force.md5_to_int(f"42:{key}")
    )[: -(-count // 5)]
    assert sorted(row.id for row in test_df.collect()) == sorted(expected)


def test_logistic_regularizes_weights_but_not_intercept(table):
    model = fit_logistic(
        table("x long, y long", zip(range(1, 9), [0, 0, 0, 1, 0, 1, 1, 1])), "y", ["x"]
    )
    assert (model.weights[0][0], model.intercepts[0]) == pytest.approx(
        (0.8678, -3.9051), abs=1e-4
    )


def test_logistic_converges_with_constant_and_poorly_scaled_features(table):
    rng = np.random.default_rng(0)
    records = [
        {
            "big": 1e6 * z,
            "small": rng.normal(z) / 100,
            "same": 5.0,
            "y": "abc"[int(np.clip(z + rng.normal(1.5), 0, 2))],
        }
        for z in rng.normal(size=300).tolist()
    ]
    df = table(
        "big double, small double, same double, y string", map(dict.values, records)
    )
    features = ["big", "small", "same"]
    actual = [
        row.probability for row in fit_logistic(df, "y", features).predict(df).collect()
    ]
    assert actual == pytest.approx(
        brute_force.ReferenceLogisticRegression(records, "y", features)
        .probabilities(records)
        .max(axis=1),
        abs=1e-5,
    )


def test_saved_classifier_reproduces_job_predictions(spark, examples, output):
    report = train_classifier(examples, "high", ["x"], output, "row_id")
    tables = OutputFolder(spark, output)
    assert (
        report.fit_rows + report.scored_rows == 60
        and report.unusable_rows == 3
        and report.metric > 0.9
    )
    assert tables.read("confusion_matrix").agg(
        F.sum("row_count"), F.count("*")
    ).first() == (report.scored_rows, 4)

    scored_df = load_model(LogisticModel, tables.table("model")).predict(examples)
    assert set(collect_rows(tables.read("predictions"))) <= set(
        collect_rows(scored_df, "row_id", "high", "predicted", "probability")
    )
    assert [row.row_id for row in scored_df.filter("predicted IS NULL").collect()] == [
        100,
        101,
    ]


def test_single_class_reports_row_counts_without_predictions(spark, examples, output):
    report = train_classifier(
        examples.filter("row_id < 20"), "label", ["x"], output, "row_id"
    )
    assert (
        report.fit_rows + report.scored_rows == 20
        and report.scored_rows > 0
        and report.metric is None
    )
    assert OutputFolder(spark, output).read("predictions").isEmpty()


def test_regression_recovers_exact_coefficients(spark, examples, output):
    report = train_regression(examples, ["y"], ["x", "cycle"], output, "row_id")
    model = load_model(LinearModel, OutputFolder(spark, output).table("model"))
    assert (*model.weights[0], model.intercepts[0], report.metric) == pytest.approx(
        (2, -1, 3, 0), abs=1e-9
    )


@pytest.mark.parametrize("rows", [1, 2, 60])
def test_least_squares_handles_collinear_and_constant_features(examples, rows):
    df = examples.filter(F.col("row_id") < rows).withColumns(
        {"twice": F.col("x") * 2e6 + 1, "same": F.lit(0.1)}
    )
    model = fit_least_squares(df.repartition(3), ["y"], ["x", "twice", "same", "cycle"])
    assert df.agg(F.max(F.abs(model.value("y") - F.col("y")))).first()[0] < 1e-8


LOGNORMAL_POINTS = np.random.default_rng(1).lognormal(0, 1, (6000, 2))
POINT_SETS = {
    "long tail": LOGNORMAL_POINTS,
    "a third are copies": np.vstack(
        [LOGNORMAL_POINTS[:4000], np.tile([0.1, 0.7], (2000, 1))]
    ),
    "an outlier": np.vstack([LOGNORMAL_POINTS, [[1e12, 0]]]),
    "far from zero": LOGNORMAL_POINTS[:500] + 1e9,
    "many columns": np.random.default_rng(2).normal(size=(3000, 20))
    + np.arange(3000)[:, None] % 3,
    "three points": np.array([[0.0, 0], [0, 2], [10, 0], [10, 0]]),
}


@pytest.mark.parametrize("name", POINT_SETS)
def test_kmeans_converges_and_silhouettes_match_brute_force(table, name):
    points = POINT_SETS[name]
    df, columns = make_points_df(table, points)
    actual = sorted(collect_rows(select_k(df, columns, "id", ks=[2, 3, 7])))
    by_k = {
        k: [row for row in actual if row[0] == k]
        for k in (2, 3, 7)
        if k <= len(np.unique(points, axis=0))
    }
    assert sum(by_k) == len(actual)
    labelings = [
        brute_force.assert_converged(points, np.array(rows)[:, 2:-3], k)
        for k, rows in by_k.items()
    ]
    expected = [
        scores.mean() for scores in brute_force.compute_silhouettes(points, labelings)
    ]
    assert [rows[0][-2] for rows in by_k.values()] == pytest.approx(expected, abs=0.01)


def test_kmeans_clusters_rare_points_missed_by_initial_sample(spark):
    df = spark.range(400_000).select(
        "id", F.when(F.col("id") < 2, F.col("id") + 1.0).otherwise(0.1).alias("x")
    )
    clusters = fit_kmeans(df, ["x"], "id", k=5)
    assert clusters.sizes == [399_998, 1, 1]
    assert np.ravel(clusters.centers) == pytest.approx([0.1, 1, 2])


def test_kmeans_is_independent_of_partitioning(spark, table, output):
    df, columns = make_points_df(table, LOGNORMAL_POINTS)
    cluster_rows(df, columns, output, "id", k=4)
    saved = load_model(Clusters, OutputFolder(spark, output).table("model"))
    refitted = fit_kmeans(df.repartition(3, "c0"), columns, "id", k=4)
    assert refitted.sizes == saved.sizes and np.allclose(
        refitted.centers, saved.centers, rtol=1e-12
    )


@pytest.mark.parametrize("mode", [None, "no_broadcast"])
def test_squared_silhouette_matches_brute_force(table, request, mode):
    if mode:
        request.getfixturevalue(mode)
    points = np.vstack([LOGNORMAL_POINTS[:200], LOGNORMAL_POINTS[:50]])
    labels = np.array([5, *(key % 5 for key in range(1, 250))])
    df = table(
        "id long, x double, y double, grade long",
        zip(range(250), *points.T.tolist(), labels.tolist()),
    )
    [scores] = brute_force.compute_silhouettes(points, [labels], squared=True)
    expected = [
        (
            label,
            int((labels == label).sum()),
            scores[labels == label].mean(),
            scores.mean(),
        )
        for label in range(6)
    ]
    assert_same_rows(silhouette_by_group(df, ["x", "y"], "grade", "id"), expected)


@pytest.mark.parametrize(
    ("task", "targets", "features", "reason"),
    [
        ("Forecast", ["y"], ["x"], "unknown task"),
        ("Predictive Classification", ["high", "label"], ["x"], "exactly one target"),
        ("Predictive Classification", ["high"], ["label"], "not numeric"),
        ("Regression Model", ["label"], ["x"], "not numeric"),
        ("Regression Model", ["y"], ["x", "y"], "more than once"),
        ("Regression Model", [], ["x"], "needs a target"),
        ("Regression Model", ["y"], [], "no columns"),
        ("Cluster Model", ["X"], [], "unknown column"),
        ("Cluster Model", [None], [], "unknown column"),
    ],
)
def test_invalid_requests_are_rejected_before_writing_output(
    examples, tmp_path, task, targets, features, reason
):
    with pytest.raises(InvalidRequest, match=reason):
        run_model(examples, task, targets, features, str(tmp_path), "row_id")
    assert not list(tmp_path.iterdir())


def make_model_request(request_id, targets, features):
    return (
        request_id,
        1,
        "Machine Learning tasks",
        *[None] * 5,
        "Regression Model",
        targets,
        features,
    )


def test_restart_skips_completed_model_requests(examples, table, output, stop_at):
    request_rows = [
        make_model_request(1, ["y"], ["row_id"]),
        make_model_request(2, ["high"], ["x"]),
        make_model_request(3, ["y"], None),
    ]
    requests_df = table(REQUEST_SCHEMA, request_rows)
    with stop_at("request-2/predictions"):
        answer_model_requests(examples, requests_df, output, "row_id")
    tables = answer_model_requests(examples, requests_df, output, "row_id")
    assert sorted(collect_rows(tables.read("results"), "request_id", "status")) == [
        (1, "ok"),
        (2, "ok"),
        (3, "invalid"),
    ]
    assert len(tables.table("request-1/model").batches()) == 1


@pytest.mark.parametrize("recorded_steps", [1, 2])
def test_restart_restores_session_table_state(
    spark, table, output, stop_at, recorded_steps
):
    df = table(
        "row_id long, job string, pay double",
        [(1, "Cook", 1.0), (2, "Cook", 1.0), (3, "cook", 2.0)],
    )
    trend_request = ("Trend Analysis", "job", "pay", "job", "=", "cook", *[None] * 3)
    cleaning_request = ("Data Cleaning", *[None] * 8)
    requests_df = table(
        REQUEST_SCHEMA,
        [(1, 1, *trend_request), (2, 1, *cleaning_request), (3, 1, *trend_request)],
    )
    rules = table("column_name string, format_label string", []), variant_rules(
        spark, {"job": {"cook": ["Cook"]}}
    )
    with stop_at("status", skip=recorded_steps):
        replay_sessions(df, requests_df, *rules, output, "row_id")

    tables = replay_sessions(
        df,
        requests_df.union(table(REQUEST_SCHEMA, [(4, 2, *trend_request)])),
        *rules,
        output,
        "row_id",
    )
    actual = sorted(
        collect_rows(tables.read("status"), "request_id", "input_rows", "output_rows")
    )
    assert actual == [(1, 3, 1), (2, 3, 2), (3, 2, 2), (4, 3, 1)]
    assert (
        len(tables.table("cleaned-1").batches())
        == len(tables.table("trends-1/points").batches())
        == 1
    )


def test_grouped_regression_has_zero_mse_on_linear_data(spark):
    df = spark.range(600).selectExpr(
        "id", "id % 6 AS branch", "double(id * 7919 % 1000 * 1e3) AS x"
    )
    fits_df = fit_regression_by_group(
        df.withColumn("y", F.expr("x * (branch + 0.7) + 11")), "branch", "x", "y", "id"
    )
    assert collect_rows(fits_df, "test_mse") == [(0.0,)] * 6
