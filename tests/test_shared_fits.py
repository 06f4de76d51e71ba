"""Test that model requests share scans and that the large- and small-model paths agree. All data is synthetic."""

from functools import partial
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from tablelens.operators import classification, newton, regression
from tablelens.operators.class_table import ClassTable, fit_class_table
from tablelens.operators.classification import fit_logistic
from tablelens.operators.regression import LinearModel
from tablelens.operators.requests import (
    CLASSIFICATION,
    DATA_CLEANING,
    MACHINE_LEARNING,
    REGRESSION,
    REQUEST_SCHEMA,
)
from tablelens.operators.variants import VariantMapping, variant_rules
from tablelens.plans import model_requests
from tablelens.plans.modelling import (
    load_classifier,
    score_with_classifier,
    train_classifier,
)
from tablelens.plans.sessions import replay_sessions
from tablelens.sources.saved_models import load_model
from tablelens.sources.stored import OutputFolder
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import INF, NAN

SCHEMA = "row_id long, a double, b double, c double, d double, grade string"


@pytest.fixture(scope="module")
def records():
    rng = np.random.default_rng(0)
    values = (rng.normal(size=(500, 4)) + rng.normal(size=(500, 1))) * [
        1,
        1e4,
        0.01,
        5,
    ] + [0, 5e4, 0, 0]
    grades = [f"g{int(np.clip(a + rng.normal(6, 3), 0, 11)):02d}" for a in values[:, 0]]
    values[rng.random(values.shape) < 0.05] = NAN
    return [
        {"row_id": row_id, **dict(zip("abcd", row)), "grade": grade}
        for row_id, (row, grade) in enumerate(zip(values.tolist(), grades))
    ]


@pytest.fixture(scope="module")
def data(table, records):
    return table(SCHEMA, map(dict.values, records))


def spy_on(monkeypatch, module, name):
    calls, original = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def request(request_id, analysis, task=None, targets=None, features=None, session=1):
    return request_id, session, analysis, *[None] * 5, task, targets, features


def test_regressions_share_one_scan_and_duplicate_requests_share_one_fit(
    table, records, data, output, monkeypatch
):
    problems = [
        (names[0], names[1 : 2 + i % 3])
        for i, names in enumerate(list(permutations("abcd"))[:20:2])
    ]
    specs = [(REGRESSION, [target], list(features)) for target, features in problems]
    specs += [(REGRESSION, ["a"], ["grade"]), *[(CLASSIFICATION, ["grade"], ["a"])] * 2]
    scans = spy_on(monkeypatch, regression, "moment_matrices")
    fits = spy_on(monkeypatch, model_requests, "fit_logistic")
    requests_df = table(
        REQUEST_SCHEMA,
        [request(i, MACHINE_LEARNING, *spec) for i, spec in enumerate(specs)],
    )
    tables = model_requests.answer_model_requests(data, requests_df, output, "row_id")

    assert len(scans) == len(fits) == 1
    assert collect_rows(
        tables.read("results").filter("status != 'ok'"), "request_id"
    ) == [(10,)]
    for request_id, (target, features) in enumerate(problems):
        model = load_model(LinearModel, tables.table(f"request-{request_id}/model"))
        train_rows, _ = brute_force.split(records, [target, *features])
        expected = brute_force.fit_least_squares(train_rows, target, features)
        assert model.fit_rows == len(train_rows) and [
            *model.weights[0],
            *model.intercepts,
        ] == pytest.approx(expected)


def test_cleaned_tables_are_reused_across_sessions_and_runs(spark, table, output):
    jobs_df = table("row_id long, job string", [(1, "Cook"), (2, "Cook"), (3, "cook")])
    rules = table("column_name string, format_label string", []), variant_rules(
        spark, {"job": {"cook": ["Cook"]}}
    )
    for sessions in ({1: 1, 2: 2}, {3: 2, 4: 3}):
        requests = [
            request(request_id, DATA_CLEANING, session=session)
            for request_id, session in sessions.items()
        ]
        tables = replay_sessions(
            jobs_df, table(REQUEST_SCHEMA, requests), *rules, output, "row_id"
        )
    actual = sorted(
        collect_rows(
            tables.read("status"), "request_id", "version", "input_rows", "output_rows"
        )
    )
    assert actual == [(1, 0, 3, 2), (2, 0, 3, 2), (3, 1, 2, 1), (4, 0, 3, 2)]
    assert len(list(Path(output).glob("cleaned-*/*"))) == 2


def test_sessions_count_rows_and_resolve_variants_only_once(
    spark, table, output, monkeypatch
):
    jobs_df = table(
        "row_id long, job string",
        [(1, "Cook"), (2, "Cook"), (3, "cook"), (4, None), (None, None)],
    )
    rules = table("column_name string, format_label string", []), variant_rules(
        spark, {"job": {"cook": ["Cook"]}}
    )
    requests_df = table(
        REQUEST_SCHEMA, [request(request_id, DATA_CLEANING) for request_id in range(3)]
    )
    count_calls = spy_on(monkeypatch, type(jobs_df), "count")
    resolve_calls = spy_on(monkeypatch, VariantMapping, "resolve")
    status_df = replay_sessions(jobs_df, requests_df, *rules, output, "row_id").read(
        "status"
    )

    assert sorted(
        collect_rows(status_df, "request_id", "input_rows", "output_rows")
    ) == [(0, 5, 3), (1, 3, 2), (2, 2, 2)]
    assert (
        len([df for (df,) in count_calls if df.columns == jobs_df.columns])
        == len(resolve_calls)
        == 1
    )
    status_df = replay_sessions(
        jobs_df.limit(0), requests_df, *rules, f"{output}-empty", "row_id"
    ).read("status")
    assert collect_rows(status_df, "input_rows", "output_rows") == [(0, 0)] * 3


def test_batched_and_standalone_requests_score_and_reject_the_same_rows(
    table, data, output, monkeypatch
):
    edge_rows = [
        (None, 1.0, 2.0, 3.0, 4.0, "g01"),
        (None, None, 2.0, 3.0, 4.0, None),
        (7, INF, None, 0.0, NAN, "g02"),
    ]
    df = data.union(table(SCHEMA, edge_rows * 2))
    valid_specs = [
        (REGRESSION, ["a"], ["b"]),
        (REGRESSION, ["c", "d"], ["row_id"]),
        (CLASSIFICATION, ["grade"], ["a"]),
    ]
    invalid_specs = [
        (CLASSIFICATION, ["grade"], ["e"]),
        (CLASSIFICATION, ["grade"], None),
        (REGRESSION, None, ["a"]),
    ]
    requests = [
        request(i, MACHINE_LEARNING, *spec)
        for i, spec in enumerate(valid_specs + invalid_specs)
    ]
    run_calls = spy_on(monkeypatch, model_requests, "run_model")
    batched = model_requests.answer_model_requests(
        df, table(REQUEST_SCHEMA, requests), output, "row_id"
    )

    [held_out_df] = {input_df for input_df, *_ in run_calls} - {df}
    assert held_out_df.count() < df.count() / 2
    assert sorted(
        collect_rows(batched.read("results").filter("status = 'invalid'"), "request_id")
    ) == [(3,), (4,), (5,)]
    for request_id, spec in enumerate(valid_specs):
        standalone = OutputFolder(df.sparkSession, f"{output}-{request_id}")
        model_requests.run_model(df, *spec, standalone.path, "row_id")
        for name in ("predictions", "unusable", "report"):
            assert_same_rows(
                batched.read(f"request-{request_id}/{name}"), standalone.read(name)
            )


def test_newton_solver_converges_in_few_scans_and_matches_mllib(
    spark, data, monkeypatch
):
    scans = spy_on(monkeypatch, newton, "_derivatives")
    newton_coefficients = fit_logistic(data, "grade", ["a", "d"]).coefficients(spark)
    assert len(scans) <= 8
    monkeypatch.setattr(classification, "NEWTON_COEFFICIENTS", 0)
    assert_same_rows(
        fit_logistic(data, "grade", ["a", "d"]).coefficients(spark),
        newton_coefficients,
        rel=1e-3,
    )


def test_model_above_broadcast_threshold_matches_small_model(
    spark, data, tmp_path, monkeypatch, no_broadcast
):
    small, large = (
        OutputFolder(spark, f"{tmp_path}/{name}") for name in ("small", "large")
    )
    report = train_classifier(data, "grade", ["a", "b"], small.path, "row_id")
    monkeypatch.setattr(classification, "SMALL_MODEL_BYTES", 0)
    monkeypatch.setattr(
        classification,
        "fit_class_table",
        partial(fit_class_table, class_rows=5, point_rows=200),
    )
    assert train_classifier(data, "grade", ["a", "b"], large.path, "row_id") == report

    models = [load_classifier(tables.table("model")) for tables in (large, small)]
    assert isinstance(models[0], ClassTable)
    assert_same_rows(*(model.coefficients(spark) for model in models), rel=1e-4)
    scores_df = score_with_classifier(
        data, large.table("model"), f"{tmp_path}/scores", "row_id"
    )
    for predictions_df in (
        models[0].predict(data, class_rows=5, point_rows=200),
        models[1].predict(data),
    ):
        assert_same_rows(scores_df, predictions_df.select(scores_df.columns), rel=1e-5)
