"""Tests for conditional metrics, compound requests and correlations against NumPy, using synthetic data."""

import json
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from tablelens.errors import InvalidRequest
from tablelens.operators import figures
from tablelens.operators.compound import METRIC_ARITY, CompoundRequest
from tablelens.operators.covariances import correlation_matrix
from tablelens.operators.figures import (
    AMOUNTS,
    ARGUMENTS,
    COUNTS,
    compute_metrics,
    sweep_thresholds,
)
from tablelens.operators.filters import COMPARISONS, Condition
from tablelens.operators.thresholds import bucketize_by_thresholds, running_moments
from tablelens.plans.compound import (
    answer_compound_questions,
    answer_compound_requests,
    create_request_table,
)
from tablelens.workspace import materialize
from tests.brute_force import has_value, filter_complete_records
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import INF, NAN

SCHEMA = "x double, n long, tag string, y double"
REQUESTS_SCHEMA = ", ".join(["ask long", *(f"{name} string" for name in ARGUMENTS)])
AGGREGATIONS = {
    "total": sum,
    "mean": np.mean,
    "std": lambda values: np.std(values, ddof=1) if len(values) > 1 else None,
    "min_value": min,
    "max_value": max,
    **{
        f"q{percent}": lambda values, percent=percent: np.percentile(values, percent)
        for percent in (25, 50, 75)
    },
}


@pytest.fixture(scope="module")
def records():
    return generate_records()


def generate_records():
    rng = random.Random(0)
    return [
        {
            "x": rng.choice(
                [
                    None,
                    NAN,
                    INF,
                    -INF,
                    -0.0,
                    *(rng.randint(-8, 8) / 2 for _ in range(30)),
                ]
            ),
            "n": rng.choice([None, 2, 2, 2, 10, rng.randint(0, 12)]),
            "tag": tag,
            "y": (
                None
                if tag == "bare"
                else rng.choice(
                    [None, NAN, INF, 1e6, 1e6, *(1e6 + rng.random() * 99,) * 9]
                )
            ),
        }
        for tag in rng.choices([None, "", "a", "A", "bare"], [3, 1, 9, 2, 1], k=600)
    ]


def reference_aggregate(metric, values):
    present = [value for value in values if value is not None and value == value]
    if metric in COUNTS:
        return float(
            [len(values), len(present), len(values) - len(present), len(set(present))][
                COUNTS.index(metric)
            ]
        )
    result = (
        AGGREGATIONS[metric](numbers)
        if (numbers := list(filter(has_value, values)))
        else None
    )
    return None if result is None else float(result)


def filter_and_group(records, conditions, group_by):
    groups = defaultdict(list)
    for row in records:
        if all(
            row[name] is not None and COMPARISONS[op](row[name], value)
            for name, op, value in conditions
        ):
            groups[tuple(row[name] for name in group_by)].append(row)
    return groups


@pytest.mark.parametrize("thresholds_per_scan", [1000, 10])
def test_metrics_match_reference_for_all_conditions(
    table, records, thresholds_per_scan, no_broadcast
):
    conditions = [(None, None, None), ("tag", "=", ""), ("tag", "=", "absent")]
    conditions += product(
        ["x"], COMPARISONS, [-99, -4, -0.0, 0, 0.25, 0.5, 1, 4, 1e300]
    )
    conditions += product(["n"], ["<", ">="], [0, 2, 2.5, 12])
    requests, expected = [], []
    for request_id, (metric, group, condition) in enumerate(
        product([*COUNTS, *AMOUNTS], [None, "tag"], conditions)
    ):
        requests.append(
            (
                request_id,
                metric,
                "y",
                group,
                *condition[:2],
                condition[0] and str(condition[2]),
            )
        )
        groups = filter_and_group(
            records, [condition] * bool(condition[0]), [group] * bool(group)
        )
        for key in groups if group else [()]:
            expected.append(
                (
                    request_id,
                    *(key or [None]),
                    reference_aggregate(metric, [row["y"] for row in groups[key]]),
                )
            )
    actual = compute_metrics(
        table(SCHEMA, map(dict.values, records)),
        table(REQUESTS_SCHEMA, requests),
        thresholds_per_scan,
    )
    assert_same_rows(actual.select("ask", "group_value", "value"), expected)


def test_threshold_sweep_aggregates_each_row_once(spark, monkeypatch):
    def spy_running_moments(df, keys):
        row_counts.append(df.count())
        return running_moments(df, keys)

    row_counts = []
    numbers_df = materialize(spark.range(10_000))
    monkeypatch.setitem(figures._AGGREGATES, "moments", spy_running_moments)
    thresholds_df = spark.range(0, 10_000, 5).toDF("threshold")
    actual = sweep_thresholds(
        numbers_df, "id", ">=", thresholds_df, {"passing": ("rows", None)}
    )
    assert_same_rows(
        actual,
        [(float(threshold), 10_000 - threshold) for threshold in range(0, 10_000, 5)],
    )
    assert row_counts == [10_000]


def test_bucketize_uses_codegen_compatible_expressions(spark):
    bucketed_df = bucketize_by_thresholds(
        spark.range(8).selectExpr("double(nullif(id, 7)) AS x"), {"x": [1.0, 2.0, 4.5]}
    )
    assert collect_rows(bucketed_df) == [
        (0,),
        (1,),
        (3,),
        (4,),
        (4,),
        (6,),
        (6,),
        (None,),
    ]
    assert "lambda" not in get_physical_plan(bucketed_df)


def test_threshold_sweep_rejects_non_numeric_columns(table):
    with pytest.raises(InvalidRequest, match="not numeric"):
        sweep_thresholds(
            table(SCHEMA, []),
            "x",
            "<",
            table("threshold double", []),
            {"mean": ("mean", "tag")},
        )


def reference_answers(records, request):
    conditions = [
        (condition.column, condition.op, condition.value)
        for condition in request.conditions
    ]
    answers = []
    for key, rows in filter_and_group(
        filter_complete_records(records, [*request.columns, "x"]),
        conditions,
        request.group_by,
    ).items():
        column_values = [
            [row[name] for row in rows] for name in request.columns or ["x"]
        ]
        if request.figure == "correlation":
            metric = (
                float(np.corrcoef(*column_values)[0, 1])
                if all(len(set(values)) > 1 for values in column_values)
                else None
            )
        else:
            metric = reference_aggregate(request.figure, *column_values)
        answers.append((key, len(rows), metric))
    if request.top:
        answers.sort(
            key=lambda answer: (
                -answer[2],
                [(value is not None, value) for value in answer[0]],
            )
        )
    return [
        ([None if value is None else str(value) for value in key], *rest)
        for key, *rest in answers[: request.top]
    ]


def test_compound_requests_are_idempotent_and_report_invalid_requests(
    spark, table, records, output, stop_at
):
    range_conditions = [
        Condition("x", ">", -3),
        Condition("x", "<=", 3.5),
        Condition("n", ">=", 1),
    ]
    valid = [
        CompoundRequest(name, ["y", "x"][:arity], ["tag", "n"], range_conditions)
        for name, arity in METRIC_ARITY.items()
    ]
    valid += [
        CompoundRequest(
            "q50",
            ["y"],
            conditions=[Condition("x", ">", 0), Condition("tag", "=", "a")],
        ),
        CompoundRequest("rows", conditions=[Condition("x", ">", 99)]),
        # Most groups tie here, and the tie-break must sort keys numerically (2 before 10).
        CompoundRequest(
            "distinct_count", ["x"], ["n"], [Condition("x", "=", 1)], top=3
        ),
    ]
    invalid = {
        "unknown column 'height'": CompoundRequest("rows", group_by=["height"]),
        "column 'tag' is not numeric": CompoundRequest("correlation", ["x", "tag"]),
        "column 'n' can't be compared with 'many'": CompoundRequest(
            "rows", conditions=[Condition("n", "<", "many")]
        ),
        "mean takes 1 columns, not 0": CompoundRequest("mean"),
        "unknown figure None": CompoundRequest(None),
    }
    df = table(SCHEMA, map(dict.values, records))
    requests_df = create_request_table(
        spark, dict(enumerate([*valid, *invalid.values()]))
    )
    with stop_at("report"):
        answer_compound_requests(df, requests_df.filter("request_no < 3"), output)
    tables = answer_compound_requests(df, requests_df, output)

    expected = [
        (request_no, *answer)
        for request_no, request in enumerate(valid)
        for answer in reference_answers(records, request)
    ]
    assert_same_rows(tables.read("answers"), expected, rel=1e-8)
    report = [row[1:] for row in sorted(collect_rows(tables.read("report")))]
    assert report == [("ok", None)] * len(valid) + [
        ("invalid", reason) for reason in invalid
    ]


def test_chat_model_parses_questions_into_compound_requests(table, records, output):
    conditions = [
        {"column": "x", "op": ">", "value": 0},
        {"column": "n", "op": "=", "value": 2},
    ]
    reply = json.dumps(
        {
            "figure": "total",
            "columns": ["y"],
            "group_by": ["tag"],
            "conditions": conditions,
            "top": 2,
        }
    )

    def load_stub_model():
        return lambda _, prompts: [
            reply if prompt.startswith("Which") else "Hello!" for prompt in prompts
        ]

    questions_df = table(
        "question_id long, question string",
        [(1, "Which two tags lead where x > 0, n = 2?"), (2, "Hi")],
    )
    tables = answer_compound_questions(
        table(SCHEMA, map(dict.values, records)), questions_df, output, load_stub_model
    )
    expected_request = CompoundRequest(
        "total", ["y"], ["tag"], [Condition(**condition) for condition in conditions], 2
    )
    assert_same_rows(
        tables.read("answers"),
        [(1, *answer) for answer in reference_answers(records, expected_request)],
    )
    assert sorted(collect_rows(tables.read("report"))) == [
        (1, "ok", None),
        (2, "invalid", "the reply holds no JSON object"),
    ]


def test_correlation_matrix_uses_pairwise_complete_rows(table):
    rows = [
        (1e9 + 1, 0.1, True),
        (1e9 + 2, 0.1, False),
        (1e9 + 4, 0.1, False),
        (NAN, 7.0, True),
        (1e15, None, None),
    ]
    df = table("far double, flat double, flag boolean", rows).repartition(3)
    actual = {
        row[:2]: row[2:] for row in collect_rows(correlation_matrix(df, df.columns))
    }
    assert len(actual) == 9 and actual["far", "flat"] == actual["flat", "far"] == (
        3,
        None,
    )
    assert actual["far", "far"] == (4, 1.0)
    assert actual["flag", "far"] == (
        3,
        pytest.approx(np.corrcoef([1, 2, 4], [1, 0, 0])[0, 1], abs=1e-6),
    )
