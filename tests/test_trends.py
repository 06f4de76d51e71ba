from pathlib import Path

import pytest

from tablelens.errors import InvalidRequest
from tablelens.operators import requests
from tablelens.operators.filters import (
    Condition,
    filter_rows,
    head_rows,
    sample_rows,
    select_columns,
)
from tablelens.operators.trends import compute_density_grid
from tablelens.plans.trends import answer_trend_requests
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NAN


@pytest.fixture
def people(table):
    rows = [
        (1, 1000.0, 2**62, "Y", True),
        (2, NAN, 2**62 + 1, "y", False),
        (3, None, -3000, None, None),
        (4, 6.0, None, "", True),
    ]
    return table("id long, income double, days long, owner string, flag boolean", rows)


@pytest.mark.parametrize(
    ("condition", "expected"),
    [
        (("income", ">", "5"), [1, 4]),
        (("income", ">=", 1000), [1]),
        (("income", "=", "6"), [4]),
        (("days", "<", "-3e3"), []),
        (("days", "<=", "-3e3"), [3]),
        (("days", "<", "-2999.5"), [3]),
        (("days", "=", str(2**62 + 1)), [2]),
        (("days", "<", "1e999"), [1, 2, 3]),
        (("flag", "=", "0"), [2]),
        (("flag", "=", True), [1, 4]),
        (("owner", "=", "Y"), [1]),
        (("owner", "=", None), []),
    ],
)
def test_comparisons(people, condition, expected):
    assert [
        row.id for row in filter_rows(people, Condition(*condition)).collect()
    ] == expected


@pytest.mark.parametrize("literal", ["high", "nan", "inf", " 5", "1_0", "５", "", None])
def test_non_numeric_literal_skips_filter_or_raises(people, caplog, literal):
    assert filter_rows(people, Condition("income", ">", literal)).count() == 4
    assert "is not a number" in caplog.text
    with pytest.raises(InvalidRequest):
        filter_rows(people, Condition("income", ">", literal), on_invalid="raise")


@pytest.mark.parametrize(
    "condition", [("Income", "=", 1), ("income", "!=", 1), ("owner", "<", "Y")]
)
def test_rejects_invalid_conditions(people, condition):
    with pytest.raises(InvalidRequest):
        filter_rows(people, Condition(*condition))


def test_column_names_are_case_sensitive(people):
    with pytest.raises(InvalidRequest, match="unknown column 'ID'"):
        select_columns(people, ["ID"])


def test_head_sorts_by_all_ordering_columns_with_nulls_first(people):
    assert [row.id for row in head_rows(people, ["flag", "income"], 3).collect()] == [
        3,
        2,
        4,
    ]
    assert [row.id for row in head_rows(people, ["flag"], 1).collect()] == [3]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    sample = collect_rows(sample_rows(df, ["id"], 20))
    assert (
        sample
        == collect_rows(sample_rows(df.repartition(5), ["id"], 20))
        != collect_rows(sample_rows(df, ["id"], 20, seed=1))
    )


def test_density_grid_uses_one_bin_for_constant_axis(table):
    points_df = table(
        "x long, y double", [(0, 5.0), (49, 5.0), (99, 5.0), (100, 5.0), (7, NAN)]
    )
    assert_same_rows(
        compute_density_grid(points_df, "x", "y"),
        [(0, 0, 1, 0.0, 5.0), (24, 0, 1, 49.0, 5.0), (49, 0, 2, 99.5, 5.0)],
    )


def test_job_reports_every_request_across_pages_and_reruns(
    people, table, output, monkeypatch
):
    monkeypatch.setattr(requests, "PAGE_REQUESTS", 2)
    conditions = [
        ("owner", "=", "Y"),
        ("owner", "=", "?"),
        ("age", "=", "1"),
        ("income", ">", "high"),
    ]
    rows = [
        (
            request_id,
            1,
            "Trend Analysis",
            "flag",
            "income",
            *condition,
            None,
            None,
            None,
        )
        for request_id, condition in enumerate(conditions)
    ]
    for _ in range(2):
        tables = answer_trend_requests(
            people, table(requests.REQUEST_SCHEMA, rows), output, "id"
        )

    report = sorted(collect_rows(tables.read("report")))
    assert [row[1:4] for row in report] == [
        ("ok", 1, None),
        ("no_points", 0, None),
        ("invalid", None, "unknown column 'age'"),
        ("ok", 4, None),
    ]
    assert [bool(row[4]) for row in report] == [False, False, False, True]
    assert tables.read("points").count() == 5
    assert {Path(file).parent.name for file in tables.read("points").inputFiles()} == {
        "request_id=0",
        "request_id=3",
    }
