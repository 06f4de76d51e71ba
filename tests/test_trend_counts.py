"""Test the point counts that a trend job collects during the write."""

import pytest

from tablelens.operators.trends import Trend
from tablelens.plans.trends import TrendOutcome, answer_trends
from tablelens.sources.stored import OutputFolder


@pytest.mark.parametrize("kept, status", [(0, "no_points"), (7, "ok")])
def test_reported_point_count_matches_rows_written_after_shuffle(
    spark, output, kept, status
):
    df = (
        spark.range(50)
        .filter(f"id < {kept}")
        .selectExpr("id", "id * 2 AS x", "id * 3 AS y")
        .repartition(4, "x")
    )
    assert answer_trends(df, {-1: Trend("x", "y")}, output, "id") == [
        TrendOutcome(-1, status, kept)
    ]
    assert OutputFolder(spark, output).read("points").count() == kept


def test_empty_table_reports_no_points(table, output):
    df = table("id long, x double, y double", [])
    assert answer_trends(df, {1: Trend("x", "y")}, output, "id") == [
        TrendOutcome(1, "no_points", 0)
    ]
