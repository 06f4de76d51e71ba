"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from tablelens.queries import (
    chat,
    cleaning,
    loading,
    modelling,
    profiling,
    retrieval,
    trends,
    vectors,
)
from tests.compare import get_physical_plan


def operators(plan):
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (trends.trend_points, "LessThan(days_birth,-3000)"),
        (trends.filter_numeric_eq, "EqualTo(children,2)"),
        (trends.filter_string_eq, "EqualTo(owns_house,Y)"),
        (trends.filter_strict, "GreaterThan(savings,20000.0)"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, data_dir, query, pushed):
    plan = get_physical_plan(query(spark, data_dir))
    assert pushed in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (cleaning.fill_missing, 0),
        (cleaning.standardize_columns, 0),
        (cleaning.canonicalize_values, 0),
        (cleaning.drop_duplicates, 1),
        (cleaning.clean_table, 1),
        (modelling.train_test_split_exact, 0),
        (modelling.regression_by_branch, 1),
        (retrieval.chunk_text, 0),
        (retrieval.embed_text, 0),
    ],
)
def test_table_operators_run_in_jvm_and_shuffle_only_for_grouping(
    spark, data_dir, query, shuffles
):
    nodes = operators(get_physical_plan(query(spark, data_dir)))
    assert nodes.count("Exchange") == shuffles
    assert not [
        node for node in nodes if re.search("Python|Arrow|Pandas|Sort|Window", node)
    ]


@pytest.mark.parametrize("query", [vectors.knn_l2, trends.equality_filter_preview])
def test_top_k_applies_partial_limit_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(query(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        vectors.knn_l2,
        retrieval.library_search,
        modelling.confusion_matrix,
        profiling.describe_by_branch,
        chat.running_context,
    ],
)
def test_large_inputs_avoid_broadcast_and_cross_joins(
    spark, data_dir, no_broadcast, query
):
    assert not [
        node
        for node in operators(get_physical_plan(query(spark, data_dir)))
        if re.search("Broadcast|Cartesian", node)
    ]


def test_csv_records_are_split_once_in_jvm(spark, data_dir):
    plan = get_physical_plan(loading.csv_rejected_records(spark, data_dir))
    assert plan.count("split(_record") == 1 and "Python" not in plan
