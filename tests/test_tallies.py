"""Test batch-wise partial aggregation and row distribution across partitions. All rows and replies are synthetic."""

import json
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablelens.operators import figures
from tablelens.operators.figures import AMOUNTS, compute_metrics
from tablelens.operators.joins import tiled_join
from tablelens.operators.sorted_runs import pack_runs, compute_run_quartiles
from tablelens.operators.table_answers import compute_answers
from tablelens.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.test_figures import (
    REQUESTS_SCHEMA,
    SCHEMA,
    filter_and_group,
    generate_records,
    reference_aggregate,
)


def assert_tallied_aggregates(table, monkeypatch, conditions):
    monkeypatch.setattr(
        figures,
        "_rows_by_step",
        lambda *_: pytest.fail("rows were repeated for each figure"),
    )
    records = generate_records()
    requests = []
    expected = []
    cases = product(
        ["rows", "present", "missing", *AMOUNTS], ["x", "y"], [None, "tag"], conditions
    )
    for request_id, (agg, name, group, condition) in enumerate(cases):
        requests.append(
            (
                request_id,
                agg,
                name,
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
                    reference_aggregate(agg, [row[name] for row in groups[key]]),
                )
            )
    actual = compute_metrics(
        table(SCHEMA, map(dict.values, records)).repartition(7),
        table(REQUESTS_SCHEMA, requests),
    )
    assert_same_rows(actual.select("ask", "group_value", "value"), expected)


def test_unfiltered_aggregates_do_not_replicate_rows(table, monkeypatch):
    assert_tallied_aggregates(table, monkeypatch, [(None, None, None)])


def test_quartiles_are_exact_for_groups_above_sort_threshold(spark):
    rng = np.random.default_rng(1)
    groups = {
        "spread": [rng.normal(size=size) for size in (1, 2, 400, 999)],
        "tied": [rng.integers(0, 30, 500) / 2 for _ in range(4)],
        "apart": [np.arange(100.0), np.empty(0), np.arange(100.0) + 1e9],
        "small": [np.array([1.0, 1.0, 4.0]), np.array([2.0])],
        None: [np.append(np.zeros(300), rng.exponential(size=100)) for _ in range(3)],
    }
    rows = [{"name": "empty", "run": b""}]
    for name, parts in groups.items():
        for values, counts in (np.unique(part, return_counts=True) for part in parts):
            rows.append(
                {
                    "name": name,
                    "run": pack_runs(values, counts, np.array([len(values)]))[
                        0
                    ].as_py(),
                }
            )
    expected = [
        (name, *np.percentile(np.concatenate(parts), [25, 50, 75]).tolist())
        for name, parts in groups.items()
    ]
    actual = compute_run_quartiles(
        spark.createDataFrame(pa.Table.from_pylist(rows)), ["name"], max_sorted=100
    )
    assert_same_rows(actual, [*expected, ("empty", None, None, None)])


def test_tiled_join_matches_left_join(table):
    left = table(
        "key string, a long",
        [(key, i % 9) for key in ("hot", "lone", None) for i in range(11)],
    )
    right = table(
        "b long, key string",
        [(i or None, key) for key in ("hot", "x", None) for i in range(7)],
    )
    assert_same_rows(
        tiled_join(left, right, "key", tile_rows=3), left.join(right, "key", "left")
    )


def test_hot_question_with_many_groups_is_spread_across_partitions(spark):
    question = json.dumps({"figure": "rows", "group_column": "id"})
    questions_df = materialize(
        spark.range(2000, numPartitions=1).withColumn("question", F.lit(question))
    )
    answers_df = compute_answers(
        questions_df, spark.range(3000), lambda: lambda _, prompts: prompts
    )
    partition_sizes = [
        size
        for _, size in collect_rows(answers_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 6_000_000 and max(partition_sizes) < 2_500_000


def test_equality_filtered_aggregates_do_not_replicate_rows_across_multiple_scans(
    table, monkeypatch, no_broadcast
):
    monkeypatch.setattr("tablelens.operators.tallies._FEWEST_SCAN_BYTES", 2000)
    conditions = [
        *product(["tag"], "=", ["", "a", "bare", "absent"]),
        *product(["x", "n"], "=", [-0.0, 2, 0.5]),
    ]
    assert_tallied_aggregates(table, monkeypatch, conditions)
