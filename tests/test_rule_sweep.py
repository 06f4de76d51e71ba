"""Compare aggregates over multi-condition rules with a brute-force evaluation of each rule. All data is synthetic."""

import random

import pytest

from tablelens.errors import InvalidRequest
from tablelens.operators import rule_sweep
from tablelens.operators.figures import AMOUNTS, COUNTS
from tablelens.operators.rule_sweep import Criterion, sweep_rules
from tablelens.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.samples import INF, NAN
from tests.test_figures import (
    SCHEMA,
    filter_and_group,
    generate_records,
    reference_aggregate,
)

RECORDS = generate_records()
RULES_SCHEMA = "low double, high double, few long, label string"
ALL_AGGREGATES = {agg: (agg, "y") for agg in (*COUNTS, *AMOUNTS)}


def generate_rules(count):
    rng = random.Random(1)
    bounds = [None, INF, -INF, *(step / 4 for step in range(-18, 19))]
    columns = (
        bounds,
        bounds,
        [None, *range(14)],
        [None, "", "a", "a", "a", "bare", "absent"],
    )
    return [tuple(map(rng.choice, columns)) for _ in range(count)]


def assert_matches_reference(table, criteria, rules, aggregates, **options):
    indices = [
        RULES_SCHEMA.replace(",", "").split()[::2].index(criterion.limit)
        for criterion in criteria
    ]
    expected = []
    for limits in {tuple(rule[index] for index in indices) for rule in rules}:
        conditions = [
            (name, op, limit) for (name, op, _), limit in zip(criteria, limits)
        ]
        matched_rows = (
            [] if None in limits else filter_and_group(RECORDS, conditions, [])[()]
        )
        results = (
            reference_aggregate(agg, [row[name] for row in matched_rows])
            for agg, name in aggregates.values()
        )
        typed = (
            int(result) if agg in COUNTS else result
            for (agg, _), result in zip(aggregates.values(), results)
        )
        expected.append(
            (
                *(
                    float(limit) if isinstance(limit, int) else limit
                    for limit in limits
                ),
                *typed,
            )
        )
    actual = sweep_rules(
        table(SCHEMA, map(dict.values, RECORDS)),
        criteria,
        table(RULES_SCHEMA, rules),
        aggregates,
        **options,
    )
    assert actual.columns == [*(criterion.limit for criterion in criteria), *aggregates]
    assert_same_rows(actual, expected)


def test_aggregates_are_exact_with_two_range_criteria_and_an_equality(table):
    criteria = [
        Criterion("x", ">=", "low"),
        Criterion("tag", "=", "label"),
        Criterion("n", "<", "few"),
    ]
    assert_matches_reference(
        table,
        criteria,
        generate_rules(400),
        ALL_AGGREGATES | {"kinds": ("distinct_count", "x")},
    )


def test_aggregates_are_exact_between_two_bounds_without_broadcast(table, no_broadcast):
    criteria = [Criterion("x", ">", "low"), Criterion("x", "<=", "high")]
    assert_matches_reference(
        table,
        criteria,
        generate_rules(400),
        ALL_AGGREGATES | {"kinds": ("distinct_count", "n")},
    )


def test_three_range_criteria_are_exact_across_multiple_scans(table):
    criteria = [
        Criterion("x", ">", "low"),
        Criterion("x", "<", "high"),
        Criterion("n", ">=", "few"),
    ]
    assert_matches_reference(
        table,
        criteria,
        generate_rules(50),
        {"rule": ("rows", "y"), "key": ("std", "y")},
        limits_per_scan=20,
    )


def test_supports_single_range_criterion(table):
    assert_matches_reference(
        table,
        [Criterion("x", "<", "high")],
        generate_rules(50),
        {"kinds": ("distinct_count", "n")},
    )


def test_rules_probe_few_tree_nodes_regardless_of_matching_row_count(
    spark, monkeypatch
):
    def gather_spy(tree, *args):
        probe_counts.append(tree.probes.count())
        return gather(tree, *args)

    probe_counts = []
    gather = rule_sweep._RangeTree.gather
    criteria = [Criterion("id", ">=", "low"), Criterion("id", "<", "high")]
    monkeypatch.setattr(rule_sweep._RangeTree, "gather", gather_spy)
    rules_df = spark.range(2048).selectExpr("id AS low", "50000 + 7 * id AS high")
    actual = sweep_rules(
        materialize(spark.range(70_000)),
        criteria,
        rules_df,
        {"passing": ("rows", None)},
    )
    assert_same_rows(
        actual,
        [(float(low), 50_000.0 + 7 * low, 50_000 + 6 * low) for low in range(2048)],
    )
    assert len(probe_counts) == 1 and probe_counts[0] < 2048 * 32


def test_empty_tables_and_invalid_limits_match_no_rows(table):
    criteria = [Criterion("x", "<", "high")]
    aggregates = {"rows": ("rows", None), "median": ("q50", "y")}
    rules_df = table("high string", [("1",), ("1.0",), ("many",), (str(NAN),)])
    assert_same_rows(
        sweep_rules(table(SCHEMA, []), criteria, rules_df, aggregates),
        [(1.0, 0, None), (None, 0, None)],
    )
    assert (
        collect_rows(
            sweep_rules(
                table(SCHEMA, [(0.0, 1, "a", 2.0)]),
                criteria,
                rules_df.limit(0),
                aggregates,
            )
        )
        == []
    )


@pytest.mark.parametrize(
    ("criteria", "figure", "reason"),
    [
        ([Criterion("tag", "=", "label")], "rows", "need a range"),
        ([Criterion("tag", "<", "label")], "rows", "only be compared with '='"),
        ([Criterion("x", "<", "ceiling")], "rows", "unknown column 'ceiling'"),
        ([Criterion("x", "<", "high")], "mean", "not numeric"),
        ([Criterion("x", "<", "high")] * 3, "distinct_count", "at most two"),
    ],
)
def test_rejects_invalid_requests(table, criteria, figure, reason):
    with pytest.raises(InvalidRequest, match=reason):
        sweep_rules(
            table(SCHEMA, []),
            criteria,
            table(RULES_SCHEMA, []),
            {"result": (figure, "tag")},
        )
