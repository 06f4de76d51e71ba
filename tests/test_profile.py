from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelens.operators import profile, sketches
from tablelens.operators.ordering import with_offset
from tablelens.operators.profile_text import profile_text
from tablelens.operators.quantiles import summarize_values
from tablelens.plans.profiling import refresh_distributions, refresh_profile
from tests.compare import assert_same_rows, collect_rows
from tests.samples import NAN

RNG = np.random.default_rng(3)
GROUPS = {
    None: [1.0, 2.0, 3.0, 4.0],
    "single": [0.1] * 3,
    "even": RNG.normal(size=3000).tolist(),
    "one hot value": [7.0] * 1000 + RNG.normal(7, 0.001, 2002).tolist(),
    "far from zero": (1e12 + RNG.integers(0, 500, 999)).tolist(),
    "outliers": [-1e15, 1e9, *RNG.random(500).tolist()],
    "long tail": np.exp(RNG.normal(0, 9, 801)).tolist(),
}


def reference_summary(values):
    quartiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1]).tolist()
    return (
        len(values),
        float(np.mean(values)),
        float(np.std(values, ddof=1)),
        *quartiles,
    )


@pytest.mark.parametrize(
    ("max_sorted", "mode"), [(10_000, None), (20, None), (300, "no_broadcast")]
)
def test_summary_statistics_are_exact_for_any_sort_threshold(
    table, request, max_sorted, mode
):
    if mode:
        request.getfixturevalue(mode)
    rows = [
        (name, value) for name, values in GROUPS.items() for value in [*values, None]
    ] + [("none", None)]
    expected = [
        (name, len(values) + 1, *reference_summary(values))
        for name, values in GROUPS.items()
    ]
    actual = summarize_values(
        table("name string, value double", rows), ["name"], max_sorted
    )
    assert_same_rows(actual, [*expected, ("none", 1, 0, *[None] * 7)], rel=1e-6)


def test_profiles_columns_of_any_name_and_type(table):
    schema = (
        "`a.b` int, `value` decimal(4,1), column_name date, `back``tick` array<int>"
    )
    df = table(
        schema,
        [(1, Decimal("0.5"), date(2024, 1, 2), [1]), (None, Decimal("0.5"), None, [1])],
    )
    actual = collect_rows(
        profile.profile_columns(df),
        "column_name",
        "present",
        "distinct_count",
        "q50",
        "top_value",
    )
    expected = [
        ("a.b", 1, 1, 1.0, None),
        ("value", 2, 1, 0.5, None),
        ("column_name", 1, 1, None, "2024-01-02"),
    ]
    assert_same_rows(actual, [*expected, ("back`tick", 2, 1, None, "[1]")])
    assert profile.categorical_values(df).count() == 6


@pytest.mark.parametrize("schema", ["number long", "text string"])
def test_handles_numeric_only_and_categorical_only_tables(table, schema):
    df = table(schema, [(None,)])
    numeric_count = int(schema == "number long")
    assert (
        profile.describe_numeric(df).count()
        == sketches.approx_quartiles(df).count()
        == numeric_count
    )
    assert profile.describe_categorical(df).count() == 1 - numeric_count
    assert sketches.approx_top_values(df).count() == 0


def test_profile_text(table):
    df = table(
        "id long, x double, tag string",
        [(3, 0.00005, "c"), (1, NAN, "a"), (2, -0.00001, "b")],
    )
    assert profile_text(df, order_by=["id"], hidden=["id"], listed=2).split("\n") == [
        "columns: x, tag",
        "values: x: 0.0000, 0.0001 | tag: a, b (+1 more)",
        "head: nan, a | 0.0000, b | 0.0001, c",
        "types: double, string",
        "summary: x: 2, 0.0000, 0.0000, 0.0000, 0.0000, 0.0000, 0.0000, 0.0001 | tag: 3, 3, a, 1",
    ]


def test_sketches_stay_within_error_bounds_beyond_capacity(spark):
    id_col = F.col("id")
    text = (
        F.when(id_col % 3 == 0, "hot")
        .when(id_col % 99 == 1, "edge")
        .when(id_col % 201 == 2, "rare")
    )
    df = spark.range(0, 300_000, 1, 7).select(
        "id", text.otherwise(id_col.cast("string")).alias("text")
    )
    assert dict(
        collect_rows(
            sketches.approx_cardinality(df), "column_name", "distinct_estimate"
        )
    )["id"] == pytest.approx(300_000, rel=0.05)
    top_values = dict(
        collect_rows(sketches.approx_top_values(df), "value_text", "count_estimate")
    )
    assert top_values == pytest.approx({"hot": 100_000, "edge": 3031}, abs=1500)
    assert collect_rows(sketches.approx_quartiles(df), "q25", "q50", "q75")[
        0
    ] == pytest.approx((75_000, 150_000, 225_000), abs=300)


def test_profile_refresh_is_incremental_and_idempotent(table, output):
    batches = {"b": [1e9 + 1, 1e9 + 2], "c": [None], "a": [1e9 + 6, NAN]}
    for name in ("b", "c", "b", "a"):
        stored = refresh_profile(
            table("x double", [(value,) for value in batches[name]]),
            F.lit(name),
            output,
        )
    assert_same_rows(
        stored.read().select("batch", "present", "missing", "mean", "std"),
        [
            ("b", 2, 0, 1e9 + 1.5, 0.5**0.5),
            ("c", 2, 1, 1e9 + 1.5, 0.5**0.5),
            ("a", 3, 2, 1e9 + 3, 7**0.5),
        ],
    )


def test_offsets_accumulate_across_blocks(table):
    rows = [
        (group, position, None if position == 2 else position % 5)
        for group in "ab"
        for position in range(-7, 30, 3)
    ]
    actual = with_offset(
        table("g string, p long, size long", rows),
        "offset",
        F.col("size"),
        ["g"],
        "p",
        block_positions=8,
    )
    expected = [
        (*row, sum(size or 0 for g, p, size in rows if g == row[0] and p < row[1]))
        for row in rows
    ]
    assert_same_rows(actual, expected)


def test_sketch_refresh_is_compact_accurate_and_idempotent(spark, output):
    for batch in (0, 1, 2, 1):
        batch_df = spark.range(batch * 500_000, batch * 500_000 + 1_000_000).selectExpr(
            "id", "double(null) AS no"
        )
        summary = refresh_distributions(batch_df, f"part {batch}", output)
    assert len(summary.batches()) == 3
    id_stats, null_stats = (
        summary.read().filter("batch = 'part 2'").orderBy("column_name").collect()
    )
    assert (id_stats.present, id_stats.distinct_estimate) == (
        3_000_000,
        pytest.approx(2_000_000, rel=0.05),
    )
    assert (id_stats.q25, id_stats.q50, id_stats.q75) == pytest.approx(
        (625_000, 1_000_000, 1_375_000), abs=1500
    )
    assert len(id_stats.distinct_sketch) + len(id_stats.rank_sketch) < 600_000
    assert (
        null_stats.present,
        null_stats.distinct_estimate,
        null_stats.categorical,
        null_stats.q50,
    ) == (0, 0, True, None)
