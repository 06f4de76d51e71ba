"""Tests for null filling, deduplication, cleaning rules and rule suggestions. Names and contacts are synthetic."""

import json
import random
import re
from datetime import date
from decimal import Decimal

import pytest

from tablelens.operators.cleaning import (
    clean_table,
    drop_duplicates,
    fill_missing,
    standardize_columns,
)
from tablelens.operators.suggestions import as_rule_tables, suggest_rules
from tablelens.operators.variants import (
    RULE_SCHEMA,
    canonicalize_values,
    resolve_variant_rules,
    variant_rules,
)
from tablelens.plans.cleaning import clean_by_rules
from tablelens.plans.merging import merge_latest
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import INF, NAN


def test_fill_missing_uses_type_specific_defaults(table):
    schema = "`a.b` int, ratio float, price decimal(5,2), name string, flag boolean, day date"
    rows = [
        (None, NAN, None, None, None, None),
        (1, INF, Decimal(2), "", True, date(2024, 1, 1)),
    ]
    filled_df = fill_missing(table(schema, rows))
    assert filled_df.dtypes == table(schema, []).dtypes
    assert collect_rows(filled_df) == [(0, 0.0, Decimal(0), "0", False, None), rows[1]]


def test_drop_duplicates_preserves_values_and_treats_nan_as_null(table):
    df = table(
        "id long, x double, y double",
        [
            (4, None, 0.0),
            (2, NAN, -0.0),
            (3, 0.0, 0.0),
            (9, None, None),
            (8, None, NAN),
        ],
    )
    assert (
        repr(sorted(collect_rows(drop_duplicates(df, "id"))))
        == "[(2, nan, -0.0), (3, 0.0, 0.0), (8, None, nan)]"
    )
    assert drop_duplicates(df.drop("id")).count() == 3
    assert collect_rows(clean_table(clean_table(df, "id"), "id")) == [(2, 0.0, 0.0)]


def test_drop_duplicates_keeps_floats_from_lowest_key_regardless_of_partitioning(table):
    rng = random.Random(0)
    values = [None, NAN, 0.0, -0.0, -1.5, INF]
    ids = rng.sample(range(300), 300)
    rows = [
        (row_id, rng.choice(values), rng.choice(values), rng.choice(["a", "b", None]))
        for row_id in ids
    ]
    first_row_by_values = {}
    for row in sorted(rows):
        first_row_by_values.setdefault(
            tuple(None if value is NAN else value for value in row[1:]), row
        )
    input_df = table("id long, `x.1` double, y float, text string", rows + rows[:50])

    for num_partitions in (1, 5):
        deduplicated_df = drop_duplicates(input_df.repartition(num_partitions), "id")
        assert deduplicated_df.dtypes == input_df.dtypes
        assert repr(sorted(collect_rows(deduplicated_df))) == repr(
            list(first_row_by_values.values())
        )


def test_drop_duplicates_prefers_non_null_keys_and_allows_non_unique_keys(table):
    rows = [
        (None, -0.0, "a"),
        (1, 0.0, "a"),
        (1, -0.0, "b"),
        (1, NAN, None),
        (None, 2.5, "c"),
    ]
    input_df = table("id long, x double, text string", rows)
    expected = [*rows[1:4], (None, None, "c")]
    assert sorted(map(repr, collect_rows(drop_duplicates(input_df, "id")))) == sorted(
        map(repr, expected)
    )
    assert collect_rows(clean_table(input_df.limit(0), "id")) == []


def test_clean_table_shuffles_each_float_once_after_partial_aggregation(table):
    plan = get_physical_plan(
        clean_table(
            table("id long, x double, y double", [(1, 0.5, None), (2, 0.5, 0.0)]), "id"
        )
    )
    [num_shuffled_columns] = re.findall(r"\) Exchange\nInput \[(\d+)\]", plan)
    # The shuffle carries both floats, the key, and a mostly empty marker column for each float.
    assert (
        int(num_shuffled_columns) == 5
        and "partial_min" in plan
        and "SortAggregate" not in plan
    )


@pytest.mark.parametrize(
    ("cells", "label", "expected"),
    [
        (["a at b.co"], "email format", ["a at b.co"]),
        (["a at b.co", "c@d.co"], "email format", ["a@b.co", "c@d.co"]),
        (["a at b.co", "c@d.co"], "Email Format", ["a at b.co", "c@d.co"]),
        (["123", "x"], "phone number format", ["123", "x"]),
        (["1234", "x"], "phone number format", ["+1234", "+"]),
        (["junk", "3/4/2021"], "date format", [None, "2021-03-04"]),
    ],
)
def test_column_is_standardized_when_any_value_matches_format(
    table, cells, label, expected
):
    df = table("cell string, number long", [(cell, 5550100) for cell in cells])
    result_df = standardize_columns(
        df, {"cell": label, "Cell": "date format", "number": "phone number format"}
    )
    assert collect_rows(result_df) == [(cell, 5550100) for cell in expected]


@pytest.mark.parametrize("block_rules", [10_000, 70])
def test_resolved_rules_match_sequential_application(table, block_rules):
    rng = random.Random(1)
    random_rules = [
        (
            rng.choice("xy"),
            str(rng.randrange(12)),
            rng.choice([None, *map(str, range(12))]),
        )
        for _ in range(200)
    ]
    chained_rules = [("x", f"step {i + 1}", f"step {i}") for i in range(100)]
    rules = [(3 * i, *rule) for i, rule in enumerate(random_rules)] + [
        (6 * i + 1, *rule) for i, rule in enumerate(chained_rules)
    ]

    expected = []
    for column_name, initial_value in {
        (column_name, variant) for _, column_name, _, variant in rules if variant
    }:
        value, num_changes = initial_value, 0
        for _, rule_column, target, variant in sorted(rules):
            if (rule_column, variant) == (column_name, value):
                value, num_changes = target, num_changes + (target != value)
        expected.append((column_name, initial_value, value, num_changes))
    assert ("x", "step 0", "step 100", 100) in expected
    assert_same_rows(
        resolve_variant_rules(table(RULE_SCHEMA, rules), block_rules), expected
    )


def test_rules_are_applied_in_order_without_broadcast(spark, table, no_broadcast):
    df = table(
        "forward string, backward string",
        [(value, value) for value in ("a", "b", "c", "A", None)],
    )
    rules_df = variant_rules(
        spark,
        {
            "forward": {"b": ["a", "a"], "c": ["b"]},
            "backward": {"c": ["b"], "b": ["a"]},
        },
    )
    result_df = canonicalize_values(df, rules_df)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df, [("c", "b"), ("c", "c"), ("c", "c"), ("A", "A"), (None, None)]
    )


def test_interrupted_or_rerun_job_leaves_one_complete_result(
    spark, table, output, stop_at
):
    formats_df = table(
        "column_name string, format_label string",
        [
            ("phone", "phone number format"),
            ("firm", "email format"),
            ("id", "date format"),
            ("fax", None),
        ],
    )
    rules_df = table(
        RULE_SCHEMA, [(1, "firm", "Acme", "acme"), (2, "firm", "Acme", None)]
    )
    schema = "id long, phone string, firm string"
    initial_df = table(
        schema,
        [(1, "555-0100", "acme"), (1, "555-0100", "acme"), (1, "555 0100", "Acme")],
    )

    tables = clean_by_rules(initial_df, formats_df, rules_df, output)
    with stop_at("cleaned"):
        clean_by_rules(table(schema, []), formats_df, rules_df, output)
    assert collect_rows(tables.read("cleaned")) == [(1, "+5550100", "Acme")] * 2

    clean_by_rules(table(schema, [(2, "555-0101", None)]), formats_df, rules_df, output)
    assert collect_rows(tables.read("cleaned")) == [(2, "+5550101", None)]
    expected_skipped = [
        ("firm", "format_not_found"),
        ("id", "not_a_string_column"),
        ("fax", "unknown_column"),
        ("firm", "null_variant"),
    ]
    assert_same_rows(
        tables.read("skipped_rules").select("column_name", "reason"), expected_skipped
    )


def test_merge_is_order_independent_and_idempotent(table, tmp_path):
    batches = [
        [(1, 5, "b 1"), (2, None, "7")],
        [(1, 5, "a 2"), (1, 4, "z 3"), (2, 1, None)],
        [(1, None, "4"), (3, None, None)],
    ]
    for order in ([0, 1, 2], [2, 1, 0, 1]):
        for batch_index in order:
            changes_df = table(
                "id long, saved long, phone string", batches[batch_index]
            )
            merged_table = merge_latest(
                changes_df,
                f"{tmp_path}/{len(order)}",
                ["id"],
                ["saved", "phone"],
                {"phone": "phone number format"},
            )
        assert_same_rows(
            merged_table.read().drop("version"),
            [(1, 5, "+1"), (2, 1, None), (3, None, None)],
        )


def test_suggested_rules_merge_spelling_variants_but_not_distinct_values(table, output):
    variants = dict.fromkeys(
        ["CAFÉ NORTH", "Cafe North, Ltd.", "Café Norrth", "Café Nroth"], "Café North"
    )
    variants |= dict.fromkeys(["Republic of Freedonia", "FRE"], "Freedonia") | {
        "USA": "United States of America"
    }
    distinct = {
        "Café North": 30,
        "Freedonia": 30,
        "Iran": 9,
        "Iraq": 7,
        "Unit 101": 20,
        "Unit 102": 1,
        "1.5": 9,
        "1,5": 1,
    }
    counts = (
        dict.fromkeys(variants, 1)
        | distinct
        | {"United States of America": 9, "A+": 9, "A-": 1, "": 1, None: 1}
    )
    rows = [
        (name, "555-0100", "2024-01-31", "123456789")
        for name, count in counts.items()
        for _ in range(count)
    ]
    df = table("name string, phone string, standard_day string, code string", rows)

    suggestions_df = suggest_rules(df)
    formats_df, variants_df = as_rule_tables(suggestions_df)
    assert collect_rows(formats_df) == [("phone", "phone number format")]
    assert dict(collect_rows(variants_df, "variant", "target")) == variants
    cleaned_df = clean_by_rules(df, formats_df, variants_df, output).read("cleaned")
    assert {name for name, in collect_rows(cleaned_df, "name")} == set(counts) - set(
        variants
    )


def test_suggestions_include_model_synonyms_and_typos_in_long_values(table):
    # Canned responses for the stub model.
    responses = {
        "chef": {"column_name": "job", "target": "cook"},
        "pilot": {"column_name": "work", "target": "flyer"},
    }

    def load_model():
        return lambda _, prompts: [
            json.dumps(responses.get(json.loads(prompt)["value"], {}))
            for prompt in prompts
        ]

    long_name = "keeper of " * 7 + "bees"
    jobs = ["cook", "chef", "chef", "Chef.", "pilot", *[long_name] * 3, long_name[:-1]]
    actual = collect_rows(
        suggest_rules(table("job string", zip(jobs)), load_model),
        "kind",
        "variant",
        "target",
    )
    rules = [
        ("variant", "chef", "cook"),
        ("variant", "Chef.", "cook"),
        ("variant", long_name[:-1], long_name),
    ]
    assert_same_rows(actual, [*rules, ("refused", "pilot", "flyer")])


def test_model_can_suggest_minority_formats_and_is_validated_against_data(table):
    # The phone numbers and the stub model's responses are synthetic.
    format_by_column = {
        "phone": "phone number format",
        "job": "date format",
        "town": "postal format",
    }

    def load_model():
        def suggest_format(column):
            assert column["values"][0] in ("none", "cook", "Ayr", "?")
            return json.dumps(
                {"format_label": format_by_column.get(column["column_name"])}
            )

        return lambda _, prompts: [
            suggest_format(json.loads(prompt)) for prompt in prompts
        ]

    rows = [
        (phone, "cook", "Ayr", "?") for phone in ("555-0100", "none", "none", "ask me")
    ]
    result_df = suggest_rules(
        table("phone string, job string, town string, note string", rows),
        format_model=load_model,
    )
    assert sorted(
        collect_rows(result_df, "kind", "column_name", "evidence", "affected_rows")
    ) == [
        ("format", "phone", "25% of the cells fit", 1),
        ("refused", "job", "no cell fits", None),
        ("refused", "town", "unknown format", None),
    ]
