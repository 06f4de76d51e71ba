"""Test conversation repair against exhaustive search. All turns are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tablelens.llm.conversation_repair import (
    PRUNING_MARGIN,
    START,
    _candidate_moves,
    repair_conversations,
)
from tablelens.llm.survivor_viterbi import ViterbiDecoder
from tests.compare import get_physical_plan, collect_rows
from tests.llm import plain_repair

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = (
    ["user"] * 4 + ["assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b",
    "Again.",
    "Again.",
    "Well? \r\n",
    "cut of",
    " ",
    "😀!",
]


def make_conversation(conv_id, length):
    rng = random.Random(f"{conv_id}")
    rows = []
    for turn in range(length):
        text = rng.choice(
            [
                f"Turn {turn}.",
                f"Turn {turn}.",
                f"Turn {turn}",
                rng.choice(EDGE_CASE_TEXTS),
            ]
        )
        rows.append(
            (
                conv_id,
                rng.choice([turn] * 8 + [2 * turn, None]),
                rng.choice(ROLES),
                text,
            )
        )
    return rows + rows[: rng.random() < 0.2]


def expected(rows, **options):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    return {
        conv_id: plain_repair.report(turns, **options)
        for conv_id, turns in conversations.items()
    }


def reports(repair):
    report_rows = collect_rows(repair.report())
    assert len({row[0] for row in report_rows}) == len(report_rows)
    return {row[0]: row[1:] for row in report_rows}


def test_short_conversations_match_brute_force(table):
    rows = [
        row
        for conv_id in range(60)
        for row in make_conversation(conv_id, 1 + conv_id % 3)
    ]
    assert reports(repair_conversations(table(TURN_SCHEMA, rows))) == expected(
        rows, search=plain_repair.best_of_all_scripts
    )


@pytest.fixture(scope="module")
def mixed():
    rows = [
        row
        for conv_id in range(300)
        for row in make_conversation(conv_id, 1 + conv_id % 25)
    ]
    rows += make_conversation(None, 40) + make_conversation(1000, 300)
    # Single-role conversations: the best edit for the first row depends on the last row.
    rows += [
        (1001 + extra, turn, "user", f"Turn {turn}")
        for extra in (0, 1)
        for turn in range(60 + extra)
    ]
    rows += [(1003, 0, "user", "Same.")] * 50 + [(1003, 1, "assistant", " ")] * 50
    rows += [(1004, None, ROLES[turn % 8], f"Turn {turn}.") for turn in range(40)]
    rows += [
        (1005, turn, "system", f"Rule {turn}." * (turn % 31 == 0)) for turn in range(40)
    ]
    rows += [(1006, 0, "user", "long " * 300_000), (1006, 1, "assistant", "Yes.")]
    return rows, expected(rows)


@pytest.mark.parametrize("block_rows", [10_000, 7, 1])
def test_repair_is_independent_of_block_size(table, mixed, block_rows, no_broadcast):
    rows, expected_reports = mixed
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("block", "copies", "fault", "count", "place", "edit", "long_id")
    }
    assert (
        reports(
            repair_conversations(
                table(TURN_SCHEMA, rows)
                .repartition(5)
                .withColumns(conflicting_columns),
                block_rows,
            )
        )
        == expected_reports
    )


def test_repaired_turns_alternate_roles_and_preserve_text(table):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", ""),
        (1, 3, "user", "Why"),
    ]
    repair = repair_conversations(table(TURN_SCHEMA, rows))
    assert collect_rows(
        repair.turns().orderBy("block", "position"), "role", "text"
    ) == [
        ("system", "Be brief."),
        ("user", ""),
        ("assistant", "Hello."),
    ]
    edits = collect_rows(
        repair.edits().orderBy("block", "position"), "edit", "fault", "cost"
    )
    assert edits == [
        ("K", None, 0),
        ("I", None, 2),
        ("K", None, 0),
        ("D", "blank", 3),
        ("D", "truncated", 3),
    ]
    assert get_physical_plan(repair.report()).count(") Exchange") == 1


def test_long_conversation_is_split_into_blocks(table):
    edits_df = (
        repair_conversations(
            table(TURN_SCHEMA, make_conversation(1, 400)), block_rows=20
        )
        .edits()
        .filter("edit != 'I'")
    )
    assert (
        max(size for _, size in collect_rows(edits_df.groupBy("block").count())) <= 21
    )


def test_empty_input_returns_empty_results(table):
    repair = repair_conversations(table(TURN_SCHEMA, []))
    assert collect_rows(repair.report()) == collect_rows(repair.turns()) == []


def test_decoder_buffers_only_unresolved_suffix():
    decoder = ViterbiDecoder(START, PRUNING_MARGIN)
    n_resolved = 0
    for step in range(5000):
        n_resolved += len(
            decoder.advance(
                _candidate_moves("ua"[step % 2], "blank" if step % 11 == 0 else None)
            )
        )
        assert decoder.unresolved <= 12
    assert n_resolved + decoder.unresolved == 5000
