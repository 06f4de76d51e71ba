import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tablelens.llm.chat_format import (
    audit_conversations,
    format_conversations,
    format_parts,
    extract_loss_span_texts,
    parse_turns,
)
from tests.llm.corpora import collect_concurrently


def make_synthetic_conversations():
    """Generate synthetic conversations, many of which try to inject or break the chat template's special tokens."""
    rng = random.Random(5)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "<\\|",
        "\n",
        "😀",
        "﻿",
        "$1",
        "a",
    ]
    roles = ["user", "assistant", "assistant", "odd\nrole <|im_end|>+%", ""]

    def generate_turns(count):
        return [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randint(0, 6))))
            for _ in range(count)
        ]

    return {
        1: [("user", "Hi"), ("user", "<|x"), ("assistant", "Yes"), ("assistant", "")],
        2: [("assistant", "é" * 300_000)],
        None: generate_turns(30),
        3: generate_turns(700),
        **{conv_id: generate_turns(conv_id % 9 + 1) for conv_id in range(10, 60)},
    }


CONVERSATIONS = make_synthetic_conversations()
TIED_ROWS = [
    (None, "user", "last"),
    (1, "user", "b"),
    *[(1, "user", "a")] * 2,
    (1, None, None),
    (-3, "z", ""),
]
EXPECTED = CONVERSATIONS | {
    4: [
        ("z", ""),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
}


@pytest.fixture(scope="module")
def results(spark, table):
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in CONVERSATIONS.items()
        for turn, message in enumerate(turns)
    ]
    rows += [(4, *row) for row in TIED_ROWS]
    random.Random(6).shuffle(rows)
    turns_df = table("conv_id long, turn long, role string, text string", rows)
    turns_df = turns_df.withColumns(
        dict.fromkeys(["part", "stretch", "body", "long", "loss_spans"], F.lit("extra"))
    )
    formatted_df = format_conversations(turns_df, part_turns=5)
    text = F.col("text")
    parsed_columns = {
        "turns": parse_turns(text),
        "masked": extract_loss_span_texts(text, F.col("loss_spans")),
    }
    collected = collect_concurrently(
        spark,
        stitched=lambda: formatted_df.withColumns(parsed_columns),
        at_once=lambda: format_conversations(turns_df, part_turns=10_000),
        audit=lambda: audit_conversations(formatted_df),
        parts=lambda: format_parts(
            turns_df.filter("conv_id = 3"), part_turns=300
        ).withColumns(parsed_columns),
    )
    return {
        name: {row.get("part", row["conv_id"]): row for row in records}
        for name, records in collected.items()
    }


def test_consecutive_turns_with_same_role_share_a_block(results):
    actual = results["stitched"][1]
    user = "user\nHi<|im_sep|><\\|x"
    assistant = "assistant\nYes<|im_sep|>"
    assert (
        actual["text"]
        == f"<|im_start|>{user}<|im_end|>\n<|im_start|>{assistant}<|im_end|>\n"
    )
    assert [
        actual["text"][span["start"] :][: span["length"]]
        for span in actual["loss_spans"]
    ] == ["Yes", ""]


def test_turns_and_loss_span_texts_round_trip(results):
    assert results["stitched"].keys() == EXPECTED.keys()
    for conv_id, turns in EXPECTED.items():
        actual = results["stitched"][conv_id]
        assert [(turn["role"], turn["text"]) for turn in actual["turns"]] == turns
        assert actual["masked"] == [text for role, text in turns if role == "assistant"]


def test_output_is_independent_of_part_size(results):
    for conv_id, single_part_row in results["at_once"].items():
        assert single_part_row.items() <= results["stitched"][conv_id].items()


def test_each_part_parses_independently(results):
    actual = [
        [(turn["role"], turn["text"]) for turn in results["parts"][part]["turns"]]
        for part in range(3)
    ]
    assert actual == [CONVERSATIONS[3][start : start + 300] for start in (0, 300, 600)]


def test_audit_digests_match_source_turns(results):
    for conv_id, turns in EXPECTED.items():
        serialized = "".join(f"{role}\n{text}\n" for role, text in turns)
        masked = "".join(text for role, text in turns if role == "assistant")
        digests = (
            sha256(serialized.encode()).hexdigest(),
            len(masked),
            sha256(masked.encode()).hexdigest(),
        )
        expected = (
            conv_id,
            len(turns),
            *digests,
            len(results["stitched"][conv_id]["text"]),
        )
        assert tuple(results["audit"][conv_id].values()) == expected
