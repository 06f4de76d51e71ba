"""Test the operators and plans for chatting about a table. All chat turns and model replies are synthetic."""

import json
import random
from collections import defaultdict

import pytest
from tablelens.models.standins import TemplateChatModel
from tablelens.operators.chat_retrieval import retrieve_profile_chunks
from tablelens.operators.conversations import (
    build_conversation_memory,
    extract_questions,
    build_running_context,
)
from tablelens.operators.embedding import WORD_COUNTS, embed, embed_with_cache
from tablelens.operators.routing import route_questions
from tablelens.operators.table_answers import compute_answers
from tablelens.plans.chat import explain_answers, replay_conversations
from tablelens.sources.stored import StoredTable
from tests import brute_force
from tests.compare import assert_same_rows, collect_records, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
WORDS = ["income", "debt", "😀", "branch", "é", "mean", "%s", "cook"]


def generate_text(rng, words):
    return " ".join(rng.choices(WORDS, k=rng.randrange(words)))


def generate_chat_log(turn_counts, words):
    rng = random.Random(5)
    turns = [
        (
            conv_id,
            turn,
            ("user", "agent", "assistant")[turn % 3],
            generate_text(rng, words if turn % 3 else 4),
        )
        for conv_id, turn_count in enumerate(turn_counts)
        for turn in range(turn_count)
    ]
    return [
        (*turn[:3], None) if rng.random() < 0.05 else turn
        for turn in turns
        if rng.random() > 0.05
    ]


def history(log, conv_id, turn):
    return "".join(
        text or ""
        for row_conv_id, row_turn, role, text in log
        if row_conv_id == conv_id and row_turn < turn and role != "user"
    )


def test_running_context_and_memory_accumulate_across_blocks(table):
    log = generate_chat_log([90, 1, 7], words=5)
    turns_df = table(TURNS_SCHEMA, log[::-1] + log[::4])
    expected = [
        (conv_id, turn, history(log, conv_id, turn))
        for conv_id, turn, role, _ in log
        if role == "user"
    ]
    assert_same_rows(build_running_context(turns_df, block_turns=4), expected)
    memories = dict(
        collect_rows(
            build_conversation_memory(turns_df, block_turns=4), "conv_id", "memory"
        )
    )
    assert memories == {conv_id: history(log, conv_id, 999) for conv_id, *_ in log}


@pytest.mark.parametrize(
    ("profile_length", "mode"), [(0, None), (60, None), (75, "no_broadcast")]
)
def test_shared_chunk_retrieval_matches_per_question_chunking(
    table, request, profile_length, mode
):
    if mode:
        request.getfixturevalue(mode)
    log = generate_chat_log([120, 1, 9], words=25)
    profile = ("columns: income debt 😀 " * 9)[:profile_length]
    turns_df = table(TURNS_SCHEMA, log + log[::3])
    expected = [
        (conv_id, turn, rank, chunk_no, distance, chunk)
        for conv_id, turn, role, text in log
        if role == "user" and text is not None
        for rank, (distance, chunk_no, chunk) in enumerate(
            brute_force.find_nearest_chunks(
                text, profile + history(log, conv_id, turn), size=30
            ),
            1,
        )
    ]
    assert_same_rows(
        retrieve_profile_chunks(
            extract_questions(turns_df), turns_df, profile, size=30
        ),
        expected,
    )


def make_flaky_model():
    """Return a loader for a fake chat model that times out on some prompts."""

    def load_model():
        def generate_replies(instructions, prompts):
            if any(len(prompt) % 5 == 0 for prompt in prompts):
                raise TimeoutError("no reply")
            return [f"<{len(prompt)} debt>" for prompt in prompts]

        return generate_replies

    return load_model


def test_replies_accumulate_in_history_across_waves_failures_and_restart(
    table, output, stop_at
):
    log = generate_chat_log([36, 6], words=200)
    profile = "columns: income " * 100
    text_by_turn = {row[:2]: row[3] for row in log}
    with stop_at("replies", skip=1):
        replay_conversations(
            lambda: profile,
            table(TURNS_SCHEMA, log),
            output,
            make_flaky_model(),
            wave_exchanges=5,
        )
    tables = replay_conversations(
        lambda: "not profiled again",
        table(TURNS_SCHEMA, log),
        output,
        make_flaky_model(),
        wave_exchanges=5,
    )

    actual = sorted(collect_rows(tables.read("replies")))
    histories = defaultdict(str)
    answered_keys = [
        key
        for key, text in text_by_turn.items()
        if key[1] % 3 == 0
        and None not in (text, text_by_turn.get((key[0], key[1] + 1)))
    ]
    assert [row[:2] for row in actual] == answered_keys
    for conv_id, turn, answer, history_chars, prompt, reply, error in actual:
        assert prompt == brute_force.build_narration_prompt(
            text_by_turn[conv_id, turn], profile + histories[conv_id], answer
        )
        assert history_chars == len(histories[conv_id]) and (reply is None) == (
            error is not None
        )
        histories[conv_id] += answer + (reply or "")
    assert {row[-1] for row in actual} == {None, "TimeoutError: no reply"}


def test_cached_chunks_are_embedded_once(spark, table, output):
    cache = StoredTable(spark, output)
    for texts in (["income", "debt", "debt", None], ["debt", "", "branch", "income"]):
        chunks_df = table("chunk_no int, chunk string", list(enumerate(texts)))
        result_df = embed_with_cache(chunks_df, "chunk", WORD_COUNTS, cache)
        assert sorted(collect_rows(result_df)) == sorted(
            collect_rows(embed(chunks_df, "chunk"))
        )
    assert [cache.read_batch(batch).count() for batch in cache.batches()] == [2, 2]


def test_late_arriving_exchanges_include_stored_exchanges_in_history(table, output):
    log = [
        (1, turn, "agent" if turn % 2 else "user", f"text {turn}") for turn in range(6)
    ]
    for available_turns in (log[2:4], log):
        tables = replay_conversations(
            lambda: "", table(TURNS_SCHEMA, available_turns), output, TemplateChatModel
        )
    first, stored, last = sorted(
        collect_records(tables.read("replies")), key=lambda row: row["turn"]
    )
    assert last["history_chars"] == sum(
        len(row["answer"] + row["reply"]) for row in (first, stored)
    )


def test_question_is_reported_as_unanswered_until_answer_arrives(table, output):
    log = [
        (1, 0, "user", "mean?"),
        (1, 1, "agent", "5"),
        (1, 3, "user", "debt?"),
        (1, 4, "agent", "7"),
    ]
    tables = explain_answers(
        lambda: "profile ",
        table(TURNS_SCHEMA, log[:3]),
        output,
        lambda: lambda _, prompts: ["first"] * len(prompts),
    )
    assert collect_rows(tables.read("unanswered")) == [(1, 3, "debt?")]

    explain_answers(
        lambda: "other ",
        table(TURNS_SCHEMA, log),
        output,
        lambda: lambda _, prompts: prompts,
    )
    prompt = (
        " Context: 'profile 5'\n Answer: '7'? \n chat with the user about the answer:"
    )
    assert_same_rows(
        tables.read("replies").select("turn", "reply"), [(0, "first"), (3, prompt)]
    )
    assert tables.read("unanswered").isEmpty()


@pytest.fixture
def people(table):
    return table(
        "job string, income double, debt double",
        [("cook", float(i), 2.0 * i) for i in range(12)],
    )


def test_routing_flags_invalid_replies_and_preserves_duplicate_questions(
    table, people, no_broadcast
):
    expected_errors = {
        'Sure! ```json\n{"analysis": "Data Cleaning"}\n```': None,
        "no JSON here": "the reply holds no JSON object",
        "{}": "the reply names no known analysis",
        json.dumps(
            {"analysis": "Trend Analysis", "x_column": "Job", "y_column": "debt"}
        ): "unknown columns: Job",
        json.dumps(
            {"analysis": "Trend Analysis", "x_column": "debt", "y_column": "job"}
        ): "a trend needs an X and a numeric Y",
        json.dumps(
            {"analysis": "Machine Learning tasks", "task": "Magic"}
        ): "the reply names no known task",
        "": "ValueError: the chat model gave no text",
    }
    routed_df = route_questions(
        table("question string", zip([*expected_errors, *expected_errors])),
        people,
        lambda: lambda _, prompts: prompts,
    )
    assert_same_rows(
        routed_df.select("question", "error"), [*expected_errors.items()] * 2
    )


def test_compute_answers_handles_empty_filter_results_and_invalid_replies(
    table, people
):
    def make_reply(statistic, column_name, **filter_args):
        return json.dumps(
            {"figure": statistic, "column_name": column_name, **filter_args}
        )

    expected = {
        make_reply("q25", "income"): ("2.7500", None),
        make_reply("mean", "debt", filter_column="income", filter_value="3.0"): (
            "6.0000",
            None,
        ),
        make_reply("present", "job", filter_value="ignored without a column"): (
            "12",
            None,
        ),
        make_reply("present", "debt", filter_column="job", filter_value="pilot"): (
            "0",
            None,
        ),
        make_reply("mean", "debt", filter_column="job"): (
            None,
            "the condition has no value",
        ),
        make_reply("rows", None, filter_column="debt", filter_value="0"): ("1", None),
        make_reply(
            "total", "debt", filter_column="income", filter_op="<", filter_value="2.5"
        ): ("6.0000", None),
        make_reply(
            "distinct_count",
            "debt",
            filter_column="debt",
            filter_op=">=",
            filter_value="2e1",
        ): ("2", None),
        make_reply("rows", None, filter_column="debt", filter_value="high"): (
            None,
            "the condition needs a number",
        ),
        "{}": (None, None),
        make_reply("mean", "job"): (None, "the figure needs a numeric column"),
        make_reply("mode", "job"): (None, "the reply names no known figure"),
        make_reply("present", None): (None, "the reply names no column"),
        make_reply("present", "job", filter_column="`; DROP"): (
            None,
            "unknown columns: `; DROP",
        ),
    }
    result_df = compute_answers(
        table("question string", zip(expected)),
        people,
        lambda: lambda _, prompts: prompts,
    )
    assert {
        row["question"]: (row["answer"], row["error"])
        for row in collect_records(result_df)
    } == expected


def test_model_calls_are_batched_across_conversations(table, output):
    log = [
        (conv_id, turn, "agent" if turn % 2 else "user", "text")
        for conv_id in range(5)
        for turn in range(4)
    ]
    tables = replay_conversations(
        lambda: "",
        table(TURNS_SCHEMA, log),
        output,
        lambda: lambda _, prompts: [f"one of {len(prompts)}"] * len(prompts),
    )
    assert collect_rows(tables.read("replies"), "reply") == [("one of 5",)] * 10
