"""Test the rule suggestion and question answering queries on the provided, edge-case and empty datasets."""

import re
from collections import defaultdict
from functools import cache

import numpy as np
import pytest

from tablelens.operators.filters import COMPARISONS
from tablelens.operators.suggestions import as_rule_tables
from tablelens.queries import chat, cleaning, cleaning_sql
from tablelens.queries.lender import applicant_profile
from tablelens.queries.lender_sql import APPLICANT_TYPES
from tablelens.workspace import run_concurrently
from tests.brute_force import build_narration_prompt, filter_complete_records
from tests.compare import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_rows,
    run_sql,
)

# Statistics used in the logged questions, and keywords that identify plotting, modelling and cleaning requests.
STATISTICS = {
    "mean": np.mean,
    "median": np.median,
    "lowest": min,
    "highest": max,
    "total": sum,
}
CATEGORY_PATTERNS = {
    "Trend Analysis": "plot|graph|chart|trend",
    "Machine Learning tasks": "cluster|segment|class|fit a|model",
    "Data Cleaning": "clean the|duplicate|spellings|standardize|tidy",
}


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def data_dir(folders, request):
    return folders[request.param]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    queries = (
        chat.question_session_job,
        chat.chat_answer_job,
        chat.compute_analyst_answers,
        chat.compute_answers,
    )
    jobs = {
        query: lambda query=query: collect_records(query(spark, data_dir))
        for query in (*queries, chat.route_questions)
    }
    return dict(zip(jobs, run_concurrently(spark, jobs.values())))


@pytest.fixture(scope="module")
def true_figures(data_dir):
    """Return a function that parses a question and computes its expected values by group, or None if unsupported."""
    applicants = read_records(data_dir, "applicants")

    @cache
    def filter_rows(name, op, value):
        if APPLICANT_TYPES[name] == "string":
            if op != "=":
                raise ValueError("text has no order")
            return [row for row in applicants if row[name] == value]
        return [
            row
            for row in filter_complete_records(applicants, [name])
            if COMPARISONS[op](row[name], float(value))
        ]

    def compute_statistic(statistic, name, rows):
        values = (
            [row[name] for row in filter_complete_records(rows, [name])] if name else []
        )
        if statistic not in STATISTICS:
            return len(rows) - len(values)
        return float(STATISTICS[statistic](values)) if values else None

    @cache
    def compute_expected_values(question):
        text = re.sub(
            " of a (.*)",
            r' where occupation = "\1"',
            (question or "").strip().removesuffix("?"),
        )
        head, *condition = re.split(r'(?i) where (\w+) (\S+) "?(.*?)"?\Z', text)[:4]
        head = re.sub(
            r"how does (\w+) differ by", r"what is the mean \1 for each", head.lower()
        )
        head = re.sub(
            r"which values does (\w+) have",
            r"how many rows are there for each \1",
            head,
        )
        pattern = r"(?:what is the|show the|how many rows) (are there|\w+) ?(\w*?)(?: for each (\w+))?\.?"
        if not (match := re.fullmatch(pattern, head)):
            return None
        statistic, name, group_column = match.groups()
        unknown_columns = {name, group_column} - {*APPLICANT_TYPES, "", None}
        if unknown_columns or (
            statistic in STATISTICS and APPLICANT_TYPES[name] == "string"
        ):
            return None
        try:
            rows = (
                filter_rows(condition[0].lower(), *condition[1:])
                if condition
                else applicants
            )
        except (KeyError, ValueError):
            return None
        groups = defaultdict(list, {} if group_column else {None: []})
        for row in rows:
            value = row.get(group_column)
            groups[
                value if value is None or isinstance(value, str) else str(value).lower()
            ].append(row)
        return {
            value: compute_statistic(statistic, name, group_rows)
            for value, group_rows in groups.items()
        }

    return compute_expected_values


def parse_answer_values(answer, expected_count):
    matches = re.findall(r"(?:(.*): )?(nan|-?\d+\.\d{4})(?:\n|\Z)", answer)
    assert len(matches) == expected_count
    return [float(value) for _, value in matches]


def approx_in_group_order(values_by_group):
    sorted_groups = sorted(
        values_by_group, key=lambda group: (group is not None, group)
    )
    values = [
        np.nan if values_by_group[group] is None else values_by_group[group]
        for group in sorted_groups
    ]
    return pytest.approx(values, abs=1e-4, rel=1e-9, nan_ok=True)


def test_suggested_rules_agree_with_manual_rules(spark, given_tables):
    actual = collect_records(cleaning.suggest_cleaning_rules(spark, given_tables))
    assert {
        row["column_name"]: row["format_label"]
        for row in actual
        if row["kind"] == "format"
    } == {
        "phone": "phone number format",
        "email": "email format",
        "backup_email": "email format",
        "birth_date": "date format",
    }

    # The manual rules are not used to generate suggestions, so they serve as held-out ground truth.
    manual = {
        row[:2]: row[2]
        for row in collect_rows(
            run_sql(given_tables, cleaning_sql.RESOLVE_VARIANT_RULES)
        )
    }
    suggested = {
        (row["column_name"], row["variant"]): row["target"]
        for row in actual
        if row["kind"] == "variant"
    }
    observed = {
        (name, value)
        for row in read_records(given_tables, "contacts")
        for name, value in row.items()
    }
    remapped = {
        variant for variant in observed & set(manual) if manual[variant] != variant[1]
    }
    # A suggestion matches if its target is the manual target, or a variant that the manual rules map to that target.
    matches = [
        manual[key] in (suggested[key], manual.get((key[0], suggested[key])))
        for key in remapped & set(suggested)
    ]
    assert np.mean(matches) >= 0.8
    assert sum(matches) >= 0.5 * len(remapped)


def classify_question(question):
    unquoted = re.sub('".*"', "", question or "").lower()
    return next(
        (
            category
            for category, pattern in CATEGORY_PATTERNS.items()
            if re.search(rf"\b({pattern})", unquoted)
        ),
        "GPT Analysis",
    )


def test_routes_every_logged_question(results, data_dir):
    turns = read_records(data_dir, "chat_turns")
    actual = results[chat.route_questions]
    question_keys = {
        (row["conv_id"], row["turn"])
        for row in turns
        if row["role"] == "user" and row["text"] is not None
    }
    chat_requests = [row for row in actual if row["log"] == "chat_turns"]
    assert sorted(
        (row["session_id"], row["request_id"]) for row in chat_requests
    ) == sorted(question_keys)
    assert [(row["analysis"], row["error"]) for row in chat_requests] == [
        ("GPT Analysis", None)
    ] * len(question_keys)
    for row in actual:
        assert row["log"] == "chat_turns" or row["analysis"] == classify_question(
            row["question"]
        )
        if plot_match := re.fullmatch(
            r'Plot (\w+) against (\w+) where (\w+) = "(.*)"\.', row["question"]
        ):
            arguments = (
                row["y_column"],
                row["x_column"],
                row["filter_column"],
                row["filter_value"],
            )
            assert arguments == (
                *map(str.lower, plot_match.groups()[:3]),
                plot_match[4],
            )


@pytest.mark.parametrize("query", [chat.compute_answers, chat.compute_analyst_answers])
def test_computed_answers_match_expected_values(results, true_figures, query):
    rows_by_question = defaultdict(list)
    for row in results[query]:
        rows_by_question[row["question"]].append(row)
    for question, rows in rows_by_question.items():
        if type_match := re.match(r"is (\w+) a double", question or ""):
            assert rows[0]["answer"] == APPLICANT_TYPES[type_match[1]]
        elif (expected := true_figures(question)) is None:
            assert rows[0]["answer"] is None and (
                rows[0]["figure"] is None or rows[0]["error"]
            ), question
        else:
            assert rows[0]["error"] is None, question
            assert {row["group_value"]: row["value"] for row in rows} == pytest.approx(
                expected or {None: None}
            )


def test_chat_job_explains_correct_answers_and_accumulates_history(
    spark, results, true_figures, data_dir
):
    questions = {
        row["question_id"]: row["question"]
        for row in read_records(data_dir, "analyst_questions")
    }
    actual = sorted(results[chat.chat_answer_job], key=lambda row: row["question_id"])
    answerable_ids = sorted(
        question_id
        for question_id, question in questions.items()
        if true_figures(question) is not None
    )
    assert [row["question_id"] for row in actual] == answerable_ids
    profile = applicant_profile(spark, data_dir)
    histories = defaultdict(str)
    for row in actual:
        question, history = questions[row["question_id"]], histories[row["session_id"]]
        assert parse_answer_values(
            row["answer"], row["figures"]
        ) == approx_in_group_order(true_figures(question))
        assert row["prompt"] == build_narration_prompt(
            question, profile + history, row["answer"]
        )
        assert (row["history_chars"], row["error"]) == (len(history), None)
        histories[row["session_id"]] += row["answer"] + row["reply"]


def test_open_chat_job_also_answers_open_ended_questions_from_context(
    spark, true_figures, data_dir
):
    rows_by_id = {
        row["question_id"]: row
        for row in collect_records(chat.open_chat_job(spark, data_dir))
    }
    profile = applicant_profile(spark, data_dir)
    histories = defaultdict(str)
    ended_sessions = set()
    for record in sorted(
        read_records(data_dir, "analyst_questions"), key=lambda row: row["question_id"]
    ):
        row, question, session = (
            rows_by_id.pop(record["question_id"]),
            record["question"] or "",
            record["session_id"],
        )
        if question.lower() == "quit":
            ended_sessions.add(session)
        if (
            session in ended_sessions
            or not question.strip()
            or classify_question(question) != "GPT Analysis"
        ):
            assert [value for value in row.values() if value is not None][1:] == [
                session,
                "skipped",
            ]
            continue
        if (expected := true_figures(question)) is None:
            assert row["kind"] == "open" and row["answer"]
        else:
            assert row["kind"] == "figure" and parse_answer_values(
                row["answer"], len(expected)
            ) == approx_in_group_order(expected)
        assert row["prompt"] == build_narration_prompt(
            question, profile + histories[session], row["answer"]
        )
        assert (row["history_chars"], row["error"]) == (len(histories[session]), None)
        histories[session] += row["answer"] + row["reply"]
    assert not rows_by_id


def test_sessions_process_questions_until_quit(results, true_figures, data_dir):
    rows_by_id = {row["request_id"]: row for row in results[chat.question_session_job]}
    ended_sessions = set()
    row_counts = defaultdict(lambda: len(read_records(data_dir, "applicants")))
    for record in sorted(
        read_records(data_dir, "session_questions"), key=lambda row: row["question_id"]
    ):
        row, question, session = (
            rows_by_id.pop(record["question_id"]),
            record["question"] or "",
            record["session_id"],
        )
        if question.lower() == "quit" or session in ended_sessions:
            ended_sessions.add(session)
            assert [value for value in row.values() if value is not None][2:] == [
                "ended"
            ]
            continue
        assert (row["analysis"], row["input_rows"]) == (
            classify_question(question),
            row_counts[session],
        )
        if row["analysis"] == "Data Cleaning":
            row_counts[session] = row["output_rows"]
        if (expected := true_figures(question)) is not None:
            assert row["status"] == "ok" and parse_answer_values(
                row["answer"], row["output_rows"]
            ) == approx_in_group_order(expected)
        elif row["analysis"] == "GPT Analysis":
            assert row["status"] == "unanswered"
        else:
            assert row["status"] == (
                "invalid"
                if re.search("height|churn|and occupation", question)
                else "ok"
            )
    assert not rows_by_id


def test_clean_by_suggestions_matches_sql_with_same_rules(spark, data_dir):
    formats_df, variants_df = as_rule_tables(
        cleaning.suggest_cleaning_rules(spark, data_dir)
    )
    rules = {
        "format_rules": formats_df.toArrow(),
        "variant_rules": variants_df.toArrow(),
    }
    expected = run_sql(data_dir, cleaning_sql.CLEANING_JOB, **rules)
    assert_same_rows(cleaning.clean_by_suggestions(spark, data_dir), expected)
