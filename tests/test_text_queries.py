"""Compare the file, token and stub-model queries with plain Python on the provided, edge-case and empty tables."""

import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tablelens.queries import (
    answering,
    chat,
    chat_sql,
    loading,
    profiling_sql,
    retrieval,
    retrieval_sql,
)
from tests import brute_force
from tests.compare import (
    assert_same_rows,
    read_records,
    collect_records,
    collect_rows,
    run_sql,
)

HIT_COLUMNS = ("question_id", "hit_rank", "doc_id", "chunk_no")
PAGE_STREAM_PATTERN = re.compile(
    rb"(\d+) 0 obj\s<< /Length (\d+) (/Filter /FlateDecode )?>>\nstream\n"
)


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def data_dir(folders, request):
    return folders[request.param]


@pytest.fixture(scope="module")
def questions(data_dir):
    return [
        row
        for row in read_records(data_dir, "questions")
        if row["question"] is not None
    ]


@pytest.fixture(scope="module")
def report_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_records(data_dir, "reports")}


@pytest.fixture(scope="module")
def pdf_texts(data_dir):
    """Extract each PDF's text, assuming one stream per page, numbered in page order, and one Tj string per line."""
    texts = {}
    for row in read_records(data_dir, "pdf_files"):
        content = row["content"] or b""
        if not row["path"].lower().endswith(".pdf"):
            continue
        pages = []
        try:
            for header in sorted(
                PAGE_STREAM_PATTERN.finditer(content), key=lambda match: int(match[1])
            ):
                raw = content[header.end() : header.end() + int(header[2])]
                lines = re.findall(
                    rb"(?m)^\((.*)\) Tj", zlib.decompress(raw) if header[3] else raw
                )
                pages.append(
                    "".join(f"{unescape_pdf_string(line)}\n" for line in lines) + "\f"
                )
        except zlib.error:
            content = b""
        texts[row["doc_id"]] = (
            "".join(pages)
            if content.startswith(b"%PDF-") and b"%%EOF" in content
            else None
        )
    return texts


def unescape_pdf_string(line):
    unescaped = re.sub(
        rb"\\(?:([0-7]{3})|([()\\]))",
        lambda match: match[2] or bytes([int(match[1], 8)]),
        line,
    )
    return unescaped.decode("cp1252")


def expected_hits(questions, texts):
    """Map each expected hit's key to its question and chunk text."""
    return {
        (row["question_id"], rank, row["doc_id"], chunk_no): (row["question"], chunk)
        for row in questions
        for rank, (_, chunk_no, chunk) in enumerate(
            brute_force.find_nearest_chunks(row["question"], texts.get(row["doc_id"])),
            1,
        )
    }


def index_by_hit(result):
    rows = collect_records(result)
    rows_by_hit = {tuple(row[name] for name in HIT_COLUMNS): row for row in rows}
    assert len(rows_by_hit) == len(rows)
    return rows_by_hit


def assert_valid_spans(rows_by_hit, expected_chunks):
    assert {hit: row["chunk"] for hit, row in rows_by_hit.items()} == expected_chunks
    for row in rows_by_hit.values():
        assert row["answer"] == row["chunk"][row["span_start"] : row["span_end"]]
        assert 0 <= row["score"] <= 1 and row["error"] is None


def test_csv_scan_matches_python_csv_reader(spark, data_dir):
    result = loading.csv_scan(spark, data_dir)
    parsers = {
        "bigint": int,
        "double": float,
        "boolean": lambda text: text.lower() == "true",
        "string": str,
    }
    expected = []
    for file in read_records(data_dir, "csv_files"):
        header, *records = brute_force.parse_csv_records(file["content"]) or [[]]
        for record in (record for record in records if len(record) <= len(header)):
            fields = {
                name: text
                for name, text in zip(header, record)
                if text not in ("", "NA", "N/A", "NaN", "NULL", "null")
            }
            expected.append(
                tuple(
                    parsers[dtype](fields[name]) if name in fields else None
                    for name, dtype in result.dtypes
                )
            )
    assert_same_rows(result, expected)


def test_pdf_scan(spark, data_dir, pdf_texts):
    actual = collect_records(loading.pdf_text_scan(spark, data_dir))
    assert len(actual) == len(pdf_texts)
    for row in actual:
        text = pdf_texts[row["doc_id"]]
        assert (row["text"], row["pages"]) == (
            text,
            None if text is None else text.count("\f"),
        )
        assert row["readable"] == (text is not None) == (row["error"] is None)


@pytest.mark.parametrize(
    ("query", "texts"),
    [
        (answering.pdf_extractive_qa_job, "pdf_texts"),
        (answering.extract_answers, "report_texts"),
        (answering.document_qa, "report_texts"),
    ],
)
def test_extracts_answer_span_from_every_retrieved_chunk(
    spark, data_dir, questions, request, query, texts
):
    hits = expected_hits(questions, request.getfixturevalue(texts))
    assert_valid_spans(
        index_by_hit(query(spark, data_dir)),
        {hit: chunk for hit, (_, chunk) in hits.items()},
    )


def test_library_qa_extracts_spans_across_all_documents(spark, data_dir):
    hits = collect_rows(
        run_sql(data_dir, retrieval_sql.LIBRARY_SEARCH), *HIT_COLUMNS, "chunk"
    )
    assert_valid_spans(
        index_by_hit(answering.library_qa(spark, data_dir)),
        {hit[:-1]: hit[-1] for hit in hits},
    )


def test_generated_texts_are_read_from_storage(spark, data_dir):
    plan = (
        answering.generate_text(spark, data_dir)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "MapInArrow" not in plan and "parquet" in plan


def test_reports_fallback_encoder_when_sentence_model_is_missing(
    spark, data_dir, questions, report_texts
):
    texts = {("question", row["question_id"], 0): row["question"] for row in questions}
    for doc_id, text in report_texts.items():
        texts |= {
            ("chunk", doc_id, chunk_no): chunk
            for chunk_no, chunk in enumerate(brute_force.chunks(text))
        }
    actual = collect_rows(retrieval.embed_text_pretrained(spark, data_dir))
    assert len(actual) == len(texts)
    for *key, vector, encoder in actual:
        assert (
            np.array_equal(vector, brute_force.word_vector(texts[tuple(key)]))
            and encoder == "word-count stand-in"
        )


@pytest.fixture(scope="module")
def exchanges(data_dir):
    """Return (question, answer) pairs keyed and sorted by conversation and turn."""
    messages = {
        (row["conv_id"], row["turn"], row["role"]): row["text"]
        for row in read_records(data_dir, "chat_turns")
    }
    pairs = {
        (conv_id, turn): (text, messages.get((conv_id, turn + 1, "agent")))
        for (conv_id, turn, role), text in sorted(messages.items())
        if role == "user"
    }
    return {key: pair for key, pair in pairs.items() if None not in pair}


@pytest.fixture(scope="module")
def profile(data_dir):
    return collect_rows(run_sql(data_dir, profiling_sql.PROFILE_TEXT))[0][0]


def test_every_answer_is_narrated(spark, data_dir, exchanges):
    actual = collect_rows(
        chat.narrate_answers(spark, data_dir), "conv_id", "turn", "reply"
    )
    assert sorted(row[:2] for row in actual) == list(exchanges)
    assert all(
        reply.endswith(exchanges[conv_id, turn][1]) for conv_id, turn, reply in actual
    )


def test_chat_prompts_include_profile_and_logged_history(
    spark, data_dir, exchanges, profile
):
    histories = {
        row[:2]: row[2]
        for row in collect_rows(run_sql(data_dir, chat_sql.RUNNING_CONTEXT))
    }
    expected = [
        (
            *key,
            answer,
            brute_force.build_narration_prompt(
                question, profile + histories[key], answer
            ),
            None,
        )
        for key, (question, answer) in exchanges.items()
    ]
    assert_same_rows(
        chat.table_chat_job(spark, data_dir).filter("reply != ''").drop("reply"),
        expected,
    )


def test_feedback_prompts_include_generated_replies(
    spark, data_dir, exchanges, profile
):
    actual = sorted(collect_rows(chat.chat_feedback_job(spark, data_dir)))
    histories = defaultdict(str)
    assert [row[:2] for row in actual] == list(exchanges)
    for conv_id, turn, answer, history_chars, prompt, reply, error in actual:
        question, logged_answer = exchanges[conv_id, turn]
        assert (answer, history_chars, error) == (
            logged_answer,
            len(histories[conv_id]),
            None,
        )
        assert prompt == brute_force.build_narration_prompt(
            question, profile + histories[conv_id], answer
        )
        histories[conv_id] += answer + reply
