"""Tests for PDF parsing, chunking, vector tables and question answering. All documents, valid or not, are synthetic."""

import os
import signal
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from tablelens.models.interfaces import SamplingParams, AnswerSpan
from tablelens.models.standins import EchoLanguageModel, OverlapReader
from tablelens.operators.embedding import Encoder, embed, embed_distinct
from tablelens.operators.generation import (
    extract_answers,
    generate_answers,
    generate_text,
    truncate_tokens,
)
from tablelens.operators.retrieval import chunk_text, retrieve_from_documents
from tablelens.plans.indexing import (
    append_vectors,
    read_current_chunks,
    index_documents,
    upsert_documents,
)
from tablelens.plans.question_answering import answer_from_pdfs, complete_prompts
from tablelens.plans.resumable import append_missing_rows
from tablelens.sources.pdf import extract_text, scan_pdfs
from tablelens.sources.stored import StoredTable
from tests import brute_force
from tests.compare import assert_same_rows, collect_rows
from tests.samples import pdf

DOCUMENTS_SCHEMA = "doc_id long, text string"


def extract_page_texts(table, content):
    [(num_pages, text)] = collect_rows(
        extract_text(table("content binary", [(content,)])), "pages", "text"
    )
    return text.removesuffix("\f").split("\f", num_pages - 1)


@pytest.mark.parametrize("compress", [False, True])
def test_extract_text_follows_page_tree_order_and_decodes_escapes(table, compress):
    first_page = rb"BT (a \(b\) (c) \\) Tj T* (caf\351 \200\1015\n) Tj () Tj (endstream endobj) ' ET"
    last_page = (
        b"/P << /Alt (not shown) >> BDC [(ker) -20 (ning)] TJ (split\\\n line) Tj"
    )
    pages = extract_page_texts(
        table, pdf(first_page, b"0 0 9 9 re f", last_page, compress=compress)
    )
    assert pages == [
        "a (b) (c) \\\ncafé €A5\n\n\nendstream endobj\n",
        "",
        "kerning\nsplit line\n",
    ]


def test_extract_text_handles_long_pages_deep_nesting_and_all_byte_values(table):
    nested_parens = "(" * 3000 + ")" * 3000
    all_bytes = bytes(range(256))
    expected_by_stream = {
        b"(line) Tj " * 50_000: "line\n" * 50_000,
        b"(%s) Tj" % (rb"a\(" * 50_000): "a(" * 50_000 + "\n",
        b") (%s) Tj (never closed (x) Tj"
        % nested_parens.encode(): f"{nested_parens}\n",
        rb"[(\1)(2) 5 (\))] TJ (3) Tj (\\) Tj": "\x012)\n3\n\\\n",
        b"(%s) Tj"
        % b"".join(b"\\%o" % byte for byte in all_bytes): all_bytes.decode(
            "cp1252", "replace"
        )
        + "\n",
    }
    assert extract_page_texts(table, pdf(*expected_by_stream)) == list(
        expected_by_stream.values()
    )


def test_scan_pdfs_reports_unreadable_files_and_skips_non_pdfs(spark, tmp_path):
    valid_pdf = pdf(b"(hello) Tj", b"")
    unreadable = {
        "é 100%/empty #1.pdf": b"",
        "html.pdf": b"<html>%%EOF",
        "cut.pdf": valid_pdf[:-7],
        "broken stream.pdf": valid_pdf.replace(
            b">>\nstream", b"/Filter /FlateDecode >>\nstream"
        ),
        "loop.pdf": valid_pdf.replace(b"[10 0 R", b"[2 0 R"),
        "lost page.pdf": valid_pdf.replace(b"[10 0 R", b"[99 0 R"),
        "encrypted.pdf": valid_pdf.replace(b"/Root", b"/Encrypt 5 0 R /Root"),
    }
    (tmp_path / "é 100%").mkdir()
    for name, content in (
        unreadable
        | {"é 100%/a+b.PDF": valid_pdf, "note.pdf.txt": valid_pdf, "blank.txt": b""}
    ).items():
        (tmp_path / name).write_bytes(content)

    scanned_df = scan_pdfs(spark, str(tmp_path)).selectExpr(
        "source_file", "readable", "pages", "text", "error IS NULL"
    )
    expected = [(name, False, None, None, False) for name in unreadable]
    assert_same_rows(
        scanned_df, [*expected, ("é 100%/a+b.PDF", True, 2, "hello\n\f\f", True)]
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text(max_size=40), min_size=20, max_size=20),
    st.integers(1, 9),
)
def test_chunk_text_splits_into_consecutive_code_point_ranges(table, texts, size):
    expected = [
        (key, *chunk)
        for key, text in enumerate(texts)
        for chunk in enumerate(brute_force.chunks(text, size))
    ]
    assert_same_rows(
        chunk_text(table(DOCUMENTS_SCHEMA, enumerate(texts)), size), expected
    )


def test_embed_matches_reference_word_vectors(table):
    texts = [
        "Red fox, RED!",
        "red_red-fox",
        "",
        "?!",
        "Ünï 岚砜 ½ ٣ e\N{COMBINING ACUTE ACCENT}x",
        "Red fox, RED!",
    ]
    embeddings = dict(
        collect_rows(
            embed(
                table(DOCUMENTS_SCHEMA, enumerate([*texts, None])).coalesce(1), "text"
            ),
            "text",
            "embedding",
        )
    )
    assert embeddings == {
        text: brute_force.word_vector(text).tolist() for text in texts
    } | {None: None}
    assert (
        embeddings["Red fox, RED!"] == embeddings["red_red-fox"]
        and embeddings[""] == embeddings["?!"]
    )


def test_duplicate_texts_across_partitions_are_encoded_once(table):
    random_encoder = Encoder(
        lambda: lambda texts: np.random.default_rng().random((len(texts), 4)),
        dimension=4,
    )
    df = table(DOCUMENTS_SCHEMA, enumerate(["one", "two", "", None] * 6)).repartition(3)
    actual = collect_rows(embed_distinct(df, "text", random_encoder))
    assert sorted(doc_id for doc_id, _, _ in actual) == list(range(24))
    assert all((text is None) == (vector is None) for _, text, vector in actual)
    assert (
        len({(text, str(vector)) for _, text, vector in actual})
        == len({str(row[2]) for row in actual})
        == 4
    )


def test_retrieval_without_broadcast_embeds_only_queried_documents(table, no_broadcast):
    def load_encoder():
        from tablelens.models.word_counts import WordCountEncoder

        return lambda texts: (
            WordCountEncoder()(texts) if "unasked" not in texts else None
        )

    texts = {
        1: " ".join(f"word{i % 23}" for i in range(300)),
        2: "short",
        3: "unasked",
        4: None,
    }
    question_rows = [
        (i, doc_id, f"word{i}") for i, doc_id in enumerate([1] * 20 + [2, 4, 9, None])
    ]
    questions_df = table(
        "question_id long, doc_id long, question string", question_rows
    )
    hits_df = retrieve_from_documents(
        questions_df,
        table(DOCUMENTS_SCHEMA, texts.items()),
        Encoder(load_encoder),
        size=50,
    )
    expected = [
        (question_id, rank, *hit)
        for question_id, doc_id, question in question_rows
        for rank, hit in enumerate(
            brute_force.find_nearest_chunks(question, texts.get(doc_id), size=50), 1
        )
    ]
    assert_same_rows(
        collect_rows(
            hits_df, "question_id", "hit_rank", "distance", "chunk_no", "chunk"
        ),
        expected,
    )


def test_index_rejects_vectors_with_mismatched_dimension(spark, table, output):
    def load_encoder():
        return lambda texts: np.ones((len(texts), 2))

    documents_df = table(DOCUMENTS_SCHEMA, [(1, "text")])
    with pytest.raises(Exception, match="vectors of dimension 384"):
        index_documents(documents_df, output, "a", Encoder(load_encoder))
    for _ in range(2):
        index = index_documents(
            documents_df, output, "a", Encoder(load_encoder, dimension=2)
        )
    with pytest.raises(ValueError, match="holds vectors of dimension 2"):
        index_documents(documents_df, output, "b")
    assert collect_rows(index.read()) == [(1, 0, "text", [1.0, 1.0])]


def test_batch_interrupted_between_table_writes_resumes_without_duplicates(
    table, output, stop_at
):
    vectors_df = table(
        "vec_id long, embedding array<float>", [(1, [0.0, 0.0]), (2, [1.0])]
    )
    with stop_at("quarantine"):
        append_vectors(vectors_df, output, "first", dimension=2)
    tables = append_vectors(vectors_df, output, "first", dimension=2)
    assert collect_rows(tables.read("vectors")) == [(1, [0.0, 0.0])]
    assert collect_rows(tables.read("quarantine")) == [(2, [1.0], "wrong_dimension")]


def test_upsert_removes_replaced_chunks_and_ignores_stale_uploads(
    table, output, stop_at
):
    def upsert(*uploads):
        index = upsert_documents(
            table("doc_id long, path string, uploaded_at long, text string", uploads),
            output,
        )
        return sorted(
            collect_rows(read_current_chunks(index), "path", "doc_id", "chunk_no")
        )

    initial_chunks = upsert((1, "a", 5, "x" * 1500), (2, "b", 5, "y"))
    assert initial_chunks == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
    with stop_at("output"):
        upsert((3, "a", 5, "shorter"))
    assert upsert() == initial_chunks
    assert upsert((3, "a", 5, "shorter"), (4, "b", 6, "")) == [("a", 3, 0)]
    assert upsert(
        (1, "a", 5, "x" * 1500), (5, "b", 1, "older"), (3, "a", 5, "shorter")
    ) == [("a", 3, 0)]


def test_reader_errors_are_isolated_per_row(table):
    def load_reader():
        spans = {
            "fine": AnswerSpan(1, 3, 0.5),
            "too long": AnswerSpan(0, 9, 0.5),
            "too sure": AnswerSpan(0, 1, 2.0),
        }
        return lambda questions, chunks: [spans[question] for question in questions]

    hits_df = table(
        "question string, chunk string",
        [
            (question, "😀abc")
            for question in ("fine", "unknown", "too long", "too sure", "fine")
        ],
    )
    actual = collect_rows(
        extract_answers(hits_df.coalesce(1), load_reader),
        "answer",
        "span_start",
        "span_end",
        "score",
        "error",
    )
    assert actual[0] == actual[4] == ("ab", 1, 3, 0.5, None)
    assert actual[1] == (None, None, None, None, "KeyError: 'unknown'")
    assert all(row[:4] == (None,) * 4 and "span" in row[4] for row in actual[2:4])


def test_model_load_error_fails_job(table):
    with pytest.raises(Exception, match="division by zero"):
        extract_answers(
            table("question string, chunk string", [("q", "c")]), lambda: 1 / 0
        ).collect()


def test_end_of_text_marker_is_single_token(table):
    result_df = truncate_tokens(
        table("text string", [("Hello<|endoftext|> a",), ("",), (None,)]),
        "text",
        limit=2,
    )
    assert collect_rows(result_df.drop("text")) == [
        (3, [15496, 50256], True),
        (0, [], False),
        (None, None, None),
    ]


def test_truncate_tokens_tokenizes_once_and_uses_native_size_and_slice(table, capsys):
    truncate_tokens(table("text string", [("a b c",)]), "text", limit=2).explain()
    plan = capsys.readouterr().out
    assert "size(" in plan and "slice(" in plan and plan.count("tokenize(") == 1


def test_prompt_is_truncated_to_reserve_answer_tokens(table):
    def load_model():
        def generate(requests):
            assert all(
                len(req.prompt) <= 974 and req.max_new_tokens == 50 and not req.sampling
                for req in requests
            )
            return [[15496] * (1 if len(req.prompt) == 974 else 51) for req in requests]

        return generate

    actual = collect_rows(
        generate_answers(
            table("question string, chunk string", [("why " * 2000, "c"), ("q", "c")]),
            load_model,
        )
    )
    assert actual[0] == (True, 974, "Hello", 1, None)
    assert actual[1][2:4] == (None, None) and "more tokens" in actual[1][4]


def test_sampling_is_deterministic_per_seed_and_key(table):
    prompts_df = table(
        "id long, prompt string",
        [(key, "one two three four five") for key in range(20)] + [(99, "long " * 300)],
    )

    def generate_by_id(df, **options):
        return dict(
            collect_rows(
                generate_text(df, "prompt", "id", EchoLanguageModel, **options),
                "id",
                "text",
            )
        )

    sampled = generate_by_id(prompts_df)
    assert (
        sampled
        == generate_by_id(prompts_df.repartition(3))
        != generate_by_id(prompts_df, seed=1)
    )
    assert len(set(sampled.values())) > 10 and sampled[99] == "long " * 300
    greedy = generate_by_id(
        prompts_df, sampling=SamplingParams(top_k=1), total_tokens=6
    )
    assert set(greedy.values()) == {"one two three four fiveone", "long " * 300}


def test_completions_are_unchanged_after_worker_crashes(table, output):
    def load_model():
        def generate(requests):
            if TaskContext.get().attemptNumber() == 0:
                os.kill(os.getpid(), signal.SIGKILL)
            return EchoLanguageModel()(requests)

        return generate

    prompts_df = table(
        "id long, prompt string", [(key, "one two three") for key in range(50)]
    )
    stored_df = complete_prompts(prompts_df, "prompt", "id", output, load_model).read()
    assert_same_rows(
        stored_df, generate_text(prompts_df, "prompt", "id", EchoLanguageModel)
    )


def test_committed_rows_are_not_recomputed_after_interruption(spark, output, stop_at):
    results_table = StoredTable(spark, output)
    input_df = spark.range(100)
    with stop_at("output", skip=2):
        append_missing_rows(
            results_table,
            input_df,
            ["id"],
            lambda df: df.selectExpr("id", "'before' AS run"),
            rows_per_commit=25,
        )
    append_missing_rows(
        results_table,
        input_df,
        ["id"],
        lambda df: df.selectExpr("id", "'after' AS run"),
        rows_per_commit=25,
    )
    actual = collect_rows(results_table.read())
    assert sorted(key for key, _ in actual) == list(range(100))
    assert {run for _, run in actual} == {"before", "after"}


def test_rerun_indexes_new_pdfs_and_processes_only_unanswered_questions(
    table, tmp_path, output, stop_at
):
    input_dir = tmp_path / "uploads"
    input_dir.mkdir()
    (input_dir / "a.pdf").write_bytes(pdf(b"(Cats purr. Foxes are red.) Tj"))
    (input_dir / "empty.pdf").write_bytes(b"")
    questions_df = table(
        "question_id long, doc_id string, question string",
        [(1, "a.pdf", "Red foxes?"), (2, "b.pdf", "What?")],
    )
    run_job = partial(answer_from_pdfs, str(input_dir), questions_df, output)

    with stop_at("vectors"):
        run_job(partial(extract_answers, reader=OverlapReader))
    tables = run_job(partial(extract_answers, reader=OverlapReader))
    assert collect_rows(tables.read("unanswered"), "question_id") == [(2,)]

    (input_dir / "b.pdf").write_bytes(pdf())
    extract_prefix = partial(
        extract_answers,
        reader=lambda: lambda questions, chunks: [AnswerSpan(0, 3, 1.0)]
        * len(questions),
    )
    run_job(extract_prefix, extractor=lambda: lambda content: ["own extractor"])
    assert_same_rows(
        tables.read("answers").select("question_id", "answer"),
        [(1, "Foxes are red."), (2, "own")],
    )
    assert collect_rows(tables.read("unreadable"), "doc_id") == [("empty.pdf",)]
    assert tables.read("vectors").count() == 2 and tables.read("unanswered").isEmpty()


def test_pdf_with_padding_after_eof_marker_is_readable(spark, tmp_path):
    (tmp_path / "padded.pdf").write_bytes(pdf(b"(Fox) Tj") + b"\n" * 5000)
    assert collect_rows(scan_pdfs(spark, str(tmp_path)), "text") == [("Fox\n\f",)]


def test_failed_rows_are_retried_only_when_retry_failed_is_set(spark, output):
    def make_transform(attempt):
        return lambda df: df.selectExpr(
            "id",
            f"if(id = {attempt}, 'failed', NULL) AS error",
            f"{attempt} AS attempt",
        )

    results_table = StoredTable(spark, output)
    for attempt in (1, 2, 3):
        append_missing_rows(
            results_table,
            spark.range(2),
            ["id"],
            make_transform(attempt),
            retry_failed=attempt == 3,
        )
    assert_same_rows(results_table.read(), [(0, None, 1), (1, None, 3)])
