"""Test the corpus queries and pipeline on folders of synthetic, edge-case and empty tables."""

from functools import partial

import pytest

import corpus_pipeline
from tablelens.llm import queries
from tablelens.sources.stored import OutputFolder
from tests.compare import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    collect_concurrently,
)
from tests.llm.test_queries import QUERIES
from tests.samples import write_tables

# The queries that don't return one row per document.
RESHAPING_QUERIES = (
    corpus_pipeline.run,
    queries.source_mixture,
    queries.warc_round_trip,
)


@pytest.fixture
def folder_of(tmp_path_factory, given_tables):
    def write_corpus(documents, labels=()):
        tables = {
            "documents": dict(
                zip(("doc_id", "text", "lang", "source", "n_chars"), zip(*documents))
            ),
            "labels": dict(zip(("doc_id", "quality", "toxic"), zip(*labels))),
            "benchmark": None,
            "pages": None,
        }
        return write_tables(tmp_path_factory.mktemp("corpus"), given_tables, tables)

    return write_corpus


@pytest.mark.parametrize("documents", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_all_queries_handle_edge_case_and_empty_tables(spark, folder_of, documents):
    folder = folder_of(documents)
    all_queries = [*QUERIES, queries.minhash_components]
    results = collect_concurrently(
        spark,
        **{query.__name__: partial(query, spark, folder) for query in all_queries},
    )
    for query in all_queries:
        assert len(results[query.__name__]) == len(documents) or (
            documents and query in RESHAPING_QUERIES
        )


def test_boilerplate_documents_pass_base_checks_but_are_rejected(spark, folder_of):
    body_word_counts = [3] * 8 + [80]
    documents = [
        document(n, f"{generate_text('footer', 60)}\n{generate_text(n, count)}")
        for n, count in enumerate(body_word_counts)
    ]
    quality_df = queries.line_frequency_quality(spark, folder_of(documents))
    actual = collect_rows(quality_df, "base_failed", "kept", "remaining_words")
    assert sorted(actual) == [(False, count == 80, count) for count in body_word_counts]


def test_held_out_labels_do_not_affect_scores(spark, folder_of):
    documents = [document(n, generate_text(n, 30 + 60 * (n % 2))) for n in range(60)]

    def compute_scores(flipped_ids):
        labels = [(n, (n + (n in flipped_ids)) % 2, 0) for n in range(60)]
        return sorted(
            collect_rows(queries.quality_scores(spark, folder_of(documents, labels)))
        )

    baseline = compute_scores(())
    assert (
        compute_scores({doc_id for doc_id, held_out, *_ in baseline if held_out})
        == baseline
    )


def test_resumed_pipeline_skips_completed_stages(spark, folder_of, output, stop_at):
    folder = folder_of([document(n, generate_text(n, 60)) for n in range(40)])
    with stop_at("source_mixing"):
        corpus_pipeline.run(spark, folder, output)
    assert not corpus_pipeline.run(spark, folder, output).isEmpty()
    assert {
        len(OutputFolder(spark, output).table(name).batches())
        for name, _ in corpus_pipeline.STAGES
    } == {1}
