"""Compare the cell tree and the slot index with exhaustive search. All vectors and texts are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from tablelens.models.word_counts import WordCountEncoder
from tablelens.operators import cell_index, slot_index
from tablelens.operators.cell_index import CellTree, ProbeConfig
from tablelens.operators.neighbours import nearest
from tablelens.operators.retrieval import build_index, search_library
from tablelens.operators.slot_index import (
    Segment,
    build_slot_index,
    build_inverted_index,
    search_slot_index,
)
from tablelens.plans.indexing import extend_cell_index, search_cell_index
from tablelens.sources.stored import OutputFolder
from tablelens.workspace import materialize
from tests.compare import assert_same_rows, collect_rows
from tests.test_neighbours import BASE_SEARCH, brute_force_search, generate_vector_rows

SEARCH = replace(BASE_SEARCH, dimension=24)
HIT_COLUMNS = ("query", "hit_rank", "item", "distance")


def build(items_df, search, folder):
    tables = OutputFolder(items_df.sparkSession, str(folder))
    return CellTree.build(
        items_df, search, tables.table("nodes"), tables.table("vectors")
    )


@pytest.fixture(scope="module")
def topics(table, tmp_path_factory):
    """Return queries and items sampled around the same 60 cluster centers, and a cell tree over the items."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(60, 24))
    items, queries = (
        centers[rng.integers(60, size=n)] + rng.normal(0, 0.4, (n, 24))
        for n in (20_000, 600)
    )
    items_df = materialize(
        table("item long, embedding array<float>", enumerate(items.tolist()))
    )
    queries_df = table(
        "query long, embedding array<float>", enumerate(queries.tolist())
    )
    return (
        queries_df,
        items_df,
        build(items_df, SEARCH, tmp_path_factory.mktemp("tree")),
    )


def test_few_probes_reach_target_recall_on_held_out_queries(topics):
    queries_df, items_df, tree = topics
    probes = tree.tune(queries_df.filter("query < 200"), SEARCH)
    held_out_df = queries_df.filter("query >= 200")
    approx = set(
        collect_rows(tree.nearest(held_out_df, SEARCH, probes), "query", "item")
    )
    exact = set(collect_rows(nearest(held_out_df, items_df, SEARCH), "query", "item"))
    assert probes.cells <= tree.nodes.count() / 10
    assert len(approx) == len(exact) and len(approx & exact) >= 0.93 * len(exact)


def test_exact_search_matches_exhaustive_search_and_probes_few_cells(
    topics, monkeypatch
):
    def search_cells_spy(tree, probes_df, search):
        probe_counts.append(probes_df.count())
        return search_cells(tree, probes_df, search)

    (queries_df, items_df, tree), probe_counts, search_cells = (
        topics,
        [],
        CellTree._search_cells,
    )
    monkeypatch.setattr(CellTree, "_search_cells", search_cells_spy)
    assert_same_rows(
        tree.nearest(queries_df, SEARCH).select(*HIT_COLUMNS),
        nearest(queries_df, items_df, SEARCH).select(*HIT_COLUMNS),
    )
    assert sum(probe_counts) < 600 * tree.nodes.count() / 10


def test_tree_is_independent_of_input_partitioning(topics, tmp_path):
    _, items_df, tree = topics
    assert_same_rows(build(items_df.repartition(2), SEARCH, tmp_path).nodes, tree.nodes)


def test_search_is_exact_for_edge_case_and_duplicate_vectors_without_broadcast(
    table, tmp_path, no_broadcast
):
    queries = generate_vector_rows(40, 0)
    items = generate_vector_rows(300, 1)
    queries_df = table("query long, shelf long, embedding array<float>", queries)
    tree = build(
        table("item long, shelf long, embedding array<float>", items).drop("shelf"),
        BASE_SEARCH,
        tmp_path,
    )
    for probes in (None, ProbeConfig(99, 99)):
        assert_same_rows(
            collect_rows(tree.nearest(queries_df, BASE_SEARCH, probes), *HIT_COLUMNS),
            brute_force_search(queries, items, BASE_SEARCH),
        )


def test_incremental_indexing_is_idempotent_and_exact_after_interruption_and_rebuild(
    table, output, stop_at, monkeypatch
):
    def add_batch(name, rows):
        return extend_cell_index(
            table("item long, embedding array<float>", rows), None, SEARCH, output, name
        )

    def assert_matches_exact_search(index, rows):
        exact = nearest(
            queries_df, table("item long, embedding array<float>", rows), SEARCH
        )
        assert_same_rows(
            search_cell_index(index, queries_df, SEARCH).select(*HIT_COLUMNS),
            exact.select(*HIT_COLUMNS),
        )

    # Later vectors fall far outside the cell radii computed from the initial vectors.
    rng = np.random.default_rng(7)
    centers = rng.normal(size=(30, 24))
    initial_vectors = centers[rng.integers(30, size=1500)] + rng.normal(
        0, 0.05, (1500, 24)
    )
    rows = list(
        enumerate(np.vstack([initial_vectors, rng.normal(0, 0.4, (600, 24))]).tolist())
    )
    queries_df = table(
        "query long, embedding array<float>",
        enumerate(rng.normal(0, 0.4, (50, 24)).tolist()),
    )
    add_batch("unfit", [(-1, None)])
    add_batch("first", rows[:1500])
    with stop_at("vectors"):
        add_batch("second", rows[1500:1800])
    index = add_batch("second", rows[1500:1800])
    vectors = index.table(f"{index.read('index').first().build}/vectors")
    assert [vectors.read_batch(batch).count() for batch in vectors.batches()] == [
        1500,
        300,
    ]
    assert_matches_exact_search(index, rows[:1800])

    monkeypatch.setattr(cell_index, "MOST_GROWTH", 1.3)
    for name, batch_rows in [
        ("third", rows[1800:]),
        ("first", rows[:1500]),
        ("second", rows[1500:1800]),
    ] * 2:
        add_batch(name, batch_rows)
    vectors = index.table(f"{index.read('index').first().build}/vectors")
    assert [vectors.read_batch(batch).count() for batch in vectors.batches()] == [2100]
    assert_matches_exact_search(index, rows)


def words(seed, count):
    return " ".join(
        f"w{int(2000 ** exponent)}"
        for exponent in np.random.default_rng(seed).random(count)
    )


def test_slot_index_matches_exhaustive_search_including_ties(
    table, monkeypatch, no_broadcast
):
    texts = [
        words(seed, random.Random(seed).choice([1, 3, 40, 600])) for seed in range(300)
    ]
    documents_df = table(
        "doc_id long, text string",
        enumerate([*texts, None, "", "?!", "...", *[texts[5]] * 30]),
    )
    question_texts = [
        None,
        "",
        "unseen",
        texts[5],
        *(words(seed, 1 + seed % 9) for seed in range(1000, 1060)),
    ]
    questions_df = table("question_id long, question string", enumerate(question_texts))
    chunks_df = materialize(build_index(documents_df))
    monkeypatch.setattr(slot_index, "FEWEST_QUESTIONS", 40)
    expected = search_library(questions_df, chunks_df)
    actual = search_slot_index(
        questions_df, build_slot_index(chunks_df, 384, segment_chunks=49), documents_df
    )
    assert_same_rows(actual.select(expected.columns), expected, rel=0)


def test_slot_index_prunes_most_chunks_before_scoring():
    chunks = np.asarray(
        WordCountEncoder()([words(seed, 150) for seed in range(4000)]), float
    )
    questions = np.asarray(
        WordCountEncoder()([words(seed, 6) for seed in range(5000, 5100)]), float
    )
    segment = Segment(**build_inverted_index(chunks))
    candidate_counts = [
        len(segment.candidates(question, 5, np.inf)) for question in questions
    ]
    assert np.mean(candidate_counts) < len(chunks) / 10
