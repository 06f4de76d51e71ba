"""Test MinHash near-duplicate detection against brute-force Jaccard comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.llm import minhash, signature_join
from tablelens.llm.minhash import SimilarityConfig, near_duplicate_components
from tablelens.llm.queries import minhash_components
from tablelens.llm.signature_join import (
    candidate_pair_tiles,
    prefix_postings,
    skip_merge,
)
from tablelens.workspace import materialize
from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    read_records,
    collect_rows,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def brute_force_components(documents, width=2, percent=80):
    """Compute the expected ``RESULT_COLUMNS`` values for rows that start with an id and a text."""
    tokenized_texts = [
        (text or "").encode().lower().split() for _, text, *_ in documents
    ]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width, 0) + 1)
        }
        - {()}
        for words in tokenized_texts
    ]
    components = [{node} for node in range(len(shingle_sets))]
    for left, right in combinations(range(len(shingle_sets)), 2):
        sizes = len(shingle_sets[left]), len(shingle_sets[right])
        if (
            right not in components[left]
            and 100 * min(sizes) >= percent * max(sizes) > 0
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if 100 * overlap >= percent * (sum(sizes) - overlap):
                for node in (merged := components[left] | components[right]):
                    components[node] = merged
    component_ids = [
        min({documents[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id, row[0] == component_id)
        for row, shingles, component_id in zip(documents, shingle_sets, component_ids)
    ]


def mutate_text(text, seed, n_changes):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_changes):
        words[position] = generate_text(rng.random(), 1)
    return " ".join(words)


def get_candidate_pairs(tiles_df):
    """Pair each ``offered`` (build-side) node with each ``asks`` (probe-side) node in the same tile."""
    offered_df = tiles_df.filter("offered").selectExpr("tile", "node AS other")
    return collect_rows(
        offered_df.join(tiles_df.filter("asks"), "tile"), "other", "node"
    )


@pytest.fixture(scope="module")
def corpus():
    texts = [
        mutate_text(generate_text("hot", 120), seed, seed % 16) for seed in range(150)
    ]
    texts += [
        mutate_text(generate_text(seed // 3, 60), seed, seed % 5) for seed in range(90)
    ]
    # A transitive chain whose ends don't overlap, and texts that share a long passage but aren't near-duplicates.
    texts += [
        " ".join(generate_text("chain", 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed + 1000, 20)}"
        for seed in range(60)
    ]
    # Pairs with a bigram Jaccard similarity of exactly 80% and just below it.
    texts += [
        generate_text("edge", 81),
        generate_text("edge", 101),
        generate_text("miss", 80),
        generate_text("miss", 101),
    ]
    texts += ["WORD", "a b a b", "b A b", generate_text("long", 39_000)] + [
        generate_text("copies", 30)
    ] * 50
    ids = random.Random(0).sample(range(len(texts)), len(texts))
    return [*map(document, ids, texts), *EDGE_CASE_DOCUMENTS]


def test_components_match_brute_force(table, corpus):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("node", "digest", "root", "tokens", "kept", "sketch", "tile")
    }
    components_df = near_duplicate_components(
        table(DOCUMENT_SCHEMA, corpus).withColumns(conflicting_columns)
    )
    assert_same_rows(
        collect_rows(components_df, *RESULT_COLUMNS),
        brute_force_components(corpus, width=5),
    )


def test_splitting_posting_lists_and_tiles_preserves_components(
    table, corpus, no_broadcast
):
    components_df = near_duplicate_components(
        table(DOCUMENT_SCHEMA, corpus),
        BIGRAM_SIMILARITY,
        crowded=8,
        piece_nodes=16,
        tile_nodes=20,
    )
    assert_same_rows(
        collect_rows(components_df, *RESULT_COLUMNS), brute_force_components(corpus)
    )


def test_large_near_duplicate_cluster_needs_few_candidate_pairs(table, monkeypatch):
    pair_counts = []
    original_confirm = minhash._confirm

    def spy_confirm(tiles_df, *args, **kwargs):
        tiles_df = materialize(tiles_df)
        pair_counts.append(len(get_candidate_pairs(tiles_df)))
        return original_confirm(tiles_df, *args, **kwargs)

    monkeypatch.setattr(minhash, "_confirm", spy_confirm)
    near_duplicates = [
        document(seed, mutate_text(generate_text("hot", 200), seed, 3))
        for seed in range(2000)
    ]
    components_df = near_duplicate_components(
        table(DOCUMENT_SCHEMA, near_duplicates), BIGRAM_SIMILARITY
    )
    assert set(collect_rows(components_df, "component_id")) == {(0,)}
    assert sum(pair_counts) < 5 * len(near_duplicates)


def test_size_filter_prunes_pairs_before_verification(table, monkeypatch):
    pairs, original_confirm = [], minhash._confirm

    def spy_confirm(tiles_df, *args, **kwargs):
        tiles_df = materialize(tiles_df)
        pairs.extend(get_candidate_pairs(tiles_df))
        return original_confirm(tiles_df, *args, **kwargs)

    monkeypatch.setattr(minhash, "_confirm", spy_confirm)
    # Twenty texts with an excerpt of 79% each, and one with an excerpt of exactly 80%.
    texts = [
        generate_text(seed, n_words) for seed in range(20) for n_words in (80, 101)
    ] + [generate_text("edge", 81), generate_text("edge", 101)]
    documents = [document(doc_id, text) for doc_id, text in enumerate(texts)]
    documents += [
        documents[0],
        document(1, generate_text("same id", 50)),
        document(None, texts[-1]),
        document(50, None),
    ]
    components_df = near_duplicate_components(
        table(DOCUMENT_SCHEMA, documents), BIGRAM_SIMILARITY
    )
    assert_same_rows(
        collect_rows(components_df, *RESULT_COLUMNS), brute_force_components(documents)
    )
    assert len(pairs) == 1


def test_empty_input_returns_no_rows(table):
    assert collect_rows(near_duplicate_components(table(DOCUMENT_SCHEMA, []))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")
    ]
    assert_same_rows(
        minhash_components(spark, data_dir), brute_force_components(documents)
    )


def test_candidates_include_every_pair_meeting_match_threshold(table):
    rng = random.Random(2)
    tokens = [
        [10 * position + rng.choice([0, 0, 0, 1, 2, 3]) for position in range(12)]
        for _ in range(200)
    ]
    signatures_df = table(
        "node long, tokens array<long>", enumerate(tokens)
    ).withColumn("n_shingles", F.lit(1))
    postings_df = prefix_postings(signatures_df, matches=8, hits=3).withColumn(
        "group", F.expr("(0 AS order, node AS root)")
    )
    expected = {
        (left, right)
        for left, right in combinations(range(200), 2)
        if len({*tokens[left]} & {*tokens[right]}) >= 8
    }
    for tile_nodes in (30, 1):
        candidates = get_candidate_pairs(
            materialize(
                candidate_pair_tiles(
                    postings_df, hits=3, piece_nodes=16, tile_nodes=tile_nodes
                )
            )
        )
        assert expected and expected <= set(candidates)
    assert len(set(candidates)) == len(candidates) < 200 * 199 / 4


def test_prefix_postings_select_rarest_shared_tokens_without_collect_list(
    table, monkeypatch
):
    tokens = [[1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 6, 4], [1, 7, 8, 9], [], None]
    signatures_df = table(
        "node long, tokens array<long>", enumerate(tokens)
    ).withColumn("n_shingles", F.lit(1))
    monkeypatch.setattr(signature_join, "materialize", lambda df: df)
    postings_df = prefix_postings(signatures_df, matches=3, hits=1)

    assert "collect_list" not in get_physical_plan(postings_df)
    expected = [
        (0, 3, 2, np.log(48)),
        (0, 4, 2, np.log(48)),
        (1, 3, 2, np.log(24)),
        (2, 4, 2, np.log(24)),
    ]
    assert_same_rows(
        collect_rows(postings_df, "node", "token", "length", "centrality"), expected
    )


def test_size_filter_keeps_similar_size_pairs_in_short_and_long_posting_lists(table):
    rng = random.Random(3)
    tokens = [
        {10 * position + rng.choice([0, 0, 0, 1, 1, 2]) for position in range(12)}
        for _ in range(60)
    ]
    sizes = [rng.choice([1, 63, 64, 80, 100, 125, 126, 4000]) for _ in tokens]
    signatures_df = table(
        "node long, tokens array<long>, n_shingles long",
        zip(range(60), map(list, tokens), sizes),
    )
    postings_df = prefix_postings(signatures_df, matches=6, hits=2).withColumn(
        "group", F.expr("(0 AS order, node AS root)")
    )
    similar_size_pairs = [
        pair
        for pair in combinations(range(60), 2)
        if 0.8 <= sizes[pair[0]] / sizes[pair[1]] <= 1.25
    ]
    expected = {
        (left, right)
        for left, right in similar_size_pairs
        if len(tokens[left] & tokens[right]) >= 6
    }
    candidates = get_candidate_pairs(
        materialize(
            candidate_pair_tiles(
                postings_df, hits=2, piece_nodes=20, tile_nodes=1, percent=80
            )
        )
    )
    assert expected and expected <= set(candidates)


@given(st.lists(st.sets(st.integers(0, 15)), max_size=8), st.integers(1, 5))
def test_skip_merge_matches_naive_counting(posting_lists, min_hits):
    counts = Counter(node for postings in posting_lists for node in postings)
    actual = skip_merge(
        [np.array(sorted(postings), np.int64) for postings in posting_lists], min_hits
    )
    assert actual.tolist() == sorted(
        node for node, count in counts.items() if count >= min_hits
    )


def test_collisions_are_binomial_as_match_threshold_assumes():
    def count_collisions(seed):
        words = generate_text(seed, 101).encode().split()
        left, right = (
            BIGRAM_SIMILARITY.signature(BIGRAM_SIMILARITY.shingles(b" ".join(part)))
            for part in (words[:91], words[10:])
        )
        return np.count_nonzero(left == right)

    counts = np.array([count_collisions(seed) for seed in range(3000)])
    assert counts.mean() == pytest.approx(64 * 0.8, rel=0.01)
    assert counts.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.1)
    assert counts.min() >= BIGRAM_SIMILARITY.matches == 34


def test_deduplicate_keeps_full_row_with_smallest_id(table):
    text = generate_text("copied", 200)
    expected_rows = [
        document(1, text),
        document(4, generate_text("other", 200)),
        *EDGE_CASE_DOCUMENTS,
    ]
    documents_df = table(
        DOCUMENT_SCHEMA,
        [*expected_rows, document(2, text.upper()), document(3, f"{text} and more")],
    )
    deduplicated_df = minhash.deduplicate_documents(
        documents_df.withColumn("kept", F.lit("mine"))
    )
    assert_same_rows(deduplicated_df, [(*row, "mine") for row in expected_rows])
