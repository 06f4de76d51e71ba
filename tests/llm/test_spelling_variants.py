"""Test spelling variant detection against a brute-force search that enumerates every edit. All words are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablelens.llm.fm_index import WordIndex
from tablelens.llm.spelling_variants import (
    _build_probes,
    group_spelling_variants,
    normalize_spelling,
    word_occurrences,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, document
from tests.llm.plain_spelling import find_similar_words, group_variants


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.text("ab\0😀", min_size=1, max_size=5), min_size=1, max_size=60, unique=True
    )
)
def test_index_finds_each_similar_pair_exactly_once(words):
    spans = [
        (word_id, start, end)
        for word_id, word in enumerate(words)
        for start, end in ((0, len(word) // 2), (len(word) // 2, len(word)))
        if start < end
    ]
    pairs = (
        pair
        for arrays in WordIndex(words).near_pairs(*np.array(spans).T)
        for pair in zip(*arrays)
    )
    actual = sorted(tuple(sorted((words[left], words[right]))) for left, right in pairs)
    expected = [
        (word, other)
        for word in words
        for other in find_similar_words(word, set(words), "ab\0😀")
        if word < other
    ]
    assert actual == sorted(expected)


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(1)

    def random_string(alphabet, min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    words = [random_string("abé", 3, 8) for _ in range(1500)]
    words += ["international" + random_string("abcd", 2, 6) for _ in range(500)]
    words += [random_string("abcd", 2, 6) + "ologically" for _ in range(500)]
    variant_chain = {"z" * length: 3 * 2 ** (length - 5) for length in range(5, 14)}
    long_words = {"xy" * 300: 9, "xy" * 150 + "y" + "xy" * 149: 3, "q" * 2000: 3}
    return (
        {word: rng.choice([1, 3, 3, 4, 6, 6, 12, 30]) for word in words}
        | variant_chain
        | long_words
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_letters": 2000, "key_words": 25}],
    ids=["one shard", "crowded keys"],
)
def test_variant_groups_match_brute_force(table, counts, sizes, no_broadcast):
    rows = [(word,) for word in Counter(counts).elements()] + [(None,), ("",)] * 3
    occurrences = table("word string", rows).withColumns(
        {name: F.lit("mine") for name in ("n", "key", "root")}
    )
    assert_same_rows(
        group_spelling_variants(occurrences, **sizes), group_variants(counts)
    )


def test_probes_per_key_stay_within_limit(table, counts):
    probes = _build_probes(table("word string, n long", counts.items()), key_words=25)
    assert max(size for _, size in collect_rows(probes.groupBy("key").count())) <= 25


def test_tokenizes_latin_words_and_lowercases_only_ascii(table):
    texts = [None, "", "12 ?", "ÉCOLE d'Été×2\nnaïveŒuf", "word " * 50_000]
    occurrences = word_occurrences(
        table(DOCUMENT_SCHEMA, [document(None, text) for text in texts] * 2)
    )
    counts_per_copy = {
        "École": 1,
        "d": 1,
        "Été×": 1,
        "naïve": 1,
        "uf": 1,
        "word": 50_000,
    }
    assert dict(collect_rows(occurrences.groupBy("word").count())) == {
        word: 2 * n for word, n in counts_per_copy.items()
    }


def test_empty_input_returns_no_rows(table):
    assert (
        collect_rows(
            group_spelling_variants(word_occurrences(table(DOCUMENT_SCHEMA, [])))
        )
        == []
    )


def test_rejects_form_ratio_that_allows_cycles(table):
    with pytest.raises(ValueError, match="more frequent"):
        group_spelling_variants(table("word string", []), form_ratio=1)


def test_normalization_replaces_whole_words_and_preserves_case(table):
    rules = [
        ("recive", "receive"),
        ("recive", "recipe"),
        ("cafés", "cafes"),
        ("so", "so"),
        (None, "x"),
        ("a", None),
    ]
    expected_by_text = {
        "Recive, RECIVE\n😀recive2 recives so": "Receive, RECEIVE\n😀receive2 recives so",
        "Cafés; " * 20_000: "Cafes; " * 20_000,
    }
    rows = [
        document(doc_id, text) for text in expected_by_text for doc_id in (1, 1, None)
    ] + EDGE_CASE_DOCUMENTS
    documents = table(DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "'mine' AS word", "'mine' AS digest"
    )
    groups = table("word string, root string", rules)
    expected = [
        (doc_id, expected_by_text.get(text, text), *rest, "mine", "mine")
        for doc_id, text, *rest in rows
    ]
    assert_same_rows(normalize_spelling(documents, groups), expected)
    assert normalize_spelling(documents.limit(0), groups).isEmpty()
