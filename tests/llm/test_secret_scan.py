import re

import pytest
from hypothesis import given, strategies

from tablelens.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    scan_secrets,
)
from tablelens.llm.trigrams import (
    MATCH_ALL,
    build_trigram_postings,
    build_trigram_query,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    collect_concurrently,
)

# All of these credentials are fake test data.
TEXTS = [
    "😀 é API_Key' : \""
    + "0f" * 10
    + '" and apikey='
    + "x" * 12
    + " but passwd="
    + "x" * 11,
    "token: secret: " + "y" * 20,
    "AKIA" + "Q" * 14 + " AKIA" + "Q" * 13 + " akia" + "Q" * 16,
    "a" * 16 + "\n" + "b" * 15,
    "-----BEGIN MADE UP PRIVATE KEY----- ghp_"
    + "z" * 36
    + " xoxb-"
    + "z" * 10
    + " AIza"
    + "z" * 35,
    "İ ftp://nobody:nothing@example.test " + ".".join(["eyJ" + "z" * 8] * 3),
    "a token and a password, but nothing assigned",
    ("c" * 16 + " ") * 5000,
]
ROWS = [
    *(document(doc_id, text) for doc_id, text in enumerate(TEXTS)),
    document(None, TEXTS[0]),
    *EDGE_CASE_DOCUMENTS,
]


def reference_scan(text, rules):
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    ]
    return [
        {"kind": rules[rule_index].kind, "start": start, "end": end}
        for start, rule_index, end in sorted(spans)
    ]


def matches_query(query, text):
    term_matches = (
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


@pytest.fixture(scope="module")
def results(spark, table):
    documents = table(DOCUMENT_SCHEMA, ROWS)
    return collect_concurrently(
        spark,
        usual=lambda: scan_secrets(documents),
        full_index=lambda: scan_secrets(
            documents, postings=build_trigram_postings(documents)
        ),
        no_postings=lambda: scan_secrets(
            documents, postings=build_trigram_postings(documents).limit(0)
        ),
        no_trigrams=lambda: scan_secrets(documents, BASE_RULES[2:]),
    )


@pytest.mark.parametrize("name", ["usual", "full_index"])
def test_indexed_scan_matches_reference_scan(results, name):
    actual = [(row["doc_id"], row["secrets"]) for row in results[name]]
    assert_same_rows(
        actual,
        [(doc_id, reference_scan(text, DEFAULT_RULES)) for doc_id, text, *_ in ROWS],
    )
    assert {span["kind"] for _, spans in actual for span in spans} == {
        rule.kind for rule in DEFAULT_RULES
    }


@pytest.mark.parametrize("name", ["no_postings", "no_trigrams"])
def test_only_rules_without_trigrams_bypass_index(results, name):
    actual = [(row["doc_id"], row["secrets"]) for row in results[name]]
    assert_same_rows(
        actual,
        [(doc_id, reference_scan(text, BASE_RULES[2:])) for doc_id, text, *_ in ROWS],
    )


def test_rejects_duplicate_rule_kinds(table):
    with pytest.raises(ValueError, match="kind"):
        scan_secrets(
            table(DOCUMENT_SCHEMA, []),
            [SecretRule("same", "abc"), SecretRule("same", "def")],
        )


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]+", "abc|x", "(abc)?d", "a.c", r"\p{L}abc", "(?iu)secret", "[a[b]]cde"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_trigram_query_filters_out_non_matching_texts():
    query = build_trigram_query(r"(Token|api_?key)\s*=abc")
    assert matches_query(query, "APIKEY =abc")
    assert not any(
        matches_query(query, text) for text in ("token", "toke=abc", "api key=abc")
    )


PATTERNS = strategies.recursive(
    strategies.sampled_from(
        ["a", "b", "ab", "Bca", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?!ca)", ""]
    ),
    lambda inner: strategies.one_of(
        strategies.lists(inner, min_size=2, max_size=4).map("".join),
        strategies.builds("(?:{}|{})".format, inner, inner),
        strategies.builds(
            "({}){}".format,
            inner,
            strategies.sampled_from(["?", "*", "+", "{2}", "{4,5}"]),
        ),
    ),
    max_leaves=6,
)


@given(
    PATTERNS,
    strategies.lists(strategies.text("abcB ", max_size=9), min_size=20, max_size=20),
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(matches_query(query, text) for text in texts if re.search(pattern, text))
