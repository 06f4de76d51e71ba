from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelens.llm.line_frequency import BoilerplateThresholds, remove_frequent_lines
from tablelens.llm.text_statistics import text_statistics
from tests.compare import collect_records, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    tokenize_words,
)

LIMITS = BoilerplateThresholds(max_documents=3, max_share=0.2, min_words=5)
FOOTER = "Copyright 2020 by the shop and all its friends"
ROWS = [
    *(
        document(
            n,
            f"{generate_text(n, 30)}\n\n {FOOTER.upper().replace('2020', str(n))}\t",
            "shop",
        )
        for n in range(4)
    ),
    document(10, f"{generate_text(10, 6)}\n{FOOTER}\n{FOOTER}", "shop"),
    document(11, FOOTER.replace(" ", " \t"), "shop"),
    *(
        document(n, f"{generate_text(n, 30)}\n{FOOTER}\n{FOOTER}", "blog")
        for n in (20, 21, 22, 22)
    ),
    *(
        document(n, generate_text(n, 30) + f"\n{FOOTER}" * (n < 104), "large")
        for n in range(100, 120)
    ),
    *(document(n, f"menu\n{generate_text(n, 30)}", None) for n in range(200, 204)),
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def cleaned(table):
    return {
        row["doc_id"]: row
        for row in collect_records(
            remove_frequent_lines(table(DOCUMENT_SCHEMA, ROWS), limits=LIMITS)
        )
    }


def test_removes_variants_of_frequent_line(cleaned):
    assert [cleaned[n]["text"] for n in range(4)] == [
        f"{generate_text(n, 30)}\n" for n in range(4)
    ]
    assert (
        cleaned[0]["removed_lines"],
        cleaned[0]["remaining_words"],
        cleaned[0]["depleted"],
    ) == (1, 30, False)


def test_flags_mostly_boilerplate_documents_as_depleted(cleaned):
    assert (
        cleaned[10]["text"],
        cleaned[10]["removed_lines"],
        cleaned[10]["depleted"],
    ) == (generate_text(10, 6), 2, True)
    assert (cleaned[11]["text"], cleaned[11]["depleted"]) == ("", True)


def test_line_frequency_counts_distinct_documents_per_host(cleaned):
    assert [cleaned[n]["removed_lines"] for n in (20, 21, 22)] == [0, 0, 0]
    assert cleaned[22]["remaining_words"] == 48


def test_keeps_line_that_does_not_exceed_max_share(cleaned):
    assert cleaned[100]["removed_lines"] == 0


def test_default_threshold_is_independent_of_host_size(table):
    document_frequencies = {
        generate_text(5_000, 60): 10,
        FOOTER: 6,
        "menu": 6,
        "a line that only five documents share": 5,
    }

    def build_text(n, shared_lines):
        return "\n".join(
            [
                generate_text(n, 30),
                *(line for line in shared_lines if n < document_frequencies[line]),
            ]
        )

    rows = [
        document(
            n,
            build_text(n, document_frequencies),
            "hot" if n < 1_000 else f"site {n % 20}",
        )
        for n in range(3_000)
    ]
    actual = dict(
        collect_rows(
            remove_frequent_lines(table(DOCUMENT_SCHEMA, rows)), "doc_id", "text"
        )
    )
    assert actual == {
        n: build_text(
            n, [line for line, count in document_frequencies.items() if count <= 5]
        )
        for n in range(3_000)
    }


def test_null_source_is_grouped_as_one_host(cleaned):
    assert cleaned[200]["text"] == generate_text(200, 30)


def test_null_and_empty_texts_are_unchanged(cleaned):
    assert [(cleaned[n]["text"], cleaned[n]["depleted"]) for n in (9001, 9002)] == [
        (None, True),
        ("", True),
    ]
    assert (
        cleaned[None]["remaining_words"] == 60
        and cleaned[9006]["remaining_words"] == 40_000
    )


def reference_statistics(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(table):
    texts = [row[1] for row in ROWS] + [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "<é> ## | 1%\n\n \n \n",
    ]
    texts += [f"{generate_text(1, 9_000)} " * 2, "spam " * 20_000]
    statistics_df = table("text string", [(text,) for text in texts]).select(
        text_statistics(F.col("text")).alias("counts")
    )
    assert collect_rows(statistics_df.select("counts.*")) == [
        reference_statistics(text) for text in texts
    ]
