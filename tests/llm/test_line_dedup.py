import random
from functools import cache
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tablelens.llm.edit_distance import bounded_edit_distance
from tablelens.llm.line_dedup import _SegmentJoin, dedup_lines, find_similar_lines
from tests.compare import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    collect_concurrently,
)


@cache
def levenshtein(left, right):
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        previous_row = row
    return previous_row[-1]


def add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def generate_texts():
    """Generate texts of typo variants and many lines from one template. A small alphabet makes segments collide often."""
    rng = random.Random(3)
    originals = [
        "".join(rng.choices("abé😀", k=length))
        for length in (1, 3, 9, 10, 11, 12, 14, 20, 31)
    ]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randint(0, 4)) for _ in range(200)
    ]
    lines += [f"Order number {rng.randrange(10**4):04}" for _ in range(60)] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


TEXTS = generate_texts()


@pytest.fixture(scope="module")
def results(spark, table):
    rows = [document(doc_id, text) for doc_id, text in enumerate(TEXTS)]
    long_text = EDGE_CASE_DOCUMENTS[5][1]
    documents_df = table(
        DOCUMENT_SCHEMA,
        [*rows, *EDGE_CASE_DOCUMENTS, document(9999, f"x{long_text[:-1]}")],
    )
    return collect_concurrently(
        spark,
        cleaned=lambda: dedup_lines(documents_df, tile_lines=8),
        one_edit=lambda: find_similar_lines(
            table(DOCUMENT_SCHEMA, rows), max_edits=1, min_chars=1
        ),
        three_edits=lambda: find_similar_lines(
            table(DOCUMENT_SCHEMA, rows), max_edits=3, min_chars=1, tile_lines=16
        ),
    )


def test_removes_exact_and_near_duplicates_of_earlier_lines(results):
    cleaned = {row["doc_id"]: row for row in results["cleaned"]}
    seen = set()
    for doc_id, text in enumerate(TEXTS):
        kept_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            if line.strip() and line in seen:
                n_exact += 1
            elif any(
                0
                < levenshtein(line, earlier)
                <= min(max(len(line), len(earlier)) // 5, 2)
                for earlier in seen
            ):
                n_near += 1
            else:
                kept_lines.append(line)
            seen.add(line)
        actual = cleaned[doc_id]
        assert (
            actual["text"],
            actual["n_exact_removed"],
            actual["n_near_removed"],
        ) == ("\n".join(kept_lines), n_exact, n_near)


def test_removes_near_duplicates_of_short_lines(table):
    variants = {
        "Contacts": "Contacts >",
        "Read more..": "Read more",
        "And, with.": "And with.",
        "Home": "Home:",
    }
    distinct_lines = ["Next up", "Text us", "a)", "b)"]
    rows = [
        document(1, "\n".join(variants)),
        document(2, "\n".join([*variants.values(), *distinct_lines])),
    ]
    actual = sorted(
        collect_rows(
            dedup_lines(table(DOCUMENT_SCHEMA, rows)),
            "doc_id",
            "text",
            "n_near_removed",
        )
    )
    assert actual == [(1, "\n".join(variants), 0), (2, "\n".join(distinct_lines), 4)]


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(results):
    actual = [
        (row["doc_id"], row["text"])
        for row in results["cleaned"]
        if row["doc_id"] not in range(len(TEXTS))
    ]
    assert sorted(actual, key=repr) == sorted(
        [*(row[:2] for row in EDGE_CASE_DOCUMENTS), (9999, "")], key=repr
    )


@pytest.mark.parametrize(("name", "max_edits"), [("one_edit", 1), ("three_edits", 3)])
def test_similarity_join_matches_brute_force(results, name, max_edits):
    lines = dict.fromkeys(
        line for text in TEXTS for line in text.split("\n") if line.strip()
    )
    pairs = (
        (later, earlier, levenshtein(later, earlier))
        for earlier, later in combinations(lines, 2)
    )
    assert sorted(tuple(row.values()) for row in results[name]) == sorted(
        pair for pair in pairs if pair[2] <= max_edits
    )


def test_templated_lines_avoid_all_pairs_comparison(table, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_candidates = _SegmentJoin._candidates

    def spy_candidates(join, later_df, earlier_df):
        counts_df = (
            later_df.groupBy("key")
            .count()
            .toDF("key", "late")
            .join(earlier_df.groupBy("key").count(), "key")
        )
        pair_counts.append(
            counts_df.agg(F.sum(F.col("late") * F.col("count"))).first()[0] or 0
        )
        return original_candidates(join, later_df, earlier_df)

    # Synthetic URLs. Each variant has an edit in both segments outside the shared template prefix.
    lines = [f"https://example.org/a/{rng.getrandbits(160):040x}" for _ in range(3000)]
    variants = [
        f"{line[:30]}{rng.choice(['', 'z', line[30] + 'z'])}{line[31:-1]}z"
        for line in lines[1::30]
    ]
    rows = [document(doc_id, line) for doc_id, line in enumerate(lines + variants)]
    monkeypatch.setattr(_SegmentJoin, "_candidates", spy_candidates)
    cleaned = sorted(
        collect_rows(dedup_lines(table(DOCUMENT_SCHEMA, rows)), "doc_id", "text")
    )
    assert [text for _, text in cleaned] == lines + [""] * len(variants)
    assert sum(pair_counts) < 10 * len(rows)


def test_bounded_edit_distance_matches_full_levenshtein(table):
    rng, bounds = random.Random(4), (0, 1, 2, 5, 30)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(0, 40))) for _ in range(1500)]
    pairs = [(text, add_typos(rng, text, rng.randint(0, 7))) for text in texts] + list(
        zip(texts, texts[1:200])
    )
    distance_columns = (
        bounded_edit_distance(F.col("left"), F.col("right"), bound).alias(str(bound))
        for bound in bounds
    )
    actual = collect_rows(
        table("left string, right string", pairs).select(*distance_columns)
    )
    exact_distances = [levenshtein(*pair) for pair in pairs]
    assert actual == [
        tuple(distance if distance <= bound else None for bound in bounds)
        for distance in exact_distances
    ]
