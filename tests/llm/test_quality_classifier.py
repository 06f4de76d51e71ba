from itertools import combinations

import numpy as np
import pytest

from tablelens.llm.factorization import FactorizationMachine, fit_factorization_machine
from tablelens.llm.quality_classifier import fit_quality_model
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    collect_concurrently,
)

LABELS_SCHEMA = "doc_id long, quality long"


def made_up_text(doc_id):
    """Generate synthetic text, degrading every fourth document with uppercasing, symbol noise or repetition."""
    text = generate_text(doc_id, 30 + doc_id % 50)
    return (
        text
        if doc_id % 4
        else [text.upper(), text.replace(" ", "## "), f"{text[:6]} " * 40][doc_id % 3]
    )


@pytest.fixture(scope="module")
def results(spark, table):
    rows = [
        document(n, made_up_text(n), "good" if n % 5 else "bad") for n in range(600)
    ] + EDGE_CASE_DOCUMENTS
    labels = [(n, int(n % 4 > 0)) for n in range(400)]
    invalid_labels = [
        (None, 1),
        (401, None),
        (402, 7),
        (403, 0),
        (403, 1),
        (5000, 0),
        *labels[:10],
    ]

    def make_scoring_job(rows, labels, **options):
        documents = table(DOCUMENT_SCHEMA, rows)
        return lambda: fit_quality_model(
            documents, table(LABELS_SCHEMA, labels), **options
        ).score(documents)

    return collect_concurrently(
        spark,
        usual=make_scoring_job(rows, labels, max_training_rows=300),
        untidy=make_scoring_job(
            rows[::-1] + rows[:20], labels + invalid_labels, max_training_rows=300
        ),
        by_source=make_scoring_job(
            rows,
            [(n, int(n % 5 > 0)) for n in range(400)],
            metadata=["source", "n_chars"],
        ),
        unlabelled=make_scoring_job(rows, []),
    )


@pytest.mark.parametrize(("name", "period"), [("usual", 4), ("by_source", 5)])
def test_classifies_held_out_documents(results, name, period):
    held_out = [row for row in results[name] if row["doc_id"] in range(400, 600)]
    assert (
        np.mean(
            [(row["score"] >= 0.5) == (row["doc_id"] % period > 0) for row in held_out]
        )
        >= 0.98
    )


def test_scores_ignore_row_order_duplicates_and_invalid_labels(results):
    baseline_scores, noisy_scores = (
        {(row["text"], row["score"]) for row in results[name]}
        for name in ("usual", "untidy")
    )
    assert baseline_scores == noisy_scores


def test_edge_case_rows_get_valid_probabilities(results):
    assert len(results["by_source"]) == 600 + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row["score"] <= 1 for row in results["by_source"])


def test_scores_default_to_one_half_without_labels(results):
    assert {row["score"] for row in results["unlabelled"]} == {0.5}


def test_log_odds_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.normal(size=20), rng.normal(size=(20, 4)))
    row = dict(zip([1, 4, 5, 11, 19], rng.normal(size=5)))
    linear_term = sum(model.weights[feature] * value for feature, value in row.items())
    pairwise_term = sum(
        model.factors[a] @ model.factors[b] * row[a] * row[b]
        for a, b in combinations(row, 2)
    )
    assert model.log_odds(
        (np.array(list(row)), np.array(list(row.values())))
    ) == pytest.approx(linear_term + pairwise_term)


def test_factorization_machine_learns_xor():
    rows = [
        (np.array([first, 2 + second]), np.ones(2))
        for first in (0, 1)
        for second in (0, 1)
    ]
    model = fit_factorization_machine(
        rows, [0, 1, 1, 0], features=4, rank=4, epochs=1, seed=0
    )
    assert [model.probability(row) for row in rows] == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )
