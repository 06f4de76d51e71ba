import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablelens.llm.documents import deterministic_uniform
from tablelens.llm.mixing import mix_sources, repetition_rates, temperature_weights
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, document, collect_concurrently

SOURCE_SIZES = {"hot": 12_000, "small": 3_000, None: 1_000, "single": 1, "unwanted": 99}
ROWS = [
    document(n, "text", source)
    for n, source in enumerate(Counter(SOURCE_SIZES).elements())
]
SOURCE_WEIGHTS = {"hot": 3, "small": 9, None: 1, "single": 5, "absent": 50}


@pytest.fixture(scope="module")
def results(spark, table):
    documents_df = table(DOCUMENT_SCHEMA, ROWS)
    row_budget_options = {"budget": 18_000, "size": F.lit(1)}
    return collect_concurrently(
        spark,
        mixed=lambda: mix_sources(documents_df, SOURCE_WEIGHTS, **row_budget_options),
        reordered=lambda: mix_sources(
            table(DOCUMENT_SCHEMA, ROWS[::-1]).repartition(5),
            SOURCE_WEIGHTS,
            **row_budget_options,
        ),
        reseeded=lambda: mix_sources(
            documents_df, SOURCE_WEIGHTS, seed=1, **row_budget_options
        ),
        rates=lambda: repetition_rates(
            documents_df, temperature_weights(documents_df, 2)
        ),
    )


def test_source_counts_match_target_weights(results):
    source_counts = Counter(row["source"] for row in results["mixed"])
    assert source_counts.keys() == SOURCE_WEIGHTS.keys() - {"absent"}
    assert all(
        abs(count - 1000 * SOURCE_WEIGHTS[source]) < 4 * math.sqrt(count)
        for source, count in source_counts.items()
    )


@pytest.mark.parametrize(("source", "rate"), [("hot", 0.25), ("small", 3.0)])
def test_copy_counts_follow_poisson_distribution(results, source, rate):
    histogram = Counter(
        Counter(
            row["doc_id"] for row in results["mixed"] if row["source"] == source
        ).values()
    )
    histogram[0] = SOURCE_SIZES[source] - histogram.total()
    for copies in range(10):
        expected = (
            SOURCE_SIZES[source]
            * math.exp(-rate)
            * rate**copies
            / math.factorial(copies)
        )
        assert abs(histogram[copies] - expected) <= 4 * math.sqrt(expected) + 1


def test_copies_are_numbered_without_gaps(results):
    counts = Counter(row["doc_id"] for row in results["mixed"])
    expected = sorted(
        (doc_id, copy) for doc_id, count in counts.items() for copy in range(count)
    )
    assert sorted((row["doc_id"], row["copy"]) for row in results["mixed"]) == expected


def test_rows_are_shuffled_across_partitions(results):
    keys = [row["shuffle_key"] for row in results["mixed"]]
    assert keys == sorted(keys)
    assert sum(
        row["source"] == "small" for row in results["mixed"][:1000]
    ) == pytest.approx(500, abs=70)


def test_mix_depends_on_seed_but_not_input_order_or_partitioning(results):
    assert results["mixed"] == results["reordered"] != results["reseeded"]


def test_temperature_flattens_source_distribution(results):
    shares = {
        source: math.sqrt(n_rows) / sum(map(math.sqrt, SOURCE_SIZES.values()))
        for source, n_rows in SOURCE_SIZES.items()
    }
    expected = [
        (source, 5 * n_rows, shares[source], shares[source] * len(ROWS) / n_rows)
        for source, n_rows in SOURCE_SIZES.items()
    ]
    assert_same_rows([tuple(row.values()) for row in results["rates"]], expected)


@pytest.mark.parametrize("weight", [-1.0, math.nan])
def test_rejects_invalid_weights(table, weight):
    with pytest.raises(ValueError, match="weights"):
        repetition_rates(table(DOCUMENT_SCHEMA, ROWS[:3]), {"hot": weight})


def test_copy_counts_match_reference_poisson_quantile(table):
    def poisson_quantile(rate, draw):
        count, probability = 0, math.exp(-rate)
        while (draw := draw - probability) >= 0:
            count += 1
            probability *= rate / count
        return count

    rates = {"thinned": 0.3, "even": 1.0, "repeated": 7.5}
    documents_df = table(
        DOCUMENT_SCHEMA,
        [document(n, "text", source) for n, source in enumerate([*rates] * 500)],
    )
    draws = collect_rows(
        documents_df.select(
            "doc_id",
            "source",
            deterministic_uniform(F.xxhash64(F.lit(42), "doc_id", "text")),
        )
    )
    expected = Counter(
        {
            doc_id: poisson_quantile(rates[source], draw)
            for doc_id, source, draw in draws
        }
    )
    for shuffle in (True, False):
        mixed_df = mix_sources(
            documents_df,
            rates,
            500 * sum(rates.values()),
            size=F.lit(1),
            shuffle=shuffle,
        )
        assert (
            Counter(doc_id for (doc_id,) in collect_rows(mixed_df, "doc_id"))
            == expected
        )


def test_duplicate_rows_are_sampled_and_shuffled_independently(table):
    rows = [document(0, "again")] * 3000 + [
        document(doc_id, "other") for doc_id in range(1, 3001)
    ]
    input_dfs = table(DOCUMENT_SCHEMA, rows), table(
        DOCUMENT_SCHEMA, rows[::-1]
    ).repartition(5)
    mixed, reordered = (
        collect_rows(mix_sources(documents_df, {"web": 1}), "doc_id", "shuffle_key")
        for documents_df in input_dfs
    )
    assert mixed == reordered and len(set(mixed)) == len(mixed)
    assert sum(doc_id == 0 for doc_id, _ in mixed) == pytest.approx(
        3000, abs=4 * math.sqrt(3000)
    )
    assert sum(doc_id == 0 for doc_id, _ in mixed[:1000]) == pytest.approx(500, abs=70)
