"""Test the corpus queries and the pipeline against the tables in ``data_dir``."""

import re
from collections import Counter
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import pytest

import corpus_pipeline
from tablelens.llm import queries, queries_sql
from tablelens.llm.chat_format import format_conversations
from tablelens.llm.warc_reader import read_warc
from tablelens.llm.warc_writer import write_warc
from tablelens.sources.tables import read_table
from tests.compare import assert_same_rows, read_records, run_sql
from tests.llm.corpora import collect_concurrently
from tests.llm.test_line_frequency import reference_statistics
from tests.llm.test_simhash import reference_fingerprint, reference_components

QUERIES = [
    corpus_pipeline.run,
    queries.line_frequency_quality,
    queries.simhash_components,
    queries.benchmark_contamination,
    queries.deduplicated_lines,
    queries.warc_round_trip,
    queries.secret_spans,
    queries.balanced_shards,
    queries.quality_scores,
    queries.source_mixture,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    return collect_concurrently(
        spark,
        **{
            query.__name__: lambda query=query: query(spark, data_dir)
            for query in QUERIES
        },
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_records(data_dir, "documents")
    }


def pair_rows_with_texts(rows, texts):
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    return [(row, texts[row["doc_id"]]) for row in rows]


@pytest.mark.parametrize("name", ["benchmark_contamination", "warc_round_trip"])
def test_results_match_reference_sql(results, data_dir, name):
    expected = run_sql(data_dir, getattr(queries_sql, name.upper()))
    assert list(results[name][0]) == expected.column_names
    assert_same_rows([tuple(row.values()) for row in results[name]], expected)


def test_line_frequency_quality(results, texts):
    rows = results["line_frequency_quality"]
    for row, text in pair_rows_with_texts(rows, texts):
        counts = reference_statistics(text)
        assert tuple(row.values())[1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
        assert not (row["base_failed"] and row["kept"])
    assert any(row["removed_lines"] for row in rows)
    assert sum(row["kept"] for row in rows) >= 0.98 * sum(
        not row["base_failed"] for row in rows
    )


def test_simhash_components(results, texts):
    rows = pair_rows_with_texts(results["simhash_components"], texts)
    assert all(
        row["fingerprint"] == f"{reference_fingerprint(text):016x}"
        for row, text in rows
    )
    fingerprints = {row["doc_id"]: int(row["fingerprint"], 16) for row, _ in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert {
        row["doc_id"]: row["component_id"] for row, _ in rows
    } == reference_components(fingerprints, edges)


def test_deduplicated_lines(results, texts):
    rows = results["deduplicated_lines"]
    before = [
        line
        for _, text in pair_rows_with_texts(rows, texts)
        for line in text.split("\n")
        if line.strip()
    ]
    after = [
        line for row in rows for line in (row["text"] or "").split("\n") if line.strip()
    ]
    assert len(after) == len(set(after)) and set(after) <= set(before)
    assert sum(row["n_exact_removed"] for row in rows) == len(before) - len(set(before))
    assert sum(row["n_near_removed"] for row in rows) == len(set(before)) - len(after)


def test_secret_spans(results, texts):
    rules = [
        (
            "assign",
            r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            12,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    for row, text in pair_rows_with_texts(results["secret_spans"], texts):
        matches = [
            (kind, match)
            for kind, pattern, min_chars in rules
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_chars
        ]
        spans = [
            f"{kind}:{match.start()}:{match.end()}"
            for kind, match in sorted(matches, key=lambda item: item[1].start())
        ]
        assert row["base_sha256"] == sha256(",".join(spans).encode()).hexdigest()
        assert +Counter({kind: row[f"n_{kind}"] for kind, _, _ in rules}) == Counter(
            kind for kind, _ in matches
        )
        assert set(spans) <= set(row["spans"].split(","))


def test_balanced_shards(results, texts):
    sizes = Counter()
    for row, text in pair_rows_with_texts(results["balanced_shards"], texts):
        assert (row["size"], row["text_crc32"]) == (
            len(text.encode()) + 1,
            crc32(text.encode()),
        )
        sizes[row["shard"]] += row["size"]
    tolerance = (
        max(row["size"] for row in results["balanced_shards"])
        + 0.02 * sizes.total() / 8
    )
    assert [sizes[shard] for shard in range(8)] == pytest.approx(
        [sizes.total() / 8] * 8, abs=tolerance
    )


def test_quality_scores(results, texts, data_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_records(data_dir, "labels")}
    rows = [row for row, _ in pair_rows_with_texts(results["quality_scores"], texts)]
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted)


def test_source_mixture(results, texts):
    rows = results["source_mixture"]
    assert all((row["text"] or "") == texts[row["doc_id"]] for row in rows)
    assert len(rows) == pytest.approx(len(texts), rel=0.2)


def test_pipeline_keeps_only_documents_passing_all_stages(results):
    output_ids = {row["doc_id"] for row in results["run"]}
    high_quality_ids = {
        row["doc_id"] for row in results["quality_scores"] if row["predicted"]
    }
    uncontaminated_ids = {
        row["doc_id"]
        for row in results["benchmark_contamination"]
        if not row["contaminated"]
    }
    fingerprints = [
        int(row["fingerprint"], 16)
        for row in results["simhash_components"]
        if row["doc_id"] in output_ids
    ]
    assert (
        output_ids <= high_quality_ids & uncontaminated_ids
        and len(output_ids) > len(high_quality_ids & uncontaminated_ids) / 2
    )
    assert all((a ^ b).bit_count() > 2 for a, b in combinations(fingerprints, 2))
    assert len({(row["shard"], row["slot"]) for row in results["run"]}) == len(
        results["run"]
    )


def test_pipeline_rarely_places_duplicates_in_adjacent_slots(results):
    ids = [
        row["doc_id"]
        for row in sorted(results["run"], key=lambda row: (row["shard"], row["slot"]))
    ]
    assert sum(doc_id == next_id for doc_id, next_id in zip(ids, ids[1:])) < 0.1 * (
        len(ids) - len(set(ids))
    )


def test_empty_pages_and_conversations_return_no_rows(spark, data_dir, output):
    write_warc(read_table(spark, data_dir, "pages").limit(0), output)
    assert read_warc(spark, output).isEmpty()
    assert format_conversations(
        read_table(spark, data_dir, "conversations").limit(0)
    ).isEmpty()
