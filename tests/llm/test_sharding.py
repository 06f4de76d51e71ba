from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelens.llm import sharding
from tablelens.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    collect_concurrently,
)

# Skewed input: a third of the rows share one text (the hot key); the rest are duplicate pairs of widely varying length.
ROWS = [
    document(
        n,
        (
            generate_text("hot", 30)
            if n < 2000
            else generate_text(n // 2, 1 + n // 2 % 9 * 8)
        ),
    )
    for n in range(6000)
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("shards") / "output")


@pytest.fixture(scope="module")
def results(spark, table, folder):
    documents = table(DOCUMENT_SCHEMA, ROWS)
    return collect_concurrently(
        spark,
        stored=lambda: write_shards(documents, folder, 8),
        reordered=lambda: assign_shards(
            table(DOCUMENT_SCHEMA, ROWS[::-1]).repartition(5), 8
        ),
        by_text=lambda: assign_shards(documents, 5, key=F.col("text")),
        odd=lambda: assign_shards(
            table(DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS), 20, key=F.col("source")
        ),
    )


def assert_balanced(rows, num_shards):
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += len(row["text"]) + 1
    assert sorted(sizes) == list(range(num_shards))
    assert list(sizes.values()) == pytest.approx(
        [sizes.total() / num_shards] * num_shards, rel=0.03
    )


def test_shards_are_balanced_despite_hot_key(results):
    assert_balanced(results["stored"], 8)
    assert_balanced(results["by_text"], 5)


def test_splits_oversized_ranges(table, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 3)
    assert_balanced(collect_records(assign_shards(table(DOCUMENT_SCHEMA, ROWS), 2)), 2)


@pytest.mark.parametrize(
    ("name", "rows"),
    [("stored", ROWS), ("by_text", ROWS), ("odd", EDGE_CASE_DOCUMENTS)],
)
def test_assigns_contiguous_slots_to_all_rows(results, name, rows):
    counts = Counter(row["shard"] for row in results[name])
    expected = sorted(
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    )
    assert sorted((row["shard"], row["slot"]) for row in results[name]) == expected
    assert_same_rows([tuple(row.values())[:5] for row in results[name]], rows)


def test_shards_and_slots_are_ordered_by_key(results):
    texts = [
        row["text"]
        for row in sorted(
            results["by_text"], key=lambda row: (row["shard"], row["slot"])
        )
    ]
    assert texts == sorted(texts)


def test_only_hot_key_spans_multiple_shards(results):
    shards_by_text = defaultdict(set)
    for row in results["stored"]:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text("hot", 30)
    ]


def test_assignment_is_independent_of_input_order_and_partitioning(results):
    baseline, reordered = (
        {row["doc_id"]: row for row in results[name]}
        for name in ("stored", "reordered")
    )
    assert baseline == reordered


def test_output_files_are_sorted_by_slot(results, folder):
    for shard, count in Counter(row["shard"] for row in results["stored"]).items():
        files = sorted(Path(folder).glob(f"shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(count))


def test_balances_shards_without_splitting_groups_that_fit_one_shard(table):
    group_sizes = [900, 700, 500, 300, 100, *[20] * 100, *[1] * 4000]
    texts = [
        f"{group:05d}" for group, size in enumerate(group_sizes) for _ in range(size)
    ]
    rows = collect_records(
        assign_shards(
            table(DOCUMENT_SCHEMA, map(document, range(len(texts)), texts)), 8
        )
    )
    assert len({(row["text"], row["shard"]) for row in rows}) == len(group_sizes)
    assert_balanced(rows, 8)


def test_shard_boundaries_match_weighted_quantiles(results):
    rows = sorted(results["by_text"], key=lambda row: (row["text"], row["shard"]))
    end_offsets = list(accumulate(len(row["text"]) + 1 for row in rows))
    for row, end_offset in zip(rows, end_offsets):
        assert (
            row["shard"] - 0.03
            <= 5 * end_offset / end_offsets[-1]
            <= row["shard"] + 1.03
        )


def test_empty_input_writes_no_rows(table, output):
    assert collect_records(write_shards(table(DOCUMENT_SCHEMA, []), output, 8)) == []


def test_heavily_duplicated_row_spans_multiple_shards(table):
    rows = [document(0, generate_text("again", 20))] * 3000 + [
        document(n, generate_text(n, 20)) for n in range(1, 2991)
    ]
    assigned = collect_rows(
        assign_shards(table(DOCUMENT_SCHEMA, rows), 8), "shard", "slot", "text"
    )
    shards = [[row for row in assigned if row[0] == shard] for shard in range(8)]
    sizes = [sum(len(text) + 1 for *_, text in shard) for shard in shards]
    assert len(assigned) == len(rows) and max(sizes) < 1.05 * min(sizes)
    assert all(
        sorted(slot for _, slot, _ in shard) == list(range(len(shard)))
        for shard in shards
    )


def test_scatter_distributes_duplicates_across_shards_deterministically(
    table, monkeypatch
):
    monkeypatch.setattr(sharding, "REPEATS_PER_TASK", 50)
    text_duplicates = [document(0, generate_text("again", 20))] * 2000
    empty_duplicates = [document(1, "")] * 200
    rows = (
        text_duplicates
        + empty_duplicates
        + [
            document(n, generate_text(n, 20))
            for n in range(2, 2000)
            for _ in range(1 + n % 3)
        ]
    )
    baseline, reordered = (
        collect_records(assign_shards(documents, 8, scatter=True))
        for documents in (
            table(DOCUMENT_SCHEMA, rows),
            table(DOCUMENT_SCHEMA, rows[::-1]).repartition(5),
        )
    )
    assert_balanced(baseline, 8)
    assert_same_rows([tuple(row.values())[:5] for row in baseline], rows)
    assert_same_rows(
        *([tuple(row.values()) for row in result] for result in (baseline, reordered))
    )
    counts = Counter(row["shard"] for row in baseline)
    assert {(row["shard"], row["slot"]) for row in baseline} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert [
        len({row["shard"] for row in baseline if row["doc_id"] == doc_id})
        for doc_id in (0, 1)
    ] == [8, 8]
