import random

import pyarrow as pa
import pytest

from tablelens.llm import decontamination
from tablelens.llm.decontamination import (
    ContainmentIndex,
    drop_contaminated,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.compare import collect_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    document,
    generate_text,
    collect_concurrently,
)

BENCHMARK_TEXT = generate_text("item", 24)
BENCHMARK_ITEMS = [
    (1, BENCHMARK_TEXT),
    (1, BENCHMARK_TEXT),
    (2, generate_text("other", 200)),
    (3, "Straße nach Süden"),
    (4, None),
    (5, "?!"),
    (None, BENCHMARK_TEXT),
]
ROWS = [
    document(
        1, f"{generate_text(1, 15_000)} {BENCHMARK_TEXT} {generate_text(2, 15_000)}"
    ),
    document(2, BENCHMARK_TEXT.upper().replace(" ", ",\n")),
    document(3, " ".join(BENCHMARK_TEXT.split()[:20])),
    document(4, " ".join(BENCHMARK_TEXT.split()[:19])),
    document(5, f"{generate_text('other', 190)} STRASSE nach süden."),
    document(6, "nach Süden"),
    *[document(None, generate_text("other", 200))] * 2,
    *EDGE_CASE_DOCUMENTS,
]


@pytest.fixture(scope="module")
def results(spark, table):
    documents_df = table(DOCUMENT_SCHEMA, ROWS)
    benchmark_df = table("item_id long, text string", BENCHMARK_ITEMS)
    return collect_concurrently(
        spark,
        in_blocks=lambda: find_benchmark_matches(
            documents_df, benchmark_df, block_bytes=1500
        ),
        flags=lambda: flag_contaminated(
            documents_df, find_benchmark_matches(documents_df, benchmark_df)
        ),
        kept=lambda: drop_contaminated(documents_df, benchmark_df),
    )


def test_matches_items_at_or_above_containment_threshold(results):
    expected = {
        (doc_id, item_id, containment)
        for doc_id, containment in [(1, 1), (2, 1), (3, 0.8)]
        for item_id in (1, None)
    }
    expected |= {(5, 2, 186 / 196), (5, 3, 1), (None, 2, 1)}
    actual = [
        (row["doc_id"], row["item_id"], row["containment"])
        for row in results["in_blocks"]
    ]
    assert len(actual) == len(expected) and set(actual) == expected


def test_flags_every_row_with_its_best_match(results):
    flags = {row["doc_id"]: tuple(row.values())[-4:] for row in results["flags"]}
    assert len(results["flags"]) == len(ROWS)
    assert (flags[5], flags[4], flags[9001]) == (
        (True, 2, 3, 1),
        (False, 0, None, 0),
        (False, 0, None, 0),
    )


def test_uncontaminated_rows_are_unchanged(results):
    clean_rows = [tuple(row.values()) for row in results["kept"]]
    assert sorted(clean_rows, key=repr) == sorted(
        [ROWS[3], ROWS[5], *EDGE_CASE_DOCUMENTS], key=repr
    )


def test_item_sketches_are_computed_on_executors(table, monkeypatch):
    # Workers import their own copy of the module, so this removes the function only on the driver.
    monkeypatch.delattr(decontamination, "_shingle_hashes")
    matches_df = find_benchmark_matches(
        table(DOCUMENT_SCHEMA, ROWS[1:4]),
        table("item_id long, text string", BENCHMARK_ITEMS[:6]),
    )
    assert sorted(collect_rows(matches_df, "doc_id", "item_id", "containment")) == [
        (2, 1, 1),
        (3, 1, 0.8),
    ]


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_sketch_index_matches_exact_containment(threshold):
    def get_shingles(words):
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    rng = random.Random(threshold)
    items = [rng.choices("abcd", k=rng.randint(5, 140)) for _ in range(80)]
    batch = pa.record_batch({"text": [" ".join(item) for item in items]})
    index = ContainmentIndex(
        pa.table(decontamination.with_sketches(batch, threshold, 5)), threshold
    )
    for _ in range(200):
        words = [
            word if rng.random() > 0.03 else "x"
            for item in rng.sample(items, 3)
            for word in item
        ]
        containments = [
            len(get_shingles(item) & get_shingles(words)) / len(get_shingles(item))
            for item in items
        ]
        expected = {
            i: containment
            for i, containment in enumerate(containments)
            if containment >= threshold
        }
        assert dict(index.search(" ".join(words).encode())) == expected


def test_multi_block_benchmark_returns_same_matches_in_two_scans(
    spark, table, monkeypatch
):
    rng = random.Random(1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    items = [generate_text(item_id, rng.randint(2, 90)) for item_id in range(400)]
    sampled_words = (" ".join(rng.sample(items, 7)).split() for _ in range(60))
    texts = [
        " ".join(word for word in words if rng.random() > 0.03)
        for words in sampled_words
    ]
    documents_df = table("doc_id long, text string", list(enumerate(texts + texts[:5])))
    benchmark_df = table("item_id long, text string", list(enumerate(items)))
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 2)
    matches_df = find_benchmark_matches(
        documents_df.mapInArrow(count_rows, documents_df.schema),
        benchmark_df,
        block_bytes=8192,
    )
    assert sorted(collect_rows(matches_df)) == sorted(
        collect_rows(find_benchmark_matches(documents_df, benchmark_df))
    )
    assert matches_df.count() > 200 and rows_read.value == 2 * documents_df.count()


def test_items_shorter_than_a_shingle_are_reported_with_match_counts(table, caplog):
    documents_df = table(
        DOCUMENT_SCHEMA,
        [
            document(1, "Just a word."),
            document(2, f"A {BENCHMARK_TEXT}"),
            document(3, "Clean"),
        ],
    )
    benchmark_df = table(
        "item_id long, text string", [(1, BENCHMARK_TEXT), (2, "A."), (3, "unseen")]
    )
    match_counts_df = decontamination.matches_by_item(
        benchmark_df, find_benchmark_matches(documents_df, benchmark_df)
    )
    assert sorted(collect_rows(match_counts_df)) == [(1, 24, 1), (2, 1, 2)]
    assert collect_rows(drop_contaminated(documents_df, benchmark_df), "doc_id") == [
        (3,)
    ]
    assert "1 items shorter than a shingle have 2 matches" in caplog.text


def test_empty_benchmark_flags_nothing_and_overwrites_conflicting_columns(table):
    documents_df = table(DOCUMENT_SCHEMA, [document(1, BENCHMARK_TEXT)]).selectExpr(
        "*", "'mine' AS n_items", "'mine' AS digest"
    )
    flagged_df = flag_contaminated(
        documents_df,
        find_benchmark_matches(documents_df, table("item_id long, text string", [])),
    )
    assert collect_rows(flagged_df, "contaminated", "n_items", "digest") == [
        (False, 0, "mine")
    ]
