"""Test that lookup and upsert I/O scales with batch size rather than table size. All documents are synthetic."""

import re
from pathlib import Path

import pytest

from tablelens.operators.retrieval import retrieve_chunks, retrieve_from_documents
from tablelens.plans.indexing import (
    read_current_chunks,
    index_documents,
    upsert_documents,
)
from tablelens.plans.merging import upsert_rows
from tablelens.sources.buckets import MAX_PUSHDOWN_KEYS, BucketSpec
from tablelens.sources.stored import StoredTable
from tablelens.sources.tables import open_table
from tests.compare import assert_same_rows, collect_rows
from tests.sessions import settings

UPLOADS_SCHEMA = "doc_id long, path string, uploaded_at long, text string"
# Measure exactly the bytes Parquet requests. Hadoop's statistics omit vectored reads and round other reads up to
# buffer and checksum boundaries.
READ_METRICS_CONFIG = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "io.file.buffer.size": "1",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def documents(spark, count):
    """Generate ``count`` documents of pseudo-random words, each two chunks long."""
    text_expr = "array_join(transform(sequence(1, 40), word -> md5(concat(id, ':', word))), ' ') AS text"
    return spark.range(count).selectExpr(
        "id AS doc_id", "string(id) AS path", "1L AS uploaded_at", text_expr
    )


def get_bytes_read(spark):
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(entry.getBytesRead() for entry in statistics)


def get_parquet_file_sizes(directory):
    return {path: path.stat().st_size for path in Path(directory).rglob("*.parquet")}


def test_retrieval_reads_similar_bytes_from_10x_larger_index(spark, tmp_path):
    bytes_read = {}
    for count in (4_000, 40_000):
        documents_df = documents(spark, count)
        index = index_documents(
            documents_df,
            f"{tmp_path}/{count}",
            "all",
            bucketed=True,
            bucket_chunks=10_000,
        )
        questions_df = spark.range(0, count, count // 200).selectExpr(
            "id question_id", "id doc_id", "'Why?' question"
        )
        with settings(spark, **READ_METRICS_CONFIG):
            bytes_before = get_bytes_read(spark)
            hits = collect_rows(
                retrieve_chunks(questions_df, read_current_chunks(index, questions_df))
            )
            bytes_read[count] = get_bytes_read(spark) - bytes_before
        assert_same_rows(hits, retrieve_from_documents(questions_df, documents_df))
    assert 200_000 < bytes_read[40_000] < 1.5 * bytes_read[4_000]
    assert bytes_read[40_000] < sum(get_parquet_file_sizes(index.path).values()) / 10


@pytest.mark.parametrize("wanted", [0, 3, MAX_PUSHDOWN_KEYS + 50])
def test_lookup_finds_keys_across_batch_sizes(spark, output, wanted):
    stored_table = StoredTable(spark, output)
    for size in (10, 2000):
        stored_table.append(
            spark.range(size),
            buckets=BucketSpec.for_rows(["id"], size, rows_each=300, paged=True),
        )
    keys_df = spark.range(-1, wanted).selectExpr(
        "if(id < 0, 'no number', string(id * 3)) AS id"
    )
    actual = [
        key
        for (key,) in collect_rows(stored_table.read_for(keys_df))
        if key % 3 == 0 and key < 3 * wanted
    ]
    assert sorted(actual) == sorted(
        [*range(0, min(10, 3 * wanted), 3), *range(0, 3 * wanted, 3)]
    )
    with pytest.raises(ValueError, match="same key"):
        stored_table.append(spark.range(1))


def test_single_path_upsert_rewrites_one_bucket_regardless_of_table_size(
    spark, table, tmp_path, monkeypatch
):
    bytes_written = {}
    for count in (200, 1600):
        output = f"{tmp_path}/{count}"
        upsert_documents(documents(spark, count), output, bucket_chunks=100)
        existing_files = get_parquet_file_sizes(output)
        index = upsert_documents(table(UPLOADS_SCHEMA, [(-1, "7", 2, "new")]), output)
        [bytes_written[count]] = [
            size
            for path, size in get_parquet_file_sizes(output).items()
            if path not in existing_files
        ]
        assert len(index.superseded_folders()) == 1
    assert bytes_written[1600] < 1.5 * bytes_written[200]

    arrange = BucketSpec.arrange
    monkeypatch.setattr(
        BucketSpec,
        "arrange",
        lambda *args: arrange(*args).filter("assert_true(doc_id != -3) IS NULL"),
    )
    with pytest.raises(Exception, match="is not true"):
        upsert_documents(
            table(
                UPLOADS_SCHEMA, [(-2, "7", 3, "lost"), (-3, "8", 3, "stops the write")]
            ),
            output,
        )
    for df in (open_table(spark, output), spark.read.parquet(*index.folders())):
        assert collect_rows(df.filter("path = '7'"), "doc_id", "chunk") == [(-1, "new")]
        assert df.count() == 2 * 1600 - 1


def test_upsert_rebuckets_growing_table_and_keeps_latest_rows(spark, table, output):
    stored_table = StoredTable(spark, output)
    expected = {}
    bucket_counts = []
    for version, keys in enumerate(
        [[], range(15), [3], [3, 900], range(10, 100), [11], [12], [11]]
    ):
        upsert_rows(
            table("id long, version int", [(key, version) for key in keys]),
            stored_table,
            ["id"],
            bucket_rows=10,
        )
        expected |= dict.fromkeys(keys, version)
        bucket_counts.append(stored_table.bucketings()[-1].total)
    assert bucket_counts == [1] * 4 + [16] * 4
    assert_same_rows(stored_table.read(), list(expected.items()))
    assert (11, 7) in (
        bucket := collect_rows(stored_table.read_for(spark.range(11, 12)))
    ) and len(bucket) < 20
    assert len({re.sub(".*=", "", folder) for folder in stored_table.folders()}) == len(
        stored_table.folders()
    )


def test_lookup_above_pushdown_key_limit_still_skips_most_pages(spark, output):
    df = spark.range(1 << 18).selectExpr(
        "id", "concat(sha2(string(id), 512), sha2(string(-id), 512)) AS payload"
    )
    stored_table = StoredTable(spark, output)
    keys_df = spark.range(0, 1 << 18, 300)
    stored_table.append(
        df, buckets=BucketSpec.for_rows(["id"], 1 << 18, rows_each=1 << 15, paged=True)
    )
    stored_table.append(
        df.filter("id < 700"),
        buckets=BucketSpec.for_rows(["id"], 700, rows_each=1 << 15, paged=True),
    )
    assert keys_df.count() > 3 * MAX_PUSHDOWN_KEYS
    with settings(spark, **READ_METRICS_CONFIG):
        bytes_before = get_bytes_read(spark)
        actual = collect_rows(stored_table.read_for(keys_df))
        bytes_read = get_bytes_read(spark) - bytes_before
    assert_same_rows(actual, stored_table.read().join(keys_df, "id"))
    assert 0 < bytes_read < sum(get_parquet_file_sizes(output).values()) / 5
