"""Queries that run each corpus operator with its production parameters, given a session and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.decontamination import find_benchmark_matches, flag_contaminated
from tablelens.llm.documents import stored_size_bytes
from tablelens.llm.line_dedup import dedup_lines
from tablelens.llm.line_frequency import remove_frequent_lines
from tablelens.llm.minhash import SimilarityConfig, near_duplicate_components
from tablelens.llm.mixing import mix_sources, temperature_weights
from tablelens.llm.quality_classifier import fit_quality_model
from tablelens.llm.secret_scan import BASE_RULES, scan_secrets
from tablelens.llm.sharding import write_shards
from tablelens.llm.simhash import near_duplicate_groups
from tablelens.llm.text_statistics import text_statistics
from tablelens.llm.warc_reader import (
    header_field,
    http_headers,
    http_payload,
    read_warc,
)
from tablelens.llm.warc_writer import ORIGINAL_PAGE_FIELD, PAGE_ID_FIELD, write_warc
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_QUALITY_SCORE = 0.5
MIX_TEMPERATURE = 2.0
NUM_SHARDS = 8


def line_frequency_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics and quality filter results.

    A document is kept if it passes the word count and repetition checks and has enough text left after its
    source's boilerplate is removed.
    """
    documents = read_table(spark, sf_dir, "documents", spread=True).select(
        "doc_id", "text", "source"
    )
    cleaned = remove_frequent_lines(
        documents.withColumn("counts", text_statistics(F.col("text"))), host="source"
    )
    n_words = F.col("counts.n_words")
    n_repeat_words = F.col("counts.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words
    )
    is_kept = ~base_failed & ~F.col("depleted")
    return cleaned.select(
        "doc_id",
        "counts.*",
        base_failed.alias("base_failed"),
        is_kept.alias("kept"),
        "removed_lines",
        "remaining_words",
    )


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents", spread=True))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def minhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's distinct bigram count and the smallest id in its connected component at 80% similarity."""
    documents = read_table(spark, sf_dir, "documents", spread=True)
    return near_duplicate_components(documents, SimilarityConfig(shingle_words=2)).drop(
        "digest"
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items, and best match."""
    documents = read_table(spark, sf_dir, "documents", spread=True)
    flagged = flag_contaminated(
        documents,
        find_benchmark_matches(documents, read_table(spark, sf_dir, "benchmark")),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line, and return each document's text and removal counts."""
    cleaned = dedup_lines(read_table(spark, sf_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_exact_removed", "n_near_removed")


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC files and read them back. Revisit records get their size and digest from headers."""
    output_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, sf_dir, "pages"), output_dir)
    headers = F.col("headers")
    block = F.col("block")
    payload = F.col("payload")
    records = read_warc(spark, output_dir).withColumns(
        {
            "record_type": header_field(headers, "WARC-Type"),
            "payload": http_payload(block),
        }
    )
    is_revisit = F.col("record_type") == "revisit"
    content_length = header_field(http_headers(block), "Content-Length").cast("long")
    header_digest = F.substring_index(
        header_field(headers, "WARC-Payload-Digest"), ":", -1
    )
    return records.select(
        header_field(headers, PAGE_ID_FIELD).cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.octet_length(payload))
        .alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha1(payload))
        .alias("payload_digest"),
        "record_type",
        header_field(headers, ORIGINAL_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, sf_dir, "documents", spread=True)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to eight size-balanced shards and return each one's size, checksum, shard and slot.

    Size-balanced sharding makes no guarantee about placement when a shard is added, so ``grown_shard`` is null.
    """
    sharded = write_shards(
        read_table(spark, sf_dir, "documents"),
        new_scratch_path(spark, "shards"),
        NUM_SHARDS,
    )
    return sharded.select(
        "doc_id",
        stored_size_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, sf_dir, "documents", spread=True),
        read_table(spark, sf_dir, "labels"),
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample the documents towards a more uniform source distribution and return them in shuffled order."""
    return rebalance_sources(read_table(spark, sf_dir, "documents"))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``score`` column from a model trained on two thirds of the labels.

    Language and source are excluded from the features to avoid biasing the score on them.
    """
    return fit_quality_model(
        documents, labels.filter(~_is_holdout()), metadata=["n_chars"]
    ).score(documents)


def rebalance_sources(documents: DataFrame, shuffle: bool = True) -> DataFrame:
    """Resample each source in proportion to the square root of its size in bytes, preserving the total size."""
    return mix_sources(
        documents, temperature_weights(documents, MIX_TEMPERATURE), shuffle=shuffle
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
