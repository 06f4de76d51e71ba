"""Removal of boilerplate lines, such as menus and footers, that appear in many documents from the same host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import column
from tablelens.llm.documents import (
    DOCUMENT_KEY,
    explode_lines,
    join_document_attributes,
    remove_lines,
)
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying a line as boilerplate and for flagging a document as depleted.

    A line is removed if it appears in more than ``max_documents`` of a host's documents, regardless of the host's size.
    To remove only host-wide templates, set ``max_share``, which keeps lines that appear in at most that fraction of a
    host's documents. A document is depleted if it retains fewer than ``min_words`` words, or less than
    ``min_word_share`` of its original words.
    """

    max_documents: int = 5
    max_share: float | None = None
    min_words: int = 20
    min_word_share: float = 0.5


def normalize_line(line: Column) -> Column:
    """Lowercase, collapse whitespace and replace numbers with 0, so templates match despite dates and counters."""
    collapsed = F.regexp_replace(F.lower(line), r"\s{2,}|[\x09-\x0D]", " ")
    return F.trim(F.regexp_replace(collapsed, "[0-9]+", "0"))


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate from ``text`` and add ``removed_lines``, ``remaining_words`` and ``depleted`` to every row.

    Documents are counted by distinct ``doc_id``, so duplicate rows and lines count once, as do all null IDs. A null
    host is treated as a regular host. Blank lines are preserved. Null or blank text is left unchanged and has zero
    remaining words. Texts are never truncated, and empty input returns no rows.

    Only line hashes are shuffled for counting. Map-side partial aggregation limits skew from hot hosts and lines.
    """
    digest = F.xxhash64(column(host), "text").alias("digest")
    lines = materialize(
        explode_lines(
            documents, "doc_id", digest, F.xxhash64(column(host)).alias("host")
        )
        .withColumn("line", normalize_line(F.col("line")))
        .select(
            *DOCUMENT_KEY,
            "host",
            "line_no",
            F.xxhash64("host", "line").alias("line_hash"),
            (
                F.octet_length("line")
                - F.octet_length(F.replace("line", F.lit(" ")))
                + 1
            ).alias("words"),
        )
    )
    host_docs = documents.select(F.xxhash64(column(host)).alias("host"), "doc_id")
    frequent_lines = materialize(_find_frequent_lines(lines, host_docs, limits))
    removal_stats = materialize(
        lines.join(with_join_hint(frequent_lines), "line_hash", "left")
        .select(*DOCUMENT_KEY, "line_no", "words", "frequent")
        .distinct()
        .groupBy(DOCUMENT_KEY)
        .agg(
            F.collect_set(F.when(F.col("frequent"), F.col("line_no"))).alias("removed"),
            F.sum("words").alias("words"),
            F.sum(F.when(F.col("frequent").isNull(), F.col("words"))).alias(
                "remaining"
            ),
        )
    )

    def build_output_columns(stats: Column) -> dict[str, Column]:
        total_words = F.zeroifnull(stats["words"])
        remaining_words = F.zeroifnull(stats["remaining"])
        return {
            "text": remove_lines(stats["removed"]),
            "removed_lines": F.zeroifnull(F.array_size(stats["removed"])).cast("long"),
            "remaining_words": remaining_words,
            "depleted": (remaining_words < limits.min_words)
            | (remaining_words < total_words * limits.min_word_share),
        }

    return join_document_attributes(
        documents, removal_stats, build_output_columns, digest
    )


def _find_frequent_lines(
    lines: DataFrame, host_docs: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    doc_frequencies = (
        lines.select("host", "line_hash", "doc_id")
        .distinct()
        .groupBy("host", "line_hash")
        .count()
    )
    frequent_lines = doc_frequencies.filter(F.col("count") > limits.max_documents)
    if limits.max_share is not None:
        host_sizes = materialize(
            host_docs.distinct()
            .groupBy("host")
            .agg(F.count("*").alias("host_documents"))
        )
        exceeds_max_share = F.col("count") > F.col("host_documents") * limits.max_share
        frequent_lines = frequent_lines.join(with_join_hint(host_sizes), "host").filter(
            exceeds_max_share
        )
    return frequent_lines.select("line_hash", F.lit(True).alias("frequent"))
