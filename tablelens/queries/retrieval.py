"""Queries that chunk, embed, index and search the reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.text import qa_prompt
from tablelens.functions.vectors import word_count_weights
from tablelens.models.pretrained import OnnxSentenceEncoder
from tablelens.operators import retrieval
from tablelens.operators.embedding import WORD_COUNTS, Encoder, embed_distinct
from tablelens.operators.slot_index import search_slot_index
from tablelens.plans.indexing import (
    read_current_chunks,
    index_documents,
    index_words,
    upsert_documents,
)
from tablelens.queries.lender import (
    describe_vectors,
    read_open_questions,
    retrieve_report_hits,
)
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Spark config key for the directory of an ONNX sentence encoder. The directory must exist on every executor.
SENTENCE_MODEL_SETTING = "spark.tablelens.sentenceModel"
# Reports uploaded before this date form the initial load; the rest are appended incrementally.
INITIAL_LOAD_CUTOFF = "2024-07-01"

HIT_COLUMNS = ("question_id", "hit_rank", "doc_id", "chunk_no", "distance", "chunk")


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports into consecutive 1,000-character chunks."""
    return retrieval.chunk_text(
        read_table(spark, data_dir, "reports").select("doc_id", "text")
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero elements of each question's word-count vector. See ``embed`` for the dense array form."""
    questions = read_table(spark, data_dir, "questions").dropna(subset="question")
    return questions.select(
        "question_id", F.inline_outer(word_count_weights(F.col("question")))
    )


def embed_text_pretrained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every chunk and question with the sentence encoder configured on the session.

    The library ships no model weights. If no encoder is configured, this falls back to word-count
    vectors and records the fallback in the ``encoder`` column.
    """
    model_dir = spark.conf.get(SENTENCE_MODEL_SETTING, None)
    if not model_dir:
        log.warning(
            "%s is not set, so word counts stand in for a sentence encoder",
            SENTENCE_MODEL_SETTING,
        )
    encoder = (
        Encoder(partial(OnnxSentenceEncoder, model_dir), batch_size=32)
        if model_dir
        else WORD_COUNTS
    )

    chunks = retrieval.chunk_text(
        read_table(spark, data_dir, "reports", spread=True)
    ).select(
        F.lit("chunk").alias("kind"),
        F.col("doc_id").alias("source_id"),
        "chunk_no",
        F.col("chunk").alias("text"),
    )
    questions = read_table(spark, data_dir, "questions").dropna(subset="question")
    texts = chunks.union(
        questions.select(F.lit("question"), "question_id", F.lit(0), "question")
    )
    embedded = embed_distinct(texts, "text", encoder)
    return embedded.drop("text").withColumn(
        "encoder", F.lit(model_dir or "word-count stand-in")
    )


def vector_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports uploaded before the cutoff, append the rest, and summarize each stored vector."""
    reports = read_table(spark, data_dir, "reports", spread=True)
    output_path = new_scratch_path(spark, "index")
    is_before_cutoff = F.col("uploaded_at") < INITIAL_LOAD_CUTOFF
    index_documents(reports.filter(is_before_cutoff), output_path, "earlier")
    vectors = index_documents(
        reports.filter(~is_before_cutoff), output_path, "later"
    ).read()
    return describe_vectors(vectors).select(
        "doc_id", "chunk_no", "chunk", "dimension", "nonzero", "peak"
    )


def vector_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports in three batches in arrival order, keeping the latest chunks for each path."""
    remaining = read_table(spark, data_dir, "reports")
    output_path = new_scratch_path(spark, "index")
    for max_doc_id in (
        remaining.agg(F.percentile_approx("doc_id", [1 / 3, 2 / 3])).first()[0] or []
    ):
        upsert_documents(remaining.filter(F.col("doc_id") <= max_doc_id), output_path)
        remaining = remaining.filter(F.col("doc_id") > max_doc_id)
    current_chunks = read_current_chunks(upsert_documents(remaining, output_path))
    return describe_vectors(current_chunks).select(
        "path", "chunk_no", "doc_id", "chunk", "nonzero"
    )


def retrieve_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest chunks for each question from the report it references."""
    return retrieve_report_hits(spark, data_dir).select(*HIT_COLUMNS)


def retrieve_from_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same hits as ``retrieve_chunks`` from a stored index, reading only the referenced reports' buckets."""
    reports = read_table(spark, data_dir, "reports", spread=True)
    questions = read_table(spark, data_dir, "questions")
    index = index_documents(
        reports, new_scratch_path(spark, "index"), "reports", bucketed=True
    )
    return retrieval.retrieve_chunks(
        questions, read_current_chunks(index, questions)
    ).select(*HIT_COLUMNS)


def library_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest chunks across all reports for each question without a ``doc_id``."""
    index = retrieval.build_index(read_table(spark, data_dir, "reports", spread=True))
    return retrieval.search_library(read_open_questions(spark, data_dir), index).select(
        *HIT_COLUMNS
    )


def library_search_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same hits as ``library_search``, using a stored inverted index to avoid scoring most chunks."""
    reports = read_table(spark, data_dir, "reports", spread=True)
    index = index_words(reports, new_scratch_path(spark, "words"), "reports").read()
    return search_slot_index(
        read_open_questions(spark, data_dir), index, reports
    ).select(*HIT_COLUMNS)


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the retrieved chunks into one context string for each question about an existing report."""
    questions = read_table(spark, data_dir, "questions").dropna(subset="question")
    matched_questions = questions.join(
        read_table(spark, data_dir, "reports").select("doc_id"), "doc_id", "left_semi"
    )
    return retrieval.assemble_context(
        matched_questions.select("question_id"), retrieve_report_hits(spark, data_dir)
    )


def qa_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one model prompt per question and retrieved chunk."""
    prompt = qa_prompt(F.col("chunk"), F.col("question"))
    return retrieve_report_hits(spark, data_dir).select(
        "question_id", "hit_rank", prompt.alias("prompt")
    )
