"""Question answering over reports and PDFs, using stub models in place of real ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.models.standins import EchoLanguageModel, OverlapReader
from tablelens.operators import generation
from tablelens.plans.indexing import index_documents
from tablelens.plans.question_answering import (
    Answering,
    answer_from_pdfs,
    answer_questions,
    complete_prompts,
)
from tablelens.queries.lender import (
    read_open_questions,
    unpack_pdf_uploads,
    retrieve_report_hits,
)
from tablelens.sources.files import number_in_name
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

EXTRACTIVE_QA = partial(generation.extract_answers, reader=OverlapReader)
GENERATIVE_QA = partial(generation.generate_answers, model=EchoLanguageModel)

_HIT_COLUMNS = ("question_id", "hit_rank", "doc_id", "chunk_no")
SPAN_COLUMNS = (
    *_HIT_COLUMNS,
    "chunk",
    "answer",
    "span_start",
    "span_end",
    "score",
    "error",
)
GENERATED_ANSWER_COLUMNS = (
    *_HIT_COLUMNS,
    "prompt_tokens",
    "truncated",
    "answer",
    "new_tokens",
    "error",
)


def truncate_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's token count and the leading tokens that fit in the model's context window."""
    reports = read_table(spark, data_dir, "reports", spread=True).dropna(subset="text")
    return generation.truncate_tokens(reports, "text").select(
        "doc_id",
        "token_count",
        F.size("kept_ids").alias("kept_count"),
        "truncated",
        F.array_join(F.col("kept_ids").cast("array<string>"), ",").alias("kept_ids"),
    )


def extract_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a scored answer span from each chunk retrieved for a question about a report."""
    return EXTRACTIVE_QA(retrieve_report_hits(spark, data_dir)).select(*SPAN_COLUMNS)


def generate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an answer of up to 50 tokens from each chunk retrieved for a question about a report."""
    return GENERATIVE_QA(retrieve_report_hits(spark, data_dir)).select(
        *GENERATED_ANSWER_COLUMNS
    )


def document_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports, then write an answer span per retrieved chunk for each question with a ``doc_id``."""
    return _generate_answers_from_reports(
        spark, data_dir, read_table(spark, data_dir, "questions"), whole_library=False
    )


def library_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the reports, then write an answer span per retrieved chunk for each question without a ``doc_id``."""
    return _generate_answers_from_reports(
        spark, data_dir, read_open_questions(spark, data_dir), whole_library=True
    )


def pdf_extractive_qa_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions about PDFs with a scored span from each of the five nearest chunks."""
    return _generate_answers_from_pdfs(spark, data_dir, EXTRACTIVE_QA).select(
        *SPAN_COLUMNS
    )


def pdf_generative_qa_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the questions about PDFs with generated text from each of the five nearest chunks."""
    return _generate_answers_from_pdfs(spark, data_dir, GENERATIVE_QA).select(
        *GENERATED_ANSWER_COLUMNS
    )


def generate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a completion for each non-empty question, persisted so that later reads do not rerun inference."""
    return text_generation_job(spark, data_dir)


def text_generation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and write a reproducible completion for each non-empty question."""
    questions = read_table(spark, data_dir, "questions", spread=True)
    output_path = new_scratch_path(spark, "texts")
    return complete_prompts(
        questions, "question", "question_id", output_path, EchoLanguageModel
    ).read()


def _generate_answers_from_reports(
    spark: SparkSession, data_dir: str, questions: DataFrame, whole_library: bool
) -> DataFrame:
    reports = read_table(spark, data_dir, "reports", spread=True)
    output_path = new_scratch_path(spark, "answers")
    index = index_documents(
        reports, f"{output_path}/vectors", "reports", bucketed=not whole_library
    )
    tables = answer_questions(
        index, questions, output_path, EXTRACTIVE_QA, whole_library=whole_library
    )
    return tables.read("answers").select(*SPAN_COLUMNS)


def _generate_answers_from_pdfs(
    spark: SparkSession, data_dir: str, answer_fn: Answering
) -> DataFrame:
    pdf_dir = unpack_pdf_uploads(spark, data_dir)
    questions = read_table(spark, data_dir, "questions")
    tables = answer_from_pdfs(
        pdf_dir,
        questions,
        new_scratch_path(spark, "answers"),
        answer_fn,
        doc_id=number_in_name,
    )
    return tables.read("answers")
