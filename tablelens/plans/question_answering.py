"""Answer questions from PDFs or an indexed library, and generate prompt completions in batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.models.interfaces import (
    LanguageModel,
    Loader,
    PdfExtractor,
    SamplingParams,
)
from tablelens.models.simple_pdf import SimplePdfExtractor
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.generation import generate_text
from tablelens.operators.retrieval import retrieve_chunks, search_library
from tablelens.plans.indexing import (
    read_current_chunks,
    index_documents,
    require_dimension,
)
from tablelens.plans.resumable import append_missing_rows
from tablelens.sources.files import coalesce_small_files, claim_pending_batches
from tablelens.sources.pdf import extract_text, pdf_files
from tablelens.sources.stored import OutputFolder, StoredTable, filter_unprocessed_rows

# Maps retrieved chunks to answers: ``extract_answers`` or ``generate_answers`` with its model bound.
type Answering = Callable[[DataFrame], DataFrame]


def index_pdfs(
    spark: SparkSession,
    folder: str,
    output: str,
    extractor: Loader[PdfExtractor] = SimplePdfExtractor,
    encoder: Encoder = WORD_COUNTS,
    doc_id: Callable[[Column], Column] | None = None,
) -> OutputFolder:
    """Extract, chunk and embed the PDFs that previous runs have not processed.

    ``doc_id`` derives a document's ID from its path relative to ``folder``; by default the path is the ID.
    Writes ``documents``, ``unreadable``, ``vectors`` and ``claims``.
    """
    tables = OutputFolder(spark, output)
    vectors = tables.table("vectors")
    doc_id_col = doc_id(F.col("source_file")) if doc_id else F.col("source_file")
    for batch, claimed_files in claim_pending_batches(
        pdf_files(spark, folder), tables.table("claims"), done=vectors
    ):
        files, _ = coalesce_small_files(claimed_files)
        extracted_df = extract_text(
            files.select(doc_id_col.alias("doc_id"), "source_file", "content"),
            extractor,
        )
        documents = tables.table("documents").append(extracted_df, batch)
        unreadable_df = documents.filter(~F.col("readable")).select(
            "doc_id", "source_file", "error"
        )
        tables.table("unreadable").append(unreadable_df, batch)
        index_documents(documents, vectors.path, batch, encoder)
    return tables


def answer_from_pdfs(
    folder: str,
    questions: DataFrame,
    output: str,
    answering: Answering,
    extractor: Loader[PdfExtractor] = SimplePdfExtractor,
    encoder: Encoder = WORD_COUNTS,
    doc_id: Callable[[Column], Column] | None = None,
    retry_failed: bool = False,
) -> OutputFolder:
    """Run ``index_pdfs`` and then ``answer_questions``, writing to the same output folder."""
    tables = index_pdfs(
        questions.sparkSession, folder, output, extractor, encoder, doc_id
    )
    return answer_questions(
        tables.table("vectors"),
        questions,
        output,
        answering,
        encoder,
        retry_failed=retry_failed,
    )


def answer_questions(
    index: StoredTable,
    questions: DataFrame,
    output: str,
    answering: Answering,
    encoder: Encoder = WORD_COUNTS,
    whole_library: bool = False,
    retry_failed: bool = False,
) -> OutputFolder:
    """Answer each question from the five nearest chunks in its document, or in all documents if ``whole_library``.

    Writes ``answers`` (one row per question and chunk) and ``unanswered`` (questions for which no
    chunk was found). Questions with stored answers are skipped, unless one of those answers has
    an error and ``retry_failed`` is set.
    """
    require_dimension(index, encoder.dimension)
    tables = OutputFolder(questions.sparkSession, output)
    answers = tables.table("answers")

    def compute_answers(pending_df: DataFrame) -> DataFrame:
        if whole_library:
            return answering(
                search_library(pending_df, read_current_chunks(index), encoder)
            )
        return answering(
            retrieve_chunks(pending_df, read_current_chunks(index, pending_df), encoder)
        )

    append_missing_rows(
        answers, questions, ["question_id"], compute_answers, retry_failed=retry_failed
    )
    tables.table("unanswered").replace(
        filter_unprocessed_rows(answers, questions, ["question_id"])
    )
    return tables


def complete_prompts(
    prompts: DataFrame,
    prompt_col: str,
    key: str,
    output: str,
    model: Loader[LanguageModel],
    seed: int = 42,
    sampling: SamplingParams = SamplingParams(),
    retry_failed: bool = False,
) -> StoredTable:
    """Generate and store a completion for each non-empty prompt that lacks one, retrying errors if ``retry_failed``."""
    completions = StoredTable(prompts.sparkSession, output)
    non_empty_prompts = prompts.filter(F.col(prompt_col) != "")

    def generate_completions(pending_df: DataFrame) -> DataFrame:
        return generate_text(pending_df, prompt_col, key, model, seed, sampling)

    append_missing_rows(
        completions,
        non_empty_prompts,
        [key],
        generate_completions,
        retry_failed=retry_failed,
    )
    return completions
