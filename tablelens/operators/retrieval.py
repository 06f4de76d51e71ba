"""Nearest-neighbour retrieval of document chunks for questions.

Documents have the columns ``(doc_id, text)``, questions have ``(question_id, doc_id, question)``, and an
*index* has ``(doc_id, chunk_no, chunk, embedding)``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import CHUNK_SIZE, split_into_chunks, concat_ordered
from tablelens.operators.block_search import Search
from tablelens.operators.embedding import WORD_COUNTS, Encoder, embed
from tablelens.operators.neighbours import nearest

DEFAULT_TOP_K = 5
# Round distances before ranking so that float32 error doesn't break ties between equidistant chunks.
DISTANCE_DECIMALS = 6

_INDEX_COLUMNS = ("doc_id", "chunk_no", "chunk", "embedding")


def chunk_text(
    documents: DataFrame, size: int = CHUNK_SIZE, keep_empty: bool = False
) -> DataFrame:
    """Explode ``text`` into one row per ``chunk``, with a zero-based ``chunk_no``.

    Documents without text are dropped. With ``keep_empty``, they produce one row with both columns null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    return documents.select(
        "*", explode(split_into_chunks(F.col("text"), size)).alias("chunk_no", "chunk")
    ).drop("text")


def build_index(
    documents: DataFrame, encoder: Encoder = WORD_COUNTS, size: int = CHUNK_SIZE
) -> DataFrame:
    """Chunk and embed documents without a shuffle. Supports streaming DataFrames."""
    return embed(chunk_text(documents.select("doc_id", "text"), size), "chunk", encoder)


def retrieve_chunks(
    questions: DataFrame,
    index: DataFrame,
    encoder: Encoder = WORD_COUNTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each question's ``k`` nearest chunks within its ``doc_id``, with ``distance`` and ``hit_rank``."""
    config = Search(
        k,
        ["question_id"],
        ["chunk_no"],
        ["doc_id"],
        encoder.dimension,
        decimals=DISTANCE_DECIMALS,
    )
    return nearest(
        embed(_filter_document_questions(questions), "question", encoder),
        index.select(*_INDEX_COLUMNS),
        config,
    )


def retrieve_from_documents(
    questions: DataFrame,
    documents: DataFrame,
    encoder: Encoder = WORD_COUNTS,
    k: int = DEFAULT_TOP_K,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Like ``retrieve_chunks``, without a prebuilt index. Only documents referenced by a question are embedded."""
    referenced_docs = documents.join(
        _filter_document_questions(questions).select("doc_id").distinct(),
        "doc_id",
        "left_semi",
    )
    return retrieve_chunks(
        questions, build_index(referenced_docs, encoder, size), encoder, k
    )


def search_library(
    questions: DataFrame,
    index: DataFrame,
    encoder: Encoder = WORD_COUNTS,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each question's ``k`` nearest chunks across all documents, with ``distance`` and ``hit_rank``."""
    queries = questions.select("question_id", "question").filter(
        F.isnotnull("question")
    )
    config = Search(
        k,
        ["question_id"],
        ["doc_id", "chunk_no"],
        (),
        encoder.dimension,
        decimals=DISTANCE_DECIMALS,
    )
    return nearest(
        embed(queries, "question", encoder), index.select(*_INDEX_COLUMNS), config
    )


def assemble_context(
    questions: DataFrame, hits: DataFrame, join_keys: Sequence[str] = ("question_id",)
) -> DataFrame:
    """Add ``chunks`` (the hit count) and ``context`` (the comma-separated chunks in rank order) to each question."""
    contexts = hits.groupBy(*join_keys).agg(
        F.count("*").cast("int").alias("chunks"),
        concat_ordered("chunk", "hit_rank", ",").alias("context"),
    )
    return questions.join(contexts.hint("merge"), list(join_keys), "left").fillna(
        {"chunks": 0, "context": ""}
    )


def _filter_document_questions(questions: DataFrame) -> DataFrame:
    return questions.select("question_id", "doc_id", "question").filter(
        F.isnotnull("doc_id") & F.isnotnull("question")
    )
