"""Retrieval for chat questions over a table's profile followed by the conversation history.

Each question has its own source text, and chunking each separately would be quadratic in the
conversation length. The source texts are prefixes of one another, so they can share chunks:

* the profile's full chunks, which are visible to every question;
* a conversation's full chunks, each visible to the questions asked after it was completed;
* one partial *tail* chunk per question.

Every chunk is therefore built and embedded once, and the full history is never concatenated.
"""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nested_literal
from tablelens.functions.text import CHUNK_SIZE, split_into_chunks, concat_ordered
from tablelens.functions.vectors import squared_distance
from tablelens.operators.block_search import Search
from tablelens.operators.conversations import MEMORY_ROLES, messages
from tablelens.operators.embedding import WORD_COUNTS, Encoder, embed, embed_with_cache
from tablelens.operators.neighbours import nearest, select_top_k_hits
from tablelens.operators.ordering import with_offset
from tablelens.operators.retrieval import DISTANCE_DECIMALS, DEFAULT_TOP_K, chunk_text
from tablelens.sources.stored import StoredTable
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently

TURN_KEY = ("conv_id", "turn")

_HIT_COLUMNS = (*TURN_KEY, "chunk_no", "distance", "chunk")


class SourceSearchResult(NamedTuple):
    """``candidates`` holds the nearest full chunks; ``tails`` holds each question's embedding and partial chunk."""

    candidates: DataFrame
    tails: DataFrame


def retrieve_profile_chunks(
    questions: DataFrame,
    turns: DataFrame,
    profile: str,
    encoder: Encoder = WORD_COUNTS,
    k: int = DEFAULT_TOP_K,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the ``k`` nearest chunks of the profile and logged history for each ``(conv_id, turn, question)``."""
    candidates, tails = search_full_chunks(
        questions, messages(turns, *MEMORY_ROLES), profile, encoder, k, size
    )
    distance = F.round(
        squared_distance(F.col("embedding"), F.col("tail_embedding")), DISTANCE_DECIMALS
    )
    tails = embed(
        tails.filter(F.col("chunk") != ""), "chunk", encoder, "tail_embedding"
    )
    tail_hits = tails.withColumn("distance", distance).select(*_HIT_COLUMNS)
    # All questions share the profile's full chunks, so rank them without their text and look it up for the top k only.
    profile_chunks = [
        profile[end - size : end] for end in range(size, len(profile) + 1, size)
    ]
    history_text = F.when(F.col("chunk_no") >= len(profile_chunks), F.col("chunk"))
    hits = select_top_k_hits(
        candidates.withColumn("chunk", history_text).union(tail_hits),
        _build_search_config(encoder, k),
    )
    text = F.coalesce(
        "chunk", F.get(nested_literal(profile_chunks, "array<string>"), "chunk_no")
    )
    return hits.select(
        *TURN_KEY, "hit_rank", "chunk_no", "distance", text.alias("chunk")
    )


def search_full_chunks(
    questions: DataFrame,
    history: DataFrame,
    profile: str,
    encoder: Encoder,
    k: int,
    size: int,
    embedding_cache: StoredTable | None = None,
) -> SourceSearchResult:
    """Search the full chunks of each question's source text. ``history`` holds messages as ``(conv_id, turn, text)``.

    ``embedding_cache`` persists the embeddings of conversation chunks between searches.
    """
    spark = questions.sparkSession
    num_profile_chunks = len(profile) // size
    profile_prefix = profile[: num_profile_chunks * size]
    profile_remainder = profile[num_profile_chunks * size :]

    entries = history.unionByName(
        questions.select(*TURN_KEY, "question"), allowMissingColumns=True
    )
    with_offsets = with_offset(
        entries, "history_chars", F.length("text"), ["conv_id"], "turn"
    )
    start = F.col("history_chars") + len(profile)
    with_offsets = with_offsets.withColumns(
        {
            "chunk_no": F.floor(start / size).cast("int"),
            "filled": (start % size).cast("int"),
        }
    )
    with_offsets = materialize(embed(with_offsets, "question", encoder))

    question_rows = with_offsets.filter(F.col("question").isNotNull())
    chunks = _chunk_conversations(with_offsets.filter(F.col("text") != ""), size)
    # Prepend the profile's remainder to every conversation's first chunk, even if no message follows it.
    prefixed_chunk = F.concat_ws(
        "",
        F.when(F.col("chunk_no") == num_profile_chunks, F.lit(profile_remainder)),
        "chunk",
    )
    tails = question_rows.join(
        chunks.hint("merge"), ["conv_id", "chunk_no"], "left"
    ).select(
        *TURN_KEY,
        "history_chars",
        "embedding",
        "chunk_no",
        F.left(prefixed_chunk, F.col("filled")).alias("chunk")
    )

    queries = question_rows.select(
        *TURN_KEY, F.col("chunk_no").alias("tail_no"), "embedding"
    )
    config = _build_search_config(encoder, k)

    def search_profile() -> DataFrame:
        vectors = embed(
            chunk_text(
                create_local_table(spark, [(profile_prefix,)], "text string"), size
            ),
            "chunk",
            encoder,
        )
        return nearest(queries, vectors, config, few_items=True)

    def search_history() -> DataFrame:
        full_chunks = chunks.withColumn("chunk", prefixed_chunk).filter(
            F.length("chunk") == size
        )
        vectors = (
            embed(full_chunks, "chunk", encoder)
            if embedding_cache is None
            else embed_with_cache(full_chunks, "chunk", encoder, embedding_cache)
        )
        return nearest(
            queries,
            vectors,
            replace(config, within=["conv_id"], below="tail_no"),
            few_items=True,
        )

    profile_hits, history_hits = (
        hits.select(*_HIT_COLUMNS)
        for hits in run_concurrently(spark, [search_profile, search_history])
    )
    return SourceSearchResult(profile_hits.union(history_hits), tails)


def _build_search_config(encoder: Encoder, k: int) -> Search:
    return Search(
        k,
        TURN_KEY,
        ["chunk_no"],
        dimension=encoder.dimension,
        decimals=DISTANCE_DECIMALS,
    )


def _chunk_conversations(history: DataFrame, size: int) -> DataFrame:
    """Split messages at chunk boundaries, then concatenate each chunk's pieces (at most ``size`` per chunk)."""
    remaining_chars = size - F.col("filled")
    pieces = F.array_prepend(
        split_into_chunks(F.substr("text", remaining_chars + 1), size),
        F.left("text", remaining_chars),
    )
    return (
        history.select(
            *TURN_KEY, "chunk_no", F.posexplode(pieces).alias("piece_no", "piece")
        )
        .groupBy("conv_id", (F.col("chunk_no") + F.col("piece_no")).alias("chunk_no"))
        .agg(concat_ordered("piece", "turn").alias("chunk"))
    )
