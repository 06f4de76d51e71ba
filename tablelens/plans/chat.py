"""Generate natural-language explanations of computed answers about a table, for entire conversation logs.

Both jobs take a function that profiles the table. It is called once; its text is persisted in
``profile`` and reused across conversations and restarts. Questions that no agent has answered are
written to ``unanswered``, and the results to ``replies``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.chat_feedback import (
    REPLY_SCHEMA,
    EXCHANGES_PER_WAVE,
    generate_next_wave,
)
from tablelens.operators.chat_retrieval import TURN_KEY, retrieve_profile_chunks
from tablelens.operators.conversations import with_answers
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.generation import narrate_answers
from tablelens.operators.joins import with_join_hint
from tablelens.operators.retrieval import assemble_context
from tablelens.plans.resumable import append_missing_rows
from tablelens.sources.stored import OutputFolder, StoredTable, filter_unprocessed_rows
from tablelens.sources.tables import create_local_table
from tablelens.workspace import materialize, run_concurrently, new_scratch_path


def explain_answers(
    profile: Callable[[], str],
    turns: DataFrame,
    output: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> OutputFolder:
    """Generate a reply for every exchange, using the profile and the logged conversation as context."""
    tables = OutputFolder(turns.sparkSession, output)
    profile_text, exchanges = _prepare_chat_inputs(profile, turns, tables)

    def generate_replies(pending: DataFrame) -> DataFrame:
        hits = retrieve_profile_chunks(pending, turns, profile_text, encoder)
        return narrate_answers(
            assemble_context(pending, hits, TURN_KEY).drop("question", "chunks"), model
        )

    append_missing_rows(
        tables.table("replies"),
        exchanges,
        TURN_KEY,
        generate_replies,
        retry_failed=retry_failed,
    )
    return tables


def replay_conversations(
    profile: Callable[[], str],
    turns: DataFrame,
    output: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    wave_exchanges: int = EXCHANGES_PER_WAVE,
    retry_failed: bool = False,
) -> OutputFolder:
    """Generate a reply for every exchange, using the profile and previously generated replies as context.

    Logged replies are ignored. Each wave (batch of exchanges) is persisted, and a restart resumes from there.
    """
    tables = OutputFolder(turns.sparkSession, output)
    profile_text, exchanges = _prepare_chat_inputs(profile, turns, tables)
    replies = tables.table("replies")
    continue_conversations(
        exchanges, profile_text, replies, model, encoder, wave_exchanges, retry_failed
    )
    return tables


def continue_conversations(
    exchanges: DataFrame,
    profile: str,
    replies: StoredTable,
    model: Loader[ChatModel],
    encoder: Encoder,
    wave_exchanges: int = EXCHANGES_PER_WAVE,
    retry_failed: bool = False,
) -> None:
    """Append a reply for each row of ``exchanges (conv_id, turn, question, answer)`` that doesn't have one yet.

    Prompts depend on all earlier replies, so ``retry_failed`` regenerates a conversation from its first failed turn.
    """
    if (
        retry_failed
        and replies.exists()
        and not (failed := replies.read().dropna(subset="error")).isEmpty()
    ):
        existing = replies.read()
        first_failures = failed.groupBy("conv_id").agg(
            F.min("turn").alias("failed_turn")
        )
        joined = existing.join(
            with_join_hint(materialize(first_failures)), "conv_id", "left"
        )
        should_keep = F.isnull("failed_turn") | (F.col("turn") < F.col("failed_turn"))
        replies.replace(joined.filter(should_keep).select(existing.columns))
    empty_replies = create_local_table(replies.spark, [], REPLY_SCHEMA)
    vectors = StoredTable(
        replies.spark, new_scratch_path(replies.spark, "chunk-vectors")
    )
    while not (
        pending := filter_unprocessed_rows(replies, exchanges, TURN_KEY)
    ).isEmpty():
        completed, vector_cache = (
            (replies.read(), vectors) if replies.exists() else (empty_replies, None)
        )
        replies.append(
            generate_next_wave(
                pending,
                completed,
                profile,
                model,
                encoder,
                wave_exchanges,
                known=vector_cache,
            )
        )
    replies.create_if_absent(REPLY_SCHEMA)


def get_or_create_profile(profile: Callable[[], str], tables: OutputFolder) -> str:
    """Return the text in the ``profile`` table, computing and writing it on the first run."""
    profile_table = tables.table("profile")
    if not profile_table.exists():
        profile_table.replace(
            create_local_table(tables.spark, [(profile(),)], "text string")
        )
    return profile_table.read().first().text


def _prepare_chat_inputs(
    profile: Callable[[], str], turns: DataFrame, tables: OutputFolder
) -> tuple[str, DataFrame]:
    def prepare_exchanges() -> DataFrame:
        questions = materialize(with_answers(turns))
        tables.table("unanswered").replace(
            questions.filter(F.isnull("answer")).drop("answer")
        )
        return questions.dropna(subset="answer")

    return tuple(
        run_concurrently(
            tables.spark,
            [lambda: get_or_create_profile(profile, tables), prepare_exchanges],
        )
    )
