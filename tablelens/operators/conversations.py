"""Extract questions, answers and conversation memory from a message log ``(conv_id, turn, role, text)``.

A ``user`` asks a question, an ``agent`` computes the answer and an ``assistant`` explains it in prose. A
conversation's memory is its answers and replies concatenated in turn order, without separators. Messages may
be logged more than once and are deduplicated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import concat_ordered

MEMORY_ROLES = ("agent", "assistant")
# Split long conversations into blocks of this many turns so that no single task collects all their rows.
TURNS_PER_BLOCK = 256


def messages(turns: DataFrame, *roles: str) -> DataFrame:
    """Return the distinct, non-null ``(conv_id, turn, text)`` rows for the given roles."""
    return (
        turns.filter(F.col("role").isin(*roles))
        .select("conv_id", "turn", "text")
        .dropna()
        .distinct()
    )


def extract_questions(turns: DataFrame) -> DataFrame:
    return messages(turns, "user").withColumnRenamed("text", "question")


def with_answers(turns: DataFrame) -> DataFrame:
    """Join each ``question`` to the agent's ``answer`` in the next turn, or null if there is none."""
    answers_df = (
        messages(turns, "agent")
        .withColumn("turn", F.col("turn") - 1)
        .withColumnRenamed("text", "answer")
    )
    return extract_questions(turns).join(
        answers_df.hint("merge"), ["conv_id", "turn"], "left"
    )


def build_running_context(
    turns: DataFrame, block_turns: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Return the ``history`` of each user turn: the untruncated memory of all preceding turns.

    Output size is quadratic in conversation length, so blocks are distributed across tasks
    and each block builds only its own history from the text of the preceding blocks.
    """
    entries = F.col("entries")
    user_turns = F.filter(entries, lambda entry: entry["role"] == "user")["turn"]
    earlier_entries = F.filter(entries, lambda entry: entry["turn"] < F.col("turn"))
    blocks_df = _group_turns_into_blocks(turns, block_turns)
    block_key = ["conv_id", "block"]
    block_numbers_df = (
        turns.groupBy("conv_id")
        .agg(F.collect_set(F.floor(F.col("turn") / block_turns)).alias("numbers"))
        .filter(F.size("numbers") > 1)
        .withColumn("block", F.explode("numbers"))
    )
    prior_history_df = (
        blocks_df.join(block_numbers_df, block_key)
        .withColumn(
            "later",
            F.explode(F.filter("numbers", lambda block_no: block_no > F.col("block"))),
        )
        .groupBy("conv_id", "later")
        .agg(concat_ordered(_concat_entry_text(entries), "block"))
    )
    return (
        blocks_df.join(prior_history_df.toDF(*block_key, "before"), block_key, "left")
        .withColumn("turn", F.explode(user_turns))
        .select(
            "conv_id",
            "turn",
            F.concat_ws("", "before", _concat_entry_text(earlier_entries)).alias(
                "history"
            ),
        )
    )


def build_conversation_memory(
    turns: DataFrame, block_turns: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Return one row per conversation with its count of distinct ``turns``, its ``last_turn`` and its ``memory``."""
    return merge_block_memories(build_block_memories(turns, block_turns))


def build_block_memories(
    turns: DataFrame, block_turns: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Like ``build_conversation_memory``, but with one row per ``block`` of turns. Supports streaming DataFrames."""
    return _group_turns_into_blocks(turns, block_turns).select(
        "conv_id",
        "block",
        F.size("entries").alias("turns"),
        F.array_max("entries.turn").alias("last_turn"),
        _concat_entry_text(F.col("entries")).alias("memory"),
    )


def merge_block_memories(blocks_df: DataFrame) -> DataFrame:
    """Merge the output of ``build_block_memories`` into one row per conversation."""
    return blocks_df.groupBy("conv_id").agg(
        F.sum("turns").alias("turns"),
        F.max("last_turn").alias("last_turn"),
        concat_ordered("memory", "block").alias("memory"),
    )


def _group_turns_into_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """Collect each block's distinct turns into a sorted ``entries`` array, keeping text only for ``MEMORY_ROLES``."""
    memory_text = F.when(F.col("role").isin(*MEMORY_ROLES), F.col("text")).alias("text")
    return turns.groupBy(
        "conv_id", F.floor(F.col("turn") / block_turns).alias("block")
    ).agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", memory_text))).alias(
            "entries"
        )
    )


def _concat_entry_text(entries: Column) -> Column:
    return F.array_join(entries["text"], "")
