"""Batch tokenization, question answering and text generation with caller-supplied models.

If a model fails on a row, that row's outputs are null and ``error`` holds the reason.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.text import narration_prompt, qa_prompt
from tablelens.models.interfaces import (
    ChatModel,
    GenerationRequest,
    LanguageModel,
    Loader,
    Reader,
    SamplingParams,
    cache_per_worker,
)
from tablelens.models.vocabulary import load_tokenizer
from tablelens.operators.batches import slice_batches
from tablelens.operators.model_calls import BATCH_SIZE, call_model
from tablelens.workspace import ship_package

# Token limits for the context window, a generated answer, and a sampled completion including its prompt.
CONTEXT_TOKENS = 1024
ANSWER_TOKENS = 50
MAX_COMPLETION_TOKENS = 200
# Tokenizer memory usage is many times the input size, so cap each batch. A single larger text is not split.
TOKENIZED_BYTES = 256 << 10

NARRATION_INSTRUCTIONS = (
    "You explain results to the people who asked for them. Each message holds passages that describe a "
    "table and an answer that a tool has computed from it. Put that answer into plain words."
)
OPEN_QUESTION_INSTRUCTIONS = (
    "Each message holds passages from a table's profile and from a conversation about it, and then a question. "
    "Answer it briefly from these passages alone, and say so if they don't hold the answer."
)


def truncate_tokens(
    rows: DataFrame,
    text_col: str,
    limit: int = CONTEXT_TOKENS,
    tokenizer: Loader = load_tokenizer,
) -> DataFrame:
    """Tokenize each full text and add ``token_count``, ``kept_ids`` (the first ``limit`` IDs) and ``truncated``."""
    ship_package(rows.sparkSession)
    get_tokenizer = cache_per_worker(tokenizer)

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches, TOKENIZED_BYTES):
            token_arrays = [pa.array([], pa.list_(pa.int32()))]
            for text_batch in batched(texts.to_pylist(), BATCH_SIZE):
                encodings = get_tokenizer().encode_batch_fast(
                    [text or "" for text in text_batch], add_special_tokens=False
                )
                token_ids = [
                    None if text is None else encoding.ids
                    for text, encoding in zip(text_batch, encodings)
                ]
                token_arrays.append(pa.array(token_ids, pa.list_(pa.int32())))
            yield pa.concat_arrays(token_arrays)

    token_count = F.array_size("_tokens")
    output_exprs = {
        "token_count": token_count,
        "kept_ids": F.slice("_tokens", 1, limit),
        "truncated": token_count > limit,
    }
    return (
        rows.withColumn("_tokens", tokenize(text_col))
        .withColumns(output_exprs)
        .drop("_tokens")
    )


def extract_answers(hits: DataFrame, reader: Loader[Reader]) -> DataFrame:
    """Extract the span of each ``chunk`` that answers its ``question``.

    Adds ``answer``, ``span_start``, ``span_end`` and ``score``.
    """

    def extract_spans(
        model: Reader, questions: list[str], chunks: list[str]
    ) -> list[tuple]:
        answers = []
        for chunk, (start, end, score) in zip(
            chunks, model(questions, chunks), strict=True
        ):
            if not (0 <= start <= end <= len(chunk) and 0 <= score <= 1):
                raise ValueError(
                    f"the reader gave the span {start}:{end} with score {score}"
                )
            answers.append((chunk[start:end], int(start), int(end), float(score)))
        return answers

    output_schema = "answer string, span_start int, span_end int, score double"
    return call_model(hits, reader, extract_spans, ["question", "chunk"], output_schema)


def generate_answers(
    hits: DataFrame,
    model: Loader[LanguageModel],
    tokenizer: Loader = load_tokenizer,
    context_tokens: int = CONTEXT_TOKENS,
    answer_tokens: int = ANSWER_TOKENS,
) -> DataFrame:
    """Generate an answer from a prompt built from each ``chunk`` and ``question``, without sampling.

    Replaces those two columns with ``prompt_tokens``, ``truncated``, ``answer`` (the continuation only)
    and ``new_tokens``. Prompts are truncated so that the answer fits in the model's context window.
    """
    prompts_df = hits.withColumn(
        "_prompt", qa_prompt(F.col("chunk"), F.col("question"))
    ).drop("chunk", "question")
    requests_df = (
        truncate_tokens(
            prompts_df, "_prompt", context_tokens - answer_tokens, tokenizer
        )
        .withColumns(
            {
                "prompt_tokens": F.size("kept_ids"),
                "_budget": F.lit(answer_tokens),
                "_seed": F.lit(0),
            }
        )
        .drop("_prompt", "token_count")
    )
    return _generate_continuations(
        requests_df, model, tokenizer, None
    ).withColumnRenamed("continuation", "answer")


def generate_text(
    rows: DataFrame,
    prompt: str,
    key: str,
    model: Loader[LanguageModel],
    seed: int = 42,
    sampling: SamplingParams = SamplingParams(),
    total_tokens: int = MAX_COMPLETION_TOKENS,
    tokenizer: Loader = load_tokenizer,
) -> DataFrame:
    """Sample one completion per prompt. Returns ``key``, ``prompt_tokens``, ``new_tokens``, ``text`` and ``error``.

    ``text`` is the original prompt plus its continuation, limited to ``total_tokens`` unless the prompt
    alone is longer. Each row's seed is derived from ``seed`` and its key, so task retries produce the same text.
    """
    requests_df = truncate_tokens(
        rows.select(key, prompt), prompt, total_tokens, tokenizer
    ).withColumns(
        {
            "_budget": F.greatest(total_tokens - F.col("token_count"), F.lit(0)),
            "_seed": F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 32)),
        }
    )
    completions_df = _generate_continuations(requests_df, model, tokenizer, sampling)
    full_text = F.concat(prompt, "continuation").alias("text")
    return completions_df.select(
        key,
        F.col("token_count").alias("prompt_tokens"),
        "new_tokens",
        full_text,
        "error",
    )


def chat(rows: DataFrame, instructions: str, model: Loader[ChatModel]) -> DataFrame:
    """Add the chat model's ``reply`` to each ``prompt``."""
    return call_model(
        rows, model, partial(replies, instructions), ["prompt"], "reply string"
    )


def narrate_answers(rows: DataFrame, model: Loader[ChatModel]) -> DataFrame:
    """Explain each computed ``answer`` in prose. Replaces ``context`` with ``prompt`` and ``reply``."""
    prompts_df = rows.withColumn(
        "prompt", narration_prompt(F.col("context"), F.col("answer"))
    ).drop("context")
    return chat(prompts_df, NARRATION_INSTRUCTIONS, model)


def replies(
    instructions: str, model: ChatModel, prompts: Sequence[str]
) -> list[tuple[str]]:
    """Call the chat model, raising ``ValueError`` if any reply is empty or not a string."""
    texts = model(instructions, prompts)
    if not all(isinstance(text, str) and text for text in texts):
        raise ValueError("the chat model gave no text")
    return [(text,) for text in texts]


def _generate_continuations(
    requests_df: DataFrame,
    model: Loader[LanguageModel],
    tokenizer: Loader,
    sampling: SamplingParams | None,
) -> DataFrame:
    get_tokenizer = cache_per_worker(tokenizer)

    def generate(
        language_model: LanguageModel,
        prompts: list[list[int]],
        budgets: list[int],
        seeds: list[int],
    ) -> list[tuple]:
        requests_by_index = {
            i: GenerationRequest(prompt, budget, sampling, seed)
            for i, (prompt, budget, seed) in enumerate(zip(prompts, budgets, seeds))
            if budget > 0
        }
        tokens_by_index = (
            dict(
                zip(
                    requests_by_index,
                    language_model(list(requests_by_index.values())),
                    strict=True,
                )
            )
            if requests_by_index
            else {}
        )
        if any(len(tokens) > budgets[i] for i, tokens in tokens_by_index.items()):
            raise ValueError(
                "the language model gave more tokens than it was asked for"
            )
        continuations = [list(tokens_by_index.get(i, [])) for i in range(len(prompts))]
        return [
            (get_tokenizer().decode(tokens), len(tokens)) for tokens in continuations
        ]

    input_cols = ["kept_ids", "_budget", "_seed"]
    return call_model(
        requests_df,
        model,
        generate,
        input_cols,
        "continuation string, new_tokens int",
        consumed=input_cols,
    )
