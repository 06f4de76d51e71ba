"""Multi-turn generation in which each reply becomes retrieval context for later questions.

Each conversation is inherently sequential, so it is processed in *waves*: bounded batches of exchanges. Spark
searches the history from before the wave; each task only adds the text generated during the wave.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby, takewhile, zip_longest
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablelens.functions.text import CHUNK_SIZE, NARRATION_PROMPT, QA_PROMPT
from tablelens.models.interfaces import ChatModel, Loader, TextEncoder, cache_per_worker
from tablelens.operators.batches import slice_batches
from tablelens.operators.chat_retrieval import TURN_KEY, search_full_chunks
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.generation import (
    NARRATION_INSTRUCTIONS,
    OPEN_QUESTION_INSTRUCTIONS,
    replies,
)
from tablelens.operators.model_calls import BATCH_SIZE, call_with_row_fallback
from tablelens.operators.ordering import top_n_per_group
from tablelens.operators.retrieval import DISTANCE_DECIMALS, DEFAULT_TOP_K
from tablelens.sources.stored import StoredTable
from tablelens.workspace import get_task_count

EXCHANGES_PER_WAVE = 1000
REPLY_SCHEMA = "conv_id long, turn long, answer string, history_chars long, prompt string, reply string, error string"

_EXCHANGES_PER_BATCH = 256


def generate_next_wave(
    pending: DataFrame,
    completed: DataFrame,
    profile: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    max_exchanges: int = EXCHANGES_PER_WAVE,
    chunk_size: int = CHUNK_SIZE,
    known: StoredTable | None = None,
) -> DataFrame:
    """Generate replies for each conversation's next ``pending`` exchanges: at least one, at most ``max_exchanges``.

    ``pending`` has columns ``(conv_id, turn, question, answer)``. ``completed`` and the result use ``REPLY_SCHEMA``.
    If the answer is null, the model first generates one from the question's context. If that fails, the exchange gets
    only an ``error`` and is not added to the history. ``known`` caches embeddings of completed chunks for later waves.
    """
    wave = top_n_per_group(pending, ["conv_id"], ["turn"], max_exchanges, "place")
    history = completed.select(
        *TURN_KEY, F.concat_ws("", "answer", "reply").alias("text")
    )
    history = history.join(pending.select("conv_id").distinct(), "conv_id", "left_semi")
    candidates, tail_chunks = search_full_chunks(
        wave, history, profile, encoder, DEFAULT_TOP_K, chunk_size, known
    )
    hits = candidates.groupBy(*TURN_KEY).agg(
        F.collect_list(F.struct("distance", "chunk_no", "chunk")).alias("hits")
    )
    questions = wave.select(
        *TURN_KEY,
        "answer",
        F.when(F.isnull("answer"), F.col("question")).alias("question")
    )
    # Force sort-merge joins: chunks and vectors compress so well that Spark would try to broadcast gigabytes of them.
    inputs = questions.join(tail_chunks.hint("merge"), list(TURN_KEY)).join(
        hits.hint("merge"), list(TURN_KEY), "left"
    )

    generator = _ReplyGenerator(
        cache_per_worker(model),
        cache_per_worker(encoder.load),
        encoder.batch_size,
        chunk_size,
    )
    schema = to_arrow_schema(StructType.fromDDL(REPLY_SCHEMA))

    def generate_partition_replies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_exchanges(batches), itemgetter("conv_id"))
        waves = (
            _take_contiguous_exchanges(conversation)
            for _, conversation in conversations
        )
        results = (
            result
            for wave_batch in batched(waves, BATCH_SIZE)
            for result in generator.talk(wave_batch)
        )
        for result_batch in batched(results, _EXCHANGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(result_batch), schema)

    num_partitions = get_task_count(
        pending.sparkSession, pending.count(), _EXCHANGES_PER_BATCH
    )
    sorted_inputs = inputs.repartition(num_partitions, "conv_id").sortWithinPartitions(
        *TURN_KEY
    )
    return sorted_inputs.mapInArrow(generate_partition_replies, REPLY_SCHEMA)


def _iter_exchanges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in slice_batches(batches):
        for exchange, vector in zip(
            batch.drop_columns("embedding").to_pylist(), batch["embedding"]
        ):
            yield exchange | {"embedding": vector.values.to_numpy().astype(np.float64)}


def _take_contiguous_exchanges(exchanges: Iterator[dict]) -> list[dict]:
    """Return a conversation's pending exchanges until a completed one intervenes. The next wave resumes after it."""
    first = next(exchanges)
    return [
        first,
        *takewhile(
            lambda exchange: exchange["history_chars"] == first["history_chars"],
            exchanges,
        ),
    ]


@dataclass
class _ConversationMemory:
    """The tail of a conversation's history: the partial chunk at the start of the wave, plus chunks added since."""

    first_chunk_no: int
    history_chars: int
    chunks: list[str] = field(default_factory=list)
    vectors: list[np.ndarray] = field(default_factory=list)

    def context(self, exchange: dict) -> str:
        hits = [
            (hit["distance"], hit["chunk_no"], hit["chunk"])
            for hit in exchange["hits"] or []
        ]
        if self.chunks:
            distances = (
                np.square(np.array(self.vectors) - exchange["embedding"])
                .sum(axis=1)
                .round(DISTANCE_DECIMALS)
            )
            top_indices = np.argsort(distances, kind="stable")[:DEFAULT_TOP_K]
            hits += [
                (distances[idx], self.first_chunk_no + idx, self.chunks[idx])
                for idx in top_indices
            ]
        return ",".join(chunk for _, _, chunk in sorted(hits)[:DEFAULT_TOP_K])


@dataclass(frozen=True)
class _ReplyGenerator:
    model: Loader[ChatModel]
    encoder: Loader[TextEncoder]
    encoder_batch: int
    size: int

    def talk(self, waves: Sequence[list[dict]]) -> Iterator[dict]:
        """Generate replies for several conversations in lockstep, batching one exchange from each per model call."""
        memories = [
            _ConversationMemory(wave[0]["chunk_no"], wave[0]["history_chars"])
            for wave in waves
        ]
        self._remember(
            (memory, wave[0]["chunk"]) for memory, wave in zip(memories, waves)
        )
        for step in zip_longest(*waves):
            active = [
                (memory, dict(exchange))
                for memory, exchange in zip(memories, step)
                if exchange
            ]
            for memory, exchange in active:
                exchange.update(
                    history_chars=memory.history_chars, context=memory.context(exchange)
                )
            unanswered = [
                exchange for _, exchange in active if exchange["answer"] is None
            ]
            prompts = [
                QA_PROMPT % (exchange["context"], exchange["question"])
                for exchange in unanswered
            ]
            self._ask(OPEN_QUESTION_INSTRUCTIONS, prompts, unanswered, "answer")

            answered = [
                exchange for _, exchange in active if exchange["answer"] is not None
            ]
            for exchange in answered:
                exchange["prompt"] = NARRATION_PROMPT % (
                    exchange["context"],
                    exchange["answer"],
                )
            self._ask(
                NARRATION_INSTRUCTIONS,
                [exchange["prompt"] for exchange in answered],
                answered,
                "reply",
            )

            history_updates = []
            for memory, exchange in active:
                yield exchange
                text = (exchange["answer"] or "") + (exchange.get("reply") or "")
                memory.history_chars += len(text)
                history_updates.append((memory, text))
            self._remember(history_updates)

    def _ask(
        self,
        instructions: str,
        prompts: Sequence[str],
        exchanges: Sequence[dict],
        output_key: str,
    ) -> None:
        """Call the model and store each exchange's response under ``output_key``, or its failure under ``error``."""
        if prompts:
            outcomes = call_with_row_fallback(
                self.model(), partial(replies, instructions), list(zip(prompts)), 1
            )
            for exchange, outcome in zip(exchanges, outcomes):
                exchange[output_key], exchange["error"] = outcome

    def _remember(
        self, history_updates: Iterable[tuple[_ConversationMemory, str | None]]
    ) -> None:
        """Append each text to its memory's last chunk, re-chunk it, and embed all new or changed chunks."""
        changed_chunks = []
        for memory, text in history_updates:
            if text:
                tail_text = "".join(memory.chunks[-1:]) + text
                chunks = [
                    tail_text[start : start + self.size]
                    for start in range(0, len(tail_text), self.size)
                ]
                memory.chunks[-1:], memory.vectors[-1:] = chunks, []
                changed_chunks += [(memory, chunk) for chunk in chunks]
        for batch in batched(changed_chunks, self.encoder_batch):
            vectors = np.asarray(
                self.encoder()([chunk for _, chunk in batch]), dtype=np.float32
            )
            for (memory, _), vector in zip(batch, vectors, strict=True):
                memory.vectors.append(vector)
