"""Streaming document indexing, chunk retrieval and conversation memory updates.

``trigger_interval`` is the micro-batch interval (see ``start_foreach_batch_sink``), and ``partitions`` is the
number of state store partitions (see ``with_rocksdb_state_store``).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.operators.conversations import build_block_memories, merge_block_memories
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.ordering import top_row_per_group
from tablelens.operators.retrieval import build_index, retrieve_chunks
from tablelens.plans.indexing import read_current_chunks, require_dimension
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.streaming.sinks import (
    start_foreach_batch_sink,
    start_update_sink,
    with_rocksdb_state_store,
)


def index_document_stream(
    stream: DataFrame,
    output_dir: str,
    encoder: Encoder = WORD_COUNTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Chunk and embed ``(doc_id, text)`` rows and append them to ``vectors``."""
    vectors_table = OutputFolder(stream.sparkSession, output_dir).table("vectors")
    require_dimension(vectors_table, encoder.dimension)
    return start_foreach_batch_sink(
        build_index(stream, encoder), output_dir, vectors_table.append, trigger_interval
    )


def retrieve_for_question_stream(
    stream: DataFrame,
    index: StoredTable,
    output_dir: str,
    encoder: Encoder = WORD_COUNTS,
    k: int = 3,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each question's nearest chunks to ``hits``, or the question to ``unmatched`` if there are none.

    Each micro-batch searches the latest version of the index. A bucketed index is pruned to the relevant buckets.
    """
    require_dimension(index, encoder.dimension)
    tables = OutputFolder(stream.sparkSession, output_dir)

    def process_batch(questions_df: DataFrame, batch_name: str) -> None:
        chunks_df = read_current_chunks(index, questions_df)
        hits_df = tables.table("hits").append(
            retrieve_chunks(questions_df, chunks_df, encoder, k), batch_name
        )
        tables.table("unmatched").append(
            questions_df.join(hits_df, "question_id", "left_anti"), batch_name
        )

    return start_foreach_batch_sink(stream, output_dir, process_batch, trigger_interval)


def update_memories_from_stream(
    stream: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Update the table behind ``read_current_memories`` from a stream that may have late or duplicate messages.

    Turns can arrive arbitrarily late, so there is no watermark. The state store holds the turns of each block of
    each conversation. A micro-batch never reads previous output and appends only the changed blocks to
    ``memories``, regardless of conversation length.
    """
    memories_table = OutputFolder(stream.sparkSession, output_dir).table("memories")
    blocks_df = with_rocksdb_state_store(build_block_memories(stream), partitions)
    return start_update_sink(
        blocks_df, output_dir, memories_table, memories_table.append, trigger_interval
    )


def read_current_memories(tables: OutputFolder) -> DataFrame:
    """Return one row per conversation from the output of ``update_memories_from_stream``."""
    return merge_block_memories(_read_latest_blocks(tables))


def compact_memories(tables: OutputFolder) -> None:
    """Rewrite ``memories`` with only the latest version of each block. The stream must be stopped during compaction."""
    tables.table("memories").replace(_read_latest_blocks(tables))


def _read_latest_blocks(tables: OutputFolder) -> DataFrame:
    return top_row_per_group(
        tables.read("memories"), ["conv_id", "block"], [F.desc("turns")]
    )
