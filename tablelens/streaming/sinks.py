"""Streaming sinks that write to stored tables with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablelens.sources.stored import StoredTable
from tablelens.workspace import PARTITIONS_SETTING, clone_session

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_foreach_batch_sink(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its name, checkpointing to ``<output_dir>/checkpoint``.

    After a restart, Spark replays the unfinished batch under the same name, and stored tables commit
    each name only once. With a ``trigger_interval``, such as "1 minute", the query runs until stopped;
    otherwise it processes all available data and terminates.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: write_batch(df, f"stream-{batch_id}")
    )
    return _start_query(writer, output_dir, trigger_interval)


def start_parquet_sink(
    stream: DataFrame, output_dir: str, name: str, trigger_interval: str | None
) -> StreamingQuery:
    """Append a stream to the Parquet directory ``name`` using Spark's file sink, whose cost doesn't grow over time."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", f"{output_dir}/{name}"),
        output_dir,
        trigger_interval,
    )


def start_update_sink(
    aggregated_df: DataFrame,
    output_dir: str,
    table: StoredTable,
    write_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Pass each batch's updated groups to ``write_batch``, which must write them to ``table`` in one action under the batch name."""

    def write_batch_idempotently(updates_df: DataFrame, batch_name: str) -> None:
        if table.has(batch_name):
            # The batch was committed before the restart, but the state store only advances if its rows are computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            write_batch(updates_df, batch_name)

    return start_foreach_batch_sink(
        aggregated_df, output_dir, write_batch_idempotently, trigger_interval, "update"
    )


def with_rocksdb_state_store(
    stream: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Return the stream configured to use a RocksDB state store with ``num_partitions`` partitions.

    Spark reads both settings from the session on first start and they can't change later. Each partition
    writes several files per batch regardless of size, so the count should match the stream's volume rather
    than the session default. The stream is therefore bound to a cloned session. Await or stop it through
    its query handle, since the original session's ``streams`` won't list it.
    """
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    stream.createTempView(view_name)
    try:
        return clone_session(
            spark,
            {PARTITIONS_SETTING: num_partitions, STATE_STORE_SETTING: ROCKSDB_PROVIDER},
        ).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def _start_query(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
