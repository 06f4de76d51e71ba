"""Streaming queries. Each replays a full table in at least three micro-batches, then reads the final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.columns import column_types, finite, non_numeric_columns
from tablelens.operators.filters import select_columns
from tablelens.operators.requests import paginate_valid_trends
from tablelens.plans.indexing import index_documents
from tablelens.plans.loading import LEDGER_SCHEMA
from tablelens.plans.modelling import train_regression
from tablelens.queries import lender
from tablelens.queries.lender import (
    CONTACT_FORMATS,
    CREDIT_FEATURES,
    CREDIT_TERMS,
    ROW_KEY,
)
from tablelens.sources.files import number_in_name
from tablelens.sources.stored import OutputFolder
from tablelens.sources.tables import read_table, create_local_table
from tablelens.streaming import documents, tables
from tablelens.streaming.sources import batch_size, replay
from tablelens.workspace import (
    LISTING_TASKS_SETTING,
    new_scratch_path,
    clone_session,
    get_task_count,
)

NUM_BATCHES = 3
ROWS_PER_STATE_PARTITION = 100_000


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports as a stream, and return the accepted and rejected record counts per file."""
    uploads = read_table(spark, data_dir, "csv_files")
    output = _create_output_folder(spark)
    input_dir = lender.unpack_csv_uploads(spark, data_dir)
    files_per_batch = batch_size(uploads.count(), NUM_BATCHES)
    session = clone_session(
        spark, {LISTING_TASKS_SETTING: spark.sparkContext.defaultParallelism}
    )
    tables.load_csv_stream(
        session, input_dir, lender.get_export_schema(), output.path, files_per_batch
    ).awaitTermination()
    output.table("ledger").create_if_absent(LEDGER_SCHEMA)
    file_id = number_in_name(F.col("source_file")).alias("file_id")
    ledger = output.read("ledger").select(file_id, "accepted", "rejected")
    return uploads.select("file_id", "path").join(ledger, "file_id", "left")


def stream_clean_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and standardize the contacts as they arrive."""
    contacts = read_table(spark, data_dir, "contacts")
    rules = read_table(spark, data_dir, "variant_rules")
    stream_df = replay(contacts, NUM_BATCHES)
    num_partitions = _get_state_partition_count(contacts)
    output = _create_output_folder(spark)
    tables.clean_stream(
        stream_df, CONTACT_FORMATS, rules, output.path, partitions=num_partitions
    ).awaitTermination()
    return output.read("cleaned")


def stream_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running value counts for the string and boolean columns as applications arrive."""
    applicants = read_table(spark, data_dir, "applicants")
    output = _create_output_folder(spark)
    non_numeric_df = applicants.select(ROW_KEY, *non_numeric_columns(applicants))
    stream_df = replay(non_numeric_df, NUM_BATCHES)
    num_partitions = _get_state_partition_count(non_numeric_df)
    tables.count_stream_values(
        stream_df, ROW_KEY, output.path, partitions=num_partitions
    ).awaitTermination()
    return output.read("value_counts")


def stream_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append data points for the valid trend requests as applications arrive, and return a summary per request."""
    applicants = read_table(spark, data_dir, "applicants")
    output = _create_output_folder(spark)
    pages = paginate_valid_trends(
        read_table(spark, data_dir, "analysis_requests"), column_types(applicants)
    )
    trends = {request_id: trend for page in pages for request_id, trend in page.items()}
    required_columns = {
        ROW_KEY,
        *(name for trend in trends.values() for name in (trend.x, trend.y)),
    }
    required_columns |= {
        trend.condition.column for trend in trends.values() if trend.condition
    }
    stream_df = replay(
        select_columns(applicants, sorted(required_columns)), NUM_BATCHES
    )
    tables.append_stream_trend_points(
        stream_df, trends, ROW_KEY, output.path
    ).awaitTermination()

    y = finite("y")
    aggregates = {
        "points": F.count("*"),
        "y_mean": F.avg(y),
        "y_min": F.min(y),
        "y_max": F.max(y),
    }
    summaries = (
        output.read("points")
        .groupBy("request_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    request_ids = create_local_table(
        spark, [(request_id,) for request_id in trends], "request_id long"
    )
    return request_ids.join(summaries, "request_id", "left").fillna(0, "points")


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the credit limit of incoming applications with a saved model."""
    model_output = _create_output_folder(spark)
    output = _create_output_folder(spark)
    applicants = read_table(spark, data_dir, "applicants").select(
        ROW_KEY, *CREDIT_FEATURES, *CREDIT_TERMS
    )
    train_regression(
        applicants, CREDIT_TERMS, CREDIT_FEATURES, model_output.path, ROW_KEY
    )
    stream_df = replay(applicants, NUM_BATCHES)
    model_table = model_output.table("model")
    tables.score_stream(
        stream_df, model_table, ROW_KEY, output.path, targets=["credit_limit"]
    ).awaitTermination()
    return output.read("scores").drop("target")


def stream_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chunk, embed and index the reports as they are uploaded."""
    output = _create_output_folder(spark)
    documents.index_document_stream(
        _replay_table(spark, data_dir, "reports"), output.path
    ).awaitTermination()
    return lender.describe_vectors(output.read("vectors")).select(
        "doc_id", "chunk_no", "chunk", "nonzero", "peak"
    )


def stream_retrieve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the three nearest indexed chunks for each incoming question."""
    reports = read_table(spark, data_dir, "reports", spread=True)
    output = _create_output_folder(spark)
    index = index_documents(reports, f"{output.path}/vectors", "reports", bucketed=True)
    questions = _replay_table(spark, data_dir, "questions")
    documents.retrieve_for_question_stream(
        questions, index, output.path
    ).awaitTermination()
    return output.read("hits").select(
        "question_id", "hit_rank", "doc_id", "chunk_no", "distance"
    )


def stream_chat_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each conversation's memory from a stream with late, out-of-order or duplicate messages."""
    turns = read_table(spark, data_dir, "chat_turns")
    output = _create_output_folder(spark)
    stream_df = replay(turns, NUM_BATCHES)
    num_partitions = _get_state_partition_count(turns)
    documents.update_memories_from_stream(
        stream_df, output.path, partitions=num_partitions
    ).awaitTermination()
    return documents.read_current_memories(output)


def _replay_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(read_table(spark, data_dir, table_name), NUM_BATCHES)


def _get_state_partition_count(table: DataFrame) -> int:
    return get_task_count(table.sparkSession, table.count(), ROWS_PER_STATE_PARTITION)


def _create_output_folder(spark: SparkSession) -> OutputFolder:
    return OutputFolder(spark, new_scratch_path(spark, "stream"))
