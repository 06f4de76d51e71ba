"""Storage and nearest-neighbour search queries over embeddings from an external encoder."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.vectors import squared_length
from tablelens.operators.block_search import Search
from tablelens.operators.neighbours import nearest
from tablelens.plans.indexing import (
    append_vectors,
    extend_cell_index,
    search_cell_index,
    store_cell_index,
)
from tablelens.sources.tables import read_table
from tablelens.workspace import new_scratch_path

TOP_5_SEARCH = Search(k=5, query_key=("query_id",), item_key=("vec_id",))

_HIT_COLUMNS = ("query_id", "hit_rank", "vec_id")


def knn_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest passages for each query vector by L2 distance."""
    return nearest(*_read_queries_and_passages(spark, data_dir), TOP_5_SEARCH).select(
        *_HIT_COLUMNS, "distance"
    )


def knn_in_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest passages within each query's collection."""
    config = replace(TOP_5_SEARCH, k=3, within=("collection_id",))
    hits = nearest(
        *_read_queries_and_passages(spark, data_dir, "collection_id"), config
    )
    return hits.select("query_id", "hit_rank", "collection_id", "vec_id", "distance")


def knn_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five passages for each query vector by cosine similarity."""
    config = replace(TOP_5_SEARCH, cosine=True, decimals=9)
    return nearest(*_read_queries_and_passages(spark, data_dir), config).select(
        *_HIT_COLUMNS, "similarity"
    )


def knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate five nearest passages, probing only nearby index cells."""
    queries, passages = _read_queries_and_passages(spark, data_dir)
    index = store_cell_index(
        passages, queries, TOP_5_SEARCH, new_scratch_path(spark, "cells")
    )
    return search_cell_index(index, queries, TOP_5_SEARCH).select(
        *_HIT_COLUMNS, "distance"
    )


def knn_indexed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five nearest passages, pruning index cells by their radius."""
    queries, passages = _read_queries_and_passages(spark, data_dir)
    index = store_cell_index(
        passages, None, TOP_5_SEARCH, new_scratch_path(spark, "cells")
    )
    return search_cell_index(index, queries, TOP_5_SEARCH, exact=True).select(
        *_HIT_COLUMNS, "distance"
    )


def knn_appended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact five nearest passages from an index built incrementally in quarterly batches."""
    queries = _read_queries_and_passages(spark, data_dir)[0]
    output_path = new_scratch_path(spark, "cells")
    for batch_name, vectors in _iter_quarterly_batches(spark, data_dir):
        index = extend_cell_index(
            vectors.select("vec_id", "embedding"),
            None,
            TOP_5_SEARCH,
            output_path,
            batch_name,
        )
    return search_cell_index(index, queries, TOP_5_SEARCH, exact=True).select(
        *_HIT_COLUMNS, "distance"
    )


def vector_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the passages in quarterly batches and report whether each was stored or quarantined."""
    output_path = new_scratch_path(spark, "vectors")
    for batch_name, vectors in _iter_quarterly_batches(spark, data_dir):
        tables = append_vectors(vectors, output_path, batch_name)

    squared_norm = squared_length(F.col("embedding")).alias("squared_length")
    stored = tables.read("vectors").select(
        "vec_id", "collection_id", F.lit("stored").alias("status"), squared_norm
    )
    return stored.union(
        tables.read("quarantine").select(
            "vec_id", "collection_id", "reason", F.lit(None)
        )
    )


def _iter_quarterly_batches(
    spark: SparkSession, data_dir: str
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(batch_name, passages)`` per quarter of ``added_at``, or one empty batch if there are no passages."""
    vectors = read_table(spark, data_dir, "passage_vectors")
    quarter = F.format_string("%d-Q%d", F.year("added_at"), F.quarter("added_at"))
    for batch_name in vectors.agg(F.sort_array(F.collect_set(quarter))).first()[0] or [
        "none"
    ]:
        yield batch_name, vectors.filter(quarter == batch_name)


def _read_queries_and_passages(
    spark: SparkSession, data_dir: str, *shared_columns: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "query_vectors").select(
            "query_id", *shared_columns, "embedding"
        ),
        read_table(spark, data_dir, "passage_vectors").select(
            "vec_id", *shared_columns, "embedding"
        ),
    )
