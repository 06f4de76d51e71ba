"""Test broadcast behaviour and peak memory per task. All chat turns, texts and vectors are synthetic."""

import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from tablelens.models.standins import TemplateChatModel
from tablelens.operators import cell_index
from tablelens.operators.block_search import Search
from tablelens.operators.chat_feedback import REPLY_SCHEMA, generate_next_wave
from tablelens.operators.conversations import with_answers
from tablelens.operators.embedding import embed
from tablelens.operators.generation import chat, truncate_tokens
from tablelens.operators.geometry import as_vectors
from tablelens.operators.joins import BROADCAST_CONFIG_KEY
from tablelens.operators.neighbours import BLOCK_ROWS, nearest
from tablelens.operators.retrieval import assemble_context
from tablelens.plans.indexing import extend_cell_index, search_cell_index
from tablelens.queries import chat as chat_queries
from tablelens.sources.stored import OutputFolder
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.sessions import settings

MIB = 1 << 20
TOP_5_SEARCH = Search(5, ["query"], ["item"])


def test_wave_does_not_broadcast_answers_or_chunks(table):
    turns_df = table(
        "conv_id long, turn long, role string, text string",
        [(1, 0, "user", "mean?"), (1, 1, "agent", "5")],
    )
    pending_df = with_answers(turns_df)
    wave_df = generate_next_wave(
        pending_df, table(REPLY_SCHEMA, []), "columns: income " * 100, TemplateChatModel
    )
    assert "BroadcastExchange" not in get_physical_plan(pending_df) + get_physical_plan(
        wave_df
    )
    assert collect_rows(wave_df, "turn", "answer", "error") == [(0, "5", None)]


@pytest.fixture
def stored_chat(spark, table, output, monkeypatch):
    """Patch the chat queries to read the output tables of a completed job."""
    tables = OutputFolder(spark, output)
    key_schema = "question_id long, session_id long"
    tables.table("replies").append(
        table(REPLY_SCHEMA, [(1, 7, "5", 0, "prompt", "five", None)])
    )
    tables.table("answers").append(
        table(f"{key_schema}, figures long", [(i, 1, 1) for i in range(5000)])
    )
    tables.table("kinds").append(
        table(f"{key_schema}, kind string", [(7, 1, "figure"), (8, 1, "skipped")])
    )
    for name in ("read_table", "chat_about_table", "reply_to_all_questions"):
        monkeypatch.setattr(chat_queries, name, lambda *_, **__: tables)


def test_chat_answer_job_does_not_broadcast_replies(spark, stored_chat):
    result_df = chat_queries.chat_answer_job(spark, "")
    assert "BroadcastExchange" not in get_physical_plan(result_df)
    assert collect_rows(result_df, "question_id", "figures", "reply") == [
        (7, 1, "five")
    ]


def test_open_chat_job_does_not_broadcast_replies(spark, stored_chat):
    result_df = chat_queries.open_chat_job(spark, "")
    assert "BroadcastExchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("kind", "reply"), [("figure", "five"), ("skipped", None)]
    )


@pytest.fixture
def run_task(spark, monkeypatch):
    """Return a function that runs the last captured Arrow UDF on one batch and returns (output rows, peak bytes)."""
    captured_funcs = []
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    arrow_udf = F.arrow_udf

    def capture(func):
        captured_funcs.append(func)
        return func

    def run(batch):
        row_count = 0
        baseline = pa.total_allocated_bytes()
        arrow_peak = 0
        tracemalloc.start()
        try:
            for result in captured_funcs[-1](iter([batch])):
                row_count, arrow_peak = row_count + len(result), max(
                    arrow_peak, pa.total_allocated_bytes() - baseline
                )
            return row_count, arrow_peak + tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(
        dataframe_cls,
        "mapInArrow",
        lambda df, func, schema: map_in_arrow(df, capture(func), schema),
    )
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda data_type: lambda func: arrow_udf(data_type)(capture(func)),
    )
    return run


def vectors(key, count, dimension=384, **constants):
    matrix = (
        np.random.default_rng(count).normal(size=(count, dimension)).astype(np.float32)
    )
    constant_columns = {name: [value] * count for name, value in constants.items()}
    return pa.record_batch(
        {key: np.arange(count), "embedding": as_vectors(matrix), **constant_columns}
    )


def batch_to_df(spark, batch):
    return spark.createDataFrame(pa.table(batch))


def test_centroid_assignment_of_full_batch_uses_bounded_memory(spark, run_task):
    centroids_df = batch_to_df(spark, vectors("item", 70))
    cell_index._find_nearest_nodes(
        batch_to_df(spark, vectors("query", 1)),
        centroids_df,
        replace(TOP_5_SEARCH, k=1),
    )
    row_count, peak_bytes = run_task(vectors("query", 10_000))
    assert row_count == 10_000 and peak_bytes < 40 * MIB


def test_full_batch_search_bounds_memory_and_candidate_count(spark, run_task):
    search = replace(TOP_5_SEARCH, cosine=True, decimals=9)
    nearest(
        batch_to_df(spark, vectors("query", 100)),
        batch_to_df(spark, vectors("item", 1)),
        search,
    )
    row_count, peak_bytes = run_task(vectors("item", 10_000))
    assert 500 <= row_count < 2000 and peak_bytes < 40 * MIB


def test_breaks_ties_by_lowest_key_across_batch_slices(spark):
    distinct = vectors("item", 40)
    duplicates = distinct.take(np.arange(6000) % 40).set_column(
        0, "item", pa.array(np.arange(6000)[::-1])
    )
    queries_df = batch_to_df(spark, distinct[39:]).withColumnRenamed("item", "query")
    hits_df = nearest(
        queries_df,
        batch_to_df(spark, duplicates).coalesce(1),
        replace(TOP_5_SEARCH, cosine=True, decimals=9),
    )
    assert_same_rows(
        hits_df.select("hit_rank", "item"), [(rank + 1, 40 * rank) for rank in range(5)]
    )


def test_exact_search_of_appended_batches_does_not_replicate_query_per_cell(
    spark, output, monkeypatch
):
    def spy_nearest(queries, items, search, **options):
        hits_df = nearest(queries, items, search, **options)
        if search.radii and "cell" in hits_df.columns:
            hit_dtypes.extend(data_type for _, data_type in hits_df.dtypes)
        return hits_df

    search = replace(TOP_5_SEARCH, dimension=8)
    hit_dtypes = []
    queries_df = batch_to_df(spark, vectors("query", 5, 8))
    items_df = batch_to_df(spark, vectors("item", 300, 8))
    for half in range(2):
        index = extend_cell_index(
            items_df.where(f"item % 2 = {half}"), None, search, output, f"half{half}"
        )
    monkeypatch.setattr(cell_index, "nearest", spy_nearest)
    result_df = search_cell_index(index, queries_df, search, exact=True)
    assert hit_dtypes and "array<float>" not in hit_dtypes
    assert_same_rows(
        result_df, nearest(queries_df, items_df, search).select(result_df.columns)
    )


def test_cell_assignment_uses_one_python_worker_per_task_and_matches_non_broadcast_result(
    spark,
):
    items_df = batch_to_df(spark, vectors("item", 3000))
    branches_df = batch_to_df(spark, vectors("branch", 4))
    cells_df = batch_to_df(spark, vectors("cell", 30)).withColumn(
        "branch", F.col("cell") % 4
    )
    assigned_df = cell_index._place(
        items_df.coalesce(1), branches_df, cells_df, TOP_5_SEARCH
    )
    assert get_physical_plan(assigned_df).count("MapInArrow (") == 1
    assert assigned_df.columns == [
        "item",
        "branch",
        "_from_branch",
        "embedding",
        "cell",
        "_from_cell",
    ]

    with settings(spark, **{BROADCAST_CONFIG_KEY: "-1"}):
        tiled_df = cell_index._place(items_df, branches_df, cells_df, TOP_5_SEARCH)
    assert assigned_df.dtypes == tiled_df.dtypes and assigned_df.count() == 3000
    assert_same_rows(
        *(
            df.withColumn("embedding", F.xxhash64("embedding"))
            for df in (assigned_df, tiled_df)
        ),
        rel=0,
    )


@pytest.fixture
def watch_tiles(monkeypatch, no_broadcast):
    """Return a function that wraps each UDF call of a tiled search in ``wrapper(func, queries, items)`` on the worker."""
    apply_in_arrow = PandasCogroupedOps.applyInArrow

    def install_wrapper(wrapper):
        def patched_apply(cogrouped, func, schema):
            return apply_in_arrow(
                cogrouped, lambda queries, items: wrapper(func, queries, items), schema
            )

        monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", patched_apply)

    return install_wrapper


@pytest.mark.parametrize(
    ("query_count", "item_count"), [(100, BLOCK_ROWS), (BLOCK_ROWS, 100)]
)
def test_full_tile_search_uses_bounded_memory(
    spark, watch_tiles, query_count, item_count
):
    def measure_peak_memory(func, tile_queries, tile_items):
        tracemalloc.start()
        try:
            return func(tile_queries, tile_items)
        finally:
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    search = replace(TOP_5_SEARCH, k=1)
    peak_bytes = spark.sparkContext.accumulator(0)
    queries = vectors("query", query_count)
    items = vectors("item", item_count)
    watch_tiles(measure_peak_memory)
    hits = collect_rows(
        nearest(batch_to_df(spark, queries), batch_to_df(spark, items), search),
        "query",
        "item",
    )

    query_matrix, item_matrix = (
        batch["embedding"].values.to_numpy().reshape(len(batch), -1).astype(float)
        for batch in (queries, items)
    )
    nearest_ids = (
        np.square(item_matrix).sum(axis=1) - 2 * query_matrix @ item_matrix.T
    ).argmin(axis=1)
    assert sorted(hits) == list(enumerate(nearest_ids.tolist()))
    assert 0 < peak_bytes.value < 25 * MIB


def test_only_small_groups_are_batched_into_one_udf_call(spark, watch_tiles):
    def count_calls(func, tile_queries, tile_items):
        group_ids = set(tile_items["shelf"].to_pylist())
        calls.add(1)
        mixed_large_group_calls.add(int(len(group_ids) > 1 and min(group_ids) < 20))
        return func(tile_queries, tile_items)

    calls = spark.sparkContext.accumulator(0)
    mixed_large_group_calls = spark.sparkContext.accumulator(0)
    queries_df = batch_to_df(spark, vectors("query", 220, 8)).withColumn(
        "shelf", F.col("query")
    )
    group_key = F.expr("if(item < 2000, item % 20, item - 1980)")
    items_df = batch_to_df(spark, vectors("item", 2200, 8)).withColumn(
        "shelf", group_key
    )
    watch_tiles(count_calls)
    hits_df = nearest(
        queries_df,
        items_df,
        replace(TOP_5_SEARCH, within=["shelf"], dimension=8),
        block_rows=100,
    )
    assert len(hits_df.collect()) == 20 * 5 + 200
    assert mixed_large_group_calls.value == 0 and 20 < calls.value <= 25


def test_breaks_ties_by_lowest_key_across_tile_slices(spark, no_broadcast):
    distinct = vectors("item", 40)
    duplicates = distinct.take(np.arange(6000) % 40).set_column(
        0, "item", pa.array(np.arange(6000)[::-1])
    )
    queries_df = batch_to_df(spark, distinct[39:]).withColumnRenamed("item", "query")
    hits_df = nearest(queries_df, batch_to_df(spark, duplicates), TOP_5_SEARCH)
    assert_same_rows(
        hits_df.select("hit_rank", "item"), [(rank + 1, 40 * rank) for rank in range(5)]
    )


def test_radius_search_matching_every_branch_uses_bounded_memory(spark, run_task):
    branches_df = batch_to_df(spark, vectors("item", 500, radius=99.0))
    queries = vectors("query", 100, reach=1.0)
    cell_index._find_nearest_nodes(
        batch_to_df(spark, queries),
        branches_df,
        replace(TOP_5_SEARCH, radii=("reach", "radius")),
    )
    row_count, peak_bytes = run_task(queries)
    assert row_count == 50_000 and peak_bytes < 20 * MIB


def test_full_batch_embedding_and_chunk_retrieval_use_bounded_memory(
    spark, table, run_task
):
    embed(table("text string", []), "text")
    row_count, peak_bytes = run_task(pa.array([f"question {i}" for i in range(10_000)]))
    assert row_count == 10_000 and peak_bytes < 30 * MIB

    chunks_df = batch_to_df(spark, vectors("item", 9, chunk="text " * 200))
    nearest(
        batch_to_df(spark, vectors("query", 1)), chunks_df, TOP_5_SEARCH, few_items=True
    )
    row_count, peak_bytes = run_task(vectors("query", 10_000))
    assert row_count == 50_000 and peak_bytes < 60 * MIB


def test_long_prompts_are_not_broadcast_or_deserialized_all_at_once(table, run_task):
    chat(table("prompt string", []), "", TemplateChatModel)
    row_count, peak_bytes = run_task(
        pa.record_batch({"prompt": ["😀" + "text " * 1000] * 5000})
    )
    assert row_count == 5000 and peak_bytes < 20 * MIB

    hits_df = table("question_id long, hit_rank int, chunk string", [(1, 1, "text")])
    assert "BroadcastExchange" not in get_physical_plan(
        assemble_context(table("question_id long", [(1,)]), hits_df)
    )


def test_tokenizing_long_texts_uses_bounded_memory(table, run_task):
    def encode_as_bytes(texts, add_special_tokens):
        return [SimpleNamespace(ids=list(text.encode())) for text in texts]

    truncate_tokens(
        table("text string", []),
        "text",
        tokenizer=lambda: SimpleNamespace(encode_batch_fast=encode_as_bytes),
    )
    row_count, peak_bytes = run_task(pa.array(["text " * 1000] * 2000))
    assert row_count == 2000 and peak_bytes < 20 * MIB
