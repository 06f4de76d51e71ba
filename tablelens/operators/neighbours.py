"""Exact k-nearest-neighbour search. Pairs are scored with matrix products and never materialized as rows.

If either side is small enough, it is broadcast and the other side is searched without being shuffled.
Otherwise both sides are split into blocks, and each pair of a query block and an item block forms a *tile*.
A group of any size thus becomes many bounded tasks, and only each task's top k hits per query are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tablelens.functions.columns import column
from tablelens.operators.batches import SLICE_BYTES, slice_batches
from tablelens.operators.block_search import (
    RANK_COLUMN,
    VECTOR_COLUMN,
    VectorBlock,
    TopKScores,
    Search,
    search_block,
)
from tablelens.operators.geometry import MAX_MATRIX_ENTRIES
from tablelens.operators.joins import with_join_hint, fits_broadcast
from tablelens.operators.ordering import top_n_per_group
from tablelens.workspace import materialize, ship_package

BLOCK_ROWS = 8192
GROUP_SCORE = "_group_score"

_BLOCKS = ("_query_block", "_item_block")


def nearest(
    queries: DataFrame,
    items: DataFrame,
    search: Search,
    few_items: bool = False,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per query and hit, with the non-vector columns of both sides, the score and ``hit_rank``.

    Apart from ``embedding`` and ``search.within``, the two sides must not share column names. The queries
    are tried first as the broadcast side; set ``few_items`` if the items are more likely to be small.
    """
    ship_package(queries.sparkSession)
    schema = _build_hit_schema(queries, items, search)
    strategies = [
        (queries, _search_with_broadcast_queries),
        (items, _search_with_broadcast_items),
    ]
    for side, search_fn in reversed(strategies) if few_items else strategies:
        if _is_broadcastable(side, search):
            return search_fn(queries, items, search, schema)
    return select_top_k_hits(
        _search_tiles(queries, items, search, schema, block_rows), search
    )


def nearest_via_groups(
    queries: DataFrame,
    groups: DataFrame,
    items: DataFrame,
    group_search: Search,
    search: Search,
) -> DataFrame:
    """Run a two-stage search: find each query's nearest ``groups``, then search the items within those groups.

    ``search.within`` is the group key. The output matches ``nearest``, plus the group key and ``GROUP_SCORE``; use
    ``select_top_k_hits`` to rank hits across groups. If both groups and items can be broadcast, the stages run in
    a single pass, because two chained passes would need two Python workers per task.
    """
    group_search = replace(group_search, keep_vector=True)
    passthrough_cols = [*queries.columns, *search.within]
    if not (
        _is_broadcastable(items, search) and _is_broadcastable(groups, group_search)
    ):
        group_hits = nearest(queries, groups, group_search, few_items=True)
        item_queries = group_hits.select(
            *map(column, passthrough_cols), F.col(group_search.score).alias(GROUP_SCORE)
        )
        return nearest(item_queries, items, search, few_items=True)

    ship_package(queries.sparkSession)
    group_fields = [
        *groups.select(*search.within).schema,
        StructField(GROUP_SCORE, DoubleType()),
    ]
    schema = _build_hit_schema(queries, items, search, group_fields)
    broadcast_tables = queries.sparkSession.sparkContext.broadcast(
        (_collect_as_arrow(groups, group_search), _collect_as_arrow(items, search))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_groups, all_items = broadcast_tables.value
        item_query_tables = (
            hits.select([*passthrough_cols, group_search.score]).rename_columns(
                [*passthrough_cols, GROUP_SCORE]
            )
            for hits in _search_by_query_slices(
                map(pa.table, batches), all_groups, group_search, group_search.within
            )
        )
        for hits in _search_by_query_slices(
            item_query_tables, all_items, search, search.within
        ):
            yield from hits.select(schema.names).to_batches()

    return queries.mapInArrow(search_partition, schema)


def select_top_k_hits(candidates: DataFrame, search: Search) -> DataFrame:
    """Rank each query's candidates globally and keep the top k. Radius search results are returned unchanged."""
    if search.radii:
        return candidates
    score_order = F.desc(search.score) if search.cosine else F.asc(search.score)
    return top_n_per_group(
        candidates,
        search.query_key,
        [score_order, *search.item_key],
        search.k,
        RANK_COLUMN,
    )


def _is_broadcastable(df: DataFrame, search: Search) -> bool:
    """Check the broadcast size without evaluating the vectors, which have a known size and may be costly to compute."""
    return fits_broadcast(df.drop(VECTOR_COLUMN), extra_row_bytes=8 * search.dimension)


def _build_hit_schema(
    queries: DataFrame,
    items: DataFrame,
    search: Search,
    extra_fields: Sequence[StructField] = (),
) -> StructType:
    vector_fields = [queries.schema[VECTOR_COLUMN]] if search.keep_vector else []
    fields = [
        *queries.drop(VECTOR_COLUMN).schema,
        *extra_fields,
        *vector_fields,
        *items.drop(VECTOR_COLUMN, *search.within).schema,
    ]
    fields += [
        StructField(search.score, DoubleType()),
        StructField(RANK_COLUMN, IntegerType()),
    ]
    return StructType([StructField(field.name, field.dataType) for field in fields])


def _collect_as_arrow(df: DataFrame, search: Search) -> pa.Table:
    vector = F.when(F.size(VECTOR_COLUMN) == search.dimension, F.col(VECTOR_COLUMN))
    return df.withColumn(VECTOR_COLUMN, vector).toArrow()


def _search_by_item_slices(
    queries: pa.Table,
    items: Iterable[pa.Table],
    search: Search,
    group_cols: Sequence[str],
) -> Iterator[pa.Table]:
    """Keep the queries in memory and stream the items in slices. Hits still need to be ranked across slices."""
    query_block = VectorBlock(
        queries, search, group_cols, keep_vector=search.keep_vector
    )
    track_top_k = (
        not search.radii and len(query_block.rows) * search.k <= MAX_MATRIX_ENTRIES
    )
    top_scores = TopKScores(query_block, search) if track_top_k else None
    for item_slice in slice_batches(items):
        yield from search_block(
            query_block,
            VectorBlock(item_slice, search, group_cols, search.item_key),
            search,
            top_scores,
        )


def _search_by_query_slices(
    queries: Iterable[pa.Table],
    items: pa.Table,
    search: Search,
    group_cols: Sequence[str],
) -> Iterator[pa.Table]:
    """Keep the items in memory and stream the queries in slices."""
    item_block = VectorBlock(items, search, group_cols, search.item_key)
    for query_slice in slice_batches(queries):
        yield from search_block(
            VectorBlock(
                query_slice, search, group_cols, keep_vector=search.keep_vector
            ),
            item_block,
            search,
        )


def _search_with_broadcast_queries(
    queries: DataFrame, items: DataFrame, search: Search, schema: StructType
) -> DataFrame:
    spark = queries.sparkSession
    query_table = _collect_as_arrow(queries, search)
    broadcast_queries = spark.sparkContext.broadcast(query_table)
    if search.within:
        query_groups = spark.createDataFrame(
            query_table.select(search.within), queries.select(*search.within).schema
        )
        items = items.join(
            with_join_hint(query_groups, small=True), list(search.within), "left_semi"
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in _search_by_item_slices(
            broadcast_queries.value, map(pa.table, batches), search, search.within
        ):
            yield from hits.select(schema.names).to_batches()

    return select_top_k_hits(items.mapInArrow(search_partition, schema), search)


def _search_with_broadcast_items(
    queries: DataFrame, items: DataFrame, search: Search, schema: StructType
) -> DataFrame:
    broadcast_items = queries.sparkSession.sparkContext.broadcast(
        _collect_as_arrow(items, search)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hits in _search_by_query_slices(
            map(pa.table, batches), broadcast_items.value, search, search.within
        ):
            yield from hits.select(schema.names).to_batches()

    return queries.mapInArrow(search_partition, schema)


def _search_tiles(
    queries: DataFrame,
    items: DataFrame,
    search: Search,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    group_cols = list(search.within)
    tile_cols = [*group_cols, *_BLOCKS]
    queries, items = (side.dropna(subset=group_cols) for side in (queries, items))
    # Each UDF call loads a whole bundle (a cogroup of tiles) into memory. Small tiles are packed into bundles of
    # about one slice of vectors; each larger tile gets its own bundle.
    bundle_rows = min(block_rows, SLICE_BYTES // (4 * max(search.dimension, 1)) + 1)
    with_block_counts, small_group_rows = _plan_tiling(
        queries, items, group_cols, block_rows, bundle_rows
    )
    tile_hash = F.xxhash64(*(F.col(name).cast("string") for name in tile_cols))
    bundle_id = F.when(F.col("_alone"), tile_hash).otherwise(
        F.pmod(tile_hash, F.lit(small_group_rows // bundle_rows + 1))
    )

    def group_by_bundle(
        side: DataFrame, key_cols: Sequence[str], salt_col: str, replica_col: str
    ) -> GroupedData:
        """Hash each row to one block of its side, replicate it per block of the other side, and group by bundle."""
        salted = (
            with_block_counts(side)
            .withColumn(salt_col, F.pmod(F.xxhash64(*key_cols), F.col(salt_col)))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0).cast("long"), F.col(replica_col) - 1)),
            )
            .withColumn("_bundle", bundle_id)
            .drop("_alone")
        )
        # Both sides may derive from the same DataFrame; re-aliasing avoids ambiguous self-join column references.
        return salted.select(
            [column(name).alias(name) for name in salted.columns]
        ).groupBy("_bundle")

    def search_bundle(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        # Each item slice can yield k hits per query, so only slice the items when there are few queries.
        if query_table.nbytes <= SLICE_BYTES:
            hits = _search_by_item_slices(query_table, [item_table], search, tile_cols)
        else:
            hits = _search_by_query_slices([query_table], item_table, search, tile_cols)
        return pa.concat_tables(hits).select(schema.names)

    query_bundles = group_by_bundle(queries, search.query_key, *_BLOCKS)
    item_bundles = group_by_bundle(items, search.item_key, *reversed(_BLOCKS))
    return query_bundles.cogroup(item_bundles).applyInArrow(search_bundle, schema)


def _plan_tiling(
    queries: DataFrame,
    items: DataFrame,
    group_cols: list[str],
    block_rows: int,
    bundle_rows: int,
) -> tuple[Callable[[DataFrame], DataFrame], int]:
    """Return a transform that adds each group's query and item block counts, and the total rows in small groups.

    Small groups share bundles. The transform flags groups with more than ``bundle_rows`` rows as ``_alone``.
    """
    is_query = F.col("_is_query")
    combined = queries.select(*group_cols, F.lit(True).alias("_is_query")).union(
        items.select(*group_cols, F.lit(False))
    )
    query_rows = F.count_if(is_query)
    item_rows = F.count_if(~is_query)
    query_blocks, item_blocks = (
        F.greatest(F.ceil(count / block_rows), F.lit(1))
        for count in (query_rows, item_rows)
    )
    group_stats = combined.groupBy(*group_cols).agg(
        query_blocks.alias(_BLOCKS[0]),
        item_blocks.alias(_BLOCKS[1]),
        (query_rows + item_rows).alias("_rows"),
    )
    if not group_cols:
        global_stats = group_stats.first()
        block_counts = {name: F.lit(global_stats[name]) for name in _BLOCKS}
        return lambda side: side.withColumns(block_counts | {"_alone": F.lit(True)}), 0

    # The lookup table holds only groups larger than a bundle, so it has at most one entry per bundle_rows input rows.
    group_stats = materialize(group_stats)
    is_large = F.col("_rows") > bundle_rows
    large_groups = with_join_hint(
        group_stats.filter(is_large).select(
            *group_cols, *_BLOCKS, F.lit(True).alias("_alone")
        )
    )
    [small_group_rows] = group_stats.filter(~is_large).agg(F.sum("_rows")).first()
    return (
        lambda side: side.join(large_groups, group_cols, "left").fillna(
            1, list(_BLOCKS)
        ),
        small_group_rows or 0,
    )
