"""Build and maintain stored vector indexes."""

import uuid
from dataclasses import astuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablelens.functions.vectors import DIMENSION, vector_validation_error
from tablelens.operators.block_search import Search
from tablelens.operators.cell_index import CellTree, ProbeConfig
from tablelens.operators.embedding import WORD_COUNTS, Encoder, embed
from tablelens.operators.retrieval import build_index, chunk_text
from tablelens.operators.slot_index import build_slot_index
from tablelens.plans.merging import select_newer_versions, upsert_rows
from tablelens.sources.buckets import BucketSpec
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.sources.tables import create_local_table
from tablelens.workspace import run_concurrently

# A chunk and its embedding take about 2 KB, so each bucket is roughly 64 MB.
CHUNKS_PER_BUCKET = 1 << 15


def index_documents(
    documents: DataFrame,
    output: str,
    batch: str,
    encoder: Encoder = WORD_COUNTS,
    bucketed: bool = False,
    bucket_chunks: int = CHUNKS_PER_BUCKET,
) -> StoredTable:
    """Chunk, embed and append ``(doc_id, text)`` rows, skipping the ``batch`` if it is already stored.

    Writing a ``bucketed`` table requires a shuffle, but the bytes read by questions about specific documents stay
    roughly constant as the table grows.
    """
    index = StoredTable(documents.sparkSession, output)
    bucket_spec = None
    require_dimension(index, encoder.dimension)
    if bucketed and not index.has(batch):
        bucket_spec = BucketSpec.for_rows(
            ["doc_id"],
            chunk_text(documents.select("text")).count(),
            bucket_chunks,
            paged=True,
        )
    index.append(build_index(documents, encoder), batch, buckets=bucket_spec)
    return index


def index_words(
    documents: DataFrame, output: str, batch: str, encoder: Encoder = WORD_COUNTS
) -> StoredTable:
    """Append a batch of documents to an inverted index for ``search_slot_index``. Vectors must be non-negative."""
    index = StoredTable(documents.sparkSession, output)
    index.append(
        build_slot_index(build_index(documents, encoder), encoder.dimension), batch
    )
    return index


def upsert_documents(
    uploads: DataFrame,
    output: str,
    encoder: Encoder = WORD_COUNTS,
    bucket_chunks: int = CHUNKS_PER_BUCKET,
) -> StoredTable:
    """Upsert ``(doc_id, path, uploaded_at, text)`` rows, keeping the chunks of the latest upload for each path.

    Only the latest uploads are embedded, and only the buckets containing their paths are rewritten. An upload without
    text leaves a tombstone (a row with no chunk) so that an older upload cannot reappear; ``read_current_chunks``
    filters tombstones out. The table's ``folders()`` contain no chunks from superseded versions.
    """
    index = StoredTable(uploads.sparkSession, output)
    require_dimension(index, encoder.dimension)
    latest_uploads = select_newer_versions(
        uploads, index, ["path"], ["uploaded_at", "doc_id"]
    )
    chunks = chunk_text(
        latest_uploads.select("path", "version", "doc_id", "text"), keep_empty=True
    )
    upsert_rows(embed(chunks, "chunk", encoder), index, ["path"], bucket_chunks)
    return index


def read_current_chunks(
    index: StoredTable, questions: DataFrame | None = None
) -> DataFrame:
    """Read the stored chunks, excluding tombstones. With ``questions``, prune the scan by their ``doc_id`` values."""
    df = (
        index.read()
        if questions is None
        else index.read_for(questions.select("doc_id"))
    )
    return df.filter(F.isnotnull("chunk_no")).drop("version")


def append_vectors(
    vectors: DataFrame, output: str, batch: str, dimension: int = DIMENSION
) -> OutputFolder:
    """Append a batch of precomputed embeddings unchanged to ``vectors``, sending invalid rows to ``quarantine``."""
    tables = OutputFolder(vectors.sparkSession, output)
    validated_df = vectors.withColumn(
        "reason", vector_validation_error(F.col("embedding"), dimension)
    )
    run_concurrently(
        tables.spark,
        [
            lambda: tables.table("vectors").append(
                validated_df.filter(F.isnull("reason")).drop("reason"), batch
            ),
            lambda: tables.table("quarantine").append(
                validated_df.filter(F.isnotnull("reason")), batch
            ),
        ],
    )
    return tables


def store_cell_index(
    items: DataFrame,
    typical_queries: DataFrame | None,
    search: Search,
    output: str,
    batch: str | None = None,
) -> OutputFolder:
    """Index vectors in a ``CellTree``, tuning it for approximate search if ``typical_queries`` is given.

    Each build writes ``nodes`` and ``vectors`` tables to its own folder. The ``index`` table points to the latest
    completed build, so a search running during a rebuild cannot mix new cells with old centroids.
    """
    tables = OutputFolder(items.sparkSession, output)
    build_id = f"build-{uuid.uuid4().hex}"
    tree = CellTree.build(
        items,
        search,
        tables.table(f"{build_id}/nodes"),
        tables.table(f"{build_id}/vectors"),
    )
    probes = None if typical_queries is None else tree.tune(typical_queries, search)
    row = (build_id, probes and astuple(probes))
    schema = f"build string, probes struct<{ProbeConfig.SCHEMA}>"
    tables.table("index").replace(
        create_local_table(tables.spark, [row], schema), batch
    )
    return tables


def extend_cell_index(
    items: DataFrame,
    typical_queries: DataFrame | None,
    search: Search,
    output: str,
    batch: str,
) -> OutputFolder:
    """Add a named batch of vectors to a cell index, creating it if needed. An already indexed ``batch`` is skipped.

    The cost is proportional to the batch size, plus a rewrite of the nodes table. The tree is rebuilt and retuned from
    all vectors only when it exceeds its capacity, so each vector is indexed about twice over the life of the index.
    """
    tables = OutputFolder(items.sparkSession, output)
    index = tables.table("index")
    if index.has(batch) or tables.table("build-*/vectors").has(batch):
        return tables
    build_id = index.exists() and index.read().first().build
    if not build_id or (tree := _load_cell_tree(tables, build_id)).nodes.isEmpty():
        return store_cell_index(items, typical_queries, search, output, batch)
    tree = tree.add(items, search, tables.table(f"{build_id}/nodes"), batch)
    return (
        store_cell_index(tree.items(), typical_queries, search, output)
        if tree.is_outgrown()
        else tables
    )


def search_cell_index(
    tables: OutputFolder, queries: DataFrame, search: Search, exact: bool = False
) -> DataFrame:
    """Return each query's nearest neighbors. The search is approximate unless ``exact`` is set or the index is untuned."""
    build_id, probes = tables.read("index").first()
    return _load_cell_tree(tables, build_id).nearest(
        queries, search, None if exact or probes is None else ProbeConfig(*probes)
    )


def _load_cell_tree(tables: OutputFolder, build_id: str) -> CellTree:
    return CellTree(
        tables.read(f"{build_id}/nodes"), tables.table(f"{build_id}/vectors")
    )


def require_dimension(index: StoredTable, dimension: int) -> None:
    """Raise ``ValueError`` if the index already holds vectors of a different dimension."""

    def get_dimension(chunks: DataFrame) -> Row | None:
        return chunks.dropna(subset="chunk_no").select(F.size("embedding")).first()

    # The latest batch almost always contains a vector, so checking it first avoids listing the whole table.
    latest_batch = index.newest()
    dimension_row = latest_batch and (
        get_dimension(index.read_batch(latest_batch)) or get_dimension(index.read())
    )
    if dimension_row and dimension_row[0] != dimension:
        raise ValueError(
            f"{index.path} holds vectors of dimension {dimension_row[0]}, not {dimension}"
        )
