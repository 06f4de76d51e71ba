"""Exact top-k search over sparse, non-negative vectors, such as word counts, that scores only a few of the chunks.

The inverted index maps each slot (vector dimension) to a posting list of the chunks with a weight there, sorted by
descending weight. It is split into *segments*, each built locally from one batch of chunks. Frequently used slots are
therefore split like any other, and neither indexing nor searching shuffles the chunks.

Within a segment, a query reads only a prefix of each posting list. The weights at the cutoffs bound every chunk's
remaining score, and only chunks whose bound can match the best results so far are scored (Fagin, Lotem and Naor, 2001).
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablelens.functions.text import CHUNK_SIZE
from tablelens.operators.block_search import VECTOR_COLUMN, Search, pair_scores
from tablelens.operators.embedding import WORD_COUNTS, Encoder, embed
from tablelens.operators.geometry import as_matrix, squared_norms
from tablelens.operators.joins import with_join_hint, get_broadcast_threshold
from tablelens.operators.neighbours import select_top_k_hits
from tablelens.operators.retrieval import DISTANCE_DECIMALS, DEFAULT_TOP_K
from tablelens.workspace import materialize, ship_package

SEGMENT_CHUNKS = 8192
# Questions are broadcast in buckets sized to the session's broadcast threshold, with roughly this minimum size.
FEWEST_QUESTIONS = 256

_CHUNK_KEY = ["doc_id", "chunk_no"]
# Tolerance added to the bounds so that every chunk whose rounded distance could tie is scored.
_SLACK = 2 * 10.0**-DISTANCE_DECIMALS


def build_slot_index(
    chunks: DataFrame, dimension: int, segment_chunks: int = SEGMENT_CHUNKS
) -> DataFrame:
    """Index ``(doc_id, chunk_no, embedding)`` as one row per segment: sorted keys and concatenated posting lists."""
    ship_package(chunks.sparkSession)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), segment_chunks):
                segment = batch.slice(start, segment_chunks).sort_by(
                    [(name, "ascending") for name in _CHUNK_KEY]
                )
                valid_indices, matrix = as_matrix(segment[VECTOR_COLUMN], dimension)
                columns = {
                    name: segment[name].take(valid_indices) for name in _CHUNK_KEY
                } | build_inverted_index(matrix)
                arrays = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in columns.values()
                ]
                yield pa.record_batch(arrays, list(columns))

    key_schema = ", ".join(
        f"{name} array<{chunks.schema[name].dataType.simpleString()}>"
        for name in _CHUNK_KEY
    )
    schema = f"{key_schema}, norms array<double>, starts array<int>, places array<int>, weights array<float>"
    return (
        chunks.select(*_CHUNK_KEY, VECTOR_COLUMN)
        .mapInArrow(build_segments, schema)
        .filter(F.size("norms") > 0)
    )


def search_slot_index(
    questions: DataFrame,
    index: DataFrame,
    documents: DataFrame,
    encoder: Encoder = WORD_COUNTS,
    k: int = DEFAULT_TOP_K,
    size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return the same rows as ``search_library``, reading ``chunk`` text from ``documents`` for the top-k hits only."""
    spark = questions.sparkSession
    config = Search(k, ["question_id"], _CHUNK_KEY, (), encoder.dimension)
    queries = questions.select("question_id", "question").dropna(subset="question")
    num_buckets = (
        queries.count()
        // max(
            get_broadcast_threshold(spark) // (8 * encoder.dimension), FEWEST_QUESTIONS
        )
        + 1
    )
    key_fields = (
        StructField(name, index.schema[name].dataType.elementType)
        for name in _CHUNK_KEY
    )
    schema = StructType(
        [
            queries.schema["question_id"],
            *key_fields,
            StructField("distance", DoubleType()),
        ]
    )

    def search_bucket(bucket: int) -> DataFrame:
        bucket_queries = queries.filter(
            F.pmod(F.xxhash64("question_id"), F.lit(num_buckets)) == bucket
        )
        broadcast = spark.sparkContext.broadcast(
            embed(bucket_queries, "question", encoder).drop("question").toArrow()
        )
        return index.mapInArrow(
            lambda batches: _search_segments(
                broadcast.value, batches, k, config.dimension
            ),
            schema,
        )

    hits = select_top_k_hits(
        reduce(DataFrame.union, map(search_bucket, range(num_buckets))), config
    )
    hits = materialize(hits.join(queries.hint("merge"), "question_id"))
    chunk = F.substring("text", F.col("chunk_no") * size + 1, size).alias("chunk")
    return (
        documents.select("doc_id", "text")
        .join(with_join_hint(hits), "doc_id")
        .select(*hits.columns, chunk)
    )


def build_inverted_index(matrix: np.ndarray) -> dict[str, np.ndarray]:
    """Build the arrays of a ``Segment`` from a matrix with one vector per row."""
    if (matrix < 0).any():
        raise ValueError("a slot index takes no negative weights")
    row_indices, slots = np.nonzero(matrix)
    order = np.lexsort((-matrix[row_indices, slots], slots))
    return {
        "norms": squared_norms(matrix),
        "starts": np.searchsorted(slots[order], np.arange(matrix.shape[1] + 1)).astype(
            np.int32
        ),
        "places": row_indices[order].astype(np.int32),
        "weights": matrix[row_indices, slots][order].astype(np.float32),
    }


class Segment:
    """Posting lists for a batch of chunks. Slot s spans ``starts[s]:starts[s + 1]`` of ``places`` and ``weights``."""

    def __init__(
        self,
        norms: np.ndarray,
        starts: np.ndarray,
        places: np.ndarray,
        weights: np.ndarray,
    ):
        self._norms = norms
        self._starts = starts
        self._places = places
        self._weights = np.append(weights, 0.0)
        self._shortest_first = np.argsort(norms, kind="stable")
        lengths = np.diff(starts)
        self.vectors = np.zeros((len(norms), len(lengths)), np.float32)
        self.vectors[places, np.repeat(np.arange(len(lengths)), lengths)] = weights

    def shortlist(self, question: np.ndarray, k: int, limit: float) -> np.ndarray:
        """Return the sorted row indices of the k nearest ``candidates``, including possible ties."""
        row_indices = self.candidates(question, k, limit)
        distances = self._distances(question, row_indices)
        return row_indices[
            distances <= min(limit, np.sort(distances)[:k].max(initial=0)) + _SLACK
        ]

    def candidates(self, question: np.ndarray, k: int, limit: float) -> np.ndarray:
        """Return the sorted row indices of all chunks that could be among the k nearest and within ``limit``.

        The squared distance is the sum of the squared norms minus twice the dot product, so a chunk with a small
        norm can be near even if it appears in none of the question's posting lists.
        """
        slots = np.flatnonzero(question)
        top_postings = (
            self._places[self._starts[slot] : self._starts[slot + 1]][:k]
            for slot in slots
        )
        seeds = np.unique(np.concatenate([self._shortest_first[:k], *top_postings]))
        if len(seeds) >= k:
            limit = min(
                limit, np.partition(self._distances(question, seeds), k - 1)[k - 1]
            )
        threshold = limit + _SLACK - question @ question

        # Scan depths double. Going one step past the depth that prunes all unseen chunks prunes most seen ones too.
        starts = self._starts[slots]
        ends = self._starts[slots + 1]
        factors = 2 * question[slots]
        stops = np.minimum(
            starts + (1 << np.arange(len(self._norms).bit_length() + 1))[:, None], ends
        )
        cutoff_weights = np.where(stops < ends, self._weights[stops], 0)
        depth = min(
            np.count_nonzero(cutoff_weights @ factors >= self._norms.max() - threshold)
            + 1,
            len(stops) - 1,
        )
        lower_bounds = self._norms - cutoff_weights[depth] @ factors
        for start, stop, cutoff_weight, factor in zip(
            starts, stops[depth], cutoff_weights[depth], factors
        ):
            lower_bounds[self._places[start:stop]] -= factor * (
                self._weights[start:stop] - cutoff_weight
            )
        return np.flatnonzero(lower_bounds <= threshold)

    def _distances(self, question: np.ndarray, places: np.ndarray) -> np.ndarray:
        slots = np.flatnonzero(question)
        return (
            question @ question
            + self._norms[places]
            - 2 * self.vectors[np.ix_(places, slots)] @ question[slots]
        )


def _search_segments(
    questions: pa.Table, batches: Iterator[pa.RecordBatch], k: int, dimension: int
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's top-k chunks per question, pruned by the best distances from the task's earlier segments."""
    config = Search(k, (), (), dimension=dimension, decimals=DISTANCE_DECIMALS)
    vectors = as_matrix(questions[VECTOR_COLUMN], dimension)[1]
    best_distances = np.full((len(questions), k), np.inf)
    for batch in batches if len(questions) else ():
        for row in range(len(batch)):
            arrays = {name: batch[name][row].values for name in batch.column_names}
            segment = Segment(
                *(
                    arrays[name].to_numpy()
                    for name in ("norms", "starts", "places", "weights")
                )
            )
            results = []
            for i, question in enumerate(vectors):
                row_indices = segment.shortlist(question, k, best_distances[i, -1])
                distances = pair_scores(
                    question[None], segment.vectors[row_indices], config
                )
                top_k = np.argsort(distances, kind="stable")[:k]
                best_distances[i] = np.sort(
                    np.append(best_distances[i], distances[top_k])
                )[:k]
                results.append(
                    (np.full(len(top_k), i), row_indices[top_k], distances[top_k])
                )
            query_indices, row_indices, distances = map(np.concatenate, zip(*results))
            keys = {name: arrays[name].take(row_indices) for name in _CHUNK_KEY}
            hits = pa.table(
                {
                    "question_id": questions["question_id"].take(query_indices),
                    **keys,
                    "distance": distances,
                }
            )
            yield from hits.to_batches()
