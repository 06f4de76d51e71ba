"""Compute text embeddings with an encoder that is loaded once per Python worker."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.vectors import DIMENSION
from tablelens.models.interfaces import Loader, TextEncoder, cache_per_worker
from tablelens.models.word_counts import WordCountEncoder
from tablelens.operators.batches import SLICE_BYTES
from tablelens.operators.geometry import as_vectors, row_slices
from tablelens.operators.joins import with_join_hint
from tablelens.sources.stored import StoredTable, filter_unprocessed_rows
from tablelens.workspace import materialize, ship_package


@dataclass(frozen=True)
class Encoder:
    """Text encoder configuration: its loader, embedding dimension and batch size."""

    load: Loader[TextEncoder]
    dimension: int = DIMENSION
    batch_size: int = 256


WORD_COUNTS = Encoder(WordCountEncoder)


def embed(
    df: DataFrame,
    text_col: str,
    encoder: Encoder = WORD_COUNTS,
    output_col: str = "embedding",
) -> DataFrame:
    """Add each text's vector as ``array<float>``; null for null. Works on streams too.

    A vector of the wrong length or with a non-finite element fails the job, so none is ever stored.
    Equal texts within a batch are encoded once.
    """
    ship_package(df.sparkSession)
    load_encoder = cache_per_worker(encoder.load)
    dimension = encoder.dimension
    batch_size = encoder.batch_size

    @F.arrow_udf("array<float>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            dict_array = texts.dictionary_encode()
            matrix = np.empty((len(dict_array.dictionary), dimension), dtype=np.float32)
            for start in range(0, len(matrix), batch_size):
                text_batch = dict_array.dictionary[
                    start : start + batch_size
                ].to_pylist()
                matrix[start : start + batch_size] = _validate_vectors(
                    load_encoder()(text_batch), len(text_batch), dimension
                )
            vectors = as_vectors(matrix)
            for row_slice in row_slices(
                len(texts), matrix.itemsize * dimension, SLICE_BYTES
            ):
                yield vectors.take(dict_array.indices[row_slice])

    return df.withColumn(output_col, encode(text_col))


def embed_distinct(
    df: DataFrame,
    text_col: str,
    encoder: Encoder = WORD_COUNTS,
    output_col: str = "embedding",
) -> DataFrame:
    """Like ``embed``, for expensive encoders: encode each distinct text once, then materialize and join the vectors."""
    texts_df = df.select(F.col(text_col).alias("_text")).dropna().distinct()
    vectors_df = materialize(embed(texts_df, "_text", encoder, "_vector"))
    joined_df = df.join(
        with_join_hint(vectors_df), F.col(text_col) == F.col("_text"), "left"
    )
    return joined_df.withColumn(output_col, F.col("_vector")).drop("_text", "_vector")


def embed_with_cache(
    df: DataFrame, text_col: str, encoder: Encoder, cache_table: StoredTable
) -> DataFrame:
    """Like ``embed``, for texts that recur across calls: encode only those missing from ``cache_table``.

    The cache is keyed by the SHA-256 digest of the text, so it must not be shared between encoders.
    """
    df = materialize(df.withColumn("_digest", F.unhex(F.sha2(text_col, 256))))
    uncached_df = filter_unprocessed_rows(
        cache_table, df.select("_digest", text_col).dropna(), ["_digest"]
    ).distinct()
    cache_table.append(embed(uncached_df, text_col, encoder).drop(text_col))
    return df.join(with_join_hint(cache_table.read()), "_digest", "left").drop(
        "_digest"
    )


def _validate_vectors(vectors: np.ndarray, count: int, dimension: int) -> np.ndarray:
    vectors = np.asarray(vectors, dtype=np.float32)
    if vectors.shape != (count, dimension):
        raise ValueError(
            f"expected {count} vectors of dimension {dimension}, but the encoder gave {vectors.shape}"
        )
    if not np.isfinite(vectors).all():
        raise ValueError("the encoder gave a vector with a NaN or infinite element")
    return vectors
