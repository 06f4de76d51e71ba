"""Document quality classifier using a factorisation machine over word, structural and metadata features."""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import NumericType

from tablelens.functions.columns import column, finite
from tablelens.llm.documents import iter_text_bytes, text_digest
from tablelens.llm.factorization import (
    FactorizationMachine,
    SparseRow,
    fit_factorization_machine,
)
from tablelens.operators.ordering import top_row_per_group
from tablelens.workspace import ship_package

MAX_TRAINING_ROWS = 10_000
RANK = 8
EPOCHS = 2

# Byte classes for frequency features: uppercase, digits, periods and commas, other punctuation, newlines, non-ASCII.
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    b"\n",
    bytes(range(128, 256)),
]
_BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_class for byte_class in _BYTE_CLASSES] for byte in range(256)], float
)

# Feature vector layout: bias term, structural statistics, hashed metadata values, hashed words.
NUM_STATISTICS = len(_BYTE_CLASSES) + 7
METADATA_BUCKETS = 1 << 10
WORD_BUCKETS = 1 << 15
_METADATA_OFFSET = 1 + NUM_STATISTICS
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
# Clip standardised statistics to this z-score so that the model doesn't extrapolate on outliers.
_MAX_Z_SCORE = 4
_TEXT_FEATURES_TYPE = pa.struct(
    {
        "statistics": pa.list_(pa.float64()),
        "words": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its feature scaling parameters and metadata column names."""

    machine: FactorizationMachine
    means: np.ndarray
    deviations: np.ndarray
    metadata: tuple[str, ...]

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1, based on the full text and the metadata columns.

        Null text is treated as empty, and null metadata as its own category. The model has a fixed size of a few
        megabytes, and scoring needs no shuffle. Duplicate rows get the same score, and empty input returns no rows.
        """
        ship_package(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def predict_proba(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            model = broadcast_model.value
            inputs = zip(map(describe, iter_text_bytes(texts)), metadata.to_pylist())
            rows = (
                _build_sparse_row(*features, buckets, model.means, model.deviations)
                for features, buckets in inputs
            )
            return pa.array(map(model.machine.probability, rows), pa.float64())

        return documents.withColumn(
            "score", predict_proba("text", _metadata_buckets(documents, self.metadata))
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
    rank: int = RANK,
    seed: int = 42,
) -> QualityModel:
    """Fit a model to ``labels (doc_id, <label>)`` on a hash-based sample of at most ``max_training_rows`` documents.

    Labels other than 0 and 1, null ids, and ids with conflicting labels or no matching document are ignored.
    Duplicate ids count once. With no valid labels, every score is 0.5. The model is independent of input
    partitioning and row order.

    Feature extraction runs on the executors; only the sparse features are collected to the driver for training.
    """
    ship_package(documents.sparkSession)
    label_value = column(label).try_cast("double")
    mean_labels = (
        labels.where(label_value.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label_value).alias("label"))
    )
    sampled_labels = (
        mean_labels.where(F.col("label").isin(0, 1))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_training_rows)
    )
    inputs = documents.select(
        "doc_id",
        text_digest(),
        "text",
        _metadata_buckets(documents, metadata).alias("metadata"),
    )
    sample = top_row_per_group(
        inputs.join(F.broadcast(sampled_labels), "doc_id"),
        ["doc_id"],
        ["digest", "metadata"],
    )

    @F.arrow_udf(from_arrow_type(_TEXT_FEATURES_TYPE))
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(map(describe, iter_text_bytes(texts)), _TEXT_FEATURES_TYPE)

    features_df = sample.select(
        "doc_id", "label", "metadata", extract_features("text").alias("text")
    )
    table = (
        features_df.select("doc_id", "label", "metadata", "text.*")
        .toArrow()
        .sort_by("doc_id")
    )
    statistics = np.array(table["statistics"].to_pylist() or [[0.0] * NUM_STATISTICS])
    means = statistics.mean(axis=0)
    stddevs = np.maximum(statistics.std(axis=0), 0.02)
    feature_rows = zip(
        statistics,
        *(_iter_numpy_arrays(table[name]) for name in ("words", "counts", "metadata")),
    )
    examples = [
        _build_sparse_row(*features, means, stddevs) for features in feature_rows
    ]
    machine = fit_factorization_machine(
        examples,
        table["label"].to_pylist(),
        _WORD_OFFSET + WORD_BUCKETS,
        rank,
        EPOCHS,
        seed,
    )
    return QualityModel(machine, means, stddevs, tuple(metadata))


def describe(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extract the structural statistics, word hash buckets and per-bucket word counts from the full text."""
    words = text.lower().split()
    hashes = np.fromiter(map(crc32, words), np.int64, len(words))
    buckets, counts = np.unique(
        (hashes % WORD_BUCKETS).astype(np.int32), return_counts=True
    )
    bigram_hashes = np.sort(hashes[:-1] << 31 ^ hashes[1:])
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words = max(len(words), 1)
    ratios = [
        *np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _BYTE_CLASS_MATRIX
        / max(len(text), 1),
        1 / n_words,
        len(buckets) / n_words,
        counts.max(initial=0) / n_words,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / n_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    log_lengths = [math.log(n_words), math.log1p(len(text) / n_words)]
    return (
        np.concatenate([np.sqrt(ratios), log_lengths]),
        buckets,
        counts.astype(np.int32),
    )


def _build_sparse_row(
    statistics: np.ndarray,
    word_buckets: np.ndarray,
    counts: np.ndarray,
    metadata: Sequence[int],
    means: np.ndarray,
    stddevs: np.ndarray,
) -> SparseRow:
    z_scores = ((statistics - means) / stddevs).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    indices = [
        np.arange(_METADATA_OFFSET),
        _METADATA_OFFSET + np.array(metadata, int),
        _WORD_OFFSET + word_buckets,
    ]
    values = [
        [1.0],
        z_scores,
        np.ones(len(metadata)),
        np.sqrt(counts / max(counts.sum(), 1)),
    ]
    return np.concatenate(indices, dtype=np.int32), np.concatenate(
        values, dtype=np.float32
    )


def _metadata_buckets(documents: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each row's metadata values into buckets. Numeric values are first binned by sign and log2 magnitude."""

    def to_category(name: str) -> Column:
        if isinstance(documents.schema[name].dataType, NumericType):
            return F.signum(finite(name)) * F.ceil(F.log2(F.abs(finite(name)) + 1))
        return column(name).cast("string")

    buckets = (
        F.pmod(F.hash(F.lit(name), to_category(name)), F.lit(METADATA_BUCKETS))
        for name in column_names
    )
    return F.array_distinct(F.array(*buckets).cast("array<int>"))


def _iter_numpy_arrays(list_column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    return (entry.values.to_numpy() for entry in list_column)
