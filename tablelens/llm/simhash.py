"""Detect near-duplicate documents by the Hamming distance between their SimHash fingerprints."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablelens.llm.components import connected_components
from tablelens.llm.documents import (
    DOCUMENT_KEY,
    iter_text_bytes,
    unused_column_names,
    text_digest,
    join_document_attributes,
    exclude_documents,
)
from tablelens.llm.vantage_tree import SHARD_SIZE, find_spanning_links
from tablelens.operators.joins import with_join_hint
from tablelens.operators.ordering import top_n_per_group
from tablelens.workspace import materialize, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicate shingles. Only ASCII
    letters are lowercased, and words are split on ASCII whitespace. A text shorter than ``shingle_words`` is treated
    as a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return ``(doc_id, digest, fingerprint, component_id, representative)`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest ``doc_id`` in
    the connected component, and is null only if all its ids are null. Every row of that document is flagged as the
    ``representative``; if several texts share the id, the digest breaks the tie. Null texts and texts with no words
    have fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the search, regardless of
    the number of duplicates. Texts are never truncated, and empty input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs a word")
    ship_package(documents.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in iter_text_bytes(texts)],
            pa.int64(),
        )

    fingerprints = materialize(
        documents.select(
            "doc_id", text_digest(), compute_fingerprints("text").alias("fingerprint")
        )
    )
    roots = connected_components(
        find_spanning_links(fingerprints, max_distance, shard_size)
    ).toDF("fingerprint", "root")
    with_root = fingerprints.join(
        with_join_hint(roots), "fingerprint", "left"
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)
    representatives = materialize(
        with_root.groupBy("root").agg(F.min(sort_key).alias("first"))
    )
    return with_root.join(with_join_hint(representatives), "root").select(
        *DOCUMENT_KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("representative"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group: its representative, deduplicated if necessary."""
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    row_counts = groups.groupBy(*DOCUMENT_KEY, "representative").count()
    duplicate_keys = materialize(
        row_counts.filter(~F.col("representative") | (F.col("count") > 1))
    )
    unique_rows = exclude_documents(documents, duplicate_keys)
    duplicated_representatives = duplicate_keys.filter("representative")
    if duplicated_representatives.isEmpty():
        return unique_rows
    key_col, rank_col = unused_column_names(documents, 4)[2:]
    duplicate_rows = join_document_attributes(
        documents, duplicated_representatives, lambda attrs: {key_col: attrs}
    ).filter(F.col(key_col).isNotNull())
    deduplicated = top_n_per_group(
        duplicate_rows, [key_col], [F.struct("*").cast("string")], 1, rank_col
    )
    return unique_rows.union(deduplicated.drop(key_col, rank_col))
