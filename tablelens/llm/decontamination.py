"""Detect benchmark contamination in training documents.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document. Unlike
Jaccard similarity, it doesn't decrease as the document grows.

Items are partitioned by size, in powers of two, and each has a bottom-k MinHash sketch: its k smallest shingle hashes.
A partition's k exceeds the number of shingles its largest item could miss while still reaching the threshold, so a
document that contains an item always shares part of its sketch and there are no false negatives. A document probes
only the partitions it is large enough to match, using its own smallest hashes. Candidates are then verified against
the actual shingles.

A small benchmark is broadcast and searched map-side, so the corpus is never shuffled. For a larger one, the sketches
remain a DataFrame and are joined with the document hashes that pass a fixed-size Bloom filter.
"""

import logging
import math
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from tablelens.llm.documents import (
    DOCUMENT_KEY,
    iter_text_bytes,
    stored_size_bytes,
    text_digest,
    join_document_attributes,
    exclude_documents,
)
from tablelens.llm.sorted_groups import map_sorted_groups
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize, ship_package

log = logging.getLogger(__name__)

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 32 << 20
# Per-item index overhead, excluding the text and the sketch.
ITEM_BYTES = 128
# Extra hashes beyond the minimum sketch length, so that a single common phrase doesn't produce a candidate.
SPARE_HASHES = 2
# Batch size for verifying a document against its joined candidate items.
ITEMS_AT_ONCE = 256

_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_WORD_PATTERN = r"[^\s\p{Punct}]+"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A hash's low 32 bits select its Bloom filter cell; the 6-bit fields at these shifts select three bits in that cell.
_LOW_HALF = (1 << 32) - 1
_FILTER_SHIFTS = (32, 38, 44)
_SKETCH = pa.schema(
    {
        "width": pa.int32(),
        "size": pa.int64(),
        "size_bound": pa.int64(),
        "sketch": pa.list_(pa.int64()),
    }
)


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, digest, item_id, containment)`` for each pair whose containment is at least ``threshold``.

    ``benchmark`` has columns ``(item_id, text)``. Case and ASCII punctuation are ignored. An item shorter than a shingle
    must occur in full. Null texts and texts without words never match, on either side. Duplicate rows produce one pair.
    Long texts are never truncated, and the result is empty if either input is empty.

    Item sketches are computed on the executors and materialized. They are broadcast if their size is at most
    ``block_bytes`` and joined otherwise, with the same result. Both strategies search the corpus once; the join
    strategy then fetches the texts of its candidates.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a shingle needs a word"
        )
    ship_package(documents.sparkSession)
    corpus = documents.select("doc_id", text_digest(), "text")
    items = _build_item_sketches(
        benchmark.select("item_id", "text").distinct(), threshold, shingle_words
    )
    [index_bytes] = items.agg(
        F.sum(stored_size_bytes() + 8 * F.size("sketch") + ITEM_BYTES)
    ).first()
    if (index_bytes or 0) <= block_bytes:
        return _search_benchmark_block(corpus, items, threshold)
    items = materialize(items.withColumn("item", F.monotonically_increasing_id()))
    return _verify_candidates(
        corpus,
        items,
        _find_candidates_by_join(corpus, items, threshold, block_bytes),
        threshold,
    )


def flag_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``containment`` to every row.

    ``matches`` is the output of ``find_benchmark_matches``. Ties are broken by the smaller id. Clean rows get a null
    ``item_id`` and 0 for ``n_items`` and ``containment``. Empty input returns no rows.
    """
    best_item_id = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    summary = matches.groupBy(DOCUMENT_KEY).agg(
        F.count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("containment").alias("containment"),
    )

    def build_flag_columns(match: Column) -> dict[str, Column]:
        return {
            "contaminated": match.isNotNull(),
            "n_items": F.zeroifnull(match["n_items"]),
            "item_id": match["item_id"],
            "containment": F.zeroifnull(match["containment"]),
        }

    return join_document_attributes(documents, materialize(summary), build_flag_columns)


def matches_by_item(benchmark: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``(item_id, n_words, n_documents)`` for each item in the ``matches`` from ``find_benchmark_matches``.

    Items of one or two words, such as "A.", match many clean documents. Review these counts before dropping documents.
    """
    word_count = F.min(F.regexp_count("text", F.lit(_WORD_PATTERN))).alias("n_words")
    items = benchmark.groupBy(F.col("item_id").alias("listed_id")).agg(word_count)
    counts = matches.groupBy("item_id").agg(
        F.count_distinct(F.struct(*DOCUMENT_KEY)).alias("n_documents")
    )
    join_condition = F.col("item_id").eqNullSafe(F.col("listed_id"))
    return counts.join(items, join_condition).select(
        "item_id", "n_words", "n_documents"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop rows matched by ``find_benchmark_matches``. Log a warning if any matched item is shorter than a shingle."""
    matches = find_benchmark_matches(documents, benchmark, threshold, shingle_words)
    short_items = matches_by_item(benchmark, matches).where(
        F.col("n_words") < shingle_words
    )
    item_count, match_count = short_items.agg(
        F.count("*"), F.sum("n_documents")
    ).first()
    if item_count:
        log.warning(
            "%d items shorter than a shingle have %d matches; see matches_by_item",
            item_count,
            match_count,
        )
    return exclude_documents(documents, matches)


def with_sketches(
    items: pa.RecordBatch, threshold: float, shingle_words: int
) -> pa.RecordBatch:
    """Add each text's shingle ``width``, ``size`` in shingles, partition ``size_bound`` and ``sketch``."""
    rows = []
    for words in map(_tokenize, iter_text_bytes(items["text"])):
        width = max(min(shingle_words, len(words)), 1)
        hashes = _shingle_hashes(_word_hashes(words), width)
        size_bound = 1 << (len(hashes) - 1).bit_length()
        sketch_length = (
            size_bound - _min_overlap(size_bound, threshold) + 1 + SPARE_HASHES
        )
        rows.append(
            (width, len(hashes), size_bound, hashes[:sketch_length].astype(np.int64))
        )
    for index, field in enumerate(_SKETCH):
        items = items.append_column(
            field, pa.array([row[index] for row in rows], field.type)
        )
    return items


def _build_item_sketches(
    items: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Materialize the items that have at least one word, with the columns added by ``with_sketches``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (with_sketches(batch, threshold, shingle_words) for batch in batches)

    schema = StructType([*items.schema, *from_arrow_schema(_SKETCH)])
    return materialize(
        items.mapInArrow(sketch_batches, schema).where(F.col("size") > 0)
    )


def _search_benchmark_block(
    corpus: DataFrame, block: DataFrame, threshold: float
) -> DataFrame:
    items = block.toArrow()
    index = ContainmentIndex(items, threshold)
    broadcast_index = corpus.sparkSession.sparkContext.broadcast(
        (index, items["item_id"].combine_chunks())
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in batches:
            batch_matches = [
                (row, *match)
                for row, text in enumerate(iter_text_bytes(batch["text"]))
                for match in index.search(text)
            ]
            if batch_matches:
                row_indices, item_indices, containments = map(
                    pa.array, zip(*batch_matches)
                )
                match_keys = (
                    batch.select(DOCUMENT_KEY)
                    .take(row_indices)
                    .append_column("item_id", item_ids.take(item_indices))
                )
                yield match_keys.append_column("containment", containments)

    matches = materialize(
        corpus.mapInArrow(search_batches, _match_schema(corpus, block)).distinct()
    )
    broadcast_index.unpersist()
    return matches


def _match_schema(corpus: DataFrame, items: DataFrame) -> str:
    types = dict(corpus.dtypes) | dict(items.dtypes)
    return f"doc_id {types['doc_id']}, digest long, item_id {types['item_id']}, containment double"


def _find_candidates_by_join(
    corpus: DataFrame, items: DataFrame, threshold: float, filter_bytes: int
) -> DataFrame:
    """Materialize the ``(digest, item)`` pairs where the text has enough shingles and sketch hits to match the item."""
    min_overlap = F.greatest(F.ceil(F.round(F.col("size") * threshold, 9)), F.lit(1))
    hits_needed = (F.size("sketch") - F.col("size") + min_overlap).alias("hits_needed")
    postings = items.select(
        "item",
        "width",
        min_overlap.alias("required"),
        hits_needed,
        F.explode("sketch").alias("hash"),
    )
    [widths] = items.agg(F.collect_set("width")).first()
    bloom = corpus.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(postings, filter_bytes)
    )

    def probe_bloom_filter(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            word_hashes = _word_hashes(_tokenize(row["text"]))
            for width in widths:
                hashes = _shingle_hashes(word_hashes, width)
                if len(filtered_hashes := hashes[_might_contain(bloom.value, hashes)]):
                    yield {
                        "width": width,
                        "shingles": len(hashes),
                        "hashes": filtered_hashes.view(np.int64),
                    }

    texts = corpus.select("digest", F.col("text").cast("binary")).dropna()
    probes = map_sorted_groups(
        texts,
        ["digest"],
        probe_bloom_filter,
        "digest long, width int, shingles long, hashes array<long>",
    )
    hits = probes.withColumn("hash", F.explode("hashes")).join(
        postings.hint("merge"), ["width", "hash"]
    )
    hit_counts = (
        hits.where(F.col("shingles") >= F.col("required"))
        .groupBy("digest", "item", "hits_needed")
        .count()
    )
    candidates = materialize(
        hit_counts.where(F.col("count") >= F.col("hits_needed")).select(
            "digest", "item"
        )
    )
    bloom.unpersist()
    return candidates


def _build_bloom_filter(postings: DataFrame, max_bytes: int) -> np.ndarray:
    """Build a Bloom filter of 64-bit cells over ``hash``. Saturation adds false positives but never false negatives."""
    cells = np.zeros(max(max_bytes // 16, 1), np.uint64)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright("hash", shift).bitwiseAND(63).cast("int")
        for shift in _FILTER_SHIFTS
    )
    bit_mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    cell_index = (F.col("hash").bitwiseAND(_LOW_HALF) % len(cells)).alias("cell")
    cell_masks = (
        postings.groupBy(cell_index).agg(F.bit_or(bit_mask).alias("bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy().view(np.uint64)
    return cells


def _might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom[(hashes & _LOW_HALF) % len(bloom)]
    return (
        reduce(
            np.bitwise_and,
            (cells >> (hashes >> shift & 63) for shift in _FILTER_SHIFTS),
        )
        & 1
        == 1
    )


def _verify_candidates(
    corpus: DataFrame, items: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Verify the candidates and materialize the matches. Items are joined to documents in batches of bounded size."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("item"))
    item_batches = materialize(
        candidates.join(items.hint("merge"), "item")
        .withColumn("bunch", F.ceil(row_number / ITEMS_AT_ONCE))
        .groupBy("digest", "bunch")
        .agg(
            F.collect_list(
                F.struct("item_id", "width", F.col("text").cast("binary").alias("text"))
            ).alias("items")
        )
    )
    candidate_docs = corpus.join(
        with_join_hint(item_batches.where(F.col("bunch") == 1).select("digest")),
        "digest",
        "left_semi",
    )
    joined = candidate_docs.withColumn("text", F.col("text").cast("binary")).join(
        with_join_hint(item_batches), "digest"
    )
    matches = map_sorted_groups(
        joined,
        DOCUMENT_KEY,
        partial(_find_contained_items, threshold),
        _match_schema(corpus, items),
    )
    return materialize(matches.distinct())


def _find_contained_items(threshold: float, rows: Iterator[dict]) -> Iterator[dict]:
    for row in rows:
        words = _tokenize(row["text"])
        doc_shingles = {
            width: _shingles(words, width)
            for width in {item["width"] for item in row["items"]}
        }
        for item in row["items"]:
            item_shingles = _shingles(_tokenize(item["text"]), item["width"])
            if (
                overlap := len(item_shingles & doc_shingles[item["width"]])
            ) >= _min_overlap(len(item_shingles), threshold):
                yield {
                    "item_id": item["item_id"],
                    "containment": overlap / len(item_shingles),
                }


class ContainmentIndex:
    """In-memory index of a broadcast benchmark's sketches, partitioned by shingle width and item size."""

    def __init__(self, items: pa.Table, threshold: float):
        self._threshold = threshold
        self._texts = items["text"].cast(pa.large_binary()).combine_chunks()
        widths, sizes, size_bounds = (
            items[name].to_numpy() for name in ("width", "size", "size_bound")
        )
        self._partitions = defaultdict(list)
        for width, size_bound in np.unique(
            np.column_stack([widths, size_bounds]), axis=0
        ).tolist():
            item_indices = np.flatnonzero(
                (widths == width) & (size_bounds == size_bound)
            )
            sketches = items["sketch"].take(item_indices).combine_chunks()
            self._partitions[width].append(
                _Partition.of(item_indices, sizes[item_indices], sketches, threshold)
            )

    def search(self, text: bytes) -> Iterator[tuple[int, float]]:
        """Yield the row index and exact containment of each item whose containment in ``text`` reaches the threshold."""
        words = _tokenize(text)
        word_hashes = _word_hashes(words)
        for width, partitions in self._partitions.items():
            hashes = _shingle_hashes(word_hashes, width)
            candidates = [
                item_index
                for partition in partitions
                for item_index in partition.candidates(hashes)
            ]
            doc_shingles = _shingles(words, width) if candidates else set()
            for item_index in candidates:
                item_shingles = _shingles(
                    _tokenize(self._texts[item_index].as_py()), width
                )
                if (overlap := len(item_shingles & doc_shingles)) >= _min_overlap(
                    len(item_shingles), self._threshold
                ):
                    yield item_index, overlap / len(item_shingles)


@dataclass(frozen=True)
class _Partition:
    """Inverted index for items of similar size: sorted sketch hashes, each with its item and that item's minimum hit count."""

    hashes: np.ndarray
    owners: np.ndarray
    hits_needed: np.ndarray
    smallest_document: int

    @classmethod
    def of(
        cls,
        places: np.ndarray,
        sizes: np.ndarray,
        sketches: pa.ListArray,
        threshold: float,
    ) -> "_Partition":
        distinct_sizes, size_indices = np.unique(sizes, return_inverse=True)
        min_overlaps = np.array(
            [_min_overlap(size, threshold) for size in distinct_sizes]
        )[size_indices]
        hashes = sketches.flatten().to_numpy().view(np.uint64)
        sketch_lengths = sketches.value_lengths().to_numpy()
        order = hashes.argsort()
        owners = np.repeat(places, sketch_lengths)
        hits_needed = np.repeat(sketch_lengths - (sizes - min_overlaps), sketch_lengths)
        return cls(
            hashes[order], owners[order], hits_needed[order], int(min_overlaps.min())
        )

    def candidates(self, doc_hashes: np.ndarray) -> list[int]:
        if len(doc_hashes) < self.smallest_document:
            return []
        sketch = doc_hashes[: doc_hashes.searchsorted(self.hashes[-1], "right")]
        starts = self.hashes.searchsorted(sketch)
        is_hit = self.hashes[starts] == sketch
        if not is_hit.any():
            return []
        entries = np.concatenate(
            list(
                map(
                    np.arange,
                    starts[is_hit],
                    self.hashes.searchsorted(sketch[is_hit], "right"),
                )
            )
        )
        owners, first_indices, hit_counts = np.unique(
            self.owners[entries], return_index=True, return_counts=True
        )
        return owners[hit_counts >= self.hits_needed[entries[first_indices]]].tolist()


def _min_overlap(size: int, threshold: float) -> int:
    return max(math.ceil(round(size * threshold, 9)), 1)


def _tokenize(text: bytes) -> list[bytes]:
    return (
        text.decode(errors="replace")
        .casefold()
        .encode()
        .translate(_PUNCTUATION_AS_SPACE)
        .split()
    )


def _shingles(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the distinct hashes of all shingles of ``width`` words, in ascending order."""
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + len(hashes)]) * _ODD_MULTIPLIER
    hashes.sort()
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
