"""Near-duplicate document detection using MinHash signatures and the Jaccard similarity of shingle sets.

Identical sets are collapsed into one *node*. ``signature_join`` generates candidate node pairs, which are filtered by
the number of matching signature coordinates and then verified against the full sets. This runs in two passes. The
first compares nodes with the leaders of hot posting lists, which merges a large cluster of near-duplicates in linear
time. The second covers all pairs that are still in different components. Texts just below the similarity threshold for
a large cluster must still be compared with all of its members, so that work is split into tiles of bounded size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tablelens.llm.components import connected_components
from tablelens.llm.documents import iter_text_bytes, text_digest, exclude_documents
from tablelens.llm.signature_join import (
    CROWDED_LIST,
    PIECE_NODES,
    TILE_NODES,
    USUAL_SHINGLES,
    candidate_pair_tiles,
    leader_tiles,
    prefix_postings,
)
from tablelens.llm.sorted_groups import map_sorted_groups
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize, ship_package

PREFIX_HITS = 4

_MIXER = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, as a percentage.
        coordinates: Length of the MinHash signature.
        miss_chance: Maximum false negative rate for a pair exactly at ``percent``. It is far lower for closer pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100 or self.matches < 1:
            raise ValueError(
                "shingles need a word, and signatures enough coordinates for a similarity of 1 to 100%"
            )

    @cached_property
    def matches(self) -> int:
        """The match threshold: the most matching coordinates that can be required without exceeding ``miss_chance``."""
        n, p = self.coordinates, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_chance for cdf in accumulate(binomial_pmf))

    @cached_property
    def _salts(self) -> np.ndarray:
        return np.array(
            [xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)],
            np.uint64,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the shingle set as sorted 64-bit hashes. Lowercasing and whitespace splitting are ASCII-only."""
        words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
        width = max(min(self.shingle_words, len(words)), 1)
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (hashes + words[offset : offset + len(hashes)]) * _MIXER
            hashes ^= hashes >> np.uint64(32)
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature. Each token encodes its coordinate and that permutation's minimum shingle."""
        if not len(shingles):
            return np.empty(0, np.int64)
        keys = shingles.astype(np.uint32)
        multipliers = self._salts.astype(np.uint32)[:, None]
        chunk_size = max(USUAL_SHINGLES * self.coordinates // len(keys), 1)
        argmins = [
            (multipliers[i : i + chunk_size] * keys).argmin(axis=1)
            for i in range(0, self.coordinates, chunk_size)
        ]
        return (shingles[np.concatenate(argmins)] ^ self._salts).view(np.int64)


def near_duplicate_components(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    crowded: int = CROWDED_LIST,
    piece_nodes: int = PIECE_NODES,
    tile_nodes: int = TILE_NODES,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, digest, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and is null only if all of its IDs are null.
    Rows with that ID are marked ``kept``. Null, empty and whitespace-only texts have no shingles and match nothing.
    Duplicate rows get identical results, and different texts with the same ID are compared independently. Texts are
    never truncated, other columns are ignored, and empty input returns no rows.

    ``crowded``, ``piece_nodes`` and ``tile_nodes`` only affect performance.
    """
    ship_package(documents.sparkSession)
    sketches = _compute_signatures(documents, similarity)
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    distinct_sets = non_empty.groupBy("set_digest").agg(
        F.min("node").alias("original"), F.count("*").alias("rows")
    )
    duplicate_sets = with_join_hint(
        materialize(distinct_sets.filter(F.col("rows") > 1).drop("rows"))
    )
    rows = sketches.join(duplicate_sets, "set_digest", "left").withColumn(
        "original", F.coalesce("original", "node")
    )

    min_hits = min(PREFIX_HITS, similarity.matches)
    postings = prefix_postings(
        rows.filter(F.col("node") == F.col("original")), similarity.matches, min_hits
    )
    verify = partial(
        _confirm, documents=documents, sketches=sketches, similarity=similarity
    )
    roots = connected_components(
        verify(leader_tiles(postings, min_hits, crowded, tile_nodes), None)
    )
    tiles = candidate_pair_tiles(
        _with_group(postings, roots),
        min_hits,
        piece_nodes,
        tile_nodes,
        similarity.percent,
    )
    roots = connected_components(verify(tiles, roots).union(roots))

    clustered = _with_root(rows.withColumn("node", F.col("original")), roots)
    clustered = materialize(clustered.select("doc_id", "digest", "n_shingles", "root"))
    components = materialize(
        clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return (
        clustered.join(with_join_hint(components), "root")
        .drop("root")
        .withColumn("kept", is_canonical)
    )


def deduplicate_documents(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` marks ``kept``, preserving their columns and multiplicity."""
    duplicates = near_duplicate_components(documents, similarity).filter(~F.col("kept"))
    return exclude_documents(documents, materialize(duplicates))


def _compute_signatures(
    documents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize each row's document key, a unique ``node`` ID, and its shingle set's size, digest and signature."""

    @F.arrow_udf("n_shingles long, set_digest binary, tokens array<long>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        shingle_sets = map(similarity.shingles, iter_text_bytes(texts))
        sketch_type = pa.struct(
            {
                "n_shingles": pa.int64(),
                "set_digest": pa.binary(),
                "tokens": pa.list_(pa.int64()),
            }
        )
        return pa.array(
            [
                (
                    len(shingles),
                    xxh3_128_digest(shingles),
                    similarity.signature(shingles),
                )
                for shingles in shingle_sets
            ],
            sketch_type,
        )

    rows = documents.select(
        "doc_id", text_digest(), compute_sketch("text").alias("sketch")
    )
    return materialize(
        rows.select(
            "doc_id",
            "digest",
            F.monotonically_increasing_id().alias("node"),
            "sketch.*",
        )
    )


def _with_root(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return nodes.withColumn("root", F.col("node"))
    return nodes.join(with_join_hint(roots), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _with_group(postings: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's component as ``group``. Large components sort first so that their members can skip probing."""
    component_sizes = materialize(roots.groupBy("root").count())
    group = F.struct((-F.zeroifnull("count")).alias("order"), "root")
    with_sizes = _with_root(postings, roots).join(
        with_join_hint(component_sizes), "root", "left"
    )
    return with_sizes.withColumn("group", group).drop("root", "count", "centrality")


def _confirm(
    tiles: DataFrame,
    roots: DataFrame | None,
    documents: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return edges ``(left, right)`` between components of ``roots`` that connect all verified pairs in the tiles."""
    node_keys = sketches.select("node", F.col("doc_id").alias("own_id"), "digest")
    members = materialize(
        _with_root(tiles, roots).join(node_keys.hint("merge"), "node")
    )
    if members.isEmpty():
        return members.select(F.col("node").alias("left"), F.col("root").alias("right"))
    texts = documents.select(
        "doc_id", text_digest().alias("text_digest"), F.col("text").cast("binary")
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("own_id")) & (
        F.col("text_digest") == F.col("digest")
    )
    with_text = texts.join(with_join_hint(members), join_condition).select(
        *tiles.columns, "root", "text"
    )
    sorted_by_tile = with_text.repartition("tile").sortWithinPartitions("tile")
    return map_sorted_groups(
        sorted_by_tile,
        ["tile"],
        partial(_find_tile_links, similarity),
        "left long, right long",
    )


def _find_tile_links(
    similarity: SimilarityConfig, rows: Iterator[dict]
) -> Iterator[dict]:
    """Yield a spanning forest of the tile's pairs that pass the match threshold and the exact Jaccard check."""
    members = {
        row["node"]: (row["root"], row["asks"], row["offered"], row["text"])
        for row in rows
    }
    *metadata, texts = zip(*members.values())
    roots, is_query, is_target = map(np.array, metadata)
    shingle_sets = list(map(similarity.shingles, texts))
    signatures = np.array(list(map(similarity.signature, shingle_sets)))
    sizes = np.array(list(map(len, shingle_sets)))
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    offsets = np.cumsum(sizes) - sizes
    for query in np.flatnonzero(is_query):
        collisions = np.count_nonzero(signatures == signatures[query], axis=1)
        is_candidate = (
            is_target & (roots != roots[query]) & (collisions >= similarity.matches)
        )
        if not is_candidate.any():
            continue
        in_query = np.zeros(len(vocabulary), np.int32)
        in_query[shingle_ids[offsets[query] : offsets[query] + sizes[query]]] = 1
        overlap = np.add.reduceat(in_query[shingle_ids], offsets)
        matched_roots = np.unique(
            roots[
                is_candidate
                & (
                    100 * overlap
                    >= similarity.percent * (sizes + sizes[query] - overlap)
                )
            ]
        )
        yield from ({"left": roots[query], "right": root} for root in matched_roots)
        roots[np.isin(roots, matched_roots)] = roots[query]
