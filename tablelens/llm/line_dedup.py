"""Corpus-wide line deduplication, by exact match or bounded edit distance.

If a line is split into k + 1 segments, k edits leave at least one segment intact and close to its original position.
Each line is therefore indexed by its segments. For every length that a shorter match could have, it probes the index
with the few substrings that could be such a segment (Li et al., "Pass-Join", 2011). Only lines that share a join key
are compared.

Until verification, a line is represented by a 64-bit hash, so the text of the many lines that share no key is never
shuffled for comparison.

Templated text such as addresses and log lines creates hot keys. Removing a shared intact segment from two similar
lines leaves *remainders* with the same edit distance. Each hot key is therefore recursively replaced by the keys of
its lines' remainders, which mitigates skew without losing any pairs.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.documents import (
    DOCUMENT_KEY,
    explode_lines,
    text_digest,
    join_document_attributes,
    remove_lines,
)
from tablelens.llm.edit_distance import bounded_edit_distance, common_prefix_length
from tablelens.operators.joins import with_join_hint, fits_broadcast
from tablelens.workspace import materialize

MAX_EDITS = 2
MIN_CHARS = 10
TILE_LINES = 256


def dedup_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and add ``n_exact_removed`` and ``n_near_removed``, keeping every row.

    A line is removed if any earlier line, removed or not, is within ``max_edits`` of it. Lines are ordered by
    ``doc_id`` (nulls first, ties broken by text digest) and then by position. Blank lines and null texts are preserved.
    Duplicate rows count as one document and don't remove each other's lines. Lines are never truncated, and empty
    input returns no rows.

    Any two very short lines are only a few edits apart. When both lines are shorter than ``min_chars``, the edit
    threshold therefore scales with the longer one: by default, one edit for 5 to 9 characters and none below that.
    """
    segment_join = _SegmentJoin(documents, max_edits, min_chars, tile_lines)
    line_spans = segment_join.occurrences.groupBy("line_id").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    near_duplicates = segment_join.lines_with_earlier_partner().withColumn(
        "near", F.lit(True)
    )
    duplicate_lines = materialize(
        line_spans.join(near_duplicates, "line_id", "left")
        .filter((F.col("first") != F.col("last")) | F.col("near"))
        .drop("last")
    )
    is_exact_duplicate = F.col("place") != F.col("first")
    removals = materialize(
        segment_join.occurrences.join(with_join_hint(duplicate_lines), "line_id")
        .filter(is_exact_duplicate | F.col("near"))
        .groupBy("place.doc_id", "place.digest")
        .agg(
            F.collect_set(F.when(is_exact_duplicate, F.col("place.line_no"))).alias(
                "exact"
            ),
            F.collect_set(F.when(~is_exact_duplicate, F.col("place.line_no"))).alias(
                "near"
            ),
        )
    )

    def build_output_columns(removed: Column) -> dict[str, Column]:
        return {
            "text": remove_lines(F.concat(removed["exact"], removed["near"])),
            "n_exact_removed": F.zeroifnull(F.array_size(removed["exact"])).cast(
                "long"
            ),
            "n_near_removed": F.zeroifnull(F.array_size(removed["near"])).cast("long"),
        }

    return join_document_attributes(documents, removals, build_output_columns)


def find_similar_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_chars: int = MIN_CHARS,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Return one ``(line, earlier_line, edits)`` row per pair of distinct lines that ``dedup_lines`` would match."""
    segment_join = _SegmentJoin(documents, max_edits, min_chars, tile_lines)
    return segment_join.links().select("line", "earlier_line", "edits")


class _SegmentJoin:
    """A Pass-Join over the lines of a corpus, with its materialized intermediate results.

    * ``occurrences (line_id, place, keys_1, keys_2, ...)``: every line, with its join keys for each edit threshold.
    * ``lines (line_id, first, line, bigrams)``: the distinct lines that share a key with another line.
    * ``entries (key, indexed, line_id, first, bigrams, asks)``: their shared keys, each either an indexed segment or a
      probe. ``asks`` is true while the line still needs to search for earlier matches.
    """

    def __init__(
        self, documents: DataFrame, max_edits: int, min_chars: int, tile_lines: int
    ):
        self._max_edits = max_edits
        self._min_chars = max(min_chars, 1)
        self._tile_lines = tile_lines
        corpus = explode_lines(documents, "doc_id", text_digest()).select(
            F.xxhash64("line").alias("line_id"),
            F.struct(*DOCUMENT_KEY, "line_no").alias("place"),
            "line",
            # A fixed-width encoding allows substring access by offset, without scanning the preceding text.
            F.encode("line", "UTF-32").alias("wide"),
        )
        self._budgets = range(min(1, max_edits), max_edits + 1)
        edits_by_column = {f"keys_{edits}": edits for edits in self._budgets}
        key_columns = (
            self._keys_for(F.col("wide"), edits).alias(name)
            for name, edits in edits_by_column.items()
        )
        self.occurrences = materialize(corpus.select("line_id", "place", *key_columns))

        def explode_keys(name: str, edits: int) -> DataFrame:
            exploded = self.occurrences.select(
                "line_id", F.posexplode(name).alias("slot", "key")
            )
            return exploded.select(
                "key", (F.col("slot") <= edits).alias("indexed"), "line_id"
            )

        shared_keys = _filter_shared_keys(
            reduce(
                DataFrame.union,
                [explode_keys(name, edits) for name, edits in edits_by_column.items()],
            )
        )
        self.lines = materialize(
            corpus.join(
                with_join_hint(materialize(shared_keys.select("line_id").distinct())),
                "line_id",
                "left_semi",
            )
            .groupBy("line_id", "line")
            .agg(F.min("place").alias("first"))
            .withColumn("bigrams", _bigram_parities(F.col("line")))
        )
        self._few_lines = fits_broadcast(self.lines)
        entries = materialize(
            shared_keys.join(
                with_join_hint(self.lines.drop("line"), self._few_lines), "line_id"
            )
        )
        self.entries = entries.withColumn("asks", F.lit(True))

    def lines_with_earlier_partner(self) -> DataFrame:
        """Return the ``line_id`` of each line that is a near-duplicate of a different, earlier line.

        One match is enough, so each line is first compared with the earliest line (the leader) for each of its keys.
        This resolves a large cluster of similar lines in linear time. Only unmatched lines continue searching.
        """
        matched_dfs = []

        def match_leaders(entries: DataFrame) -> DataFrame:
            earliest = F.min(F.struct("first", "line_id", "bigrams")).alias("earliest")
            leaders = entries.groupBy("key", "indexed").agg(earliest)
            leaders = materialize(leaders.select("key", "indexed", "earliest.*"))
            matched_dfs.append(
                materialize(
                    self._verified(entries.filter("asks"), leaders)
                    .select("line_id")
                    .distinct()
                )
            )
            flagged = entries.join(
                matched_dfs[-1].withColumn("settled", F.lit(True)), "line_id", "left"
            )
            return materialize(
                flagged.withColumn("asks", F.col("asks") & F.isnull("settled")).drop(
                    "settled"
                )
            )

        remaining_matches = self.links(match_leaders).select("line_id")
        return reduce(DataFrame.union, matched_dfs, remaining_matches).distinct()

    def links(
        self, prune: Callable[[DataFrame], DataFrame] = lambda entries: entries
    ) -> DataFrame:
        """Pair each line that has ``asks`` set with its earlier near-duplicates. ``prune`` may clear that flag."""
        entries = self.entries
        remainders = self._whole_lines()
        non_skewed_dfs = []
        while not (non_skewed_dfs and entries.isEmpty()):
            entries = prune(entries)
            hot_keys = self._crowded_keys(entries)
            if hot_keys.isEmpty():
                break
            remainders, split_keys = _remainders_for_hot_keys(hot_keys, remainders)
            non_skewed_dfs.append(entries.join(split_keys, "key", "left_anti"))
            skewed_lines = (
                entries.join(split_keys, "key", "left_semi")
                .drop("key", "indexed")
                .distinct()
            )
            shared_keys = _filter_shared_keys(
                _explode_segments(remainders).select("key", "indexed", "line_id")
            )
            entries = materialize(
                shared_keys.join(skewed_lines.hint("merge"), "line_id")
            )
        entries = reduce(DataFrame.unionByName, non_skewed_dfs, entries)
        return self._verified(entries.filter("asks"), entries)

    def _whole_lines(self) -> DataFrame:
        """Return the initial remainders: each full line, once per applicable edit threshold."""
        edits = F.col("edits")
        exploded = self.lines.withColumn("edits", F.explode(F.lit(list(self._budgets))))
        eligible = exploded.filter(self._takes_part(F.length("line"), edits))
        specs = F.array(
            *(F.lit(_segment_specs(budget)) for budget in range(self._max_edits + 1))
        )[edits]
        initial_columns = {
            "key": edits.cast("long"),
            "indexed": F.lit(True),
            "cuts": specs,
            "rest": F.col("line"),
        }
        return eligible.withColumns(initial_columns).select("line_id", *initial_columns)

    def _crowded_keys(self, entries: DataFrame) -> DataFrame:
        """Return the hot keys, which average more than ``tile_lines`` comparisons per entry."""
        is_query = F.col("asks")
        is_indexed = F.col("indexed")
        avg_comparisons = F.count_if(is_query & is_indexed) + F.count_if(
            is_query & ~is_indexed
        ) * F.avg(is_indexed.cast("int"))
        key_stats = entries.groupBy("key").agg(avg_comparisons.alias("pairs"))
        return materialize(
            key_stats.filter(F.col("pairs") > self._tile_lines).select("key")
        )

    def _verified(self, later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Return the candidate pairs from ``later`` and ``earlier`` whose edit distance is within the threshold."""
        texts = self.lines.select("line_id", "line")
        edits = bounded_edit_distance(
            F.col("line"), F.col("earlier_line"), self._max_edits
        )
        longer_length = F.greatest(F.length("line"), F.length("earlier_line"))
        return (
            self._candidates(later, earlier)
            .join(with_join_hint(texts, self._few_lines), "line_id")
            .join(
                with_join_hint(
                    texts.toDF("earlier_id", "earlier_line"), self._few_lines
                ),
                "earlier_id",
            )
            .withColumn("edits", edits)
            .filter(F.col("edits") <= self._allowed_edits(longer_length))
        )

    def _allowed_edits(self, longer_length: Column) -> Column:
        """Return the edit threshold for a pair of lines, given the length of the longer one."""
        return F.least(
            F.floor(longer_length.cast("long") * self._max_edits / self._min_chars),
            F.lit(self._max_edits),
        )

    def _takes_part(self, length: Column, edits: Column | int) -> Column:
        """Return whether a line of this length can be in a pair whose edit threshold is exactly ``edits``."""
        return (self._allowed_edits(length) <= edits) & (
            self._allowed_edits(length + edits) >= edits
        )

    def _keys_for(self, line: Column, edits: int) -> Column:
        """Return a UTF-32 line's distinct join keys for threshold ``edits``, segments first, or null if ineligible."""
        root_key = F.lit(edits).cast("long")
        keys = (
            _segment_columns(line, root_key, *map(F.lit, spec))["key"]
            for spec in _segment_specs(edits)
        )
        return F.when(
            self._takes_part(_utf32_length(line), edits),
            F.array_distinct(F.array(*keys)),
        )

    def _candidates(self, later: DataFrame, earlier: DataFrame) -> DataFrame:
        """Join entries by key into candidate pairs, salting large keys into a tile grid and filtering in the join."""
        # Include the indexed flag in the join key so that probes never join with other probes.
        target_flags = F.when(F.col("indexed"), F.lit([True, False])).otherwise(
            F.lit([True])
        )
        later = later.withColumn("indexed", F.explode(target_flags))
        later, earlier = (
            side.withColumn("key", F.xxhash64("key", "indexed"))
            for side in (later, earlier)
        )
        tagged_keys = later.select("key", F.lit(True).alias("late")).union(
            earlier.select("key", F.lit(False))
        )
        grid_sizes = tagged_keys.groupBy("key").agg(
            F.ceil(F.count_if("late") / self._tile_lines).alias("rows"),
            F.ceil(F.count_if(~F.col("late")) / self._tile_lines).alias("columns"),
        )
        grid_sizes = with_join_hint(
            materialize(grid_sizes.filter(F.col("rows") * F.col("columns") > 1))
        )

        def assign_tiles(
            entries: DataFrame, salt_col: str, replicate_col: str
        ) -> DataFrame:
            return (
                entries.join(grid_sizes, "key", "left")
                .withColumn(salt_col, F.pmod("line_id", F.coalesce(salt_col, F.lit(1))))
                .withColumn(
                    replicate_col,
                    F.explode(
                        F.sequence(F.lit(0), F.coalesce(replicate_col, F.lit(1)) - 1)
                    ),
                )
            )

        # Each edit removes at most two bigrams and adds at most two, so it flips at most four bits.
        bigram_filter = (
            F.bit_count(F.col("late.bigrams").bitwiseXOR(F.col("early.bigrams")))
            <= 4 * self._max_edits
        )
        return (
            assign_tiles(later, "rows", "columns")
            .alias("late")
            .join(
                assign_tiles(earlier, "columns", "rows").alias("early"),
                ["key", "rows", "columns"],
            )
            .filter(bigram_filter & (F.col("early.first") < F.col("late.first")))
            .select("late.line_id", F.col("early.line_id").alias("earlier_id"))
            .distinct()
        )


def _segment_specs(edits: int) -> list[list[int]]:
    """Return ``[num_segments, segment_idx, length_diff, shift]`` for a line's own segments, then for its probes.

    Probes target lines that are ``length_diff`` characters shorter. Some intact segment i has at most i edits before it
    and k - i after it, which bounds its shift.
    """
    indices = range(edits + 1)
    probes = [
        [len(indices), segment_idx, length_diff, shift]
        for length_diff in indices
        for segment_idx in indices
        for shift in range(-segment_idx, segment_idx + 1)
        if (length_diff or shift) and abs(length_diff - shift) <= edits - segment_idx
    ]
    return [*([len(indices), segment_idx, 0, 0] for segment_idx in indices), *probes]


def _segment_columns(
    utf32_text: Column,
    parent_key: Column,
    num_segments: Column,
    segment_idx: Column,
    length_diff: Column,
    shift: Column,
) -> dict[str, Column]:
    """Return the ``start`` and ``size`` of one segment of a UTF-32 text, and its ``key`` derived from ``parent_key``.

    A segment's length determines its line's length to within k, so adjacent line lengths share an index and probes.
    """
    indexed_length = (_utf32_length(utf32_text) - length_diff).cast("long")
    start, end = (
        F.floor(indexed_length * boundary / num_segments).cast("int")
        for boundary in (segment_idx, segment_idx + 1)
    )
    text = F.substring(utf32_text, 4 * (start + shift) + 1, 4 * (end - start))
    return {
        "key": F.xxhash64(parent_key, segment_idx, text),
        "start": start + shift,
        "size": _utf32_length(text),
    }


def _utf32_length(utf32_text: Column) -> Column:
    return F.shiftright(F.length(utf32_text), 2)


def _filter_shared_keys(entries: DataFrame) -> DataFrame:
    """Materialize the ``(key, indexed, line_id)`` rows whose key is a segment of one line and occurs in another."""
    is_shared = F.bool_or("indexed") & (F.min("line_id") != F.max("line_id"))
    shared_keys = materialize(
        entries.groupBy("key").agg(is_shared.alias("met")).filter("met").select("key")
    )
    return materialize(
        entries.join(with_join_hint(shared_keys), "key", "left_semi").distinct()
    )


def _explode_segments(remainders: DataFrame) -> DataFrame:
    """Explode ``(line_id, key, indexed, cuts, rest)`` into one row per segment. Probe remainders yield only probes."""
    num_segments, segment_idx, length_diff, shift = (
        F.col("cut")[field] for field in range(4)
    )
    exploded = remainders.withColumn("wide", F.encode("rest", "UTF-32")).withColumn(
        "cut", F.explode("cuts")
    )
    segment_cols = _segment_columns(
        F.col("wide"), F.col("key"), num_segments, segment_idx, length_diff, shift
    )
    return exploded.withColumns(
        segment_cols | {"indexed": F.col("indexed") & (length_diff == 0) & (shift == 0)}
    )


def _remainders_for_hot_keys(
    hot_keys: DataFrame, remainders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Remove each hot-key segment from ``remainders``. Return the new remainders and a lookup of the replaced keys.

    The prefix and suffix common to all remainders of a key are stripped too, since they don't affect edit distance.
    This removes a long template in one pass. Empty segments are never replaced: they come from remainders so short
    that the alphabet size bounds their number.
    """
    remainder = F.col("rest")
    start = F.col("start")
    size = F.col("size")
    hot_segments = (
        _explode_segments(remainders)
        .join(with_join_hint(hot_keys), "key", "left_semi")
        .filter(size > 0)
    )
    shortened = hot_segments.withColumn(
        "rest",
        F.concat(F.left(remainder, start), F.substr(remainder, start + size + 1)),
    )
    remainders = materialize(
        shortened.groupBy("line_id", "key", "cuts", "rest").agg(
            F.bool_or("indexed").alias("indexed")
        )
    )

    prefix_len, suffix_len = (
        common_prefix_length(F.min(text), F.max(text))
        for text in (remainder, F.reverse(remainder))
    )
    affixes = remainders.groupBy("key").agg(
        prefix_len.alias("head"),
        suffix_len.alias("tail"),
        F.min(F.length(remainder)).alias("shortest"),
    )
    affixes = with_join_hint(materialize(affixes))
    affix_len = F.least(F.col("head") + F.col("tail"), F.col("shortest"))
    stripped = F.substring(
        remainder, F.col("head") + 1, F.length(remainder) - affix_len
    )
    return (
        remainders.join(affixes, "key")
        .withColumn("rest", stripped)
        .select(remainders.columns),
        affixes,
    )


def _bigram_parities(line: Column) -> Column:
    """Return a 64-bit fingerprint in which each character bigram toggles one bit."""

    def toggle_bit(bits: Column, bigram: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(bigram), F.lit(64))
            )
        )

    return F.aggregate(
        F.regexp_extract_all(line, F.lit("(?s)(?=(..))."), 1),
        F.lit(0).cast("long"),
        toggle_bit,
    )
