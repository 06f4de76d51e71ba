"""Group rare spellings in a corpus under frequent words at edit distance 1.

Two words at edit distance 1 match on one half of the longer word. The vocabulary is therefore sharded by half words,
and each shard is searched independently with an ``fm_index``. A *probe* ``(word, length, start, end)`` represents the
edits between ``start`` and ``end`` in a word of that ``length``: either the word itself or one a character longer.
Its blocking ``key`` hashes the characters outside this span. If too many words share a key, the span is bisected again.
"""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.llm.arrays import count_at_most
from tablelens.llm.documents import DOCUMENT_KEY, text_digest, join_document_attributes
from tablelens.llm.fm_index import WordIndex
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize, ship_package, get_task_count

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2
# Target number of probe characters per shard, and the maximum number of words that one key adds to a shard.
SHARD_LETTERS = 400_000
MAX_WORDS_PER_KEY = 20_000

_NEIGHBOR_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)


def word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return ``(doc_id, word)`` for every match of ``pattern`` in the full text, with ASCII letters lowercased.

    Null and empty texts produce no rows, duplicate rows are each counted, and other columns are ignored.
    """
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    return documents.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = FORM_RATIO,
    shard_letters: int = SHARD_LETTERS,
    key_words: int = MAX_WORDS_PER_KEY,
) -> DataFrame:
    """Return ``(word, form, root, n, n_near, form_n)`` for each ``word`` that meets ``min_length`` and ``min_count``.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's ``form`` is its
    most frequent neighbor (the lexicographically smallest on ties), provided it occurs at least ``form_ratio`` times as
    often; otherwise it is null. ``root`` is the end of the chain of forms. There is no maximum word length. Null and
    empty words and other columns are ignored, and empty input returns no rows. Shard and key size limits do not affect
    the result.
    """
    if min_length < 1 or form_ratio <= 1:
        raise ValueError(
            "words need a letter, and a form must be more frequent than its variants"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    vocabulary = materialize(word_counts.filter(F.col("n") >= min_count))

    neighbors = _search_shards(vocabulary, shard_letters, key_words).unionByName(
        vocabulary, allowMissingColumns=True
    )
    sort_key = F.when(F.isnotnull("best"), F.struct(-F.col("best_n"), "best"))
    merged = neighbors.groupBy("word").agg(
        F.max("n").alias("n"),
        F.zeroifnull(F.sum("n_near")).alias("n_near"),
        F.min_by("best", sort_key).alias("form"),
        F.max("best_n").alias("form_n"),
    )
    meets_ratio = F.col("form_n") >= form_ratio * F.col("n")
    words = materialize(
        merged.withColumns(
            {name: F.when(meets_ratio, F.col(name)) for name in ("form", "form_n")}
        )
    )
    with_roots = words.join(with_join_hint(_resolve_roots(words)), "word", "left")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def normalize_spelling(
    documents: DataFrame, groups: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Replace each ``word`` of ``groups`` in ``text`` with its ``root``, using the smallest if it has several.

    A rare word one edit away from a common one is not necessarily a typo, so review or filter the groups first.
    Replacements preserve an initial capital or all caps. Null and empty texts, characters between words and other
    columns are unchanged. Texts are never truncated, all rows are kept (duplicates are rewritten identically), and
    empty input returns no rows.
    """

    def lower_ascii(text: Column | str) -> Column:
        return F.translate(text, ascii_uppercase, ascii_lowercase)

    def rewrite_text(rules: Column) -> dict[str, Column]:
        def replace_token(token: Column, word: Column) -> Column:
            def lookup_root(index: Column) -> Column:
                return F.when(
                    F.get(rules["words"], index) == word,
                    _match_case(token, F.get(rules["roots"], index)),
                )

            return F.coalesce(
                let(count_at_most(rules["words"], word) - 1, lookup_root), token
            )

        tokens = F.regexp_extract_all(
            "text", F.lit(f"{pattern}|(?:(?!{pattern})(?s:.))++"), 0
        )
        normalized = F.transform(
            tokens,
            lambda token: let(
                lower_ascii(token), lambda word: replace_token(token, word)
            ),
        )
        return {
            "text": F.when(rules.isNull(), F.col("text")).otherwise(
                F.array_join(normalized, "")
            )
        }

    variants = materialize(
        groups.filter("word != root").groupBy("word").agg(F.min("root").alias("root"))
    )
    words = F.array_distinct(
        F.regexp_extract_all(lower_ascii("text"), F.lit(pattern), 0)
    )
    rules_by_document = (
        documents.select("doc_id", text_digest(), words.alias("words"))
        .select(*DOCUMENT_KEY, F.explode("words").alias("word"))
        .join(with_join_hint(variants), "word")
        .groupBy(DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(F.struct("word", "root"))).alias("rules"))
        .select(
            *DOCUMENT_KEY,
            F.col("rules.word").alias("words"),
            F.col("rules.root").alias("roots"),
        )
    )
    return join_document_attributes(
        documents, materialize(rules_by_document), rewrite_text
    )


def _match_case(model: Column, word: Column) -> Column:
    uppercased = F.translate(word, ascii_lowercase, ascii_uppercase)
    capitalized = F.overlay(word, F.left(uppercased, F.lit(1)), 1)
    return (
        F.when(~model.rlike("^[A-Z]"), word)
        .when(model.rlike("[a-z]"), capitalized)
        .otherwise(uppercased)
    )


def _search_shards(
    vocabulary: DataFrame, shard_letters: int, key_words: int
) -> DataFrame:
    """Return the neighbor count and the most frequent neighbor for each shard and word."""
    spark = vocabulary.sparkSession
    ship_package(spark)
    probes = _build_probes(vocabulary, key_words)
    num_shards = (probes.agg(F.sum("length")).first()[0] or 0) // shard_letters + 1
    return (
        probes.withColumn("shard", F.pmod("key", F.lit(num_shards)))
        .repartition(get_task_count(spark, num_shards - 1, 1), "shard")
        .groupBy("shard")
        .applyInArrow(
            _search_shard, "word string, n_near long, best string, best_n long"
        )
    )


def _build_probes(vocabulary: DataFrame, key_words: int) -> DataFrame:
    """Build probes that cover each character position exactly once, bisecting those with skewed keys.

    A single-character span cannot be bisected, but the alphabet size bounds the number of words that share its key.
    """
    probes = vocabulary.withColumn(
        "length", F.explode(F.array(F.length("word"), F.length("word") + 1))
    )
    probes = probes.withColumns({"start": F.lit(0), "end": F.col("length")})
    final_probes = []
    while True:
        probes = _bisect_probes(probes)
        key_counts = (
            probes.filter(F.col("end") - F.col("start") > 1).groupBy("key").count()
        )
        skewed_keys = materialize(key_counts.filter(F.col("count") > key_words))
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, final_probes, probes)
        lookup = with_join_hint(skewed_keys)
        final_probes.append(probes.join(lookup, "key", "left_anti"))
        probes = materialize(probes.join(lookup, "key", "left_semi"))


def _bisect_probes(probes: DataFrame) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = probes.select(
        "word",
        "n",
        "length",
        F.stack(F.lit(2), start, middle, middle, end).alias("from", "to"),
    )
    key = F.xxhash64(
        "length",
        start,
        end,
        F.left("word", start),
        F.right("word", F.col("length") - end),
    )
    return (
        halves.toDF("word", "n", "length", "start", "end")
        .filter(start < end)
        .withColumn("key", key)
    )


def _search_shard(probes: pa.Table) -> pa.Table:
    _, key_ids, key_counts = np.unique(
        probes["key"].to_numpy(), return_inverse=True, return_counts=True
    )
    # A probe with a unique key has no match. Sort the rest so that a lower word id means a more preferred form.
    probes = probes.filter(key_counts[key_ids] > 1).sort_by(
        [("n", "descending"), ("word", "ascending")]
    )
    if not len(probes):
        return _NEIGHBOR_SCHEMA.empty_table()
    encoded = probes["word"].combine_chunks().dictionary_encode()
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    length, start, end, counts = (
        probes[name].to_numpy() for name in ("length", "start", "end", "n")
    )

    index = WordIndex(words.to_pylist())
    is_query = length == index.lengths[word_ids]
    n_near = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    for pairs in index.near_pairs(word_ids[is_query], start[is_query], end[is_query]):
        for source_ids, neighbor_ids in (pairs, pairs[::-1]):
            np.add.at(n_near, source_ids, 1)
            np.minimum.at(best, source_ids, neighbor_ids.astype(np.int64))
    matched = np.flatnonzero(n_near)
    best_n = counts[np.searchsorted(word_ids, best[matched])]
    return pa.table(
        [words.take(matched), n_near[matched], words.take(best[matched]), best_n],
        schema=_NEIGHBOR_SCHEMA,
    )


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``(word, root)`` for each word that has a form, using pointer jumping.

    Counts strictly increase along a chain, so there are no cycles and the loop terminates.
    """
    pointers = words.filter(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined = materialize(
            pointers.join(
                with_join_hint(pointers.toDF("root", "beyond")), "root", "left"
            )
        )
        pointers = joined.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined.filter(F.isnotnull("beyond")).isEmpty():
            return pointers
