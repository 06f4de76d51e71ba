"""Per-document text statistics for basic quality rules, implemented as column expressions that need no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.llm.documents import WORD

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 31


def text_statistics(text: Column) -> Column:
    """Return a struct of five long counts, all 0 for null or blank text.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: characters typical of markup and spam.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by any word 3-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, f"{SYMBOL_PATTERN}+", "")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), compute_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, avoiding a search per n-gram.

    All n-grams are first sorted as longs, with a truncated hash in the high bits and the position in the low bits.
    Only the few with a duplicate hash are then sorted by their text.
    """
    offsets = range(WINDOW_WORDS)

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(*(words[start + offset] for offset in offsets)), _POSITION_BITS
        ).bitwiseOR(start)

    def unpack_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = F.concat_ws(" ", *(words[start + offset] for offset in offsets))
        return F.struct(text.alias("text"), start.alias("start"))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_ngram)
    candidates = _filter_duplicates_by_key(
        ngrams, lambda ngram: F.shiftright(ngram, _POSITION_BITS)
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )["start"]
    covered_positions = F.transform(
        starts, lambda start: F.array(*(start + offset for offset in offsets))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``lead``, the part by which they sort first, occurs more than once."""

    def keep_duplicates(sorted_arr: Column) -> Column:
        def is_duplicate(item: Column, idx: Column) -> Column:
            return (key(item) == key(F.get(sorted_arr, idx - 1))) | (
                key(item) == key(F.get(sorted_arr, idx + 1))
            )

        return F.filter(sorted_arr, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)
