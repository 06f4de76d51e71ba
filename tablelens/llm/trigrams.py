"""A trigram index for finding the candidate documents that a regular expression could match.

A pattern implies a Boolean query over trigrams: any match of ``token|secret`` contains (tok, oke and ken) or (sec, ecr,
cre and ret). The query may return false positives but never false negatives (Cox, "Regular Expression Matching with
a Trigram Index", 2012). The index and queries are lowercased, so they work for patterns in any case.

Patterns are parsed with Python's ``re._parser``, which is a private API. This module is tested on Python 3.13.
"""

import re
import warnings
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nested_literal, let
from tablelens.llm.documents import DOCUMENT_KEY, text_digest

# Above these limits, alternatives are no longer enumerated. This only makes a query less selective.
MAX_EXACT_STRINGS = 32
MAX_CHAR_CLASS_SIZE = 6
# Flags whose semantics differ between Java, which executes the patterns, and Python, which parses them.
_UNSUPPORTED_FLAGS = re.compile(r"\(\?[a-z]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and nested queries. An empty AND matches every document."""

    needs_all: bool = True
    terms: frozenset["str | TrigramQuery"] = frozenset()

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )

    def holds(self, trigrams: Column) -> Column:
        """Return whether an array of trigrams satisfies the query."""
        predicates = (
            F.array_contains(trigrams, t) if isinstance(t, str) else t.holds(trigrams)
            for t in self.terms
        )
        return reduce(
            and_ if self.needs_all else or_, predicates, F.lit(self.needs_all)
        )


MATCH_ALL = TrigramQuery()


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every match of ``pattern`` satisfies.

    Returns ``MATCH_ALL`` if the pattern has no required trigram or uses unsupported syntax.
    """
    if _UNSUPPORTED_FLAGS.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _analyze_sequence(regex_syntax.parse(pattern))[1]
    except (re.error, FutureWarning):
        return MATCH_ALL


def build_trigram_postings(
    documents: DataFrame, vocabulary: Collection[str] | None = None
) -> DataFrame:
    """Build the inverted index ``(trigram, doc_id, digest)``, optionally limited to the trigrams in ``vocabulary``.

    Each partition is sorted by trigram so that queries on a stored index benefit from data skipping. Posting lists are
    never collected, however frequent the trigram. Null texts and texts under three characters have no postings.
    """

    def extract_trigrams(text: Column) -> Column:
        if vocabulary is None:
            return F.array_distinct(
                F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1)
            )
        return F.filter(
            nested_literal(sorted(vocabulary), "array<string>"),
            lambda trigram: F.contains(text, trigram),
        )

    trigrams_df = documents.select(
        "doc_id",
        text_digest(),
        let(F.lower("text"), extract_trigrams).alias("trigrams"),
    )
    # explode_outer stops Spark from evaluating the trigrams a second time just to filter out empty arrays.
    postings = trigrams_df.select(
        F.explode_outer("trigrams").alias("trigram"), *DOCUMENT_KEY
    ).dropna(subset="trigram")
    return postings.sortWithinPartitions("trigram")


def find_matching_documents(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return ``(doc_id, digest, names)`` for documents that satisfy any query; ``names`` lists the matching queries."""
    vocabulary = set().union(*(query.trigrams for query in queries.values()))
    filtered_postings = postings.filter(F.col("trigram").isin(sorted(vocabulary)))
    names = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    return (
        filtered_postings.groupBy(DOCUMENT_KEY)
        .agg(F.collect_set("trigram").alias("present"))
        .select(
            *DOCUMENT_KEY, F.array_compact(names.cast("array<string>")).alias("names")
        )
        .filter(F.size("names") > 0)
    )


# The exact strings a subpattern can match (None if unknown or too many), and a query that all its matches satisfy.
_RegexInfo = tuple[set[str] | None, TrigramQuery]


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    required, current_strings, is_exact = [], {""}, True
    for opcode, argument in nodes:
        exact_strings, query = _analyze_node(opcode.name, argument)
        if (
            exact_strings
            and len(current_strings) * len(exact_strings) <= MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            required += [_query_for_strings(current_strings), query]
            current_strings, is_exact = exact_strings or {""}, False
    return current_strings if is_exact else None, _all_of(
        [*required, _query_for_strings(current_strings)]
    )


def _analyze_node(opcode: str, argument) -> _RegexInfo:
    match opcode, argument:
        case "LITERAL", code_point if " " <= chr(code_point) <= "~":
            return {chr(code_point).lower()}, MATCH_ALL
        case "IN", members:
            if (regex_syntax.LITERAL, ord("[")) in members:
                raise re.error("Java reads this as a nested class")
            if len(members) <= MAX_CHAR_CLASS_SIZE:
                return _analyze_alternation([member] for member in members)
        case "BRANCH", (_, branches):
            return _analyze_alternation(branches)
        case ("SUBPATTERN", (_, _, _, subpattern)) | ("ATOMIC_GROUP", subpattern):
            return _analyze_sequence(subpattern)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            subpattern,
        ):
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([subpattern, []])
            return None, _analyze_sequence(list(subpattern) * min(min_repeats, 3))[1]
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {""}, MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(branches: Iterable[Iterable[tuple]]) -> _RegexInfo:
    exact_sets, queries = zip(*map(_analyze_sequence, branches))
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(queries)


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    minimal_strings = [
        text for text in strings if not any(other in text for other in strings - {text})
    ]
    return _any_of(
        [
            _all_of(text[start : start + 3] for start in range(len(text) - 2))
            for text in minimal_strings
        ]
    )


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Collection[TrigramQuery]) -> TrigramQuery:
    return (
        MATCH_ALL if MATCH_ALL in queries else TrigramQuery(False, frozenset(queries))
    )
