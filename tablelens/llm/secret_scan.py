"""Detect credentials in documents, using a trigram index to select candidates and each rule's regex to verify them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.llm.arrays import running_sums
from tablelens.llm.documents import join_document_attributes
from tablelens.llm.trigrams import (
    MATCH_ALL,
    find_matching_documents,
    build_trigram_postings,
    build_trigram_query,
)
from tablelens.workspace import materialize


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule.

    ``pattern`` is a Java regex that must not match the empty string. A match is reported only if capture group
    ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` column: an array of ``(kind, start, end)`` sorted by start offset, then by rule order.

    Offsets are zero-based code point positions with an exclusive end. Each rule reports its leftmost non-overlapping
    matches; matches from different rules may overlap. Null and empty texts produce an empty array, and duplicate rows
    get the same result. Texts are never truncated, and empty input returns no rows.

    A rule with no required trigrams needs a full scan. To try new rules without reindexing, pass the saved
    ``build_trigram_postings`` output for these documents as ``postings``. Otherwise, only the trigrams required by
    ``rules`` are indexed.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and each a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if postings is None:
        postings = build_trigram_postings(
            documents, set().union(*(query.trigrams for query in queries.values()))
        )
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def verify_candidate(candidate: Column) -> dict[str, Column]:
        def find_spans(rule_index: int, rule: SecretRule) -> Column:
            may_match = (
                F.array_contains(candidate["names"], rule.kind)
                if rule.kind in queries
                else F.lit(True)
            )
            return F.when(
                may_match,
                F.when(
                    F.col("text").rlike(rule.pattern),
                    _match_spans(F.col("text"), rule_index, rule),
                ),
            )

        spans = F.flatten(
            F.array_compact(
                F.array(*(find_spans(i, rule) for i, rule in enumerate(rules)))
            )
        )
        return {
            "secrets": F.transform(
                F.sort_array(spans),
                lambda span: F.struct(
                    kinds[span.rule].alias("kind"),
                    span.start.alias("start"),
                    span.end.alias("end"),
                ),
            )
        }

    return join_document_attributes(
        documents,
        materialize(find_matching_documents(postings, queries)),
        verify_candidate,
    )


def _match_spans(text: Column, rule_index: int, rule: SecretRule) -> Column:
    """Return one rule's ``(start, rule, end)`` spans, computing offsets as cumulative sums of gap and match lengths."""

    def lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    def compute_spans(matches: Column) -> Column:
        ends = let(
            F.transform(matches, lambda match: match.gap + match.whole), running_sums
        )
        return F.zip_with(matches, ends, build_span)

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - match.whole).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
        )
        return F.when(match.value >= rule.min_chars, span)

    match_lengths, group_lengths = (
        lengths(F.regexp_extract_all(text, F.lit(rule.pattern), group))
        for group in (0, rule.group)
    )
    zipped_lengths = F.arrays_zip(
        lengths(F.split(text, rule.pattern)), match_lengths, group_lengths
    )
    return F.array_compact(
        let(
            zipped_lengths.cast("array<struct<gap: int, whole: int, value: int>>"),
            compute_spans,
        )
    )
