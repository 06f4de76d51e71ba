"""Format conversation turns as training texts with a loss mask, and parse them back, using only Spark expressions.

    <|im_start|>user
    First message<|im_sep|>Second message<|im_end|>
    <|im_start|>assistant
    Reply<|im_end|>

Consecutive turns with the same role are merged into one block, delimited by a separator. Within a text, ``<|`` is
escaped as ``<\\|``, and any backslashes already between the two characters get one more. This prevents marker injection,
leaves all other text unchanged, and lets every turn be parsed back.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.llm.arrays import tree_reduce
from tablelens.operators.joins import with_join_hint
from tablelens.workspace import materialize

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 256


def format_conversations(
    turns: DataFrame, trained_role: str = TRAINED_ROLE, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return ``(conv_id, text, loss_spans)`` for each conversation in ``turns (conv_id, turn, role, text)``.

    ``loss_spans`` holds a zero-based ``(start, length)`` in code points for each text of ``trained_role``. Null texts
    and roles are treated as empty. Turns are ordered by number (nulls last), then by role and text. Duplicate rows are
    kept as separate turns. Rows with a null id form one conversation. Other columns are ignored, and empty input
    returns no rows.

    A long conversation is sorted and rendered in parts of ``part_turns`` turn numbers, spread across tasks. Only the
    rendered parts are brought together to build the final value; use ``format_parts`` to keep them separate.
    """
    parts = _merge_turns_by_part(turns, trained_role, part_turns)
    long_flags = turns.groupBy("conv_id").agg(
        (F.min(_part_index(part_turns)) < F.max(_part_index(part_turns))).alias("long")
    )
    long_ids = with_join_hint(
        materialize(long_flags.filter("long").select(F.col("conv_id").alias("long_id")))
    )
    is_long = F.col("conv_id").eqNullSafe(F.col("long_id"))
    merged = (
        parts.join(long_ids, is_long, "left_semi")
        .groupBy("conv_id")
        .agg(_merge_segments_in_order(F.col("part")))
    )
    return _render_segments(
        parts.join(long_ids, is_long, "left_anti").drop("part").unionByName(merged),
        "conv_id",
    )


def format_parts(
    turns: DataFrame, trained_role: str = TRAINED_ROLE, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Like ``format_conversations``, but return a complete text per ``part``, for conversations too long for one value."""
    return _render_segments(
        _merge_turns_by_part(turns, trained_role, part_turns), "conv_id", "part"
    )


def parse_turns(text: Column) -> Column:
    """Parse a formatted text into the ``(role, text)`` of each turn, undoing the merging and escaping."""

    def parse_block(block: Column) -> Column:
        def split_turns(role: Column) -> Column:
            body = F.substring_index(F.substr(block, F.length(role) + 2), END, 1)
            return F.transform(
                F.split(body, re.escape(SEPARATOR)),
                lambda message: F.struct(
                    F.url_decode(role).alias("role"),
                    _unescape_markers(message).alias("text"),
                ),
            )

        return let(F.substring_index(block, "\n", 1), split_turns)

    blocks = F.filter(F.split(text, re.escape(START)), lambda _, index: index > 0)
    return F.flatten(F.transform(blocks, parse_block))


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_span(encoded: Column, span: Column) -> Column:
        # Include the preceding character so that a span's leading U+FEFF isn't decoded as a byte-order mark.
        padded = F.substring(
            encoded, 4 * (span["start"] - 1) + 1, 4 * (span["length"] + 1)
        )
        return _unescape_markers(F.substr(F.decode(padded, "UTF-32"), F.lit(2)))

    # A fixed-width encoding allows slicing by offset without scanning the preceding text.
    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests for comparison with the source data.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline; ``loss_sha256`` hashes all text
    covered by the loss mask.
    """
    parsed = formatted.select(
        "conv_id",
        parse_turns(F.col("text")).alias("turns"),
        F.array_join(
            extract_loss_span_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _part_index(part_turns: int) -> Column:
    return F.coalesce(F.floor(F.col("turn") / part_turns), F.lit((1 << 63) - 1))


def _merge_turns_by_part(
    turns: DataFrame, trained_role: str, part_turns: int
) -> DataFrame:
    prepared = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        _escape_markers(F.coalesce("text", F.lit(""))).alias("body"),
    )
    role, body = F.url_encode("role"), F.col("body")
    spans = F.filter(
        F.array(_span_struct(F.lit(0), F.length(body))),
        lambda _: F.col("role") == trained_role,
    )
    return (
        prepared.withColumn("stretch", _segment_struct(role, role, body, spans))
        .groupBy("conv_id", _part_index(part_turns).alias("part"))
        .agg(_merge_segments_in_order(F.struct("turn", "role")))
    )


def _segment_struct(
    first_role: Column, last_role: Column, body: Column, spans: Column
) -> Column:
    """Build a segment: consecutive turns rendered without the first block's header and the last block's end marker."""
    roles = first_role.alias("first_role"), last_role.alias("last_role")
    return F.struct(*roles, body.alias("body"), spans.alias("spans"))


def _span_struct(start: Column, length: Column) -> Column:
    return F.struct(start.alias("start"), length.alias("length"))


def _merge_segments_in_order(sort_key: Column) -> Column:
    collected = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("order"), "stretch"))
    )["stretch"]
    return let(
        collected, lambda segments: tree_reduce(segments, _merge_segments)
    ).alias("stretch")


def _merge_segments(left: Column, right: Column) -> Column:
    """Concatenate two segments, merging the adjacent blocks if they have the same role."""
    block_boundary = F.concat(F.lit(END), _role_header(right["first_role"]))
    prefix = F.concat(
        left["body"],
        F.when(left["last_role"] == right["first_role"], SEPARATOR).otherwise(
            block_boundary
        ),
    )
    spans = F.concat(left["spans"], _shift_spans(right["spans"], prefix))
    return _segment_struct(
        left["first_role"], right["last_role"], F.concat(prefix, right["body"]), spans
    )


def _role_header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _shift_spans(spans: Column, prefix: Column) -> Column:
    return let(
        F.length(prefix),
        lambda offset: F.transform(
            spans, lambda span: _span_struct(span["start"] + offset, span["length"])
        ),
    )


def _render_segments(segments: DataFrame, *keys: str) -> DataFrame:
    header = _role_header(F.col("stretch.first_role"))
    return segments.select(
        *keys,
        F.concat(header, "stretch.body", F.lit(END)).alias("text"),
        _shift_spans(F.col("stretch.spans"), header).alias("loss_spans"),
    )
