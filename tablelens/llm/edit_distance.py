"""Bounded Levenshtein distance as a banded bit-parallel column expression (Myers 1999; Hyyrö 2003)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.columns import let
from tablelens.llm.arrays import binary_search_max

# The band of 2k + 1 diagonals plus a carry bit must fit in a signed long.
MAX_SUPPORTED_EDITS = 30


def bounded_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two strings in code points, or null if it exceeds ``max_edits``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")
    distance = let(
        _strip_common_affixes(left, right),
        lambda pair: _banded_edit_distance(pair[0], pair[1], max_edits),
    )
    bounded = let(distance, lambda edits: F.when(edits <= max_edits, edits))
    return F.when(F.abs(F.length(left) - F.length(right)) <= max_edits, bounded)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings."""
    min_length = F.least(F.length(left), F.length(right))
    return binary_search_max(
        min_length, lambda size: F.startswith(left, F.left(right, size))
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings as character arrays without their common prefix and suffix, which don't affect the distance."""
    min_length = F.least(F.length(left), F.length(right))

    def trim_both(prefix_length: Column, suffix_length: Column) -> Column:
        def trim_to_chars(text: Column) -> Column:
            length = F.length(text) - prefix_length - suffix_length
            return F.slice(
                F.split(F.substring(text, prefix_length + 1, length), ""), 1, length
            )

        return F.array(trim_to_chars(left), trim_to_chars(right))

    def strip_affixes(prefix_length: Column) -> Column:
        suffix_length = binary_search_max(
            min_length - prefix_length,
            lambda size: F.endswith(left, F.right(right, size)),
        )
        return let(suffix_length, lambda size: trim_both(prefix_length, size))

    return let(common_prefix_length(left, right), strip_affixes)


def _banded_edit_distance(
    row_chars: Column, column_chars: Column, max_edits: int
) -> Column:
    """Compute a diagonal band of the edit distance matrix, one column per step. Exact up to ``max_edits``.

    Bit ``b`` represents the row ``b - max_edits`` below the main diagonal. The ``up`` and ``down`` bit vectors (``vp``
    and ``vn``) mark cells with a vertical delta of +1 and -1; ``hp`` and ``hn`` are the horizontal equivalents. The
    distance is tracked along the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1
    band_mask = F.lit((1 << width) - 1).cast("long")
    upper_band_mask = F.lit((1 << max_edits) - 1).cast("long")
    length_diff = F.size(row_chars) - F.size(column_chars)

    def bitwise_nor(first: Column, second: Column) -> Column:
        return F.bitwise_not(first.bitwiseOR(second)).bitwiseAND(band_mask)

    def build_match_mask(character: Column, index: Column) -> Column:
        matches = (
            F.get(row_chars, index + (bit - max_edits)).eqNullSafe(character)
            for bit in range(width)
        )
        return sum(flag.cast("long") * (1 << bit) for bit, flag in enumerate(matches))

    def advance_column(state: Column, match_mask: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def build_next_state(diagonal_zero: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(vp, diagonal_zero))
            hn = vp.bitwiseAND(diagonal_zero)
            shifted = F.shiftright(diagonal_zero, 1)
            return F.struct(
                hn.bitwiseOR(bitwise_nor(shifted, hp)).alias("up"),
                shifted.bitwiseAND(hp).alias("down"),
                (
                    state["edits"]
                    + 1
                    - F.bit_get(diagonal_zero, length_diff + max_edits)
                ).alias("edits"),
            )

        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        return let(
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask),
            build_next_state,
        )

    initial_state = F.struct(
        (band_mask - upper_band_mask).alias("up"),
        upper_band_mask.alias("down"),
        F.abs(length_diff).alias("edits"),
    )
    return F.aggregate(
        F.transform(column_chars, build_match_mask), initial_state, advance_column
    )["edits"]
