"""Checks and measures of vectors stored as ``array<float>``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.columns import is_finite, let
from tablelens.functions.text import tokenize

DIMENSION = 384


def vector_validation_error(vector: Column, dimension: int = DIMENSION) -> Column:
    """Return an error code (no_vector, wrong_dimension or bad_element), or null if the vector is valid for search."""
    # array_contains returns true if it finds NaN; otherwise it returns null if any element is null.
    no_nan_or_null = F.array_contains(vector, F.lit(math.nan).cast("float")).eqNullSafe(
        False
    )
    has_finite_range = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return (
        F.when(vector.isNull(), "no_vector")
        .when(F.size(vector) != dimension, "wrong_dimension")
        .when(~(no_nan_or_null & has_finite_range), "bad_element")
    )


def squared_length(vector: Column) -> Column:
    """Compute the squared L2 norm in double precision."""
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two vector columns in double precision."""
    return squared_length(
        F.zip_with(left, right, lambda x, y: x.cast("double") - y.cast("double"))
    )


def nonzero_count(vector: Column) -> Column:
    return F.size(F.array_remove(vector, F.lit(0).cast("float")))


def word_count_weights(text: Column, dimension: int = DIMENSION) -> Column:
    """Return the non-zero ``(slot, weight)`` entries of the text's ``WordCountEncoder`` vector; null for null text."""

    def hash_to_slot(word: Column) -> Column:
        return (
            F.conv(F.left(F.md5(word), F.lit(8)), 16, 10).cast("long") % dimension
        ).cast("int")

    def count_slots(slots: Column) -> Column:
        """Run-length encode the sorted slots. Each count is the difference between consecutive run end offsets."""

        def encode_run(ends: Column, end: Column, index: Column) -> Column:
            count = (end - F.coalesce(F.get(ends, index - 1), F.lit(0))).cast("double")
            return F.struct(slots[end - 1].alias("slot"), count.alias("count"))

        ends = F.filter(
            F.sequence(F.lit(1), F.size(slots)),
            lambda end: ~slots[end - 1].eqNullSafe(F.get(slots, end)),
        )
        return let(
            ends,
            lambda run_ends: F.transform(
                run_ends, lambda end, index: encode_run(run_ends, end, index)
            ),
        )

    def l2_normalize(runs: Column) -> Column:
        def to_weight(run: Column, norm: Column) -> Column:
            return F.struct(
                run["slot"].alias("slot"),
                (run["count"] / norm).cast("float").alias("weight"),
            )

        squared_norm = F.aggregate(
            runs, F.lit(0.0), lambda acc, run: acc + run["count"] * run["count"]
        )
        return let(
            F.sqrt(squared_norm),
            lambda norm: F.transform(runs, lambda run: to_weight(run, norm)),
        )

    words = let(
        tokenize(text),
        lambda tokens: F.when(F.size(tokens) > 0, tokens).otherwise(F.array(F.lit(""))),
    )
    return F.when(
        text.isNotNull(),
        let(
            let(F.sort_array(F.transform(words, hash_to_slot)), count_slots),
            l2_normalize,
        ),
    )
