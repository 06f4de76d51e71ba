"""Array algorithms as column expressions, all at most O(n log n) in the array length.

Spark re-evaluates an argument wherever a lambda references it, so pass column references or ``let`` variables.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _powers_of_two(length: Column) -> Column:
    """Return the powers of two from 1 up to ``length``."""
    max_exponent = F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)).cast("int")
    return F.transform(
        F.sequence(F.lit(0), max_exponent),
        lambda bit: F.call_function("shiftleft", F.lit(1), bit),
    )


def binary_search_max(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest n <= ``limit`` that satisfies ``predicate``, or 0 if there is none.

    The predicate must be monotonic: if it is true for n, it must be true for all smaller values.
    """
    return F.aggregate(
        F.reverse(_powers_of_two(limit)),
        F.lit(0),
        lambda acc, stride: F.when(
            (acc + stride <= limit) & predicate(acc + stride), acc + stride
        ).otherwise(acc),
    )


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` in an array sorted in ascending order."""
    return binary_search_max(
        F.size(sorted_array), lambda count: F.get(sorted_array, count - 1) <= value
    )


def running_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(_powers_of_two(F.size(numbers)), numbers, scan_step)


def tree_reduce(items: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Reduce a non-empty array pairwise with an associative ``combine``, to limit copying of a growing accumulator."""

    def combine_pairs(level: Column, _: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(level) - 1, F.lit(2)),
            lambda left: F.when(
                left + 1 < F.size(level), combine(level[left], level[left + 1])
            ).otherwise(level[left]),
        )

    return F.aggregate(_powers_of_two(F.size(items)), items, combine_pairs)[0]
