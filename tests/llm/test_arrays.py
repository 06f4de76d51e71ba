from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import functions as F

from tablelens.llm.arrays import count_at_most, tree_reduce, running_sums
from tests.compare import collect_rows

ARRAYS = [[i // 2 for i in range(size)] for size in [*range(20), 63, 64, 65, 1000]]


def test_running_sums_and_count_at_most_match_stdlib(table):
    numbers = F.col("numbers")
    arrays_df = table("numbers array<int>", [(array,) for array in ARRAYS])
    result_df = arrays_df.select(
        running_sums(numbers),
        *(count_at_most(numbers, F.lit(value)) for value in (-1, 3, 999)),
    )
    expected = [
        (
            list(accumulate(array)),
            *(bisect_right(array, value) for value in (-1, 3, 999)),
        )
        for array in ARRAYS
    ]
    assert collect_rows(result_df) == expected


def test_tree_reduce_preserves_order(table):
    arrays = [[f"{i}," for i in range(len(array))] for array in ARRAYS if array]
    reduced_df = table("items array<string>", [(array,) for array in arrays]).select(
        tree_reduce(F.col("items"), F.concat)
    )
    assert collect_rows(reduced_df) == [("".join(array),) for array in arrays]
