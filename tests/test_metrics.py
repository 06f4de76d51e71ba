from collections import Counter
from itertools import product

import pytest

from tablelens.operators.metrics import confusion_matrix
from tests.compare import assert_same_rows

PREDICTIONS_SCHEMA = "actual string, predicted string"


@pytest.mark.parametrize("block_classes", [4, 1024])
def test_confusion_matrix_is_dense_for_any_block_size(table, block_classes):
    pairs = [(f"c{i % 23}", f"c{i % 7 + 20}") for i in range(200)] + [("", "c0")]
    counts = Counter(pairs)
    classes = {label for pair in pairs for label in pair}
    predictions_df = table(
        PREDICTIONS_SCHEMA, [*pairs, (None, "skipped"), ("skipped", None)]
    )
    expected = [(*cell, counts[cell]) for cell in product(classes, repeat=2)]
    assert_same_rows(
        confusion_matrix(predictions_df, block_classes=block_classes), expected
    )


def test_confusion_matrix_is_empty_for_empty_input(table):
    assert confusion_matrix(table(PREDICTIONS_SCHEMA, [])).collect() == []
