"""Validate the columns and rows used as model input. No implicit encoding, imputation or scaling is applied."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    is_finite,
    is_floating,
    is_number_like,
)
from tablelens.operators.filters import require_columns


def validate_model_columns(
    types: ColumnTypes,
    features: Sequence[str],
    targets: Sequence[str] = (),
    labels: Sequence[str] = (),
) -> None:
    """Reject unknown or duplicate columns and non-numeric features or targets. Labels may be strings."""
    names = [*features, *targets, *labels]
    if not features:
        raise InvalidRequest("no columns to learn from")
    require_columns(types, names)
    for name in names:
        if names.count(name) > 1:
            raise InvalidRequest(f"column {name!r} is named more than once")
        if name not in labels and not is_number_like(types[name]):
            raise InvalidRequest(f"column {name!r} is not numeric")


def is_usable(table: DataFrame, names: Sequence[str]) -> Column:
    """Return a non-null predicate that is true where none of the given columns is null, NaN or infinite."""
    types = column_types(table)
    predicate = F.lit(True)
    for name in names:
        predicate &= column(name).isNotNull()
        if is_floating(types[name]):
            predicate &= is_finite(column(name))
    return predicate
