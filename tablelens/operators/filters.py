"""Select columns, filter rows on a single comparison, and preview or sample tables."""

import logging
import math
import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, IntegralType

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import (
    ColumnTypes,
    column,
    column_types,
    is_floating,
    is_number_like,
    nan_as_null,
)
from tablelens.functions.literals import DECIMAL_PATTERN, INTEGER_PATTERN

log = logging.getLogger(__name__)

COMPARISONS = {
    "=": operator.eq,
    "<": operator.lt,
    ">": operator.gt,
    "<=": operator.le,
    ">=": operator.ge,
}


def require_columns(types: ColumnTypes, names: Sequence[str | None]) -> None:
    """Raise ``InvalidRequest`` if any column is missing from the schema. Names are case-sensitive."""
    for name in names:
        if name not in types:
            raise InvalidRequest(f"unknown column {name!r}")


@dataclass(frozen=True)
class Condition:
    """A filter predicate that compares one column with a literal.

    Numeric and boolean (as 0 and 1) columns support all ``COMPARISONS``. Other types are compared as strings,
    for exact equality only. Missing values never match.
    """

    column: str
    op: str | None
    value: str | float | None

    def check(self, types: ColumnTypes) -> None:
        require_columns(types, [self.column])
        if self.op not in COMPARISONS:
            raise InvalidRequest(f"unknown comparison {self.op!r}")
        if self.op != "=" and not is_number_like(types[self.column]):
            raise InvalidRequest(
                f"text column {self.column!r} can only be compared with '='"
            )

    def warning(self, types: ColumnTypes) -> str | None:
        """Return a warning if the column is numeric but the literal is not, in which case every row matches."""
        if (
            is_number_like(types[self.column])
            and self._number(types[self.column]) is None
        ):
            return f"{self.value!r} is not a number, so the condition on {self.column!r} is ignored"
        return None

    def matches(self, types: ColumnTypes) -> Column:
        self.check(types)
        value = column(self.column)
        data_type = types[self.column]
        if not is_number_like(data_type):
            return value.cast("string") == F.lit(self.value).cast("string")
        literal = self._number(data_type)
        if literal is None:
            return F.lit(True)
        predicate = COMPARISONS[self.op](
            value.cast("int") if isinstance(data_type, BooleanType) else value, literal
        )
        return predicate & ~F.isnan(value) if is_floating(data_type) else predicate

    def _number(self, data_type: DataType) -> float | None:
        text = str(int(self.value) if isinstance(self.value, bool) else self.value)
        if not re.fullmatch(DECIMAL_PATTERN, text):
            return None
        # An integer literal keeps large IDs exact and allows predicate pushdown.
        if isinstance(data_type, IntegralType) and abs(float(text)) < 2**63:
            if re.fullmatch(INTEGER_PATTERN, text):
                return int(text)
            if float(text).is_integer():
                return int(float(text))
        return float(text)


def filter_rows(
    table: DataFrame,
    condition: Condition,
    on_invalid: Literal["warn", "raise"] = "warn",
) -> DataFrame:
    """Filter rows by ``condition``. On an invalid numeric literal, either warn and keep all rows, or raise."""
    types = column_types(table)
    predicate = condition.matches(types)
    if warning := condition.warning(types):
        if on_invalid == "raise":
            raise InvalidRequest(warning)
        log.warning(warning)
    return table.filter(predicate)


def select_columns(table: DataFrame, names: Sequence[str]) -> DataFrame:
    require_columns(column_types(table), names)
    return table.select([column(name) for name in names])


def any_present(types: ColumnTypes, names: Sequence[str]) -> Column:
    """Return a predicate that is true where at least one of the given columns is neither null nor NaN."""
    require_columns(types, names)
    predicate = F.lit(False)
    for name in names:
        predicate |= nan_as_null(column(name), types[name]).isNotNull()
    return predicate


def drop_all_missing(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop rows in which all of the given columns are null or NaN."""
    return table.filter(any_present(column_types(table), names))


def head_rows(
    table: DataFrame, order_by: Sequence[str] = (), count: int = 5
) -> DataFrame:
    """Return the first ``count`` rows. Without ``order_by``, the result depends on the storage layout."""
    if not order_by:
        return table.limit(count)
    # Only the leading sort column is scanned in full. Its cutoff lets the scan of all columns skip row groups.
    leading_col, *other_cols = (column(name) for name in order_by)
    cutoff = (
        table.select(leading_col)
        .orderBy(leading_col)
        .limit(count)
        .agg(F.max(leading_col))
        .scalar()
    )
    return (
        table.filter(leading_col.isNull() | (leading_col <= cutoff))
        .orderBy(leading_col, *other_cols)
        .limit(count)
    )


def sample_rows(
    table: DataFrame, key_cols: Sequence[str], count: int, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of ``count`` rows, determined only by their unique keys and the seed."""
    keys = [column(name) for name in key_cols]
    key_hash = F.xxhash64(F.lit(seed), *keys)
    # Pre-filter so that each task doesn't send ``count`` rows to the final sort. Oversampling by ten
    # standard deviations keeps the probability of too few rows below 1e-20.
    fraction = F.try_divide(
        F.lit(count + 10 * math.sqrt(count) + 50), table.agg(F.count("*")).scalar()
    )
    return (
        table.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(count)
    )
