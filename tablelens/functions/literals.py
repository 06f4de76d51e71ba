"""Parsing and type inference for missing-value, integer, decimal and boolean string literals."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    StringType,
)

from tablelens.functions.columns import is_finite

# Strings treated as null by default. Callers can override them with ``missing``.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"


def missing_as_null(text: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    return F.when(~text.isin(*missing), text)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null for invalid values.

    This is stricter than a cast, which trims whitespace and accepts "Infinity", "1d" or "yes".
    """
    if isinstance(data_type, StringType):
        return text
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), value)
    if isinstance(data_type, FractionalType):
        return F.when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(value), value)
    if isinstance(data_type, BooleanType):
        return F.when(text.rlike(rf"\A{BOOLEAN_PATTERN}\z"), value)
    return value


def infer_type(text: Column) -> Column:
    """Aggregate to the first of bigint, double, boolean and string that can represent all non-null values.

    Defaults to double if there are no non-null values.
    """
    type_rank = F.when(text.isNull(), F.lit(None))
    for rank, data_type in enumerate((LongType(), DoubleType(), BooleanType())):
        type_rank = type_rank.when(parse_as(text, data_type).isNotNull(), rank)
    min_rank = F.min(type_rank.otherwise(3))
    max_rank = F.max(type_rank.otherwise(3))
    return (
        F.when(max_rank == 0, "bigint")
        .when(max_rank.isNull() | (max_rank == 1), "double")
        .when((min_rank == 2) & (max_rank == 2), "boolean")
        .otherwise("string")
    )
