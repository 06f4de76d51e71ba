"""Helpers for column names and types, and the shared handling of missing values, finiteness and formatting."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)

ColumnTypes = dict[str, DataType]


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def nested_literal(value: list, data_type: str) -> Column:
    """Build a single literal from a possibly nested list; ``lit`` would create one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it.

    Spark re-evaluates common subexpressions inside conditionals and filters. This also keeps long chains of
    string functions out of whole-stage codegen, where they make the generated method too large for the JVM to compile.
    """
    return F.transform(F.array(value), body)[0]


def column_types(table: DataFrame) -> ColumnTypes:
    """Map column names to data types, in schema order. Unlike Spark's column resolution, lookups are case-sensitive."""
    return {field.name: field.dataType for field in table.schema}


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (DoubleType, FloatType))


def is_number_like(data_type: DataType) -> bool:
    """Return whether the type is numeric or boolean; booleans are treated as 0 and 1."""
    return isinstance(data_type, (NumericType, BooleanType))


def numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, NumericType)
    ]


def non_numeric_columns(table: DataFrame) -> list[str]:
    return [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]


def string_columns(table: DataFrame) -> list[str]:
    return [
        field.name for field in table.schema if isinstance(field.dataType, StringType)
    ]


def number(name: str) -> Column:
    """Cast the named numeric or boolean column to double."""
    return column(name).cast("double")


def nan_as_null(value: Column, data_type: DataType) -> Column:
    return F.when(~F.isnan(value), value) if is_floating(data_type) else value


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null, and true otherwise."""
    return (value > -math.inf) & (value < math.inf)


def finite(name: str) -> Column:
    """Cast the named column to double, replacing NaN and infinities with null."""
    value = number(name)
    return F.when(is_finite(value), value)


def format_value(value: Column, data_type: DataType) -> Column:
    """Format a value for profile output. Floats are rounded half up to four decimals; null and NaN return null."""
    if not is_floating(data_type):
        return value.cast("string")
    fixed_point = F.coalesce(
        value.try_cast("decimal(38,4)").cast("string"), F.format_string("%.4f", value)
    )
    return (
        F.when(is_finite(value), fixed_point)
        .when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
    )
