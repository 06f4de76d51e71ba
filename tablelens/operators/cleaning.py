"""Missing-value imputation, deduplication and rule-based column standardization."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablelens.functions.columns import (
    column,
    column_types,
    is_floating,
    is_number_like,
    nan_as_null,
    string_columns,
)
from tablelens.functions.formats import FORMATS
from tablelens.operators.profile import add_missing_column_stats, unpivot
from tablelens.operators.variants import VariantMapping
from tablelens.workspace import run_concurrently


def fill_missing(table: DataFrame) -> DataFrame:
    """Replace null and NaN with 0, "0" or false. Types without a zero value, such as dates, keep their nulls."""
    return table.withColumns(
        {
            name: F.coalesce(
                nan_as_null(column(name), data_type), F.lit(0).cast(data_type)
            )
            for name, data_type in column_types(table).items()
            if is_number_like(data_type) or isinstance(data_type, StringType)
        }
    )


def drop_duplicates(table: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate rows, treating all null and NaN values as equal.

    If given, ``key`` is excluded from the comparison, and the row with the lowest key is kept.
    Partial aggregation removes duplicates before the shuffle, so heavily duplicated rows don't cause skew.
    """
    types = {
        name: data_type
        for name, data_type in column_types(table).items()
        if name != key
    }
    float_columns = [
        name for name, data_type in types.items() if is_floating(data_type)
    ]
    if key is None and not float_columns:
        return table.distinct()

    grouping_columns = [
        (
            nan_as_null(column(name), data_type).alias(f"_compared_{name}")
            if name in float_columns
            else column(name)
        )
        for name, data_type in types.items()
    ]
    grouped = table.groupBy(grouping_columns or [F.lit(True)])
    # Duplicates can still differ in their floats (null vs. NaN, 0.0 vs. -0.0), so take those from the retained row.
    if key is None:
        deduplicated = grouped.agg(
            *(F.max(column(name)).alias(name) for name in float_columns)
        )
    else:
        # The only extra data shuffled per float column is the lowest key with a NaN or -0.0, which is nearly always null.
        special_value_keys = (
            F.min(F.when(_is_nan_or_negative_zero(column(name)), column(key))).alias(
                f"_odd_{name}"
            )
            for name in float_columns
        )
        deduplicated = grouped.agg(F.min(column(key)).alias(key), *special_value_keys)
        deduplicated = deduplicated.withColumns(
            {
                name: _float_at_min_key(name, key).cast(types[name])
                for name in float_columns
            }
        )
    return deduplicated.select([column(name) for name in table.columns])


def _is_nan_or_negative_zero(value: Column) -> Column:
    """Check for NaN or -0.0, which are compared as null and 0.0. A zero's sign is only visible when cast to string."""
    return F.isnan(value) | ((value == 0) & value.cast("string").startswith("-"))


def _float_at_min_key(name: str, key: str) -> Column:
    """Return the value from the row with the lowest key, or null if all keys in the group are null."""
    normalized = column(f"_compared_{name}")
    special_value = F.when(normalized.isNull(), float("nan")).otherwise(-normalized)
    return F.when(column(f"_odd_{name}") == column(key), special_value).when(
        column(key).isNotNull(), normalized
    )


def clean_table(table: DataFrame, key: str | None = None) -> DataFrame:
    """Fill missing values, then deduplicate, so rows that differ only in missing vs. zero count as duplicates."""
    return drop_duplicates(fill_missing(table), key)


def detect_formats(table: DataFrame) -> DataFrame:
    """Flag, for each string column, whether any value looks like a phone number, an email address or a date."""
    names = string_columns(table)
    flags = {
        f"looks_{fmt.name}": fmt.recognizes(F.col("value").cast("string"))
        for fmt in FORMATS.values()
    }
    detected = (
        unpivot(table, {name: column(name) for name in names})
        .groupBy("column_name")
        .agg(*(F.bool_or(condition).alias(flag) for flag, condition in flags.items()))
    )
    return add_missing_column_stats(detected, names, []).fillna(False, list(flags))


def confirm_formats(
    table: DataFrame, formats: Mapping[str, str | None]
) -> dict[str, str]:
    """Return the ``{column: label}`` entries that name a string column with at least one value in that format.

    Each check scans one column and stops at the first match, which is usually in the first few rows.
    """
    string_names = string_columns(table)
    candidates = {
        name: label
        for name, label in formats.items()
        if name in string_names and label in FORMATS
    }
    checks = [
        table.filter(FORMATS[label].recognizes(column(name))).isEmpty
        for name, label in candidates.items()
    ]
    empty_flags = run_concurrently(table.sparkSession, checks)
    return {
        name: label
        for (name, label), is_empty in zip(candidates.items(), empty_flags)
        if not is_empty
    }


def apply_formats(table: DataFrame, formats: Mapping[str, str]) -> DataFrame:
    """Standardize the columns in ``{column: label}`` without validating them first. Supports streaming DataFrames."""
    return table.withColumns(
        {
            name: FORMATS[label].standardize(column(name))
            for name, label in formats.items()
        }
    )


def standardize_columns(
    table: DataFrame, formats: Mapping[str, str | None]
) -> DataFrame:
    """Standardize every value in the columns whose format is confirmed, leaving all other columns unchanged."""
    return apply_formats(table, confirm_formats(table, formats))


def get_applicable_formats(table: DataFrame, format_rules: DataFrame) -> dict[str, str]:
    """Return the ``(column_name, format_label)`` rules applicable to ``table``, at most one per string column."""
    is_applicable = F.col("column_name").isin(string_columns(table)) & F.col(
        "format_label"
    ).isin(list(FORMATS))
    return dict(
        sorted(
            format_rules.filter(is_applicable)
            .select("column_name", "format_label")
            .distinct()
            .collect()
        )
    )


@dataclass(frozen=True)
class Cleaner:
    """The cleaning rules prepared for one table: its confirmed formats and resolved spelling variants."""

    formats: Mapping[str, str]
    spellings: VariantMapping

    @classmethod
    def prepare(
        cls, table: DataFrame, format_rules: DataFrame, variant_rules: DataFrame
    ) -> Self:
        tasks = [
            lambda: confirm_formats(table, get_applicable_formats(table, format_rules)),
            lambda: VariantMapping.resolve(variant_rules, string_columns(table)),
        ]
        return cls(*run_concurrently(table.sparkSession, tasks))

    def rewrite(self, table: DataFrame) -> DataFrame:
        """Standardize formats, then replace variants."""
        return self.spellings.apply(apply_formats(table, self.formats))

    def clean(self, table: DataFrame, key: str | None = None) -> DataFrame:
        """Deduplicate, then apply the rules. Rows that become duplicates only after the rules are applied are kept."""
        return self.rewrite(drop_duplicates(table, key))


def skipped_rules(
    table: DataFrame,
    cleaner: Cleaner,
    format_rules: DataFrame,
    variant_rules: DataFrame,
) -> DataFrame:
    """Return the rules skipped for ``table``, as ``kind``, ``rule_order``, ``column_name`` and ``reason``."""
    name = F.col("column_name")
    invalid_column_reason = F.when(~name.isin(table.columns), "unknown_column").when(
        ~name.isin(string_columns(table)), "not_a_string_column"
    )
    is_known_label = F.coalesce(F.col("format_label").isin(list(FORMATS)), F.lit(False))
    formats = format_rules.select(
        F.lit("format").alias("kind"),
        F.lit(None).cast("long").alias("rule_order"),
        name,
        invalid_column_reason.when(~is_known_label, "unknown_label")
        .when(~name.isin(list(cleaner.formats)), "format_not_found")
        .alias("reason"),
    )
    variants = variant_rules.select(
        F.lit("variant"),
        "rule_order",
        name,
        invalid_column_reason.when(F.col("variant").isNull(), "null_variant"),
    )
    return formats.union(variants).filter(F.col("reason").isNotNull())


def measure_cleaning_impact(
    table: DataFrame, cleaner: Cleaner, key: str | None = None
) -> DataFrame:
    """Count the values that cleaning changes or sets to null in each string column of the deduplicated rows."""
    names = string_columns(table)
    original = F.array([column(name) for name in names])
    cleaned = cleaner.rewrite(
        drop_duplicates(table, key).withColumn("_original", original)
    )
    before = F.col("value")[0]
    after = F.col("value")[1]

    # Emit one row for each cell's old value and one for its new value, so a single groupBy yields both distinct counts.
    def tag_value(text: Column, is_old: bool) -> Column:
        return F.struct(text.alias("text"), F.lit(is_old).alias("is_old"))

    is_changed = F.col("is_old") & ~before.eqNullSafe(after)
    has_text = F.col("text").isNotNull()
    impact = (
        unpivot(
            cleaned,
            {
                name: F.array(F.col("_original")[index], column(name))
                for index, name in enumerate(names)
            },
        )
        .select(
            "column_name",
            "value",
            F.inline(F.array(tag_value(before, True), tag_value(after, False))),
        )
        .groupBy("column_name", "text")
        .agg(
            F.count_if("is_old").alias("old"),
            F.count_if(~F.col("is_old")).alias("new"),
            F.count_if(is_changed).alias("changed"),
            F.count_if(is_changed & after.isNull()).alias("lost"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("old").alias("row_count"),
            F.sum("changed").alias("changed"),
            F.sum("lost").alias("lost"),
            F.count_if(has_text & (F.col("old") > 0)).alias("distinct_before"),
            F.count_if(has_text & (F.col("new") > 0)).alias("distinct_after"),
        )
    )
    return add_missing_column_stats(impact, names, impact.columns[1:])
