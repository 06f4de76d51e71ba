"""Render a table's profile as text that describes the table to a language model.

All statistics are computed and formatted in Spark. The data collected to the driver scales with the number of
columns, not the number of rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import format_value, column
from tablelens.functions.text import concat_ordered
from tablelens.operators.filters import head_rows, select_columns
from tablelens.operators.ordering import top_n_per_group
from tablelens.operators.profile import (
    build_column_summary,
    numeric_statistics,
    format_profile_value,
    value_counts,
)
from tablelens.workspace import materialize, run_concurrently

MAX_LISTED_VALUES = 50
ENTRY_SEPARATOR = " | "
ITEM_SEPARATOR = ", "


def profile_text(
    table: DataFrame,
    order_by: Sequence[str] = (),
    hidden: Sequence[str] = (),
    listed: int = MAX_LISTED_VALUES,
) -> str:
    """Return the profile as five labelled lines: columns, values, head, types and summary.

    ``order_by`` determines the head rows. ``hidden`` columns, such as IDs, are excluded. For each
    categorical column, the ``listed`` smallest values are shown, followed by a count of the rest.
    """
    spark = table.sparkSession
    visible_df = select_columns(
        table, [name for name in table.columns if name not in hidden]
    )
    counts, head = run_concurrently(
        spark,
        [
            lambda: materialize(value_counts(visible_df)),
            lambda: [
                row_text
                for [row_text] in head_rows(table, order_by)
                .select(_cells(visible_df))
                .collect()
            ],
        ],
    )
    (values, frequencies), statistics = run_concurrently(
        spark,
        [
            lambda: _format_categorical_stats(visible_df, counts, listed),
            lambda: _format_stats_by_column(numeric_statistics(visible_df, counts)),
        ],
    )

    def format_entries(text_by_column: Mapping[str, str]) -> list[str]:
        return [
            f"{name}: {text_by_column[name]}"
            for name in visible_df.columns
            if name in text_by_column
        ]

    sections = {
        "columns": [ITEM_SEPARATOR.join(visible_df.columns)],
        "values": format_entries(values),
        "head": head,
        "types": [ITEM_SEPARATOR.join(data_type for _, data_type in visible_df.dtypes)],
        "summary": format_entries(frequencies | statistics),
    }
    return "\n".join(
        f"{label}: {ENTRY_SEPARATOR.join(entries)}"
        for label, entries in sections.items()
    )


def _format_categorical_stats(
    table: DataFrame, counts: DataFrame, listed: int
) -> tuple[dict[str, str], dict[str, str]]:
    """Format the value list of each categorical column, and the counts and mode of every column."""
    summary = build_column_summary(table, counts)
    formatted_stats = _cells(
        summary.select("present", "distinct_count", "top_value", "top_count")
    )
    summary = summary.withColumn("printed", formatted_stats).collect()
    omitted_counts = {
        row.column_name: row.distinct_count - listed
        for row in summary
        if row.categorical
    }

    categories = counts.filter(
        F.col("column_name").isin(list(omitted_counts)) & ~F.col("is_missing")
    )
    listed_values = dict(
        top_n_per_group(
            categories, ["column_name"], ["value_number", "value_text"], listed, "place"
        )
        .groupBy("column_name")
        .agg(concat_ordered(format_profile_value(), "place", ITEM_SEPARATOR))
        .collect()
    )
    values = {
        name: listed_values.get(name, "")
        + (f" (+{omitted} more)" if omitted > 0 else "")
        for name, omitted in omitted_counts.items()
    }
    return values, {row.column_name: row.printed for row in summary}


def _format_stats_by_column(stats: DataFrame) -> dict[str, str]:
    return dict(
        stats.select("column_name", _cells(stats.drop("column_name"))).collect()
    )


def _cells(table: DataFrame) -> Column:
    formatted_cols = [
        format_value(column(field.name), field.dataType) for field in table.schema
    ]
    return F.array_join(F.array(formatted_cols), ITEM_SEPARATOR, "nan")
