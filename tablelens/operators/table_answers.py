"""Computing the answers to questions about a table, such as "what is the median debt for each branch?".

A chat model only says which figure a question asks for; it writes no code. Spark then computes the
figures of all questions together, so the table's scans don't grow with the number of questions.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.functions.columns import format_value
from tablelens.functions.literals import parse_as
from tablelens.functions.text import concat_ordered
from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.figures import (
    AMOUNTS,
    ARGUMENTS,
    COUNTS,
    compute_metrics,
    get_numeric_columns,
)
from tablelens.operators.filters import COMPARISONS
from tablelens.operators.joins import with_join_hint, tiled_join
from tablelens.operators.routing import (
    interpret_questions,
    unknown_columns_error,
    with_arguments,
)
from tablelens.workspace import materialize

METRICS = ("data_type", *COUNTS, *AMOUNTS)

INSTRUCTIONS = f"""\
Say which figure of the table below answers the question. Reply with one JSON object and nothing else; an \
empty one if no figure does.
"figure": one of {json.dumps(METRICS)}. q50 is the median.
"column_name": the column that the figure describes; not needed to count rows.
"group_column": only if the figure is wanted for each value of this column. To list values, count rows this way.
"filter_column", "filter_op", "filter_value": one condition on the rows, by one of {json.dumps(list(COMPARISONS))}."""


def compute_answers(
    questions: DataFrame, table: DataFrame, model: Loader[ChatModel]
) -> DataFrame:
    """Add each ``question``'s ``ARGUMENTS`` and its exact result, as a numeric ``value`` and a text ``answer``.

    A grouped question gets one row per ``group_value``, including null; if no rows match its filter, it keeps one
    row with a null answer. ``figure`` is null if the question asks for no metric. ``error`` is set if the model's
    reply or the filter is invalid; filters are never silently ignored. Comparisons follow ``Condition`` semantics.
    """
    parsed_questions, metrics = _resolve_questions(questions, table, model)
    value = F.col("value")
    count_text = F.when(
        F.col("figure").isin(*COUNTS), value.cast("long").cast("string")
    )
    answer = F.coalesce(
        "type_name", count_text, format_value(value, DoubleType())
    ).alias("answer")
    answered = parsed_questions.join(with_join_hint(metrics), "ask", "left")
    results = answered.select(
        "question", *ARGUMENTS, "group_value", "value", answer, "error"
    )
    return tiled_join(questions, materialize(results), "question")


def written_answers(
    questions: DataFrame, table: DataFrame, model: Loader[ChatModel]
) -> DataFrame:
    """Like ``compute_answers``, but with one row per question: ``figures`` (result count), ``answer`` and ``error``.

    The answer has one line per result, sorted by and prefixed with the group value. Numbers have four decimal
    places, and nulls are rendered as "nan". The answer is null if the question can't be answered.
    """
    parsed_questions, metrics = _resolve_questions(questions, table, model)
    label = F.when(F.col("is_grouped"), F.coalesce("group_value", F.lit("nan")))
    line = F.concat_ws(
        ": ",
        label,
        F.coalesce(
            "type_name", format_value(F.col("value"), DoubleType()), F.lit("nan")
        ),
    )
    texts = metrics.groupBy("ask").agg(
        F.count("*").alias("lines"), concat_ordered(line, "group_value", "\n")
    )
    answered = parsed_questions.join(
        with_join_hint(materialize(texts.toDF("ask", "lines", "text"))), "ask", "left"
    ).select(
        "question",
        F.when(F.isnotnull("ask"), F.zeroifnull("lines")).alias("figures"),
        F.when(F.isnotnull("ask"), F.coalesce("text", F.lit(""))).alias("answer"),
        "error",
    )
    return with_arguments(questions, materialize(answered))


def _resolve_questions(
    questions: DataFrame, table: DataFrame, model: Loader[ChatModel]
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct question's arguments and the computed metrics, keyed by ``ask`` (hash of valid arguments)."""
    schema = ", ".join(f"{name} string" for name in ARGUMENTS)
    parsed = interpret_questions(
        questions, table, INSTRUCTIONS, model, schema, _validation_error(table)
    )
    parsed = parsed.withColumn(
        "filter_op", F.when(F.isnotnull("filter_column"), _filter_operator())
    )
    is_valid = F.isnotnull("figure") & F.isnull("error")
    parsed = parsed.withColumn(
        "ask", F.when(is_valid, F.xxhash64(F.to_json(F.struct(*ARGUMENTS))))
    )
    metric_requests = materialize(
        parsed.filter(is_valid).select("ask", *ARGUMENTS).distinct()
    )

    type_map = F.create_map([F.lit(text) for entry in table.dtypes for text in entry])
    metrics = compute_metrics(table, metric_requests).select(
        "ask",
        F.isnotnull("group_column").alias("is_grouped"),
        "group_value",
        "value",
        F.when(
            F.col("figure") == "data_type", F.try_element_at(type_map, "column_name")
        ).alias("type_name"),
    )
    return parsed, materialize(metrics)


def _filter_operator() -> Column:
    return F.coalesce("filter_op", F.lit("="))


def _is_numeric_filter(table: DataFrame) -> Column:
    return F.col("filter_column").isin(get_numeric_columns(table))


def _validation_error(table: DataFrame) -> Column:
    metric = F.col("figure")
    has_filter = F.isnotnull("filter_column")
    has_type_mismatch = metric.isin(*AMOUNTS) & ~F.col("column_name").isin(
        get_numeric_columns(table)
    )
    has_invalid_number = (
        _is_numeric_filter(table)
        & parse_as(F.col("filter_value"), DoubleType()).isNull()
    )
    return F.coalesce(
        F.when(~metric.isin(*METRICS), "the reply names no known figure"),
        F.when(
            (metric != "rows") & F.isnull("column_name"), "the reply names no column"
        ),
        unknown_columns_error(
            F.array("column_name", "group_column", "filter_column"), table
        ),
        F.when(has_type_mismatch, "the figure needs a numeric column"),
        F.when(
            has_filter & ~_filter_operator().isin(*COMPARISONS), "unknown comparison"
        ),
        F.when(has_filter & F.isnull("filter_value"), "the condition has no value"),
        F.when(has_invalid_number, "the condition needs a number"),
        F.when(
            has_filter & ~_is_numeric_filter(table) & (_filter_operator() != "="),
            "text can only be compared with '='",
        ),
    )
