"""Convert natural-language questions about a table into analysis requests using a chat model."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.functions.columns import nested_literal, let, numeric_columns
from tablelens.functions.text import tokenize
from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.filters import COMPARISONS
from tablelens.operators.generation import chat
from tablelens.operators.joins import with_join_hint
from tablelens.operators.profile import categorical_values
from tablelens.operators.requests import (
    ANALYSES,
    ARGUMENT_SCHEMA,
    MACHINE_LEARNING,
    TASKS,
    TREND_ANALYSIS,
)
from tablelens.workspace import materialize, get_task_count

QUESTIONS_PER_TASK = 1000

INSTRUCTIONS = f"""\
Decide how a question about the table below should be answered. Reply with one JSON object and nothing \
else. Leave out the keys that don't apply.
"analysis": one of {json.dumps(ANALYSES)}, for a plot, a clean-up, a model, or anything else, such as a figure.
"x_column", "y_column": the axes of the plot; Y must be numeric.
"filter_column", "filter_op", "filter_value": one condition on its rows, by one of {json.dumps(list(COMPARISONS))}.
"task": one of {json.dumps(TASKS)}.
"targets", "features": lists of columns. To cluster, list the columns as targets."""
# Prompt separators: between the instructions and the table schema, and between a question and the values it mentions.
TABLE_MARKER = """
"problem": in place of all other keys, if you can't tell which rows are meant.
A question may be followed by the [column, value] pairs whose words it contains.
Table: """
MENTION_MARKER = "\nMentioned: "


def route_questions(
    questions: DataFrame, table: DataFrame, model: Loader[ChatModel]
) -> DataFrame:
    """Add analysis request arguments to each ``question``, with an ``error`` if they are invalid.

    If the input has ``request_id`` and ``session_id`` columns, the result can be used as a requests table.
    """
    return with_arguments(
        questions,
        interpret_questions(
            questions,
            table,
            INSTRUCTIONS,
            model,
            ARGUMENT_SCHEMA,
            _validation_error(table),
        ),
    )


def interpret_questions(
    questions: DataFrame,
    table: DataFrame,
    instructions: str,
    model: Loader[ChatModel],
    schema: str,
    validation_error: Column,
) -> DataFrame:
    """Extract arguments once per distinct ``question`` about a table, using ``extract_arguments``.

    Each prompt includes the table schema and every categorical value that the question mentions, regardless of
    the value's frequency or length.
    """
    tokens = tokenize(F.col("value_text"))
    categories = categorical_values(table).withColumns(
        {"n_words": F.size(tokens), "phrase": F.xxhash64(tokens)}
    )
    categories = materialize(categories)
    categorical_cols, ngram_lengths = categories.agg(
        F.collect_set("column_name"), F.collect_set("n_words")
    ).first()
    column_metadata = {
        name: {"type": data_type, "categorical": name in categorical_cols}
        for name, data_type in table.dtypes
    }

    distinct_questions = questions.select("question").dropna().distinct()
    mentions_json = F.to_json(
        F.sort_array(F.collect_list(F.array("column_name", "value_text")))
    )
    mentions = (
        distinct_questions.withColumn(
            "phrase",
            F.explode(
                _ngram_hashes(F.col("question"), sorted(set(ngram_lengths) - {0}))
            ),
        )
        .join(with_join_hint(categories), "phrase")
        .groupBy("question")
        .agg(mentions_json.alias("mentioned"))
    )
    prompt = F.concat_ws(MENTION_MARKER, "question", "mentioned").alias("prompt")
    prompts = distinct_questions.join(mentions, "question", "left").select(
        "question", prompt
    )
    system_prompt = (
        instructions + TABLE_MARKER + json.dumps(column_metadata, ensure_ascii=False)
    )
    return extract_arguments(
        prompts, questions.count(), system_prompt, model, schema, validation_error
    )


def _ngram_hashes(text: Column, lengths: list[int]) -> Column:
    """Return the distinct hashes of the word n-grams in ``text``, for each n in ``lengths``."""

    def hash_all_ngrams(tokens: Column) -> Column:
        def hash_ngrams(length: Column) -> Column:
            starts = F.sequence(F.lit(1), F.size(tokens) - length + 1)
            return F.transform(
                starts, lambda start: F.xxhash64(F.slice(tokens, start, length))
            )

        return F.transform(
            F.filter(
                nested_literal(lengths, "array<int>"),
                lambda length: length <= F.size(tokens),
            ),
            hash_ngrams,
        )

    return F.array_distinct(F.flatten(let(tokenize(text), hash_all_ngrams)))


def extract_arguments(
    prompts: DataFrame,
    estimated_rows: int,
    instructions: str,
    model: Loader[ChatModel],
    schema: str,
    validation_error: Column,
) -> DataFrame:
    """Send each ``prompt`` to the model and materialize the fields of its JSON reply, plus an ``error`` column.

    Replies are parsed as data and never executed. ``estimated_rows`` determines the partition count.
    ``validation_error`` evaluates to an error message if the parsed fields are invalid, and to null otherwise.
    """
    repartitioned = prompts.repartition(
        get_task_count(prompts.sparkSession, estimated_rows, QUESTIONS_PER_TASK)
    )
    # Models often wrap their JSON in prose or code fences.
    reply_json = F.regexp_extract("reply", r"(?s)\{.*\}", 0)
    parse_error = F.when(
        F.isnull(F.json_object_keys(reply_json)), "the reply holds no JSON object"
    )
    error = F.coalesce("error", parse_error, F.get_json_object(reply_json, "$.problem"))
    fields = F.inline_outer(F.array(F.from_json(reply_json, schema)))
    return materialize(
        chat(repartitioned, instructions, model)
        .select(*prompts.drop("prompt").columns, fields, error.alias("error"))
        .withColumn("error", F.coalesce("error", validation_error))
    )


def with_arguments(questions: DataFrame, arguments: DataFrame) -> DataFrame:
    """Left-join the extracted arguments to every occurrence of a question, using its text as the join key."""
    joined = questions.join(with_join_hint(arguments), "question", "left")
    return joined.select(*questions.columns, *arguments.drop("question").columns)


def unknown_columns_error(column_names: Column, table: DataFrame) -> Column:
    """Return an error message listing the ``column_names`` missing from the table, or null if all exist."""
    unknown_cols = F.array_except(F.array_compact(column_names), F.lit(table.columns))
    return F.when(
        F.size(unknown_cols) > 0,
        F.concat(F.lit("unknown columns: "), F.array_join(unknown_cols, ", ")),
    )


def _validation_error(table: DataFrame) -> Column:
    def is_invalid(name: str, allowed: Iterable[str]) -> Column:
        return F.isnull(name) | ~F.col(name).isin(list(allowed))

    model_columns = [F.coalesce(name, F.array()) for name in ("targets", "features")]
    has_invalid_axes = F.isnull("x_column") | is_invalid(
        "y_column", numeric_columns(table)
    )
    return F.coalesce(
        F.when(is_invalid("analysis", ANALYSES), "the reply names no known analysis"),
        unknown_columns_error(
            F.concat(F.array("x_column", "y_column", "filter_column"), *model_columns),
            table,
        ),
        F.when(
            F.isnotnull("filter_column") & is_invalid("filter_op", COMPARISONS),
            "unknown comparison",
        ),
        F.when(
            (F.col("analysis") == TREND_ANALYSIS) & has_invalid_axes,
            "a trend needs an X and a numeric Y",
        ),
        F.when(
            (F.col("analysis") == MACHINE_LEARNING) & is_invalid("task", TASKS),
            "the reply names no known task",
        ),
    )
