"""Answer a table of compound requests, such as "the ten companies with most debt among well-off house owners"."""

import json
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablelens.errors import InvalidRequest
from tablelens.functions.columns import column_types
from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.compound import (
    ANSWER_SCHEMA,
    METRIC_ARITY,
    CompoundRequest,
    compute_compound_answers,
)
from tablelens.operators.filters import COMPARISONS, Condition
from tablelens.operators.requests import PAGE_REQUESTS
from tablelens.operators.routing import interpret_questions, with_arguments
from tablelens.plans.resumable import append_missing_rows
from tablelens.sources.stored import OutputFolder, filter_unprocessed_rows
from tablelens.sources.tables import pages, create_local_table

ARGUMENT_SCHEMA = (
    "figure string, columns array<string>, group_by array<string>, "
    "conditions array<struct<column string, op string, value string>>, top int"
)
REQUEST_SCHEMA = f"request_no long, {ARGUMENT_SCHEMA}"
REPORT_SCHEMA = "request_no long, status string, reason string"

INSTRUCTIONS = f"""\
Say how to compute the answer to a question from the table below. Reply with one JSON object and nothing else.
"figure": one of {json.dumps(list(METRIC_ARITY))}. q50 is the median.
"columns": the list of columns that the figure describes: two for a correlation, none to count rows.
"group_by": the list of columns for whose values the figure is wanted, if any.
"conditions": a list of objects with a "column", an "op" out of {json.dumps(list(COMPARISONS))} and a "value".
"top": only if just this many groups with the greatest figures are wanted."""


def create_request_table(
    spark: SparkSession, requests: Mapping[int, CompoundRequest]
) -> DataFrame:
    """Build a DataFrame with ``REQUEST_SCHEMA`` from requests keyed by request number."""

    def serialize_condition(condition: Condition) -> dict:
        value = (
            int(condition.value)
            if isinstance(condition.value, bool)
            else condition.value
        )
        return asdict(condition) | {"value": None if value is None else str(value)}

    rows = [
        (
            request_no,
            request.figure,
            request.columns,
            request.group_by,
            list(map(serialize_condition, request.conditions)),
            request.top,
        )
        for request_no, request in requests.items()
    ]
    return create_local_table(spark, rows, REQUEST_SCHEMA)


def answer_compound_requests(
    table: DataFrame, requests: DataFrame, output: str
) -> OutputFolder:
    """Answer the requests that aren't in the ``report`` table yet, and append the results to ``answers``.

    A request that fails validation is reported as "invalid", with the reason, and doesn't block the others.
    """
    tables = OutputFolder(table.sparkSession, output)
    types = column_types(table)
    answers = tables.table("answers")
    report = tables.table("report")
    for page in pages(
        filter_unprocessed_rows(report, requests, ["request_no"]),
        "request_no",
        PAGE_REQUESTS,
    ):
        valid_requests, report_rows = {}, []
        for row in page:
            try:
                (request := _parse_request(row)).check(types)
            except InvalidRequest as error:
                report_rows.append((row.request_no, "invalid", str(error)))
            else:
                valid_requests[row.request_no] = request
                report_rows.append((row.request_no, "ok", None))
        # Skip answers that are already stored, in case a previous run was interrupted between these two writes.
        answers.append(
            filter_unprocessed_rows(
                answers, compute_compound_answers(table, valid_requests), ["request_no"]
            )
        )
        report.append(create_local_table(tables.spark, report_rows, REPORT_SCHEMA))
    answers.create_if_absent(ANSWER_SCHEMA)
    report.create_if_absent(REPORT_SCHEMA)
    return tables


def answer_compound_questions(
    table: DataFrame, questions: DataFrame, output: str, model: Loader[ChatModel]
) -> OutputFolder:
    """Parse ``(question_id, question)`` with a chat model into stored ``requests`` with the same IDs, then answer them."""
    requests = OutputFolder(table.sparkSession, output).table("requests")

    def parse_questions(pending: DataFrame) -> DataFrame:
        return with_arguments(
            pending,
            interpret_questions(
                pending, table, INSTRUCTIONS, model, ARGUMENT_SCHEMA, F.lit(None)
            ),
        )

    append_missing_rows(
        requests,
        questions.selectExpr("question_id request_no", "question"),
        ["request_no"],
        parse_questions,
    )
    return answer_compound_requests(table, requests.read(), output)


def _parse_request(row: Row) -> CompoundRequest:
    if error := row.asDict().get("error"):
        raise InvalidRequest(error)
    if None in (conditions := row.conditions or []):
        raise InvalidRequest("a condition is empty")
    conditions = [Condition(**condition.asDict()) for condition in conditions]
    return CompoundRequest(
        row.figure, row.columns or [], row.group_by or [], conditions, row.top
    )
