"""Process analysts' free-text questions ``(question_id, session_id, question)`` with a single chat model.

A restarted job resumes from the stored results. Questions on which the model failed are not retried unless
``retry_failed`` is set.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.models.interfaces import ChatModel, Loader
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.joins import with_join_hint
from tablelens.operators.profile_text import profile_text
from tablelens.operators.requests import (
    CHAT,
    DATA_CLEANING,
    MACHINE_LEARNING,
    TREND_ANALYSIS,
)
from tablelens.operators.routing import route_questions
from tablelens.operators.table_answers import written_answers
from tablelens.plans.chat import continue_conversations, get_or_create_profile
from tablelens.plans.resumable import append_missing_rows, delete_failed_keys
from tablelens.plans.sessions import replay_sessions
from tablelens.sources.stored import OutputFolder
from tablelens.workspace import materialize, run_concurrently

QUIT_COMMAND = "quit"
_QUESTION_COLUMNS = ("question_id", "session_id", "question")
_PLOT_FILTER_COLUMNS = ("filter_column", "filter_op", "filter_value")


def chat_about_table(
    table: DataFrame,
    questions: DataFrame,
    output: str,
    key: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    hidden: Sequence[str] = (),
    retry_failed: bool = False,
) -> OutputFolder:
    """Compute each question's answer from the table and generate a natural-language reply using session context.

    Context comes from the table's ``profile``, which excludes the ``hidden`` columns, and from the session's earlier
    answers and replies. Also writes ``answers``, ``unanswered`` (with the reason) and ``replies``, where
    ``conv_id`` is the session ID and ``turn`` is the question ID.
    """
    tables = OutputFolder(table.sparkSession, output)
    profile, answers = _ensure_profile_and_answers(
        table, questions, tables, key, model, hidden, retry_failed
    )
    reason = F.coalesce("error", F.lit("it asks for no figure of the table")).alias(
        "reason"
    )
    tables.table("unanswered").replace(
        answers.filter(F.isnull("answer")).select(*_QUESTION_COLUMNS, reason)
    )
    exchanges = _as_exchanges(answers.dropna(subset="answer"))
    continue_conversations(
        exchanges,
        profile,
        tables.table("replies"),
        model,
        encoder,
        retry_failed=retry_failed,
    )
    return tables


def reply_to_all_questions(
    table: DataFrame,
    questions: DataFrame,
    output: str,
    key: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    hidden: Sequence[str] = (),
    retry_failed: bool = False,
) -> OutputFolder:
    """Reply as ``chat_about_table`` does, but let the model answer from context when no statistic can be computed.

    The ``kinds`` table labels each question as "figure" (asks for a statistic), "open" or "skipped" (blank, a plotting,
    cleaning or modelling request, or at or after its session's "quit"). ``requests`` holds the routing results.
    """
    tables = OutputFolder(table.sparkSession, output)
    questions_df = questions.select(*_QUESTION_COLUMNS)
    active_df = _with_live_flag(questions_df, "question_id").filter(
        F.col("is_live") & F.col("question").rlike(r"(?U)\S")
    )
    route = partial(route_questions, table=table, model=model)
    append_missing_rows(
        tables.table("requests"),
        active_df.drop("is_live"),
        ["question_id"],
        route,
        retry_failed=retry_failed,
    )
    is_task = (
        F.col("analysis")
        .isin(TREND_ANALYSIS, DATA_CLEANING, MACHINE_LEARNING)
        .eqNullSafe(True)
    )
    chat_requests = tables.read("requests").filter(~is_task)

    profile, answers = _ensure_profile_and_answers(
        table, chat_requests, tables, key, model, hidden, retry_failed
    )
    kinds = answers.select(
        "question_id",
        F.when(F.isnull("answer"), "open").otherwise("figure").alias("kind"),
    )
    tables.table("kinds").replace(
        questions_df.drop("question")
        .join(kinds, "question_id", "left")
        .fillna("skipped", "kind")
    )
    exchanges = _as_exchanges(answers)
    continue_conversations(
        exchanges,
        profile,
        tables.table("replies"),
        model,
        encoder,
        retry_failed=retry_failed,
    )
    return tables


def run_question_sessions(
    table: DataFrame,
    questions: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
    key: str,
    model: Loader[ChatModel],
    encoder: Encoder = WORD_COUNTS,
    hidden: Sequence[str] = (),
    retry_failed: bool = False,
) -> OutputFolder:
    """Route each session's questions up to "quit", then run the plotting, cleaning, modelling and chat requests in order.

    Plots and models use the session's cleaned data and are written by ``replay_sessions``. Answers always use the
    original ``table`` and are written to the ``chat`` subfolder. The ``report`` table holds each question's request,
    status and reason. In addition to the ``replay_sessions`` statuses, a question may be "unanswered" or "ended".
    """
    tables = OutputFolder(table.sparkSession, output)
    questions_df = questions.withColumnRenamed("question_id", "request_id")
    questions_df = questions_df.select("request_id", "session_id", "question")
    flagged_df = _with_live_flag(questions_df, "request_id")
    is_live = F.col("is_live")

    def route(pending_df: DataFrame) -> DataFrame:
        routed_df = route_questions(pending_df.fillna("", "question"), table, model)
        is_plot = F.col("analysis") == TREND_ANALYSIS
        return routed_df.withColumns(
            {name: F.when(is_plot, F.col(name)) for name in _PLOT_FILTER_COLUMNS}
        )

    active_df = flagged_df.filter(is_live).drop("is_live")
    append_missing_rows(
        tables.table("requests"),
        active_df,
        ["request_id"],
        route,
        retry_failed=retry_failed,
    )
    if retry_failed:
        delete_failed_keys(
            tables.table("status"), F.col("status") == "ignored", ["request_id"]
        )
    requests = tables.read("requests")
    chat_requests = requests.filter(F.col("analysis") == CHAT).withColumnRenamed(
        "request_id", "question_id"
    )
    _, chat_tables = run_concurrently(
        tables.spark,
        [
            lambda: replay_sessions(
                table, requests, format_rules, variant_rules, output, key
            ),
            lambda: chat_about_table(
                table,
                chat_requests,
                f"{output}/chat",
                key,
                model,
                encoder,
                hidden,
                retry_failed,
            ),
        ],
    )
    ended_df = flagged_df.filter(~is_live).select(
        *questions_df.columns, F.lit("ended").alias("status")
    )
    report = _build_report(requests, tables.read("status"), chat_tables.read("answers"))
    tables.table("report").replace(
        report.unionByName(ended_df, allowMissingColumns=True)
    )
    return tables


def _ensure_profile_and_answers(
    table: DataFrame,
    questions: DataFrame,
    tables: OutputFolder,
    key: str,
    model: Loader[ChatModel],
    hidden: Sequence[str],
    retry_failed: bool,
) -> tuple[str, DataFrame]:
    """Return the table's ``profile`` and the questions' ``answers``, computing and storing any that are missing."""
    answers = tables.table("answers")
    compute_answers = partial(written_answers, table=table, model=model)
    questions_df = questions.select(*_QUESTION_COLUMNS)
    profile, _ = run_concurrently(
        tables.spark,
        [
            lambda: get_or_create_profile(
                partial(profile_text, table, order_by=[key], hidden=[key, *hidden]),
                tables,
            ),
            lambda: append_missing_rows(
                answers,
                questions_df,
                ["question_id"],
                compute_answers,
                retry_failed=retry_failed,
            ),
        ],
    )
    return profile, answers.read()


def _as_exchanges(answers: DataFrame) -> DataFrame:
    return answers.selectExpr(
        "session_id AS conv_id", "question_id AS turn", "question", "answer"
    )


def _with_live_flag(questions: DataFrame, order_col: str) -> DataFrame:
    """Add an ``is_live`` column that is false for a session's first "quit" and every question after it."""
    session_ends = (
        questions.filter(F.lower("question") == QUIT_COMMAND)
        .groupBy("session_id")
        .agg(F.min(order_col).alias("end"))
    )
    joined_df = questions.join(
        with_join_hint(materialize(session_ends)), "session_id", "left"
    )
    return joined_df.withColumn(
        "is_live", F.isnull("end") | (F.col(order_col) < F.col("end"))
    ).drop("end")


def _build_report(
    requests: DataFrame, statuses: DataFrame, answers: DataFrame
) -> DataFrame:
    answers = answers.select(
        F.col("question_id").alias("request_id"),
        "figures",
        "answer",
        F.col("error").alias("why"),
    )
    chat_status = F.when(F.isnull("answer"), "unanswered").otherwise("ok")
    outcome_cols = {
        "status": F.when(F.col("analysis") == CHAT, chat_status).otherwise(
            F.col("status")
        ),
        "output_rows": F.coalesce("output_rows", "figures"),
        "reason": F.coalesce("reason", "error", "why"),
    }
    statuses = statuses.drop("session_id", "version", "cleans")
    joined_df = requests.join(statuses, "request_id").join(
        answers, "request_id", "left"
    )
    return joined_df.withColumns(outcome_cols).drop("figures", "error", "why")
