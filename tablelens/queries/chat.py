"""Queries over logged conversations about the applications, using stub models in place of real ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.models.keyword_router import (
    KeywordAssistant,
    KeywordFigures,
    KeywordRouter,
)
from tablelens.models.standins import TemplateChatModel
from tablelens.operators import (
    chat_retrieval,
    conversations,
    generation,
    retrieval,
    routing,
    table_answers,
)
from tablelens.plans.chat import explain_answers, replay_conversations
from tablelens.plans.questions import (
    chat_about_table,
    reply_to_all_questions,
    run_question_sessions,
)
from tablelens.queries.lender import (
    ID_COLUMNS,
    ROW_KEY,
    applicant_profile,
    read_cleaning_rules,
)
from tablelens.sources.tables import read_table
from tablelens.workspace import materialize, new_scratch_path


def running_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's chat history: all earlier answers and replies in its conversation."""
    return conversations.build_running_context(
        read_table(spark, data_dir, "chat_turns")
    )


def profile_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve each question's five nearest chunks from the profile concatenated with its chat history."""
    turns = read_table(spark, data_dir, "chat_turns")
    profile = applicant_profile(spark, data_dir)
    return chat_retrieval.retrieve_profile_chunks(
        conversations.extract_questions(turns), turns, profile
    )


def narrate_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each computed answer using only its own conversation as context, without writing any output."""
    turns = read_table(spark, data_dir, "chat_turns")
    qa_pairs = materialize(conversations.with_answers(turns).dropna(subset="answer"))
    hits = chat_retrieval.retrieve_profile_chunks(qa_pairs, turns, "")
    qa_with_context = retrieval.assemble_context(
        qa_pairs, hits, chat_retrieval.TURN_KEY
    ).drop("chunks")
    return generation.narrate_answers(qa_with_context, TemplateChatModel)


def table_chat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each computed answer using the nearest chunks of the profile and the logged conversation."""
    profile_fn = partial(applicant_profile, spark, data_dir)
    turns = read_table(spark, data_dir, "chat_turns")
    return explain_answers(
        profile_fn, turns, new_scratch_path(spark, "chat"), TemplateChatModel
    ).read("replies")


def chat_feedback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the conversations so that each generated reply is context for the following questions."""
    profile_fn = partial(applicant_profile, spark, data_dir)
    turns = read_table(spark, data_dir, "chat_turns")
    return replay_conversations(
        profile_fn, turns, new_scratch_path(spark, "chat"), TemplateChatModel
    ).read("replies")


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse chat and analyst questions into analysis requests: type, axes, condition, task, targets and features."""
    chat_questions = conversations.extract_questions(
        read_table(spark, data_dir, "chat_turns")
    )
    analyst_questions = read_table(spark, data_dir, "analyst_questions").select(
        "session_id", "question_id", "question"
    )
    all_questions = chat_questions.select(F.lit("chat_turns"), "*").union(
        analyst_questions.select(F.lit("analyst_questions"), "*")
    )
    questions = all_questions.toDF(
        "log", "session_id", "request_id", "question"
    ).dropna(subset="question")
    applicants = read_table(spark, data_dir, "applicants").drop(*ID_COLUMNS)
    return routing.route_questions(questions, applicants, KeywordRouter)


def compute_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metric that each logged question asks for from the applications, overall or per group."""
    questions = conversations.extract_questions(
        read_table(spark, data_dir, "chat_turns")
    )
    applicants = read_table(spark, data_dir, "applicants").drop(*ID_COLUMNS)
    return table_answers.compute_answers(questions, applicants, KeywordFigures)


def compute_analyst_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``compute_answers``, but for analyst questions, which contain thousands of distinct filter conditions."""
    questions = read_table(spark, data_dir, "analyst_questions").select(
        "question_id", "question"
    )
    applicants = read_table(spark, data_dir, "applicants", spread=True)
    return table_answers.compute_answers(questions, applicants, KeywordFigures)


def chat_answer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the computed answer, prompt with context, and reply for each analyst question that asks for a metric."""
    applicants = read_table(spark, data_dir, "applicants", spread=True)
    output_path = new_scratch_path(spark, "chat")
    questions = read_table(spark, data_dir, "analyst_questions")
    tables = chat_about_table(
        applicants, questions, output_path, ROW_KEY, KeywordAssistant, hidden=ID_COLUMNS
    )
    replies = (
        tables.read("replies").withColumnRenamed("turn", "question_id").drop("conv_id")
    )
    answers = tables.read("answers").select("question_id", "session_id", "figures")
    return answers.join(replies.hint("merge"), "question_id")


def open_chat_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply to each analyst chat question with a computed metric, falling back to the profile and chat history."""
    applicants = read_table(spark, data_dir, "applicants", spread=True)
    output_path = new_scratch_path(spark, "chat")
    questions = read_table(spark, data_dir, "analyst_questions")
    tables = reply_to_all_questions(
        applicants, questions, output_path, ROW_KEY, KeywordAssistant, hidden=ID_COLUMNS
    )
    replies = (
        tables.read("replies").withColumnRenamed("turn", "question_id").drop("conv_id")
    )
    return tables.read("kinds").join(replies.hint("merge"), "question_id", "left")


def question_session_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run analyst sessions end to end from free-text questions, returning each question's request and outcome."""
    applicants, questions = (
        read_table(spark, data_dir, name)
        for name in ("applicants", "session_questions")
    )
    rules = read_cleaning_rules(spark, data_dir)
    output_path = new_scratch_path(spark, "sessions")
    tables = run_question_sessions(
        applicants,
        questions,
        *rules,
        output_path,
        ROW_KEY,
        KeywordAssistant,
        hidden=ID_COLUMNS
    )
    comma_separated_cols = {
        name: F.array_join(name, ",") for name in ("targets", "features")
    }
    return (
        tables.read("report")
        .withColumns(comma_separated_cols)
        .drop("question", "reason")
    )
