"""Command-line interface: ``python -m tablelens JOB --help``.

Each command is a function below. Its parameters become options, and their type annotations determine
how the option values are parsed.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablelens.errors import InvalidRequest
from tablelens.functions.literals import MISSING_TOKENS
from tablelens.models.simple_pdf import SimplePdfExtractor
from tablelens.operators import (
    covariances,
    figures,
    generation,
    routing,
    suggestions,
    table_answers,
)
from tablelens.operators.block_search import Search
from tablelens.operators.cleaning import get_applicable_formats
from tablelens.operators.embedding import WORD_COUNTS, Encoder
from tablelens.operators.filters import Condition
from tablelens.operators.profile_text import profile_text
from tablelens.operators.rule_sweep import Criterion, sweep_rules
from tablelens.operators.slot_index import search_slot_index
from tablelens.operators.trends import Trend
from tablelens.plans import (
    chat,
    cleaning,
    compound,
    indexing,
    loading,
    merging,
    model_requests,
    modelling,
    profiling,
    question_answering,
    sessions,
    trends,
)
from tablelens.plans.questions import (
    chat_about_table,
    reply_to_all_questions,
    run_question_sessions,
)
from tablelens.session import start_session
from tablelens.sources.stored import OutputFolder, StoredTable
from tablelens.sources.tables import open_table

# Maps a type annotation to the option's (metavar, value parser).
_OPTION_TYPES = {
    str: ("TEXT", str),
    int: ("NUMBER", int),
    list: ("A,B,...", lambda names: names.split(",")),
    DataFrame: ("TABLE", lambda path: open_table(SparkSession.active(), path)),
    StoredTable: ("TABLE", lambda path: StoredTable(SparkSession.active(), path)),
    StructType: ("'NAME TYPE, ...'", StructType.fromDDL),
    Callable: ("MODULE:LOADER", resolve_name),
    Encoder: ("MODULE:ENCODER", resolve_name),
}
COMMANDS: dict[str, Callable] = {}


def _command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def load_csv(
    folder: str, schema: StructType, output: str, missing: list = MISSING_TOKENS
) -> None:
    """Load new CSV files into one typed table, quarantining malformed records."""
    loading.load_csv_folder(SparkSession.active(), folder, schema, output, missing)


@_command
def profile_csv(folder: str, output: str, missing: list = MISSING_TOKENS) -> None:
    """Infer the schema of CSV files and write a profile of every column."""
    profiling.profile_csv_folder(SparkSession.active(), folder, output, missing)


@_command
def refresh_profile(table: DataFrame, batch: str, output: str) -> None:
    """Incrementally update a stored numeric profile with a named batch of rows."""
    profiling.refresh_profile(table, F.lit(batch), output)


@_command
def refresh_distributions(table: DataFrame, batch: str, output: str) -> None:
    """Incrementally update each column's stored distinct count and quartiles with a named batch of rows."""
    profiling.refresh_distributions(table, batch, output)


@_command
def correlate(table: DataFrame, output: str, columns: list = ()) -> None:
    """Write the correlation matrix of the given columns (default: all numeric columns)."""
    matrix = covariances.correlation_matrix(
        table, columns or figures.get_numeric_columns(table)
    )
    StoredTable(table.sparkSession, output).replace(matrix)


@_command
def sweep(
    table: DataFrame,
    column: str,
    op: str,
    thresholds: DataFrame,
    figure: str,
    of: str,
    output: str,
) -> None:
    """For each threshold on one column, write the matching row count and an aggregate of another column."""
    metrics = {"rows": ("rows", None), figure: (figure, of)}
    StoredTable(table.sparkSession, output).replace(
        figures.sweep_thresholds(table, column, op, thresholds, metrics)
    )


@_command
def try_rules(
    table: DataFrame,
    columns: list,
    ops: list,
    rules: DataFrame,
    limits: list,
    figure: str,
    of: str,
    output: str,
) -> None:
    """Like sweep, for multi-condition rules. --limits names the rule table's threshold column for each of --columns."""
    if not len(columns) == len(ops) == len(limits):
        raise InvalidRequest("every column needs one comparison and one limit")
    criteria = list(map(Criterion, columns, ops, limits))
    metrics = {"rows": ("rows", None), figure: (figure, of)}
    StoredTable(table.sparkSession, output).replace(
        sweep_rules(table, criteria, rules, metrics)
    )


@_command
def answer_requests(
    table: DataFrame, requests: DataFrame, output: str, model: Callable = None
) -> None:
    """Answer multi-filter, grouped, top-N or correlation requests. With --model, accept free-text questions."""
    if model:
        compound.answer_compound_questions(table, requests, output, model)
    else:
        compound.answer_compound_requests(table, requests, output)


@_command
def trend(
    table: DataFrame,
    key: str,
    x: str,
    y: str,
    output: str,
    column: str = "",
    op: str = "=",
    value: str = "",
) -> trends.TrendOutcome:
    """Write the data points of Y against X, optionally filtered by --column, --op and --value."""
    condition = Condition(column, op, value) if column else None
    [outcome] = trends.answer_trends(table, {1: Trend(x, y, condition)}, output, key)
    if outcome.reason:
        raise InvalidRequest(outcome.reason)
    return outcome


@_command
def trend_requests(
    table: DataFrame, key: str, requests: DataFrame, output: str
) -> None:
    """Write the data points for every trend request."""
    trends.answer_trend_requests(table, requests, output, key)


@_command
def suggest_rules(table: DataFrame, output: str, model: Callable = None) -> None:
    """Suggest format and variant rules from a table's values. An optional chat model adds synonyms and formats."""
    tables = OutputFolder(table.sparkSession, output)
    suggestions_df = tables.table("suggestions").replace(
        suggestions.suggest_rules(table, model, format_model=model)
    )
    for name, rules in zip(
        ("format_rules", "variant_rules"), suggestions.as_rule_tables(suggestions_df)
    ):
        tables.table(name).replace(rules)


@_command
def clean(
    table: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
    key: str = "",
) -> None:
    """Deduplicate rows, standardize formats and replace spelling variants."""
    cleaning.clean_by_rules(table, format_rules, variant_rules, output, key or None)


@_command
def clean_csv(
    folder: str,
    schema: StructType,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
    missing: list = MISSING_TOKENS,
) -> str:
    """Clean a folder of CSV files, export the result as CSV and print its location."""
    spark = SparkSession.active()
    tables = cleaning.export_clean_csv(
        spark, folder, schema, format_rules, variant_rules, output, missing
    )
    return tables.table("cleaned").folder()


@_command
def merge(
    changes: DataFrame,
    key: list,
    precedence: list,
    format_rules: DataFrame,
    output: str,
) -> str:
    """Upsert a batch of changes, keeping the latest standardized record per key, and print the table's folders."""
    merged = merging.merge_latest(
        changes, output, key, precedence, get_applicable_formats(changes, format_rules)
    )
    return "\n".join(merged.folders())


@_command
def classify(
    table: DataFrame, key: str, target: str, features: list, output: str
) -> modelling.ModelReport:
    """Train, evaluate and save a logistic regression classifier."""
    return modelling.train_classifier(table, target, features, output, key)


@_command
def regress(
    table: DataFrame, key: str, targets: list, features: list, output: str
) -> modelling.ModelReport:
    """Train, evaluate and save a least squares regression for each target."""
    return modelling.train_regression(table, targets, features, output, key)


@_command
def cluster(
    table: DataFrame, key: str, columns: list, output: str, k: int = 2
) -> modelling.ModelReport:
    """Group all rows into k clusters."""
    return modelling.cluster_rows(table, columns, output, key, k)


@_command
def model(
    table: DataFrame,
    key: str,
    task: str,
    targets: list,
    output: str,
    features: list = (),
) -> modelling.ModelReport:
    """Run classification, regression or clustering, equivalent to a model request with the given --task."""
    return model_requests.run_model(table, task, targets, features, output, key)


@_command
def score(table: DataFrame, key: str, model: StoredTable, output: str) -> None:
    """Score every row with a saved classifier."""
    modelling.score_with_classifier(table, model, output, key)


@_command
def run_models(table: DataFrame, key: str, requests: DataFrame, output: str) -> None:
    """Run all pending model requests."""
    model_requests.answer_model_requests(table, requests, output, key)


@_command
def run_sessions(
    table: DataFrame,
    key: str,
    requests: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    output: str,
) -> None:
    """Run each session's requests in order. Cleaning steps carry over to the session's later requests."""
    sessions.replay_sessions(table, requests, format_rules, variant_rules, output, key)


@_command
def route(table: DataFrame, questions: DataFrame, model: Callable, output: str) -> None:
    """Convert questions about a table into analysis requests using a chat model."""
    StoredTable(table.sparkSession, output).replace(
        routing.route_questions(questions, table, model)
    )


@_command
def ask_table(
    table: DataFrame, questions: DataFrame, model: Callable, output: str
) -> None:
    """Answer questions about a table by computing the requested statistics."""
    StoredTable(table.sparkSession, output).replace(
        table_answers.compute_answers(questions, table, model)
    )


@_command
def chat_table(
    table: DataFrame,
    key: str,
    questions: DataFrame,
    model: Callable,
    output: str,
    open_questions: bool = False,
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> None:
    """Compute and explain answers to questions about a table. With --open-questions, also answer open-ended ones."""
    job = reply_to_all_questions if open_questions else chat_about_table
    job(table, questions, output, key, model, encoder, retry_failed=retry_failed)


@_command
def run_questions(
    table: DataFrame,
    key: str,
    questions: DataFrame,
    format_rules: DataFrame,
    variant_rules: DataFrame,
    model: Callable,
    output: str,
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> None:
    """Route each session's free-text questions to plotting, cleaning, modelling or answering, and run them in order."""
    rules = format_rules, variant_rules
    run_question_sessions(
        table, questions, *rules, output, key, model, encoder, retry_failed=retry_failed
    )


@_command
def index(
    documents: DataFrame,
    batch: str,
    output: str,
    bucketed: bool = False,
    encoder: Encoder = WORD_COUNTS,
) -> None:
    """Chunk and embed a named batch of documents and append it to a vector table. Use --bucketed for fast lookups."""
    indexing.index_documents(documents, output, batch, encoder, bucketed)


@_command
def index_words(documents: DataFrame, batch: str, output: str) -> None:
    """Append a named batch of documents to an inverted index of per-chunk word counts."""
    indexing.index_words(documents, output, batch)


@_command
def search_words(
    index: DataFrame,
    documents: DataFrame,
    questions: DataFrame,
    output: str,
    k: int = 5,
) -> None:
    """Write the k nearest chunks for each question, searching all documents in an inverted index."""
    StoredTable(index.sparkSession, output).replace(
        search_slot_index(questions, index, documents, k=k)
    )


@_command
def index_vectors(
    vectors: DataFrame,
    output: str,
    batch: str = None,
    queries: DataFrame = None,
    k: int = 5,
    dimension: int = WORD_COUNTS.dimension,
) -> None:
    """Index (vec_id, embedding) rows, or append them as a named --batch. Sample --queries enable approximate search."""
    job = indexing.extend_cell_index if batch else indexing.store_cell_index
    job(
        vectors.select("vec_id", "embedding"),
        queries,
        _build_vector_search(k, dimension),
        output,
        batch,
    )


@_command
def search_vectors(
    index: str,
    queries: DataFrame,
    output: str,
    exact: bool = False,
    k: int = 5,
    dimension: int = WORD_COUNTS.dimension,
) -> None:
    """Write the k nearest indexed vectors for each (query_id, embedding) row."""
    spark = queries.sparkSession
    query_df = queries.select("query_id", "embedding")
    hits = indexing.search_cell_index(
        OutputFolder(spark, index), query_df, _build_vector_search(k, dimension), exact
    )
    StoredTable(spark, output).replace(hits)


@_command
def reindex(uploads: DataFrame, output: str, encoder: Encoder = WORD_COUNTS) -> str:
    """Upsert uploads into a vector table, keeping the latest version per path, and print the table's folders."""
    return "\n".join(indexing.upsert_documents(uploads, output, encoder).folders())


@_command
def append_vectors(
    vectors: DataFrame, batch: str, output: str, dimension: int = WORD_COUNTS.dimension
) -> None:
    """Validate a named batch of precomputed vectors and append it to a vector table."""
    indexing.append_vectors(vectors, output, batch, dimension)


@_command
def ask_pdfs(
    folder: str,
    questions: DataFrame,
    model: Callable,
    output: str,
    generate: bool = False,
    extractor: Callable = SimplePdfExtractor,
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> None:
    """Answer questions whose doc_id is a PDF path, using an extractive or (--generate) generative model."""
    answer_fn = _build_answer_fn(model, generate)
    question_answering.answer_from_pdfs(
        folder,
        questions,
        output,
        answer_fn,
        extractor,
        encoder,
        retry_failed=retry_failed,
    )


@_command
def ask_library(
    index: StoredTable,
    questions: DataFrame,
    model: Callable,
    output: str,
    generate: bool = False,
    by_document: bool = False,
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> None:
    """Answer questions from the whole index or --by-document, using an extractive or (--generate) generative model."""
    answer_fn = _build_answer_fn(model, generate)
    question_answering.answer_questions(
        index,
        questions,
        output,
        answer_fn,
        encoder,
        whole_library=not by_document,
        retry_failed=retry_failed,
    )


@_command
def complete(
    prompts: DataFrame,
    key: str,
    column: str,
    model: Callable,
    output: str,
    seed: int = 42,
    retry_failed: bool = False,
) -> None:
    """Sample one completion for every prompt."""
    question_answering.complete_prompts(
        prompts, column, key, output, model, seed, retry_failed=retry_failed
    )


@_command
def explain(
    table: DataFrame,
    key: str,
    conversations: DataFrame,
    model: Callable,
    output: str,
    feedback: bool = False,
    encoder: Encoder = WORD_COUNTS,
    retry_failed: bool = False,
) -> None:
    """Explain computed answers about a table in prose. With --feedback, replies become context for later turns."""
    job = chat.replay_conversations if feedback else chat.explain_answers
    profile_fn = partial(profile_text, table, order_by=[key], hidden=[key])
    job(profile_fn, conversations, output, model, encoder, retry_failed=retry_failed)


def _build_vector_search(k: int, dimension: int) -> Search:
    return Search(k, ["query_id"], ["vec_id"], dimension=dimension)


def _build_answer_fn(model: Callable, generate: bool) -> question_answering.Answering:
    return lambda hits: (
        generation.generate_answers if generate else generation.extract_answers
    )(hits, model)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablelens", description="Profile, clean, model and question your data."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for parameter in inspect.signature(command).parameters.values():
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                metavar, _ = _OPTION_TYPES[parameter.annotation]
                subparser.add_argument(
                    option,
                    metavar=metavar,
                    required=parameter.default is parameter.empty,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    command = COMMANDS[options.pop("job")]
    logging.basicConfig()
    start_session()
    for name, annotation in inspect.get_annotations(command).items():
        if name in options and annotation is not bool:
            _, parse_value = _OPTION_TYPES[annotation]
            options[name] = parse_value(options[name])
    try:
        report = command(**options)
    except InvalidRequest as error:
        parser.exit(2, f"refused: {error}\n")
    print(report or f"stored in {options['output']}")
