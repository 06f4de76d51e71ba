"""End-to-end tests that run every CLI command and chain one job's output into the next job."""

import shlex
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablelens import cli
from tablelens.operators.compound import CompoundRequest
from tablelens.plans.compound import create_request_table
from tablelens.sources.tables import open_table
from tests.samples import EDGE_CASE_TABLES, pdf, write_tables

APPLICANTS_ARGS = "--table {data}/applicants.parquet --key row_id"
FORMAT_RULES_ARGS = "--format-rules {data}/format_rules.parquet"
RULES_ARGS = FORMAT_RULES_ARGS + " --variant-rules {data}/variant_rules.parquet"
REQUESTS_ARGS = "--requests {data}/analysis_requests.parquet"
QUESTIONS_ARGS = "--questions {data}/questions.parquet"
ENCODER = "--encoder tablelens.operators.embedding:WORD_COUNTS"
ROUTER_ARGS = "--model tablelens.models.keyword_router:KeywordRouter"
SESSION_QUESTIONS_ARGS = (
    "--questions {data}/session_questions.parquet "
    + ROUTER_ARGS.replace("Router", "Assistant")
)
READER, WRITER, CHAT = (
    f"--model tablelens.models.standins:{name}"
    for name in ("OverlapReader", "EchoLanguageModel", "TemplateChatModel")
)

# Each chain maps its commands, in execution order, to the output table that each must populate.
COMMAND_CHAINS = [
    {
        "load-csv --folder {data} --schema 'n long, phone string'": "records",
        "suggest-rules --table {out}/load-csv/records": "format_rules",
        "clean --table {out}/load-csv/records --format-rules {out}/suggest-rules/format_rules"
        " --variant-rules {out}/suggest-rules/variant_rules": "cleaned",
    },
    {
        f"classify {APPLICANTS_ARGS} --target risk_grade --features children": "predictions",
        f"score {APPLICANTS_ARGS} --model {{out}}/classify/model": "",
    },
    {
        f"index --documents {{data}}/reports.parquet --batch first {ENCODER}": "",
        f"ask-library --index {{out}}/index {QUESTIONS_ARGS} {WRITER} --generate": "answers",
    },
    {
        "index-words --documents {data}/reports.parquet --batch first": "",
        f"search-words --index {{out}}/index-words --documents {{data}}/reports.parquet {QUESTIONS_ARGS}": "",
    },
    {
        "index-vectors --vectors {data}/passage_vectors.parquet --queries {data}/query_vectors.parquet": "index",
        "search-vectors --index {out}/index-vectors --queries {data}/query_vectors.parquet --k 2": "",
    },
    {
        "try-rules --table {data}/applicants.parquet --columns income,debt --ops '>=,<'"
        " --rules {data}/applicants.parquet --limits income,savings --figure mean --of income": "",
    },
    {"profile-csv --folder {data}": "profile"},
    {
        "refresh-distributions --table {data}/applicants.parquet --batch 'January 2024'": ""
    },
    {"correlate --table {data}/applicants.parquet --columns debt,income": ""},
    {
        "sweep --table {data}/applicants.parquet --column debt --op '<' --thresholds {data}/limits"
        " --figure mean --of income": "",
    },
    {
        "answer-requests --table {data}/applicants.parquet --requests {data}/compound": "answers"
    },
    {
        f"clean-csv --folder {{data}} --schema 'n long, phone string' {RULES_ARGS}": "cleaned"
    },
    {"refresh-profile --table {data}/applicants.parquet --batch 2024-01": ""},
    {
        f"trend {APPLICANTS_ARGS} --x branch --y income --column days_birth --op '<' --value -3000": "points"
    },
    {f"trend-requests {APPLICANTS_ARGS} {REQUESTS_ARGS}": "points"},
    {
        f"merge --changes {{data}}/contacts.parquet --key applicant_id --precedence updated_at {FORMAT_RULES_ARGS}": ""
    },
    {
        f"regress {APPLICANTS_ARGS} --targets debt,savings --features children": "predictions"
    },
    {f"cluster {APPLICANTS_ARGS} --columns debt,savings --k 3": "labels"},
    {f"model {APPLICANTS_ARGS} --task 'Cluster Model' --targets debt": "centers"},
    {f"run-models {APPLICANTS_ARGS} {REQUESTS_ARGS}": "results"},
    {f"run-sessions {APPLICANTS_ARGS} {REQUESTS_ARGS} {RULES_ARGS}": "status"},
    {f"route --table {{data}}/applicants.parquet {QUESTIONS_ARGS} {ROUTER_ARGS}": ""},
    {
        f"ask-table --table {{data}}/applicants.parquet {QUESTIONS_ARGS} {ROUTER_ARGS.replace('Router', 'Figures')}": ""
    },
    {f"chat-table {APPLICANTS_ARGS} {SESSION_QUESTIONS_ARGS}": "replies"},
    {
        f"run-questions {APPLICANTS_ARGS} {SESSION_QUESTIONS_ARGS} {RULES_ARGS} --retry-failed": "report"
    },
    {"reindex --uploads {data}/reports.parquet": ""},
    {
        "append-vectors --vectors {data}/passage_vectors.parquet --batch first": "quarantine"
    },
    {f"ask-pdfs --folder {{data}} --questions {{data}}/by_path {READER}": "answers"},
    {
        f"complete --prompts {{data}}/questions.parquet --key question_id --column question {WRITER}": ""
    },
    {
        f"explain {APPLICANTS_ARGS} --conversations {{data}}/chat_turns.parquet {CHAT} --feedback": "replies"
    },
]


@pytest.fixture
def data(table, data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("data")
    # The phone number and the document are synthetic.
    (input_dir / "a.csv").write_text("n,phone\n1,555-0100\n")
    (input_dir / "a.pdf").write_bytes(pdf(b"(Foxes are red.) Tj"))
    table(
        "question_id long, doc_id string, question string", [(1, "a.pdf", "Foxes?")]
    ).write.parquet(f"{input_dir}/by_path")
    thresholds_df = table("threshold long", [(0,), (5000,)])
    thresholds_df.write.parquet(f"{input_dir}/limits")
    create_request_table(
        thresholds_df.sparkSession, {1: CompoundRequest("rows")}
    ).write.parquet(f"{input_dir}/compound")
    return write_tables(input_dir, data_dir, EDGE_CASE_TABLES)


def test_every_command_populates_its_output_table(spark, data, output):
    def run_chain(chain):
        for command, table_name in chain.items():
            job, *options = shlex.split(command.format(data=data, out=output))
            cli.main([job, *options, "--output", f"{output}/{job}"])
            assert not open_table(
                spark, f"{output}/{job}/{table_name}"
            ).isEmpty(), command

    assert {command.split()[0] for chain in COMMAND_CHAINS for command in chain} == set(
        cli.COMMANDS
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_chain, COMMAND_CHAINS))


def test_pipeline_answers_natural_language_questions_from_csv(
    spark, table, tmp_path, output
):
    jobs = ["cook"] * 8 + ["Cook", "pilot"]
    csv_lines = [f"{jobs[i % 10]},{i},{3 * i + 1}" for i in [*range(50), 0]]
    (tmp_path / "people.csv").write_text("\n".join(["job,income,debt", *csv_lines]))
    questions = [
        "Plot debt against income for a cook",
        "Clean up",
        "Plot debt against income for a cook",
    ]
    question_rows = [
        (request_id, 1, text)
        for request_id, text in enumerate([*questions, "Predict debt from income"])
    ]
    table(
        "request_id long, session_id long, question string", question_rows
    ).write.parquet(f"{tmp_path}/asked")

    table_args = f"--table {output}/profile-csv/records"
    for command in (
        f"profile-csv --folder {tmp_path}/people.csv",
        f"suggest-rules {table_args}",
        f"route {table_args} --questions {tmp_path}/asked {ROUTER_ARGS}",
        f"run-sessions {table_args} --key row_key --requests {output}/route"
        f" --format-rules {output}/suggest-rules/format_rules --variant-rules {output}/suggest-rules/variant_rules",
    ):
        cli.main([*command.split(), "--output", f"{output}/{command.split()[0]}"])

    status_rows = (
        open_table(spark, f"{output}/run-sessions/status")
        .orderBy("request_id")
        .collect()
    )
    assert [(row.input_rows, row.output_rows) for row in status_rows[:3]] == [
        (51, 41),
        (51, 50),
        (50, 45),
    ]
    assert (
        open_table(spark, f"{output}/run-sessions/session-1/request-3/report")
        .first()
        .metric
        < 1e-12
    )


def test_invalid_request_exits_with_error_message(spark, data, output, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            shlex.split(
                f"trend {APPLICANTS_ARGS} --x branch --y occupation --output {output}".format(
                    data=data
                )
            )
        )
    assert "is not numeric" in capsys.readouterr().err
