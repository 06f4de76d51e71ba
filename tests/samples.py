"""Small handwritten test datasets. All names, contact details, messages and corrupt files are synthetic."""

import math
import zlib
from datetime import datetime
from itertools import cycle, islice

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = math.nan, math.inf


def pdf(*pages, compress=False):
    """Build a PDF from one content stream per page. Page objects are stored in reverse page order."""
    page_refs = " ".join(
        f"{10 + 2 * page_index} 0 R" for page_index in range(len(pages))
    )
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: f"<< /Type /Pages /Kids [{page_refs}] >>".encode(),
    }
    for page_index, content in reversed(list(enumerate(pages))):
        stream, filter_entry = (
            (zlib.compress(content), b"/Filter /FlateDecode ")
            if compress
            else (content, b"")
        )
        objects[10 + 2 * page_index] = (
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (11 + 2 * page_index)
        )
        objects[11 + 2 * page_index] = b"<< /Length %d %s>>\nstream\n%s\nendstream" % (
            len(stream),
            filter_entry,
            stream,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % entry for entry in objects.items())
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def pad_vector(*leading_values, size=384):
    return [*leading_values, *[0.0] * (size - len(leading_values))]


def _cycle_columns(num_rows, **columns):
    """Cycle each column's values to fill ``num_rows`` rows. Lists of different lengths yield varied combinations."""
    return {
        name: list(islice(cycle(values), num_rows)) for name, values in columns.items()
    }


def _rows_to_columns(column_names, rows):
    return dict(zip(column_names.split(), map(list, zip(*rows))))


_TIMESTAMPS = [datetime(2024, month, 1) for month in (1, 11, 7, 7, 4)]

_APPLICANTS = _cycle_columns(
    60,
    applicant_id=[1, 2, None, 2**62, 2**62 + 1, 6, 7, 8, 9, 10, 11],
    branch=["WEB", "WEB", None, "web", ""],
    submitted_on=["2024-01-05", None, "2023-12-31", "junk", "2024-10-10", ""],
    income=[1000.0, NAN, 2500.5, None, INF, -0.0, 0.0, 31000.0, 0.00005, 45000.0, 7.0],
    family_size=[1, 2, None, 6, 0, 3, 4],
    children=list(range(9)),
    owns_house=["Y", "y", "Y", "", None, "Y "],
    days_birth=[-3000, -3001, None, -20000, -9000, -15000, 0, -11000],
    days_employed=list(range(10)),
    has_mobile=[1],
    has_phone=[0, 1, None],
    has_email=[True, None, False, False],
    occupation=[
        "a",
        "b",
        "c",
        None,
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "😀",
        "\N{REPLACEMENT CHARACTER}",
    ],
    company=[f"firm {number}" for number in range(55)],
    savings=[5.0, 900.0, NAN, 30000.0, -INF, 5.0, 70.25],
    debt=[0.0, 10.0, 4000.0, None, 250.0],
    old_score=[None],
    bureau_grade=["A", "U", None],
    bureau_limit=[100.0, NAN, INF, 2.5, None],
    approved=[0, 1, 1, None, 2],
    risk_grade=["A", "B", None, "a", *["A", "B"] * 27, "lonely"],
    credit_limit=[500.0, 800.0, None, 1200.0, NAN, 90.0, 3000.0],
    interest_rate=[None] * 59 + [4.5],
    note=[None, 'said "no",\nthen left', ""],
)

_TYPED_QUESTIONS = _cycle_columns(
    8,
    question_id=range(-3, 5),
    session_id=[1],
    asked_at=_TIMESTAMPS[:1],
    question=[
        "What is the median debt for each branch?",
        None,
        " ",
        "Plot debt against savings.",
        "😀 %s",
        "Quit",
    ],
)
EDGE_CASE_TABLES = {
    "applicants": {"row_id": list(range(194, -4, -3))}
    | {
        name: values + [None if value != value else value for value in values[:6]]
        for name, values in _APPLICANTS.items()
    },
    "contacts": _cycle_columns(
        70,
        applicant_id=[1, 1, 2, 3, 4, 5, 6],
        phone=[
            "555.0100 EXTN. 7",
            None,
            "",
            "５５５-0100, 12",
            "1,2,3",
            "next day",
            "+1 (555) 010-0199",
        ],
        email=[
            "ann AT example.org",
            "cy\N{NO-BREAK SPACE}at\texample",
            "ed@",
            "a@b@c",
            None,
            "a at at b",
            "Di@Example.org",
        ],
        birth_date=[
            "3-4-69",
            "13/04/2021",
            " 20210304 ",
            "2021-02-30",
            "MAY 4, 2021",
            None,
            "2021-3-4T1:2:3Z",
        ],
        company=["a", "b", None, "c", "A"],
        country=["x", "y"],
        desk_line=[None, "123"],
        backup_email=["fay at example.org", None],
        updated_at=[*_TIMESTAMPS[:4], None],
    ),
    "csv_files": _cycle_columns(
        8,
        file_id=range(-1, 7),
        path=[f"../in box/_{number}.csv" for number in range(8)],
        arrived_at=_TIMESTAMPS,
        content=[
            '\N{ZERO WIDTH NO-BREAK SPACE}"note",income,extra\r\n'
            '"a,""b""\r\nc",5,x\r\n\r\n back\\slash ,5.00\r\n"NA",1e3',
            "income,applicant_id,has_email\n1.,+7,TRUE\n.5,9223372036854775808,no\n1e999,1.0,\n 1,2,false\n1,2,true,\n",
            "applicant_id,only_here\n",
            None,
            "",
            "\n\r\n",
            '\n\nphone,birth_date,company,note\n555-0100,3/4/2021,a,#é😀\n555-0100,3/4/2021,a,#é😀\n""\n,,," "\n',
            'note,income\n"\\""",Infinity\n"cr\rinside",-0\n',
        ],
    ),
    "format_rules": _rows_to_columns(
        "column_name format_label",
        [
            ("phone", "phone number format"),
            ("email", "email format"),
            ("birth_date", "date format"),
            ("desk_line", "phone number format"),
            ("backup_email", "email format"),
            ("Country", "date format"),
            ("company", None),
            ("applicant_id", "phone number format"),
        ],
    ),
    "variant_rules": _rows_to_columns(
        "rule_order column_name target variant",
        [
            (-(2**63), "company", "b", "a"),
            (7, "company", "c", "b"),
            (2**63 - 1, "company", "a", "c"),
            (8, "company", "", "A"),
            (1, "occupation", "c", "b"),
            (2, "occupation", "b", "a"),
            (3, "occupation", "b", "b"),
            (4, "country", "z", None),
            (5, "Country", "z", "x"),
            (6, "has_phone", "yes", "1"),
        ],
    ),
    "analysis_requests": _cycle_columns(
        12,
        request_id=range(12),
        session_id=[1, 2],
        analysis=["Trend Analysis"] * 9
        + ["Data Cleaning", "Machine Learning tasks", None],
        x_column=["income", "has_email", "occupation", "row_id"],
        y_column=["savings", "income", "old_score"],
        filter_column=[
            None,
            "income",
            "income",
            "has_email",
            "branch",
            "branch",
            "debt",
            "savings",
            "note",
        ],
        filter_op=["=", ">=", "=", "<", "=", "=", "=", None, ">"],
        filter_value=["1", "1e3", "-0", ".5", "", None, "nan", "1", "a"],
        task=["Regression Model"],
        targets=[["interest_rate"]],
        features=[["has_email"]],
    ),
    "pdf_files": _cycle_columns(
        5,
        doc_id=range(100, 105),
        path=["a.PDF", "b.pdf", "c.pdf.txt", "d.pdf", "é f.pdf"],
        uploaded_at=_TIMESTAMPS,
        content=[
            pdf(b"(red fox) Tj", b""),
            None,
            pdf(b"(skipped) Tj"),
            pdf(b"(cut) Tj")[:-8],
            pdf(),
        ],
    ),
    "reports": _cycle_columns(
        8,
        doc_id=range(1, 9),
        path=["p", "q", "r", "r", "P", "p", "s", "q"],
        uploaded_at=_TIMESTAMPS,
        text=[
            "red fox. " * 700,
            "",
            "😀" * 1001,
            "%s {} <|endoftext|> Fox",
            None,
            " ",
            "x" * 1000,
            "older than the empty one",
        ],
    ),
    "questions": _cycle_columns(
        24,
        question_id=range(24),
        doc_id=[1, 2, 3, None, 4, 99, 100],
        asked_at=_TIMESTAMPS,
        question=["Red fox?", "", None, "%s {}", "fox " * 1200],
    ),
    "chat_turns": _rows_to_columns(
        "conv_id turn role text",
        [
            (1, 0, "user", "income?"),
            (1, 1, "agent", "😀 income " * 260),
            (1, 1, "agent", "😀 income " * 260),
            (1, 2, "assistant", None),
            (1, 2**40, "user", "😀 income"),
            (1, 2**40 + 1, "agent", ""),
            (1, 300, "user", None),
            (1, 301, "assistant", "late"),
            (2, -1, "system", "not remembered"),
            (2, 0, "user", ""),
            (3, 5, "agent", "unasked"),
        ],
    )
    | _cycle_columns(11, sent_at=_TIMESTAMPS[:1]),
    "analyst_questions": _TYPED_QUESTIONS,
    "session_questions": _TYPED_QUESTIONS,
    "passage_vectors": _cycle_columns(
        22,
        vec_id=range(22, 0, -1),
        collection_id=[1, 1, 2],
        added_at=_TIMESTAMPS,
        embedding=[
            *(
                pad_vector(1.0),
                pad_vector(),
                pad_vector(3.0, 4.0),
                pad_vector(-1.0),
                pad_vector(1e18),
            ),
            *(
                None,
                [],
                pad_vector(size=256),
                pad_vector(NAN),
                pad_vector(None),
                pad_vector(-INF),
            ),
        ],
    ),
    "query_vectors": _cycle_columns(
        7,
        query_id=range(7),
        collection_id=[1, 2, None, 9],
        embedding=[
            pad_vector(2.0),
            pad_vector(),
            pad_vector(0.5, 0.5),
            None,
            pad_vector(NAN),
        ],
    ),
}


def write_tables(output_dir, schema_dir, tables):
    """Write ``{table: {column: values}}`` as Parquet, using the schemas of the matching tables in ``schema_dir``."""
    for name, columns in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pydict(columns, schema) if columns else schema.empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
