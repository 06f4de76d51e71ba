"""Column definitions and DuckDB expressions shared by the SQL modules."""

from collections.abc import Iterable

APPLICANT_TYPES = dict(column.split() for column in """
    row_id bigint, applicant_id bigint, branch string, submitted_on string, income double,
    family_size bigint, children bigint, owns_house string, days_birth bigint, days_employed bigint,
    has_mobile bigint, has_phone bigint, has_email boolean, occupation string, company string,
    savings double, debt double, old_score double, bureau_grade string, bureau_limit double,
    approved bigint, risk_grade string, credit_limit double, interest_rate double, note string
    """.split(","))
CONTACT_STRING_COLUMNS = (
    "phone",
    "email",
    "birth_date",
    "company",
    "country",
    "desk_line",
    "backup_email",
)

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
IS_TEST_ROW = "('0x' || md5('42:' || row_id)[1:8])::BIGINT % 100 < 20"

# Summary statistics over a column named v.
SUMMARY_AGGREGATES = """
    favg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
"""


def get_applicant_columns(*data_types: str) -> list[str]:
    return [
        name for name, data_type in APPLICANT_TYPES.items() if data_type in data_types
    ]


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def finite_or_null_sql(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def present(name: str) -> str:
    """Build a SQL expression for an ``applicants`` column that converts NaN to null."""
    return (
        f"CASE WHEN NOT isnan({name}) THEN {name} END"
        if APPLICANT_TYPES[name] == "double"
        else name
    )


def printed(expr: str, data_type: str) -> str:
    if data_type != "double":
        return f"({expr})::VARCHAR"
    return f"""CASE WHEN isinf({expr}) THEN ({expr})::VARCHAR
        WHEN isfinite({expr}) THEN round(({expr})::VARCHAR::DECIMAL(38, 18), 4)::VARCHAR END"""
