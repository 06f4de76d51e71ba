"""DuckDB reference SQL for the filter and trend queries."""

from tablelens.queries.cleaning_sql import apply_variant_rules_sql
from tablelens.queries.lender_sql import (
    APPLICANT_TYPES,
    DECIMAL_PATTERN,
    SUMMARY_AGGREGATES,
    finite_or_null_sql,
    present,
    union,
)

_POINTS = f"FROM (SELECT * REPLACE ({present('income')} AS income) FROM applicants) SELECT row_id, family_size, income"

SELECT_COLUMNS = (
    "SELECT row_id, income, family_size, days_birth, debt, approved FROM applicants"
)
DROP_ALL_NULL = f"{_POINTS} WHERE family_size IS NOT NULL OR income IS NOT NULL"
FILTER_STRING_EQ = f"{_POINTS} WHERE owns_house = 'Y'"
FILTER_NUMERIC_EQ = f"{_POINTS} WHERE children = 2"
FILTER_STRICT = f"{_POINTS} WHERE {present('savings')} > 20000"
FILTER_INCLUSIVE = f"{_POINTS} WHERE income <= 30000"
TREND_POINTS = f"{_POINTS} WHERE days_birth < -3000"
HEAD_ROWS = "FROM applicants ORDER BY row_id LIMIT 5"

_COLUMN_TYPE_MAP = f"MAP {APPLICANT_TYPES}"
VALID_TRENDS = f"""
FROM analysis_requests
WHERE analysis = 'Trend Analysis' AND {_COLUMN_TYPE_MAP}[x_column] IS NOT NULL AND {_COLUMN_TYPE_MAP}[y_column] IN ('bigint', 'double')
    AND (filter_column IS NULL
        OR {_COLUMN_TYPE_MAP}[filter_column] IS NOT NULL AND filter_op = '='
        OR {_COLUMN_TYPE_MAP}[filter_column] <> 'string' AND filter_op IN ('<', '>', '<=', '>='))
"""

_CELLS = union(f"""
    SELECT row_id, applicant_id, '{name}' AS name, '{data_type}' AS kind,
        ({"NULL" if data_type == "string" else present(name)})::DOUBLE AS number,
        ({name if data_type in ("string", "boolean") else "NULL"})::VARCHAR AS text
    FROM applicants
    """ for name, data_type in APPLICANT_TYPES.items())

_MATCHES = f"""
WITH cells AS MATERIALIZED ({_CELLS})
SELECT request_id, x.row_id, x.applicant_id, filter_column, filter_op,
    CASE WHEN x.kind <> 'boolean' THEN x.number END AS x_number, x.text AS x_text, y.number AS y
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(filter_value, '{DECIMAL_PATTERN}') THEN try_cast(filter_value AS DOUBLE) END AS literal
    FROM ({VALID_TRENDS})
)
JOIN cells x ON x.name = x_column
JOIN cells y ON y.name = y_column AND y.row_id = x.row_id
JOIN cells f ON f.name = coalesce(filter_column, x_column) AND f.row_id = x.row_id
WHERE CASE WHEN filter_column IS NULL THEN x.text IS NOT NULL OR coalesce(x.number, y.number) IS NOT NULL
    WHEN f.kind = 'string' THEN f.text = filter_value
    WHEN literal IS NULL THEN true
    WHEN f.number < literal THEN filter_op IN ('<', '<=')
    WHEN f.number > literal THEN filter_op IN ('>', '>=')
    WHEN f.number = literal THEN filter_op IN ('=', '<=', '>=') END
"""

TREND_JOB = f"SELECT request_id, row_id, x_number, x_text, y FROM ({_MATCHES})"

EQUALITY_FILTER_PREVIEW = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY row_id)::INT AS row_no, row_id,
    applicant_id, count(*) OVER (PARTITION BY request_id) AS matches
FROM ({_MATCHES}) WHERE filter_column IS NOT NULL AND filter_op = '=' QUALIFY row_no <= 10
"""

_INCOMES = f"SELECT occupation, {finite_or_null_sql('income')} AS v FROM applicants WHERE days_birth < -3000"
TREND_BY_CATEGORY = f"""
SELECT * EXCLUDE (std) FROM (
    SELECT occupation, count(*) AS row_count, count(v) AS points, {SUMMARY_AGGREGATES}
    FROM ({apply_variant_rules_sql(_INCOMES, ["occupation"])}) GROUP BY occupation
)
"""

TREND_DENSITY_GRID = """
WITH points AS (
    SELECT days_birth::DOUBLE AS x, income AS y FROM applicants
    WHERE owns_house = 'Y' AND days_birth IS NOT NULL AND isfinite(income)
), placed AS (
    SELECT x, y,
        floor(50 * (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0)) AS x_place,
        floor(50 * (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0)) AS y_place
    FROM points
)
SELECT least(coalesce(x_place, 0), 49)::INT AS x_bin, least(coalesce(y_place, 0), 49)::INT AS y_bin,
    count(*) AS points, avg(x) AS x_mean, avg(y) AS y_mean
FROM placed GROUP BY ALL
"""
