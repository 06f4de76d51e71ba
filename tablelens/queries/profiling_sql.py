"""DuckDB reference SQL for the exact profiling queries."""

from tablelens.queries.lender_sql import (
    APPLICANT_TYPES,
    SUMMARY_AGGREGATES,
    get_applicant_columns,
    finite_or_null_sql,
    present,
    printed,
    union,
)

_NUMERIC_COLUMNS = get_applicant_columns("bigint", "double")

COLUMN_CARDINALITY = union(f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no, '{data_type}' AS data_type,
        count(*) - count({present(name)}) AS missing, count(DISTINCT {present(name)}) AS distinct_count,
        data_type = 'string' OR distinct_count < 10 AS categorical
    FROM applicants
    """ for column_no, (name, data_type) in enumerate(APPLICANT_TYPES.items()))

CATEGORICAL_COLUMNS = f"SELECT column_name, data_type, distinct_count FROM ({COLUMN_CARDINALITY}) WHERE categorical"

_VALUE_COUNTS = union(f"""
    SELECT '{name}' AS column_name, {printed("v", data_type)} AS value_text, count(*) AS row_count,
        min(row_id) AS first_row_id, row_number() OVER (ORDER BY v) AS place
    FROM (SELECT row_id, {present(name)} AS v FROM applicants) GROUP BY v
    """ for name, data_type in APPLICANT_TYPES.items())

CATEGORICAL_VALUES = f"""
SELECT * EXCLUDE (place) FROM ({_VALUE_COUNTS}) SEMI JOIN ({CATEGORICAL_COLUMNS}) USING (column_name)
"""

DESCRIBE_NUMERIC = union(f"""
    SELECT '{name}' AS column_name, count(v) AS present, {SUMMARY_AGGREGATES}
    FROM (SELECT {finite_or_null_sql(name)} AS v FROM applicants)
    """ for name in _NUMERIC_COLUMNS)

DESCRIBE_CATEGORICAL = union(f"""
    SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS present, count(*) AS distinct_count,
        first(v ORDER BY n DESC, v) AS top_value, max(n) AS top_count
    FROM (SELECT {name}::VARCHAR AS v, count(*) AS n FROM applicants WHERE {name} IS NOT NULL GROUP BY 1)
    """ for name in get_applicant_columns("string", "boolean"))

DESCRIBE_BY_BRANCH = union(f"""
    SELECT branch, '{name}' AS column_name, count(v) AS present, {SUMMARY_AGGREGATES}
    FROM (SELECT branch, {finite_or_null_sql(name)} AS v FROM applicants) GROUP BY branch
    """ for name in ("income", "savings", "debt", "credit_limit"))

_MONTHLY_VALUES = union(f"""
    SELECT coalesce(submitted_on[1:7], 'unknown') AS month, '{name}' AS column_name, {finite_or_null_sql(name)} AS v
    FROM applicants
    """ for name in _NUMERIC_COLUMNS)
PROFILE_REFRESH = f"""
WITH cells AS ({_MONTHLY_VALUES})
SELECT batch, column_name, count(v) AS present, count(*) - count(v) AS missing, avg(v) AS mean,
    stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM (SELECT DISTINCT month AS batch FROM cells) JOIN cells ON month <= batch GROUP BY ALL
"""


def _cells(column_types: dict[str, str]) -> str:
    return " || ', ' || ".join(
        f"coalesce({printed(name, data_type)}, 'nan')"
        for name, data_type in column_types.items()
    )


_NUMERIC_STAT_TYPES = {"present": "bigint"} | dict.fromkeys(
    "mean std min_value q25 q50 q75 max_value".split(), "double"
)
_CATEGORICAL_STAT_TYPES = dict.fromkeys(
    ["present", "distinct_count", "top_value", "top_count"], "string"
)

PROFILE_TEXT = f"""
WITH shown AS MATERIALIZED (FROM ({COLUMN_CARDINALITY}) WHERE column_no >= 2),
listed AS (
    SELECT column_no, column_name || ': ' || coalesce(string_agg(value_text, ', ' ORDER BY place), '')
        || if(distinct_count > 50, ' (+' || distinct_count - 50 || ' more)', '') AS entry
    FROM shown LEFT JOIN (FROM ({_VALUE_COUNTS}) WHERE place <= 50) USING (column_name)
    WHERE categorical GROUP BY column_no, column_name, distinct_count
), head AS (
    SELECT row_id, {_cells(dict(list(APPLICANT_TYPES.items())[2:]))} AS entry FROM applicants ORDER BY row_id LIMIT 5
), figures AS (
    SELECT column_name, {_cells(_NUMERIC_STAT_TYPES)} AS items FROM ({DESCRIBE_NUMERIC})
    UNION ALL SELECT column_name, {_cells(_CATEGORICAL_STAT_TYPES)} FROM ({DESCRIBE_CATEGORICAL})
)
SELECT concat(
    'columns: ', (SELECT string_agg(column_name, ', ' ORDER BY column_no) FROM shown), chr(10),
    'values: ', (SELECT string_agg(entry, ' | ' ORDER BY column_no) FROM listed), chr(10),
    'head: ', (SELECT string_agg(entry, ' | ' ORDER BY row_id) FROM head), chr(10),
    'types: ', (SELECT string_agg(data_type, ', ' ORDER BY column_no) FROM shown), chr(10),
    'summary: ', (
        SELECT string_agg(column_name || ': ' || items, ' | ' ORDER BY column_no)
        FROM shown JOIN figures USING (column_name)
    )
) AS text
"""
