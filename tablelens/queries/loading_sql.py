"""DuckDB reference SQL for the CSV queries."""

from tablelens.queries.cleaning_sql import cleaned
from tablelens.queries.lender import EXPORT_COLUMNS
from tablelens.queries.lender_sql import DECIMAL_PATTERN, SUMMARY_AGGREGATES

_EXPORT_TYPES = dict(column.split() for column in EXPORT_COLUMNS.split(","))
_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^,\r\n]*)'

# One row per record and header field. Record 0 is the header, so its values are null.
_CELLS = rf"""
WITH split AS (
    SELECT file_id, path,
        list_filter(regexp_extract_all(ltrim(content, chr(65279)), '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*'), lambda r: r <> '')
            AS found
    FROM csv_files
), records AS (
    SELECT file_id, path, generate_subscripts(found, 1) - 1 AS record_no,
        list_transform(
            regexp_extract_all(',' || unnest(found), ',({_FIELD_PATTERN})', 1),
            lambda f: if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM split
), texts AS (
    SELECT records.file_id, records.path, records.record_no::BIGINT AS record_no,
        len(records.fields) > len(header.fields) AS overlong, column_no::INT AS column_no,
        header.fields[column_no + 1] AS column_name,
        CASE WHEN records.record_no > 0
            AND records.fields[column_no + 1] NOT IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null')
            THEN records.fields[column_no + 1] END AS text
    FROM records JOIN (
        SELECT file_id, fields, unnest(range(len(fields))) AS column_no FROM records WHERE record_no = 0
    ) AS header USING (file_id)
)
SELECT *,
    regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL AS is_bigint,
    regexp_full_match(text, '{DECIMAL_PATTERN}') AND isfinite(try_cast(text AS DOUBLE)) IS TRUE AS is_double,
    lower(text) IN ('true', 'false') AS is_boolean,
    true AS is_string
FROM texts
"""

_INFERRED_TYPE = """
CASE WHEN count(text) = 0 THEN 'double'
    WHEN count(text) FILTER (is_bigint) = count(text) THEN 'bigint'
    WHEN count(text) FILTER (is_double) = count(text) THEN 'double'
    WHEN count(text) FILTER (is_boolean) = count(text) THEN 'boolean'
    ELSE 'string' END
"""

_TYPE_CHECK_CASES = " ".join(
    f"WHEN '{name}' THEN is_{data_type}" for name, data_type in _EXPORT_TYPES.items()
)
_TYPED_COLUMNS = ", ".join(
    f"try_cast(any_value(text) FILTER (column_name = '{name}') AS {data_type}) AS {name}"
    for name, data_type in _EXPORT_TYPES.items()
)
VALIDATED_RECORDS = f"""
SELECT file_id, path, record_no, {_TYPED_COLUMNS},
    CASE WHEN bool_or(overlong) THEN 'too_many_fields' WHEN bool_or(unfit) THEN 'bad_value' END AS reason,
    arg_min(column_name, column_no) FILTER (unfit AND NOT overlong) AS unfit_column,
    arg_min(text, column_no) FILTER (unfit AND NOT overlong) AS raw_value
FROM (SELECT *, text IS NOT NULL AND NOT CASE column_name {_TYPE_CHECK_CASES} ELSE true END AS unfit FROM ({_CELLS}))
WHERE record_no > 0 GROUP BY file_id, path, record_no
"""

CSV_LOAD_JOB = f"SELECT file_id, {', '.join(_EXPORT_TYPES)} FROM ({VALIDATED_RECORDS}) WHERE reason IS NULL"

CSV_REJECTED_RECORDS = f"""
SELECT file_id, record_no, path, reason, unfit_column AS column_name, raw_value
FROM ({VALIDATED_RECORDS}) WHERE reason IS NOT NULL
"""

CSV_CLEAN_EXPORT = cleaned(
    f"SELECT * EXCLUDE (file_id) FROM ({CSV_LOAD_JOB})",
    [name for name, data_type in _EXPORT_TYPES.items() if data_type == "string"],
)

CSV_INFER_SCHEMA = f"""
SELECT file_id, column_no, column_name, {_INFERRED_TYPE} AS data_type,
    count(text) AS present, count(*) - 1 - count(text) AS missing
FROM ({_CELLS}) WHERE NOT overlong GROUP BY file_id, column_no, column_name
"""

CSV_PROFILE_JOB = f"""
WITH cells AS MATERIALIZED (FROM ({_CELLS}) WHERE NOT overlong),
typed AS (
    SELECT column_name, data_type,
        CASE WHEN data_type IN ('bigint', 'double') THEN try_cast(text AS DOUBLE) END AS v,
        CASE data_type WHEN 'boolean' THEN lower(text) WHEN 'string' THEN text END AS label,
        CASE data_type WHEN 'bigint' THEN try_cast(text AS BIGINT)::VARCHAR WHEN 'double' THEN (v + 0)::VARCHAR
            ELSE label END AS identity
    FROM cells JOIN (SELECT column_name, {_INFERRED_TYPE} AS data_type FROM cells GROUP BY 1) USING (column_name)
), top AS (
    SELECT column_name, label AS top_value, count(*) AS top_count FROM typed WHERE label IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, label) = 1
)
SELECT column_name, data_type, count(identity) AS present,
    (SELECT count(*) FROM cells WHERE record_no > 0 AND column_no = 0) - count(identity) AS missing,
    count(DISTINCT identity) AS distinct_count, data_type = 'string' OR distinct_count < 10 AS categorical,
    {SUMMARY_AGGREGATES}, top_value, top_count
FROM typed LEFT JOIN top USING (column_name) GROUP BY column_name, data_type, top_value, top_count
"""
