"""DuckDB reference SQL for the output of the streaming queries once all input is processed."""

from tablelens.queries.chat_sql import TURNS
from tablelens.queries.cleaning_sql import (
    STANDARDIZED_CONTACT_COLUMNS,
    apply_variant_rules_sql,
)
from tablelens.queries.lender_sql import (
    CONTACT_STRING_COLUMNS,
    get_applicant_columns,
    finite_or_null_sql,
    union,
)
from tablelens.queries.loading_sql import VALIDATED_RECORDS
from tablelens.queries.retrieval_sql import RETRIEVE_CHUNKS, VECTOR_INDEX_JOB
from tablelens.queries.trends_sql import TREND_JOB, VALID_TRENDS

STREAM_CSV_LOAD = f"""
SELECT file_id, csv_files.path, count(record_no) - count(reason) AS accepted, count(reason) AS rejected
FROM csv_files LEFT JOIN ({VALIDATED_RECORDS}) USING (file_id) GROUP BY ALL
"""

STREAM_CLEAN_CONTACTS = apply_variant_rules_sql(
    f"SELECT * REPLACE ({STANDARDIZED_CONTACT_COLUMNS}) FROM (SELECT DISTINCT * FROM contacts)",
    CONTACT_STRING_COLUMNS,
)

STREAM_VALUE_COUNTS = union(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS row_count, min(row_id) AS first_row_id
    FROM applicants WHERE {name} IS NOT NULL GROUP BY {name}
    """ for name in get_applicant_columns("string", "boolean"))

STREAM_TREND = f"""
SELECT request_id, count(row_id) AS points, avg(v) AS y_mean, min(v) AS y_min, max(v) AS y_max
FROM ({VALID_TRENDS}) LEFT JOIN (SELECT *, {finite_or_null_sql("y")} AS v FROM ({TREND_JOB})) USING (request_id)
GROUP BY request_id
"""

STREAM_VECTOR_INDEX = f"SELECT * EXCLUDE (dimension) FROM ({VECTOR_INDEX_JOB})"
STREAM_RETRIEVE = (
    f"SELECT * EXCLUDE (chunk) FROM ({RETRIEVE_CHUNKS}) WHERE hit_rank <= 3"
)

STREAM_CHAT_MEMORY = f"""
SELECT conv_id, count(*) AS turns, max(turn) AS last_turn,
    coalesce(string_agg(text, '' ORDER BY turn) FILTER (role IN ('agent', 'assistant')), '') AS memory
FROM ({TURNS}) GROUP BY conv_id
"""
