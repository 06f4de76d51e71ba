"""DuckDB reference SQL for the chat queries that use no model. Builds the full source text for each question."""

from tablelens.queries.profiling_sql import PROFILE_TEXT
from tablelens.queries.retrieval_sql import chunk_documents_sql, ranked

TURNS = "SELECT DISTINCT conv_id, turn, role, text FROM chat_turns"

_HISTORIES = f"""
SELECT asked.conv_id, asked.turn, asked.text AS question,
    coalesce(string_agg(said.text, '' ORDER BY said.turn), '') AS history
FROM ({TURNS}) asked LEFT JOIN ({TURNS} WHERE role IN ('agent', 'assistant')) said
    ON said.conv_id = asked.conv_id AND said.turn < asked.turn
WHERE asked.role = 'user' GROUP BY ALL
"""

RUNNING_CONTEXT = f"SELECT conv_id, turn, history FROM ({_HISTORIES})"

_RETRIEVAL_SOURCES = f"SELECT *, ({PROFILE_TEXT}) || history AS text FROM ({_HISTORIES}) WHERE question IS NOT NULL"

PROFILE_RETRIEVAL = f"""
SELECT conv_id, turn, hit_rank, chunk_no, distance, chunk
FROM ({ranked(chunk_documents_sql(_RETRIEVAL_SOURCES, "conv_id, turn, question"), "conv_id, turn", "chunk_no")})
"""
