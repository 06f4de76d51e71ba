"""DuckDB reference SQL for the retrieval queries, with word-count vectors as ``(slot, weight)`` rows."""


def chunk_documents_sql(documents: str, key: str) -> str:
    """Build SQL that splits the ``text`` column of the ``documents`` query into 1,000-character chunks."""
    return f"""
    SELECT {key}, chunk_no::INT AS chunk_no, substr(text, chunk_no * 1000 + 1, 1000) AS chunk
    FROM (SELECT *, unnest(range((length(text) + 999) // 1000)) AS chunk_no FROM ({documents}))
    """


def _weights(source_sql: str, key: str, text_column: str) -> str:
    return rf"""
    SELECT {key}, slot, (count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY {key})))::FLOAT AS weight
    FROM (
        SELECT {key}, (('0x' || md5(unnest(if(len(words) = 0, [''], words)))[1:8])::BIGINT % 384)::INT AS slot
        FROM (SELECT {key}, regexp_extract_all(lower({text_column}), '[\p{{L}}\p{{N}}]+') AS words FROM ({source_sql}))
    )
    GROUP BY {key}, slot
    """


def ranked(pairs_sql: str, question_key: str, chunk_key: str, top_k: int = 5) -> str:
    """Build SQL that ranks ``(question, chunk)`` pairs by distance and keeps the ``top_k`` nearest per question."""
    texts_sql = "SELECT DISTINCT md5(text) AS text_id, text FROM (SELECT unnest([question, chunk]) AS text FROM pairs)"
    return f"""
    WITH pairs AS MATERIALIZED (SELECT *, md5(question) AS asked, md5(chunk) AS offered FROM ({pairs_sql})),
    weights AS MATERIALIZED (SELECT text_id, slot, weight::DOUBLE AS w FROM ({_weights(texts_sql, "text_id", "text")})),
    lengths AS (SELECT text_id, sum(w * w) AS squared FROM weights GROUP BY 1),
    distances AS (
        SELECT asked, offered,
            abs(round(sum(q.w * (q.w - 2 * coalesce(c.w, 0))) + any_value(lengths.squared), 6)) AS distance
        FROM (SELECT DISTINCT asked, offered FROM pairs)
        JOIN lengths ON lengths.text_id = offered
        JOIN weights q ON q.text_id = asked
        LEFT JOIN weights c ON c.text_id = offered AND c.slot = q.slot
        GROUP BY ALL
    )
    SELECT *, row_number() OVER (PARTITION BY {question_key} ORDER BY distance, {chunk_key})::INT AS hit_rank
    FROM pairs JOIN distances USING (asked, offered) QUALIFY hit_rank <= {top_k}
    """


CHUNK_TEXT = chunk_documents_sql("FROM reports", "doc_id")
EMBED_TEXT = _weights("FROM questions", "question_id", "question")

VECTOR_INDEX_JOB = f"""
SELECT doc_id, chunk_no, chunk, 384 AS dimension, nonzero, peak
FROM ({CHUNK_TEXT}) JOIN (
    SELECT doc_id, chunk_no, count(*)::INT AS nonzero, max(weight) AS peak
    FROM ({_weights(CHUNK_TEXT, "doc_id, chunk_no", "chunk")}) GROUP BY ALL
) USING (doc_id, chunk_no)
"""

VECTOR_INDEX_UPSERT = f"""
SELECT path, chunk_no, doc_id, chunk, nonzero
FROM (FROM reports QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, doc_id DESC) = 1)
JOIN ({VECTOR_INDEX_JOB}) USING (doc_id)
"""

_NON_NULL_QUESTIONS = "FROM questions WHERE question IS NOT NULL"
_REPORT_HITS = ranked(
    f"FROM ({_NON_NULL_QUESTIONS}) JOIN ({CHUNK_TEXT}) USING (doc_id)",
    "question_id",
    "chunk_no",
)
_OPEN_QUESTIONS = (
    f"SELECT question_id, question {_NON_NULL_QUESTIONS} AND doc_id IS NULL"
)
_LIBRARY_HITS = ranked(
    f"FROM ({_OPEN_QUESTIONS}), ({CHUNK_TEXT})", "question_id", "doc_id, chunk_no"
)

RETRIEVE_CHUNKS = f"SELECT question_id, hit_rank, doc_id, chunk_no, distance, chunk FROM ({_REPORT_HITS})"
LIBRARY_SEARCH = f"SELECT question_id, hit_rank, doc_id, chunk_no, distance, chunk FROM ({_LIBRARY_HITS})"

ASSEMBLE_CONTEXT = f"""
SELECT question_id, count(chunk)::INT AS chunks, coalesce(string_agg(chunk, ',' ORDER BY hit_rank), '') AS context
FROM ({_NON_NULL_QUESTIONS} AND doc_id IN (SELECT doc_id FROM reports)) LEFT JOIN ({_REPORT_HITS}) USING (question_id)
GROUP BY question_id
"""

QA_PROMPTS = f"""
SELECT question_id, hit_rank, 'Context: ' || chunk || ' Question: ' || question || ' Answer:' AS prompt
FROM ({_REPORT_HITS})
"""

RETRIEVE_FROM_INDEX = RETRIEVE_CHUNKS
LIBRARY_SEARCH_INDEXED = LIBRARY_SEARCH
