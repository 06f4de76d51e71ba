"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, regexp_extract_all(replace(lower(text), 'ß', 'ss'), '[^[:space:][:punct:]]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM words WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(
        list_transform(range(1, len(words) - width + 2), lambda at_word: words[at_word:at_word + width - 1])
    ) AS shingle
    FROM words JOIN widths ON NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT id AS doc_id, item_id, count(*) / size AS containment
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY id, item_id, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       first(item_id ORDER BY containment DESC, item_id NULLS FIRST) AS item_id,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *,
           nullif(max(page_id) FILTER (payload_bytes >= 1000) OVER (PARTITION BY payload_digest), page_id) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to
FROM originals
"""
