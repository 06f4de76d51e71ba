"""DuckDB reference SQL for the exact vector queries, using brute-force pairwise comparison."""

_IS_VALID_EMBEDDING = (
    "len(list_filter(embedding, lambda x: isfinite(x))) = 384 AND len(embedding) = 384"
)

_PAIRS = f"""
SELECT query_id, vec_id, q.collection_id, q.collection_id = p.collection_id AS same_collection,
    list_sum(list_transform(list_zip(q.v, p.v), lambda x: (x[1] - x[2]) * (x[1] - x[2]))) AS distance,
    round(list_dot_product(q.v, p.v) / nullif(sqrt(list_dot_product(q.v, q.v) * list_dot_product(p.v, p.v)), 0), 9)
        AS similarity
FROM (SELECT query_id, collection_id, embedding::DOUBLE[] AS v FROM query_vectors WHERE {_IS_VALID_EMBEDDING}) q,
    (SELECT vec_id, collection_id, embedding::DOUBLE[] AS v FROM passage_vectors WHERE {_IS_VALID_EMBEDDING}) p
"""


def _rank(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY query_id ORDER BY {order_by}, vec_id)::INT AS hit_rank"


KNN_L2 = f"SELECT query_id, {_rank('distance')}, vec_id, distance FROM ({_PAIRS}) QUALIFY hit_rank <= 5"

KNN_IN_COLLECTION = f"""
SELECT query_id, {_rank("distance")}, collection_id, vec_id, distance
FROM ({_PAIRS}) WHERE same_collection QUALIFY hit_rank <= 3
"""

KNN_COSINE = f"""
SELECT query_id, {_rank("similarity DESC")}, vec_id, similarity
FROM ({_PAIRS}) WHERE similarity IS NOT NULL QUALIFY hit_rank <= 5
"""

VECTOR_TABLE_APPEND = f"""
SELECT vec_id, collection_id,
    CASE WHEN embedding IS NULL THEN 'no_vector' WHEN len(embedding) <> 384 THEN 'wrong_dimension'
        WHEN {_IS_VALID_EMBEDDING} THEN 'stored' ELSE 'bad_element' END AS status,
    CASE WHEN status = 'stored' THEN list_sum(list_transform(embedding::DOUBLE[], lambda x: x * x)) END
        AS squared_length
FROM passage_vectors
"""

KNN_INDEXED = KNN_L2

KNN_APPENDED = KNN_L2
