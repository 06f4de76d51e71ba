from dataclasses import replace

import numpy as np
import pytest

from tablelens.operators.block_search import Search
from tablelens.operators.joins import BROADCAST_CONFIG_KEY
from tablelens.operators.neighbours import nearest
from tests.compare import assert_same_rows, get_physical_plan, collect_rows
from tests.samples import INF, NAN
from tests.sessions import settings

BASE_SEARCH = Search(k=3, query_key=["query"], item_key=["item"], dimension=3)
SEARCHES = {
    "plain": BASE_SEARCH,
    "cosine": replace(BASE_SEARCH, cosine=True, decimals=9),
    "within": replace(BASE_SEARCH, within=["shelf"]),
    "below": replace(BASE_SEARCH, within=["shelf"], below="limit", decimals=2),
}
EDGE_CASE_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0, None, 0.0],
    [NAN, 0.0, 0.0],
    [INF, 0.0, 0.0],
    [0.0] * 3,
    [2.0**60, 1.0, 0.0],
]


def generate_vector_rows(count, seed):
    """Generate vectors on a coarse grid to force ties. A third are duplicates, and the ``shelf`` key is skewed."""
    rng = np.random.default_rng(seed)
    vectors = (
        EDGE_CASE_VECTORS
        + (rng.integers(-4, 5, (count, 3)) / 4).tolist()
        + [[0.5, 0.25, 1.0]] * (count // 2)
    )
    shelves = rng.choice([1, 1, 1, 1, 2, seed + 3, None], len(vectors)).tolist()
    return list(zip(rng.permutation(len(vectors)).tolist(), shelves, vectors))


def brute_force_search(queries, items, search):
    def is_valid_vector(vector):
        is_complete = (
            vector is not None
            and len(vector) == 3
            and None not in vector
            and np.isfinite(vector).all()
        )
        return is_complete and (any(vector) or not search.cosine)

    def compute_score(a, b):
        norm_product = np.linalg.norm(a) * np.linalg.norm(b)
        score = (
            np.dot(a, b) / norm_product
            if search.cosine
            else np.square(np.subtract(a, b)).sum()
        )
        return (
            score
            if search.decimals is None
            else np.floor(score * 10**search.decimals + 0.5) / 10**search.decimals
        )

    hits = []
    for query_id, shelf, query_vector in (
        row for row in queries if is_valid_vector(row[2])
    ):
        candidates = [
            row
            for row in items
            if is_valid_vector(row[2]) and (not search.below or row[0] < 3 * query_id)
        ]
        if search.within:
            candidates = [
                row for row in candidates if shelf is not None and row[1] == shelf
            ]
        scored = [
            (item_id, compute_score(query_vector, vector))
            for item_id, _, vector in candidates
        ]
        scored.sort(key=lambda hit: (-hit[1] if search.cosine else hit[1], hit[0]))
        hits += [
            (query_id, rank, *hit) for rank, hit in enumerate(scored[: search.k], 1)
        ]
    return hits


@pytest.mark.parametrize("name", SEARCHES)
@pytest.mark.parametrize(
    ("query_count", "item_count", "broadcast_bytes", "operator"),
    [
        (20, 500, 1 << 20, "WindowGroupLimit"),
        (200, 10, 5000, "MapInArrow"),
        (60, 200, -1, "FlatMapCoGroupsInArrow"),
    ],
    ids=["few queries", "few items", "tiles"],
)
def test_all_search_strategies_match_brute_force(
    spark, table, name, query_count, item_count, broadcast_bytes, operator
):
    search = SEARCHES[name]
    queries = generate_vector_rows(query_count, 0)
    items = generate_vector_rows(item_count, 1)
    queries_df = table(
        "query long, shelf long, embedding array<float>", queries
    ).selectExpr("*", "3 * query AS limit")
    items_df = table("item long, shelf long, embedding array<float>", items).select(
        "item", *search.within, "embedding"
    )
    with settings(spark, **{BROADCAST_CONFIG_KEY: str(broadcast_bytes)}):
        hits_df = nearest(queries_df, items_df.coalesce(2), search, block_rows=16)
    assert operator in get_physical_plan(hits_df)
    assert_same_rows(
        collect_rows(hits_df, "query", "hit_rank", "item", search.score),
        brute_force_search(queries, items, search),
    )
