"""Per-task nearest-neighbour search: find the top-k items in a block for each query in a block of queries."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tablelens.functions.vectors import DIMENSION
from tablelens.operators.batches import SLICE_BYTES
from tablelens.operators.geometry import as_matrix, row_slices, squared_norms

VECTOR_COLUMN = "embedding"
RANK_COLUMN = "hit_rank"


@dataclass(frozen=True)
class Search:
    """Nearest-neighbour search settings. Queries and items both store their vectors in the ``embedding`` column.

    Attributes:
        k: Maximum number of hits per query.
        query_key: Columns that identify a query.
        item_key: Columns that identify an item. Ties are broken by the lowest key.
        within: Equi-join columns that must match between query and item, such as a collection.
        dimension: Expected vector length. Vectors of another length, or with a null or non-finite element, are skipped.
        cosine: Rank by descending cosine ``similarity``, skipping all-zero vectors, instead of by
            ascending squared Euclidean ``distance``.
        decimals: Round scores to this many decimals before ranking.
        below: A query column. Only items whose first key column is less than its value are considered.
        unlike: A query column. Only items whose first key column differs from its value are considered.
        radii: A query column and an item column. Instead of the top k, return all items whose Euclidean distance
            is within the sum of both, unranked. Rounding may cause false positives, but never false negatives.
        keep_vector: Include the query vector in each hit.
    """

    k: int
    query_key: Sequence[str]
    item_key: Sequence[str]
    within: Sequence[str] = ()
    dimension: int = DIMENSION
    cosine: bool = False
    decimals: int | None = None
    below: str | None = None
    unlike: str | None = None
    radii: tuple[str, str] | None = None
    keep_vector: bool = False

    def __post_init__(self) -> None:
        if self.k < 1 or (self.below and self.unlike):
            raise ValueError(
                "a search needs a k of at least 1, and takes only one of below and unlike"
            )

    @property
    def score(self) -> str:
        return "similarity" if self.cosine else "distance"


class VectorBlock:
    """A block of searchable queries or items: payload columns, vector matrix, and row positions by group key."""

    def __init__(
        self,
        rows: pa.Table,
        search: Search,
        groups: Sequence[str],
        order_by: Sequence[str] = (),
        keep_vector: bool = False,
    ):
        if order_by:
            rows = rows.sort_by([(name, "ascending") for name in order_by])
        positions, self.vectors = as_matrix(rows[VECTOR_COLUMN], search.dimension)
        if search.cosine:
            nonzero = self.vectors.any(axis=1)
            positions = positions[nonzero]
            self.vectors = self.vectors[nonzero]
        self.rows = (
            (rows if keep_vector else rows.drop_columns(VECTOR_COLUMN))
            .take(positions)
            .combine_chunks()
        )
        self.row_bytes = self.rows.nbytes // max(len(positions), 1)

        group_keys = (
            zip(*(self.rows[name].to_pylist() for name in groups))
            if groups
            else [()] * len(positions)
        )
        self.members: dict[tuple, list[int]] = {}
        for position, group_key in enumerate(group_keys):
            if None not in group_key:
                self.members.setdefault(group_key, []).append(position)


class TopKScores:
    """Running top-k scores per query across item blocks, used to prune later hits that score worse."""

    def __init__(self, queries: VectorBlock, search: Search):
        self.costs = np.full((len(queries.rows), search.k), np.inf)
        self.sign = -1 if search.cosine else 1

    def admit(
        self,
        query_positions: np.ndarray,
        query_idx: np.ndarray,
        score: np.ndarray,
        rank: np.ndarray,
    ) -> np.ndarray:
        """Merge one block's hits for ``query_positions`` and return a mask of those in the top k, including ties."""
        prev_costs = self.costs[query_positions]
        cost = self.sign * score
        new_costs = np.full_like(prev_costs, np.inf)
        new_costs[query_idx, rank - 1] = cost
        self.costs[query_positions] = best_costs = np.sort(
            np.hstack([prev_costs, new_costs])
        )[:, : prev_costs.shape[1]]
        return cost <= best_costs[query_idx, -1]


def search_block(
    queries: VectorBlock,
    items: VectorBlock,
    search: Search,
    top_k: TopKScores | None = None,
) -> Iterator[pa.Table]:
    """Yield each query's top hits with query and item columns, score and rank. Items must be sorted by key.

    Each hit copies its query and item columns, so the output is split into one or more tables of about ``SLICE_BYTES``.
    """
    empty = np.empty(0, dtype=np.int64)
    results = [(empty, empty, np.empty(0), empty)]
    for group_key in queries.members.keys() & items.members.keys():
        item_positions = np.array(items.members[group_key])
        if not search.radii:
            item_positions = _drop_excess_duplicates(
                items.vectors, item_positions, search.k + 1
            )
        candidates = _CandidateVectors(items.vectors[item_positions], search)
        all_query_positions = np.array(queries.members[group_key])
        for query_slice in row_slices(len(all_query_positions), len(item_positions)):
            query_positions = all_query_positions[query_slice]
            if search.radii:
                query_radii = queries.rows[search.radii[0]].take(query_positions)
                item_radii = items.rows[search.radii[1]].take(item_positions)
                query_idx, item_idx, score, rank = candidates.within(
                    queries.vectors[query_positions],
                    np.add.outer(query_radii, item_radii),
                )
            else:
                excluded = _exclusion_mask(
                    queries.rows, query_positions, items.rows, item_positions, search
                )
                query_idx, item_idx, score, rank = candidates.best(
                    queries.vectors[query_positions], excluded
                )
            selected = (
                top_k.admit(query_positions, query_idx, score, rank)
                if top_k
                else slice(None)
            )
            results.append(
                (
                    query_positions[query_idx[selected]],
                    item_positions[item_idx[selected]],
                    score[selected],
                    rank[selected],
                )
            )

    query_idx, item_idx, score, rank = map(np.concatenate, zip(*results))
    for hit_slice in row_slices(
        max(len(query_idx), 1), queries.row_bytes + items.row_bytes, SLICE_BYTES
    ):
        columns = {
            name: items.rows[name].take(item_idx[hit_slice])
            for name in items.rows.column_names
        }
        columns |= {
            name: queries.rows[name].take(query_idx[hit_slice])
            for name in queries.rows.column_names
        }
        yield pa.table(
            columns
            | {
                search.score: score[hit_slice],
                RANK_COLUMN: rank[hit_slice].astype(np.int32),
            }
        )


def _exclusion_mask(
    queries: pa.Table,
    query_positions: np.ndarray,
    items: pa.Table,
    item_positions: np.ndarray,
    search: Search,
) -> np.ndarray | None:
    """Return a mask of the query-item pairs excluded by ``below`` or ``unlike``, or None if neither is set."""
    if not (search.below or search.unlike):
        return None
    item_keys = items[search.item_key[0]].take(item_positions).to_numpy()
    query_values = (
        queries[search.below or search.unlike].take(query_positions).to_numpy()[:, None]
    )
    return item_keys >= query_values if search.below else item_keys == query_values


def _drop_excess_duplicates(
    vectors: np.ndarray, positions: np.ndarray, max_copies: int
) -> np.ndarray:
    """Cap duplicate vectors in large groups to keep shortlists small. Duplicates tie, so only the first few can be hits."""
    if len(positions) <= 64 * max_copies:
        return positions
    vector_bytes = pd.Series([vectors[position].tobytes() for position in positions])
    return positions[
        vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy()
        < max_copies
    ]


class _CandidateVectors:
    """The item vectors of one group.

    Matrix multiplication shortlists candidates quickly, but its rounding error depends on the block
    shape. All candidates within the error bound of the k-th best are therefore rescored pairwise.
    """

    def __init__(self, vectors: np.ndarray, search: Search):
        self.vectors, self.search = vectors, search
        self.compared = _l2_normalize(vectors) if search.cosine else vectors
        self.norms = squared_norms(self.compared)
        self.error = 8 * (search.dimension + 1) * np.finfo(np.float64).eps

    def within(
        self, queries: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Like ``best``, but return all pairs within their entry of ``max_distances``, allowing for rounding error."""
        norm_sums = squared_norms(queries)[:, None] + self.norms
        distances = norm_sums - 2 * queries @ self.vectors.T
        query_idx, item_idx = np.nonzero(
            distances - self.error * norm_sums <= max_distances**2 * (1 + self.error)
        )
        return (
            query_idx,
            item_idx,
            distances[query_idx, item_idx],
            np.zeros_like(query_idx),
        )

    def best(
        self, queries: np.ndarray, hidden: np.ndarray | None
    ) -> tuple[np.ndarray, ...]:
        """Return the top-k hits as ``(query_idx, item_idx, score, rank)`` arrays, with one entry per hit."""
        search = self.search
        query_idx, item_idx = self._shortlist(
            _l2_normalize(queries) if search.cosine else queries, hidden
        )
        score = np.empty(len(query_idx))
        for pair_slice in row_slices(len(query_idx), search.dimension):
            score[pair_slice] = pair_scores(
                queries[query_idx[pair_slice]],
                self.vectors[item_idx[pair_slice]],
                search,
            )

        order = np.lexsort((item_idx, -score if search.cosine else score, query_idx))
        rank = np.arange(1, len(query_idx) + 1) - np.searchsorted(query_idx, query_idx)
        selected = order[rank <= search.k]
        return (
            query_idx[selected],
            item_idx[selected],
            score[selected],
            rank[rank <= search.k],
        )

    def _shortlist(
        self, queries: np.ndarray, hidden: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        error = self.error
        rounding_margin = (
            0 if self.search.decimals is None else 2 * 10.0**-self.search.decimals
        )
        kth = min(self.search.k, len(self.vectors)) - 1

        # Upper bounds on the squared distances, omitting the query's squared norm, which doesn't affect the ranking.
        bounds = (-2 * queries) @ self.compared.T
        bounds += self.norms * (1 + error)
        if hidden is not None:
            bounds[hidden] = np.inf
        cutoff = (
            np.partition(bounds, kth, axis=1)[:, kth]
            + 2 * error * squared_norms(queries)
            + rounding_margin
        )
        bounds -= 2 * error * self.norms
        return np.nonzero(
            bounds <= np.minimum(cutoff, np.finfo(np.float64).max)[:, None]
        )


def pair_scores(queries: np.ndarray, items: np.ndarray, search: Search) -> np.ndarray:
    """Compute the final score between each query and the item in the same row."""
    if search.cosine:
        score = (_l2_normalize(queries) * _l2_normalize(items)).sum(axis=1)
    else:
        score = np.square(queries - items).sum(axis=1)
    if search.decimals is None:
        return score
    return (
        np.trunc(score * 10**search.decimals + np.copysign(0.5, score))
        / 10**search.decimals
        + 0.0
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))
