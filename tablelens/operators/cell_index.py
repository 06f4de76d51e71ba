"""A nearest-neighbour index: a two-level k-means tree of *branches* and their *cells*, stored as a table.

For n vectors, there are about cbrt(n) branches, cells per branch, and vectors per cell. A vector is compared with all
branches and then only with the cells of the nearest one, so with ten billion vectors, each is compared with about 4,000
of the five million centroids. Every step uses ``nearest``, which only broadcasts inputs measured to be small.

Each node stores a ``radius`` that bounds its vectors. Exact search prunes nodes using the triangle inequality.
Approximate search probes only the nearest nodes, with the number of probes tuned for a target recall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.functions.vectors import vector_validation_error
from tablelens.operators.block_search import RANK_COLUMN, VECTOR_COLUMN, Search
from tablelens.operators.filters import sample_rows
from tablelens.operators.geometry import as_matrix, as_vectors, refine_centers
from tablelens.operators.neighbours import (
    GROUP_SCORE,
    nearest,
    nearest_via_groups,
    select_top_k_hits,
)
from tablelens.sources.buckets import BucketSpec
from tablelens.sources.filesystem import FileSystem
from tablelens.sources.stored import StoredTable
from tablelens.workspace import materialize, run_concurrently, ship_package

# Sample sizes: distinct vectors per centroid for fitting, and queries for tuning the probe counts.
POINTS_PER_CENTER = 16
QUERY_SAMPLE = 256
SETTLING_STEPS = 5
SMALLEST_CELL = 32
# Fall back to exact search if more probes than this would be needed.
MOST_PROBES = 1000
BUCKET_VECTORS = 1 << 15
# At this multiple of its initial size, a tree's cells are four times as large as they would be after a rebuild.
MOST_GROWTH = 8

# Exclusive upper bound of the ``ticket`` column, a hash of the vector used for deterministic sampling.
_TICKETS = 1 << 53


@dataclass(frozen=True)
class ProbeConfig:
    """The number of nearest branches to probe per query, and of nearest cells to probe within them."""

    branches: int
    cells: int

    SCHEMA: ClassVar[str] = "branches int, cells int"


@dataclass(frozen=True)
class CellTree:
    """A vector index. ``nodes`` has ``(branch, cell, embedding, radius)``; branches have a null cell. No node is empty."""

    nodes: DataFrame
    vectors: StoredTable

    @classmethod
    def build(
        cls, items: DataFrame, search: Search, nodes: StoredTable, vectors: StoredTable
    ) -> "CellTree":
        """Build the index by writing all searchable items, bucketed by ``cell``, and then the nodes."""
        if search.cosine or search.within or search.below or search.unlike:
            raise ValueError(
                "the cell tree serves plain Euclidean searches; scale vectors to unit length for cosine"
            )
        ship_package(items.sparkSession)
        item_count, branches, cells = _fit_centroids(items, search.dimension)
        buckets = BucketSpec.for_rows(["cell"], item_count, BUCKET_VECTORS, paged=True)
        assigned = vectors.replace(
            _place(items, branches, cells, search), buckets=buckets
        )
        centroids = cells.unionByName(branches, allowMissingColumns=True).withColumn(
            "radius", F.lit(None)
        )
        return cls(nodes.replace(_expand_radii(centroids, assigned)), vectors)

    def add(
        self, items: DataFrame, search: Search, nodes: StoredTable, batch: str
    ) -> "CellTree":
        """Append a named batch of items to their nearest cells, without reading or rewriting stored vectors.

        The radii are expanded first, so exact search stays correct if this is interrupted at any point.
        """
        ship_package(items.sparkSession)
        assigned = materialize(
            _place(
                items, self._branches.drop("radius"), self._cells.drop("radius"), search
            )
        )
        updated_nodes = nodes.replace(_expand_radii(self.nodes, assigned))
        buckets = BucketSpec.for_rows(
            ["cell"], assigned.count(), BUCKET_VECTORS, paged=True
        )
        self.vectors.append(assigned, batch, buckets=buckets)
        return replace(self, nodes=updated_nodes)

    def items(self) -> DataFrame:
        """Return all stored items without the internal index columns."""
        return self.vectors.read().drop("branch", "cell", "_from_branch", "_from_cell")

    def is_outgrown(self) -> bool:
        """Return whether the index has grown enough to need its centroids refitted. Does not read any data files."""
        fs = FileSystem(self.vectors.spark, self.vectors.path)
        initial_size, *appended_sizes = (
            fs.size(batch.folder) for batch in self.vectors.batches()
        )
        return initial_size + sum(appended_sizes) > MOST_GROWTH * initial_size

    def tune(
        self, queries: DataFrame, search: Search, recall: float = 0.98
    ) -> ProbeConfig | None:
        """Return the fewest probes that reach ``recall`` on a sample of ``queries``, or None if exact search is needed."""
        key_cols = list(search.query_key)
        query_sample = materialize(
            sample_rows(
                queries.select(*key_cols, VECTOR_COLUMN), key_cols, QUERY_SAMPLE
            )
        )
        branch_search, cell_search = _build_node_searches(
            search, ProbeConfig(MOST_PROBES, MOST_PROBES)
        )
        items = self.vectors.read().select(
            *search.item_key, "branch", "cell", VECTOR_COLUMN
        )
        ground_truth, ranked_branches = run_concurrently(
            queries.sparkSession,
            [
                lambda: materialize(
                    nearest(query_sample, items, search).drop(RANK_COLUMN)
                ),
                lambda: nearest(
                    query_sample, self._branches, branch_search, few_items=True
                ),
            ],
        )

        def count_required_probes(
            ranked_nodes: DataFrame, level: str, target_recall: float
        ) -> float:
            joined = ground_truth.join(
                ranked_nodes.select(*key_cols, level, RANK_COLUMN),
                [*key_cols, level],
                "left",
            )
            ranks = sorted(
                rank or math.inf for (rank,) in joined.select(RANK_COLUMN).collect()
            )
            return (
                max(ranks[int(target_recall * len(ranks) - 1e-9)], search.k)
                if ranks
                else math.inf
            )

        # Allow half of the recall loss at the branch level.
        branch_probes = count_required_probes(
            ranked_branches, "branch", (1 + recall) / 2
        )
        if branch_probes == math.inf:
            return None
        branch_hits = _find_nearest_nodes(
            query_sample,
            self._branches.drop("radius"),
            replace(branch_search, k=branch_probes),
        ).drop("distance")
        cell_probes = count_required_probes(
            select_top_k_hits(
                nearest(branch_hits, self._cells, cell_search, few_items=True),
                cell_search,
            ),
            "cell",
            recall,
        )
        return (
            None if cell_probes == math.inf else ProbeConfig(branch_probes, cell_probes)
        )

    def nearest(
        self, queries: DataFrame, search: Search, probes: ProbeConfig | None = None
    ) -> DataFrame:
        """Return the same rows as ``neighbours.nearest``. With ``probes``, hits are approximate but distances are exact."""
        if probes:
            return self._search_cells(
                self._nearest_cells(queries, search, probes), search
            )
        # The largest distance among any k hits is an upper bound on the query's search radius.
        key_cols = list(search.query_key)
        initial_hits = self.nearest(
            queries.select(*key_cols, VECTOR_COLUMN),
            replace(search, decimals=None),
            ProbeConfig(1, 1),
        )
        rounding_margin = 0 if search.decimals is None else 10.0**-search.decimals
        search_radii = materialize(
            initial_hits.groupBy(key_cols).agg(
                F.sqrt(F.max("distance") + rounding_margin).alias("_reach")
            )
        )
        bounded_queries = queries.select(*key_cols, VECTOR_COLUMN).join(
            search_radii.hint("merge"), key_cols
        )
        node_searches = _build_node_searches(search, ProbeConfig(1, 1))
        branch_search, cell_search = (
            replace(node_search, radii=("_reach", "radius"))
            for node_search in node_searches
        )
        # Materialize between the two levels; otherwise each task would run them concurrently in two Python workers.
        branch_hits = materialize(
            _find_nearest_nodes(bounded_queries, self._branches, branch_search).drop(
                "distance", "radius"
            )
        )
        # A query may match nearly every cell, so replicate its vector with a join rather than in task memory.
        candidate_cells = (
            nearest(branch_hits, self._cells, cell_search, few_items=True)
            .select(*key_cols, "cell")
            .distinct()
        )
        return self._search_cells(
            queries.join(candidate_cells.hint("merge"), key_cols), search
        )

    @property
    def _branches(self) -> DataFrame:
        return self.nodes.filter(F.isnull("cell")).drop("cell")

    @property
    def _cells(self) -> DataFrame:
        return self.nodes.filter(F.isnotnull("cell"))

    def _nearest_cells(
        self, queries: DataFrame, search: Search, probes: ProbeConfig
    ) -> DataFrame:
        branch_search, cell_search = _build_node_searches(search, probes)
        query_vectors = queries.select(*search.query_key, VECTOR_COLUMN)
        ranked_cells = nearest_via_groups(
            query_vectors, self._branches, self._cells, branch_search, cell_search
        )
        top_cells = select_top_k_hits(ranked_cells, cell_search).select(
            *search.query_key, "cell"
        )
        return queries.join(top_cells.hint("merge"), list(search.query_key))

    def _search_cells(self, query_cells: DataFrame, search: Search) -> DataFrame:
        query_cells = materialize(query_cells.drop("branch"))
        items = self.vectors.read_for(query_cells).drop(
            "branch", "_from_branch", "_from_cell"
        )
        return select_top_k_hits(
            nearest(query_cells, items, replace(search, within=["cell"])).drop("cell"),
            search,
        )


def _build_node_searches(search: Search, probes: ProbeConfig) -> tuple[Search, Search]:
    """Build the branch and cell search configs. Each probes at least k nodes, so k hits are found if they exist."""
    return (
        Search(
            max(probes.branches, search.k),
            search.query_key,
            ["branch"],
            (),
            search.dimension,
        ),
        Search(
            max(probes.cells, search.k),
            search.query_key,
            ["cell"],
            ["branch"],
            search.dimension,
        ),
    )


def _find_nearest_nodes(rows: DataFrame, nodes: DataFrame, search: Search) -> DataFrame:
    """Run ``nearest`` against the nodes, keeping each row's vector for the next tree level."""
    return nearest(rows, nodes, replace(search, keep_vector=True), few_items=True).drop(
        RANK_COLUMN
    )


def _place(
    items: DataFrame, branches: DataFrame, cells: DataFrame, search: Search
) -> DataFrame:
    """Assign each searchable item to its nearest branch and that branch's nearest cell, with both squared distances."""
    branch_search = Search(1, search.item_key, ["branch"], dimension=search.dimension)
    cell_search = replace(
        branch_search, item_key=["cell"], within=["branch"], keep_vector=True
    )
    assigned = nearest_via_groups(
        items, branches, cells, branch_search, cell_search
    ).drop(RANK_COLUMN)
    return assigned.withColumnsRenamed(
        {GROUP_SCORE: "_from_branch", "distance": "_from_cell"}
    )


def _expand_radii(nodes: DataFrame, assigned: DataFrame) -> DataFrame:
    """Expand node radii to cover the ``assigned`` items. Drop nodes with no existing radius and no assigned items."""
    node_key = F.struct("branch", "cell").alias("node")
    max_distance = F.when(F.isnull("cell"), F.max("_from_branch")).otherwise(
        F.max("_from_cell")
    )
    node_distances = assigned.groupingSets(
        [["branch"], ["branch", "cell"]], "branch", "cell"
    ).agg(max_distance.alias("farthest"))
    return (
        nodes.select(node_key, VECTOR_COLUMN, "radius")
        .join(node_distances.select(node_key, "farthest").hint("merge"), "node", "left")
        .select(
            "node.*",
            VECTOR_COLUMN,
            F.greatest("radius", F.sqrt("farthest")).alias("radius"),
        )
        .filter(F.isnotnull("radius"))
    )


def _fit_centroids(
    items: DataFrame, dimension: int
) -> tuple[int, DataFrame, DataFrame]:
    """Return the number of searchable items, the branch centroids and the cell centroids.

    Vectors are sampled by hash, so duplicates count only once.
    """
    vector_hash = F.pmod(F.xxhash64(VECTOR_COLUMN), F.lit(_TICKETS)).alias("ticket")
    valid_items = items.filter(
        F.isnull(vector_validation_error(F.col(VECTOR_COLUMN), dimension))
    ).select(vector_hash, VECTOR_COLUMN)
    item_count, distinct_count = valid_items.agg(
        F.count("*"), F.approx_count_distinct("ticket")
    ).first()
    branch_count = max(math.ceil(math.cbrt(distinct_count)), 1)

    def sample_by_hash(rows: DataFrame, vectors_per_centroid: float) -> DataFrame:
        return rows.filter(
            F.col("ticket") * float(vectors_per_centroid) < POINTS_PER_CENTER * _TICKETS
        )

    branch_size = distinct_count / branch_count
    sample = materialize(
        sample_by_hash(
            valid_items, min(max(branch_count, SMALLEST_CELL), branch_size)
        ).dropDuplicates(["ticket"])
    )
    branch_sample = sample_by_hash(sample, branch_size).withColumn(
        "tree", F.lit("whole")
    )
    branches = _k_means(branch_sample, ["tree"], "branch", dimension).drop("tree")
    assigned_sample = _find_nearest_nodes(
        sample, branches, Search(1, ["ticket"], ["branch"], dimension=dimension)
    )
    cells = _k_means(assigned_sample, ["branch"], "cell", dimension)
    return (
        item_count,
        branches.join(cells.select("branch").distinct(), "branch", "left_semi"),
        cells,
    )


def _k_means(
    sample: DataFrame, groups: Sequence[str], name: str, dimension: int
) -> DataFrame:
    """Fit one centroid per ``POINTS_PER_CENTER`` points in each group, using its seed point's hash as its ID."""

    def fit_group(points: pa.Table) -> pa.Table:
        points = points.sort_by("ticket")
        matrix = as_matrix(points[VECTOR_COLUMN], dimension)[1]
        centroid_count = math.ceil(len(points) / POINTS_PER_CENTER)
        centroids = as_vectors(
            refine_centers(matrix, matrix[:centroid_count], SETTLING_STEPS)
        )
        return (
            points[:centroid_count]
            .select([*groups, "ticket"])
            .append_column(VECTOR_COLUMN, centroids.cast(points[VECTOR_COLUMN].type))
        )

    points = sample.select(*groups, "ticket", VECTOR_COLUMN)
    fitted = points.groupBy(*groups).applyInArrow(fit_group, points.schema.toNullable())
    return materialize(fitted.withColumnRenamed("ticket", name))
