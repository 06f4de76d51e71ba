"""Generate candidate pairs for a signature similarity join using an inverted index and prefix filtering.

A *token* is a signature coordinate paired with its value, and its *posting list* holds the nodes whose signature
contains it. With tokens globally ordered by ascending frequency, two signatures that share ``matches`` tokens share at
least ``hits`` among the first ``len(signature) - matches + hits`` of each (Wang, Li and Feng, 2012). Only these
*prefixes* are indexed and merged, so the long posting lists of common phrases are never read.

Individual pairs are never shuffled. Candidates are emitted as bounded-size *tiles* ``(tile, node, asks, offered)``.
Within a tile, each probe node (``asks``) is to be compared with the candidate nodes (``offered``).
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tablelens.operators.joins import with_join_hint
from tablelens.operators.ordering import top_n_per_group
from tablelens.workspace import materialize, ship_package

# Nodes in posting lists longer than ``CROWDED_LIST`` are first compared with list leaders, up to ``LEADERS`` per node.
CROWDED_LIST = 32
LEADERS = 2
# Posting lists are split into pieces of about this many nodes.
PIECE_NODES = 512
# Approximate number of nodes on each side of a tile. Reduced when shingle sets are larger than ``USUAL_SHINGLES``.
TILE_NODES = 512
USUAL_SHINGLES = 4096

_MEMBERS = pa.schema(
    {"tile": pa.int64(), "node": pa.int64(), "asks": pa.bool_(), "offered": pa.bool_()}
)


def prefix_postings(signatures: DataFrame, matches: int, hits: int) -> DataFrame:
    """Build ``(node, token, length, centrality, n_shingles)`` prefix postings from ``(node, n_shingles, tokens)``.

    ``length`` is the token's frequency across all signatures. Tokens unique to one node count towards its prefix
    length but aren't indexed. ``centrality`` is higher for nodes with more frequent tokens.
    """
    postings = signatures.select("node", F.explode("tokens").alias("token"))
    token_counts = (
        postings.groupBy("token")
        .agg(F.count("*").alias("length"))
        .where(F.col("length") > 1)
    )
    # A node's tokens are spread across partitions, so map-side aggregation would only add overhead.
    rarest_first = Window.partitionBy("node").orderBy("length", "token")
    full_window = rarest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(token_counts.hint("merge"), "token").select(
        *("node", "length", "token"),
        F.row_number().over(rarest_first).alias("place"),
        F.count("*").over(full_window).alias("shared"),
        F.sum(F.log("length")).over(full_window).alias("centrality"),
    )
    prefixes = ranked.where(
        (F.col("shared") >= matches)
        & (F.col("place") <= F.col("shared") - matches + hits)
    )
    with_sizes = prefixes.join(
        signatures.select("node", "n_shingles").hint("merge"), "node"
    )
    return materialize(
        with_sizes.select("node", "length", "token", "centrality", "n_shingles")
    )


def leader_tiles(
    postings: DataFrame, hits: int, crowded: int, tile_nodes: int
) -> DataFrame:
    """Build tiles that pair each node with a few likely matches, to connect large near-duplicate groups cheaply.

    The leader of a posting list longer than ``crowded`` is its node with the highest centrality. A leader is a
    candidate for a node if it leads at least ``hits`` of that node's lists.
    """
    hot_postings = postings.where(F.col("length") > crowded)
    leaders = materialize(
        hot_postings.groupBy("token").agg(
            F.max(F.struct("centrality", "node")).alias("leader")
        )
    )
    leader_counts = (
        hot_postings.join(with_join_hint(leaders), "token")
        .groupBy("node", "n_shingles", "leader")
        .count()
    )
    candidates = leader_counts.where(
        (F.col("count") >= hits) & (F.col("leader.node") != F.col("node"))
    )
    top_leaders = top_n_per_group(
        candidates, ["node"], [F.desc("leader")], LEADERS, "choice"
    )
    probes = _assign_blocks(
        top_leaders.withColumn("home", F.col("leader.node")), tile_nodes
    )
    probe_rows = probes.selectExpr(
        "block AS tile", "node", "true AS asks", "false AS offered"
    )
    return probe_rows.union(
        probes.selectExpr("block", "home", "false", "true").distinct()
    )


def candidate_pair_tiles(
    postings: DataFrame, hits: int, piece_nodes: int, tile_nodes: int, percent: int = 0
) -> DataFrame:
    """Build tiles covering every pair of nodes that share ``hits`` tokens and differ in ``group (order, root)``.

    A pair may be pruned if the smaller shingle set is less than ``percent`` percent of the size of the larger.

    A node only probes for nodes in lower groups, so it skips posting lists in which its own group is the lowest. Nodes
    are blocked by ``home``, the most frequent lowest group among their lists, and each block fetches a list only once.
    Long lists are hash-partitioned by node, and a block merges one such ``slice`` of all its lists at a time.
    """

    def num_pieces(length: Column) -> Column:
        """Return the piece count as a power of two, so each slice falls within one piece of any shorter list."""
        return F.pow(
            2.0, F.greatest(F.ceil(F.log2(length / piece_nodes)), F.lit(0))
        ).cast("long")

    def explode_slices(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )

    def is_in_slice(member: Column) -> Column:
        return F.pmod(F.xxhash64(member["node"]), F.col("slices")) == F.col("slice")

    ship_package(postings.sparkSession)
    active_postings = materialize(
        _filter_multi_group_postings(postings, piece_nodes, percent).withColumn(
            "pieces", num_pieces(F.col("length"))
        )
    )
    pieces = active_postings.groupBy(
        "token", F.pmod(F.xxhash64("node"), "pieces").alias("piece")
    ).agg(
        F.sort_array(
            F.collect_list(F.struct("node", "group.order", "group.root"))
        ).alias("members")
    )
    probes = (
        active_postings.where(F.col("group") > F.col("lowest"))
        .groupBy("node", "group", "n_shingles")
        .agg(
            F.mode("lowest.root", True).alias("home"),
            F.collect_list(F.struct("token", "pieces")).alias("lists"),
        )
        .where(F.size("lists") >= hits)
    )
    num_slices = F.max(F.array_max("lists.pieces")).over(Window.partitionBy("block"))
    probes = materialize(
        _assign_blocks(probes, tile_nodes).withColumn("slices", num_slices)
    )
    merge_keys = ("block", "slice")
    posting_lists = (
        explode_slices(probes.select("block", "slices", F.inline("lists")).distinct())
        .withColumn("piece", F.col("slice") % F.col("pieces"))
        .join(pieces.hint("merge"), ["token", "piece"])
        .select(
            F.xxhash64(*merge_keys).alias("merge"),
            "token",
            F.filter("members", is_in_slice).alias("members"),
        )
    )
    probe_rows = explode_slices(probes).select(
        F.xxhash64(*merge_keys).alias("merge"),
        "node",
        "group.*",
        "n_shingles",
        "lists.token",
    )
    cogrouped = probe_rows.groupBy("merge").cogroup(posting_lists.groupBy("merge"))
    return cogrouped.applyInArrow(
        partial(_merge_block, hits, tile_nodes), from_arrow_schema(_MEMBERS)
    )


def skip_merge(lists: Sequence[np.ndarray], hits: int) -> np.ndarray:
    """Return the nodes that occur in at least ``hits`` of the sorted lists (Li, Lu and Lu, 2008).

    Any such node must appear outside the ``hits - 1`` longest lists, so only the shorter lists are merged. The longest
    lists are probed by binary search, and only for nodes that can still reach the threshold.
    """
    by_length = sorted(filter(len, lists), key=len)
    num_short = len(by_length) - hits + 1
    if num_short < 1:
        return np.empty(0, np.int64)
    nodes, counts = np.unique(np.concatenate(by_length[:num_short]), return_counts=True)
    for min_count, members in enumerate(by_length[num_short:], start=2):
        counts += members.take(members.searchsorted(nodes), mode="clip") == nodes
        nodes = nodes[counts >= min_count]
        counts = counts[counts >= min_count]
    return nodes


def _filter_multi_group_postings(
    postings: DataFrame, piece_nodes: int, percent: int
) -> DataFrame:
    """Keep the postings whose list spans multiple groups, and add each list's ``lowest`` group.

    As the corpus grows, more short lists consist of texts that share a rare shingle by chance. Short lists are
    therefore sorted by set size, and nodes with no neighbour close enough in size to match are dropped. Long lists are
    only aggregated, so no task has to hold one in memory.
    """
    size = F.col("n_shingles")
    is_short = F.col("length") <= piece_nodes
    token_window = Window.partitionBy("token")
    prev_size, next_size = (
        offset_fn(size).over(token_window.orderBy(size))
        for offset_fn in (F.lag, F.lead)
    )
    short_postings = (
        postings.where(is_short)
        .withColumn(
            "has_peer",
            (100 * prev_size >= percent * size) | (100 * size >= percent * next_size),
        )
        .where("has_peer")
        .withColumns(
            {
                "lowest": F.min("group").over(token_window),
                "highest": F.max("group").over(token_window),
            }
        )
        .where(F.col("lowest") < F.col("highest"))
        .drop("has_peer", "highest")
    )
    long_postings = postings.where(~is_short)
    group_bounds = long_postings.groupBy("token").agg(
        F.min("group").alias("lowest"), F.max("group").alias("highest")
    )
    multi_group_tokens = materialize(
        group_bounds.where(F.col("lowest") < F.col("highest")).drop("highest")
    )
    return short_postings.unionByName(
        long_postings.join(with_join_hint(multi_group_tokens), "token")
    )


def _assign_blocks(askers: DataFrame, tile_nodes: int) -> DataFrame:
    """Hash-partition the probe nodes of each ``home`` into blocks of about ``tile_nodes``, weighted by set size."""
    askers = materialize(askers)
    weight = F.greatest(F.col("n_shingles") / USUAL_SHINGLES, F.lit(1))
    block_counts = (
        askers.groupBy("home")
        .agg(F.ceil(F.sum(weight) / tile_nodes).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "blocks"))
    return askers.join(with_join_hint(block_counts), "home", "left").withColumn(
        "block", block
    )


def _merge_block(
    hits: int, tile_nodes: int, askers: pa.Table, lists: pa.Table
) -> pa.Table:
    """Merge each probe node's posting lists and split the union of the resulting candidates into tiles."""
    if not len(lists):
        return _MEMBERS.empty_table()
    members = lists["members"].combine_chunks()
    member_nodes, orders, roots = (
        field.to_numpy() for field in members.flatten().flatten()
    )
    nodes, first_indices, node_indices = np.unique(
        member_nodes, return_index=True, return_inverse=True
    )
    by_token = dict(
        zip(
            lists["token"].to_pylist(),
            np.split(node_indices, np.cumsum(members.value_lengths())),
        )
    )

    candidates = {}
    is_candidate = np.zeros(len(nodes), bool)
    for probe in askers.to_pylist():
        matched = skip_merge(
            [by_token[token] for token in probe["token"] if token in by_token], hits
        )
        order = orders[first_indices[matched]]
        root = roots[first_indices[matched]]
        candidates[probe["node"]] = matched[
            np.where(
                order == probe["order"], root < probe["root"], order < probe["order"]
            )
        ]
        is_candidate[candidates[probe["node"]]] = True

    capacity = max(
        tile_nodes
        * USUAL_SHINGLES
        // max(*askers["n_shingles"].to_pylist(), USUAL_SHINGLES),
        1,
    )
    tiles = (np.cumsum(is_candidate) - 1) // capacity ^ askers["merge"][0].as_py()
    probe_side = {
        (tile, node)
        for node, matched in candidates.items()
        for tile in np.unique(tiles[matched]).tolist()
    }
    candidate_side = set(
        zip(tiles[is_candidate].tolist(), nodes[is_candidate].tolist())
    )
    rows = [
        (*member, member in probe_side, member in candidate_side)
        for member in probe_side | candidate_side
    ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_MEMBERS)))
