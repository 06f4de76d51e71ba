"""Connected components of an edge list, computed with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.joins import with_join_hint, fits_broadcast
from tablelens.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in ``links (left, right)``; a component's root is its smallest node.

    Edges are directed from the larger node to the smaller. Each iteration links a node's other parents to its smallest
    parent, then points the node at that parent's parent (pointer jumping). Path lengths halve until every component is
    a star. Adjacency lists are never collected, and each iteration is materialized, so losing an executor costs at
    most one iteration.
    """
    edges = links.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    edges = materialize(edges.filter(F.col("node") != F.col("parent")))
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        can_broadcast = fits_broadcast(min_parents)
        needs_relink = F.col("parent") != F.col("smallest")
        edges = materialize(
            edges.join(with_join_hint(min_parents, can_broadcast), "node")
            .join(
                with_join_hint(
                    min_parents.toDF("parent", "grandparent"), can_broadcast
                ),
                "parent",
                "left",
            )
            .select(
                F.when(needs_relink, F.col("parent"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.when(needs_relink, F.col("smallest"))
                .otherwise(F.coalesce("grandparent", "parent"))
                .alias("parent"),
                (needs_relink | F.col("grandparent").isNotNull()).alias("moved"),
            )
            .groupBy("node", "parent")
            .agg(F.bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("parent").alias("root"))
