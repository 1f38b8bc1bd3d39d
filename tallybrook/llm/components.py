"""Connected components of an edge list, computed with distributed union-find."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.session import materialize, stored


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node; the root is its component's smallest node.

    ``edges`` holds ``(node, parent)`` with ``parent < node``. Each iteration applies union and
    path halving to all nodes at once: a node's other parents are linked to its smallest parent,
    and the path through that parent is halved. No step collects a node's children, so a giant
    component causes no more skew than many small ones. Iterations are logarithmic in path length.
    """
    while True:
        min_parents = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        grandparents = min_parents.toDF("parent", "grandparent")
        is_min_parent = F.col("parent") == F.col("smallest")
        new_parent = F.coalesce("grandparent", "parent")
        updated_edges = (
            edges.join(min_parents, "node")
            .join(grandparents, "parent", "left")
            .groupBy(
                F.when(is_min_parent, F.col("node"))
                .otherwise(F.col("parent"))
                .alias("node"),
                F.when(is_min_parent, new_parent)
                .otherwise(F.col("smallest"))
                .alias("parent"),
            )
            .agg(
                F.bool_or(~is_min_parent | F.col("grandparent").isNotNull()).alias(
                    "has_moved"
                )
            )
        )
        updated_edges = stored(updated_edges, "union-find")
        edges = updated_edges.drop("has_moved")
        if not updated_edges.agg(F.bool_or("has_moved")).first()[0]:
            return edges.toDF("node", "root")
