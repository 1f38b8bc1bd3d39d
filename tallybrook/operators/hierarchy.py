"""Rollups over a location hierarchy of any depth, with support for cycles.

Uses pointer doubling. Each node points to an ancestor and holds the totals of the descendants
that are closer to it than that ancestor is. Each iteration propagates those totals to the
ancestor and doubles the pointer distance. A hierarchy of depth d takes log2(d) iterations over
one row per node, without ever building the transitive closure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.cases import subtotals
from tallybrook.session import materialize


def roll_up_cases(reports: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up location, report and case counts over each known location and its descendants."""
    location_totals = (
        locations.join(subtotals(reports, "location_key"), "location_key", "left")
        .fillna(0, ["n", "total"])
        .withColumn("n_places", F.lit(1).cast("long"))
    )
    return subtree_totals(
        location_totals, "location_key", "parent_key", ["n_places", "n", "total"]
    )


def subtree_totals(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over each node and all its descendants. ``key`` must be unique.

    A node with a null or unknown parent is a root. Every node in a cycle gets the totals of the
    whole cycle and all its descendants, with each node counted once.
    """
    initial = materialize(
        nodes.select(
            F.col(key).alias("node"), F.col(parent).alias("ancestor"), *measures
        )
    )
    totals, n_ancestors = initial, None
    while n_ancestors != 0:
        totals = materialize(_pointer_jump(totals, measures))
        prev_n_ancestors = n_ancestors
        n_ancestors = _distinct_ancestors(totals).count()
        # The set of distinct ancestors shrinks each iteration until only cycle members remain.
        if n_ancestors == prev_n_ancestors:
            totals = _with_cycle_totals(initial, totals, measures)
            break
    return totals.select(F.col("node").alias(key), *measures)


def _distinct_ancestors(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("ancestor").alias("node")).dropna().distinct()


def _join_ancestor(nodes: DataFrame, *columns: Column) -> DataFrame:
    """Join each node to the given columns of its ancestor, dropping nodes that have none.

    Both sides are materialized, so adaptive query execution can split skewed ancestor keys.
    """
    return nodes.join(
        nodes.select(F.col("node").alias("ancestor"), *columns), "ancestor"
    )


def _pointer_jump(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    joined = _join_ancestor(totals, F.col("ancestor").alias("beyond"))
    pointers = joined.select("node", F.col("beyond").alias("ancestor"))
    propagated = totals.select(F.col("ancestor").alias("node"), *measures).dropna(
        subset="node"
    )
    current = totals.select("node", *measures, F.lit(True).alias("listed"))
    # Sums within a cycle grow without bound but are replaced later; try_sum tolerates overflow.
    sums = [F.try_sum(name).alias(name) for name in measures]
    return (
        current.unionByName(propagated, allowMissingColumns=True)
        .unionByName(pointers, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("ancestor").alias("ancestor"), F.max("listed").alias("listed"), *sums
        )
        .filter("listed")
        .drop("listed")
    )


def _with_cycle_totals(
    initial: DataFrame, totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute totals for cycle members. All remaining pointers must target a cycle member."""
    members = _label_cycles(
        initial.join(_distinct_ancestors(totals), "node", "left_semi")
    )
    cycle_totals = (
        totals.select("node", "ancestor")
        .join(members.toDF("ancestor", "cycle"), "ancestor")
        .join(initial.select("node", *measures), "node")
        .groupBy("cycle")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    corrected = members.join(materialize(cycle_totals), "cycle").select(
        "node", *measures
    )
    return (
        totals.join(members, "node", "left_anti")
        .select("node", *measures)
        .union(corrected)
    )


def _label_cycles(members: DataFrame) -> DataFrame:
    """Return ``(node, cycle)`` for cycle members, labelling each cycle by its minimum node key."""
    labels = materialize(
        members.select("node", "ancestor", F.col("node").alias("cycle"))
    )
    while True:
        joined = _join_ancestor(
            labels, F.col("ancestor").alias("beyond"), F.col("cycle").alias("offered")
        )
        labels = materialize(
            joined.select(
                "node",
                F.col("beyond").alias("ancestor"),
                F.least("cycle", "offered").alias("cycle"),
                (F.col("offered") < F.col("cycle")).alias("renamed"),
            )
        )
        if labels.filter("renamed").isEmpty():
            return labels.select("node", "cycle")
