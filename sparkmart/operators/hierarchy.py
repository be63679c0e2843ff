"""Resolve root nodes in parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return `node`, `root` and `depth`, given rows with a unique `node` and its `parent`.

    A node is a root if its parent is null, itself or unknown. Root and depth are null for nodes
    in or leading into a cycle.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor,
    doubling the distance covered, so a chain of length d takes about log2(d) iterations. If any
    unresolved nodes can reach a root, the nearest is resolved in the next iteration. Once an
    iteration resolves none, only nodes in or leading into cycles remain.
    """
    known_parents = edges.selectExpr("node AS parent", "true AS known")
    has_parent = expr("known IS NOT NULL AND parent != node")
    pointers = materialize(
        balanced_lookup(edges, known_parents, "parent", "left").select(
            "node",
            when(has_parent, col("parent")).otherwise(col("node")).alias("ancestor"),
            has_parent.cast("long").alias("distance"),
            (~has_parent).alias("finished"),
        )
    )
    prev_num_unresolved = None
    while (num_unresolved := pointers.filter("NOT finished").count()) not in (
        0,
        prev_num_unresolved,
    ):
        prev_num_unresolved = num_unresolved
        pointers = materialize(_jump_pointers(pointers))
    return pointers.selectExpr(
        "node",
        "IF(finished, ancestor, NULL) AS root",
        "CAST(IF(finished, distance, NULL) AS int) AS depth",
    )


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    next_hops = pointers.selectExpr(
        "node AS via", "ancestor", "distance AS further", "finished"
    )
    unresolved_df = pointers.filter("NOT finished").selectExpr(
        "node", "ancestor AS via", "distance"
    )
    updated_df = balanced_lookup(unresolved_df, next_hops, "via").selectExpr(
        "node", "ancestor", "distance + further AS distance", "finished"
    )
    # Without the rebalance, the partition count would grow with every iteration.
    return pointers.filter("finished").unionByName(updated_df).hint("rebalance")
