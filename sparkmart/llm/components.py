"""Connected components by iterative graph contraction.

Each iteration labels every node with the node of lowest random priority among itself and its
neighbours, then merges nodes with the same label. This removes a constant fraction of the nodes
regardless of topology, so even a long chain converges in O(log n) iterations (Łącki, Mirrokni and
Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from sparkmart.operators.skew import balanced_lookup
from sparkmart.session import materialize
from sparkmart.sources.files import Location

# Target partition size. The graph shrinks quickly, so partitions are coalesced every iteration.
EDGES_PER_TASK = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return a component `label` per `node`, given bigint edges (`a`, `b`). Ignores self-loops.

    Two nodes share a label if and only if they are connected. The label is a node in the component.
    """
    scratch_dir = Location.new_scratch_folder(edges.sparkSession).uri
    edges = _materialize_edges(edges, f"{scratch_dir}/0")
    label_history = []
    while edge_count := edges.count():
        edges = edges.coalesce(edge_count // EDGES_PER_TASK + 1)
        labels = materialize(_label_by_min_neighbour(edges, seed=len(label_history)))
        label_history.append((labels, max_nodes := 2 * edge_count))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", labels, max_nodes), "b", labels, max_nodes
        )
        edges = _materialize_edges(
            contracted_edges, f"{scratch_dir}/{len(label_history)}"
        )
    labels, max_nodes = (
        label_history.pop() if label_history else (edges.toDF("node", "label"), 0)
    )
    for previous_labels, previous_max_nodes in reversed(label_history):
        labels = materialize(
            _relabel_nodes(previous_labels, "label", labels, max_nodes)
        )
        max_nodes = previous_max_nodes
    return labels.select("node", "label")


def _materialize_edges(edges: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated edges to Parquet and read them back for accurate size statistics.

    A checkpoint would inherit the size estimate of the upstream joins. Each iteration would cube
    that estimate, until query planning took longer than the iteration itself.
    """
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    canonical_edges.distinct().write.parquet(path)
    return edges.sparkSession.read.schema(canonical_edges.schema).parquet(path)


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    priority_exprs = (
        f"struct(xxhash64({endpoint}, {seed}) AS priority, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(priority_exprs)}) AS lower"
    )
    return endpoints.groupBy("node").agg(
        min_by("lower.node", "lower.priority").alias("label")
    )


def _relabel_nodes(
    df: DataFrame, node_col: str, labels: DataFrame, max_nodes: int
) -> DataFrame:
    labels = labels.selectExpr(f"node AS {node_col}", "label AS new_label")
    joined = balanced_lookup(df, labels, node_col, "left", max_rows=max_nodes)
    return joined.withColumn(node_col, coalesce("new_label", node_col)).drop(
        "new_label"
    )
