"""Join-based graph algorithms for identifier chains. The iteration count is logarithmic in the chain length."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from quarterbook.operators.keys import lookup_join, with_membership
from quarterbook.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges ``(node, other)`` with a representative node of its ``component``.

    Each iteration merges every node into the lowest-hash node within two hops. The next iteration only
    processes edges between merged nodes, so the work shrinks geometrically (Łącki, Mirrokni and
    Włodarczyk, "Connected components at scale via local contractions", 2018). Self-loops and edges with a
    null endpoint are ignored.
    """
    label_stack = []
    edges = materialize(_symmetrize_edges(edges), "edges")
    while not edges.isEmpty():
        neighbors = edges.selectExpr("*", "explode(array(node, other)) AS component")
        min_hash_node = min_by(
            "component", xxhash64("component", lit(len(label_stack)))
        ).alias("component")
        one_hop_labels = neighbors.groupBy("node").agg(min_hash_node)
        two_hop_labels = materialize(
            _relabel_nodes(neighbors, "component", one_hop_labels)
            .groupBy("node")
            .agg(min_hash_node),
            "merges",
        )
        label_stack.append(two_hop_labels)
        edges_with_origin = edges.withColumn("origin", col("node"))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges_with_origin, "node", two_hop_labels),
            "other",
            two_hop_labels,
        ).drop("origin")
        edges = materialize(
            contracted_edges.filter("node != other").distinct(), "edges"
        )

    if not label_stack:
        return edges.withColumnRenamed("other", "component")
    labels = label_stack.pop()
    while label_stack:
        labels = _relabel_nodes(label_stack.pop(), "component", labels)
    return labels


def resolve_chain_ends(successors: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, one row per node, to the terminal ``target`` and the number of ``hops``.

    Both are null for paths that enter a cycle. Uses pointer jumping: each unresolved path is extended by the
    path of its current target, doubling the distance covered per iteration. A terminating path has nodes at
    every shorter distance from its end, so once an iteration resolves no path, the rest must enter cycles.
    """
    non_terminal_nodes = successors.selectExpr("node AS target")
    first_hops = with_membership(
        successors, non_terminal_nodes, ["target"], "is_open", salt_by=["node"]
    )
    paths = materialize(
        first_hops.selectExpr("node", "target", "1L AS hops", "is_open"), "walks"
    )
    prev_unresolved_count = None
    while (unresolved_count := paths.filter("is_open").count()) not in (
        0,
        prev_unresolved_count,
    ):
        target_paths = paths.selectExpr(
            "node AS target", "struct(target, hops, is_open) AS onward"
        )
        extended_paths = lookup_join(
            paths.filter("is_open"), target_paths, ["target"], salt_by=["node"]
        ).selectExpr(
            "node", "onward.target", "hops + onward.hops AS hops", "onward.is_open"
        )
        paths = materialize(
            paths.filter("NOT is_open").unionByName(extended_paths), "walks"
        )
        prev_unresolved_count = unresolved_count
    return paths.selectExpr(
        "node", "IF(is_open, NULL, target) AS target", "IF(is_open, NULL, hops) AS hops"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = (
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )
    return edges.filter("node != other").selectExpr(both_directions)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unlabeled nodes unchanged.

    Rows must be distinct, otherwise salting cannot spread a high-degree node's rows across tasks.
    """
    joined = lookup_join(
        df,
        labels.selectExpr(f"node AS {column}", "component AS _label"),
        [column],
        salt_by=df.columns,
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
