"""Connected components of documents or vectors, computed locally within a task or globally over all edges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.llm.tables import save
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.keys import lookup_join


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """Label each endpoint of the ``(node, other)`` edges with the minimum node of its component as ``component_id``."""
    labels = save(connected_components(edges), "components")
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup_join(labels, component_ids, ["component"], salt_by=["node"]).drop(
        "component"
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` index pair in place. ``roots`` maps each index to the minimum of its component."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
