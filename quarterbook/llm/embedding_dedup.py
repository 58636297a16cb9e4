"""Near-duplicate detection for embeddings: build one HNSW graph per shard, then query every shard with every vector.

Each task receives two shards and queries each with the other's vectors. It first measures its recall against brute
force and increases the beam width until the target is met. It returns a link count and a union-find root per vector,
and never emits the pairs themselves.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    size,
    xxhash64,
)

from quarterbook.llm.batches import to_list_array, to_padded_matrix, lengths_to_offsets
from quarterbook.llm.components import smallest_reachable, union_components
from quarterbook.llm.hnsw import DEGREE, Graph
from quarterbook.llm.tables import save
from quarterbook.llm.vectors import filter_valid_vectors
from quarterbook.operators.keys import lookup_join

# Graph search runs in float32, so it uses a slightly lower threshold. Matches are then verified in float64.
_ROUNDING_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall target and sharding settings for the nearest-neighbour search.

    Each task holds two shards in memory, plus one bit per pair of their vectors. ``min_recall`` is checked per
    search direction, and a pair is missed only if both directions miss it.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.99
    audit_probes: int = 256
    shard_rows: int = 25_000
    min_shards: int = 4


def find_duplicate_groups(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding)`` row.

    ``n_links`` counts the other vectors found with a cosine similarity of at least ``min_cosine``, in double
    precision. ``component_id`` is the smallest id in the connected component, and that vector is the one kept.
    Identical vectors are indexed once.

    Rows with a null id, or with a null, empty, zero or non-finite vector, have no links and are kept. Vectors of
    different dimensions are never linked. Rows that share an id count once and get the same result. Other columns
    are ignored, and an empty input returns no rows.
    """
    vectors = save(
        filter_valid_vectors(embeddings).filter(
            "exists(embedding, value -> value != 0)"
        ),
        "vectors",
    )
    nodes = save(
        vectors.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        ),
        "nodes",
    )
    graphs = save(build_graphs(nodes, config), "graphs")

    replicated = graphs.withColumn(
        "partner", expr("explode(sequence(0, n_shards - 1))")
    )
    shard_pairs = replicated.withColumn(
        "pair", expr("array_join(sort_array(array(shard, partner)), '-')")
    )
    schema = "node bigint, other bigint, n_links bigint"
    links = save(
        shard_pairs.groupBy("width", "pair").applyInArrow(
            lambda table: _link_shard_pair(table, config), schema
        ),
        "links",
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    labels = smallest_reachable(links.select("node", "other").distinct())
    labelled = nodes.join(link_counts.join(labels, "node"), "node", "left")
    duplicates = labelled.filter("copies > 1 OR n_links > 0").selectExpr(
        "embedding",
        "coalesce(n_links, 0) + copies - 1 AS n_links",
        "coalesce(component_id, node) AS component_id",
    )
    duplicates_by_id = lookup_join(
        vectors, save(duplicates, "linked"), ["embedding"], "inner", salt_by=["vec_id"]
    ).drop("embedding")
    return lookup_join(
        embeddings.select(col("vec_id").cast("bigint")), duplicates_by_id, ["vec_id"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
        "component_id IS NULL OR component_id = vec_id AS kept",
    )


def build_graphs(nodes: DataFrame, config: SearchConfig) -> DataFrame:
    """Hash-partition the nodes of each dimension (``width``) into shards and build an HNSW graph per shard.

    ``place`` is a node's index in its graph, and ``links`` holds its adjacency lists.
    """
    nodes = nodes.withColumn("width", size("embedding"))
    n_shards = greatest(
        ceil(count("*") / config.shard_rows), lit(config.min_shards)
    ).cast("int")
    with_shard_count = lookup_join(
        nodes,
        save(nodes.groupBy("width").agg(n_shards.alias("n_shards")), "widths"),
        ["width"],
    )
    sharded = with_shard_count.withColumns(
        {"shard": pmod(F.hash("node"), "n_shards"), "place": xxhash64("node")}
    )
    schema = sharded.withColumn("links", lit(None).cast("array<int>")).schema
    return sharded.groupBy("width", "shard").applyInArrow(_build_graph, schema)


def _build_graph(shard: pa.Table) -> pa.Table:
    """Build one shard's graph. ``links`` concatenates a node's adjacency lists from all its layers, lowest first."""
    shard = shard.sort_by([("place", "ascending"), ("node", "ascending")])
    layers = Graph.build(_l2_normalize(to_padded_matrix(shard["embedding"]))).layers
    node_idx = np.concatenate([np.arange(len(layer)) for layer in layers])
    links = to_list_array(
        np.vstack(layers)[np.argsort(node_idx, kind="stable")].ravel(),
        np.bincount(node_idx) * 2 * DEGREE,
    )
    return (
        shard.drop_columns("place")
        .append_column("place", [np.arange(shard.num_rows)])
        .append_column("links", links)
    )


def _load_graph(shard: pa.Table) -> Graph:
    adjacency = pc.list_flatten(shard["links"]).to_numpy().reshape(-1, 2 * DEGREE)
    layer_counts = pc.list_value_length(shard["links"]).to_numpy() // (2 * DEGREE)
    layers = [
        adjacency[lengths_to_offsets(layer_counts)[:-1][layer_counts > level] + level]
        for level in range(layer_counts.max())
    ]
    return Graph(_l2_normalize(to_padded_matrix(shard["embedding"])), layers)


def _link_shard_pair(shard_pair: pa.Table, config: SearchConfig) -> pa.Table:
    """Return the link count and union-find root of each node matched across two shards, or within a single shard."""
    shard_pair = shard_pair.sort_by([("shard", "ascending"), ("place", "ascending")])
    shard, partner, nodes, copies = (
        shard_pair[name].to_numpy() for name in ("shard", "partner", "node", "copies")
    )
    vectors = to_padded_matrix(shard_pair["embedding"]).astype(np.float64)
    norms = np.linalg.norm(vectors, axis=1)
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    n_left = np.count_nonzero(shard <= partner)
    right_start = np.count_nonzero(shard < partner)
    seen_bitmap = np.zeros((n_left, (len(nodes) - right_start) // 8 + 1), np.uint8)

    def record_new_pairs(left: np.ndarray, right: np.ndarray) -> None:
        byte_idx = (right - right_start) // 8
        bit_mask = (1 << (right - right_start) % 8).astype(np.uint8)
        is_new = seen_bitmap[left, byte_idx] & bit_mask == 0
        np.bitwise_or.at(seen_bitmap, (left, byte_idx), bit_mask)
        left, right = left[is_new], right[is_new]
        is_match = (
            np.einsum("ij,ij->i", vectors[left], vectors[right])
            / (norms[left] * norms[right])
            >= config.min_cosine
        )
        left, right = left[is_match], right[is_match]
        np.add.at(n_links, left, copies[right])
        np.add.at(n_links, right, copies[left])
        union_components(roots, left, right)

    for target_shard in np.intersect1d(shard, partner):
        indexed_rows = np.flatnonzero(shard == target_shard)
        query_rows = np.flatnonzero(partner == target_shard)
        graph = _load_graph(shard_pair.take(indexed_rows))
        queries = _l2_normalize(vectors[query_rows])
        min_similarity = config.min_cosine - _ROUNDING_TOLERANCE
        beam_width = graph.audited_beam(
            _build_recall_probes(graph.vectors, queries, config),
            min_similarity,
            config.min_recall,
        )
        for query, node in graph.within(queries, min_similarity, beam_width):
            query = query_rows[query]
            node = indexed_rows[node]
            record_new_pairs(query[query < node], node[query < node])
            record_new_pairs(node[node < query], query[node < query])
    return pa.table({"node": nodes, "other": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def _build_recall_probes(
    indexed_vectors: np.ndarray, queries: np.ndarray, config: SearchConfig
) -> np.ndarray:
    """Sample real queries and, since few of them have a match, indexed vectors rotated to the cosine threshold."""
    rng = np.random.default_rng(len(indexed_vectors))
    sampled = rng.choice(indexed_vectors, config.audit_probes)
    noise = rng.standard_normal(sampled.shape)
    orthogonal = noise - sampled * np.sum(noise * sampled, axis=1, keepdims=True)
    rotated = config.min_cosine * sampled + np.sqrt(
        1 - config.min_cosine**2
    ) * _l2_normalize(orthogonal)
    return np.vstack([rng.choice(queries, config.audit_probes), _l2_normalize(rotated)])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)
