"""Detect near-duplicate documents with a multi-index Hamming join on b-bit MinHash signatures.

1. Collapse documents with identical shingle sets into one node.
2. Bucket nodes by shared key. By the pigeonhole principle, every pair within the Hamming radius shares a key.
3. Connect pairs within the radius into candidate groups.
4. Fetch texts for the candidate groups only, and verify those pairs against their full shingle sets.

No step materializes all pairs in a group; see ``spanning``.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, max_by, struct
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.llm.batches import lengths_to_offsets, split_batches_by_text_size
from quarterbook.llm.buckets import repartition_for_fan_out, join_bucket_members
from quarterbook.llm.components import smallest_reachable
from quarterbook.llm.minhash import MinHashConfig, compute_shingle_sets
from quarterbook.llm.spanning import BlockSize, find_spanning_links
from quarterbook.llm.tables import save
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.keys import lookup_join

_SKETCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "digest": pa.binary(),
        "signature": pa.binary(),
    }
)


def find_groups(
    docs: DataFrame,
    scheme: MinHashConfig = MinHashConfig(),
    size: BlockSize = BlockSize(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row of ``docs``.

    Documents are linked if their shingle sets meet the Jaccard similarity threshold in ``scheme``. ``component_id``
    is the smallest id in the connected component. That document is the one kept, so there are no ties.

    Rows with null or blank text, or a null id, are never linked and always kept. Long texts are not truncated.
    Duplicate rows get the same result, and an id with multiple texts can be linked through any of them. Only
    ``doc_id`` and ``text`` are read, and empty input produces no rows.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    sketches = save(
        texts.mapInArrow(
            partial(_compute_sketches, scheme), from_arrow_schema(_SKETCH_SCHEMA)
        ),
        "signatures",
    )
    by_shingle_set = sketches.where("digest IS NOT NULL").groupBy("digest", "signature")
    nodes = save(
        by_shingle_set.agg(F.min("doc_id").alias("node"), count("*").alias("n_docs")),
        "shingle-sets",
    )

    buckets = _find_shared_buckets(nodes, scheme, size)
    signatures = nodes.selectExpr(
        "node", "signature AS payload", "length(signature) AS n_bytes"
    )
    groups = connected_components(
        find_spanning_links(
            buckets, signatures, partial(_make_signature_matcher, scheme), size
        )
    )
    labels = smallest_reachable(
        _verify_candidate_links(
            _enrich_candidates(groups, buckets, nodes, texts), scheme, size
        )
    )

    duplicate_nodes = nodes.join(labels, "node", "left").where(
        "n_docs > 1 OR component_id IS NOT NULL"
    )
    component_lookup = save(
        duplicate_nodes.selectExpr(
            "digest", "coalesce(component_id, node) AS component_id"
        ),
        "set-groups",
    )
    return lookup_join(
        sketches.drop("signature"), component_lookup, ["digest"], salt_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "component_id IS NULL OR component_id = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_groups` marks as ``kept``, preserving all columns."""
    duplicate_ids = save(
        find_groups(docs, scheme).where("NOT kept").select("doc_id"), "near-duplicates"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(
    scheme: MinHashConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_text_size(batches):
        shingle_sets = compute_shingle_sets(batch["text"], scheme.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        digests = pa.array(
            [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets],
            pa.binary(),
            mask=is_excluded,
        )
        signatures = [scheme.signature(shingles).tobytes() for shingles in shingle_sets]
        yield pa.record_batch(
            [batch["doc_id"], sizes, digests, signatures], schema=_SKETCH_SCHEMA
        )


def _find_shared_buckets(
    nodes: DataFrame, scheme: MinHashConfig, size: BlockSize
) -> DataFrame:
    """Return the members of every bucket whose key is shared by more than one node."""

    def explode_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = scheme.keys(scheme.unpack(batch["signature"]))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "node": np.repeat(batch["node"].to_numpy(), keys.shape[1]),
                }
            )

    keys = repartition_for_fan_out(nodes.select("node", "signature")).mapInArrow(
        explode_keys, "key bigint, node bigint"
    )
    shared_keys = (
        keys.groupBy("key")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .where("n > 1")
    )
    members = join_bucket_members(keys, shared_keys).withColumnRenamed("key", "group")
    return members.withColumn("n_blocks", ceil(col("n") / size.members).cast("int"))


def _enrich_candidates(
    groups: DataFrame, buckets: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join each candidate to its signature, text and centrality (``central``, the total size of its buckets)."""
    centrality = buckets.groupBy("node").agg(F.sum("n").alias("central"))
    candidates = groups.join(centrality, "node").join(
        nodes.select("node", "signature"), "node"
    )
    enriched = candidates.join(
        texts.withColumnRenamed("doc_id", "node"), "node"
    ).distinct()
    columns = [
        "node",
        "central",
        "struct(signature, text) AS payload",
        "octet_length(text) AS n_bytes",
    ]
    return save(enriched.selectExpr("component AS group", *columns), "candidates")


def _verify_candidate_links(
    candidates: DataFrame, scheme: MinHashConfig, size: BlockSize
) -> DataFrame:
    leaders = candidates.groupBy("group").agg(
        max_by("node", struct("central", "node")).alias("leader"),
        size.needed().alias("n_blocks"),
    )
    members = lookup_join(
        candidates.select("group", "node"), leaders, ["group"], salt_by=["node"]
    )
    payloads = candidates.select("node", "payload", "n_bytes")
    return find_spanning_links(
        members, payloads, partial(_make_jaccard_matcher, scheme), size
    )


def _make_signature_matcher(
    scheme: MinHashConfig, signatures: pa.Array
) -> Callable[[int, np.ndarray], np.ndarray]:
    return partial(scheme.within_radius, scheme.unpack(signatures))


def _make_jaccard_matcher(
    scheme: MinHashConfig, payloads: pa.StructArray
) -> Callable[[int, np.ndarray], np.ndarray]:
    signatures, texts = payloads.flatten()
    match_signatures, shingle_sets = _make_signature_matcher(
        scheme, signatures
    ), compute_shingle_sets(texts, scheme.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    shingle_sets = np.split(shingle_ids, lengths_to_offsets(sizes)[1:-1])

    def filter_by_jaccard(query: int, candidates: np.ndarray) -> np.ndarray:
        min_size = np.minimum(sizes[candidates], sizes[query])
        max_size = np.maximum(sizes[candidates], sizes[query])
        candidates = match_signatures(
            query,
            candidates[
                (min_size > 0) & (100 * min_size >= scheme.min_percent * max_size)
            ],
        )
        if not len(candidates):
            return candidates
        in_query = np.zeros(len(vocabulary), bool)
        in_query[shingle_sets[query]] = True
        hits = in_query[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        overlap = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            100 * overlap
            >= scheme.min_percent * (sizes[query] + sizes[candidates] - overlap)
        ]

    return filter_by_jaccard
