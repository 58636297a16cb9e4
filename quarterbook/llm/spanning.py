"""Connectivity within groups that may be too large for one task and have too many pairs to enumerate.

Each task processes a bounded tile of a group and returns only a spanning forest of its edges. A large group is
first split into blocks, with its leader replicated to each. Members connected to the leader form the core and need
no further comparison with each other, so the cost for a group of near-duplicates is linear in its size. Only the
non-core members are then compared with the whole group, block by block, so no connection is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
)

from quarterbook.llm.components import union_components
from quarterbook.llm.tables import save
from quarterbook.operators.keys import lookup_join

# Takes a tile's payloads and returns a matcher, which maps an index and candidate indices to the candidates that match.
MatcherFactory = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


@dataclass(frozen=True)
class BlockSize:
    """Approximate size limits for a block. A task compares two blocks; the limits never affect the result."""

    members: int = 256
    payload_bytes: int = 2**21

    def needed(self) -> Column:
        """Return an aggregate expression for the number of blocks required, over member rows with ``n_bytes``."""
        return ceil(
            greatest(count("*") / self.members, F.sum("n_bytes") / self.payload_bytes)
        ).cast("int")


def find_spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    matcher_factory: MatcherFactory,
    block_size: BlockSize,
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all matching pairs within the groups.

    ``members`` has ``group``, ``node``, and the group's ``leader`` and ``n_blocks``. ``payloads`` has ``node``,
    ``payload`` and ``n_bytes``.
    """
    hashed_block = array(pmod(F.hash("node", "group"), "n_blocks"))
    blocks = when(expr("node = leader"), expr("sequence(0, n_blocks - 1)")).otherwise(
        hashed_block
    )
    assigned = members.withColumn("block", explode(blocks)).join(payloads, "node")
    tiles = assigned.groupBy(
        "group", "block", expr("IF(n_blocks > 1, leader, NULL) AS leader")
    ).agg(_collect_members())
    edges = save(
        _build_spanning_forests(
            tiles.withColumn("n_first", lit(0)), matcher_factory
        ).distinct(),
        "forests",
    )

    if not edges.filter("NOT in_core").isEmpty():
        large_group_members = (
            edges.filter("in_core IS NOT NULL")
            .select("group", "in_core", "node")
            .distinct()
        )
        edges = edges.unionByName(
            _build_spanning_forests(
                _build_non_core_tiles(large_group_members, payloads, block_size),
                matcher_factory,
            )
        )
    return edges.filter("node != other").select("node", "other").distinct()


def _build_non_core_tiles(
    members: DataFrame, payloads: DataFrame, block_size: BlockSize
) -> DataFrame:
    """Pair each non-core block with itself and with every later block of its group. Core blocks are numbered last."""
    members = save(members.join(payloads, "node"), "large-groups")
    counts_by_side = members.groupBy("group", "in_core").agg(
        block_size.needed().alias("n")
    )
    block_counts = counts_by_side.groupBy("group").agg(
        expr("sum(IF(in_core, 0, n)) AS n_rest"), F.sum("n").alias("n_all")
    )
    with_counts = lookup_join(
        members, block_counts.filter("n_rest > 0"), ["group"], "inner", salt_by=["node"]
    )
    block = expr(
        "IF(in_core, n_rest + pmod(hash(node), n_all - n_rest), pmod(hash(node), n_rest)) AS block"
    )
    blocks = with_counts.groupBy("group", "n_rest", "n_all", block).agg(
        _collect_members()
    )

    left_blocks = blocks.filter("block < n_rest").selectExpr(
        "group",
        "block AS first",
        "explode(sequence(block, n_all - 1)) AS second",
        "members",
    )
    right_blocks = blocks.selectExpr(
        "group",
        "explode(sequence(0, least(block, n_rest - 1))) AS first",
        "block AS second",
        "members AS others",
    )
    return left_blocks.join(
        right_blocks.hint("merge"), ["group", "first", "second"]
    ).selectExpr(
        "group",
        "bigint(NULL) AS leader",
        "IF(first < second, size(members), 0) AS n_first",
        "IF(first < second, concat(members, others), members) AS members",
    )


def _collect_members() -> Column:
    return collect_list(struct("node", "payload")).alias("members")


def _build_spanning_forests(
    tiles: DataFrame, matcher_factory: MatcherFactory
) -> DataFrame:
    """Link each ``node`` to ``other``, the smallest node of its connected component within the tile.

    If ``n_first`` is non-zero, the first ``n_first`` members are compared only with the remaining members. For a
    tile with a ``leader``, the output also has each member's ``group`` and ``in_core`` flag.
    """

    def compute_forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, payloads = batch["members"].flatten().flatten()
            nodes = nodes.to_numpy()
            lengths = batch["members"].value_lengths().to_numpy()
            roots = np.arange(len(nodes))
            tile_shapes = zip(
                lengths.cumsum() - lengths,
                lengths,
                batch["n_first"].to_numpy(),
                strict=True,
            )
            for start, length, n_first in tile_shapes:
                roots[start : start + length] = start + _find_component_roots(
                    matcher_factory(payloads.slice(start, length)), length, n_first
                )

            min_nodes = nodes.copy()
            np.minimum.at(min_nodes, roots, nodes)
            tile_indices = np.repeat(np.arange(batch.num_rows), lengths)
            no_leader = (
                batch["leader"].is_null().to_numpy(zero_copy_only=False)[tile_indices]
            )
            in_core = np.isin(
                roots,
                roots[nodes == batch["leader"].fill_null(0).to_numpy()[tile_indices]],
            )
            columns = {
                "group": pa.array(
                    batch["group"].to_numpy()[tile_indices], mask=no_leader
                ),
                "in_core": pa.array(in_core, mask=no_leader),
                "node": nodes,
                "other": min_nodes[roots],
            }
            yield pa.record_batch(columns).filter(
                ~no_leader | (nodes != min_nodes[roots])
            )

    projected = tiles.select("group", "leader", "n_first", "members")
    return projected.mapInArrow(
        compute_forests, "group bigint, in_core boolean, node bigint, other bigint"
    )


def _find_component_roots(
    matcher: Callable[[int, np.ndarray], np.ndarray], n_members: int, n_first: int
) -> np.ndarray:
    """Return the smallest index in each member's connected component. Already connected pairs are not compared."""
    roots = np.arange(n_members)
    for i in range(n_first or n_members - 1):
        start = n_first or i + 1
        unconnected = start + np.flatnonzero(roots[start:] != roots[i])
        if len(unconnected) and len(matches := matcher(i, unconnected)):
            union_components(roots, np.full(len(matches), i), matches)
    return roots
