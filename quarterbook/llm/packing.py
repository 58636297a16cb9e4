"""Bin-pack document pieces into as few training sequences as possible, without splitting them further.

Pieces of equal length are interchangeable, so Spark computes a length histogram and ``bin_patterns`` plans the whole
corpus from at most ``capacity`` counts. Spark then ranks the pieces within each length and joins them to their slots.
Unlike per-shard packing, this loses no packing efficiency to partitioning.
"""

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from quarterbook.errors import ConstraintError
from quarterbook.llm.bin_patterns import BinPattern, plan_bins
from quarterbook.llm.tables import save

_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
_PIECES_PER_SORT, _LEAST_SALTS = 10**6, 64


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each ``(doc_id, piece, length)`` row a zero-based ``sequence_id`` and an ``offset`` in it, with no gaps.

    Existing columns with these two names are replaced; all others are preserved. Equal-length pieces are placed by
    id, so the result is independent of partitioning. Rows with null or duplicate ids each get their own position, and
    empty input produces no rows. Raises ``ConstraintError`` if a length is null or outside ``[1, capacity]``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    wrapped = save(
        pieces.select(col("length").cast("bigint"), struct("*").alias("row")), "pieces"
    )
    histogram = dict(
        wrapped.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ConstraintError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # Safe to broadcast: each length adds at most a few patterns, so the table size depends only on the capacity.
    slots_pdf = pd.DataFrame(
        _generate_slots(plan_bins(histogram, capacity)),
        columns=_SLOT_SCHEMA.split(", "),
        dtype="int64",
    )
    slots = broadcast(pieces.sparkSession.createDataFrame(slots_pdf, _SLOT_SCHEMA))
    n_salts = max(
        _LEAST_SALTS, math.ceil(max(histogram.values(), default=0) / _PIECES_PER_SORT)
    )
    join_condition = expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assigned = _rank_within_length(wrapped, n_salts).join(slots, join_condition)
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids``, and ``doc_ids`` and ``lengths`` in offset order."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = (
        packed.groupBy("sequence_id").agg(parts).withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def _rank_within_length(pieces: DataFrame, n_salts: int) -> DataFrame:
    """Assign a zero-based rank within each length. Salting avoids skew when most pieces have the same length."""
    salted = pieces.withColumn("salt", pmod(F.hash("row.doc_id", "row.piece"), n_salts))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("ahead"))
    )
    rank_within_salt = row_number().over(
        Window.partitionBy("length", "salt").orderBy("row.doc_id", "row.piece")
    )
    ranked = salted.withColumn("place", rank_within_salt).join(
        salt_offsets, ["length", "salt"]
    )
    return ranked.selectExpr("length", "row", "ahead + place - 1 AS rank")


def _generate_slots(patterns: list[BinPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one slot per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for items, n_bins in patterns:
        offset = 0
        for length, per_bin in sorted(items.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + per_bin * n_bins, first_sequence, per_bin, offset
            next_rank[length] += per_bin * n_bins
            offset += per_bin * length
        first_sequence += n_bins
