"""Exact nearest-neighbour join for texts within an edit distance of two, implemented with equi-joins.

Each reference text is split into six segments. Two edits affect at most two segments, so with those masked
it equals the probe masked at the same positions, allowing each masked segment to differ in length by one
character. The unmasked remainder is hashed into a *signature*, which serves as the blocking key for the join.

Names that are mostly boilerplate share signatures and produce oversized blocks. In those blocks the two
masked segments are halved and only two of the halves stay masked, repeating until the block is small enough
or the segments are single characters. No candidate is dropped, and all are verified by Levenshtein distance.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, levenshtein, struct

from quarterbook.frames import union_all
from quarterbook.operators.keys import lookup_join
from quarterbook.scratch import broadcast_if_small, materialize

MAX_DISTANCE = 2
MAX_BLOCK_PAIRS = 256

_NUM_SEGMENTS = 6


def find_nearest_texts(
    probes: DataFrame, references: DataFrame, max_block_pairs: int = MAX_BLOCK_PAIRS
) -> DataFrame:
    """For each probe ``text``, return the ``label`` of the nearest reference text and its Levenshtein ``distance``.

    Ties are broken by the smallest label, and probes with no match within two edits are omitted. A block is
    split further if it would produce more than ``max_block_pairs`` candidate pairs; this affects performance only.
    """
    texts = materialize(
        references.selectExpr("text", "label", "false AS is_probe")
        .union(probes.selectExpr("text", "NULL", "true"))
        .groupBy("text")
        .agg(F.min("label").alias("label"), bool_or("is_probe").alias("is_probe")),
        "texts",
    )
    exact_matches = texts.filter("is_probe AND label IS NOT NULL").selectExpr(
        "text", "label", "0 AS distance"
    )

    num_segments = _NUM_SEGMENTS
    levels = [
        _filter_shared_signatures(_generate_masks(texts), num_segments, max_block_pairs)
    ]
    while not (oversized_blocks := levels[-1].filter("is_crowded")).isEmpty():
        num_segments *= 2
        levels.append(
            _filter_shared_signatures(
                _refine_masks(oversized_blocks), num_segments, max_block_pairs
            )
        )
    signatures = (
        union_all(*levels).filter("NOT is_crowded").select("signature", "text", "label")
    )

    candidates = signatures.filter("label IS NOT NULL").withColumnRenamed(
        "text", "known_text"
    )
    distance = levenshtein("text", "known_text", MAX_DISTANCE)
    fuzzy_matches = (
        lookup_join(
            signatures.filter("label IS NULL").drop("label"),
            candidates,
            ["signature"],
            "inner",
            salt_by=["text"],
        )
        .select("text", "label", distance.alias("distance"))
        .filter("distance >= 0")
        .groupBy("text")
        .agg(F.min(struct("distance", "label")).alias("best"))
    )
    return exact_matches.union(
        fuzzy_matches.select("text", "best.label", "best.distance")
    )


def _generate_masks(texts: DataFrame) -> DataFrame:
    """Generate a row per text and pair of masked segments ``i`` and ``j``, for a reference text of ``known_length``.

    Probes (rows with a null label) also get variants with a character inserted or deleted in either segment.
    Two edits in one segment need no special case: the mask of that segment and its neighbour covers them.
    """
    masks_sql = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(_NUM_SEGMENTS), 2)
    )
    length_deltas_sql = "explode(IF(label IS NULL, array(-1, 0, 1), array(0)))"
    return (
        texts.selectExpr("text", "label", f"{length_deltas_sql} AS gain_i")
        .selectExpr("*", f"{length_deltas_sql} AS gain_j")
        .selectExpr("*", "length(text) - gain_i - gain_j AS known_length")
        .selectExpr("*", f"inline(array({masks_sql}))")
    )


def _refine_masks(masks: DataFrame) -> DataFrame:
    """Split each mask into finer masks that cover one half of each of its two segments.

    If the segments are adjacent, both edits may fall in one of them, so each whole segment also becomes a mask.
    """
    half_pairs_sql = ", ".join(
        f"array(2 * i + {half_i}, 2 * j + {half_j})"
        for half_i in (0, 1)
        for half_j in (0, 1)
    )
    refined_sql = f"IF(j > i + 1, array({half_pairs_sql}), array({half_pairs_sql}, array(2 * i, 2 * i + 1), array(2 * j, 2 * j + 1)))"
    return masks.withColumn("mask", expr(f"explode({refined_sql})")).selectExpr(
        "text",
        "label",
        "gain_i",
        "gain_j",
        "known_length",
        "mask[0] AS i",
        "mask[1] AS j",
    )


def _filter_shared_signatures(
    masks: DataFrame, num_segments: int, max_block_pairs: int
) -> DataFrame:
    """Keep the masks whose ``signature`` is shared by a probe and a reference text.

    ``is_crowded`` flags oversized blocks that need finer masks.
    """
    hashed_masks = _with_signature(masks, num_segments)
    pair_counts = hashed_masks.groupBy("signature").agg(
        expr("double(count(label)) * count_if(label IS NULL) AS pairs")
    )
    shared_signatures = pair_counts.filter("pairs > 0").select(
        "signature", (col("pairs") > max_block_pairs).alias("is_crowded")
    )
    matched = lookup_join(
        hashed_masks,
        broadcast_if_small(shared_signatures, "signatures"),
        ["signature"],
        "inner",
        salt_by=["text"],
    )
    return materialize(
        matched.withColumn(
            "is_crowded", expr(f"is_crowded AND known_length > {num_segments}")
        ),
        "masks",
    )


def _with_signature(masks: DataFrame, num_segments: int) -> DataFrame:
    """Add ``signature``, a hash of the unmasked parts of the text when split into ``num_segments`` segments."""

    def segment_offset(index_sql: str) -> str:
        return f"int(({index_sql}) * bigint(known_length) div {num_segments})"

    return (
        masks.selectExpr(
            "*",
            f"{segment_offset('i')} AS start_i",
            f"{segment_offset('i + 1')} + gain_i AS end_i",
            f"{segment_offset('j')} + gain_i AS start_j",
            f"{segment_offset('j + 1')} + gain_i + gain_j AS end_j",
        )
        .filter("known_length >= 0 AND start_i <= end_i AND start_j <= end_j")
        .selectExpr(
            *masks.columns,
            f"""xxhash64(known_length, {num_segments}, i, j, substr(text, 1, start_i),
                         substr(text, end_i + 1, start_j - end_i), substr(text, end_j + 1)) AS signature""",
        )
    )
