"""Exact and fuzzy line deduplication across a corpus, using only column expressions and joins.

Each line is normalised to its words: lowercased sequences of letters and digits. Identical lines collapse into one
node. Nodes are bucketed to generate candidate pairs, candidates are verified by edit similarity, and each connected
component keeps its first occurrence.

Any two similar lines share a bucket keyed by one of their rarest word n-grams. Each line in such a bucket also gets a
63-bit SimHash, whose blocks serve as bucket keys for the closest duplicates (by the pigeonhole principle).

Each line is first compared with just one leader per bucket type, which connects large duplicate clusters in linear
time. Small buckets then enumerate their pairs that are not yet connected. In large buckets, only the members outside
the largest component are compared with the others. A small sample goes first, since the components it merges need no
further comparison.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    bit_get,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline_outer,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from quarterbook.frames import with_columns_no_pushdown, is_broadcastable, union_all
from quarterbook.llm.buckets import repartition_for_fan_out, join_bucket_members
from quarterbook.llm.expressions import let, total
from quarterbook.llm.rare_runs import CODE_BYTES, find_candidate_buckets
from quarterbook.llm.tables import save, saved_briefly, join_doc_attributes
from quarterbook.operators.graphs import connected_components
from quarterbook.operators.keys import filter_by_keys, bloom_filter_by_keys, lookup_join

BITS = 63
BLOCKS = [sum(2**bit for bit in range(first, BITS, 10)) for first in range(10)]

# Java matches a character class through a chain of calls. The nested brackets shorten that chain for letters.
_WORD = r"[\p{L}[\p{N}\p{M}]]+"
# SimHash vote counters are packed into integer lanes: one row's votes fit a narrow lane, a line's half a wide lane.
_WORDS_PER_ROW = 8
_MAX_WEIGHT = 15
_NARROW = 7
_WIDE = 21
# Number of members sampled per bucket in the first pass, and the factor by which the sample grows in each later pass.
_TURNS = 32
_WORD_BITS = [f"word_bits_{number}" for number in range(4)]
_PLACE = ("doc_id", "version", "line_no")
# Word count from which edit distance bounds are cheaper than the exact distance, and the upper bound's chunk size.
_LONG_LINE, _WORDS_PER_PIECE = 48, 24


@dataclass(frozen=True)
class FuzzyMatchConfig:
    """Thresholds for treating two lines as duplicates.

    Lines match if their edit similarity is at least ``min_percent``. Edit similarity is 1 minus the word-level
    Levenshtein distance divided by the length of the longer line. Fingerprints that differ in at most ``max_blocks``
    of their ten blocks are a fast path to the closest duplicates, which never changes the result.
    """

    min_percent: int = 80
    max_blocks: int = 3

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    def edits(self, n_words: Column) -> Column:
        """Return the maximum edit distance allowed when the longer line has ``n_words`` words."""
        return floor(n_words.cast("bigint") * (100 - self.min_percent) / 100)

    def allows(self, differing_bits: Column) -> Column:
        """Return whether two fingerprints that differ in these bits form a candidate pair."""
        return (
            sum((differing_bits.bitwiseAND(block) != 0).cast("int") for block in BLOCKS)
            <= self.max_blocks
        )

    def key_masks(self, n_lines: int) -> list[int]:
        """Return one bit mask per bucket key, such that every candidate pair shares at least one key.

        Blocks are assigned round-robin to bands, and each combination of all but ``max_blocks`` bands forms a key.
        Larger inputs use more bands, giving wider keys on which unrelated lines still rarely collide. The number of
        bands never changes the result.
        """
        for n_bands in range(self.max_blocks + 1, len(BLOCKS) + 1):
            bands = [sum(BLOCKS[start::n_bands]) for start in range(n_bands)]
            masks = [
                sum(selected)
                for selected in combinations(bands, n_bands - self.max_blocks)
            ]
            if n_lines * sum(0.5 ** mask.bit_count() for mask in masks) <= 1:
                break
        return masks


def dedup_lines(
    docs: DataFrame, fuzziness: FuzzyMatchConfig = FuzzyMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping the first of each group, and count them in ``n_lines_removed``.

    Occurrences are ordered by ``doc_id`` (nulls first), then by line number. Lines are split on line feeds and may
    be of any length. Lines without a letter or digit are always kept, and null and empty texts are unchanged.

    No rows are added or dropped, and duplicate rows get the same result. Other columns are preserved, except that
    an existing ``n_lines_removed`` is overwritten. An empty input returns no rows.
    """
    with saved_briefly(
        _build_line_nodes(docs.select("doc_id", "text")), "lines"
    ) as distinct_lines:
        nodes = _compact_node_ids(distinct_lines)
        labels = _compute_component_labels(nodes, fuzziness)
        grouped = save(
            bloom_filter_by_keys(nodes.select("node", "first"), labels, ["node"]).join(
                labels, "node"
            ),
            "grouped",
        )
        winners = grouped.groupBy("component").agg(F.min("first").alias("first"))
        kept_lines = save(
            _build_kept_line_bitmaps(nodes, grouped, winners), "kept-lines"
        )

    def rebuild_doc(lines: Column, line_numbers: Column) -> Column:
        n_removed = coalesce(array_size(lines) - array_size(line_numbers), lit(0)).cast(
            "bigint"
        )
        deduped_text = array_join(transform(line_numbers, lambda i: lines[i]), "\n")
        text = when(n_removed > 0, deduped_text).otherwise(col("doc.text"))
        return (
            col("doc").withField("text", text).withField("n_lines_removed", n_removed)
        )

    def dedup_doc(lines: Column) -> Column:
        def add_wordless_lines(kept_numbers: Column) -> Column:
            other_numbers = array_except(
                sequence(lit(0), array_size(lines) - 1), kept_numbers
            )
            return sort_array(
                concat(
                    kept_numbers,
                    F.filter(other_numbers, lambda i: ~lines[i].rlike(_WORD)),
                )
            )

        kept_numbers = _bitmaps_to_line_numbers(
            _filter_by_version(col("kept"), col("doc.text")), array_size(lines)
        )
        return let(
            let(kept_numbers, add_wordless_lines),
            lambda line_numbers: rebuild_doc(lines, line_numbers),
        )

    # The line bitmaps are far smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    joined = join_doc_attributes(docs, kept_lines.hint("shuffle_hash"))
    return joined.select(inline_outer(array(let(split("doc.text", "\n"), dedup_doc))))


def line_words(line: Column) -> Column:
    """Tokenise a line into lowercase words."""
    return regexp_extract_all(lower(line), lit(_WORD), 0)


def simhash(rows: DataFrame) -> DataFrame:
    """Replace the ``words`` array with its SimHash ``fingerprint``.

    The other columns form the row key. Rows without words are dropped.

    Each distinct word votes on every bit, weighted by its length (capped at 15), so short common words have little
    effect. Counters for several bits are packed into one integer, first per row of a few words and then summed per
    line. If a line's counters could overflow, beyond 69,000 distinct words, the weight cap is lowered.
    """
    slots = range(_WORDS_PER_ROW)
    key_cols = [name for name in rows.columns if name != "words"]
    narrow_mask, wide_mask = (
        sum(2**bit for bit in range(0, BITS, lane_width))
        for lane_width in (_NARROW, _WIDE)
    )
    lane_midpoint = 2 ** (_WIDE - 1)

    def weight_sql(slot: int) -> str:
        return f"bigint(least(coalesce(octet_length(get(words, at + {slot})), 0), max_weight)) AS weight_{slot}"

    def row_votes_sql(bit: int) -> str:
        return " + ".join(
            f"((hash_{slot} >> {bit}) & {narrow_mask}L) * weight_{slot}"
            for slot in slots
        )

    def line_votes_sql(bit: int) -> str:
        return f"coalesce(sum((row_{bit % _NARROW} >> {bit - bit % _NARROW}) & {wide_mask * (2**_NARROW - 1)}L), 0)"

    distinct_words = with_columns_no_pushdown(
        rows, words=array_distinct("words")
    ).filter("size(words) > 0")
    vote_counts = (
        distinct_words.withColumn(
            "max_weight", expr(f"least({lane_midpoint} div size(words), {_MAX_WEIGHT})")
        )
        .withColumn(
            "at", expr(f"explode(sequence(0, size(words) - 1, {_WORDS_PER_ROW}))")
        )
        .selectExpr(
            *key_cols,
            *map(weight_sql, slots),
            *(f"xxhash64(get(words, at + {n})) AS hash_{n}" for n in slots),
        )
        .withColumns({f"row_{bit}": expr(row_votes_sql(bit)) for bit in range(_NARROW)})
        .groupBy(*key_cols)
        .agg(
            F.sum(sum(col(f"weight_{slot}") for slot in slots)).alias("votes"),
            *(expr(f"{line_votes_sql(bit)} AS ayes_{bit}") for bit in range(_WIDE)),
        )
    )
    # Add a bias so that a lane's top bit is set if and only if its counter holds a majority of the votes.
    with_bias = vote_counts.withColumn(
        "start", expr(f"({lane_midpoint - 1} - coalesce(votes >> 1, 0)) * {wide_mask}L")
    )
    bit_exprs = (
        f"((((ayes_{bit} + start) >> {_WIDE - 1}) & {wide_mask}L) << {bit})"
        for bit in range(_WIDE)
    )
    return with_bias.selectExpr(*key_cols, f"{' | '.join(bit_exprs)} AS fingerprint")


def encode_words(words: Column) -> Column:
    """Hash each word to one character, for Spark's ``levenshtein``. About one in a million word pairs collides."""
    return _codes_to_string(_words_to_codes(words))


def is_edit_similar(line: Column, other: Column, min_percent: int) -> Column:
    """Return whether two lines encoded by :func:`encode_words` have an edit similarity of at least ``min_percent``.

    Spark's ``levenshtein`` is quadratic in the length, even with a threshold, so two linear-time bounds decide most
    long pairs. The lower bound counts words missing from the other line, and the upper bound sums per-chunk distances.
    """
    n_words = _count_words(line)
    max_length = greatest(n_words, _count_words(other))
    max_edits = floor(max_length * (100 - min_percent) / 100)
    is_within_threshold = (
        call_function("levenshtein", line, other, max_edits.cast("int")) >= 0
    )
    return (
        when(
            (max_length < _LONG_LINE)
            | (F.abs(n_words - _count_words(other)) > max_edits),
            is_within_threshold,
        )
        .when(
            max_length
            - n_words
            + _count_words(call_function("translate", line, other, lit("")))
            > max_edits,
            False,
        )
        .when(_piecewise_edit_distance(line, other) <= max_edits, True)
        .otherwise(is_within_threshold)
    )


def _piecewise_edit_distance(line: Column, other: Column) -> Column:
    """Sum the edit distances between aligned chunks of two lines encoded by :func:`encode_words`."""
    chunk_bytes = CODE_BYTES * _WORDS_PER_PIECE

    def sum_chunk_distances(pair: Column) -> Column:
        def chunk_distance(start: Column) -> Column:
            return levenshtein(
                *(
                    substring(pair[side], start, chunk_bytes).cast("string")
                    for side in (0, 1)
                )
            )

        starts = sequence(
            lit(1), greatest(length(pair[0]), length(pair[1]), lit(1)), lit(chunk_bytes)
        )
        return total(transform(starts, chunk_distance))

    return let(array(line.cast("binary"), other.cast("binary")), sum_chunk_distances)


def _words_to_codes(words: Column) -> Column:
    """Hash each word to one UTF-32 character. Binary is far cheaper than an array to store and slice into n-grams."""
    hex_codes = transform(
        words, lambda word: F.hex(0x10000 + pmod(xxhash64(word), 0xF0000))
    )
    return unhex(array_join(concat(array(lit("")), hex_codes), "000"))


def _codes_to_string(codes: Column) -> Column:
    return decode(codes, "UTF-32")


def _count_words(line: Column) -> Column:
    """Count the words in a line encoded by :func:`encode_words`. Each takes ``CODE_BYTES`` bytes in UTF-8 too."""
    return (octet_length(line) / CODE_BYTES).cast("bigint")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each ``line`` with its position. ``version`` is the text's hash, to distinguish texts that share an id."""
    versioned = with_columns_no_pushdown(docs, version=xxhash64("text"))
    return versioned.select(
        "doc_id",
        "version",
        posexplode_outer(split("text", "\n")).alias("line_no", "line"),
    )


def _build_line_nodes(docs: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct normalised line, with its ``n`` word ``codes`` and ``first`` occurrence."""

    def hash_and_encode(words: Column) -> Column:
        return struct(
            xxhash64(concat_ws(" ", words)).alias("line_hash"),
            _words_to_codes(words).alias("codes"),
        )

    digests = transform(array(line_words(col("line"))), hash_and_encode)
    encoded_lines = (
        _explode_lines(docs)
        .select(*_PLACE, inline_outer(digests))
        .filter("length(codes) > 0")
    )
    distinct_lines = encoded_lines.groupBy("line_hash", F.hash("codes")).agg(
        F.min(struct(*_PLACE)).alias("first"), F.first("codes").alias("codes")
    )
    n_words = f"length(codes) div {CODE_BYTES} AS n"
    return distinct_lines.selectExpr(
        "monotonically_increasing_id() AS node", n_words, "codes", "first"
    )


def _compact_node_ids(nodes: DataFrame) -> DataFrame:
    """Renumber nodes to close the large gaps that ``monotonically_increasing_id`` leaves between partitions."""
    partition_id = shiftright("node", 33)
    row_idx = col("node") % 2**33
    return nodes.withColumn(
        "node", partition_id * (nodes.agg(F.max(row_idx + 1)).first()[0] or 1) + row_idx
    )


def _compute_component_labels(
    nodes: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a verified match."""
    members = find_candidate_buckets(nodes, fuzziness.min_percent)
    leader = expr(
        "max_by(leader, IF(leader != node, size + 1 / (leader + 2), 0)) AS other"
    )
    leader_pairs = save(members.groupBy("node").agg(leader), "line-pairs")
    candidates = filter_by_keys(nodes, leader_pairs.select("node"), ["node"])
    words = save(
        candidates.select("node", _codes_to_string(col("codes")).alias("words")),
        "line-words",
    )
    fingerprints = save(
        simhash(words.withColumn("words", split("words", ""))), "fingerprints"
    )
    close_pairs = _pair_with_leaders(
        _find_shared_buckets(fingerprints, fuzziness)
    ).filter(_is_within_hamming_radius(fuzziness))
    simhash_pairs = close_pairs.groupBy("node").agg(F.min("other").alias("other"))
    initial_pairs = save(
        leader_pairs.filter("node != other").union(simhash_pairs).distinct(),
        "line-pairs",
    )
    labels = save(
        connected_components(_verified(initial_pairs, words, fuzziness)), "line-groups"
    )

    word_bitmaps = save(_build_word_bitmaps(words), "word-bits")
    is_large = col("size") > _TURNS
    member_cols = ("key", "node", "n_left", "n_needed")
    pair_dfs = [
        _pairs_in_small_buckets(
            members.filter(~is_large).select(*member_cols),
            _add_component_labels(word_bitmaps, labels),
        )
    ]
    pending = members.filter(is_large).select(*member_cols)
    sample_size = _TURNS
    while True:
        if not (
            pending.isEmpty()
            or (unresolved := _find_multi_component_buckets(pending, labels)).isEmpty()
        ):
            hash_fraction = pmod(xxhash64("node"), 2**31) / 2**31
            unresolved = unresolved.withColumn(
                "has_turn",
                expr("component != core")
                & (hash_fraction * col("n_rest") < sample_size),
            )
            pair_dfs.append(_cross_component_pairs(unresolved, word_bitmaps))
            pending = unresolved.filter(
                f"n_rest > {sample_size} AND NOT has_turn"
            ).select(*member_cols)
        if not pair_dfs:
            return labels
        candidate_pairs = save(
            union_all(*(_prefilter_pairs(df, fuzziness) for df in pair_dfs)).distinct(),
            "line-pairs",
        )
        labels = _merge_components(labels, _verified(candidate_pairs, words, fuzziness))
        pair_dfs, sample_size = [], sample_size * _TURNS


def _merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the labels after merging the ``component`` and ``other_component`` of each edge."""
    merged = connected_components(
        edges.selectExpr("component AS node", "other_component AS other").distinct()
    )
    # A previously unmatched line uses its node id as its component id, so it gets its label directly from `merged`.
    component_mapping = merged.selectExpr("node AS component", "component AS merged")
    relabelled = lookup_join(labels, component_mapping, ["component"], salt_by=["node"])
    all_labels = relabelled.selectExpr(
        "node", "coalesce(merged, component) AS component"
    ).union(merged)
    return save(all_labels.distinct(), "line-groups")


def _pair_with_leaders(members: DataFrame) -> DataFrame:
    """Pair each non-leader member with its bucket's leader (the smallest node id) as ``other``."""
    leader_aggs = [
        F.min("node").alias("other"),
        min_by("fingerprint", "node").alias("other_print"),
    ]
    paired = lookup_join(
        members, members.groupBy("key").agg(*leader_aggs), ["key"], salt_by=["node"]
    )
    return paired.filter("node != other")


def _add_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of each ``node``, defaulting to the node's own id if it has no match."""
    return rows.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_multi_component_buckets(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components.

    ``core`` is the bucket's largest component, and ``n_rest`` counts the members outside it.
    """
    labelled = save(_add_component_labels(members, labels), "crowd")
    component_sizes = labelled.groupBy("key", "component").count()
    largest_component = max_by("component", struct("count", "component")).alias("core")
    bucket_stats = (
        component_sizes.groupBy("key")
        .agg(largest_component, expr("sum(count) - max(count) AS n_rest"))
        .filter("n_rest > 0")
    )
    return save(
        lookup_join(
            labelled, save(bucket_stats, "cores"), ["key"], "inner", salt_by=["node"]
        ),
        "crowd",
    )


def _pairs_in_small_buckets(members: DataFrame, word_bitmaps: DataFrame) -> DataFrame:
    """Self-join small buckets to get the pairs not yet connected. No key is skewed, and both sides reuse a shuffle."""
    enriched = members.join(word_bitmaps.hint("shuffle_hash"), "node").repartition(
        "key"
    )
    return enriched.join(_select_as_other_side(enriched).hint("merge"), "key").filter(
        "component < other_component"
    )


def _cross_component_pairs(members: DataFrame, word_bitmaps: DataFrame) -> DataFrame:
    """Return each bucket's pairs that are not yet connected and whose ``other`` side is sampled (``has_turn``)."""
    enriched = save(members.join(word_bitmaps, "node"), "crowd")
    sampled = _select_as_other_side(enriched.filter("has_turn"))
    pairs = lookup_join(
        repartition_for_fan_out(enriched) if is_broadcastable(sampled) else enriched,
        sampled,
        ["key"],
        "inner",
        salt_by=["node"],
    )
    return pairs.filter(
        "IF(has_turn, component < other_component, component != other_component)"
    )


def _select_as_other_side(members: DataFrame) -> DataFrame:
    comparison_cols = ("n", "n_left", "n_needed", "component", *_WORD_BITS)
    return members.selectExpr(
        "key", "node AS other", *(f"{name} other_{name}" for name in comparison_cols)
    )


def _prefilter_pairs(pairs: DataFrame, fuzziness: FuzzyMatchConfig) -> DataFrame:
    """Drop pairs that cannot be similar, and return the rest with their components."""
    # Positional filter: two similar lines always pass it in the bucket of their rarest shared n-gram.
    has_enough_ngrams = expr(
        "least(n_left, other_n_left) >= greatest(n_needed, other_n_needed)"
    )
    candidates = pairs.filter(has_enough_ngrams & _shares_enough_words(fuzziness))
    return candidates.select("node", "other", "component", "other_component")


def _is_within_hamming_radius(fuzziness: FuzzyMatchConfig) -> Column:
    return fuzziness.allows(col("fingerprint").bitwiseXOR(col("other_print")))


def _build_word_bitmaps(words: DataFrame) -> DataFrame:
    """Return each line's word count ``n`` and a bitmap, split across several integers, with one bit set per word."""
    word_offsets = with_columns_no_pushdown(
        words, words=col("words").cast("binary")
    ).selectExpr("*", f"explode(sequence(1, length(words), {CODE_BYTES})) AS at")
    hashes = word_offsets.selectExpr(
        "node", f"hash(substring(words, at, {CODE_BYTES})) AS bit"
    )
    bitmap_aggs = (
        expr(
            f"bit_or(IF(pmod(bit >> 6, {len(_WORD_BITS)}) = {i}, shiftleft(1L, bit & 63), 0)) AS {name}"
        )
        for i, name in enumerate(_WORD_BITS)
    )
    return hashes.groupBy("node").agg(count("*").alias("n"), *bitmap_aggs)


def _shares_enough_words(fuzziness: FuzzyMatchConfig) -> Column:
    """Check word overlap with no false negatives: each bit set in only one bitmap implies an unmatched word."""

    def max_matched_words(prefix: str, other: str) -> Column:
        return col(f"{prefix}n") - sum(
            expr(f"bit_count({prefix}{name} & ~{other}{name})") for name in _WORD_BITS
        )

    max_length = greatest("n", "other_n")
    return max_length - least(
        max_matched_words("", "other_"), max_matched_words("other_", "")
    ) <= fuzziness.edits(max_length)


def _find_shared_buckets(nodes: DataFrame, fuzziness: FuzzyMatchConfig) -> DataFrame:
    """Return the members of each SimHash bucket (``key``) along with its size ``n``.

    Singleton buckets are skipped, as are two-member buckets whose fingerprints are too far apart.
    """
    masked = [
        col("fingerprint").bitwiseAND(mask)
        for mask in fuzziness.key_masks(nodes.count())
    ]
    key = explode(array(*masked)).alias("key")
    keyed_nodes = nodes.select("node", "fingerprint", key)
    by_key = (
        repartition_for_fan_out(nodes.select("fingerprint"))
        .select("fingerprint", key)
        .groupBy("key")
    )
    bucket_stats = by_key.agg(
        count("*").alias("n"),
        fuzziness.allows(bit_xor("fingerprint")).alias("are_close"),
    )
    return join_bucket_members(
        keyed_nodes,
        bucket_stats.filter("n > 2 OR n = 2 AND are_close").drop("are_close"),
    )


def _verified(
    pairs: DataFrame, words: DataFrame, fuzziness: FuzzyMatchConfig
) -> DataFrame:
    words = bloom_filter_by_keys(
        words, pairs.selectExpr("explode(array(node, other)) AS node"), ["node"]
    )
    other_words = words.selectExpr("node AS other", "words AS others")
    with_other = lookup_join(pairs, other_words, ["other"], "inner", salt_by=["node"])
    return with_other.join(words, "node").filter(
        is_edit_similar(col("words"), col("others"), fuzziness.min_percent)
    )


def _build_kept_line_bitmaps(
    nodes: DataFrame, grouped: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return each ``doc_id``'s ``kept`` lines as 64-line bitmaps (``bits``) per ``version`` and ``start`` offset.

    A line is kept if it is the ``first`` occurrence of its node, and that node is either in no group or first in it.
    """
    dfs_by_role = {"firsts": nodes, "grouped": grouped, "winners": winners}
    positions = union_all(
        *(
            df.select("first.*", lit(role).alias("role"))
            for role, df in dfs_by_role.items()
        )
    )
    first_bits, grouped_bits, winner_bits = (
        f"bit_or(IF(role = '{role}', shiftleft(1L, line_no % 64), 0))"
        for role in dfs_by_role
    )
    # Repartition first: a task holds few lines of any one document, so map-side aggregation would save nothing.
    by_start = positions.repartition("doc_id").groupBy(
        "doc_id", "version", expr("line_no & ~63 AS start")
    )
    bitmaps = by_start.agg(
        expr(f"({first_bits} & ~{grouped_bits}) | {winner_bits} AS bits")
    )
    return bitmaps.groupBy("doc_id").agg(
        collect_list(struct("version", "start", "bits")).alias("kept")
    )


def _bitmaps_to_line_numbers(marks: Column, n_lines: Column) -> Column:
    """Decode the bitmaps from :func:`_build_kept_line_bitmaps` into line numbers."""

    def decode_bitmap(bitmap: Column) -> Column:
        line_numbers = sequence(
            bitmap["start"], least(bitmap["start"] + 63, n_lines - 1)
        )
        return F.filter(
            line_numbers, lambda i: bit_get(bitmap["bits"], i.bitwiseAND(63)) == 1
        )

    return flatten(transform(marks, decode_bitmap))


def _filter_by_version(bitmaps: Column, text: Column) -> Column:
    matching = let(
        xxhash64(text),
        lambda version: F.filter(bitmaps, lambda bitmap: bitmap["version"] == version),
    )
    return when(array_size(bitmaps) > 0, matching).otherwise(array())
