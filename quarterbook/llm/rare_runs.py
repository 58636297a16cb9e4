"""Candidate bucket generation for near-duplicate lines, using prefix filtering on word n-grams.

Any two similar lines share a bucket, while lines that only have a phrase or passage in common rarely do.

A bounded number of edits can change only a bounded number of a line's n-grams. With all n-grams ordered by frequency,
two similar lines must therefore share one of their rarest n-grams (prefix filtering: Xiao, Wang and Lin, "Ed-Join", 2008).
Most lines have enough unique n-grams to need no bucket at all.

Wide n-grams are selective, but a few edits change most of them, so lines with a common passage still form oversized
buckets. Those lines are bucketed again, among themselves, with n-grams of half the width, down to single words.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    lpad,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from quarterbook.frames import with_columns_no_pushdown, union_all
from quarterbook.llm.expressions import let
from quarterbook.llm.tables import save, saved_briefly
from quarterbook.operators.keys import filter_by_keys, lookup_join

CODE_BYTES = 4

_WIDEST_RUN, _CROWD = 4, 32
# The codes of a longer line would exceed Spark's maximum value size.
_MAX_WORDS = 2**31 // CODE_BYTES - 1
# There is one n-gram per word. Counting them in several passes limits shuffle disk usage,
# but each pass reads and hashes all n-grams again.
_RUN_SHARES, _RUNS_WORTH_A_SHARE = 2, 2**22
# N-grams are shuffled in arrays of about this size, which is much cheaper than one row per n-gram.
_RUNS_PER_BIN, _BINS_PER_TASK = 2**16, 32
# Frequent n-grams would skew the bins. Their counts are estimated from an evenly spaced sample,
# and their occurrences are spread across all bins.
_SPACING = 127
_MIN_HITS = 16
_MOST_COMMON_RUNS = 2**16
_COLLECT_CONF = {
    # By default a task falls back to sort-based aggregation at 128 groups. Small tasks can keep their arrays in memory.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(2**16),
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Hashes rarely repeat, so Parquet would build a dictionary only to fall back to plain encoding.
    "parquet.enable.dictionary": "false",
}


def find_candidate_buckets(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return ``(key, node)`` rows such that any two lines with at least ``min_percent`` edit similarity share a key.

    ``lines`` has a small non-negative ``node`` id, and binary ``codes`` with ``CODE_BYTES`` for each of its ``n`` words.
    Each output row also has the bucket's ``size`` and ``leader``, the member with the fewest n-grams rarer than the key.
    ``n_left`` is the number of the line's n-grams that are no rarer than the key, and ``n_needed`` is the number
    that any similar line must share.
    """
    # A line too short to allow even one insertion cannot be similar to a different line.
    lines = lines.select("node", "n", "codes").filter(
        col("n") * (100 - min_percent) >= min_percent
    )
    # Cap the width so that the allowed edits cannot change every n-gram of a line.
    width = min(_WIDEST_RUN, 99 // max(100 - min_percent, 1))
    bucket_dfs = []
    while width > 1:
        members = _buckets_for_width(lines, width, min_percent)
        bucket_dfs.append(members.filter(col("size") <= _CROWD))
        oversized = members.filter(col("size") > _CROWD).select("node")
        if oversized.isEmpty():
            return union_all(*bucket_dfs)
        lines = save(
            filter_by_keys(lines, oversized.distinct(), ["node"]), "crowded-lines"
        )
        width = width // 2
    return union_all(
        *bucket_dfs,
        _buckets_for_width(
            save(_number_repeated_words(lines), "crowded-lines"), 1, min_percent
        ),
    )


def _buckets_for_width(lines: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Compute :func:`find_candidate_buckets` for a single n-gram width."""

    def min_overlap_sql(length_sql: str) -> str:
        # A longer match allows more edits, but the extra edits are insertions, which each change one fewer n-gram.
        return f"{length_sql} + {1 - width % 2} - {length_sql} * {width * (100 - min_percent)} div 100"

    n_ngrams = col("n") + 1 - width % 2
    min_overlap = expr(min_overlap_sql("n"))
    keys = col("keys")
    prefix_indices = sequence(lit(0), (size(keys) - min_overlap).cast("int"))
    prefix_keys = transform(
        F.filter(prefix_indices, lambda i: ~keys[i].eqNullSafe(get(keys, i - 1))),
        lambda i: struct(
            keys[i].alias("key"),
            coalesce(get(keys, i - 1), -1 - col("node")).alias("rarer_key"),
            (size(keys) - i).alias("n_left"),
        ),
    )
    n_words, last_node = (
        value or 1 for value in lines.agg(F.sum("n"), F.max("node")).first()
    )
    n_bins = math.ceil(n_words / _RUNS_PER_BIN)
    with _find_shared_ngrams(lines, width, n_words, last_node) as shared_ngrams:
        candidates = _collect_keys_by_line(
            shared_ngrams, lines, min_overlap_sql, n_bins, last_node
        )
        exploded = candidates.select(
            "node",
            n_ngrams.alias("n_runs"),
            min_overlap.alias("n_needed"),
            inline(prefix_keys),
        )
        members = save(exploded, "rarest-runs", _build_collect_conf(lines, n_bins))
    buckets = members.groupBy("key").agg(
        count("*").alias("size"),
        expr("min_by(node, n_runs - n_left - 1 / (node + 2)) AS leader"),
        expr("min(rarer_key) = max(rarer_key) AS have_met"),
    )
    pruned_buckets = save(buckets.filter("NOT have_met").drop("have_met"), "buckets")
    return save(
        lookup_join(
            members.drop("rarer_key", "n_runs"),
            pruned_buckets,
            ["key"],
            "inner",
            salt_by=["node"],
        ),
        "bucket-members",
    )


@contextmanager
def _find_shared_ngrams(
    lines: DataFrame, width: int, n_words: int, last_node: int
) -> Iterator[DataFrame]:
    """Yield ``(key, node)`` rows for n-grams that are not unique to one line. Rarer n-grams have smaller keys."""
    n_passes = min(_RUN_SHARES, math.ceil(n_words / _RUNS_WORTH_A_SHARE))
    n_bins = math.ceil(n_words / n_passes / _RUNS_PER_BIN)
    settings = _build_collect_conf(lines, n_bins)

    estimated_counts = (
        _hash_ngrams(lines, width, _SPACING)
        .groupBy("run")
        .agg((count("*") * _SPACING).alias("count"))
    )
    frequent = save(
        estimated_counts.filter(
            col("count") >= max(_MIN_HITS * _SPACING, n_words // _MOST_COMMON_RUNS)
        ),
        "common-runs",
    )
    with ExitStack() as stack:
        pass_dfs = []
        for pass_index in range(n_passes):
            ngrams = _hash_ngrams(lines, width).filter(
                f"pmod(run >> 48, {n_passes}) = {pass_index}"
            )
            repeated = _find_repeated_ngrams(
                ngrams.join(broadcast(frequent), "run", "left"),
                n_bins,
                last_node.bit_length(),
            )
            pass_dfs.append(
                stack.enter_context(saved_briefly(repeated, "line-runs", settings))
            )
        yield union_all(*pass_dfs)


def _build_collect_conf(lines: DataFrame, n_bins: int) -> dict[str, str]:
    """Return the Spark settings for aggregating entries into ``n_bins`` bins."""
    n_tasks = max(
        n_bins // _BINS_PER_TASK,
        int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return _COLLECT_CONF | {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(n_tasks)
    }


def _hash_ngrams(lines: DataFrame, width: int, stride: int = 1) -> DataFrame:
    """Hash every ``stride``-th n-gram into the ``run`` column. Lines are padded by half the width at both ends."""
    first_index = f"pmod(hash(node), {stride})"
    ngram_bytes = CODE_BYTES * width
    padding = lit(bytes(CODE_BYTES * (width // 2)))
    padded = with_columns_no_pushdown(
        lines.filter(f"{first_index} <= n - {width % 2}"),
        codes=concat(padding, "codes", padding),
    )
    offsets = f"sequence({CODE_BYTES} * {first_index}, length(codes) - {ngram_bytes}, {CODE_BYTES * stride})"
    exploded = padded.selectExpr("*", f"explode({offsets}) AS at")
    return exploded.selectExpr(
        "node", f"xxhash64(substring(codes, at + 1, {ngram_bytes})) AS run"
    )


def _find_repeated_ngrams(ngrams: DataFrame, n_bins: int, node_bits: int) -> DataFrame:
    """Return ``(key, node)`` for each n-gram that occurs in several nodes or is frequent (has a non-null ``count``).

    The node id replaces the low bits of the hash, so sorting a bin makes the nodes of an n-gram adjacent. N-grams with
    identical node lists get the same key. A frequent n-gram is shuffled as its final key, flagged by the sign bit.
    Hash collisions only add candidates.
    """

    def key_sql(count_sql: str, hash_sql: str) -> str:
        return f"(shiftleft(bigint(256 * log2({count_sql})), 48) | ({hash_sql} >>> 16))"

    node_mask = f"{2**node_bits - 1}L"
    sign_bit = "shiftleft(1L, 63)"
    entries = ngrams.selectExpr(
        f"pmod(IF(count IS NULL, hash(run), hash(node)), {n_bins}) AS bin",
        f"coalesce({key_sql('count', 'run')} | {sign_bit}, run >>> 1) & ~{node_mask} | node AS entry",
    )
    grouped = _group_by_prefix(
        entries, node_bits, n_more="IF(entry < 0, 0, 1)"
    ).withColumnRenamed("tails", "nodes")
    keyed = with_columns_no_pushdown(
        grouped.filter("head < 0 OR nodes[0] != element_at(nodes, -1)"),
        key=expr(
            f"IF(head < 0, shiftleft(head, {node_bits}) ^ {sign_bit}, {key_sql('size(nodes)', 'xxhash64(nodes)')})"
        ),
    )
    return keyed.selectExpr("key", "explode(nodes) AS node")


def _collect_keys_by_line(
    shared_ngrams: DataFrame,
    lines: DataFrame,
    min_overlap_sql: Callable[[str], str],
    n_bins: int,
    last_node: int,
) -> DataFrame:
    """Collect the sorted ``keys`` of each ``node`` that has enough of them to reach the minimum overlap for ``n`` words.

    Keys drop their low bits to make room for the node's index within its bin. A high bit is set on every key so that
    the line length, which is shuffled along with the keys, sorts first.
    """
    node_bits = (last_node // n_bins).bit_length()
    tails = shared_ngrams.selectExpr(
        "node", f"(key | {2**62}L) >> {node_bits} AS tail"
    ).union(lines.select("node", "n"))
    entry_sql = f"shiftleft(node div {n_bins}, {63 - node_bits}) | tail"
    entries = tails.selectExpr(f"node % {n_bins} AS bin", f"{entry_sql} AS entry")
    candidates = _group_by_prefix(
        entries,
        63 - node_bits,
        n_more=f"int({min_overlap_sql(f'(entry & {_MAX_WORDS})')})",
    )
    keyed = with_columns_no_pushdown(
        candidates, n=col("tails")[0], keys=F.slice("tails", 2, size("tails"))
    )
    return keyed.selectExpr(f"head * {n_bins} + bin AS node", "n", "keys")


def _group_by_prefix(entries: DataFrame, tail_bits: int, n_more: str) -> DataFrame:
    """Group the entries of each ``bin`` by their high bits (``head``) and collect their sorted low bits (``tails``).

    A group is dropped unless its first ``entry`` is followed by at least ``n_more`` others.
    """

    def head_differs_sql(offset: int | str) -> str:
        return f"NOT ((get(entries, at + {offset}) >> {tail_bits}) <=> (entry >> {tail_bits}))"

    bins = entries.groupBy("bin").agg(
        sort_array(collect_list("entry")).alias("entries")
    )
    exploded = bins.selectExpr("*", "posexplode(entries) AS (at, entry)")
    group_starts = exploded.filter(
        f"NOT {head_differs_sql(n_more)} AND {head_differs_sql(-1)}"
    )
    # Evaluating a lambda copies its row, so first slice the bin down to an upper bound on the group's length.
    length_cases = " ".join(
        f"WHEN {head_differs_sql(2**bit)} THEN {2**bit}" for bit in range(1, 13)
    )
    tail_mask = 2**tail_bits - 1
    sliced = with_columns_no_pushdown(
        group_starts,
        entries=expr(
            f"slice(entries, at + 1, CASE {length_cases} ELSE size(entries) END)"
        ),
        last=col("entry").bitwiseOR(tail_mask),
    )
    group_entries = F.filter("entries", lambda entry: entry <= col("last"))
    tails = transform(group_entries, lambda entry: entry.bitwiseAND(tail_mask))
    return with_columns_no_pushdown(sliced, tails=tails).select(
        "bin", shiftright("last", tail_bits).alias("head"), "tails"
    )


def _number_repeated_words(lines: DataFrame) -> DataFrame:
    """Rehash each word with its occurrence number so that repeats get distinct codes. Word order is not preserved."""

    def encode_occurrences(words: Column, group_ends: Column) -> Column:
        def encode_word(end: Column, i: Column) -> Column:
            occurrences = sequence(
                lit(1), end - coalesce(get(group_ends, i - 1), lit(0))
            )
            return transform(
                occurrences,
                lambda n: lpad(F.hex(xxhash64(words[end - 1], n)), 2 * CODE_BYTES, "0"),
            )

        return unhex(concat_ws("", flatten(transform(group_ends, encode_word))))

    def number_occurrences(words: Column) -> Column:
        group_ends = F.filter(
            sequence(lit(1), size(words)),
            lambda i: ~words[i - 1].eqNullSafe(get(words, i)),
        )
        return let(group_ends, lambda ends: encode_occurrences(words, ends))

    def split_and_sort(codes: Column) -> Column:
        starts = sequence(lit(1), length(codes), lit(CODE_BYTES))
        return sort_array(
            transform(starts, lambda start: substring(codes, start, CODE_BYTES))
        )

    return lines.withColumn(
        "codes", let(let(col("codes"), split_and_sort), number_occurrences)
    )
