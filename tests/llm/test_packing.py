"""Tests for tokenization and sequence packing, checked against the reference tokenizer and optimal bin packings."""

import math
import os
import random
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer, normalizers

from quarterbook.errors import ConstraintError
from quarterbook.llm import queries
from quarterbook.llm.bin_patterns import (
    best_fit_decreasing,
    fix_dominant_bins,
    plan_bins,
)
from quarterbook.llm.packing import pack_pieces, assemble_sequences
from quarterbook.llm.tables import read_table
from quarterbook.llm.tokens import _Encoder, tokenize
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm import corpus

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, max_length: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), max_length):
            piece_ids = token_ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    start // max_length,
                    start,
                    len(piece_ids),
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids),
                )
            )
    return pieces


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def count_packed_lengths(patterns) -> Counter:
    return Counter(
        length
        for items, n_bins in patterns
        for length in list(items.elements()) * n_bins
    )


@cache
def fewest_bins(items: tuple, capacity: int, room: int = 0) -> int:
    if not items:
        return 0
    same_bin_counts = (
        fewest_bins(items[:i] + items[i + 1 :], capacity, room - item)
        for i, item in enumerate(items)
        if item <= room
    )
    return min(
        [1 + fewest_bins(items[:-1], capacity, capacity - items[-1]), *same_bin_counts]
    )


def test_pack_documents_matches_tokenizer_and_packs_near_optimally(
    spark, corpus_dir, scalable_plans
):
    pieces = expected_pieces(
        collect_sorted_rows(
            read_table(spark, corpus_dir, "documents"), "doc_id", "text"
        ),
        get_tokenizer_path(),
        2048,
    )
    packed_df = queries.pack_documents(spark, corpus_dir)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert count_gapless_sequences(packed_df, 2048) <= 1.005 * math.ceil(
        sum(piece[3] for piece in pieces) / 2048
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_tokenizes_packs_and_assembles_edge_case_texts(
    spark, as_on_a_cluster, name, by_word
):
    rng = random.Random(1)
    fragments = [
        *" \n\x0b\x1c\x85\xa0\N{LINE SEPARATOR}\N{COMBINING ACUTE ACCENT}eΣİ7!😀\0",
        "'s",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(200)]
    texts += [
        None,
        "",
        "a " * 63,
        "a " * 64,
        " ".join(corpus.make_random_words(rng, 20_000)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs_df = corpus.with_colliding_columns(corpus.make_documents_df(spark, rows))
    pieces_df = tokenize(docs_df, get_tokenizer_path(name), 64, by_word=by_word)
    expected = expected_pieces(rows, get_tokenizer_path(name), 64)
    assert_same_rows(pieces_df, expected)

    unpacked = Counter()
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        for i, doc_id in enumerate(row.doc_ids):
            unpacked[
                doc_id,
                row.ids[4 * sum(row.lengths[:i]) : 4 * sum(row.lengths[: i + 1])],
            ] += 1
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_plain_words_use_fast_path_regardless_of_case_or_trailing_punctuation():
    words = [
        word + suffix
        for word in corpus.make_random_words(random.Random(3), 300)
        for suffix in ("", "é", "ж")
    ]
    texts = pa.array(
        f"{word.title()} {word}, {word.upper()}! {word} {word}." for word in words
    )
    encoder = _Encoder(Tokenizer.from_file(get_tokenizer_path()))
    with mock.patch.object(encoder, "_encode", wraps=encoder._encode) as encode_spy:
        assert encoder.by_word(texts) == encoder.whole(texts)
    assert sorted(
        word for call in encode_spy.call_args_list for word in call.args[0].to_pylist()
    ) == ["!", ",", "."]
    assert len(encoder._words) <= len(words) + 4


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: None,
        lambda tokenizer: tokenizer.add_tokens([AddedToken("Ab,", normalized=False)]),
        lambda tokenizer: tokenizer.add_tokens(
            [AddedToken("?!", single_word=True, normalized=False)]
        ),
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFD()),
    ],
    ids=["as given", "added letters", "added single word", "other normalizer"],
)
def test_per_word_encoding_matches_whole_text_encoding(change):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    change(tokenizer)
    chars = [chr(code_point) for code_point in range(0x600)]
    fragments = [
        *string.punctuation,
        *"aZéİΣ7\N{COMBINING ACUTE ACCENT}   " * 3,
        "'s",
        "Ab,",
        "?!",
        "<|endoftext|>",
    ]
    texts = [f"{char} a{char}, {char}B. {char}{rng.choice(chars)}" for char in chars]
    texts += ["".join(rng.choices(fragments, k=20)) for _ in range(3000)]
    encoder = _Encoder(tokenizer)
    for batch in map(pa.array, ([""], texts[::2], texts)):
        assert encoder.by_word(batch) == encoder.whole(batch)


def test_packs_skewed_lengths_and_preserves_extra_columns(spark, as_on_a_cluster):
    rows = [(i % 500, 0, 3) for i in range(3000)] + [(None, None, 7)] * 10
    pieces_df = corpus.with_colliding_columns(
        spark.createDataFrame(rows, PIECES_SCHEMA)
    ).selectExpr("*", "'old' AS offset")
    packed_df = pack_pieces(pieces_df, 10)
    assert count_gapless_sequences(packed_df, 10) == 10 + math.ceil(2990 / 3)
    assert collect_sorted_rows(packed_df) == collect_sorted_rows(
        pack_pieces(pieces_df.repartition(5), 10)
    )
    corpus.assert_colliding_columns_preserved(packed_df)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ConstraintError):
        pack_pieces(spark.createDataFrame([(1, 0, length)], PIECES_SCHEMA), 10)


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.integers(1, 30) | st.integers(7, 15), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remainder = fix_dominant_bins(Counter(items), 30)
    assert count_packed_lengths(fixed_patterns) + remainder == Counter(items)
    assert all(sum(pattern.items.elements()) <= 30 for pattern in fixed_patterns)
    n_fixed = sum(pattern.n_bins for pattern in fixed_patterns)
    assert n_fixed + fewest_bins(
        tuple(sorted(remainder.elements())), 30
    ) == fewest_bins(tuple(sorted(items)), 30)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed_patterns, remainder = fix_dominant_bins(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert [sorted(pattern.items.elements()) for pattern in fixed_patterns[:2]] == [
        [99],
        [6, 94],
    ]
    assert remainder.total() <= 11
    assert fix_dominant_bins({40: 5, 31: 5, 27: 5}, 100)[1] == Counter()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_fit_load = max((load for load in loads if load + item <= 20), default=0)
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + item)
    patterns = best_fit_decreasing(Counter(items), 20)
    assert count_packed_lengths(patterns) == Counter(items)
    assert sorted(
        sum(bin_items.elements())
        for bin_items, n_bins in patterns
        for _ in range(n_bins)
    ) == sorted(loads)


def test_bin_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(2)
    histogram = {
        length: rng.randint(1, 10**10 // (length + 300)) for length in range(1, 2049)
    }
    patterns = plan_bins(histogram, 2048)
    assert len(patterns) <= 3 * 2048
    assert (
        sum(n_bins for _, n_bins in patterns)
        <= 1.001 * sum(length * n for length, n in histogram.items()) / 2048
    )
