"""Document tokenization, with the token ids split into pieces that fit a training sequence."""

import json
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Tokenizer

from quarterbook.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_text_size,
)

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")
_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 256
_TEXT_BYTES_AT_ONCE = 3 * 2**20
# CLIP's preprocessing never splits a sequence of these Latin and Cyrillic letters, and maps each one regardless of context.
# The dotted capital I is excluded because its lowercase form has a combining mark.
_LETTERS = "".join(
    filter(
        str.isalpha,
        map(chr, [*range(0x130), *range(0x131, 0x250), *range(0x400, 0x460)]),
    )
)
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = 2048,
    eos_token_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each text is encoded in full and followed by ``eos_token_id``. Only documents longer than ``max_length`` are
    split, into full-length pieces and a remainder. ``ids`` holds little-endian unsigned 32-bit integers. The
    tokenizer's JSON file is read on the driver, so executors do not need a copy.

    Set ``by_word`` for a tokenizer that drops whitespace and never merges across it. Each worker then encodes every
    distinct word only once, which produces the same ids several times faster.

    A null or empty text produces only the EOS token. Every row is treated as a document, even if its ``doc_id`` is
    null or duplicated. Other columns are ignored, and empty input produces no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    # Workers keep broadcast values across tasks, so the encoder that the first task caches there is reused.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                Tokenizer.from_str(broadcast_state.value["definition"])
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_batches_by_text_size(batches, _TEXT_BYTES_AT_ONCE):
            ids = (encoder.by_word if by_word else encoder.whole)(batch["text"])
            lengths = ids.value_lengths().to_numpy().astype(np.int64)
            ids_with_eos = np.insert(
                ids.flatten().to_numpy(), lengths.cumsum(), eos_token_id
            )
            yield _split_into_pieces(
                batch["doc_id"], ids_with_eos, lengths + 1, max_length
            )

    texts = docs.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


class _Encoder:
    """Encodes an Arrow array of texts as lists of token ids."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._spellings = (
            _build_letter_mapping(tokenizer)
            if _has_clip_preprocessing(tokenizer)
            else None
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def whole(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.list_(pa.uint32()))

    def by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encode_words = self._ids_by_parts if self._spellings else self._ids_of
        return _concat_lists(
            encode_words(words.dictionary).take(words.indices), word_lists.offsets
        )

    def _ids_by_parts(self, words: pa.Array) -> pa.Array:
        """Like :meth:`_ids_of`, but "Word", "word," and "word." share one encoding and one cache entry."""
        bases = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_splittable = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        bases = pc.if_else(is_splittable, pc.utf8_lower(bases), words)
        suffixes = pc.if_else(is_splittable, suffixes, "")
        parts = pa.concat_arrays([bases, suffixes]).dictionary_encode()
        interleaved = parts.indices.to_numpy().reshape(2, len(words)).T.ravel()
        return _concat_lists(
            self._ids_of(parts.dictionary).take(interleaved),
            np.arange(0, len(interleaved) + 1, 2),
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``words``, encoding and caching those not yet in the cache."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words, self._ids = (
                self._words[:_REMEMBERED_WORDS],
                self._ids[:_REMEMBERED_WORDS],
            )
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        use_fast_path = np.zeros(len(words), bool)
        if self._spellings:
            use_fast_path = (
                pc.binary_length(pc.utf8_ltrim(words, _LETTERS)).to_numpy() == 0
            )
        word_chunks = [self._words]
        id_chunks = [self._ids]
        for encode, mask in (
            (self._merge_letters, use_fast_path),
            (self._encode, ~use_fast_path),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = sum(map(len, word_chunks)) + np.arange(len(misses))
            word_chunks.append(new_words := words.take(misses))
            id_chunks += [
                encode(new_words.slice(start, _WORDS_PER_CALL))
                for start in range(0, len(new_words), _WORDS_PER_CALL)
            ]
        self._words, self._ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return self._ids.take(cache_indices)

    def _encode(self, words: pa.Array) -> pa.Array:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoding.ids, _TOKEN_ID_DTYPE), lengths)

    def _merge_letters(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words directly with the model, skipping preprocessing, which costs several times as much."""
        preprocessed = (
            " ".join(words.to_numpy(zero_copy_only=False))
            .translate(self._spellings)
            .split(" ")
        )
        token_lists = list(map(self._tokenizer.model.tokenize, preprocessed))
        ids = np.array(
            [token.id for tokens in token_lists for token in tokens], _TOKEN_ID_DTYPE
        )
        return to_list_array(ids, np.fromiter(map(len, token_lists), np.int64))


def _has_clip_preprocessing(tokenizer: Tokenizer) -> bool:
    """Return whether the preprocessing matches CLIP's and no added token consumes or depends on preceding letters."""

    def get_steps(sequence: object, key: str) -> list | None:
        return (
            None if sequence is None else json.loads(sequence.__getstate__()).get(key)
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        get_steps(tokenizer.normalizer, "normalizers") == _CLIP_NORMALIZERS
        and get_steps(tokenizer.pre_tokenizer, "pretokenizers") == _CLIP_PRE_TOKENIZERS
        and not any(
            token.content[:1].isalpha() or token.single_word or token.normalized
            for token in added_tokens
        )
    )


def _build_letter_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Build a ``str.translate`` table that maps each of ``_LETTERS`` to its normalized, pre-tokenized form."""
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return {ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in _LETTERS}


def _concat_lists(lists: pa.Array, offsets: pa.Array | np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive ``offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_indices = concat_ranges(0, n_pieces)
    starts = piece_indices * max_length
    lengths = np.minimum(doc_lengths[doc_indices] - starts, max_length)
    buffers = [
        None,
        pa.py_buffer(
            (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
        ),
        pa.py_buffer(ids.astype(_TOKEN_ID_DTYPE)),
    ]
    columns = {
        "doc_id": doc_ids.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": lengths,
    }
    return pa.record_batch(
        columns | {"ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers)}
    )
