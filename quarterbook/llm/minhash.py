"""Word shingles, b-bit MinHash signatures, and bucket keys on which close signatures are guaranteed to collide."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quarterbook.llm.batches import lengths_to_offsets, concat_ranges

_SHINGLE_BATCH_SIZE = 2048


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Texts are split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``shingle_size`` words
    yields one shingle, and a text with no words yields none.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.binary_length(token_lists.flatten()).to_numpy() > 0
    words = token_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    n_words = np.diff(lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()])

    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = lengths_to_offsets(n_words + shingle_size)
    padded = np.zeros(starts[-1] + shingle_size, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hashes
    shingles = sum(
        padded[i : i + starts[-1]] * multiplier
        for i, multiplier in enumerate(
            _generate_hash_constants("place", shingle_size) | 1
        )
    )
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(starts[:-1], counts, strict=True)
    ]


@dataclass(frozen=True)
class MinHashConfig:
    """Near-duplicate threshold and the settings for computing and indexing MinHash signatures.

    Two sets with a Jaccard similarity of exactly ``min_percent`` fall outside the Hamming :attr:`radius` with
    probability at most ``miss_rate``, and more similar sets far less often. No pair within the radius is missed.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_hashes: int = 128
    bits: int = 8
    chunk_errors: int = 1
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            1 <= self.bits <= 8
            and 0 < self.min_percent <= 100
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "bits must be from 1 to 8, min_percent from 1 to 100, and shingle_words positive"
            )
        if len(self.chunks[-1]) <= self.chunk_errors:
            raise ValueError(
                "the signature is too short to index at this similarity; raise n_hashes or bits"
            )

    @cached_property
    def radius(self) -> int:
        """The maximum Hamming distance, in signature positions, between two candidates."""
        n = self.n_hashes
        p_mismatch = (1 - self.min_percent / 100) * (1 - 2**-self.bits)
        binomial_cdf = accumulate(
            math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n + 1)
        )
        return next(
            (
                k
                for k, probability in enumerate(binomial_cdf)
                if probability >= 1 - self.miss_rate
            ),
            n,
        )

    @cached_property
    def chunks(self) -> list[np.ndarray]:
        """The signature positions, split into chunks.

        By the pigeonhole principle, ``radius`` mismatches leave at least one chunk with at most ``chunk_errors``.
        """
        return np.array_split(
            np.arange(self.n_hashes), self.radius // (self.chunk_errors + 1) + 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return ``bits`` bits of the set's minimum hash under each of ``n_hashes`` permutations, one byte each."""
        multipliers, increments = self._permutations
        min_hashes = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                shingles[start : start + _SHINGLE_BATCH_SIZE, None] >> 32
            ).astype(np.uint32) * multipliers
            permuted += increments
            min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
        # The high bits of a minimum are almost always zero, so rehash it before truncating.
        return ((min_hashes * multipliers) >> (32 - self.bits)).astype(np.uint8)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return each signature's bucket keys: one hash per chunk and choice of ``chunk_errors`` omitted positions."""
        hashed = self._symbol_hashes[np.arange(self.n_hashes), signatures]
        key_positions = [
            list(subset)
            for chunk in self.chunks
            for subset in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        return np.stack(
            [hashed[:, positions].sum(axis=1) for positions in key_positions], axis=1
        ).view(np.int64)

    def within_radius(
        self, signatures: np.ndarray, query_row: int, candidate_rows: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidate_rows`` whose signatures are within the Hamming radius of ``query_row``'s."""
        return candidate_rows[
            np.count_nonzero(
                signatures[candidate_rows] != signatures[query_row], axis=1
            )
            <= self.radius
        ]

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Convert a binary column of signatures to a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(-1, self.n_hashes)

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        multipliers, increments = (
            _generate_hash_constants(name, self.n_hashes).astype(np.uint32)
            for name in ("factor", "shift")
        )
        return multipliers | 1, increments

    @cached_property
    def _symbol_hashes(self) -> np.ndarray:
        return _generate_hash_constants("symbol", self.n_hashes << self.bits).reshape(
            self.n_hashes, -1
        )


def _generate_hash_constants(namespace: str, count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit constants that are deterministic across machines."""
    return np.fromiter(
        (xxhash.xxh64_intdigest(namespace.encode(), seed) for seed in range(count)),
        np.uint64,
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
