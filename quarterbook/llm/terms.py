"""Term counting for texts. A term is a lowercased sequence of letters and digits."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterbook.llm.batches import to_list_array

STEM_MARKER = "*"

_WORDS_PER_FALSE_POSITIVE = 5_000


class TermCounts:
    """Sparse term counts for a batch of texts, stored as parallel arrays ``text``, ``term`` and ``count``.

    ``term`` is an index into ``vocabulary``, which defaults to all observed terms. ``n_words`` is each text's word count.
    An out-of-vocabulary word counts towards the shortest vocabulary stem, such as ``abc*``, that it starts with.
    Stems can match by chance, so a stem is kept only if its count in a text exceeds one plus one per 5,000 words.
    """

    def __init__(self, texts: pa.Array, vocabulary: pa.Array | None = None):
        # Split on whitespace first, which is cheap, so that the regex runs only once per distinct token.
        token_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
        tokens = token_lists.flatten().dictionary_encode()
        parts = pc.split_pattern_regex(
            pc.utf8_lower(tokens.dictionary), r"[^\pL\pN\pM]+"
        )
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        words = parts.flatten().filter(is_word)
        word_to_token = pc.list_parent_indices(parts).to_numpy()[is_word]

        self.vocabulary = pc.unique(words) if vocabulary is None else vocabulary
        n_tokens = len(tokens.dictionary)
        n_terms = max(len(self.vocabulary), 1)
        term_indices = _lookup_term_indices(words, self.vocabulary)
        terms_by_token = to_list_array(
            term_indices[term_indices >= 0],
            np.bincount(word_to_token[term_indices >= 0], minlength=n_tokens),
        )

        token_to_text = pc.list_parent_indices(token_lists).to_numpy()
        term_lists = terms_by_token.take(tokens.indices)
        text_indices = np.repeat(token_to_text, term_lists.value_lengths().to_numpy())
        pair_keys, counts = np.unique(
            text_indices * n_terms + term_lists.flatten().to_numpy(), return_counts=True
        )
        is_stem = pc.ends_with(self.vocabulary, STEM_MARKER).to_numpy(
            zero_copy_only=False
        )
        words_per_token = np.bincount(word_to_token, minlength=n_tokens)[
            tokens.indices.to_numpy()
        ]
        self.n_words = np.bincount(token_to_text, words_per_token, len(texts)).astype(
            np.int64
        )
        keep_mask = (
            counts > 1 + self.n_words[pair_keys // n_terms] // _WORDS_PER_FALSE_POSITIVE
        ) | ~is_stem[pair_keys % n_terms]
        (self.text, self.term), self.count = (
            np.divmod(pair_keys[keep_mask], n_terms),
            counts[keep_mask],
        )


def _lookup_term_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, falling back to its shortest matching stem, or -1 if neither is present."""
    indices = pc.index_in(words, vocabulary)
    stem_lengths = (
        pc.utf8_length(
            vocabulary.filter(pc.ends_with(vocabulary, STEM_MARKER))
        ).to_numpy()
        - 1
    )
    for length in np.unique(stem_lengths):
        indices = pc.coalesce(
            indices,
            pc.index_in(
                pc.utf8_replace_slice(words, length, 2**31 - 1, STEM_MARKER), vocabulary
            ),
        )
    return indices.fill_null(-1).to_numpy()
