"""Secret detection in text, using only column expressions.

Regex rules match common credential formats. Two character-level Markov models, one of random strings and one of
ordinary identifiers, also flag tokens that may match no rule but are far more likely under the random model.
"""

import json
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    elt,
    exists,
    explode,
    from_json,
    get,
    initcap,
    inline,
    length,
    lit,
    lower,
    md5,
    nullif,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from quarterbook.llm.expressions import let, prefix_sums, total
from quarterbook.llm.tables import expand_struct_fields

ALPHABET = string.ascii_letters + string.digits + "+/_-"
RANDOM_KIND = "random"


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags leftmost non-overlapping ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Common credential formats: an assignment to a sensitive name, a cloud access key id, and a hexadecimal key.
SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)


@dataclass(frozen=True)
class MarkovModels:
    """The log-likelihood ratio, random string versus ordinary identifier, of each transition between two
    ``ALPHABET`` characters."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats. Higher values mean it is more likely to be random."""
        lookup_table = from_json(lit(json.dumps(self.log_ratios)), "array<double>")
        return total(
            transform(_bigram_indices(token), lambda bigram: lookup_table[bigram]),
            "double",
        )


def train_markov_models(samples: DataFrame, smoothing: float = 0.01) -> MarkovModels:
    """Fit both models to labelled samples ``(token, is_random)``. Rows with a null are ignored.

    Each model is interpolated with a uniform distribution of weight ``smoothing``, so one unusual transition
    cannot dominate a token's score. If either class has no samples, no token is classified as random.
    """
    n_chars = len(ALPHABET)
    bigrams = samples.filter("is_random IS NOT NULL").select(
        "is_random", explode(_bigram_indices(col("token"))).alias("step")
    )
    counts = np.zeros((2, n_chars * n_chars))
    for is_random, bigram, count in (
        bigrams.groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), bigram] = count
    if not counts.any(axis=1).all():
        return MarkovModels((0.0,) * (n_chars * n_chars))
    counts = counts.reshape(2, n_chars, n_chars) + 0.5
    log_p_ordinary, log_p_random = np.log(
        (1 - smoothing) * counts / counts.sum(axis=2, keepdims=True)
        + smoothing / n_chars
    )
    return MarkovModels(
        tuple((log_p_random - log_p_ordinary).round(3).ravel().tolist())
    )


def build_training_samples(docs: DataFrame) -> DataFrame:
    """Generate synthetic labelled samples from the distinct words of an unlabelled corpus.

    Each word gives one ordinary sample, the word formatted in a common identifier style, and one random sample,
    the word's digest in a common key encoding.
    """
    words = regexp_extract_all(
        "text", lit("(?<![A-Za-z0-9+/])[A-Za-z][a-z]++(?![A-Z0-9+/])"), 0
    )
    vocabulary = (
        docs.select(explode(words).alias("word"))
        .select(lower("word").alias("word"))
        .distinct()
    )
    word = col("word")
    capitalized = initcap("word")
    digest = md5("word")
    base64 = rtrim(F.base64(unhex(digest)), lit("="))
    identifier_styles = [
        word,
        concat(word, capitalized),
        concat(capitalized, capitalized, pmod(crc32("word"), 100).cast("string")),
        upper(concat_ws("_", word, word)),
        *(concat_ws(separator, word, word) for separator in "_-/"),
    ]
    random_styles = [
        digest.substr(1, 16),
        base64,
        translate(base64, "+/", "-_"),
        upper(base64),
        lower(base64),
    ]

    def build_sample(styles: list[Column], is_random: bool) -> Column:
        token = elt(pmod(F.hash("word"), len(styles)) + 1, *styles)
        return struct(token.alias("token"), lit(is_random).alias("is_random"))

    return vocabulary.select(
        inline(
            array(
                build_sample(identifier_styles, False),
                build_sample(random_styles, True),
            )
        )
    )


def detect_secrets(
    docs: DataFrame,
    models: MarkovModels,
    min_length: int = 16,
    min_log_ratio: float = 12.0,
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end)`` spans in code points of ``text``, sorted by start, then rule.

    Every match of ``SECRET_RULES`` is reported. The kind ``random`` ranks after the rules and marks a sequence of
    at least ``min_length`` ``ALPHABET`` characters that contains a letter and has a log-likelihood ratio of at least
    ``min_log_ratio`` nats. Spans of different kinds may overlap.

    Null and empty texts have no secrets. Rows are processed independently: none is added, dropped or shuffled,
    regardless of its id. An existing ``secrets`` column is replaced and all other columns are preserved.
    """
    text = coalesce("text", lit(""))

    def find_rule_spans(rule: SecretRule) -> Column:
        def is_long_enough(match: Column) -> Column:
            return (
                length(regexp_extract(match, rule.pattern, rule.group))
                >= rule.min_length
            )

        return _find_match_spans(text, rule.pattern, is_long_enough)

    def is_random(token: Column) -> Column:
        return token.rlike("[A-Za-z]") & (
            models.log_likelihood_ratio(token) >= min_log_ratio
        )

    spans_by_kind = {rule.kind: find_rule_spans(rule) for rule in SECRET_RULES}
    spans_by_kind[RANDOM_KIND] = _find_match_spans(
        text, f"[A-Za-z0-9+/_-]{{{min_length},}}", is_random
    )

    def add_rank(rank: int, spans: Column) -> Column:
        return transform(spans, lambda span: array(span[0], lit(rank), span[1]))

    def to_struct(span: Column) -> Column:
        return struct(
            lit(list(spans_by_kind))[span[1]].alias("kind"),
            span[0].alias("start"),
            span[2].alias("end"),
        )

    sorted_spans = sort_array(
        concat(
            *(
                add_rank(rank, spans)
                for rank, spans in enumerate(spans_by_kind.values())
            )
        )
    )
    return expand_struct_fields(
        docs, struct(transform(sorted_spans, to_struct).alias("secrets"))
    )


def _bigram_indices(token: Column) -> Column:
    """Return the transition table index of each pair of adjacent ``ALPHABET`` characters in the token."""

    def encode_char(char: Column) -> Column:
        return nullif(position(char, lit(ALPHABET)), lit(0)) - 1

    def to_bigrams(codes: Column) -> Column:
        return transform(
            codes, lambda code, i: code * len(ALPHABET) + get(codes, i + 1)
        )

    return array_compact(let(transform(split(token, ""), encode_char), to_bigrams))


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``[start, end]`` for each match that satisfies ``predicate``, using cumulative match and gap lengths."""

    def to_span(match: Column, end: Column) -> Column:
        return when(predicate(match), array(end - length(match), end))

    def locate_matches(matches: Column) -> Column:
        segment_lengths = zip_with(
            split(text, pattern),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return when(
            exists(matches, predicate),
            array_compact(zip_with(matches, prefix_sums(segment_lengths), to_span)),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(pattern), 0), locate_matches), array()
    )
