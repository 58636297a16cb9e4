"""Resample a corpus to target domain weights using probabilistic domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the domains.
Projected gradient descent then fits a per-document sampling rate (its expected number of copies) so that each
domain's expected token count meets its target. All row-level work uses column expressions and aggregations.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    exp,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    lower,
    pmod,
    shiftrightunsigned,
    sqrt,
    transform,
    when,
    xxhash64,
)

from quarterbook.llm.expressions import let, total, split_words
from quarterbook.llm.tables import save, join_doc_attributes

logger = logging.getLogger(__name__)

NUM_WORD_BUCKETS = 2**17

# Leave headroom: targeting the scarcest domain's full capacity would over-constrain the fit.
_HEADROOM_FACTOR = 0.95
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model over hashed words. ``weights`` has up to ``NUM_WORD_BUCKETS`` rows, with a ``log_p`` per domain."""

    domains: tuple[str, ...]
    log_priors: tuple[float, ...]
    weights: DataFrame


def train_classifier(examples: DataFrame, domains: Sequence[str]) -> DomainClassifier:
    """Train a classifier for ``domains`` on labelled ``(text, domain)`` rows, ignoring null and unlisted domains.

    A domain with no training words is never predicted. If no domain has any, every text gets a uniform posterior.
    """
    domain_counts = [count_if(col("domain") == domain) for domain in domains]
    labelled_words = _explode_word_buckets(
        examples.filter(col("domain").isin(list(domains))), "domain"
    ).dropna()
    counts = save(
        labelled_words.groupBy("bucket").agg(array(*domain_counts).alias("n")),
        "domain-words",
    )
    sizes = [
        size or 0
        for size in counts.agg(
            *(F.sum(col("n")[i]) for i in range(len(domains)))
        ).first()
    ]

    # Smooth each domain towards the pooled frequencies so that rare words do not favour small domains.
    pooled_freq = total(col("n")) / max(sum(sizes), 1)
    log_p = array(
        *(
            log(0.9 * col("n")[i] / max(size, 1) + 0.1 * pooled_freq)
            for i, size in enumerate(sizes)
        )
    )
    log_priors = [
        math.log(size / sum(sizes)) if size else -math.inf if any(sizes) else 0.0
        for size in sizes
    ]
    return DomainClassifier(
        tuple(domains), tuple(log_priors), counts.select("bucket", log_p.alias("log_p"))
    )


def predict_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return the word count ``n_tokens`` and the ``posterior`` (in ``classifier.domains`` order) for each ``doc_id``.

    Words are not independent, so the log-likelihood of n words is divided by sqrt(n + 1). Null or empty text has
    no tokens and gets the prior. Rows that share an id, including a null id, are combined into one document.
    """
    indices = range(len(classifier.domains))
    weighted_words = _explode_word_buckets(docs, "doc_id").join(
        broadcast(classifier.weights), "bucket", "left"
    )
    doc_totals = weighted_words.groupBy("doc_id").agg(
        count("bucket").alias("n_tokens"),
        array(*(F.sum(col("log_p")[i]) for i in indices)).alias("evidence"),
    )
    tempered = [
        coalesce(col("evidence")[i], lit(0.0)) / sqrt(col("n_tokens") + 1)
        for i in indices
    ]
    scores = array(
        *(
            evidence + prior
            for evidence, prior in zip(tempered, classifier.log_priors, strict=True)
        )
    )
    exp_scores = let(
        scores,
        lambda scores: transform(scores, lambda score: exp(score - array_max(scores))),
    )
    posterior = let(
        exp_scores,
        lambda exp_scores: transform(
            exp_scores, lambda x: x / total(exp_scores, "double")
        ),
    )
    return doc_totals.select("doc_id", "n_tokens", posterior.alias("posterior"))


def fit_sampling_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 200,
) -> DataFrame:
    """Fit a ``rate`` in ``[0, max_rate]`` for each row of :func:`predict_domain_posteriors` by least squares.

    The target for domain d is the share ``weights[d]`` of ``total_tokens``, and its expected token count is the sum
    of ``rate * n_tokens * posterior[d]``. Each squared residual is divided by the domain's available tokens, and each
    document's gradient by its token count. This bounds the curvature by 1, so a unit step size converges. Each step
    runs one aggregation. Fitting stops when every residual is within ``tolerance * total_tokens`` or progress stalls.

    ``total_tokens`` defaults to the corpus size, or less if the scarcest domain cannot fill its share. The weight of
    a domain with no tokens is redistributed to the others. Infeasible targets log a warning and get the closest mix.
    """
    if min(weights) < 0 or not any(weights):
        raise ValueError("weights must not be negative, and one must be positive")
    rates = save(posteriors, "memberships").withColumn("rate", lit(1.0))
    available = _compute_expected_tokens(rates, len(weights))
    shares = np.where(available >= 1, weights, 0.0)
    if not shares.any():
        return rates.withColumn("rate", lit(0.0))
    shares /= shares.sum()
    if total_tokens is None:
        feasible_tokens = (
            _HEADROOM_FACTOR
            * max_rate
            * (available[shares > 0] / shares[shares > 0]).min()
        )
        total_tokens = min(available.sum(), feasible_tokens)

    return _run_gradient_descent(
        rates,
        available,
        shares * total_tokens,
        max_rate,
        tolerance * total_tokens,
        max_steps,
    )


def plan_mix(
    docs: DataFrame,
    examples: DataFrame,
    target_weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_tokens``, ``posterior``, predicted ``domain``, ``rate`` and sampled ``copies`` for each ``doc_id``.

    ``target_weights`` maps each domain of the labelled ``examples`` to its weight. ``copies`` is the rate rounded up
    or down using a hash of the id, so reruns are deterministic. Ties between domains resolve to the first one listed.
    Only ``doc_id`` and ``text`` are read, and empty input produces an empty plan.
    """
    classifier = train_classifier(examples, list(target_weights))
    rates = fit_sampling_rates(
        predict_domain_posteriors(docs, classifier),
        list(target_weights.values()),
        total_tokens,
        max_rate,
    )
    argmax = array_position("posterior", array_max("posterior")).cast("int")
    uniform_sample = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 24) / 2**40
    return rates.withColumns(
        {
            "domain": element_at(lit(list(target_weights)), argmax),
            "copies": floor(col("rate") + uniform_sample).cast("int"),
        }
    )


def resample(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, the number of times given by the plan's ``copies`` column."""
    docs_with_copies = join_doc_attributes(docs, plan.select("doc_id", "copies"))
    return docs_with_copies.select(
        "doc", explode(array_repeat(lit(0), col("copies")))
    ).select("doc.*")


def _run_gradient_descent(
    rates: DataFrame,
    available: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    abs_tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Run projected gradient descent from uniform rates, with Nesterov momentum and adaptive restarts."""
    initial_rate = min(float(targets.sum() / available.sum()), max_rate)
    scale = np.maximum(available, 1)
    rates = rates.withColumns(
        {"rate": lit(initial_rate), "last_rate": lit(initial_rate)}
    )
    residual = prev_residual = initial_rate * available - targets
    steps_since_restart = 0
    for step in range(1, max_steps + 1):
        momentum = steps_since_restart / (steps_since_restart + 3)
        gradients = (
            (residual + momentum * (residual - prev_residual)) / scale
        ).tolist()
        lookahead = col("rate") + momentum * (col("rate") - col("last_rate"))
        updated = lookahead - sum(
            col("posterior")[i] * gradient for i, gradient in enumerate(gradients)
        )
        projected = least(greatest(updated, lit(0.0)), lit(max_rate))
        rates = rates.withColumns({"rate": projected, "last_rate": col("rate")})
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = save(rates, "rates")
        prev_residual = residual
        residual = _compute_expected_tokens(rates, len(targets)) - targets
        has_stalled = 100 * np.abs(residual - prev_residual).max() <= abs_tolerance
        if np.abs(residual).max() <= abs_tolerance or (
            has_stalled and not steps_since_restart
        ):
            break
        steps_since_restart = (
            0
            if has_stalled or sum(residual**2 / scale) > sum(prev_residual**2 / scale)
            else steps_since_restart + 1
        )
    if np.abs(residual).max() > abs_tolerance:
        logger.warning(
            "the closest mix found misses its targets by %s tokens",
            residual.round().tolist(),
        )
    return rates.drop("last_rate")


def _explode_word_buckets(df: DataFrame, key_col: str) -> DataFrame:
    """Explode ``text`` into one row per word with its hash ``bucket``. Text with no words yields one null bucket."""
    exploded = df.select(
        key_col, explode_outer(split_words(lower("text"))).alias("word")
    )
    return exploded.select(
        key_col,
        when(isnotnull("word"), pmod(xxhash64("word"), NUM_WORD_BUCKETS)).alias(
            "bucket"
        ),
    )


def _compute_expected_tokens(rates: DataFrame, n_domains: int) -> np.ndarray:
    sums = rates.agg(
        *(
            F.sum(col("rate") * col("n_tokens") * col("posterior")[i])
            for i in range(n_domains)
        )
    )
    return np.array([tokens or 0.0 for tokens in sums.first()])
