"""Toxicity scoring with a k-nearest-neighbours classifier over exact TF-IDF cosine similarity.

Only a few words make a text toxic, so neighbours computed over all terms would merely share its topic. The
vocabulary is therefore limited to words associated with the toxic label, plus stems whose rarer words show that
association when pooled. An extra term holds the total word count, so a single match in a long text has little weight.
Neighbours vote with inverse-distance weights, and Platt scaling calibrates the vote into a probability.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from quarterbook.llm.batches import to_list_array, split_batches_by_text_size
from quarterbook.llm.block_max import BlockMaxIndex, SparseVector
from quarterbook.llm.minhash import compute_shingle_sets
from quarterbook.llm.tables import sample_labelled_docs, save
from quarterbook.llm.terms import STEM_MARKER, TermCounts

_NEIGHBOUR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic_share": pa.float64()}
)
_SCORE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(_NEIGHBOUR_TYPE),
    }
)
_LEAST_DISTANCE, _OTHER_WORDS_WEIGHT = 0.05, 0.5
_FAMILY_WORDS = 3
_COPY_JACCARD = 0.5
_NEWTON_STEPS = 30
_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class ClassifierConfig:
    """Classifier hyperparameters. ``max_examples`` and ``max_terms`` limit the size of the index sent to each executor.

    A word is selected for the vocabulary if it is at least ``word_ratio`` times as frequent in toxic examples as in
    clean ones and its G-statistic reaches ``word_significance``. Stems use stricter thresholds because non-toxic
    words may share them.
    """

    k: int = 10
    max_examples: int = 50_000
    max_terms: int = 5_000
    word_ratio: float = 6.0
    word_significance: float = 15.0
    stem_ratio: float = 18.0
    stem_significance: float = 20.0


def score(
    docs: DataFrame,
    labelled_docs: DataFrame,
    labels: DataFrame,
    config: ClassifierConfig = ClassifierConfig(),
) -> DataFrame:
    """Return ``doc_id``, a toxicity ``score`` from 0 to 1, and the supporting evidence for each row of ``docs``.

    Training examples are sampled from ``labels`` (``doc_id``, ``toxic``), with their texts in ``labelled_docs``.
    Document frequencies are computed over all ``docs``. The evidence is the text's vocabulary ``terms``, by descending
    weight, and its ``neighbours``: ``(doc_id, cosine, toxic_share)``. Examples with identical vectors vote as a group.

    A row's score depends only on its text, which is never truncated. A null or empty text has no neighbours and is
    scored as a vote of 0. Labels other than 0 and 1 are ignored, and with no labels every score is 0. Rows with null
    or duplicate ids are scored normally. Extra columns are ignored, and empty input returns no rows.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "toxic IN (0, 1)"
    )
    examples = _deduplicate_examples(
        sample_labelled_docs(
            labelled_docs.select("doc_id", "text"), valid_labels, config.max_examples
        )
    )
    vocabulary = _select_discriminative_terms(examples, config)
    doc_term_counts = save(
        _count_terms(docs.select(col("doc_id").cast("bigint"), "text"), vocabulary),
        "term-counts",
    )
    example_term_counts = _count_terms(examples, vocabulary).toArrow()
    classifier = _Classifier(
        vocabulary,
        _compute_idf(doc_term_counts, len(vocabulary)),
        example_term_counts,
        config.k,
    )
    return doc_term_counts.mapInArrow(
        classifier.score_batches, from_arrow_schema(_SCORE_SCHEMA)
    )


def drop_toxic(docs: DataFrame, scores: DataFrame, threshold: float) -> DataFrame:
    """Drop the rows of ``docs`` whose id has a score of at least ``threshold``, preserving all columns."""
    toxic_ids = save(scores.where(col("score") >= threshold).select("doc_id"), "toxic")
    return docs.join(
        toxic_ids, docs["doc_id"].eqNullSafe(toxic_ids["doc_id"]), "left_anti"
    )


class _Classifier:
    """A k-NN classifier over indexed training examples, with logistic calibration of their votes."""

    def __init__(
        self, vocabulary: pa.Array, idf: np.ndarray, examples: pa.Table, k: int
    ):
        self._terms = vocabulary.to_pylist()
        self._idf = idf
        self._k = k
        vectors = self._vectors(examples)
        # Deduplicate identical vectors. Sorting by highest-weighted term puts similar rows in the same index block.
        sort_keys = [
            b"%08d" % max(zip(weights, terms, strict=True), default=(0, 0))[1]
            for terms, weights in vectors
        ]
        sort_keys = np.array(
            [
                key + _vector_key(vector)
                for key, vector in zip(sort_keys, vectors, strict=True)
            ],
            object,
        )
        _, first_indices, row_ids, self._sizes = np.unique(
            sort_keys, return_index=True, return_inverse=True, return_counts=True
        )
        self._toxic = np.bincount(
            row_ids, examples["toxic"].to_numpy(), len(first_indices)
        )
        self._doc_ids = np.full(len(first_indices), np.iinfo(np.int64).max)
        np.minimum.at(self._doc_ids, row_ids, examples["doc_id"].to_numpy())
        unique_vectors = [vectors[i] for i in first_indices]
        self._index = BlockMaxIndex(unique_vectors, len(idf) + 1)
        self._slope, self._intercept = fit_logistic(
            *np.array(list(self._held_out_votes(unique_vectors))).reshape(-1, 3).T
        )

    def score_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = self._vectors(batch)
            unique_vectors = {_vector_key(vector): vector for vector in vectors}
            predictions = {
                key: self._verdict(vector) for key, vector in unique_vectors.items()
            }
            scores = pa.RecordBatch.from_pylist(
                [predictions[_vector_key(vector)] for vector in vectors], _SCORE_SCHEMA
            )
            yield scores.set_column(0, "doc_id", batch["doc_id"])

    def _vectors(self, term_counts: pa.Table | pa.RecordBatch) -> list[SparseVector]:
        """Build L2-normalised TF-IDF vectors with log-scaled term frequency. The last term is the total word count."""
        idf = np.append(self._idf, _OTHER_WORDS_WEIGHT)
        vectors = []
        all_terms, all_counts = (
            term_counts[name].to_numpy(zero_copy_only=False)
            for name in ("terms", "counts")
        )
        for terms, counts in zip(all_terms, all_counts, strict=True):
            weights = (1 + np.log(counts)) * idf[terms]
            vectors.append(SparseVector(terms, weights / np.sqrt(weights @ weights)))
        return vectors

    def _verdict(self, vector: SparseVector) -> dict:
        rows, cosines = self._index.search(vector, self._k)
        group_sizes = self._sizes[rows]
        toxic_shares = self._toxic[rows] / self._sizes[rows]
        neighbours = zip(self._doc_ids[rows], cosines, toxic_shares, strict=True)
        ranked_terms = vector.terms[np.argsort(-vector.weights)]
        return {
            "score": _sigmoid(
                self._slope * self._vote(cosines, group_sizes, self._toxic[rows])
                + self._intercept
            ),
            "terms": [
                self._terms[term] for term in ranked_terms if term < len(self._terms)
            ],
            "neighbours": list(
                compress(neighbours, group_sizes.cumsum() - group_sizes < self._k)
            ),
        }

    def _vote(
        self, cosines: np.ndarray, group_sizes: np.ndarray, toxic_counts: np.ndarray
    ) -> float:
        """Return the toxic share of the ``k`` nearest examples, weighted by inverse distance.

        Identical examples at the cutoff share the remaining slots. If there are exact matches, only they vote, so
        other neighbours never override the label of an identical text.
        """
        slots = np.clip(self._k - (group_sizes.cumsum() - group_sizes), 0, group_sizes)
        exact_match_slots = slots * (cosines > 1 - 1e-12)
        weights = (
            exact_match_slots
            if exact_match_slots.any()
            else slots / (1 - cosines + _LEAST_DISTANCE)
        )
        return (
            float(
                np.average(toxic_counts / np.maximum(group_sizes, 1), weights=weights)
            )
            if weights.any()
            else 0.0
        )

    def _held_out_votes(
        self, unique_vectors: list[SparseVector]
    ) -> Iterator[tuple[float, int, float]]:
        """Yield the leave-one-out vote, label and example count for each distinct (vector, label) pair."""
        for query_row, vector in enumerate(unique_vectors):
            rows, cosines = self._index.search(vector, self._k + 1)
            for label, count in enumerate(
                (
                    self._sizes[query_row] - self._toxic[query_row],
                    self._toxic[query_row],
                )
            ):
                if count:
                    group_sizes = self._sizes[rows] - (rows == query_row)
                    toxic_counts = self._toxic[rows] - label * (rows == query_row)
                    yield self._vote(cosines, group_sizes, toxic_counts), label, count


def fit_logistic(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit P(label = 1 | vote) with Platt scaling and return the slope and intercept. The slope is never negative."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    if not n_toxic:
        return 0.0, -np.inf
    # Label smoothing keeps the coefficients finite when the votes separate the classes perfectly.
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones_like(votes)])
    coefficients = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(features @ coefficients)
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, features.T @ (counts * (targets - probabilities))
        )
    return (
        tuple(coefficients)
        if coefficients[0] > 0
        else (0.0, np.log((n_toxic + 1) / (n_clean + 1)))
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _vector_key(vector: SparseVector) -> bytes:
    return vector.terms.tobytes() + vector.weights.tobytes()


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Remove near-duplicate examples, which would make every word of a frequently copied toxic text look toxic.

    Examples are bucketed by label and minimum shingle hash (``family``). Each bucket is processed in text order,
    comparing every example with those already retained from that bucket.
    """

    def add_bucket_key(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            min_hashes = [
                shingles[:1].tobytes()
                for shingles in compute_shingle_sets(batch["text"], _FAMILY_WORDS)
            ]
            yield batch.append_column("family", pa.array(min_hashes, pa.binary()))

    def drop_near_duplicates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, retained_shingles = None, []
        for batch in split_batches_by_text_size(batches):
            bucket_keys = zip(
                batch["family"].to_pylist(), batch["toxic"].to_pylist(), strict=True
            )
            keep_mask = []
            for key, shingles in zip(
                bucket_keys,
                compute_shingle_sets(batch["text"], _FAMILY_WORDS),
                strict=True,
            ):
                if key != current_key:
                    current_key, retained_shingles = key, []
                keep_mask.append(
                    not any(
                        _is_near_duplicate(shingles, other)
                        for other in retained_shingles
                    )
                )
                if keep_mask[-1]:
                    retained_shingles.append(shingles)
            yield batch.filter(pa.array(keep_mask, pa.bool_()))

    bucketed_examples = examples.select(
        col("doc_id").cast("bigint"), "text", "toxic"
    ).mapInArrow(add_bucket_key, "doc_id bigint, text string, toxic int, family binary")
    sorted_examples = bucketed_examples.repartition(
        "family", "toxic"
    ).sortWithinPartitions("family", "toxic", "text", "doc_id")
    return save(
        sorted_examples.mapInArrow(drop_near_duplicates, bucketed_examples.schema).drop(
            "family"
        ),
        "examples",
    )


def _is_near_duplicate(shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
    min_size, max_size = sorted((len(shingles), len(other_shingles)))
    if min_size < _COPY_JACCARD * max_size:
        return False
    intersection_size = len(
        np.intersect1d(shingles, other_shingles, assume_unique=True)
    )
    return intersection_size >= _COPY_JACCARD * (
        min_size + max_size - intersection_size
    )


def _select_discriminative_terms(
    examples: DataFrame, config: ClassifierConfig
) -> pa.Array:
    """Select the vocabulary from each term's document frequency in toxic and clean examples."""

    def count_by_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            term_counts = TermCounts(batch["text"])
            is_toxic, n_terms = batch["toxic"].to_numpy()[term_counts.text] == 1, len(
                term_counts.vocabulary
            )
            toxic, clean = (
                np.bincount(term_counts.term[mask], minlength=n_terms)
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": term_counts.vocabulary, "toxic": toxic, "clean": clean}
            )

    n_toxic, n_clean = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") == 0)
    ).first()
    if not (n_toxic and n_clean):
        return pa.array([], pa.string())
    partial_counts = examples.mapInArrow(
        count_by_label, "term string, toxic bigint, clean bigint"
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    counts = save(partial_counts.groupBy("term").agg(*sum_exprs), "term-labels")
    words = counts.withColumn(
        "significance", _g_statistic(n_toxic, n_clean, config.word_ratio)
    )
    is_significant = col("significance") >= config.word_significance

    stem_candidates = (
        words.where(~is_significant)
        .withColumn("n", explode(lit(list(_STEM_LENGTHS))))
        .where("n <= length(term)")
    )
    stem_counts = stem_candidates.groupBy(
        concat(left("term", "n"), lit(STEM_MARKER)).alias("term")
    ).agg(*sum_exprs)
    stems = stem_counts.withColumn(
        "significance",
        _g_statistic(*counts.agg(*sum_exprs).fillna(0).first(), config.stem_ratio),
    )
    significant_terms = words.where(is_significant).union(
        stems.where(col("significance") >= config.stem_significance)
    )
    top_terms = significant_terms.orderBy(desc("significance"), "term").take(
        config.max_terms
    )
    return pa.array([row.term for row in top_terms], pa.string())


def _g_statistic(total_toxic: int, total_clean: int, min_ratio: float) -> Column:
    """Compute the G-statistic of a term's ``toxic`` and ``clean`` counts.

    The result is 0 unless the term's toxic rate is at least ``min_ratio`` times its clean rate.
    """

    def log_likelihood(count_a: Column, count_b: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (count_a + count_b))).otherwise(0)
            for count in (count_a, count_b)
        )

    toxic, clean = col("toxic"), col("clean")
    alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    statistic = 2 * (
        alt_log_likelihood - log_likelihood(lit(total_toxic), lit(total_clean))
    )
    return when(
        toxic * float(total_clean) >= min_ratio * clean * total_toxic, statistic
    ).otherwise(0)


def _count_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``text`` with ``terms`` and ``counts`` arrays. An extra term after the vocabulary holds the word count."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            term_counts = TermCounts(batch["text"], vocabulary)
            lengths = np.bincount(term_counts.text, minlength=batch.num_rows)
            has_words = term_counts.n_words > 0
            end_offsets = lengths.cumsum()[has_words]
            terms = to_list_array(
                np.insert(term_counts.term, end_offsets, len(vocabulary)),
                lengths + has_words,
            )
            counts = to_list_array(
                np.insert(
                    term_counts.count, end_offsets, term_counts.n_words[has_words]
                ),
                lengths + has_words,
            )
            yield batch.drop_columns("text").append_column(
                "terms", terms
            ).append_column("counts", counts)

    return docs.mapInArrow(
        count_batches,
        f"{docs.drop('text').schema.toDDL()}, terms array<bigint>, counts array<bigint>",
    )


def _compute_idf(term_counts: DataFrame, n_terms: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary term, ignoring texts with no words."""
    doc_frequencies = np.zeros(n_terms + 1)
    for term, count in (
        term_counts.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    ):
        doc_frequencies[term] = count
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))
