"""Cluster companies into peer groups by the size and volatility of their expenses."""

from collections.abc import Iterator

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
)

from quarterbook.errors import ModelFitError
from quarterbook.scratch import checkpoint

NUM_SEGMENTS = 5
MIN_QUARTERS = 4
MIN_SETTLED, MAX_SPREAD = 0.95, 0.5

Point = list[float]

_ATTEMPTS, _REFINEMENTS = 5, 50
_FEATURES = ("log_size", "volatility")
# Features that agree to this many decimals differ by floating-point noise only.
_DECIMALS = 10


def build_company_features(
    expenses: DataFrame, min_quarters: int = MIN_QUARTERS
) -> DataFrame:
    """Compute the mean (``log_size``) and sample standard deviation (``volatility``) of each company's log amounts."""
    log_amounts = expenses.filter("valor_despesas > 0").selectExpr(
        "cnpj", "ln(valor_despesas) AS log_amount"
    )
    features = log_amounts.groupBy("cnpj").agg(
        count("*").alias("quarters"),
        avg("log_amount").alias("log_size"),
        expr(
            "IF(min(log_amount) = max(log_amount), 0, stddev_samp(log_amount)) AS volatility"
        ),
    )
    return features.filter(col("quarters") >= min_quarters).drop("quarters")


def segment_companies(
    expenses: DataFrame,
    num_segments: int = NUM_SEGMENTS,
    max_variance_ratio: float = MAX_SPREAD,
) -> DataFrame:
    """Add a ``segment`` to the output of :func:`build_company_features`, numbered from 1 by ascending mean size.

    Segments are k-means clusters of the standardised features. Fewer than ``num_segments`` are returned only
    if there are fewer distinct points. Raises ``ModelFitError`` unless at least ``MIN_SETTLED`` of the companies
    are nearest to their own centroid and at most ``max_variance_ratio`` of the variance is within clusters.
    """
    features = checkpoint(build_company_features(expenses))
    points = _standardise_features(features)
    distinct_points = [
        row.point
        for row in points.select("point").distinct().limit(num_segments + 1).collect()
    ]
    if not distinct_points:
        return features.withColumn("segment", lit(1))

    for centroids in _generate_initial_centroids(points, distinct_points, num_segments):
        for _ in range(_REFINEMENTS):
            assignments = points.withColumn("cluster", _nearest_centroid(centroids))
            clusters = _compute_cluster_means(assignments)
            if len(clusters) < min(num_segments, len(distinct_points)):
                break
            centroids, previous_centroids = [row.centre for row in clusters], centroids
            if _is_good_fit(assignments, centroids, max_variance_ratio):
                sorted_cluster_ids = [
                    row.cluster
                    for row in sorted(clusters, key=lambda row: row.features)
                ]
                segment = array_position(lit(sorted_cluster_ids), col("cluster")).cast(
                    "int"
                )
                return assignments.select(*features.columns, segment.alias("segment"))
            if centroids == previous_centroids:
                break
    raise ModelFitError(
        f"no {num_segments} segments were found that are both tight and settled"
    )


def _compute_cluster_means(assignments: DataFrame) -> list[Row]:
    """Collect the centroid (``centre``) and mean unscaled ``features`` of each cluster, sorted by ``cluster``."""
    centroid = array(
        *(avg(col("point")[axis]) for axis in range(len(_FEATURES)))
    ).alias("centre")
    return sorted(
        assignments.groupBy("cluster")
        .agg(centroid, array(*map(avg, _FEATURES)).alias("features"))
        .collect()
    )


def _is_good_fit(
    assignments: DataFrame, centroids: list[Point], max_variance_ratio: float
) -> bool:
    point = col("point")
    assigned_centroid = lit(centroids)[col("cluster")]
    stable_fraction, within_sum_squares, total_sum_squares = assignments.agg(
        avg((_nearest_centroid(centroids) == col("cluster")).cast("int")),
        F.sum(
            (point[0] - assigned_centroid[0]) ** 2
            + (point[1] - assigned_centroid[1]) ** 2
        ),
        F.sum(point[0] ** 2 + point[1] ** 2),
    ).first()
    return (
        stable_fraction >= MIN_SETTLED
        and within_sum_squares <= max_variance_ratio * total_sum_squares
    )


def _standardise_features(features: DataFrame) -> DataFrame:
    """Add a ``point`` array of both features scaled to zero mean and unit variance. A constant feature becomes 0."""
    values = [F.round(name, _DECIMALS) for name in _FEATURES]
    feature_stats = features.agg(
        *(struct(avg(value), stddev_pop(value)) for value in values)
    ).first()
    scaled = (
        (value - mean) / stddev if stddev else lit(0.0)
        for value, (mean, stddev) in zip(values, feature_stats, strict=True)
    )
    return features.withColumn("point", array(*scaled))


def _generate_initial_centroids(
    points: DataFrame, distinct_points: list[Point], num_segments: int
) -> Iterator[list[Point]]:
    """Yield candidate sets of initial centroids.

    Each k-means attempt uses more initialisation steps. The final fallback is the distinct points themselves,
    which leave no cluster empty and are optimal if there are at most ``num_segments`` of them.
    """
    vectors = points.select(array_to_vector(col("point")).alias("features"))
    for attempt in range(_ATTEMPTS if len(distinct_points) > num_segments else 0):
        kmeans = KMeans(
            k=num_segments,
            seed=attempt,
            initSteps=2 + 2 * attempt,
            maxIter=100,
            tol=0.005,
        )
        yield [centroid.tolist() for centroid in kmeans.fit(vectors).clusterCenters()]
    yield distinct_points[:num_segments]


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to the row's ``point``."""
    distances = (
        f"struct(pow(point[0] - {x!r}D, 2) + pow(point[1] - {y!r}D, 2) AS distance, {index} AS number)"
        for index, (x, y) in enumerate(centroids)
    )
    return expr(f"array_min(array({', '.join(distances)})).number")
