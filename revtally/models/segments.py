"""Segment customers by tenure, spend and number of services using k-means.

K-means is sensitive to initialization, and each run on the full data takes many passes. Restarts
therefore run on a coarse, fixed-size grid, and only the best result is refined on the full data.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, struct

from revtally.functions.snapshot import has_valid_tenure, is_paying, normalized_equals
from revtally.models.newton import first_moments
from revtally.schemas import SNAPSHOT_SERVICES
from revtally.sources.workspace import scratch

FEATURES = ("tenure", "monthly_charges", "services")

_SCALED_FEATURES = tuple(f"{feature}_z" for feature in FEATURES)

# Grid resolution (cells per standard deviation) and extent (cells on each side of the mean).
_CELLS_PER_DEVIATION, _GRID_REACH = 5, 20

_NUM_RESTARTS = 12
_MAX_PASSES = 100

# Refinement stops when another iteration would reassign at most this fraction of customers.
_CONVERGENCE_TOLERANCE = 0.01

# Squared distances below this are floating-point error from averaging identical points.
_SQUARED_DISTANCE_EPSILON = 1e-24


def assign_customer_segments(snapshot: DataFrame, num_segments: int = 6) -> DataFrame:
    """Assign a zero-based segment ID to each paying customer with a valid tenure."""
    service_count = sum(
        normalized_equals(name).cast("int") for name in SNAPSHOT_SERVICES
    )
    customers = snapshot.filter(is_paying() & has_valid_tenure()).select(
        "customer_id", "tenure", "monthly_charges", service_count.alias("services")
    )
    with scratch(snapshot.sparkSession) as materialize:
        points = materialize(
            customers.groupBy(*FEATURES).agg(count("*").alias("weight"))
        )
        scaled_cols = _standardize_features(points)
        if scaled_cols is None:
            return customers.withColumn("segment", lit(0))
        points = points.withColumns(scaled_cols)
        centroids = _refine_centroids(
            points, _init_centroids(points, num_segments), num_segments
        )
    segmented = customers.withColumns(scaled_cols).withColumn(
        "segment", _nearest_centroid(centroids)["segment"]
    )
    return segmented.drop(*_SCALED_FEATURES)


def _standardize_features(points: DataFrame) -> dict[str, Column] | None:
    """Return a z-score expression per feature (0 if constant), or None if ``points`` is empty."""
    if points.isEmpty():
        return None
    summary = Summarizer.metrics("mean", "std", "min", "max").summary(
        array_to_vector(array(*FEATURES).cast("array<double>")),
        col("weight").cast("double"),
    )
    feature_stats = zip(
        _SCALED_FEATURES, FEATURES, *points.agg(summary).first()[0], strict=True
    )
    return {
        scaled_name: (
            (col(feature) - float(mean)) / float(std)
            if min_value < max_value
            else lit(0.0)
        )
        for scaled_name, feature, mean, std, min_value, max_value in feature_stats
    }


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``segment`` ID."""

    def build_distance_struct(segment_id: int, centroid: np.ndarray) -> str:
        diffs = (
            f"({feature} - {float(coord)!r}D)"
            for feature, coord in zip(_SCALED_FEATURES, centroid, strict=True)
        )
        distance = " + ".join(f"{diff} * {diff}" for diff in diffs)
        return f"struct({distance} AS distance, {segment_id} AS segment)"

    return expr(
        f"array_min(array({', '.join(build_distance_struct(*c) for c in enumerate(centroids))}))"
    )


def _init_centroids(points: DataFrame, num_segments: int) -> np.ndarray:
    """Return the centroids from the best of several weighted k-means runs on the grid cell means."""
    bin_exprs = (
        f"floor({feature} * {_CELLS_PER_DEVIATION})" for feature in _SCALED_FEATURES
    )
    cell_keys = (
        expr(f"least(greatest({bin_expr}, -{_GRID_REACH}), {_GRID_REACH})")
        for bin_expr in bin_exprs
    )
    cells = sorted(
        points.groupBy(*cell_keys)
        .agg(first_moments("weight", ("1D", *_SCALED_FEATURES)))
        .collect()
    )
    sums = np.array([row[-1] for row in cells])
    weights = sums[:, 0]
    means = sums[:, 1:] / sums[:, :1]
    rng = np.random.default_rng(0)
    runs = (
        _run_grid_kmeans(means, weights, num_segments, rng)
        for _ in range(_NUM_RESTARTS)
    )
    centroids = min(runs, key=lambda run: run[0])[1]
    return centroids[np.lexsort(centroids.T[::-1])]


def _run_grid_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means once with k-means++ initialization and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, cells.shape[1])), weights
    while len(centroids) < num_segments and sampling_weights.sum() > 0:
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    labels = None
    for _ in range(_MAX_PASSES):
        prev_labels = labels
        labels = squared_distances(centroids).argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        for segment_id in np.unique(labels):
            mask = labels == segment_id
            centroids[segment_id] = np.average(
                cells[mask], axis=0, weights=weights[mask]
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _refine_centroids(
    points: DataFrame, centroids: np.ndarray, num_segments: int
) -> np.ndarray:
    """Run Lloyd's algorithm on all points.

    A missing or empty cluster is reseeded at the point farthest from its nearest centroid.
    """
    prev_centroids = None
    for _ in range(_MAX_PASSES):
        prev_segment = (
            lit(-1)
            if prev_centroids is None
            else _nearest_centroid(prev_centroids)["segment"]
        )
        cluster_stats = sorted(
            points.withColumns(
                {"nearest": _nearest_centroid(centroids), "before": prev_segment}
            )
            .groupBy("nearest.segment")
            .agg(
                first_moments("weight", ("1D", *_SCALED_FEATURES)).alias("sums"),
                expr("sum(if(before = nearest.segment, 0, weight)) AS moved"),
                F.max(struct("nearest.distance", *_SCALED_FEATURES)).alias("worst"),
            )
            .collect()
        )
        sums = np.array([row.sums for row in cluster_stats])
        means = sums[:, 1:] / sums[:, :1]
        max_distance, *farthest_point = max(row.worst for row in cluster_stats)
        if (
            len(cluster_stats) < num_segments
            and max_distance > _SQUARED_DISTANCE_EPSILON
        ):
            prev_centroids = None
            centroids = np.vstack([means, farthest_point])
        elif (
            sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_TOLERANCE * sums[:, 0].sum()
        ):
            return prev_centroids
        else:
            prev_centroids, centroids = centroids, means
    raise ArithmeticError(f"the segments did not settle in {_MAX_PASSES} passes")
