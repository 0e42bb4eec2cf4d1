"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features.

Each k-means iteration is one Spark aggregation. To reduce the number of iterations, centroids are
initialized from a customer histogram whose size is bounded by its grid, regardless of data volume.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import metrics, utc
from tillstream.functions.lifecycle import has_status
from tillstream.schemas import DOUBLE, INT, TEXT, TOTAL_AMOUNT, build_schema
from tillstream.tables import TableSpec
from tillstream.workspace import materialize

logger = logging.getLogger(__name__)

# Each feature (named in ``figure``) is standardized as (ln(1 + value) - mean) * scale.
SEGMENT_MODEL = TableSpec(
    "customer_segment_model",
    build_schema(
        {
            "segment": INT,
            "figure": TEXT,
            "mean": DOUBLE,
            "scale": DOUBLE,
            "centre": DOUBLE,
        }
    ),
    key=("segment", "figure"),
)

_FEATURES = ("orders_count", "revenue", "idle_days")

# Histogram bins are a quarter of a standard deviation wide, with at most 41 per axis.
_CELLS_PER_DEVIATION, _OUTERMOST_CELL = 4, 20
_NUM_INITS = 8

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def compute_rfm_features(events: DataFrame) -> DataFrame:
    """Return each paying customer's order count, revenue and whole days since last payment, as of the last load."""
    as_of = utc.timestamp_literal(
        events.agg(F.unix_micros(F.max("loaded_at"))).first()[0]
    )
    idle_days = F.greatest(
        utc.whole_periods_between(F.max("event_time"), as_of, utc.DAY), F.lit(0)
    ).alias("idle_days")
    features = [metrics.orders_count(), metrics.revenue(TOTAL_AMOUNT), idle_days]
    return materialize(
        events.where(has_status("paid")).groupBy("customer_id").agg(*features)
    ).frame


def train_segments(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Fit the scaler and centroids. Segments are numbered in descending order of centroid revenue."""
    means, scales = _fit_scaler(customers)
    points = customers.select(_scale_features(means, scales))

    bin_means, bin_counts = _compute_group_means(
        points, [_histogram_bin(name) for name in _FEATURES]
    )
    centroids = _refine_centroids(
        points, _initialize_centroids(bin_means, bin_counts, num_segments)
    )

    sorted_centroids = sorted(
        centroids.tolist(), key=lambda centroid: -centroid[_FEATURES.index("revenue")]
    )
    rows = [
        (segment, *values)
        for segment, centroid in enumerate(sorted_centroids, 1)
        for values in zip(_FEATURES, means, scales, centroid)
    ]
    entries = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return customers.sparkSession.tvf.inline(
        entries.cast(f"array<{SEGMENT_MODEL.schema.simpleString()}>")
    )


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each customer the ``segment`` of the nearest centroid. Collects the model (three rows per segment)."""
    model_rows = sorted(
        model.collect(), key=lambda row: (row.segment, _FEATURES.index(row.figure))
    )
    if not model_rows:
        return customers.withColumn("segment", F.lit(1))
    scaler_rows = model_rows[: len(_FEATURES)]
    point = _scale_features(
        [row.mean for row in scaler_rows], [row.scale for row in scaler_rows]
    )
    centroids = np.reshape([row.centre for row in model_rows], (-1, len(_FEATURES)))
    return (
        customers.select("*", point)
        .withColumn("segment", _nearest_centroid(centroids))
        .drop("point")
    )


def _fit_scaler(customers: DataFrame) -> tuple[list[float], list[float]]:
    """Return the mean and inverse standard deviation of each log feature. Constant features get scale 0."""
    log_features = [F.log1p(name).cast("decimal(11,9)") for name in _FEATURES]
    moments = [
        F.struct(F.sum(col), F.sum(col * col), F.min(col) < F.max(col))
        for col in log_features
    ]
    count, *feature_stats = customers.agg(F.count("*"), *moments).first()

    means, scales = [], []
    for total, sum_squares, has_variance in feature_stats:
        mean = total / count if count else 0
        means.append(float(mean))
        scales.append(
            float(sum_squares / count - mean**2) ** -0.5 if has_variance else 0.0
        )
    return means, scales


def _scale_features(means: list[float], scales: list[float]) -> Column:
    scaled = [
        ((F.log1p(name) - mean) * scale).alias(name)
        for name, mean, scale in zip(_FEATURES, means, scales)
    ]
    return F.struct(*scaled).alias("point")


def _histogram_bin(feature: str) -> Column:
    """Return the point's bin index for ``feature``, clamped to the histogram range."""
    bin_index = F.floor(F.col("point")[feature] * _CELLS_PER_DEVIATION)
    return F.least(
        F.greatest(bin_index, F.lit(-_OUTERMOST_CELL)), F.lit(_OUTERMOST_CELL)
    )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the one-based index of the centroid nearest to the row's point."""
    candidates = []
    for index, centroid in enumerate(centroids.tolist(), 1):
        distance = " + ".join(
            f"pow(point.{name} - ({value!r}D), 2)"
            for name, value in zip(_FEATURES, centroid)
        )
        candidates.append(F.expr(f"struct({distance} AS distance, {index} AS number)"))
    return F.array_min(F.array(*candidates))["number"]


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the centroids converge, or log a warning at the iteration limit."""
    if not len(centroids):
        return centroids
    for _ in range(_MAX_ITERATIONS):
        previous = centroids
        centroids, _ = _compute_group_means(points, [_nearest_centroid(previous)])
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < _CONVERGENCE_TOLERANCE
        ):
            return centroids
    logger.warning(
        "The customer segments had not settled after %d passes; the last centres are used",
        _MAX_ITERATIONS,
    )
    return centroids


def _compute_group_means(
    points: DataFrame, group_cols: list[Column]
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's mean point and size, sorted by group key. The number of groups must be bounded."""
    sums = [F.sum(F.col("point")[name].cast("decimal(18,9)")) for name in _FEATURES]
    rows = sorted(points.groupBy(*group_cols).agg(F.count("*"), *sums).collect())
    stats = np.array([row[len(group_cols) :] for row in rows], dtype=float).reshape(
        -1, 1 + len(_FEATURES)
    )
    sizes, totals = stats[:, 0], stats[:, 1:]
    return totals / sizes[:, None], sizes


def _initialize_centroids(
    bin_means: np.ndarray, counts: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the lowest-inertia centroids from several weighted k-means++ runs on the histogram bins."""
    if len(bin_means) <= num_clusters:
        return bin_means

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((bin_means[:, None] - centroids) ** 2).sum(axis=2)

    def fit(seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        centroids, weights = bin_means[:0], counts
        while len(centroids) < num_clusters:
            centroids = np.vstack(
                [centroids, rng.choice(bin_means, p=weights / weights.sum())]
            )
            weights = counts * squared_distances(centroids).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                np.eye(num_clusters)[squared_distances(centroids).argmin(axis=1)].T
                * counts
            )
            if not membership.any(axis=1).all():
                break
            previous = centroids
            centroids = membership @ bin_means / membership.sum(axis=1, keepdims=True)
            if np.array_equal(previous, centroids):
                break
        return centroids

    return min(
        map(fit, range(_NUM_INITS)),
        key=lambda centroids: counts @ squared_distances(centroids).min(axis=1),
    )
