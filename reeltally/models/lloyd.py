"""Lloyd's k-means. Unlike MLlib's, it accepts initial centers and is independent of partitioning.

Each point is a row with a feature vector (``cells``) and a weight (``users``, the number of users
with that vector). Each task processes Arrow batches and returns a fixed-size partial aggregate per
center, regardless of partition size. Features are integers, so the sums are exact and do not depend
on the partitioning.
"""

import json
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_min,
    array_position,
    col,
    from_json,
    greatest,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from reeltally.models.vectors import NON_FAVORITE_RANK

TIE_TOLERANCE = 1e-9

_DRAWS_PER_CENTER = 5
_SEEDING_PASSES = 30

# Pickle this module by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["cells"].flatten().to_numpy().reshape(batch.num_rows, -1).astype(float)


def squared_distances(features: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each row of ``features`` to each center."""
    return (
        (features**2).sum(axis=1)[:, None]
        - 2 * features @ centers.T
        + (centers**2).sum(axis=1)
    )


def find_nearest_centers(features: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest center, breaking ties by the lowest index."""
    distances = squared_distances(features, centers)
    return (distances <= distances.min(axis=1, keepdims=True) + TIE_TOLERANCE).argmax(
        axis=1
    )


def assign(
    vectors: DataFrame, centers: np.ndarray, scale: np.ndarray | float = 1.0
) -> DataFrame:
    """Add the ``segment`` nearest to the scaled ``cells``, and the squared ``distance`` to it.

    Vectors are sparse because users have few favorites. Distances therefore start from a baseline
    vector with no favorites and are adjusted only for the features that differ from it.
    """

    def to_array_literal(values: np.ndarray) -> Column:
        data_type = "array<" * values.ndim + "double" + ">" * values.ndim
        return from_json(lit(json.dumps(values.tolist())), data_type)

    scale = np.broadcast_to(scale, centers.shape[1:])
    baseline_diffs = NON_FAVORITE_RANK * scale - centers
    scales = to_array_literal(scale)
    gradients = to_array_literal(2 * baseline_diffs.T)

    def compute_delta(value: Column, index: Column) -> Column:
        step = (value - NON_FAVORITE_RANK) * scales[index]
        return when(
            value != NON_FAVORITE_RANK, struct(index.alias("index"), step.alias("step"))
        )

    def apply_delta(distances: Column, delta: Column) -> Column:
        step = delta["step"]
        feature_gradients = gradients[delta["index"]]
        return zip_with(
            distances, feature_gradients, lambda dist, grad: dist + step * (grad + step)
        )

    deltas = array_compact(transform("cells", compute_delta))
    distances = aggregate(
        deltas, to_array_literal((baseline_diffs**2).sum(axis=1)), apply_delta
    )
    is_nearest = transform(
        "_distances", lambda dist: dist <= col("distance") + TIE_TOLERANCE
    )
    segment = (array_position(is_nearest, True) - 1).cast("int")
    return (
        vectors.withColumn("_distances", distances)
        .withColumn("distance", greatest(array_min("_distances"), lit(0.0)))
        .select(*vectors.columns, segment.alias("segment"), "distance")
    )


def init_centers(
    features: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Choose up to ``k`` initial centers from a weighted sample using greedy k-means++."""
    rng = np.random.default_rng(seed)
    min_distances = np.full(len(features), np.inf)
    center_idx = []
    while len(center_idx) < k and min_distances.max(initial=0) > TIE_TOLERANCE:
        sampling_weights = weights * min_distances if center_idx else weights
        candidates = rng.choice(
            len(features),
            _DRAWS_PER_CENTER,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            min_distances,
            [((features - features[i]) ** 2).sum(axis=1) for i in candidates],
        )
        best_idx = (candidate_distances @ weights).argmin()
        min_distances = candidate_distances[best_idx]
        center_idx.append(candidates[best_idx])
    centers = features[center_idx]
    for _ in range(_SEEDING_PASSES if center_idx else 0):
        membership = (
            np.eye(len(centers))[find_nearest_centers(features, centers)]
            * weights[:, None]
        )
        centers = update_centers(
            centers, membership.sum(axis=0), membership.T @ features
        )
    return centers


def _sum_over_batches(
    points: DataFrame,
    aggregate_batch: Callable[[np.ndarray, np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``aggregate_batch(features, weights)`` over batches, collecting one array per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in filter(len, batches):
            total += aggregate_batch(_batch_to_matrix(batch), batch["users"].to_numpy())
        yield pa.record_batch({"total": [total.ravel()]})

    partials = points.mapInArrow(sum_partition, "total array<double>").collect()
    return sum((np.reshape(row.total, shape) for row in partials), np.zeros(shape))


def compute_cluster_stats(
    points: DataFrame, centers: np.ndarray, scale: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the user count, vector sum and sum of squares for each cluster.

    Cluster assignment uses the features multiplied by ``scale``, but the sums are unscaled.
    """

    def compute_batch_stats(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        membership = (
            np.eye(len(centers))[find_nearest_centers(features * scale, centers)]
            * weights[:, None]
        )
        return membership.T @ np.column_stack(
            [np.ones(len(features)), features, (features**2).sum(axis=1)]
        )

    totals = _sum_over_batches(
        points, compute_batch_stats, (len(centers), centers.shape[1] + 2)
    )
    return totals[:, 0], totals[:, 1:-1], totals[:, -1]


def update_centers(
    centers: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Return each cluster's mean as its new center. Empty clusters keep their current center."""
    return np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centers)


def refine_centers(
    points: DataFrame,
    centers: np.ndarray,
    iterations: int,
    fixed_counts: np.ndarray | float = 0.0,
    fixed_sums: np.ndarray | float = 0.0,
    scale: np.ndarray | float = 1.0,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Update centers for ``iterations`` passes or until no coordinate moves more than ``tolerance``.

    ``fixed_counts`` and ``fixed_sums`` describe additional users who are never reassigned but still
    contribute to their cluster's mean.
    """
    for _ in range(iterations):
        counts, sums, _ = compute_cluster_stats(points, centers, scale)
        previous_centers = centers
        centers = update_centers(
            centers, counts + fixed_counts, (sums + fixed_sums) * scale
        )
        if np.abs(centers - previous_centers).max(initial=0) <= tolerance:
            break
    return centers


def quality(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, float, float | None]:
    """Return non-empty cluster sizes, the sum of squared distances and the mean silhouette score.

    A point's mean squared distance to a cluster's users equals its squared distance to their mean
    plus their variance, so the silhouette needs only a second pass instead of pairwise distances.
    """
    counts, sums, sums_of_squares = compute_cluster_stats(points, centers)
    means = update_centers(centers, counts, sums)
    variances = np.maximum(
        sums_of_squares / np.maximum(counts, 1) - (means**2).sum(axis=1), 0
    )
    cost = float(counts @ (variances + ((means - centers) ** 2).sum(axis=1)))
    sizes = counts[counts > 0]
    if len(sizes) < 2:
        return sizes, cost, None

    def sum_silhouettes(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        labels = find_nearest_centers(features, centers)
        mean_distances = np.where(
            counts > 0, squared_distances(features, means) + variances, np.inf
        )
        intra_dist = (
            np.maximum(mean_distances[rows, labels], 0)
            * counts[labels]
            / np.maximum(counts[labels] - 1, 1)
        )
        mean_distances[rows, labels] = np.inf
        inter_dist = mean_distances.min(axis=1)
        silhouettes = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
        return weights @ np.where(counts[labels] > 1, silhouettes, 0)

    return (
        sizes,
        cost,
        float(_sum_over_batches(points, sum_silhouettes, (1,))[0] / sizes.sum()),
    )
