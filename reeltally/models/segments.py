"""User segmentation with k-means over genre preference vectors.

Ranks have low cardinality, so duplicate vectors become more common as the user base grows. Models
are fit on distinct vectors weighted by user count; only the final assignment runs per user.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from reeltally.concurrency import run_concurrently
from reeltally.models import lloyd
from reeltally.models.vectors import NON_FAVORITE_RANK, PreferenceVectors, genre_array
from reeltally.sources.tables import literal_frame

# Default k-means settings: cluster count, initialization seed and maximum iterations.
SEGMENT_COUNT = 16
SEED = 69
ITERATIONS = 20

CANDIDATE_COUNTS = (4, 8, 16, 20, 32)

# Number of vectors sampled to initialize the centers. Subsequent iterations use all vectors.
START_SAMPLE = 8192

# Stop early once no center moves by more than this in any dimension during an iteration.
_TOLERANCE = 0.05
_TRIAL_SCHEMA = (
    "k int, users long, segments int, smallest long, largest long, "
    "cost double, silhouette double, chosen boolean"
)


@dataclass(frozen=True)
class SegmentModel:
    """A fitted k-means model. ``centers`` have one dimension per genre, scaled by ``scale``."""

    genres: list[str]
    centers: np.ndarray
    scale: np.ndarray

    def assign(self, vectors: PreferenceVectors) -> DataFrame:
        """Add each user's nearest ``segment`` and the squared ``distance`` to its center."""
        if vectors.genres != self.genres:
            raise ValueError("The vectors must be built over the genres of the model")
        return lloyd.assign(vectors.frame, self.centers, self.scale)

    def to_json(self) -> str:
        """Serialize the model to JSON without loss of precision."""
        return json.dumps(
            {
                "genres": self.genres,
                "centers": self.centers.tolist(),
                "scale": self.scale.tolist(),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> "SegmentModel":
        """Deserialize a model written by ``to_json``."""
        fields = json.loads(text)
        centers = np.reshape(
            fields["centers"], (len(fields["centers"]), len(fields["genres"]))
        )
        return cls(fields["genres"], centers, np.array(fields["scale"]))


@contextmanager
def cache_weighted_points(vectors: PreferenceVectors) -> Iterator[DataFrame]:
    """Cache and yield the distinct vectors with their ``users`` counts; unpersist on exit."""
    points = vectors.frame.groupBy("cells").agg(count("*").alias("users")).persist()
    try:
        yield points
    finally:
        points.unpersist()


def get_most_common_vectors(points: DataFrame, k: int) -> np.ndarray:
    """Return the top ``k`` vectors by user count, breaking ties by ascending vector order."""
    return np.array(
        [row.cells for row in points.orderBy(desc("users"), "cells").head(k)], float
    )


def _draw_priority_sample(
    points: DataFrame, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened vectors and weights of a priority sample (Duffield et al., 2007)."""
    uniform = (shiftrightunsigned(xxhash64("cells", lit(seed)), 12) + 1) / 2.0**52
    prioritized = points.withColumn("priority", col("users") / uniform)
    top = (
        prioritized.orderBy(desc("priority"), "cells").limit(START_SAMPLE + 1).toArrow()
    )
    threshold = top["priority"][-1].as_py() if len(top) > START_SAMPLE else 0.0
    sample = top[:START_SAMPLE]
    features = sample["cells"].combine_chunks().flatten().to_numpy()
    return features, np.maximum(sample["users"].to_numpy(), threshold)


def _fit_seeded_centers(
    points: DataFrame, scale: np.ndarray, k: int, seed: int
) -> np.ndarray:
    sample, weights = _draw_priority_sample(points, seed)
    initial = lloyd.init_centers(
        sample.reshape(len(weights), len(scale)) * scale, weights, k, seed
    )
    return lloyd.refine_centers(
        points, initial, ITERATIONS, scale=scale, tolerance=_TOLERANCE
    )


def fit_segments(
    vectors: PreferenceVectors,
    k: int = SEGMENT_COUNT,
    seed: int = SEED,
    standardize: bool = False,
) -> SegmentModel:
    """Fit k-means with seeded random initialization, reproducible on any Spark cluster.

    ``standardize`` scales each feature to unit standard deviation, giving rare genres more weight.
    """
    stddevs = vectors.deviations() if standardize else [1.0] * len(vectors.genres)
    scale = np.array([1 / stddev if stddev else 0.0 for stddev in stddevs])
    with cache_weighted_points(vectors) as points:
        return SegmentModel(
            vectors.genres, _fit_seeded_centers(points, scale, k, seed), scale
        )


def fit_reproducible_segments(
    vectors: PreferenceVectors, k: int = SEGMENT_COUNT
) -> SegmentModel:
    """Fit k-means from the ``k`` most common vectors, reproducible on any Spark cluster."""
    dimensions = len(vectors.genres)
    with cache_weighted_points(vectors) as points:
        initial = get_most_common_vectors(points, k)
        centers = lloyd.refine_centers(
            points, initial.reshape(len(initial), dimensions), ITERATIONS
        )
    return SegmentModel(vectors.genres, centers, np.ones(dimensions))


def choose_segment_count(
    vectors: PreferenceVectors,
    candidates: Sequence[int] = CANDIDATE_COUNTS,
    seed: int = SEED,
) -> DataFrame:
    """Evaluate each candidate ``k`` concurrently and flag the best silhouette as ``chosen``."""
    spark = vectors.frame.sparkSession

    def run_trial(points: DataFrame, k: int) -> tuple:
        centers = _fit_seeded_centers(points, np.ones(len(vectors.genres)), k, seed)
        sizes, cost, silhouette = lloyd.quality(points, centers)
        size_range = int(min(sizes, default=0)), int(max(sizes, default=0))
        return k, int(sizes.sum()), len(sizes), *size_range, cost, silhouette

    with cache_weighted_points(vectors) as points:
        trials = run_concurrently(
            spark, [partial(run_trial, points, k) for k in sorted(candidates)]
        )
    best = max(trials, key=lambda row: -np.inf if row[-1] is None else row[-1])
    return literal_frame(spark, [(*row, row is best) for row in trials], _TRIAL_SCHEMA)


def segment_profiles(model: SegmentModel, vectors: PreferenceVectors) -> DataFrame:
    """Return the segment size, fan count and mean feature value per segment and genre."""
    genre = get(genre_array(vectors.genres), "index")
    return (
        model.assign(vectors)
        .select("segment", posexplode("cells").alias("index", "cell"))
        .groupBy("segment", "index")
        .agg(
            count("*").alias("users"),
            count_if(col("cell") < NON_FAVORITE_RANK).alias("fans"),
            avg("cell").alias("mean_cell"),
        )
        .select("segment", genre.alias("genre"), "users", "fans", "mean_cell")
    )
