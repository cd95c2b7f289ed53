"""Incremental user segmentation by genre preference over a stream of ratings."""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, concat, count, lit, size
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from reeltally.jobs.incremental import FavoritesStore
from reeltally.models import lloyd
from reeltally.models.segments import (
    SEGMENT_COUNT,
    get_most_common_vectors,
    cache_weighted_points,
)
from reeltally.models.vectors import (
    NON_FAVORITE_RANK,
    PreferenceVectors,
    list_genres,
    taste_vectors,
)
from reeltally.sources import filesystem
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.schemas import INT, LONG, build_schema
from reeltally.sources.versions import VersionedFolder
from reeltally.streaming.job import StreamJob, batch_name, computed

_MEMBER_SCHEMA = build_schema(user_id=LONG, cells=ArrayType(INT), segment=INT)
_STATE_FILE = "centers.json"


@dataclass
class _State:
    """Cluster centers over ``genres``, with each cluster's user count and vector sum."""

    genres: list[str]
    centers: np.ndarray
    users: np.ndarray
    sums: np.ndarray

    def __post_init__(self) -> None:
        self.centers, self.users, self.sums = map(
            np.array, (self.centers, self.users, self.sums)
        )

    def widen(self, genres: list[str]) -> None:
        """Add a dimension for each new genre, treating it as a non-favorite for existing users."""
        new_genres = [genre for genre in genres if genre not in self.genres]
        padding = np.full((len(self.users), len(new_genres)), float(NON_FAVORITE_RANK))
        self.genres += new_genres
        self.centers = np.hstack([self.centers, padding])
        self.sums = np.hstack([self.sums, padding * self.users[:, None]])

    def padded(self, members: DataFrame) -> DataFrame:
        """Pad stored member vectors with the dimensions added since they were written."""
        padding = array_repeat(lit(NON_FAVORITE_RANK), len(self.genres) - size("cells"))
        return members.withColumn("cells", concat("cells", padding))

    def remove(self, members: DataFrame) -> None:
        """Subtract stored members from their segments' user counts and vector sums."""
        sums = array(*(F.sum(col("cells")[index]) for index in range(len(self.genres))))
        totals = self.padded(members).groupBy("segment").agg(count("*"), sums)
        for segment, user_count, vector_sum in totals.collect():
            self.users[segment] -= user_count
            self.sums[segment] -= vector_sum

    def add(self, points: DataFrame, iterations: int) -> None:
        """Refine the centers with the points, then add the points to their segments' totals."""
        self.centers = lloyd.refine_centers(
            points, self.centers, iterations, self.users, self.sums
        )
        user_counts, sums, _ = lloyd.compute_cluster_stats(points, self.centers)
        self.users += user_counts
        self.sums += sums

    def restart_empty_segments(self, candidates: np.ndarray) -> None:
        """Reinitialize empty clusters with candidate vectors that are not already centers."""
        unused = [
            vector
            for vector in candidates.tolist()
            if vector not in self.centers.tolist()
        ]
        for segment, vector in zip(np.flatnonzero(self.users == 0), unused):
            self.centers[segment] = vector


class LiveSegments(StreamJob):
    """Incremental k-means over user preference vectors.

    Each batch removes its users from their segments, recomputes their vectors and runs a few
    iterations of Lloyd's algorithm on those vectors only. All other users contribute to the centers
    through stored aggregates. On read, every user is assigned to the nearest current center. A genre
    is added as a dimension when it first becomes a user's favorite, so the catalog can grow.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        movies: DataFrame,
        k: int = SEGMENT_COUNT,
        iterations_per_batch: int = 5,
    ) -> None:
        super().__init__(spark, folder)
        self._k = k
        self._passes = iterations_per_batch
        self._favorites = FavoritesStore(spark, f"{folder}/genres", movies)
        self._states = VersionedFolder(spark, f"{folder}/centers")
        self._members = KeyedTable(
            spark, f"{folder}/members", _MEMBER_SCHEMA, ["user_id"]
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("user_id", "movie_id").writeStream.foreachBatch(
            self._store
        )

    def result(self) -> DataFrame:
        state = self._load_state()
        vectors = state.padded(self._members.read().drop("segment"))
        return lloyd.assign(vectors, state.centers).select("user_id", "segment")

    def _load_state(self) -> _State:
        """Load the latest completed batch's state. A batch is complete once its members are stored."""
        for version in self._states.newest_first():
            if self._members.has(version.label):
                state_json = filesystem.read_text(
                    self.spark, f"{version.path}/{_STATE_FILE}"
                )
                return _State(**json.loads(state_json))
        empty = np.zeros((self._k, 0))
        return _State([], centers=empty, users=np.zeros(self._k), sums=empty)

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_name(batch_id)
        if self._members.has(label):
            return
        self._favorites.apply(batch, label)
        state = self._load_state()
        favorites = self._favorites.favorites_after(label)
        state.widen(list_genres(favorites))
        vectors = taste_vectors(favorites, state.genres)
        with computed(vectors.frame):
            self._move_centers(state, vectors)
            with self._states.commit(label) as path:
                state_json = json.dumps(vars(state), default=np.ndarray.tolist)
                filesystem.write_text(self.spark, f"{path}/{_STATE_FILE}", state_json)
            self._members.upsert(lloyd.assign(vectors.frame, state.centers), label)

    def _move_centers(self, state: _State, vectors: PreferenceVectors) -> None:
        """Update the state by replacing these users' stored vectors with their new ones."""
        with cache_weighted_points(vectors) as points:
            if not state.users.all():
                state.restart_empty_segments(get_most_common_vectors(points, self._k))
            state.remove(self._members.read(matching=vectors.frame.select("user_id")))
            state.add(points, self._passes)
