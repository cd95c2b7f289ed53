"""Fit, store, serve and incrementally update user taste segments."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from reeltally.models.segments import SegmentModel, fit_segments
from reeltally.models.vectors import PreferenceVectors, build_user_vectors
from reeltally.operators.watches import filter_by_users
from reeltally.sources import csv_files, filesystem
from reeltally.sources.schemas import INT, LONG, TEXT, build_schema
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.tables import read_table
from reeltally.sources.versions import VersionedFolder

SEGMENTS_SCHEMA = build_schema(user_id=LONG, segment=INT)

_REPORT_SCHEMA = build_schema(user_id=LONG, status=TEXT, old_segment=INT, segment=INT)
_MODEL_FILE = "_model.json"
_REPORT_FOLDER = "_report/rows"


class SegmentResult(NamedTuple):
    """Segment assignments (user_id, segment) and their source: ``stored`` or ``computed``."""

    segments: DataFrame
    source: str


class SegmentStore:
    """Versioned store of segment assignments (CSV with a header) and the model that produced them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def is_fitted(self) -> bool:
        """Return whether a committed version of the segments exists."""
        return self._folder.latest() is not None

    def segments(self) -> DataFrame:
        """Read the latest segment assignments."""
        return csv_files.read_csv(
            self._spark, self._folder.require_latest().path, SEGMENTS_SCHEMA
        )

    def model(self) -> SegmentModel:
        """Load the latest model, including its genre order."""
        path = f"{self._folder.require_latest().path}/{_MODEL_FILE}"
        return SegmentModel.from_json(filesystem.read_text(self._spark, path))

    def load_or_compute(
        self,
        movies: DataFrame,
        ratings: DataFrame,
        refresh: bool = False,
        fit: Callable[[PreferenceVectors], SegmentModel] = fit_segments,
    ) -> SegmentResult:
        """Return the stored segments, fitting first if none are committed or ``refresh`` is set."""
        if self.is_fitted() and not refresh:
            return SegmentResult(self.segments(), "stored")
        with scratch_scope():
            self.fit(build_user_vectors(movies, ratings), fit)
        return SegmentResult(self.segments(), "computed")

    @scratch_scope()
    def fit(
        self,
        vectors: PreferenceVectors,
        fit: Callable[[PreferenceVectors], SegmentModel] = fit_segments,
    ) -> None:
        """Fit a model to the vectors and save it with its segment assignments."""
        model = fit(vectors)
        self.save(
            model, materialize(model.assign(vectors).select(*SEGMENTS_SCHEMA.names))
        )

    def save(self, model: SegmentModel, segments: DataFrame) -> None:
        """Save the assignments (user_id, segment) with the model that produced them."""
        with self._folder.commit("fitted") as path:
            self._write(model, segments, path)

    def assign_updated_users(
        self, movies: DataFrame, ratings: DataFrame, updates: DataFrame, batch_id: str
    ) -> DataFrame:
        """Assign and save segments for the users in ``updates`` without refitting the stored model.

        ``ratings`` holds the ratings that the stored segments are based on. The returned report lists
        every user with their vector's ``status`` (``new``, ``changed`` or ``same``) and their old and
        new segments. It is also saved, so replaying a ``batch_id`` is a no-op that returns the same
        report.
        """
        label = f"assigned-{batch_id}"
        if self._folder.find(label) is None:
            model = self.model()
            report = self._report(model, movies, ratings, updates)
            with self._folder.commit(label) as path, scratch_scope():
                report = materialize(report)
                self._write(model, report.select(*SEGMENTS_SCHEMA.names), path)
                report.write.parquet(f"{path}/{_REPORT_FOLDER}")
        return read_table(
            self._spark,
            f"{self._folder.find(label).path}/{_REPORT_FOLDER}",
            _REPORT_SCHEMA,
        )

    def _report(
        self,
        model: SegmentModel,
        movies: DataFrame,
        ratings: DataFrame,
        updates: DataFrame,
    ) -> DataFrame:
        prior_ratings = filter_by_users(ratings, updates)
        old_vectors = build_user_vectors(
            movies, prior_ratings, model.genres
        ).frame.toDF("user_id", "old_cells")
        new_vectors = build_user_vectors(
            movies, prior_ratings.unionByName(updates), model.genres
        )
        status = when(isnull("old_cells"), "new").otherwise("changed")
        changed = (
            model.assign(new_vectors)
            .join(old_vectors, "user_id", "left")
            .filter(~col("cells").eqNullSafe(col("old_cells")))
            .select(*SEGMENTS_SCHEMA.names, status.alias("status"))
        )
        return (
            self.segments()
            .withColumnRenamed("segment", "old_segment")
            .join(changed, "user_id", "full")
            .withColumn("segment", coalesce("segment", "old_segment"))
            .fillna({"status": "same"})
            .select(*_REPORT_SCHEMA.names)
        )

    def _write(self, model: SegmentModel, segments: DataFrame, path: str) -> None:
        csv_files.write_csv(segments.orderBy("user_id"), path)
        filesystem.write_text(self._spark, f"{path}/{_MODEL_FILE}", model.to_json())
