"""Queries that build genre preference vectors and cluster users into segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col

from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.jobs.segmentation import SegmentStore
from reeltally.models import segments, vectors
from reeltally.operators.taste import favorite_genres
from reeltally.plans.inputs import Inputs
from reeltally.sources.scratch import new_work_path


def _build_user_vectors(
    spark: SparkSession, data_dir: str
) -> vectors.PreferenceVectors:
    data = Inputs(spark, data_dir)
    return vectors.build_user_vectors(data.movies, data.ratings)


def genre_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's ranks into one column per standard genre; non-favorites get rank 6."""
    favorites = favorite_genres(Inputs(spark, data_dir).counts)
    return vectors.genre_rank_matrix(favorites, STANDARD_GENRES)


def taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's comma-separated ranks for all genres that are a favorite of any user."""
    return _build_user_vectors(spark, data_dir).frame.select(
        "user_id",
        array_size("cells").alias("dimensions"),
        array_join(col("cells").cast("array<string>"), ",").alias("cells"),
    )


def standardize_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each preference vector component by its genre's standard deviation."""
    return _build_user_vectors(spark, data_dir).standardized()


def segment_users(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each user's segment, reusing segments saved in ``store`` instead of refitting."""
    data = Inputs(spark, data_dir)
    segment_store = SegmentStore(spark, store or new_work_path(spark, "segments"))
    return segment_store.load_or_compute(data.movies, data.ratings).segments


def segment_users_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users on standardized features, which gives rare genres more weight."""
    user_vectors = _build_user_vectors(spark, data_dir)
    model = segments.fit_segments(user_vectors, standardize=True)
    return model.assign(user_vectors).select("user_id", "segment")


def segment_users_reproducible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user segments and squared centroid distances, reproducible on any Spark cluster."""
    user_vectors = _build_user_vectors(spark, data_dir)
    assignments = segments.fit_reproducible_segments(user_vectors).assign(user_vectors)
    return assignments.select(
        "user_id", "segment", F.round("distance", 6).alias("distance")
    )


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's size, centroid and number of users who favor each genre."""
    user_vectors = _build_user_vectors(spark, data_dir)
    return segments.segment_profiles(segments.fit_segments(user_vectors), user_vectors)


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and silhouette score of each candidate segment count, flagging the best."""
    return segments.choose_segment_count(_build_user_vectors(spark, data_dir))


def assign_updated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's segment before and after the next batch, using the saved model."""
    data = Inputs(spark, data_dir)
    store = SegmentStore(spark, new_work_path(spark, "segments"))
    store.load_or_compute(data.movies, data.ratings)
    return store.assign_updated_users(
        data.movies, data.ratings, data.rating_updates, "next"
    )
