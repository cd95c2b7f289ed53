"""Watch history and favorite genre queries for users and user groups."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators import history, taste, watches
from reeltally.plans.inputs import Inputs


def ratings_of_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ratings of all users who belong to a group."""
    inputs = Inputs(spark, data_dir)
    return watches.filter_by_users(inputs.ratings, inputs.user_groups)


def watched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's watch history, listing the users for each movie and rating."""
    inputs = Inputs(spark, data_dir)
    return history.watched_movies(inputs.movies, inputs.ratings, inputs.user_groups)


def watch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's watch history as per-member rows, which scales to any group size."""
    inputs = Inputs(spark, data_dir)
    return history.watch_history(inputs.movies, inputs.ratings, inputs.user_groups)


def watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movies and genres each group has watched."""
    inputs = Inputs(spark, data_dir)
    return history.watch_summary(inputs.movies, inputs.ratings, inputs.user_groups)


def unwatched_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies not yet rated by each user who requested recommendations."""
    inputs = Inputs(spark, data_dir)
    return history.unwatched_movies(inputs.stats, inputs.ratings, inputs.rec_requests)


def user_watch_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's activity counts, mean rating, active period and top genre."""
    inputs = Inputs(spark, data_dir)
    return history.user_watch_profiles(inputs.movies, inputs.ratings)


def user_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watch count per user and genre."""
    return Inputs(spark, data_dir).counts


def favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's genres ranked one to five, including ties."""
    return taste.favorite_genres(Inputs(spark, data_dir).counts)


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top three genres, as selected by the recommender."""
    return taste.top_genres(Inputs(spark, data_dir).counts)


def user_favorites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked favorite genres of each member of each group."""
    inputs = Inputs(spark, data_dir)
    return taste.user_favorites(
        inputs.counts_of(inputs.user_groups), inputs.user_groups
    )


def group_favorite_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's most-watched genre across all its members, including ties."""
    inputs = Inputs(spark, data_dir)
    return taste.group_favorite_genres(
        inputs.counts_of(inputs.user_groups), inputs.user_groups
    )
