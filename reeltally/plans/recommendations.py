"""Queries that recommend movies, predict ratings and evaluate the recommendations."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.times import is_from
from reeltally.models import offsets, recommenders
from reeltally.operators import evaluation
from reeltally.operators import recommend as by_genre
from reeltally.operators.watchlists import materialize_watchlists
from reeltally.plans.inputs import HOLDOUT_START, Inputs


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return every unwatched movie with all of the user's top three genres."""
    data = Inputs(spark, data_dir)
    genre_counts = data.counts_of(data.rec_requests)
    return by_genre.recommend(data.stats, genre_counts, data.ratings, data.rec_requests)


def recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unwatched movies that match all of their top three genres."""
    data = Inputs(spark, data_dir)
    return by_genre.recommend_all(data.movies, data.ratings)


def recommend_for_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten movies per group that no member has watched, based on combined preferences."""
    data = Inputs(spark, data_dir)
    return by_genre.recommend_for_groups(data.movies, data.ratings, data.user_groups)


def recommend_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unwatched movies by viewer count within their segment."""
    data = Inputs(spark, data_dir)
    return recommenders.recommend_by_segment(data.movies, data.ratings)


def recommend_popular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top ten unwatched movies by viewer count, regardless of history length."""
    data = Inputs(spark, data_dir)
    return recommenders.recommend_popular(data.movies, data.ratings)


def recommend_learned(
    spark: SparkSession, data_dir: str, cutoff: int = HOLDOUT_START
) -> DataFrame:
    """Return each user's top ten unwatched movies from a factor model fit on pre-cutoff data."""
    data = Inputs(spark, data_dir)
    return recommenders.recommend_by_affinity(
        data.movies, data.ratings.filter(~is_from(cutoff))
    )


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: int = HOLDOUT_START
) -> DataFrame:
    """Return actual and predicted ratings at or after the cutoff, training on earlier ratings."""
    data = Inputs(spark, data_dir)
    return offsets.predict_ratings(data.movies, data.ratings, cutoff)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's available genre-based recommendations, with a reason if there are none."""
    data = Inputs(spark, data_dir)
    return evaluation.recommendation_coverage(data.movies, data.ratings)


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's frequency and mean position in the top-ten recommendations."""
    stats = Inputs(spark, data_dir).stats
    return evaluation.recommendation_exposure(stats, recommend_all(spark, data_dir))


def recommendation_backtest(
    spark: SparkSession, data_dir: str, cutoff: int = HOLDOUT_START
) -> DataFrame:
    """Count each user's holdout hits among their top-ten recommendations as of the cutoff."""
    data = Inputs(spark, data_dir)
    return evaluation.recommendation_backtest(data.movies, data.ratings, cutoff)


def compare_recommenders(
    spark: SparkSession, data_dir: str, cutoff: int = HOLDOUT_START
) -> DataFrame:
    """Evaluate the four recommenders against the movies users watched in the holdout period."""
    data = Inputs(spark, data_dir)
    watchlists = materialize_watchlists(data.movies, data.ratings, cutoff)
    models = {
        "genre": partial(by_genre.recommend_all, data.movies, watchlists=watchlists),
        "popular": partial(
            recommenders.recommend_popular, data.movies, watchlists=watchlists
        ),
        "segment": partial(
            recommenders.recommend_by_segment, data.movies, watchlists=watchlists
        ),
        "learned": partial(
            recommenders.recommend_by_affinity, data.movies, watchlists=watchlists
        ),
    }
    return evaluation.compare_recommenders(
        data.movies, data.ratings, models, cutoff, watchlists
    )


def taste_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by their top three genres and count the matching movies."""
    data = Inputs(spark, data_dir)
    return evaluation.taste_cohorts(data.movies, data.ratings)
