"""Approximate aggregations using bounded-size sketches, where exact results need a large shuffle.

Distinct users are counted with theta sketches. They are exact up to their capacity, and beyond it
the estimate depends only on the set of users, not on row order, duplicates or partitioning.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from reeltally.functions.catalog import distinct_genres
from reeltally.functions.ratings import is_valid_user_id
from reeltally.operators.catalog import movie_stats, with_popularity_score
from reeltally.operators.skew import skew_join
from reeltally.operators.watches import watches

# 2**14 entries: at most 128 KB per stored sketch, and a standard error of 0.8%.
_SKETCH_SIZE_LOG2 = 14

PERCENTS = (10, 25, 50, 75, 90, 99)


def approx_movie_viewers(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each movie's exact ``watches`` and estimated distinct ``viewers``."""
    viewers = theta_sketch_estimate(theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2))
    audience = (
        ratings.filter(is_valid_user_id())
        .groupBy("movie_id")
        .agg(count("*").alias("watches"), viewers.alias("viewers"))
    )
    return movies.select("movie_id").join(audience, "movie_id", "left").fillna(0)


def genre_audience_sketches(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of the viewers of each watched genre."""
    movie_genres = movies.select("movie_id", distinct_genres().alias("genres"))
    return (
        skew_join(ratings.filter(is_valid_user_id()), movie_genres, "movie_id")
        .select("user_id", explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(theta_sketch_agg("user_id", _SKETCH_SIZE_LOG2).alias("sketch"))
    )


def approx_genre_audience(sketches: DataFrame, searches: DataFrame) -> DataFrame:
    """For each genre search, estimate the distinct users who watched any of its genres."""
    search_genres = (
        searches.select("search_id", "genre")
        .filter(col("genre").isNotNull())
        .distinct()
    )
    viewers = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_SIZE_LOG2))
    return (
        skew_join(search_genres, sketches, "genre", "left")
        .groupBy("search_id")
        .agg(count("*").cast("int").alias("genre_count"), viewers.alias("viewers"))
    )


def approx_activity_quantiles(
    movies: DataFrame,
    ratings: DataFrame,
    percentiles: Sequence[int] = PERCENTS,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of watches per user, watches per movie and popularity score.

    The rank error is at most ``relative_error`` times the ``population``.
    """
    per_user = watches(movies, ratings).groupBy("user_id").count()
    per_movie = with_popularity_score(movie_stats(movies, ratings)).select(
        col("watches").alias("watches_per_movie"), "score"
    )
    metrics = per_movie.unpivot([], None, "metric", "value").union(
        per_user.select(lit("watches_per_user"), "count")
    )
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("value", fractions, math.ceil(1 / relative_error))
    return (
        metrics.dropna()
        .groupBy("metric")
        .agg(count("*").alias("population"), quantiles.alias("value"))
        .withColumn("percent", lit(list(percentiles)))
        .select("metric", "population", inline(arrays_zip("percent", "value")))
        .select("metric", "percent", "population", "value")
    )


def approx_most_watched(
    movies: DataFrame, ratings: DataFrame, support: float = 0.002
) -> DataFrame:
    """Return every movie with at least a ``support`` fraction of watches, and none below half that.

    A single pass builds a frequent-items sketch sized from ``support`` alone. Its frequency error
    is under a quarter of ``support``, so a threshold at three quarters separates the two cases.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(16 / support)
    frequent_items = call_function(
        "approx_top_k", col("movie_id"), lit(top_k), lit(max_tracked)
    )
    heavy_hitters = (
        watches(movies, ratings)
        .agg(frequent_items.alias("frequent"), count("*").alias("total"))
        .select(inline("frequent").alias("movie_id", "watches"), "total")
        .filter(col("watches") >= 0.75 * support * col("total"))
    )
    return movies.join(heavy_hitters, "movie_id").select(
        "movie_id", "title", "watches", "total"
    )
