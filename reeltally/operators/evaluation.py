"""Recommender evaluation reports: coverage, exposure and backtest accuracy."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_size,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from reeltally.concurrency import run_concurrently
from reeltally.functions.ratings import is_valid_user_id
from reeltally.functions.times import is_from
from reeltally.operators.recommend import (
    assign_cohorts,
    recommend_all,
    explode_genre_combinations,
)
from reeltally.operators.skew import skew_join
from reeltally.operators.taste import user_genre_counts
from reeltally.operators.watches import watches
from reeltally.operators.watchlists import Watchlists, materialize_watchlists
from reeltally.sources.scratch import materialize

# Maps ratings to recommendations with columns user_id, position and movie_id.
Recommender = Callable[[DataFrame], DataFrame]


def recommendation_coverage(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count the genre recommendations available to each user with a watch, with a reason if none.

    ``available`` is the number of movies matching the user's cohort minus those already watched.
    It is computed without generating the recommendations.
    """
    cohorts = materialize(assign_cohorts(user_genre_counts(movies, ratings)))
    cohort_movies = explode_genre_combinations(movies).select("shelf", "movie_id")
    matching_counts = cohort_movies.groupBy("shelf").agg(count("*").alias("matching"))
    watched_counts = (
        skew_join(
            skew_join(ratings, cohorts, "user_id"), cohort_movies, ["shelf", "movie_id"]
        )
        .groupBy("user_id")
        .agg(count_distinct("movie_id").alias("used"))
    )
    available = col("matching") - col("used")
    reason = (
        when(col("shelf").isNull(), "few_genres")
        .when(col("matching") == 0, "no_movie")
        .when(available == 0, "all_watched")
        .otherwise("ok")
    )
    return (
        watches(movies, ratings)
        .select("user_id")
        .distinct()
        .join(skew_join(cohorts, matching_counts, "shelf", "left"), "user_id", "left")
        .join(watched_counts, "user_id", "left")
        .fillna(0, ["genre_count", "matching", "used"])
        .withColumns({"available": available, "reason": reason})
        .select("user_id", "genre_count", "matching", "available", "reason")
    )


def taste_cohorts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count users, their watches and matching movies for each cohort (set of top genres)."""
    activity = (
        watches(movies, ratings).groupBy("user_id").agg(count("*").alias("watches"))
    )
    cohort_activity = (
        assign_cohorts(user_genre_counts(movies, ratings))
        .filter(col("shelf").isNotNull())
        .join(activity, "user_id")
        .groupBy("shelf")
        .agg(count("*").alias("users"), F.sum("watches").alias("watches"))
    )
    watched_flags = ratings.groupBy("movie_id").agg(
        bool_or(is_valid_user_id()).alias("watched")
    )
    matching_counts = (
        explode_genre_combinations(movies.join(watched_flags, "movie_id", "left"))
        .groupBy("shelf")
        .agg(
            count("*").alias("matching"), count_if("watched").alias("matching_watched")
        )
    )
    return (
        cohort_activity.join(matching_counts, "shelf", "left")
        .fillna(0, ["matching", "matching_watched"])
        .withColumnRenamed("shelf", "cohort")
    )


def recommendation_exposure(stats: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Report how often each movie appears in ``recommendations`` and how highly it ranks."""
    exposure = materialize(
        recommendations.groupBy("movie_id").agg(
            count("*").alias("shown"),
            count_if(col("position") == 1).alias("shown_first"),
            avg("position").alias("mean_position"),
        )
    )
    shares = exposure.withColumn(
        "share", col("shown") / exposure.agg(F.sum("shown")).scalar()
    )
    return (
        stats.select("movie_id", "watches")
        .join(shares, "movie_id", "left")
        .fillna(0, ["shown", "shown_first", "share"])
    )


def _score_recommendations(
    recommendations: DataFrame, watchlists: Watchlists
) -> DataFrame:
    """Return the holdout size, hit metrics and movies ``shown`` per user with held-out movies."""
    entries = collect_list(struct("position", "movie_id")).alias("entries")
    hits = F.filter("entries", lambda entry: array_contains("later", entry["movie_id"]))
    return (
        watchlists.parts.filter("is_served")
        .join(recommendations.groupBy("user_id").agg(entries), "user_id", "left")
        .groupBy("user_id")
        .agg(
            F.sum(size("later")).alias("held_out"),
            F.max(array_size("entries")).alias("recommended"),
            F.sum(array_size(hits)).cast("int").alias("hits"),
            F.min(array_min(hits["position"])).alias("first_hit"),
            first("entries.movie_id").alias("shown"),
        )
        .fillna(0, ["held_out", "recommended", "hits"])
    )


def recommendation_backtest(
    movies: DataFrame, ratings: DataFrame, cutoff: int
) -> DataFrame:
    """Backtest genre recommendations built from ratings before ``cutoff`` against later watches.

    A movie is held out if the user first watched it at or after the cutoff. Recommendations are
    generated and evaluated only for users with both a held-out movie and an earlier watch.
    """
    watchlists = materialize_watchlists(movies, ratings, cutoff)
    recommendations = recommend_all(
        movies, ratings.filter(~is_from(cutoff)), watchlists=watchlists
    )
    return _score_recommendations(recommendations, watchlists).drop("shown")


def compare_recommenders(
    movies: DataFrame,
    ratings: DataFrame,
    recommenders: Mapping[str, Recommender],
    cutoff: int,
    watchlists: Watchlists | None = None,
) -> DataFrame:
    """Return one row of backtest metrics per recommender, all evaluated on the same users.

    Of the tested ``users``, ``served`` received recommendations and ``satisfied`` had at least one
    hit. ``movies_shown`` counts the distinct movies recommended to them. Pass ``watchlists`` if
    they are already materialized for these ratings and this cutoff.
    """
    watchlists = watchlists or materialize_watchlists(movies, ratings, cutoff)

    def evaluate(name: str) -> DataFrame:
        recommendations = recommenders[name](ratings.filter(~is_from(cutoff)))
        scores = materialize(_score_recommendations(recommendations, watchlists))
        shown = scores.select(explode("shown").alias("movie_id"))
        metrics = scores.agg(
            lit(name).alias("recommender"),
            count("*").alias("users"),
            count_if(col("recommended") > 0).alias("served"),
            count("first_hit").alias("satisfied"),
            avg(zeroifnull(1 / col("first_hit"))).alias("mean_reciprocal_rank"),
        )
        return metrics.withColumn(
            "movies_shown", shown.agg(count_distinct("movie_id")).scalar()
        )

    results = run_concurrently(
        movies.sparkSession, [partial(evaluate, name) for name in recommenders]
    )
    return reduce(DataFrame.union, results)
