"""Exact nearest-neighbour search over users, based on the number of identical ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from reeltally.operators.compare import count_common_movies
from reeltally.operators.ordering import top_per_group
from reeltally.operators.skew import skew_join
from reeltally.operators.watches import count_distinct_ratings, filter_by_users
from reeltally.sources.scratch import materialize, materialize_result

_MOVIE_RATING_KEY = ["movie_id", "rating"]


def _count_shared_ratings(
    distinct_ratings: DataFrame, users: DataFrame, top_n: int
) -> DataFrame:
    """Compute ``shared_count`` between each user (``user_a``) and their ``top_n`` candidates.

    Each user's most common (movie, rating) pair, typically for a blockbuster, is excluded from the
    self-join. Users who share only that pair tie at one, so only the smallest ids among them can
    qualify. The pair is then counted with a lookup for each candidate.
    """
    other_ratings = distinct_ratings.withColumnRenamed("user_id", "user_b")
    query_ratings = filter_by_users(distinct_ratings, users).withColumnRenamed(
        "user_id", "user_a"
    )
    most_common = materialize(
        skew_join(
            query_ratings,
            distinct_ratings.groupBy(*_MOVIE_RATING_KEY).count(),
            _MOVIE_RATING_KEY,
        )
        .groupBy("user_a")
        .agg(F.max(struct("count", *_MOVIE_RATING_KEY)).alias("opinion"))
        .select("user_a", "opinion.movie_id", "opinion.rating")
    )
    remaining = query_ratings.join(
        most_common, ["user_a", *_MOVIE_RATING_KEY], "left_anti"
    )
    lowest_id_raters = top_per_group(
        other_ratings, ["user_b"], _MOVIE_RATING_KEY, top_n + 1
    )
    matches = skew_join(other_ratings, remaining, _MOVIE_RATING_KEY).select(
        "user_a", "user_b", lit(1).alias("shared")
    )
    tie_candidates = skew_join(most_common, lowest_id_raters, _MOVIE_RATING_KEY).select(
        "user_a", "user_b", lit(0)
    )
    candidates = (
        matches.union(tie_candidates)
        .filter(col("user_a") != col("user_b"))
        .groupBy("user_a", "user_b")
        .agg(F.sum("shared").alias("shared"))
    )
    with_common_match = skew_join(
        skew_join(candidates, most_common, "user_a"),
        other_ratings.withColumn("also", lit(1)),
        ["user_b", *_MOVIE_RATING_KEY],
        "left",
    )
    shared_count = col("shared") + zeroifnull("also")
    return with_common_match.select(
        "user_a", "user_b", shared_count.alias("shared_count")
    )


@materialize_result
def closest_users(
    movies: DataFrame, ratings: DataFrame, users: DataFrame, top_n: int = 10
) -> DataFrame:
    """For each of ``users``, return the ``top_n`` other users with the most identical ratings.

    ``shared_count`` counts matching (movie, rating) pairs and ``in_common`` counts movies watched
    by both. Ties are broken by ascending user id.
    """
    query_movie_ids = filter_by_users(ratings, users).select("movie_id").distinct()
    relevant_movies = movies.join(query_movie_ids, "movie_id", "left_semi")
    distinct_ratings = materialize(
        count_distinct_ratings(relevant_movies, ratings).drop("times")
    )
    candidates = _count_shared_ratings(distinct_ratings, users, top_n)
    neighbours = materialize(
        top_per_group(candidates, [desc("shared_count"), "user_b"], ["user_a"], top_n)
    )
    return neighbours.join(
        count_common_movies(distinct_ratings, neighbours), ["user_a", "user_b"]
    ).select(
        col("user_a").alias("user_id"),
        "position",
        col("user_b").alias("other_user_id"),
        "shared_count",
        "in_common",
    )
