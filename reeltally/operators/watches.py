"""Base views of the raw ratings, used as input by the other operators."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from reeltally.functions.ratings import (
    is_valid_user_id,
    rating_or_zero,
    recency_sort_key,
)
from reeltally.operators.skew import bounded_join, find_hot_keys, skew_join
from reeltally.sources.scratch import materialize


class Histories(NamedTuple):
    """Materialized ``rows`` of (user_id, movie_id, times), with their hot user and movie ids.

    ``lengths``, if available, holds the history ``length`` of each user_id.
    """

    rows: DataFrame
    hot_users: list[int]
    hot_movies: list[int]
    lengths: DataFrame | None = None


def materialize_histories(ratings: DataFrame) -> Histories:
    """Aggregate valid users' ratings to one row per user and movie, and materialize the result."""
    valid_ratings = ratings.filter(is_valid_user_id() & isnotnull("movie_id"))
    counts = materialize(
        valid_ratings.groupBy("user_id", "movie_id").agg(count("*").alias("times"))
    )
    return Histories(counts, *find_hot_keys(counts, "user_id", "movie_id").values())


def watches(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return valid users' ratings of movies in the catalog, including duplicates."""
    return skew_join(
        ratings.filter(is_valid_user_id()),
        movies.select("movie_id"),
        "movie_id",
        "left_semi",
    )


def viewings(movies: DataFrame, ratings: DataFrame, bounded: bool = False) -> DataFrame:
    """Who watched what: each (user_id, movie_id) once.

    With ``bounded``, the ratings are measured at once, so that each task gets a bounded share.
    """
    if bounded:
        valid_ratings = ratings.filter(is_valid_user_id()).select("user_id", "movie_id")
        watched = bounded_join(
            valid_ratings, movies.select("movie_id"), "movie_id", "left_semi"
        )
    else:
        watched = watches(movies, ratings)
    return watched.select("user_id", "movie_id").distinct()


def count_distinct_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count watches per (user_id, movie_id, rating) as ``times``, treating null ratings as 0."""
    return (
        watches(movies, ratings)
        .groupBy("user_id", "movie_id", rating_or_zero().alias("rating"))
        .agg(count("*").alias("times"))
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each valid user's latest rating per movie, with ``times_rated``. Keeps null ratings."""
    return (
        ratings.filter(is_valid_user_id() & col("movie_id").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(F.max(recency_sort_key()).alias("latest"), count("*").alias("times_rated"))
        .select(
            "user_id", "movie_id", "latest.rating", "latest.rated_at", "times_rated"
        )
    )


def filter_by_users(
    df: DataFrame, users: DataFrame, bounded: bool = False
) -> DataFrame:
    """Filter ``df`` to rows whose ``user_id`` is valid and appears in ``users``.

    With ``bounded``, the input is profiled eagerly to bound the rows per task.
    """
    user_ids = users.select("user_id").filter(is_valid_user_id()).distinct()
    join_fn = bounded_join if bounded else skew_join
    return join_fn(
        df.filter(is_valid_user_id()), user_ids, "user_id", "left_semi"
    ).select(*df.columns)


def get_group_members(groups: DataFrame) -> DataFrame:
    """Return the distinct (group_id, user_id) pairs for valid users."""
    return groups.select("group_id", "user_id").filter(is_valid_user_id()).distinct()


def find_history_representatives(user_movies: DataFrame) -> DataFrame:
    """Return each user's ``length`` in ``viewings`` and the smallest user id with the same history."""
    hashes = [bit_xor(xxhash64(lit(seed), "movie_id")) for seed in (1, 2)]
    histories = user_movies.groupBy("user_id").agg(
        count("*").alias("length"), array(*hashes).alias("fingerprint")
    )
    history_keys = ["length", "fingerprint"]
    representatives = histories.groupBy(*history_keys).agg(
        F.min("user_id").alias("spokesperson")
    )
    return skew_join(histories, representatives, history_keys).select(
        "user_id", "length", "spokesperson"
    )


def baskets(
    user_movies: DataFrame, passthrough_cols: Sequence[str] = (), size: int = 256
) -> DataFrame:
    """Hash each user's ``viewings`` into arrays of about ``size`` movies or fewer.

    Each row has the user's number of ``baskets``, a 0-based ``basket`` index, its ``movies``
    and the ``passthrough_cols``, which must be constant per user.
    """
    basket_counts = user_movies.groupBy("user_id").agg(
        ceil(count("*") / size).alias("baskets")
    )
    return (
        skew_join(user_movies, basket_counts, "user_id")
        .withColumn("basket", pmod(xxhash64("movie_id"), "baskets"))
        .groupBy("user_id", "baskets", "basket", *passthrough_cols)
        .agg(collect_list("movie_id").alias("movies"))
    )
