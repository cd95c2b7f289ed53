"""Genre preferences of users and groups.

All windows run over aggregated counts, so they see one row per genre however active a user is. A
user's counts are ranked without another shuffle, and the partition count scales with the ratings.
Counts read from a large table get the same partitioning from ``skew.repartition_materialized``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from reeltally.functions.catalog import split_genres
from reeltally.functions.ratings import is_valid_user_id
from reeltally.operators.ordering import top_per_group
from reeltally.operators.skew import (
    aggregate_item_totals,
    estimate_skew,
    salted_join,
    skew_join,
)
from reeltally.operators.watches import get_group_members

# Default rank cutoff for favorite genres, and default number of top genres per user.
FAVORITE_RANKS = 5
LEADING_GENRES = 3


def user_genre_counts(
    movies: DataFrame,
    ratings: DataFrame,
    times: str | None = None,
    hot_movies: Sequence[int] = (),
) -> DataFrame:
    """Count watches per user and genre. A genre repeated in a movie's list counts each time.

    If ``ratings`` is pre-aggregated, ``times`` names its watch count column. The ratings are
    profiled eagerly to bound the rows per task. Known ``hot_movies`` are salted along with any
    that profiling detects.
    """
    valid_ratings = ratings.filter(is_valid_user_id()).select(
        "user_id", "movie_id", *([times] if times else [])
    )
    profile = estimate_skew(valid_ratings, "user_id", "movie_id")
    movie_genres = movies.select("movie_id", "genres")
    hot_keys = [*hot_movies, *profile.hot["movie_id"]]
    watched = salted_join(
        valid_ratings, movie_genres, ["movie_id"], hot_keys, tasks=profile.tasks
    )
    total = F.sum(times) if times else count("*")
    counts = aggregate_item_totals(watched, "user_id", split_genres(), total, profile)
    return counts.withColumnsRenamed({"item": "genre", "total": "watch_count"})


def rank_genres(counts: DataFrame, by: str = "user_id") -> DataFrame:
    """Add ``genre_rank``, most watched first. Ties share a rank and leave gaps: 1, 1, 3."""
    rank_window = Window.partitionBy(by).orderBy(desc("watch_count"))
    return counts.withColumn("genre_rank", rank().over(rank_window))


def favorite_genres(
    counts: DataFrame, max_rank: int = FAVORITE_RANKS, by: str = "user_id"
) -> DataFrame:
    """Return genres ranked ``max_rank`` or better. Ties can yield more than ``max_rank`` genres."""
    return rank_genres(counts, by).filter(col("genre_rank") <= max_rank)


def top_genres(counts: DataFrame, n: int = LEADING_GENRES) -> DataFrame:
    """Return at most ``n`` top genres per user. Ties are broken by name in code point order."""
    sort_keys = [desc("watch_count"), "genre"]
    ranked = top_per_group(counts, sort_keys, ["user_id"], n)
    return ranked.select("user_id", "position", "genre", "watch_count")


def user_favorites(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the favorite genres of each member of each group."""
    favorites = favorite_genres(counts)
    member_favorites = skew_join(get_group_members(groups), favorites, "user_id")
    return member_favorites.select("group_id", *favorites.columns)


def group_genre_counts(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the total ``watch_count`` and number of contributing ``members`` per group and genre."""
    return (
        skew_join(get_group_members(groups), counts, "user_id")
        .groupBy("group_id", "genre")
        .agg(F.sum("watch_count").alias("watch_count"), count("*").alias("members"))
    )


def group_favorite_genres(
    counts: DataFrame, groups: DataFrame, max_rank: int = 1
) -> DataFrame:
    """Return each group's most watched genres up to ``max_rank``, including ties."""
    group_counts = group_genre_counts(counts, groups)
    return favorite_genres(group_counts, max_rank, by="group_id").drop("genre_rank")
