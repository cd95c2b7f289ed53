"""Queries for the watched and unwatched movies of users and user groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    max_by,
    pmod,
    posexplode_outer,
    sequence,
    size,
    struct,
    when,
    zeroifnull,
)

from reeltally.functions.catalog import split_genres
from reeltally.functions.ratings import (
    is_valid_user_id,
    rating_or_zero,
    format_viewer_ids,
)
from reeltally.operators.skew import skew_join, repartition_for_parallelism
from reeltally.operators.taste import user_genre_counts
from reeltally.operators.watches import (
    get_group_members,
    count_distinct_ratings,
    filter_by_users,
    viewings,
    watches,
)
from reeltally.sources.scratch import materialize

_CATALOG_SLICES = 1024


def watch_history(
    movies: DataFrame, ratings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row per group, member, movie and rating value, with its count as ``times``."""
    counts = count_distinct_ratings(movies, filter_by_users(ratings, groups))
    return skew_join(counts, get_group_members(groups), "user_id").select(
        "group_id", *counts.columns
    )


def watched_movies(
    movies: DataFrame, ratings: DataFrame, groups: DataFrame, by_rating: bool = True
) -> DataFrame:
    """Return each group's watched movies, with one user id per watch in ``watchers``.

    A movie has one row per rating value that members gave it, or a single row if ``by_rating`` is
    false. Repeated watches are shuffled as counts and expanded only at the end. Use
    ``watch_history`` if a group has too many watchers of one movie to fit in a single string.
    """
    keys = ["group_id", "movie_id", "rating"] if by_rating else ["group_id", "movie_id"]
    watchers = (
        watch_history(movies, ratings, groups)
        .groupBy(*keys)
        .agg(
            format_viewer_ids(collect_list(struct("user_id", "times"))).alias(
                "watchers"
            )
        )
    )
    return skew_join(watchers, movies, "movie_id").select(
        *keys, "watchers", "title", "genres"
    )


def watch_summary(
    movies: DataFrame, ratings: DataFrame, groups: DataFrame
) -> DataFrame:
    """Count the distinct movies and genres that each group has watched, or 0 if none.

    The movie count is the size of the group's longest history plus the movies only other members
    watched. The longest history is probed with an anti join instead of being expanded per group,
    so a very active user's rows are not replicated for every group they belong to.
    """
    watched = materialize(viewings(movies, filter_by_users(ratings, groups)))
    user_stats = (
        skew_join(
            watched,
            movies.select("movie_id", split_genres().alias("genres")),
            "movie_id",
        )
        .select("user_id", posexplode_outer("genres").alias("place", "genre"))
        .groupBy("user_id")
        .agg(
            count_if(zeroifnull("place") == 0).alias("length"),
            collect_set("genre").alias("genres"),
        )
    )
    members = groups.select("group_id", "user_id").distinct()
    group_stats = materialize(
        skew_join(members, user_stats, "user_id", "left")
        .withColumn("genre", explode_outer("genres"))
        .groupBy("group_id")
        .agg(
            max_by("user_id", "length").alias("leader"),
            F.max("length").alias("length"),
            size(collect_set("genre")).cast("long").alias("genre_count"),
        )
    )
    other_members = skew_join(members, group_stats, "group_id").filter(
        col("user_id") != col("leader")
    )
    watched_by_others = skew_join(
        watched, other_members.select("group_id", "user_id", "leader"), "user_id"
    )
    watched_by_leader = watched.withColumnRenamed("user_id", "leader")
    additional_counts = (
        skew_join(
            watched_by_others, watched_by_leader, ["leader", "movie_id"], "left_anti"
        )
        .groupBy("group_id")
        .agg(count_distinct("movie_id").alias("added"))
    )
    movie_count = zeroifnull("length") + zeroifnull("added")
    return group_stats.join(additional_counts, "group_id", "left").select(
        "group_id", movie_count.alias("movie_count"), "genre_count"
    )


def unwatched_movies(
    stats: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Return every movie that each valid user in ``users`` has not rated.

    The result is nearly a cross join of users and the catalog. Joining on hash buckets of the
    catalog spreads one user's rows across many tasks and needs neither side to fit in memory.
    """
    bucket_ids = explode(sequence(lit(0), lit(_CATALOG_SLICES - 1)))
    user_buckets = (
        users.select("user_id")
        .filter(is_valid_user_id())
        .distinct()
        .withColumn("slice", bucket_ids)
    )
    bucketed_stats = stats.withColumn(
        "slice", pmod(F.hash("movie_id"), lit(_CATALOG_SLICES))
    )
    watched = filter_by_users(ratings, users).select("user_id", "movie_id").distinct()
    return (
        repartition_for_parallelism(user_buckets, "slice")
        .join(
            repartition_for_parallelism(bucketed_stats, "slice").hint("merge"), "slice"
        )
        .join(watched, ["user_id", "movie_id"], "left_anti")
        .select("user_id", *stats.columns)
    )


def user_watch_profiles(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return activity counts, mean rating, time range and top genre for each user with a watch."""
    valid_rated_at = when(col("rated_at") > 0, col("rated_at"))
    activity = (
        watches(movies, ratings)
        .groupBy("user_id")
        .agg(
            count("*").alias("watches"),
            count_distinct("movie_id").alias("movie_count"),
            avg(rating_or_zero()).alias("mean_rating"),
            F.min(valid_rated_at).alias("first_rated_at"),
            F.max(valid_rated_at).alias("last_rated_at"),
        )
    )
    top_genre = F.min(struct(-col("watch_count"), "genre"))["genre"]
    genre_stats = (
        user_genre_counts(movies, ratings)
        .groupBy("user_id")
        .agg(count("*").alias("genre_count"), top_genre.alias("top_genre"))
    )
    return activity.join(genre_stats, "user_id", "left").select(
        "user_id",
        "watches",
        "movie_count",
        zeroifnull("genre_count").alias("genre_count"),
        "mean_rating",
        "first_rated_at",
        "last_rated_at",
        "top_genre",
    )
