"""Watch histories, aggregated by user once for reuse across recommenders.

Storing a history as an array roughly halves its shuffle size, and selecting the users who get
recommendations becomes a filter on the materialized table rather than a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from reeltally.functions.ratings import is_valid_user_id
from reeltally.functions.times import is_from
from reeltally.operators import skew
from reeltally.operators.watches import Histories
from reeltally.sources.scratch import materialize


@dataclass(frozen=True)
class Watchlists:
    """Materialized history ``parts``, and the ``served`` histories of users who get recommendations.

    Each part has a user_id, the sorted ``watched`` movies, their watch counts (``times``), the
    held-out ``later`` movies and an ``is_served`` flag. Only hot users in the skew profile ``load``
    have multiple parts, and those parts contain disjoint sets of movies.
    """

    parts: DataFrame
    load: skew.SkewProfile
    served: Histories

    def whole(self) -> DataFrame:
        """Merge parts into one (user_id, is_served, watched) row per user with a non-empty history."""
        parts = self.parts.filter(size("watched") > 0).select(
            "user_id", "is_served", "watched"
        )
        if not self.load.hot["user_id"]:
            return parts
        is_hot = col("user_id").isin(self.load.hot["user_id"])
        watched = sort_array(flatten(collect_list("watched"))).alias("watched")
        merged = materialize(
            parts.filter(is_hot).groupBy("user_id", "is_served").agg(watched)
        )
        return parts.filter(~is_hot).unionByName(merged)

    def viewings(self, users: DataFrame | None = None) -> DataFrame:
        """Each watched (user_id, movie_id), joined to the rows of ``users`` if those are given."""
        parts, (tasks, hot_keys) = self.parts.select("user_id", "watched"), self.load
        if users is not None:
            parts = skew.salted_join(
                parts, users, ["user_id"], hot_keys["user_id"], tasks=tasks
            )
        return parts.withColumn("movie_id", explode("watched")).drop("watched")


def materialize_watchlists(
    movies: DataFrame, ratings: DataFrame, cutoff: int | None = None
) -> Watchlists:
    """Aggregate and materialize each user's watch history. By default, all users are served.

    With a ``cutoff``, movies that a user first watched at or after it are held out in ``later``.
    All histories are still kept, but only users with both an earlier and a later movie are served.
    """
    is_later = lit(False) if cutoff is None else is_from(cutoff)
    valid_ratings = ratings.filter(is_valid_user_id() & isnotnull("movie_id"))
    valid_ratings = valid_ratings.select(
        "user_id", "movie_id", is_later.alias("is_later")
    )
    profile = skew.estimate_skew(valid_ratings, "user_id", "movie_id")
    parts = materialize(
        _aggregate_history_parts(
            _filter_to_catalog(valid_ratings, movies, profile), profile
        )
    )
    is_served = (
        lit(True)
        if cutoff is None
        else _is_returning_user(parts, profile.hot["user_id"])
    )
    parts = parts.withColumn("is_served", is_served)
    return Watchlists(parts, profile, _build_histories(parts.filter("is_served")))


def _filter_to_catalog(
    ratings: DataFrame, movies: DataFrame, profile: skew.SkewProfile
) -> DataFrame:
    """Drop ratings of unknown movies, broadcasting their ids if possible to avoid a full shuffle."""
    unknown_ids = materialize(
        ratings.select("movie_id").distinct().join(movies, "movie_id", "left_anti")
    )
    if skew.can_broadcast(unknown_ids.count() * skew.BYTES_PER_ID):
        return ratings.join(broadcast(unknown_ids), "movie_id", "left_anti")
    hot_movies = profile.hot["movie_id"]
    return skew.salted_join(
        ratings, unknown_ids, ["movie_id"], hot_movies, "left_anti", profile.tasks
    )


def _aggregate_history_parts(
    watches: DataFrame, profile: skew.SkewProfile
) -> DataFrame:
    partitioned, keys = skew.repartition_with_item_salt(
        watches, "user_id", "movie_id", profile
    )
    is_earlier = col("times") > 0
    earlier = sort_array(collect_list(when(is_earlier, struct("movie_id", "times"))))
    later = collect_list(when(~is_earlier, col("movie_id")))
    return (
        partitioned.groupBy(*keys, "movie_id")
        .agg(count_if(~col("is_later")).alias("times"))
        .groupBy(*keys)
        .agg(earlier.alias("earlier"), later.alias("later"))
        .select(
            "user_id",
            col("earlier.movie_id").alias("watched"),
            "earlier.times",
            "later",
        )
    )


def _is_returning_user(parts: DataFrame, hot_users: list[int]) -> Column:
    """Return a predicate for users with both an earlier and a later movie across all their parts."""
    has_earlier = size("watched") > 0
    has_later = size("later") > 0
    user_id = col("user_id")
    hot_user_groups = parts.filter(user_id.isin(hot_users)).groupBy("user_id")
    hot_user_flags = hot_user_groups.agg(
        bool_or(has_earlier) & bool_or(has_later)
    ).collect()
    return (has_earlier & has_later) | user_id.isin(
        [hot_id for hot_id, has_both in hot_user_flags if has_both]
    )


def _build_histories(parts: DataFrame) -> Histories:
    entries = inline(arrays_zip("watched", "times")).alias("movie_id", "times")
    exploded = parts.select("user_id", entries)
    lengths = materialize(
        parts.groupBy("user_id").agg(F.sum(size("watched")).alias("length"))
    )
    return Histories(
        exploded, *skew.find_hot_keys(exploded, "user_id", "movie_id").values(), lengths
    )
