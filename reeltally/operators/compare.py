"""Pairwise user comparisons over a ``pairs`` DataFrame: pair_id, user_a, user_b."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    greatest,
    isnotnull,
    least,
    size,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from reeltally.functions.catalog import join_genres
from reeltally.functions.ratings import rating_or_zero, format_viewer_ids
from reeltally.operators.skew import skew_join
from reeltally.operators.taste import LEADING_GENRES, favorite_genres, user_genre_counts
from reeltally.operators.watches import (
    latest_ratings,
    count_distinct_ratings,
    filter_by_users,
    watches,
)
from reeltally.sources.scratch import materialize

USER_PAIR_COLUMNS = ("user_a", "user_b")


def _is_comparable() -> Column:
    return col("user_a") != col("user_b")


def _get_distinct_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(*USER_PAIR_COLUMNS).filter(_is_comparable()).distinct()


def get_pair_users(pairs: DataFrame) -> DataFrame:
    """Explode each pair into two ``user_id`` rows."""
    return pairs.select(explode(array(*USER_PAIR_COLUMNS)).alias("user_id"))


def _with_item_counts(pairs: DataFrame, items: DataFrame, how: str) -> DataFrame:
    """Add each user's item count as ``size_a`` and ``size_b``."""
    item_counts = items.groupBy("user_id").count()
    with_size_a = skew_join(pairs, item_counts.toDF("user_a", "size_a"), "user_a", how)
    return skew_join(with_size_a, item_counts.toDF("user_b", "size_b"), "user_b", how)


def _find_common_items(
    pairs: DataFrame, items: DataFrame, join_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the items common to both users of each distinct (user_a, user_b) pair.

    ``items`` must be unique on user_id and ``join_keys``. ``value_column`` is returned for both
    users, suffixed ``_a`` and ``_b``. Only the shorter history of each pair is expanded and then
    looked up in the longer one, so a very active user costs no more than any other.
    """
    a_is_shorter = col("size_a") <= col("size_b")

    def choose_column(if_a_is_shorter: str, otherwise: str) -> Column:
        return when(a_is_shorter, col(if_a_is_shorter)).otherwise(col(otherwise))

    def alias_items(side: str) -> DataFrame:
        return items.withColumnsRenamed(
            {"user_id": side, value_column: f"{side}_value"}
        )

    oriented_pairs = _with_item_counts(
        _get_distinct_pairs(pairs), items, "inner"
    ).withColumns(
        {
            "shorter": choose_column("user_a", "user_b"),
            "longer": choose_column("user_b", "user_a"),
        }
    )
    candidates = skew_join(alias_items("shorter"), oriented_pairs, "shorter")
    return skew_join(candidates, alias_items("longer"), ["longer", *join_keys]).select(
        *USER_PAIR_COLUMNS,
        *join_keys,
        choose_column("shorter_value", "longer_value").alias(f"{value_column}_a"),
        choose_column("longer_value", "shorter_value").alias(f"{value_column}_b"),
    )


def count_common_movies(interactions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count movies ``in_common`` per distinct (user_a, user_b), omitting pairs with none."""
    user_movies = (
        filter_by_users(interactions, get_pair_users(pairs))
        .groupBy("user_id", "movie_id")
        .count()
    )
    return (
        _find_common_items(pairs, materialize(user_movies), ["movie_id"], "count")
        .groupBy(*USER_PAIR_COLUMNS)
        .agg(count("*").alias("in_common"))
    )


def _find_shared_watches(
    rating_counts: DataFrame, pairs: DataFrame, same_rating: bool
) -> DataFrame:
    """Match both users' ``count_distinct_ratings`` rows on movie and, optionally, rating."""
    if same_rating:
        return _find_common_items(pairs, rating_counts, ["movie_id", "rating"], "times")
    watch_counts = rating_counts.groupBy("user_id", "movie_id").agg(
        F.sum("times").alias("times")
    )
    return _find_common_items(pairs, watch_counts, ["movie_id"], "times")


def _get_pair_ratings(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    return materialize(
        count_distinct_ratings(movies, filter_by_users(ratings, get_pair_users(pairs)))
    )


def _get_latest_pair_ratings(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    latest = latest_ratings(
        watches(movies, filter_by_users(ratings, get_pair_users(pairs)))
    )
    return materialize(
        latest.select("user_id", "movie_id", rating_or_zero().alias("rating"))
    )


def shared_movies(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame, same_rating: bool = True
) -> DataFrame:
    """Return the movies both users rated the same, with one row per pair, movie and rating.

    If ``same_rating`` is false, return one row per movie both watched, without a rating column.
    """
    shared = _find_shared_watches(
        _get_pair_ratings(movies, ratings, pairs), pairs, same_rating
    )
    user_watch_counts = [
        struct(
            col(f"user_{side}").alias("user_id"), col(f"times_{side}").alias("times")
        )
        for side in "ab"
    ]
    key_columns = ["movie_id", "rating"] if same_rating else ["movie_id"]
    return skew_join(
        skew_join(pairs, shared, USER_PAIR_COLUMNS), movies, "movie_id"
    ).select(
        "pair_id",
        *key_columns,
        format_viewer_ids(array(*user_watch_counts)).alias("watchers"),
        "title",
        "genres",
    )


def with_shared_count(
    rating_counts: DataFrame, pairs: DataFrame, same_rating: bool = True
) -> DataFrame:
    """Add ``shared_count``, the number of ``shared_movies`` rows for each pair.

    ``rating_counts`` is the materialized output of ``count_distinct_ratings``.
    """
    shared_counts = (
        _find_shared_watches(rating_counts, pairs, same_rating)
        .groupBy(*USER_PAIR_COLUMNS)
        .agg(count("*").alias("shared_count"))
    )
    return skew_join(pairs, shared_counts, USER_PAIR_COLUMNS, "left").fillna(
        0, ["shared_count"]
    )


def shared_favorites(
    counts: DataFrame, pairs: DataFrame, max_rank: int = LEADING_GENRES
) -> DataFrame:
    """For each pair, return the genres both users rank ``max_rank`` or better, with both ranks."""
    ranks = favorite_genres(counts, max_rank).select("user_id", "genre", "genre_rank")
    valid_pairs = pairs.filter(_is_comparable())
    with_rank_a = skew_join(
        valid_pairs, ranks.toDF("user_a", "genre", "rank_a"), "user_a"
    )
    with_both_ranks = skew_join(
        with_rank_a, ranks.toDF("user_b", "genre", "rank_b"), ["user_b", "genre"]
    )
    return with_both_ranks.select("pair_id", "genre", "rank_a", "rank_b")


def compare_users(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame, same_rating: bool = True
) -> DataFrame:
    """Return one row per pair with its shared movie count and shared top genres.

    Pairs with a null user or the same user twice get the status ``invalid`` and null metrics.
    """
    rating_counts = _get_pair_ratings(movies, ratings, pairs)
    join_keys = ["movie_id", "rating"] if same_rating else ["movie_id"]
    items = (
        rating_counts.select("user_id", *join_keys)
        if same_rating
        else rating_counts.select("user_id", *join_keys).distinct()
    )
    top_genres = (
        favorite_genres(
            user_genre_counts(movies, rating_counts, times="times"), LEADING_GENRES
        )
        .groupBy("user_id")
        .agg(collect_list("genre"))
    )
    user_profiles = materialize(
        items.groupBy("user_id").count().join(top_genres, "user_id", "left")
    )

    # Deduplicate on an order-independent key so that (a, b) and (b, a) are computed only once.
    pair_key = when(
        _is_comparable(),
        struct(least(*USER_PAIR_COLUMNS), greatest(*USER_PAIR_COLUMNS)),
    )
    requests = pairs.select(
        "pair_id", pair_key.cast("struct<a long, b long>").alias("couple")
    )
    distinct_pairs = requests.select("couple").distinct().select("couple", "couple.*")
    for side in "ab":
        distinct_pairs = skew_join(
            distinct_pairs,
            user_profiles.toDF(side, f"size_{side}", f"genres_{side}"),
            side,
        )
    a_is_shorter = col("size_a") <= col("size_b")
    oriented_pairs = distinct_pairs.select(
        "couple",
        when(a_is_shorter, col("a")).otherwise(col("b")).alias("shorter"),
        when(a_is_shorter, col("b")).otherwise(col("a")).alias("longer"),
    )
    candidates = skew_join(items.toDF("shorter", *join_keys), oriented_pairs, "shorter")
    shared = skew_join(
        candidates,
        items.toDF("longer", *join_keys),
        ["longer", *join_keys],
        "left_semi",
    )
    shared_genres = distinct_pairs.select(
        "couple", array_intersect("genres_a", "genres_b").alias("genres")
    )
    metrics = shared_genres.join(shared.groupBy("couple").count(), "couple", "left")
    is_valid = isnotnull("couple")
    genres = coalesce("genres", array())
    return skew_join(requests, metrics, "couple", "left").select(
        "pair_id",
        when(is_valid, "ok").otherwise("invalid").alias("status"),
        when(is_valid, zeroifnull("count")).alias("shared_count"),
        when(is_valid, size(genres)).alias("favorite_count"),
        when(is_valid, join_genres(genres)).alias("shared_favorites"),
    )


def movies_in_common(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """For each pair, return the movies both watched with each user's latest rating (null as 0)."""
    latest = _get_latest_pair_ratings(movies, ratings, pairs)
    common = _find_common_items(pairs, latest, ["movie_id"], "rating")
    return skew_join(
        skew_join(pairs, common, USER_PAIR_COLUMNS), movies, "movie_id"
    ).select("pair_id", "movie_id", "title", "genres", "rating_a", "rating_b")


def pair_rating_agreement(
    movies: DataFrame, ratings: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute each pair's history overlap and the agreement of latest ratings on common movies.

    ``overlap`` is the Jaccard index of the histories and ``mean_gap`` is the mean absolute rating
    difference. ``correlation`` is Pearson's r, or null if either user's ratings have zero variance.
    """
    latest = _get_latest_pair_ratings(movies, ratings, pairs)
    a, b = col("rating_a"), col("rating_b")
    both_have_variance = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    pearson = covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b))
    agreement = (
        _find_common_items(pairs, latest, ["movie_id"], "rating")
        .groupBy(*USER_PAIR_COLUMNS)
        .agg(
            count("*").alias("in_common"),
            avg(F.abs(a - b)).alias("mean_gap"),
            when(both_have_variance, F.round(pearson, 6)).alias("correlation"),
        )
    )
    pair_sizes = _with_item_counts(pairs.filter(_is_comparable()), latest, "left")
    union_size = col("size_a") + col("size_b") - col("in_common")
    return (
        skew_join(pair_sizes, agreement, USER_PAIR_COLUMNS, "left")
        .fillna(0, ["size_a", "size_b", "in_common"])
        .select(
            "pair_id",
            col("size_a").alias("movies_a"),
            col("size_b").alias("movies_b"),
            "in_common",
            when(union_size > 0, col("in_common") / union_size)
            .otherwise(0.0)
            .alias("overlap"),
            "mean_gap",
            "correlation",
        )
    )
