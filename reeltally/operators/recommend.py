"""Genre recommender: rank the unwatched movies that have all of a user's top genres.

Users with the same top genres form a cohort, identified by a key built from those genres (the
``shelf`` column). Matching users to movies is then an equi-join on that key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    desc_nulls_last,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from reeltally.concurrency import run_concurrently
from reeltally.functions.bits import slot_to_word_and_mask
from reeltally.functions.catalog import GENRE_SEPARATOR, distinct_genres, join_genres
from reeltally.operators.catalog import movie_stats, with_popularity_score
from reeltally.operators.ordering import add_row_number
from reeltally.operators.shelves import build_rankings, top_n_unseen, top_n_unwatched
from reeltally.operators.skew import skew_join
from reeltally.operators.taste import (
    LEADING_GENRES,
    group_genre_counts,
    user_genre_counts,
)
from reeltally.operators.watches import (
    Histories,
    get_group_members,
    filter_by_users,
    materialize_histories,
)
from reeltally.operators.watchlists import Watchlists
from reeltally.sources.scratch import materialize

LIST_LENGTH = 10


def ranking_order() -> list[Column]:
    """Return the ranking sort keys: score descending, movies with no watches last, ties by id."""
    return [desc_nulls_last("score"), asc("movie_id")]


def assign_cohorts(
    genre_counts: DataFrame, n_genres: int = LEADING_GENRES, by: str = "user_id"
) -> DataFrame:
    """Return each user's ``genre_count`` and cohort key (``shelf``).

    The key is null for users with fewer than ``n_genres`` genres. Genres are ranked as in
    ``top_genres``: most watched first, ties by code point.
    """
    ranked_genres = sort_array(collect_list(struct(-col("watch_count"), "genre")))[
        "genre"
    ]
    cohort_key = when(
        count("*") >= n_genres, join_genres(F.slice(ranked_genres, 1, n_genres))
    )
    return genre_counts.groupBy(by).agg(
        count("*").alias("genre_count"), cohort_key.alias("shelf")
    )


def _get_eligible_cohort_members(
    genre_counts: DataFrame, n_genres: int, by: str = "user_id"
) -> DataFrame:
    return (
        assign_cohorts(genre_counts, n_genres, by)
        .filter(col("genre_count") >= n_genres)
        .select(by, "shelf")
    )


def explode_genre_combinations(
    movies: DataFrame, n_genres: int = LEADING_GENRES
) -> DataFrame:
    """Return one row per movie and combination of ``n_genres`` of its genres, keyed by ``shelf``.

    Most movies have three genres or fewer, so the result is about as large as the catalog.
    """
    if n_genres < 1:
        raise ValueError(f"A shelf needs at least one genre, not {n_genres}")
    genre_columns = [f"_genre_{index}" for index in range(n_genres)]
    exploded = movies.withColumn("_rest", sort_array(distinct_genres()))
    for genre_column in genre_columns:
        exploded = (
            exploded.select("*", posexplode("_rest").alias("_at", genre_column))
            .withColumn("_rest", F.slice("_rest", col("_at") + 2, size("_rest")))
            .drop("_at")
        )
    return exploded.select(
        concat_ws(GENRE_SEPARATOR, *genre_columns).alias("shelf"), *movies.columns
    )


def _build_genre_rankings(
    movies: DataFrame, ratings: DataFrame, n_genres: int
) -> DataFrame:
    cohort_movies = explode_genre_combinations(
        with_popularity_score(movie_stats(movies, ratings)), n_genres
    )
    return build_rankings(
        cohort_movies.drop("title", "genres", "year"), ranking_order()
    )


def recommend(
    stats: DataFrame,
    genre_counts: DataFrame,
    ratings: DataFrame,
    requests: DataFrame,
    n_genres: int = LEADING_GENRES,
) -> DataFrame:
    """Return all recommendations for each (request_id, user_id), with ``position`` and ``score``.

    A user with fewer than ``n_genres`` watched genres gets no rows.
    """
    request_cohorts = skew_join(
        requests, _get_eligible_cohort_members(genre_counts, n_genres), "user_id"
    )
    candidates = skew_join(
        explode_genre_combinations(with_popularity_score(stats), n_genres),
        request_cohorts,
        "shelf",
    ).drop("shelf")
    watched = (
        filter_by_users(ratings, requests).select("user_id", "movie_id").distinct()
    )
    unwatched = skew_join(candidates, watched, ["user_id", "movie_id"], "left_anti")
    return add_row_number(
        unwatched, ranking_order(), ["request_id"], "position"
    ).select(
        "request_id", "user_id", col("position").cast("int"), *stats.columns, "score"
    )


def recommend_all(
    movies: DataFrame,
    ratings: DataFrame,
    users: DataFrame | None = None,
    top_n: int = LIST_LENGTH,
    n_genres: int = LEADING_GENRES,
    watchlists: Watchlists | None = None,
) -> DataFrame:
    """Return the first ``top_n`` rows of ``recommend`` for every user, or only those in ``users``.

    Instead of ``users``, pass the materialized ``watchlists`` of these ratings to select the users.
    """
    if watchlists and users is not None:
        raise ValueError("Give either users or watchlists, not both")

    def load_histories_and_cohorts() -> tuple[Histories, DataFrame]:
        user_ratings = ratings if users is None else filter_by_users(ratings, users)
        histories = (
            watchlists.served if watchlists else materialize_histories(user_ratings)
        )
        genre_counts = user_genre_counts(
            movies, histories.rows, "times", histories.hot_movies
        )
        return histories, materialize(
            _get_eligible_cohort_members(genre_counts, n_genres)
        )

    (histories, user_cohorts), rankings = run_concurrently(
        movies.sparkSession,
        [
            load_histories_and_cohorts,
            lambda: _build_genre_rankings(movies, ratings, n_genres),
        ],
    )
    recommendations = top_n_unwatched(user_cohorts, rankings, histories, top_n)
    return recommendations.select(
        "user_id", "position", "movie_id", "avg_rating", "watches", "score"
    )


def recommend_for_groups(
    movies: DataFrame,
    ratings: DataFrame,
    groups: DataFrame,
    top_n: int = LIST_LENGTH,
    n_genres: int = LEADING_GENRES,
) -> DataFrame:
    """Recommend the best movies in each group's combined top genres that no member has watched."""
    member_ratings = filter_by_users(ratings, groups)
    genre_counts = group_genre_counts(user_genre_counts(movies, member_ratings), groups)
    jobs = [
        lambda: materialize(
            _get_eligible_cohort_members(genre_counts, n_genres, by="group_id")
        ),
        lambda: _build_genre_rankings(movies, ratings, n_genres),
    ]
    group_cohorts, rankings = run_concurrently(movies.sparkSession, jobs)
    # Aggregate each member's history into bitmaps first, so a user in many groups contributes only
    # a few bitmap words of one cohort's ranking to each group rather than a list of movies.
    history = member_ratings.select("user_id", "movie_id").distinct()
    member_bitmaps = (
        skew_join(history, rankings, "movie_id")
        .select("user_id", "shelf", *slot_to_word_and_mask())
        .groupBy("user_id", "shelf", "word")
        .agg(bit_or("taken").alias("taken"))
    )
    members = skew_join(get_group_members(groups), group_cohorts, "group_id")
    group_bitmaps = skew_join(members, member_bitmaps, ["user_id", "shelf"]).drop(
        "user_id"
    )
    recommendations = top_n_unseen(
        group_cohorts, rankings, group_bitmaps, "group_id", top_n
    )
    return recommendations.select("group_id", "position", "movie_id", "score")
