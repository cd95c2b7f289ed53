"""Alternatives to the genre recommender.

Each accepts optional ``watchlists`` materialized from its ratings. If provided, it trains on all of
them, as it would on the ratings, but generates recommendations only for users marked as served.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from reeltally.models.affinity import get_top_unseen_movies
from reeltally.models.factors import fit_factors
from reeltally.models.segments import fit_segments
from reeltally.models.vectors import build_user_vectors
from reeltally.operators.recommend import LIST_LENGTH
from reeltally.operators.shelves import build_rankings, top_n_unwatched
from reeltally.operators.watches import Histories
from reeltally.operators.watchlists import Watchlists, materialize_watchlists
from reeltally.sources.scratch import materialize, materialize_result


def _recommend_most_viewed(
    target_users: DataFrame, views: DataFrame, histories: Histories, top_n: int
) -> DataFrame:
    """Return each user's unwatched movies with the most ``viewers`` in their group (``shelf``)."""
    viewer_counts = views.groupBy("shelf", "movie_id").agg(count("*").alias("viewers"))
    rankings = build_rankings(viewer_counts, [desc("viewers"), "movie_id"])
    return top_n_unwatched(target_users, rankings, histories, top_n)


def recommend_by_segment(
    movies: DataFrame,
    ratings: DataFrame,
    segments: DataFrame | None = None,
    top_n: int = LIST_LENGTH,
    watchlists: Watchlists | None = None,
) -> DataFrame:
    """For each (user_id, segment), the unwatched movies that most users of the segment saw.

    Without ``segments``, the taste segments are fitted to the ratings.
    """
    if segments is None:
        vectors = build_user_vectors(movies, ratings)
        segments = fit_segments(vectors).assign(vectors)
    user_segments = target_users = materialize(
        segments.select("user_id", col("segment").alias("shelf"))
    )
    if watchlists:
        target_users = materialize(
            user_segments.join(watchlists.served.lengths, "user_id", "left_semi")
        )
    else:
        watchlists = materialize_watchlists(movies, ratings)
    return (
        _recommend_most_viewed(
            target_users, watchlists.viewings(user_segments), watchlists.served, top_n
        )
        .withColumnsRenamed({"shelf": "segment", "viewers": "segment_viewers"})
        .select("user_id", "position", "segment", "movie_id", "segment_viewers")
    )


def recommend_popular(
    movies: DataFrame,
    ratings: DataFrame,
    top_n: int = LIST_LENGTH,
    watchlists: Watchlists | None = None,
) -> DataFrame:
    """Recommend the unwatched movies with the most ``viewers`` to each user with a watch history.

    This is the fallback for users with too little history for the other recommenders, and the
    baseline those recommenders must beat.
    """
    watchlists = watchlists or materialize_watchlists(movies, ratings)
    target_users = watchlists.served.lengths.withColumn("shelf", lit(0))
    views = watchlists.viewings().withColumn("shelf", lit(0))
    recs = _recommend_most_viewed(target_users, views, watchlists.served, top_n)
    return recs.select("user_id", "position", "movie_id", "viewers")


@materialize_result
def recommend_by_affinity(
    movies: DataFrame,
    ratings: DataFrame,
    top_n: int = LIST_LENGTH,
    rank: int = 16,
    watchlists: Watchlists | None = None,
) -> DataFrame:
    """Recommend the unwatched movies with the highest ``affinity`` to each user with a watch history.

    Affinity is the inner product over all ``rank`` learned factors, and the top-N results are exact.
    """
    model = fit_factors(watchlists or materialize_watchlists(movies, ratings), rank)
    return get_top_unseen_movies(model, model.seen, top_n)
