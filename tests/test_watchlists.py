"""Tests for the output and shuffle volume of recommenders that use shared watchlists."""

import pytest

from reeltally.models.recommenders import recommend_by_affinity
from reeltally.operators import skew
from reeltally.operators.evaluation import compare_recommenders
from reeltally.operators.shelves import build_rankings, top_n_unwatched
from reeltally.operators.watchlists import materialize_watchlists
from reeltally.plans import recommendations
from reeltally.sources import schemas
from tests.event_log import record_execution
from tests.support import rows, run_sql, get_sample_data_path

CUTOFF = 100


def test_compare_recommenders_shuffles_few_rows_per_rating(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = get_sample_data_path("sf0.01")
    with record_execution(spark) as metrics:
        assert (
            len(recommendations.compare_recommenders(spark, str(data_dir)).collect())
            == 4
        )
    assert metrics.rows_shuffled < 10 * len(run_sql("FROM ratings", data_dir).df())


@pytest.mark.parametrize("broadcast_limit", [-1, skew.MAX_BROADCAST_BYTES])
def test_hot_user_watchlist_is_stored_in_chunks_and_scored_in_full(
    spark, frame, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_limit)
    monkeypatch.setattr(skew, "MIN_ROWS_TO_SPLIT", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 100)
    catalog_df = spark.range(400).toDF("movie_id")
    rating_rows = [(1, movie_id, 3.0, 1) for movie_id in range(300)] * 2 + [
        (1, 7, 3.0, CUTOFF)
    ]
    rating_rows += [
        (1, 350, 3.0, CUTOFF),
        (1, 999, 3.0, 1),
        (1, None, 3.0, 1),
        (0, 1, 3.0, 1),
    ]
    rating_rows += [
        (2, 1, None, None),
        (2, 1, 3.0, CUTOFF),
        (3, 999, 3.0, 1),
        (3, 2, 3.0, CUTOFF),
    ]
    ratings_df = frame(rating_rows, schemas.RATINGS)

    watchlists = materialize_watchlists(catalog_df, ratings_df, CUTOFF)
    assert max(len(chunk.watched) for chunk in watchlists.parts.collect()) < 100
    assert rows(watchlists.whole()) == [(1, True, list(range(300))), (2, False, [1])]
    assert rows(watchlists.served.rows) == [(1, movie_id, 2) for movie_id in range(300)]
    recommendations_df = frame(
        [(1, 1, 7), (1, 2, 350), (2, 1, 5)], "user_id long, position int, movie_id long"
    )
    comparison_df = compare_recommenders(
        catalog_df,
        ratings_df,
        {"one": lambda _: recommendations_df},
        CUTOFF,
        watchlists,
    )
    assert rows(comparison_df) == [("one", 1, 1, 1, 0.5, 2)]


def test_top_n_unwatched_skips_watched_movies_ranked_multiple_times(spark, frame):
    candidates_df = frame(
        [(0, movie_id) for movie_id in range(20)] * 3, "shelf int, movie_id long"
    )
    ratings_df = frame(
        [(1, movie_id, 3.0, 1) for movie_id in range(5)], schemas.RATINGS
    )
    histories = materialize_watchlists(
        spark.range(20).toDF("movie_id"), ratings_df
    ).served
    users_df = frame([(1, 0), (2, 0)], "user_id long, shelf int")
    recommendations_df = top_n_unwatched(
        users_df, build_rankings(candidates_df, ["movie_id"]), histories, 2
    )
    assert rows(recommendations_df, "user_id", "slot") == [
        (1, 16),
        (1, 17),
        (2, 1),
        (2, 2),
    ]


def test_recommendations_for_served_users_use_model_trained_on_all_users(
    movies, ratings
):
    train_df = ratings.filter("rated_at < 1007")
    watchlists = materialize_watchlists(movies, ratings, 1007)
    assert recommend_by_affinity(movies, train_df, watchlists=watchlists).isEmpty()

    train_df = ratings.filter("rated_at < 1004")
    watchlists = materialize_watchlists(movies, ratings, 1004)
    columns = "user_id", "movie_id", "affinity"
    actual = rows(
        recommend_by_affinity(movies, train_df, rank=1, watchlists=watchlists), *columns
    )
    expected = rows(
        recommend_by_affinity(movies, train_df, rank=1).filter("user_id = 2"), *columns
    )
    assert actual and actual == [pytest.approx(row) for row in expected]
