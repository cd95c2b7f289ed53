"""Tests for trained models against in-memory reference implementations and held-out ratings."""

import math

import numpy as np
import pandas as pd
import pytest
from reeltally.models.affinity import get_top_unseen_movies
from reeltally.models.factors import fit_factors
from reeltally.models.recommenders import recommend_by_affinity
from reeltally.operators.evaluation import compare_recommenders
from reeltally.operators.watches import viewings
from reeltally.plans import recommendations
from reeltally.plans.inputs import HOLDOUT_START, Inputs
from reeltally.plans.inputs_sql import SEEN, WATCHES
from reeltally.plans.recommendations_sql import RECOMMENDATION_BACKTEST_SQL
from reeltally.plans.reports_sql import VOTES_SQL
from reeltally.sources.scratch import materialize
from tests.support import rows, run_sql, get_sample_data_path


def group_movies_by_user(pdf: pd.DataFrame) -> dict[int, set[int]]:
    return pdf.groupby("user_id").movie_id.agg(set).to_dict()


def rank_movies_by_viewer_count(seen: pd.DataFrame) -> list[tuple[int, int]]:
    viewer_counts = seen.groupby("movie_id").user_id.nunique()
    return sorted(viewer_counts.items(), key=lambda entry: (-entry[1], entry[0]))


def test_predictions_outperform_movie_mean_baseline(spark):
    data_dir = get_sample_data_path("sf0.01")
    ratings = run_sql(VOTES_SQL, data_dir).df()
    is_holdout = (ratings.rated_at >= HOLDOUT_START).fillna(False).astype(bool)
    training = ratings[~is_holdout]
    result = recommendations.predict_ratings(spark, str(data_dir)).toPandas()

    columns = ["user_id", "movie_id", "rating"]
    assert sorted(result[columns].values.tolist()) == sorted(
        ratings[is_holdout][columns].values.tolist()
    )
    in_training = result.user_id.isin(training.user_id) & result.movie_id.isin(
        training.movie_id
    )
    assert (result.cold == ~in_training).all() and result.prediction.between(
        0.5, 5
    ).all()
    movie_means = result.movie_id.map(training.groupby("movie_id").rating.mean())
    baseline = movie_means.fillna(training.rating.mean())
    assert math.dist(result.prediction, result.rating) < math.dist(
        baseline, result.rating
    )


def test_segment_recommendations_are_most_popular_unseen_in_segment(spark, odd_data):
    seen = run_sql(f"FROM {SEEN}", odd_data).df()
    actual = rows(recommendations.recommend_by_segment(spark, str(odd_data)))
    segment_by_user = {user: segment for user, _, segment, _, _ in actual}
    rankings = {
        key: rank_movies_by_viewer_count(group)
        for key, group in seen.groupby(seen.user_id.map(segment_by_user))
    }
    history = group_movies_by_user(seen)

    expected = []
    for user, segment in segment_by_user.items():
        unseen = [entry for entry in rankings[segment] if entry[0] not in history[user]]
        expected += [
            (user, position, segment, *entry)
            for position, entry in enumerate(unseen[:10], 1)
        ]
    assert actual == expected


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_affinity_recommender_meets_popularity_hit_rate_with_higher_coverage(
    spark, scale
):
    data_dir = get_sample_data_path(scale)
    is_holdout = f"coalesce(rated_at >= {HOLDOUT_START}, false)"
    watches = run_sql(
        f"SELECT user_id, movie_id, {is_holdout} AS later FROM {WATCHES}", data_dir
    ).df()
    history = group_movies_by_user(watches[~watches.later])
    holdout = group_movies_by_user(watches[watches.later])
    popular_movies = [
        movie for movie, _ in rank_movies_by_viewer_count(watches[~watches.later])
    ]
    baseline = {
        user: {*[m for m in popular_movies if m not in seen][:10]}
        for user, seen in history.items()
    }

    result = recommendations.recommend_learned(spark, str(data_dir)).toPandas()
    model_recs = group_movies_by_user(result)

    def count_users_with_hit(recs_by_user):
        return sum(
            bool(recs & holdout.get(user, set())) for user, recs in recs_by_user.items()
        )

    assert all(
        len(model_recs[user] - seen) == len(baseline[user])
        for user, seen in history.items()
    )
    ordered = result.sort_values(["user_id", "position"])
    assert (ordered.groupby("user_id").cumcount() + 1 == ordered.position).all()
    assert (ordered.groupby("user_id").affinity.diff().dropna() <= 0).all()
    assert count_users_with_hit(model_recs) >= count_users_with_hit(baseline)
    assert set(popular_movies) >= set(result.movie_id)
    assert result.movie_id.nunique() > len(set().union(*baseline.values()))


def test_top_unseen_movies_match_brute_force_scoring(spark, odd_data):
    data = Inputs(spark, str(odd_data))
    seen = materialize(viewings(data.movies, data.ratings))
    model = fit_factors(seen, rank=16)
    history = group_movies_by_user(seen.toPandas())
    movie_factors = dict(model.movies.collect())
    expected = []
    user_factors = dict(sorted(model.users.collect()))
    for user, user_vector in user_factors.items():
        unseen_scores = [
            np.dot(user_vector, movie_factors[movie])
            for movie in movie_factors.keys() - history[user]
        ]
        expected += sorted(unseen_scores, reverse=True)[:10]

    actual = rows(get_top_unseen_movies(model, seen, 10, stretch=20))
    assert [row[3] for row in actual] == pytest.approx(expected)
    recomputed = [
        np.dot(user_factors[user], movie_factors[movie]) for user, _, movie, _ in actual
    ]
    assert recomputed == pytest.approx(expected)
    assert not any(movie in history[user] for user, _, movie, _ in actual)


def test_affinity_recommender_returns_all_unseen_candidates_in_small_catalog(
    movies, ratings
):
    actual = group_movies_by_user(recommend_by_affinity(movies, ratings).toPandas())
    history = group_movies_by_user(ratings.toPandas())
    assert actual == {
        user: {1, 2, 3, 4, 5, 6, 8, 9} - seen for user, seen in history.items()
    }


def test_compare_recommenders_evaluates_only_returning_users(frame, movies, ratings):
    rec_rows = [(2, 1, 9), (2, 2, 3), (2, 3, 2), (1, 1, 8), (5, 1, 1)]
    recs_df = frame(rec_rows, "user_id long, position int, movie_id long")
    recommenders = {"fixed": lambda _: recs_df, "silent": lambda _: recs_df.limit(0)}
    assert rows(compare_recommenders(movies, ratings, recommenders, cutoff=1004)) == [
        ("fixed", 1, 1, 1, 0.5, 3),
        ("silent", 1, 0, 0, 0.0, 0),
    ]


def test_compare_recommenders_matches_genre_backtest(spark, odd_data):
    per_user = run_sql(RECOMMENDATION_BACKTEST_SQL, odd_data).df()
    comparison = recommendations.compare_recommenders(spark, str(odd_data))
    totals = {row.recommender: row[1:4] for row in comparison.collect()}
    assert totals["genre"] == (
        len(per_user),
        sum(per_user.recommended > 0),
        sum(per_user.hits > 0),
    )
    assert [users for users, _, _ in totals.values()] == [len(per_user)] * 4
    assert all(
        users_with_recs > 0 and users_with_hit > 0
        for _, users_with_recs, users_with_hit in totals.values()
    )
    assert totals["learned"][1] == totals["popular"][1] >= totals["segment"][1]
