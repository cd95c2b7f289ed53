"""Tests for nearest-neighbour searches against a brute-force, all-pairs baseline."""

import math
import random
from itertools import combinations

import pytest
from reeltally.operators.lookalikes import (
    find_candidate_pairs,
    find_pair_collisions,
    similar_users,
)
from reeltally.operators.similarity import closest_users
from reeltally.sources import schemas
from tests.support import rows

CATALOG_MOVIE_IDS = range(1, 601)


@pytest.fixture(scope="module")
def catalog(frame):
    return frame(
        [(movie_id, None, None) for movie_id in CATALOG_MOVIE_IDS], schemas.MOVIES
    )


def make_ratings_df(frame, histories):
    records = [
        (user_id, movie_id, 3.0, 1)
        for user_id, history in histories.items()
        for movie_id in history
    ]
    return frame(
        records + records[:50] + [(0, 1, 3.0, 1), (1, 999, 3.0, 1)], schemas.RATINGS
    )


def jaccard(left, right):
    return len(left & right) / len(left | right)


def test_closest_users_pads_results_with_lowest_id_fans_of_popular_movie(
    frame, catalog
):
    records = [(user_id, 1, 5.0, 1) for user_id in range(1, 200)]
    records += [(2, 2, 1.0, 1), (150, 2, 1.0, 1), (300, 2, 1.0, 1), (3, 2, 4.0, 1)]
    query_users_df = frame([(2,), (2,), (None,), (999,)], "user_id long")
    result_df = closest_users(
        catalog, frame(records, schemas.RATINGS), query_users_df, top_n=4
    )
    assert rows(result_df) == [
        (2, 1, 150, 2, 2),
        (2, 2, 1, 1, 1),
        (2, 3, 3, 1, 2),
        (2, 4, 4, 1, 1),
    ]


@pytest.mark.parametrize("max_crowd", [1, 32])
def test_similar_users_finds_exact_and_near_duplicates(frame, catalog, max_crowd):
    rng = random.Random(3)
    originals = [
        {1, 2, 3, *rng.sample(CATALOG_MOVIE_IDS, rng.randint(20, 300))}
        for _ in range(40)
    ]
    subsets = [
        set(rng.sample(sorted(history), len(history) * 2 // 3)) for history in originals
    ]
    short_histories = [set(range(1, 20))] * 3
    histories = dict(
        enumerate(originals + subsets + [originals[0]] * 40 + short_histories, 1)
    )
    expected_pairs = {
        (a, b, len(histories[a] & histories[b]), jaccard(histories[a], histories[b]))
        for a, b in combinations(
            [user_id for user_id in histories if len(histories[user_id]) >= 20], 2
        )
        if jaccard(histories[a], histories[b]) >= 0.5
    }
    identical_pairs = {pair for pair in expected_pairs if pair[3] == 1}

    actual_pairs = rows(
        similar_users(catalog, make_ratings_df(frame, histories), max_crowd=max_crowd)
    )
    assert len(actual_pairs) == len(set(actual_pairs))
    assert identical_pairs <= set(actual_pairs) <= expected_pairs
    assert len(set(actual_pairs) - identical_pairs) >= 0.9 * len(
        expected_pairs - identical_pairs
    )


def test_users_sharing_only_popular_movies_yield_few_candidate_pairs(frame):
    users, popular_movies = range(1, 1501), range(12)
    records = [
        (user, movie)
        for user in users
        for movie in [*popular_movies, *range(user * 20, user * 20 + 8)]
    ]
    candidates_df = find_candidate_pairs(
        frame(records, "user_id long, movie_id long"), 0.5, max_crowd=32
    )
    assert candidates_df.count() < 0.01 * math.comb(len(users), 2)


def test_near_duplicate_collisions_do_not_grow_with_band_count(spark):
    all_views_df = spark.range(500).selectExpr(
        "id AS movie_id", "explode(sequence(1L, 200L)) AS user_id"
    )
    views_df = all_views_df.filter("movie_id <> user_id")
    assert (
        find_pair_collisions(views_df, 0.5, 32, bands=72).count()
        == find_pair_collisions(views_df, 0.5, 32, bands=4).count()
    )
