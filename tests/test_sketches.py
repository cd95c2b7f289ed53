"""Tests that sketch estimates stay within their error bounds, even beyond sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reeltally.operators import sketches
from tests.support import rows


@pytest.fixture(scope="module")
def crowd(spark):
    """50,000 movies and 300,000 users: a third watched movie 0; movies 1-9 have 667 viewers each."""
    user_id = col("id") + 1
    movie_id = (
        when(user_id % 3 == 0, 0)
        .when(user_id <= 9000, user_id % 27 / 3 + 1)
        .otherwise(user_id % 50_000)
    )
    return (
        spark.range(50_000).selectExpr(
            "id AS movie_id", "'' AS title", "'A|B' AS genres"
        ),
        spark.range(300_000).select(
            user_id.alias("user_id"), movie_id.cast("long").alias("movie_id")
        ),
    )


def test_large_viewer_estimate_is_within_tolerance_and_ignores_duplicates(crowd):
    movies_df, ratings_df = (df.filter("movie_id = 0") for df in crowd)
    baseline = sketches.approx_movie_viewers(movies_df, ratings_df).first()
    duplicated = sketches.approx_movie_viewers(
        movies_df, ratings_df.union(ratings_df).repartition(7)
    ).first()
    assert baseline.viewers == duplicated.viewers == pytest.approx(100_000, rel=0.03)
    assert (baseline.watches, duplicated.watches) == (
        ratings_df.count(),
        2 * ratings_df.count(),
    )


def test_genre_sketches_have_bounded_size_and_count_distinct_users(frame, crowd):
    sketches_df = sketches.genre_audience_sketches(*crowd)
    assert all(len(row.sketch) <= 128 * 1024 for row in sketches_df.collect())
    search_df = frame([(1, "A"), (1, "B"), (1, "C")], "search_id long, genre string")
    assert rows(sketches.approx_genre_audience(sketches_df, search_df)) == [
        (1, 3, pytest.approx(300_000, rel=0.03))
    ]


def test_most_watched_finds_heavy_hitters_when_movies_exceed_sketch_capacity(crowd):
    heavy_hitters = sketches.approx_most_watched(*crowd).collect()
    exact_counts = dict(
        crowd[1].filter("movie_id < 10").groupBy("movie_id").count().collect()
    )
    assert {row.movie_id: row.watches for row in heavy_hitters} == pytest.approx(
        exact_counts, abs=150
    )
    assert {row.total for row in heavy_hitters} == {300_000}
