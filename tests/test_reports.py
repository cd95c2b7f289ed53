"""Tests for audience report edge cases that the sample data does not cover."""

from reeltally.operators.catalog import movie_stats
from reeltally.operators.reports import genre_year_summary
from reeltally.sources import schemas
from tests.support import rows


def test_counts_viewers_when_genres_exceed_bitmask_width(frame):
    movies = frame(
        [(movie, None, f"all|only {movie}") for movie in range(150)], schemas.MOVIES
    )
    rating_rows = [
        (user, movie, 3.0, 1)
        for movie in range(150)
        for user in range(1, movie % 4 + 1)
    ]
    summary = genre_year_summary(movies, frame(rating_rows * 2, schemas.RATINGS))
    viewers = dict(rows(summary.filter("level = 'genre'"), "genre", "viewers"))
    assert viewers == {"all": 3} | {f"only {movie}": movie % 4 for movie in range(150)}


def test_avg_rating_rounds_half_away_from_zero_regardless_of_row_order(frame):
    ratings_by_movie = {
        1: [0.1, 0.2, 0.3, 0.8],
        2: [0.8, 0.3, 0.2, 0.1],
        3: [3.3, 3.4],
        4: [-1.0, -1.5],
    }
    movies = frame([(movie, None, None) for movie in ratings_by_movie], schemas.MOVIES)
    rating_rows = [
        (1, movie, rating, 1)
        for movie in ratings_by_movie
        for rating in ratings_by_movie[movie]
    ]
    stats = movie_stats(movies, frame(rating_rows, schemas.RATINGS))
    assert rows(stats, "movie_id", "avg_rating") == [
        (1, 0.4),
        (2, 0.4),
        (3, 3.4),
        (4, -1.3),
    ]
