"""Tests for Explorer commands on the nine-movie catalog, with hand-computed expected results."""

import pytest

from reeltally.explorer import Explorer
from tests.support import rows, values


@pytest.fixture(scope="module")
def explorer(movies, ratings):
    return Explorer(movies, ratings)


def test_all_lists_every_movie_with_its_statistics(explorer):
    result = explorer.ask("all")
    assert rows(result.rows, "movie_id", "year", "avg_rating", "watches") == [
        (1, 1995, 2.8, 3),
        (2, 1995, 3.3, 2),
        (3, 2001, 4.5, 2),
        (4, 2010, 5.0, 1),
        (5, 0, 1.0, 1),
        (6, 0, 2.5, 1),
        (7, 2001, 0.0, 0),
        (8, 1984, 2.0, 1),
        (9, 1995, 3.0, 1),
    ]
    assert rows(result.summary) == [(9,)]


@pytest.mark.parametrize(
    "command, movie_ids",
    [
        ("genre Sci-Fi, Horror", [3, 6, 8]),
        ("genre drama", []),
        ("year 0000", [5, 6]),
        ("year 1995,2001", [1, 2, 3, 7, 9]),
        ('movie 1, 4, "Harbor Lights (1995)"', [1, 4, 9]),
        ('movie "Long Road, The (1995)", "Harbor Lights"', [2]),
    ],
)
def test_search_commands_return_matching_movies(explorer, command, movie_ids):
    assert values(explorer.ask(command).rows, "movie_id") == movie_ids


def test_genre_match_all_requires_every_term(explorer):
    assert values(
        explorer.genre("Action", "Sci-Fi", match_all=True).rows, "movie_id"
    ) == [3, 8]


def test_watch_groups_by_rating_unless_disabled(explorer):
    result = explorer.ask("watch 1, 2")
    expected_by_rating = [(1, "1,2"), (2, "1"), (2, "2"), (3, "2"), (4, "1")]
    assert rows(result.rows, "movie_id", "watchers") == expected_by_rating
    assert rows(result.summary) == [(4, 4)]
    expected_by_movie = [(1, "1,2"), (2, "1,2"), (3, "2"), (4, "1")]
    assert (
        rows(explorer.watch(1, 2, by_rating=False).rows, "movie_id", "watchers")
        == expected_by_movie
    )


def test_fav_ranks_ties_equally_with_gaps(explorer):
    ranks = [("Action", 1), ("Comedy", 3), ("Drama", 1), ("Sci-Fi", 4)]
    assert rows(explorer.ask("fav 2").rows, "genre", "genre_rank") == ranks
    assert values(explorer.ask("fav 3").rows, "genre_rank") == [1] * 6


def test_fav_pooled_aggregates_across_users(explorer):
    assert rows(explorer.fav(1, 2, pooled=True).rows) == [
        ("Action", 5, 2),
        ("Drama", 5, 2),
    ]


def test_comp_requires_equal_ratings_unless_disabled(explorer):
    result = explorer.ask("comp 2 1")
    assert rows(result.rows, "movie_id", "watchers") == [(1, "1,2")]
    assert rows(result.summary) == [(1, 3, "Action|Comedy|Drama")]
    assert values(explorer.comp(1, 2, same_rating=False).rows, "movie_id") == [1, 2]


def test_rec_ranks_unrated_movies_last(explorer):
    actual = rows(explorer.ask("rec 1").rows, "position", "movie_id", "score")
    assert actual == [(1, 3, 1.354635), (2, 8, 0.0), (3, 9, 0.0), (4, 7, None)]


def test_rec_requires_minimum_watched_genres(explorer):
    assert explorer.rec(4).rows.isEmpty()
    assert values(explorer.rec(3, n_genres=1).rows, "movie_id") == [1, 2, 3, 7, 9]


def test_cluster_assigns_every_user(explorer):
    assert values(explorer.ask("cluster").rows, "user_id") == [1, 2, 3, 4, 5]


def test_result_supports_sorting_and_pagination(explorer):
    page_rows = (
        explorer.all()
        .sorted_by("watches", descending=True)
        .page(start=2, size=3)
        .collect()
    )
    assert [(row.row_no, row.movie_id) for row in page_rows] == [(2, 2), (3, 3), (4, 4)]


@pytest.mark.parametrize(
    "command, message",
    [
        ("watch 1, ", "Extra comma"),
        ("comp 1 1", "Invalid"),
        ("ask 1", "Invalid"),
        ("", "Invalid"),
    ],
)
def test_invalid_commands_raise_value_error(explorer, command, message):
    with pytest.raises(ValueError, match=message):
        explorer.ask(command)
