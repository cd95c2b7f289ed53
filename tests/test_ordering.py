"""Tests for row numbering, pagination and top-N selection against plain Python references."""

import random

import pytest
from pyspark.sql.functions import desc

from reeltally.operators import ordering
from reeltally.operators.shelves import build_rankings, top_n_unwatched
from reeltally.operators.skew import repeat_rows
from reeltally.operators.watches import materialize_histories
from tests.support import count_row_occurrences, rows


@pytest.fixture
def items(frame, configure):
    """Rows skewed toward one group, with coalescing disabled so sorts span many partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    choice = random.Random(1).choice
    data = [
        (choice(["hot"] * 8 + ["a", None]), choice([None, 1, 2, 3]), id_)
        for id_ in range(3000)
    ]
    return data, frame(data, "team string, value int, id int")


def sort_rows(data):
    return sorted(data, key=lambda row: (-(row[1] or 0), row[2]))


def test_add_row_number_globally(items):
    data, items = items
    numbered = ordering.add_row_number(items, [desc("value"), "id"])
    assert rows(numbered, "row_no", "id") == list(
        enumerate((row[2] for row in sort_rows(data)), 1)
    )


def test_add_row_number_within_groups_spanning_partitions(items):
    data, items = items
    expected = {
        (*row, row_no): 1
        for team in ("hot", "a", None)
        for row_no, row in enumerate(
            sort_rows(row for row in data if row[0] == team), 1
        )
    }
    assert (
        count_row_occurrences(
            ordering.add_row_number(items, [desc("value"), "id"], ["team"])
        )
        == expected
    )


def test_shallow_and_deep_pages_concatenate_to_full_result(items):
    data, items = items
    pages = [
        ordering.page(items, [desc("value"), "id"], n, 900) for n in range(1, 3700, 900)
    ]
    actual = [row for page in pages for row in rows(page, "row_no", "id")]
    assert actual == list(enumerate((row[2] for row in sort_rows(data)), 1))


def test_nulls_sort_as_the_smallest_value(frame):
    texts = frame([("b",), (None,), ("B",), (" c",)], "text string")
    assert [row.text for row in ordering.sort_by(texts, "text").collect()] == [
        None,
        " c",
        "B",
        "b",
    ]
    assert ordering.sort_by(texts, "text", descending=True).collect()[-1].text is None


def test_invalid_arguments_raise_value_error(movies):
    with pytest.raises(ValueError, match="Cannot sort by 'Title'"):
        ordering.sort_by(movies, "Title")
    with pytest.raises(ValueError, match="at least 1"):
        ordering.page(movies, ["movie_id"], start=0)


@pytest.mark.parametrize("top_n", [1, 10, 64, 150])
def test_top_n_unwatched_excludes_watched_movies_for_varied_histories(frame, top_n):
    rankings = {"long": range(1, 401), "short": range(1, 8), "bare": range(0)}
    rng = random.Random(top_n)
    histories = [
        *(range(1, end + 1) for end in (0, 53, 54, 62, 63, 64, 127, 128, 395, 400)),
        range(64, 300),
        [63, 127, 191, 399],
        *(
            [m for m in range(1, 401) if rng.random() < fraction]
            for fraction in (0.1, 0.5, 0.9, 0.98)
        ),
    ]
    users = list(
        enumerate((ranking_key, seen) for ranking_key in rankings for seen in histories)
    )
    ranking_rows = [
        (ranking_key, movie)
        for ranking_key, movie_ids in rankings.items()
        for movie in movie_ids
    ]
    watch_rows = [(user, movie) for user, (_, seen) in users for movie in seen]

    result = top_n_unwatched(
        frame(
            [(user, ranking_key) for user, (ranking_key, _) in users],
            "user_id long, shelf string",
        ),
        build_rankings(
            frame(ranking_rows, "shelf string, movie_id long"), ["movie_id"]
        ),
        materialize_histories(
            frame(watch_rows + watch_rows[::3], "user_id long, movie_id long")
        ),
        top_n,
    )
    assert rows(result, "user_id", "position", "movie_id") == [
        (user, position, movie)
        for user, (ranking_key, seen) in users
        for position, movie in enumerate(
            [m for m in rankings[ranking_key] if m not in seen][:top_n], 1
        )
    ]


def test_repeat_rows_across_chunk_boundaries(frame):
    expected = {(None,): 1, ("a",): 10_000, ("b",): 10_001, ("c",): 35_000}
    repeat_counts = [(key, times) for (key,), times in expected.items()] + [("none", 0)]
    assert (
        count_row_occurrences(
            repeat_rows(frame(repeat_counts, "key string, times long"), "times")
        )
        == expected
    )
