"""Tests that rows per task stay bounded regardless of data volume and skew."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.operators import skew
from reeltally.operators.taste import user_genre_counts
from reeltally.plans.registry import QUERIES
from reeltally.sources import schemas
from reeltally.sources.scratch import materialize
from tests.event_log import record_execution
from tests.support import to_arrow_table, assert_same_table, run_sql
from tests.test_queries_match_sql import get_reference_sql

HOT_KEY_ROW_COUNT = 40_000
ROWS_PER_TASK = 4_000
HEAVY_USER_COUNT = 4_000


@pytest.fixture(scope="module")
def hot_data(odd_data, tmp_path_factory):
    """A skewed copy of `odd_data`, with most ratings on one movie and one very active user."""
    data_dir = shutil.copytree(odd_data, tmp_path_factory.mktemp("hot") / "data")
    movie_ids = pq.read_table(data_dir / "movies.parquet")["movie_id"].to_pylist()
    hot_movie_rows = [
        (1 + i % 2000, movie_ids[0], 3.5, 1_700_000_000 + i)
        for i in range(HOT_KEY_ROW_COUNT)
    ]
    hot_user_rows = [
        (7, movie_ids[i % len(movie_ids)], 2.0, 1_700_000_000 + i) for i in range(2000)
    ]
    skewed_ratings = to_arrow_table(hot_movie_rows + hot_user_rows, schemas.RATINGS)
    path = data_dir / "ratings.parquet"
    pq.write_table(pa.concat_tables([pq.read_table(path), skewed_ratings]), path)
    return data_dir


@pytest.fixture(scope="module")
def broad_data(empty_data, tmp_path_factory):
    """Many users who watch every genre, one of them very active, with a rating update per user."""
    data_dir = shutil.copytree(empty_data, tmp_path_factory.mktemp("broad") / "data")
    users = range(1, HEAVY_USER_COUNT + 1)
    # The titles are synthetic test data.
    movie_rows = [(1, "Everything (2001)", "|".join(STANDARD_GENRES))]
    movie_rows += [
        (2 + i, f"Only {genre} (2002)", genre)
        for i, genre in enumerate(STANDARD_GENRES)
    ]
    rating_rows = [
        (user, movie, 3.5, 1000) for user in users for movie in (1, 2 + user % 7)
    ]
    rating_rows += [(7, 1 + i % len(movie_rows), 2.0, 1000 + i) for i in range(1500)]
    tables = {
        "movies": to_arrow_table(movie_rows, schemas.MOVIES),
        "ratings": to_arrow_table(rating_rows, schemas.RATINGS),
        "rating_updates": to_arrow_table(
            [(user, 12, 4.0, 9000) for user in users], schemas.RATINGS
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture
def small_tasks(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "MIN_ROWS_TO_SPLIT", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(skew, "_SAMPLED_ROWS_PER_TASK", 100)


@pytest.mark.parametrize("size", [40_000, 160_000])
def test_task_size_stays_bounded_as_input_grows(spark, movies, small_tasks, size):
    ratings_df = materialize(
        spark.range(size).selectExpr("id + 1 AS user_id", "1L AS movie_id")
    )
    with record_execution(spark) as metrics:
        counts = user_genre_counts(movies, ratings_df).toArrow()
    assert len(counts["user_id"].unique()) == size
    assert metrics.most_rows_dealt_to_a_task < 5 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "name",
    [
        "movie_reviews",
        "build_derived_tables",
        "erase_users",
        "choose_segment_count",
        "favorite_genres",
        "genre_rank_matrix",
        "refresh_favorites",
        "segment_profiles",
        "segment_users",
        "segment_users_reproducible",
        "segment_users_standardized",
        "standardize_vectors",
        "taste_vectors",
        "top_genres",
        "user_genre_counts",
        "publish_delivery",
    ],
)
def test_hot_movie_ratings_are_split_across_tasks(
    spark, configure, hot_data, small_tasks, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    with record_execution(spark) as metrics:
        result = QUERIES[name](spark, str(hot_data)).toArrow()
    assert metrics.most_rows_dealt_to_a_task < HOT_KEY_ROW_COUNT / 2
    assert result.num_rows > 0
    if sql := get_reference_sql(name):
        assert_same_table(result, run_sql(sql, hot_data).to_arrow_table())


@pytest.mark.parametrize(
    "name",
    [
        "choose_segment_count",
        "favorite_genres",
        "genre_rank_matrix",
        "refresh_favorites",
        "segment_profiles",
        "segment_users",
        "segment_users_reproducible",
        "segment_users_standardized",
        "standardize_vectors",
        "taste_vectors",
        "top_genres",
        "user_genre_counts",
        "publish_delivery",
    ],
)
def test_genre_counts_stay_distributed_with_shuffle_partitions_set_to_one(
    spark, configure, broad_data, small_tasks, name
):
    configure({"spark.sql.shuffle.partitions": "1"})
    with record_execution(spark) as metrics:
        result = QUERIES[name](spark, str(broad_data)).toArrow()
    assert (
        metrics.most_rows_dealt_to_a_task < HEAVY_USER_COUNT * len(STANDARD_GENRES) / 4
    )
    assert result.num_rows > 0
    if sql := get_reference_sql(name):
        assert_same_table(result, run_sql(sql, broad_data).to_arrow_table())
