"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from reeltally import explorer
from reeltally.explorer import Explorer
from reeltally.functions.catalog import STANDARD_GENRES
from reeltally.operators.commands import answer_commands
from reeltally.operators.recommend import recommend_all
from reeltally.operators.skew import find_hot_keys, salted_join, skew_join, tiled_join
from reeltally.plans.inputs import Inputs
from reeltally.plans.registry import QUERIES
from reeltally.sources import schemas
from reeltally.sources.scratch import materialize, get_shared_folder
from tests.event_log import record_execution
from tests.support import count_row_occurrences

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def split_small_tables(monkeypatch):
    monkeypatch.setattr("reeltally.operators.skew.MIN_ROWS_TO_SPLIT", 0)


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_skew_join_splits_hot_key_unlike_plain_join(spark, configure, key_type):
    configure(NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).cast(key_type)
    facts = spark.range(0, 300_000, numPartitions=16).select(
        key.alias("key"), F.hash("id")
    )
    totals = facts.groupBy("key").count()

    def get_max_partition_rows(joined):
        sizes = joined.groupBy(spark_partition_id()).agg(count("*"), F.max("hash(id)"))
        return max(row[1] for row in sizes.collect())

    assert get_max_partition_rows(facts.join(totals, "key")) >= 100_000
    assert get_max_partition_rows(skew_join(facts, totals, "key")) <= 20_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("on", [["number"], ["text"], ["number", "text"]], ids="+".join)
def test_skew_join_matches_plain_join(frame, on, how):
    keys = [
        (None, None),
        (0, ""),
        (-1, "a"),
        (-1, "a"),
        (2**63 - 1, None),
        (-(2**63), "b"),
    ]
    left = frame(keys, "number long, text string")
    right = frame(keys[:4], left.schema).select(*on, lit(1).alias("found"))
    expected = left.join(right, on, how)
    assert count_row_occurrences(
        skew_join(left, right, on, how).select(*expected.columns)
    ) == count_row_occurrences(expected)


@pytest.mark.parametrize(
    "name",
    [
        "find_movies",
        "movies_by_genre",
        "movies_with_all_genres",
        "page_search_results",
        "sort_movie_stats",
        "unwatched_movies",
        "recommend_all",
    ],
)
def test_plan_needs_no_broadcast_cartesian_product_or_single_partition(
    spark, odd_data, configure, plan_of, name
):
    configure(NO_BROADCAST_CONF)
    plan = plan_of(QUERIES[name](spark, str(odd_data)))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, frame, how, split_small_tables):
    left = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key", "id"
    )
    right = frame([(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key long, text string")
    assert find_hot_keys(left, "key", "id") == {"key": [7], "id": []}
    assert count_row_occurrences(
        salted_join(left, right, ["key"], [7, 9], how)
    ) == count_row_occurrences(left.join(right, "key", how))


def test_tiled_join_spreads_many_to_many_hot_key_across_tasks(spark):
    skewed_df = spark.range(1000).selectExpr("if(id < 900, 0, id) AS key", "id AS a")
    joined = tiled_join(skewed_df, skewed_df.toDF("key", "b"), "key")
    rows_per_task = [
        row[1] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 900**2 + 100 == joined.distinct().count()
    assert max(rows_per_task) < sum(rows_per_task) / 2


def test_recommend_all_spreads_hot_user_and_movie_across_tasks(
    spark, configure, split_small_tables
):
    configure(
        NO_BROADCAST_CONF
        | {
            "spark.sql.adaptive.skewJoin.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    rows_per_hot_key = 60_000
    genres_expr = "if(id > 0, 'Action|Comedy|Drama', 'Drama') AS genres"
    movies = materialize(
        spark.range(rows_per_hot_key).selectExpr(
            "id AS movie_id", "'' AS title", genres_expr
        )
    )
    pairs_expr = "stack(3, 1L, id, id + 2, 0L, id % 500 + 2, id) AS (user_id, movie_id)"
    ratings = materialize(
        spark.range(0, rows_per_hot_key, numPartitions=8).selectExpr(
            pairs_expr, "3D AS rating"
        )
    )
    with record_execution(spark) as metrics:
        assert recommend_all(movies, ratings).count() == 500 * 10
    assert metrics.most_rows_dealt_to_a_task < rows_per_hot_key / 2


def test_explorer_cleans_up_scratch_tables_of_old_results(
    spark, movies, ratings, monkeypatch
):
    monkeypatch.setattr(explorer, "READABLE_ANSWERS", 2)
    session = Explorer(movies, ratings)
    table_counts = []
    for _ in range(4):
        assert session.rec(1).page().count() == 4
        table_counts.append(
            len(
                list(
                    Path(get_shared_folder(spark).removeprefix("file:")).glob(
                        "*/step-*"
                    )
                )
            )
        )
    assert table_counts[0] < table_counts[1] == table_counts[2] == table_counts[3]


def test_movie_stats_prunes_unused_columns(spark, odd_data, plan_of):
    plan = plan_of(QUERIES["movie_stats"](spark, str(odd_data)))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan


def test_user_filter_is_pushed_down_to_scan(spark, odd_data, plan_of):
    data = Inputs(spark, str(odd_data))
    plan = plan_of(Explorer(data.movies, data.ratings).fav(7, 41).rows)
    assert re.search(r"PushedFilters: .*In\(user_id, \[(7,41|41,7)\]\)", plan)


def test_genre_commands_count_matches_without_cross_joining_genre_lists(
    spark, frame, ratings
):
    triples = list(combinations(STANDARD_GENRES, 3))
    many_genres = (*STANDARD_GENRES[1:], *(f"Style {index}" for index in range(17)))
    genre_lists = [
        *triples,
        *triples[:50],
        many_genres,
        many_genres,
        ("War", "War"),
        ("", "War"),
        ("",),
        ("war",),
    ]
    searches = [
        *triples,
        many_genres,
        ("War", "War"),
        ("Action|Adventure",),
        ("Style 3",),
        ("Unknown",),
    ]
    movie_rows = [
        (movie_id, "", "|".join(genres)) for movie_id, genres in enumerate(genre_lists)
    ]
    command_rows = [
        (command_id, "genre " + ",".join(terms))
        for command_id, terms in enumerate(searches)
    ]
    movies = frame([*movie_rows, (-1, "", None)], schemas.MOVIES)
    commands = frame(command_rows, "command_id long, command_text string")
    with record_execution(spark) as metrics:
        results = sorted(answer_commands(movies, ratings, commands).collect())
    expected = [
        sum(not set(terms).isdisjoint(genres) for genres in genre_lists)
        for terms in searches
    ]
    assert [row.result_count for row in results] == expected
    assert metrics.rows_shuffled < 40 * (len(genre_lists) + len(searches))
