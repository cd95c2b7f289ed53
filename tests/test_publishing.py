"""Tests that incremental updates and user erasure on a published dataset match a full rebuild."""

import pyarrow.parquet as pq
import pytest

from reeltally.explorer import Explorer
from reeltally.jobs import erasure, publishing
from reeltally.jobs.segmentation import SegmentStore
from reeltally.plans import updates
from reeltally.plans.catalog_sql import MOVIE_DETAILS_SQL
from reeltally.plans.inputs import Inputs
from reeltally.plans.updates_sql import DELIVERED_INPUTS_SQL
from reeltally.plans.users_sql import FAVORITE_GENRES_SQL
from tests.support import assert_same_table, rows, run_sql
from tests.test_queries_match_sql import get_reference_sql


def assert_published_from(published_tables, inputs_sql, source_dir, folder):
    """Assert that input tables match `inputs_sql` and derived tables match a rebuild from them."""
    folder.mkdir()
    for name, sql in inputs_sql.items():
        expected = run_sql(sql, source_dir).to_arrow_table()
        assert_same_table(published_tables[name].toArrow(), expected)
        pq.write_table(expected, folder / f"{name}.parquet")
    for name in publishing.DERIVED_TABLES:
        assert_same_table(
            published_tables[name].toArrow(),
            run_sql(get_reference_sql(name), folder).to_arrow_table(),
        )


def test_publish_delivery_is_idempotent_and_serves_published_tables(
    spark, odd_data, tmp_path, monkeypatch
):
    output = f"{tmp_path}/out"
    merged_dir = tmp_path / "merged"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SegmentStore, "fit", lambda *_: 1 / 0)
        updates.publish_delivery(spark, str(odd_data), output)
    updates.publish_delivery(spark, str(odd_data), output)
    monkeypatch.setattr(SegmentStore, "fit", lambda *_: pytest.fail("fitted again"))
    result = updates.publish_delivery(spark, str(odd_data), output)

    published_tables = publishing.read_published(spark, output)
    assert_published_from(published_tables, DELIVERED_INPUTS_SQL, odd_data, merged_dir)
    assert not published_tables["quarantine/ratings"].isEmpty()
    movie_columns = "title, genres, avg_rating, watches, imdb_id, tag_count"
    favorites_expr = "string_agg(genre, '|' ORDER BY genre_rank, genre) AS favorites"
    sql_by_kind = {
        "movie": f"SELECT movie_id AS id, {movie_columns} FROM ({MOVIE_DETAILS_SQL})",
        "user": f"SELECT user_id AS id, {favorites_expr} FROM ({FAVORITE_GENRES_SQL}) GROUP BY id",
    }
    for kind, sql in sql_by_kind.items():
        expected = run_sql(sql, merged_dir).to_arrow_table()
        actual = result.filter(result.kind == kind).select(expected.schema.names)
        assert_same_table(actual.toArrow(), expected)
    segments_df = Explorer.from_published(spark, output).ask("cluster").rows
    assert rows(segments_df) == rows(result.filter("kind = 'user'"), "id", "segment")


def test_erase_users_matches_full_rebuild(spark, odd_data, tmp_path, monkeypatch):
    data = Inputs(spark, str(odd_data))
    output = f"{tmp_path}/out"
    publishing.publish_tables(
        {name: data[name] for name in publishing.INPUT_TABLES}, output
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="still names"
    ):
        patch.setattr(erasure, "skew_join", lambda df, *_: df)
        erasure.erase_users(output, data.user_groups, "listed")
    first_run, second_run = (
        erasure.erase_users(output, data.user_groups, "listed") for _ in range(2)
    )
    assert rows(first_run) == rows(second_run)

    erased_users_sql = "(SELECT user_id FROM user_groups WHERE user_id > 0)"
    remaining_sql = {name: f"FROM {name}" for name in ("movies", "movie_links")} | {
        name: f"FROM {name} ANTI JOIN {erased_users_sql} USING (user_id)"
        for name in ("ratings", "movie_tags")
    }
    published_tables = publishing.read_published(spark, output)
    assert_published_from(
        published_tables, remaining_sql, odd_data, tmp_path / "remaining"
    )
