"""Tests that writes to stored tables are atomic and idempotent per batch."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reeltally.jobs import incremental
from reeltally.operators.catalog import movie_stats
from reeltally.operators.taste import favorite_genres, user_genre_counts
from reeltally.sources import filesystem, schemas, scratch
from reeltally.sources.keyed_table import KeyedTable
from reeltally.sources.versions import VersionedFolder
from tests.event_log import record_execution
from tests.support import rows

KEY_VALUE_SCHEMA = schemas.build_schema(key=schemas.TEXT, value=schemas.LONG)


@pytest.fixture
def updates(frame):
    return frame(
        [(1, 1, 1.0, 2000), (1, 2, 1.0, 5), (6, 7, 4.5, 2001)] * 2, schemas.RATINGS
    )


def simulate_crash_before_commit(monkeypatch, action):
    """Run the action, simulating a crash between writing the data and the commit marker."""
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "write_text", lambda *_: 1 / 0)
        action()


def make_fake_session(master, folder=None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda path: setattr(context, "folder", path)
    return SimpleNamespace(
        sparkContext=context, conf={scratch.SHARED_FOLDER_SETTING: folder}
    )


def test_shared_folder_is_required_outside_local_mode():
    assert (
        scratch.get_shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert "reeltally-" in scratch.get_shared_folder(make_fake_session("local[2]"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_fake_session("yarn"))


def test_intermediate_tables_are_written_to_shared_folder(spark, movies):
    files = scratch.materialize(movies).inputFiles()
    assert all(
        scratch.get_shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_materialize_result_keeps_result_and_deletes_intermediate_tables(spark, movies):
    intermediate_files = []

    @scratch.materialize_result
    def run_pipeline():
        intermediate_df = scratch.materialize(movies)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert rows(run_pipeline()) == rows(movies)
    assert intermediate_files and not any(
        filesystem.exists(spark, path) for path in intermediate_files
    )


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError), VersionedFolder(spark, str(tmp_path)).commit(
        "../elsewhere"
    ):
        pass


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_keeps_latest_row_per_key(spark, frame, tmp_path, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], compact_after=compact_after
    )
    assert table.read().isEmpty()
    table.replace(frame([("a", 1), ("b", 1)], KEY_VALUE_SCHEMA))
    initial_df = table.read()
    table.upsert(frame([("b", 2), ("c", 2)], KEY_VALUE_SCHEMA), "one")
    table.upsert(frame([("c", None)], KEY_VALUE_SCHEMA), "two")
    table.upsert(frame([("a", 9)], KEY_VALUE_SCHEMA), "one")
    table.upsert(frame([("d", 4)], KEY_VALUE_SCHEMA), "snapshot")
    assert rows(table.read()) == [("a", 1), ("b", 2), ("c", None), ("d", 4)]
    assert rows(initial_df) == [("a", 1), ("b", 1)]


def test_aggregating_upsert_is_idempotent_across_compactions(spark, frame, tmp_path):
    aggregations = [F.sum("value").alias("value")]
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], aggregations, compact_after=2
    )
    for batch_id in "12312":
        table.upsert(frame([("a", 1)], KEY_VALUE_SCHEMA), batch_id)
    assert rows(table.read()) == [("a", 3)]


@pytest.mark.parametrize("add_up, value", [(False, 5), (True, 15)])
def test_small_batches_are_compacted_without_rewriting_large_snapshot(
    spark, frame, tmp_path, add_up, value
):
    aggregations = [F.sum("value").alias("value")] if add_up else []
    table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], aggregations, compact_after=3
    )
    table.replace(spark.range(50_000).selectExpr("string(id) AS key", "id AS value"))
    for batch_id in (1, 2, 3, 4, 5, 1):
        table.upsert(
            frame([("0", batch_id), (f"new {batch_id}", 1)], KEY_VALUE_SCHEMA),
            str(batch_id),
        )
    assert (
        len(list(tmp_path.glob("*-snapshot"))),
        len(list(tmp_path.glob("*-merged"))),
    ) == (1, 2)
    assert table.read().count() == 50_005
    lookup_keys_df = frame([("0",), ("0",), ("7",), ("new 1",), (None,)], "key string")
    assert rows(table.read(matching=lookup_keys_df)) == [
        ("0", value),
        ("7", 7),
        ("new 1", 1),
    ]


def test_batch_can_be_reapplied_after_rebuild(
    spark, movies, ratings, updates, tmp_path
):
    store = incremental.MovieStatsStore(spark, str(tmp_path))
    for _ in range(2):
        store.rebuild(ratings)
        assert store.table.delivered("january").isEmpty()
        store.apply(updates, "january")
    assert rows(store.stats(movies)) == rows(
        movie_stats(movies, ratings.union(updates))
    )


def test_means_are_exact_beyond_six_decimals(spark, frame, movies, tmp_path):
    records = [
        (1, 3.2499996),
        (2, 3.2499996),
        (2, 3.2500004),
        (3, -3.2499999999999996),
        (4, 1e30),
    ]
    records += [(5, 0.1000001), (5, 0.1999999), (5, 0.15)]
    store = incremental.MovieStatsStore(spark, str(tmp_path))
    for batch_id, batch in (("even", records[::2]), ("odd", records[1::2])):
        store.apply(
            frame([(1, *record, 1) for record in batch], schemas.RATINGS), batch_id
        )
    means = [mean for _, mean in rows(store.stats(movies), "movie_id", "avg_rating")]
    assert means[:5] == pytest.approx([3.2, 3.3, -3.2, 1e30, 0.2])


@pytest.mark.parametrize("users, scanned_share", [(10, 0.1), (500, None)])
def test_apply_avoids_shuffling_stored_table_and_prunes_scan_for_small_batch(
    spark, movies, tmp_path, configure, users, scanned_share
):
    store = incremental.FavoritesStore(spark, str(tmp_path), movies)
    all_views_df = spark.range(1, 200_001).selectExpr("id AS user_id", "8L AS movie_id")
    store.rebuild(all_views_df)
    stored_row_count = store.table.read().count()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batch_df = scratch.materialize(
        all_views_df.filter(col("user_id") % (200_000 // users) == 0)
    )
    with record_execution(spark) as metrics:
        store.apply(batch_df, "small")
    assert rows(store.table.delivered("small"), "watch_count") == [(2,)] * 6 * users
    assert metrics.rows_shuffled < 0.02 * stored_row_count
    assert (
        scanned_share is None or metrics.rows_scanned < scanned_share * stored_row_count
    )


def test_movie_stats_apply_retried_batch_exactly_once(
    spark, movies, ratings, updates, tmp_path, monkeypatch
):
    store = incremental.MovieStatsStore(spark, str(tmp_path))
    store.rebuild(ratings)
    simulate_crash_before_commit(monkeypatch, lambda: store.apply(updates, "january"))
    assert rows(store.stats(movies)) == rows(movie_stats(movies, ratings))
    for _ in range(2):
        store.apply(updates, "january")
    assert rows(store.stats(movies)) == rows(
        movie_stats(movies, ratings.union(updates))
    )


def test_favorites_apply_retried_batch_exactly_once(
    spark, movies, ratings, updates, tmp_path, monkeypatch
):
    store = incremental.FavoritesStore(spark, str(tmp_path), movies)
    store.rebuild(ratings)
    simulate_crash_before_commit(monkeypatch, lambda: store.apply(updates, "january"))
    for _ in range(2):
        store.apply(updates, "january")
    expected_counts_df = user_genre_counts(movies, ratings.union(updates))
    assert rows(store.counts()) == rows(expected_counts_df)
    assert rows(store.favorites()) == rows(favorite_genres(expected_counts_df))


def test_current_ratings_update_atomically_and_ignore_resent_batch(
    spark, ratings, updates, tmp_path, monkeypatch
):
    store = incremental.CurrentRatingsStore(spark, str(tmp_path))
    store.rebuild(ratings)
    simulate_crash_before_commit(monkeypatch, lambda: store.apply(updates, "january"))
    assert rows(store.table.read()) == rows(ratings)
    store.apply(updates, "january")
    store.apply(updates, "january-resent")
    assert rows(store.table.delivered("january")) == [
        (1, 1, 1.0, 2000),
        (6, 7, 4.5, 2001),
    ]
    assert store.table.delivered("january-resent").isEmpty()
    assert store.table.read().count() == 13


def test_catalog_quarantines_malformed_records(spark, frame, movies, tmp_path):
    # The malformed lines are synthetic test data.
    csv_lines = [
        "movieId,title,genres",
        "1,First,A",
        "1,Second,",
        "10,New,B",
        ",No Id,C",
        '2,"Open',
    ]
    lines_df = frame(list(enumerate(csv_lines)), "line_id long, line_text string")
    store = incremental.CatalogStore(spark, str(tmp_path))
    store.rebuild(movies)
    for batch_id in ("february", "february", "february-resent"):
        store.apply(lines_df, batch_id)
    assert rows(store.table.read()) == [
        (1, "Second", None),
        *rows(movies)[1:],
        (10, "New", "B"),
    ]
    rejected_df = spark.read.parquet(store.quarantine.find("february").path)
    assert rows(rejected_df, "line_id", "reason") == [
        (4, "no_movie_id"),
        (5, "broken_quoting"),
    ]
