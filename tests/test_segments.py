"""Tests for user vectors and segmentation against in-memory k-means and silhouette scores."""

import numpy as np
import pytest

from reeltally.jobs.segmentation import SegmentStore
from reeltally.models import segments
from reeltally.models.vectors import (
    make_genre_column_names,
    genre_rank_matrix,
    build_user_vectors,
)
from reeltally.operators.taste import favorite_genres, user_genre_counts
from reeltally.plans import segments as queries
from reeltally.plans.inputs import Inputs
from reeltally.plans.segments_sql import TASTE_VECTORS_SQL
from reeltally.sources import schemas
from tests.support import rows, run_sql, values


@pytest.fixture(scope="module")
def population(odd_data):
    """All user IDs in ascending order, and their feature vectors."""
    vector_rows = sorted(run_sql(TASTE_VECTORS_SQL, odd_data).fetchall())
    return [row[0] for row in vector_rows], np.array(
        [row[2].split(",") for row in vector_rows], float
    )


def compute_squared_distances(points, centers):
    return ((points[:, None] - centers[None]) ** 2).sum(axis=2)


def run_fixed_init_kmeans(points, k=16):
    unique_points, counts = np.unique(points, axis=0, return_counts=True)
    centers = unique_points[np.argsort(-counts, kind="stable")[:k]]
    for _ in range(21):
        sq_distances = compute_squared_distances(points, centers)
        labels = np.array(
            [np.flatnonzero(row <= row.min() + 1e-9)[0] for row in sq_distances]
        )
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    return labels, sq_distances[np.arange(len(points)), labels]


def assert_segment_quality(result, user_ids, points, max_cost_ratio):
    assigned_ids, labels = map(np.array, zip(*rows(result, "user_id", "segment")))
    assert assigned_ids.tolist() == user_ids and set(labels) <= set(range(16))
    vectors = list(map(tuple, points))
    assert len(set(zip(vectors, labels))) == len(set(vectors))
    unique_labels, label_indices = np.unique(labels, return_inverse=True)
    sq_distances = compute_squared_distances(
        points,
        np.array([points[labels == label].mean(axis=0) for label in unique_labels]),
    )
    assert np.mean(sq_distances.argmin(axis=1) == label_indices) >= 0.95
    assert (
        sq_distances[np.arange(len(label_indices)), label_indices].sum()
        <= max_cost_ratio * run_fixed_init_kmeans(points)[1].sum()
    )


def test_user_vector_has_one_feature_per_favorite_genre(movies, ratings):
    vectors = build_user_vectors(movies, ratings)
    assert vectors.genres[:3] == ["(no genres listed)", "Action", "Comedy"]
    assert dict(rows(vectors.frame))[2] == [6, 1, 3, 1, 6, 6, 4]


def test_genres_differing_in_case_or_whitespace_get_distinct_columns(frame):
    movies = frame([(1, None, "drama|Drama|Drama| Drama|a.b`c|")], schemas.MOVIES)
    counts = user_genre_counts(movies, frame([(1, 1, 3.0, 1)], schemas.RATINGS))
    assert genre_rank_matrix(favorite_genres(counts)).first().asDict() == {
        "user_id": 1,
        "g_": 2,
        "g_drama_2": 2,
        "g_drama": 1,
        "g_a_b_c": 2,
        "g_drama_3": 2,
    }
    assert len(set(make_genre_column_names(["x", "X", "x 2"]))) == 3


def test_reproducible_segments_match_reference_kmeans(
    spark, odd_data, population, configure
):
    user_ids, points = population
    labels, sq_distances = run_fixed_init_kmeans(points)
    configure({"spark.sql.shuffle.partitions": "11"})
    actual = rows(queries.segment_users_reproducible(spark, str(odd_data)))
    assert [row[:2] for row in actual] == list(zip(user_ids, labels))
    assert [row[2] for row in actual] == pytest.approx(sq_distances, abs=1e-6)


def test_seeded_segments_meet_quality_thresholds(spark, odd_data, population):
    assert_segment_quality(
        queries.segment_users(spark, str(odd_data)), *population, 1.15
    )


def test_seeded_segments_are_deterministic_across_partition_counts(
    spark, odd_data, population, configure, monkeypatch
):
    monkeypatch.setattr(segments, "START_SAMPLE", 100)
    results = []
    for partitions in ("3", "17"):
        configure({"spark.sql.shuffle.partitions": partitions})
        results.append(queries.segment_users(spark, str(odd_data)))
    assert rows(results[0]) == rows(results[1])
    assert_segment_quality(results[0], *population, 1.15)


def test_cost_for_each_k_is_within_tolerance_of_fixed_init_baseline(
    spark, odd_data, population
):
    _, points = population
    trials = queries.choose_segment_count(spark, str(odd_data)).collect()
    assert [trial.k for trial in trials] == [4, 8, 16, 20, 32]
    for trial in trials:
        assert trial.cost <= 1.15 * run_fixed_init_kmeans(points, trial.k)[1].sum()


def test_updated_users_are_assigned_to_nearest_existing_center(spark, odd_data):
    data = Inputs(spark, str(odd_data))
    before = build_user_vectors(data.movies, data.ratings)
    after = build_user_vectors(
        data.movies, data.ratings.union(data.rating_updates), before.genres
    )
    report = queries.assign_updated_users(spark, str(odd_data))
    old_assignments = rows(report.join(before.frame, "user_id"), "cells", "old_segment")
    old_points, old_labels = map(np.array, zip(*old_assignments))
    new_points, new_labels = map(
        np.array, zip(*rows(report.join(after.frame, "user_id"), "cells", "segment"))
    )
    unique_labels = np.unique(old_labels)
    centers = np.array(
        [old_points[old_labels == label].mean(axis=0) for label in unique_labels]
    )
    assert len(new_points) == report.count()
    assert (
        np.mean(
            unique_labels[compute_squared_distances(new_points, centers).argmin(axis=1)]
            == new_labels
        )
        >= 0.95
    )


def test_standardized_segments_meet_quality_thresholds_in_scaled_space(
    spark, odd_data, population
):
    user_ids, points = population
    result = queries.segment_users_standardized(spark, str(odd_data))
    assert_segment_quality(result, user_ids, points / points.std(axis=0, ddof=1), 1.25)


def test_segment_profiles_reconcile_with_population_totals(spark, odd_data, population):
    _, points = population
    profiles = queries.segment_profiles(spark, str(odd_data)).toPandas()
    totals = (
        profiles.assign(cells=profiles.users * profiles.mean_cell)
        .groupby("genre")
        .sum()
    )
    assert set(totals.users) == {len(points)}
    assert totals.fans.tolist() == (points <= 5).sum(axis=0).tolist()
    assert totals.cells.tolist() == pytest.approx(points.sum(axis=0))
    centers = profiles.pivot(index="segment", columns="genre", values="mean_cell")
    labels = [row[1] for row in rows(queries.segment_users(spark, str(odd_data)))]
    nearest = centers.index[
        compute_squared_distances(points, centers.values).argmin(axis=1)
    ]
    assert np.mean(nearest == labels) >= 0.95


def test_cost_and_silhouette_match_brute_force_reference(spark, odd_data, population):
    _, points = population
    tables = (
        spark.read.parquet(f"{odd_data}/{name}.parquet")
        for name in ("movies", "ratings")
    )
    vectors = build_user_vectors(*tables)
    trial_k2, trial_k20 = segments.choose_segment_count(vectors, [20, 2]).collect()

    sq_distances = compute_squared_distances(
        points, segments.fit_segments(vectors, k=20).centers
    )
    labels = sq_distances.argmin(axis=1)
    pairwise = compute_squared_distances(points, points)
    silhouettes = []
    for row, label in zip(pairwise, labels):
        peer_count = (labels == label).sum() - 1
        intra_dist = row[labels == label].sum() / max(peer_count, 1)
        inter_dist = min(row[labels == other].mean() for other in set(labels) - {label})
        silhouettes.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if peer_count else 0
        )

    sizes = np.unique(labels, return_counts=True)[1]
    assert trial_k20[:5] == (20, len(points), len(sizes), sizes.min(), sizes.max())
    assert trial_k20.cost == pytest.approx(sq_distances.min(axis=1).sum())
    assert trial_k20.silhouette == pytest.approx(np.mean(silhouettes))
    assert (
        trial_k20.chosen
        == (trial_k20.silhouette > trial_k2.silhouette)
        != trial_k2.chosen
    )


def test_smallest_k_is_chosen_when_all_vectors_are_identical(movies, ratings):
    vectors = build_user_vectors(movies, ratings.where("movie_id = 1"))
    assert rows(segments.choose_segment_count(vectors, [8, 4])) == [
        (4, 3, 1, 3, 3, 0.0, None, True),
        (8, 3, 1, 3, 3, 0.0, None, False),
    ]


def test_stored_segments_are_reused_until_refresh(
    spark, frame, movies, ratings, tmp_path
):
    incomplete_dir = tmp_path / "v000001-fitted"
    incomplete_dir.mkdir()
    (incomplete_dir / "part-0.csv").write_text("user_id,segment\n99,0\n")
    updated_ratings = ratings.union(frame([(6, 6, 3.0, 1)], schemas.RATINGS))
    store = SegmentStore(spark, str(tmp_path))

    initial = store.load_or_compute(movies, ratings)
    reloaded = store.load_or_compute(
        movies, updated_ratings, fit=lambda _: pytest.fail("fitted again")
    )
    refreshed = store.load_or_compute(movies, updated_ratings, refresh=True)

    assert (initial.source, reloaded.source, refreshed.source) == (
        "computed",
        "stored",
        "computed",
    )
    assert values(initial.segments, "user_id") == [1, 2, 3, 4, 5]
    assert rows(reloaded.segments) == rows(initial.segments)
    assert values(refreshed.segments, "user_id") == [1, 2, 3, 4, 5, 6]
    header, *lines = (
        next(tmp_path.glob("v000003-*/part-*.csv")).read_text().splitlines()
    )
    assert header == "user_id,segment" and lines == sorted(lines)


def test_updated_users_are_assigned_using_saved_model(
    spark, frame, movies, ratings, tmp_path
):
    movies = movies.union(frame([(10, None, "Unheard Of")], schemas.MOVIES))
    first_run = SegmentStore(spark, str(tmp_path)).load_or_compute(movies, ratings)
    old_segments = dict(rows(first_run.segments))
    updates = [(3, 8, 1.0, 1), (6, 8, 1.0, 1), (7, 10, 1.0, 1)] + [(4, 1, 1.0, 1)] * 5

    store = SegmentStore(spark, str(tmp_path))
    centers = store.model().centers
    report, retry_report = (
        store.assign_updated_users(
            movies, ratings, frame(updates, schemas.RATINGS), "january"
        )
        for _ in range(2)
    )
    assert rows(retry_report) == rows(report)

    by_user = {user: tuple(rest) for user, *rest in rows(report)}
    assert by_user[1] == ("same", old_segments[1], old_segments[1])
    assert by_user[3] == ("same", old_segments[3], old_segments[3])
    assert by_user[6] == ("new", None, old_segments[3])
    assert by_user[7][:2] == ("new", None)
    assert (
        by_user[4][:2] == ("changed", old_segments[4])
        and by_user[4][2] != old_segments[4]
    )
    assert rows(store.segments()) == rows(report, "user_id", "segment")
    assert np.array_equal(store.model().centers, centers)
