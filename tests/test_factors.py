"""Tests for the factor model's shuffle volume and parity with a dense NumPy reference."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from reeltally.models.affinity import get_top_unseen_movies
from reeltally.models.factors import fit_factors
from reeltally.sources.scratch import materialize
from tests.event_log import record_execution

USERS, MOVIES, RANK = 8000, 150, 16
USER_FACTORS_SIZE_BYTES = USERS * RANK * 8


@pytest.fixture(scope="module")
def seen(spark):
    """Short watch histories, plus a hot user with every movie and a hot movie with every user."""
    user_expr = f"id % {USERS}"
    movie_expr = f"pmod(xxhash64(id), {MOVIES})"
    pairs_expr = (
        f"stack(3, {user_expr}, {movie_expr}, 0L, {movie_expr}, {user_expr}, 0L)"
    )
    watches = spark.range(USERS * 8).selectExpr(f"{pairs_expr} AS (user_id, movie_id)")
    return materialize(watches.distinct().repartition(4))


def test_fit_and_scoring_shuffle_is_bounded_by_user_factor_size(spark, configure, seen):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with record_execution(spark) as fit_metrics:
        model = fit_factors(seen, RANK)
    with record_execution(spark) as scoring_metrics:
        recommendations = get_top_unseen_movies(model, seen, 10).toArrow()
    assert recommendations.num_rows == (USERS - 1) * 10
    assert fit_metrics.bytes_shuffled < 4 * USER_FACTORS_SIZE_BYTES
    assert scoring_metrics.bytes_shuffled < 2 * USER_FACTORS_SIZE_BYTES


def test_multi_block_affinities_match_dense_reference(spark, monkeypatch, seen):
    monkeypatch.setattr("reeltally.models.user_blocks.WATCHES_PER_BLOCK", 8000)
    interactions = np.zeros((USERS, MOVIES))
    interactions[tuple(seen.toPandas().to_numpy().T)] = 1
    init_columns = (
        xxhash64("id", lit(0), lit(index)) / 2.0**63 for index in range(RANK)
    )
    factors = np.array(spark.range(MOVIES).select(*init_columns).collect())
    weights = interactions.sum(axis=0)[:, None] ** (-1 / 3)
    history_lengths = interactions.sum(axis=1)[:, None]
    for _ in range(3):
        user_projections = interactions @ (weights * factors) / np.sqrt(history_lengths)
        factors, _ = np.linalg.qr(weights * (interactions.T @ user_projections))
    expected = (interactions @ (weights * factors) / history_lengths) @ (
        factors / weights
    ).T

    model = fit_factors(seen, RANK)
    user_factors, movie_factors = (
        np.array([vector for _, vector in sorted(factors_df.collect())])
        for factors_df in (model.users, model.movies)
    )
    np.testing.assert_allclose(user_factors @ movie_factors.T, expected, atol=1e-9)
