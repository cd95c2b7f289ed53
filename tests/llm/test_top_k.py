"""Tests for no-random-access (NRA) top-k search against brute-force scoring."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reeltally.llm import top_k as search
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in sorted(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )[:k]
        expected += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored, 1)
        ]
    return expected


@pytest.mark.parametrize(
    "peak", [1, 20, 10**7, 10**9], ids=["ties", "small", "large", "huge"]
)
def test_top_k_is_exact_across_multiple_blocks(frame, peak):
    vectors = list(
        enumerate(np.random.default_rng(0).integers(-peak, peak + 1, (500, 6)).tolist())
    )
    queries = vectors[::4]
    result_df = search.top_k(
        frame(queries, VECTORS_SCHEMA),
        frame(vectors, VECTORS_SCHEMA),
        7,
        block_cells=600,
    )
    assert rows(result_df) == brute_force(queries, vectors, 7)


def test_stops_early_when_no_other_candidate_can_reach_top_k(monkeypatch):
    vectors = np.random.default_rng(1).integers(-2, 3, (200, 4)).astype(float)
    vectors[[5, 50, 150]] = 100
    monkeypatch.setattr(search, "_UNREAD_SHARES", (0.95,))
    [(_, top_indices)] = search._iter_top_k(np.ones((1, 4)), vectors, 3)
    assert top_indices.tolist() == [5, 50, 150]


def test_handles_edge_case_vectors(frame):
    valid = [
        (1, [1, 2, 3]),
        (2, [4]),
        (3, []),
        (4, [0, 0, 0]),
        (-5, [-1, 2, 3, 10**15]),
    ]
    invalid = [
        (None, [9, 9, 9]),
        (6, None),
        (7, [1, None, 3]),
        (1, [1, 2, 3]),
        (2, [5]),
    ]
    vectors_df = frame(valid + invalid, VECTORS_SCHEMA).withColumns(
        {"score": lit(0), "rank": lit(0)}
    )
    assert rows(search.top_k(vectors_df, vectors_df, 20)) == brute_force(
        valid, valid, 20
    )


def test_empty_queries_or_candidates_return_no_rows(frame):
    vectors_df = frame([(1, [1])], VECTORS_SCHEMA)
    empty_df = frame([], VECTORS_SCHEMA)
    assert (
        search.top_k(vectors_df, empty_df, 3).isEmpty()
        and search.top_k(empty_df, vectors_df, 3).isEmpty()
    )


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors(frame):
    vectors = [[0.5, -0.001, 0.999], [float("nan")], [float("-inf")], [None], None, []]
    embeddings_df = frame([(vector,) for vector in vectors], "embedding array<float>")
    result = embeddings_df.select(search.quantize(col("embedding"), 64)).collect()
    assert [row[0] for row in result] == [[32, -1, 63], None, None, None, None, []]
