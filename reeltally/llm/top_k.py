"""Exact top-k inner product search using the No Random Access (NRA) algorithm.

Candidates are hash-partitioned into blocks of bounded size, and each (query block, candidate block)
pair, or tile, is processed in one task. Within a tile, each dimension is sorted by magnitude.
Scanning these lists in descending order gives each candidate a lower and an upper score bound, and
the scan stops once no other candidate can exceed the k-th lower bound (Fagin, Lotem and Naor,
2001). Exact scores are computed only for each tile's top k, and Spark merges the per-tile results.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.operators.ordering import top_per_group
from reeltally.operators.skew import repartition_for_parallelism
from reeltally.sources.scratch import materialize

_QUERIES_PER_STEP = 32
# Fraction of each sorted list that remains unscanned at each bounds check.
_UNREAD_SHARES = (1 / 4, 1 / 8, 1 / 16, 1 / 64, 0)
_WINNERS = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = 2**21
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query, excluding the query's own id.

    Both DataFrames need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, with ties
    broken by the smaller id. Rows with a null id, vector or component are dropped. Rows are
    deduplicated by id, keeping the smallest vector, and shorter vectors are zero-padded. A top-k
    score that overflows 64 bits raises an error. Each block holds about ``block_cells`` components,
    which bounds memory use per task.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    queries, num_query_blocks = _assign_blocks(queries, "query_block", block_cells)
    candidates, num_candidate_blocks = _assign_blocks(
        candidates,
        "candidate_block",
        block_cells,
        at_least=math.ceil(parallelism / num_query_blocks),
    )
    tile_keys = ["query_block", "candidate_block"]

    def replicate_to_tiles(
        vectors: DataFrame, other_block_col: str, num_blocks: int
    ) -> DataFrame:
        replicated = vectors.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        return repartition_for_parallelism(replicated, *tile_keys)

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table.sort_by("vec_id"), k)

    tile_results = (
        replicate_to_tiles(queries, "candidate_block", num_candidate_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            replicate_to_tiles(candidates, "query_block", num_query_blocks).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(search, from_arrow_schema(_WINNERS))
    )
    ranked = top_per_group(
        tile_results, [desc("score"), "vec_id"], ["query_id"], k, "rank"
    )
    return ranked.select("query_id", col("rank").cast("int"), "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, name: str, block_cells: int, at_least: int = 1
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with block id column ``name``, and the block count."""
    valid = vectors.where(isnotnull("vec_id") & forall("vector", isnotnull))
    by_id = valid.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = materialize(
        by_id.agg(F.min(col("vector").cast("array<long>")).alias("vector"))
    )
    num_vectors, dim = deduplicated.agg(count("*"), F.max(size("vector"))).first()
    num_blocks = max(math.ceil(num_vectors * (dim or 1) / block_cells), at_least)
    return (
        deduplicated.withColumn(
            name, pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
        ),
        num_blocks,
    )


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    if not len(query_table) or not len(candidate_table):
        return _WINNERS.empty_table()
    query_ids = query_table["vec_id"].to_numpy()
    candidate_ids = candidate_table["vec_id"].to_numpy()
    queries, vectors = _to_matrix(query_table["vector"]), _to_matrix(
        candidate_table["vector"]
    )
    dim = min(queries.shape[1], vectors.shape[1])
    queries, vectors = _cast_to_exact_dtype(queries[:, :dim], vectors[:, :dim])

    def score_matches(query_idx: np.ndarray, candidate_idx: np.ndarray) -> pa.Table:
        not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
        query_idx = query_idx[not_self]
        candidate_idx = candidate_idx[not_self]
        scores = (
            (queries[query_idx] * vectors[candidate_idx]).sum(axis=1).astype(np.int64)
        )
        return pa.table(
            [query_ids[query_idx], candidate_ids[candidate_idx], scores], _WINNERS
        )

    # Fetch one extra candidate because a query may match itself.
    matches = _iter_top_k(queries, vectors, min(k + 1, len(vectors)))
    return pa.concat_tables(score_matches(*indices) for indices in matches)


def _iter_top_k(
    queries: np.ndarray, vectors: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of queries and their top ``k`` candidates as soon as they are final."""
    num_vectors = len(vectors)
    candidates_by_batch = dict.fromkeys(
        range(0, len(queries), _QUERIES_PER_STEP), np.arange(num_vectors)
    )
    for scanned, unscanned_bounds in _scan_components(vectors):
        for start, rows in list(candidates_by_batch.items()):
            query_batch = queries[start : start + _QUERIES_PER_STEP] * num_vectors
            # Scaling by the row count and subtracting the row index makes every score unique.
            partial_scores = query_batch @ scanned[rows].T - rows.astype(
                query_batch.dtype
            )
            max_error = np.abs(query_batch) @ unscanned_bounds[rows].T
            kth_lower_bound = np.partition(partial_scores - max_error, -k, axis=1)[
                :, [-k]
            ]
            can_qualify = partial_scores + max_error >= kth_lower_bound
            candidates_by_batch[start] = rows[can_qualify.any(axis=0)]
            if can_qualify.sum() == k * len(query_batch):
                query_idx, candidate_idx = np.nonzero(can_qualify)
                yield start + query_idx, rows[candidate_idx]
                del candidates_by_batch[start]
        if not candidates_by_batch:
            return


def _scan_components(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """At each step, yield the components scanned so far and magnitude bounds for the rest."""
    num_vectors, dim = vectors.shape
    sorted_rows = np.argsort(-np.abs(vectors), axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, sorted_rows, axis=0)
    scanned = np.zeros_like(vectors)
    unscanned_mask = np.ones_like(vectors)
    depth = 0
    for fraction in _UNREAD_SHARES:
        step = slice(depth, num_vectors - int(num_vectors * fraction))
        scanned[sorted_rows[step], np.arange(dim)] = sorted_values[step]
        unscanned_mask[sorted_rows[step], np.arange(dim)] = 0
        depth = step.stop
        yield scanned, unscanned_mask * np.abs(
            sorted_values[min(depth, num_vectors - 1)]
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both matrices to the fastest dtype that avoids rounding or overflow in the bounds."""
    max_magnitudes = [
        np.abs(matrix.astype(float)).max(initial=1) for matrix in (queries, vectors)
    ]
    max_bound = 4 * vectors.size * math.prod(max_magnitudes)
    dtype = (
        np.float64 if max_bound < 2**53 else np.int64 if max_bound < 2**63 else object
    )
    return queries.astype(dtype), vectors.astype(dtype)
