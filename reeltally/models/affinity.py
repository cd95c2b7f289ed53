"""Exact top-N movies per user from a factor model, without scoring every user-movie pair.

An affinity is bounded by the product of the L2 norms of the user vector (``taste``) and the movie
vector (``appeal``). Movies are therefore scanned in chunks (``stretch``) by descending norm, and a
user's scan stops once their N-th score reaches the upper bound for all remaining movies (Teflioudi
et al., 2015). Only a few movies have large norms, so nearly all users finish after the first chunk.
"""

import math
import sys
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sqrt,
    xxhash64,
)

from reeltally.models.factors import FactorModel
from reeltally.operators.ordering import add_row_number, top_per_group
from reeltally.operators.skew import (
    BYTES_PER_ID,
    size_aware_join,
    skew_join,
    repartition_for_parallelism,
    get_parallelism,
)
from reeltally.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_USERS_PER_TILE = 4096
_GROWTH_FACTOR = 4
# Prevents floating-point rounding from underestimating an upper bound.
_BOUND_SAFETY_FACTOR = 1 + 1e-9
_ENTRY_SCHEMA = "user_id long, movie_id long, slot long, affinity double"


def get_top_unseen_movies(
    model: FactorModel, seen: DataFrame, top_n: int, stretch: int = 1024
) -> DataFrame:
    """Return each user's ``top_n`` movies not in ``seen``, with ``position`` and ``affinity``.

    Ties are broken by the larger movie vector norm, then by the smaller id. ``stretch`` is the
    number of movies per chunk and affects only performance.
    """
    norms = model.movies.select("movie_id", _l2_norm("appeal").alias("length"))
    ranked_movies = materialize(
        add_row_number(norms, [desc("length"), "movie_id"], name="slot")
    )
    ranked_movies = ranked_movies.withColumn(
        "stretch", floor((col("slot") - 1) / stretch)
    )

    def get_max_norm(chunk_id: int) -> float | None:
        return (
            ranked_movies.filter(col("stretch") == chunk_id)
            .agg(F.max("length"))
            .first()[0]
        )

    def load_movie_factors(chunk_ids: range) -> DataFrame:
        """Load movie factors for the given chunks only, so unused vectors are never shuffled."""
        slots = ranked_movies.filter(
            col("stretch").between(chunk_ids[0], chunk_ids[-1])
        ).drop("length")
        estimated_bytes = len(chunk_ids) * stretch * BYTES_PER_ID
        return materialize(
            size_aware_join(
                model.movies, slots, "movie_id", right_bytes=estimated_bytes
            )
        )

    first_chunk = load_movie_factors(range(1))
    initial_results = materialize(
        _compute_initial_top_n(model.users, first_chunk, seen, top_n, get_max_norm(1))
    )
    pending_users = initial_results.filter(isnull("position")).select(
        "user_id", "taste"
    )
    initial_recs = initial_results.filter(isnotnull("position")).drop("taste")
    finished_recs = [initial_recs.filter("settled").drop("settled")]
    start_chunk = 1
    recs = initial_recs.filter(~col("settled")).drop("settled")
    if num_pending := pending_users.count():
        pending_ids = pending_users.select("user_id")
        seen = materialize(
            size_aware_join(
                seen, pending_ids, "user_id", right_bytes=num_pending * BYTES_PER_ID
            )
        )
    while num_pending:
        end_chunk = start_chunk * _GROWTH_FACTOR
        chunk_ids = range(start_chunk, end_chunk)
        scored = _score_candidates(
            pending_users, load_movie_factors(chunk_ids), seen, chunk_ids, top_n
        )
        candidates = scored.unionByName(recs.drop("position"))
        ranking_order = [desc("affinity"), "slot"]
        recs = materialize(top_per_group(candidates, ranking_order, ["user_id"], top_n))
        max_remaining_norm = get_max_norm(end_chunk)
        if max_remaining_norm is None:
            break
        nth_scores = recs.filter(col("position") == top_n).select("user_id", "affinity")
        can_improve = (
            col("affinity")
            < _l2_norm("taste") * max_remaining_norm * _BOUND_SAFETY_FACTOR
        )
        pending_users = materialize(
            pending_users.join(nth_scores, "user_id", "left")
            .filter(isnull("affinity") | can_improve)
            .drop("affinity")
        )
        if pending_users.isEmpty():
            break
        finished_recs.append(recs.join(pending_users, "user_id", "left_anti"))
        recs = recs.join(pending_users, "user_id", "left_semi")
        start_chunk = end_chunk
    recs = reduce(DataFrame.unionByName, finished_recs, recs)
    return recs.select("user_id", "position", "movie_id", "affinity")


def _l2_norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x))


def _compute_block_count(users: DataFrame) -> int:
    return max(
        math.ceil(users.count() / _USERS_PER_TILE), get_parallelism(users.sparkSession)
    )


def _compute_initial_top_n(
    user_factors: DataFrame,
    first_chunk: DataFrame,
    seen: DataFrame,
    top_n: int,
    max_remaining_norm: float | None,
) -> DataFrame:
    """Compute each user's top N from the first chunk, which is small enough to send to every task.

    ``settled`` is true if no remaining movie can enter the user's top N. Otherwise the user gets an
    extra row with their ``taste`` vector and a null ``position``.
    """
    movies = first_chunk.select("movie_id", "slot", "appeal").toArrow().sort_by("slot")

    def rank_tile(users: pa.Table, watched: pa.Table) -> pa.Table:
        user_idx = pc.index_in(watched["user_id"], users["user_id"].combine_chunks())
        slots = watched["slot"].filter(user_idx.is_valid())
        top_idx, top_scores = _find_top_n_in_tile(
            users, movies, user_idx.drop_null(), slots, top_n
        )
        is_final = np.full(len(users), True)
        if max_remaining_norm is not None and len(users):
            user_norms = np.linalg.norm(_to_matrix(users["taste"]), axis=1)
            is_final = (
                top_scores[:, -1]
                >= user_norms * max_remaining_norm * _BOUND_SAFETY_FACTOR
            )
        rows, ranks = np.nonzero(np.isfinite(top_scores))
        recs = (
            _build_entry_table(users, movies, top_idx, top_scores)
            .append_column("position", pa.array(ranks + 1, pa.int32()))
            .append_column("settled", pa.array(is_final[rows]))
        )
        pending_users = users.select(["user_id", "taste"]).filter(~is_final)
        return pa.concat_tables([recs, pending_users], promote_options="default")

    block_id = pmod(xxhash64("user_id"), lit(_compute_block_count(user_factors)))
    seen_slots = seen.join(
        broadcast(first_chunk.select("movie_id", "slot")), "movie_id"
    )
    user_blocks, seen_blocks = (
        repartition_for_parallelism(
            df.select(
                col("user_id").alias("user_id"), value_col, block_id.alias("block")
            ),
            "block",
        )
        for df, value_col in ((user_factors, "taste"), (seen_slots, "slot"))
    )
    schema = f"{_ENTRY_SCHEMA}, position int, settled boolean, taste array<double>"
    return (
        user_blocks.groupBy("block")
        .cogroup(seen_blocks.groupBy("block"))
        .applyInArrow(rank_tile, schema)
    )


def _score_candidates(
    user_factors: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    chunk_ids: range,
    top_n: int,
) -> DataFrame:
    """Return each user's top unseen movies per chunk, scored in tiles of bounded size."""

    def explode_range(values: range) -> Column:
        return explode(sequence(lit(values[0]).cast("long"), lit(values[-1])))

    def score_tile(users: pa.Table, movies: pa.Table) -> pa.Table:
        movies = movies.sort_by("slot")
        seen = users["seen"].combine_chunks()
        top_idx, top_scores = _find_top_n_in_tile(
            users, movies, seen.value_parent_indices(), seen.flatten(), top_n
        )
        return _build_entry_table(users, movies, top_idx, top_scores)

    num_blocks = _compute_block_count(user_factors)
    seen_slots = (
        skew_join(
            skew_join(seen, movies, "movie_id"), user_factors, "user_id", "left_semi"
        )
        .groupBy("user_id", "stretch")
        .agg(collect_list("slot").alias("seen"))
    )
    users = (
        user_factors.withColumn("stretch", explode_range(chunk_ids))
        .join(seen_slots, ["user_id", "stretch"], "left")
        .withColumn("block", pmod(xxhash64("user_id"), lit(num_blocks)))
    )
    # Re-alias the columns to avoid ambiguous keys, as both sides derive from the ranked movies.
    replicated_movies = movies.select(
        *(col(name).alias(name) for name in movies.columns)
    )
    replicated_movies = replicated_movies.withColumn(
        "block", explode_range(range(num_blocks))
    )
    tile_keys = ["block", "stretch"]
    return (
        repartition_for_parallelism(users, *tile_keys)
        .groupBy(*tile_keys)
        .cogroup(
            repartition_for_parallelism(replicated_movies, *tile_keys).groupBy(
                *tile_keys
            )
        )
        .applyInArrow(score_tile, _ENTRY_SCHEMA)
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _find_top_n_in_tile(
    users: pa.Table,
    movies: pa.Table,
    seen_rows: pa.Array,
    seen_slots: pa.Array,
    top_n: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of each user's top unseen movies, padding scores with -inf."""
    top_idx = np.zeros((len(users), top_n), int)
    top_scores = np.full((len(users), top_n), -np.inf)
    if len(users) and len(movies):
        affinities = _to_matrix(users["taste"]) @ _to_matrix(movies["appeal"]).T
        rows = np.arange(len(users))
        seen_cols = seen_slots.to_numpy() - movies["slot"][0].as_py()
        affinities[seen_rows.to_numpy(), seen_cols] = -np.inf
        for rank in range(min(top_n, len(movies))):
            top_idx[:, rank] = best_idx = affinities.argmax(axis=1)
            top_scores[:, rank] = affinities[rows, best_idx]
            affinities[rows, best_idx] = -np.inf
    return top_idx, top_scores


def _build_entry_table(
    users: pa.Table, movies: pa.Table, top_idx: np.ndarray, top_scores: np.ndarray
) -> pa.Table:
    is_valid = np.isfinite(top_scores)
    top_movies = movies.select(["movie_id", "slot"]).take(top_idx[is_valid])
    user_ids = users["user_id"].take(np.nonzero(is_valid)[0])
    return top_movies.add_column(0, "user_id", user_ids).append_column(
        "affinity", [top_scores[is_valid]]
    )
