"""Latent factors from a truncated SVD of the user-movie watch matrix (Cremonesi et al., 2010).

The SVD is computed by subspace iteration (Halko et al., 2011), with each pass run per user block.
Sums use partial aggregation, so a very popular movie does not cause task skew. MLlib's ALS, by
contrast, collects all viewers of a movie in one block and supports only 32-bit ids.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    from_json,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from reeltally.models.user_blocks import store_blocks
from reeltally.operators.skew import repartition_for_parallelism
from reeltally.operators.watchlists import Watchlists
from reeltally.sources.scratch import materialize

# Down-weight watches of popular movies; otherwise the factors would capture only popularity.
_POPULARITY_DISCOUNT = 1 / 3
_RELATIVE_TOLERANCE = 1e-12


def dot(left: Column, right: Column, rank: int) -> Column:
    """Return the inner product of two arrays of length ``rank``."""
    return sum(left[index] * right[index] for index in range(rank))


def array_sum(vectors: Column, rank: int, weight: Column | float = 1.0) -> Column:
    """Aggregate arrays of length ``rank`` into their weighted element-wise sum."""
    return array(*(F.sum(vectors[index] * weight) for index in range(rank)))


def scale_vector(vector: Column, scalar: Column) -> Column:
    """Multiply each array element by a scalar."""
    return transform(vector, lambda x: x * scalar)


@dataclass(frozen=True)
class FactorModel:
    """User factors (user_id, taste) and movie factors (movie_id, appeal).

    Affinity is the inner product of the two vectors. ``seen`` is backed by a stored table of the
    (user_id, movie_id) pairs that the user factors were fitted to.
    """

    users: DataFrame
    movies: DataFrame
    seen: DataFrame


def _orthonormalize(movies: DataFrame, rank: int) -> DataFrame:
    """Orthonormalize the columns of the ``factors`` matrix, zeroing linearly dependent ones."""
    factors = col("factors")
    gram_rows = (
        movies.select(factors, posexplode(factors).alias("index", "cell"))
        .groupBy("index")
        .agg(array_sum(factors, rank, col("cell")))
    )
    gram = np.zeros((rank, rank))
    for index, row in gram_rows.collect():
        gram[index] = row
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    norms = np.sqrt(
        np.where(
            eigenvalues > _RELATIVE_TOLERANCE * eigenvalues.max(), eigenvalues, np.inf
        )
    )
    axes = from_json(
        lit(json.dumps((eigenvectors / norms).T.tolist())), "array<array<double>>"
    )
    return movies.withColumn(
        "factors", transform(axes, lambda axis: dot(axis, factors, rank))
    )


def fit_factors(
    seen: DataFrame | Watchlists, rank: int, iterations: int = 3, seed: int = 0
) -> FactorModel:
    """Factorize distinct (user_id, movie_id) rows, which are read once, or stored watchlists.

    All watchlists shape the appeals; the users whom they mark as served get a taste.
    """
    blocks = store_blocks(seen)
    factors = col("factors")
    weight = col("weight")

    def aggregate_by_movie(partials: DataFrame, *agg_exprs: Column) -> DataFrame:
        """Merge per-block partial aggregates into one row per movie."""
        discount = F.pow(F.sum("count"), -_POPULARITY_DISCOUNT).alias("weight")
        block_ids = collect_list("block").alias("blocks")
        return (
            repartition_for_parallelism(partials, "movie_id")
            .groupBy("movie_id")
            .agg(discount, block_ids, *agg_exprs)
        )

    random_init = (
        xxhash64("movie_id", lit(seed), lit(index)) / 2.0**63 for index in range(rank)
    )
    movies = aggregate_by_movie(blocks.seen.groupBy("movie_id", "block").count())
    current_factors = array(*random_init)
    for remaining_iterations in reversed(range(iterations)):
        partials = blocks.audience_sums(movies, current_factors)
        if not remaining_iterations:
            # Only user factors remain to be computed, so a block needs just its served users' movies.
            partials = partials.withColumn(
                "block", when(col("is_served"), col("block"))
            )
        movies = aggregate_by_movie(partials, array_sum(factors, rank).alias("factors"))
        movies = materialize(
            movies.withColumn("factors", scale_vector(factors, weight))
        )
        movies = _orthonormalize(movies, rank)
        current_factors = factors

    return FactorModel(
        materialize(blocks.served.tastes(movies, current_factors)),
        materialize(
            movies.select(
                "movie_id", scale_vector(current_factors, 1 / weight).alias("appeal")
            )
        ),
        blocks.served.seen.drop("block"),
    )
