"""Aggregate movie and user factors within blocks partitioned by user.

Each block holds its users' complete watch histories. It receives each movie's factors once and
emits one partial sum per movie, so the far more numerous user factors are never shuffled.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    when,
)

from reeltally.operators.skew import repartition_for_parallelism
from reeltally.operators.watchlists import Watchlists
from reeltally.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Most movie factors are replicated to every block, so prefer a few large blocks.
WATCHES_PER_BLOCK = 20_000_000
_MIN_BLOCKS = 4
_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class UserBlocks:
    """User ``histories`` (user_id, is_served, watched, block) split into ``count`` blocks.

    Methods expect ``movies`` with a ``weight`` and the ``blocks`` containing their viewers.
    ``factors`` is evaluated after repartitioning, so factors derived from the id are not shuffled.
    """

    histories: DataFrame
    count: int

    @property
    def seen(self) -> DataFrame:
        """The histories exploded into (user_id, block, movie_id) rows."""
        return self.histories.select(
            "user_id", "block", explode("watched").alias("movie_id")
        )

    @property
    def served(self) -> "UserBlocks":
        """The same blocks, filtered to users who receive recommendations."""
        return UserBlocks(self.histories.where("is_served"), self.count)

    def audience_sums(self, movies: DataFrame, factors: Column) -> DataFrame:
        """Return the viewer ``count`` and summed viewer ``factors`` per movie and block.

        A viewer's factors are the weighted sum of their movie factors divided by sqrt(movie count).
        ``is_served`` is true if any of these viewers receives recommendations.
        """
        schema = "movie_id long, block int, count long, is_served boolean, factors array<double>"
        return self._meet(movies, factors).mapInArrow(_compute_movie_sums, schema)

    def tastes(self, movies: DataFrame, factors: Column) -> DataFrame:
        """Compute each user's ``taste`` vector as the mean of their weighted movie factors."""
        return self._meet(movies, factors).mapInArrow(
            _compute_user_factors, "user_id long, taste array<double>"
        )

    def _meet(self, movies: DataFrame, factors: Column) -> DataFrame:
        replicated_movies = movies.withColumn("block", explode("blocks"))
        movie_factors = when(isnotnull("movie_id"), factors).alias("factors")
        return (
            self.histories.mapInArrow(
                _compress_histories, "block int, histories binary"
            )
            .unionByName(replicated_movies, allowMissingColumns=True)
            .repartitionById(self.count, "block")
            .select("block", "histories", "movie_id", "weight", movie_factors)
        )


def _store_user_histories(interactions: DataFrame) -> DataFrame:
    pairs = interactions.select("user_id", "movie_id").dropna()
    watched = sort_array(collect_list("movie_id")).alias("watched")
    histories = materialize(
        repartition_for_parallelism(pairs, "user_id").groupBy("user_id").agg(watched)
    )
    return histories.withColumn("is_served", lit(True))


def store_blocks(interactions: DataFrame | Watchlists) -> UserBlocks:
    """Block watchlists or distinct (user_id, movie_id) rows by user. More make more blocks."""
    histories = (
        interactions.whole()
        if isinstance(interactions, Watchlists)
        else _store_user_histories(interactions)
    )
    id_columns = col("user_id").cast("long"), col("watched").cast("array<long>")
    histories = histories.select(*id_columns, "is_served")
    watch_count = histories.agg(F.sum(size("watched"))).first()[0] or 0
    block_count = max(math.ceil(watch_count / WATCHES_PER_BLOCK), _MIN_BLOCKS)
    block_id = pmod(F.hash("user_id"), lit(block_count))
    return UserBlocks(histories.withColumn("block", block_id), block_count)


class _UserHistories(NamedTuple):
    """A batch of users with their history ``lengths`` and flattened movie indices (``places``)."""

    ids: np.ndarray
    is_served: np.ndarray
    lengths: np.ndarray
    places: np.ndarray

    def sums(self, movie_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            movie_values[self.places], self.lengths.cumsum() - self.lengths
        )


def _compress_histories(batches: Batches) -> Batches:
    """Compress each batch of histories into one binary value per block.

    Histories are shuffled on every iteration, and compression halves their size.
    """
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for block_id in np.unique(block_ids):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch.filter(block_ids == block_id))
            yield pa.record_batch(
                {"block": [block_id], "histories": [sink.getvalue().to_pybytes()]}
            )


def _read_block(
    batches: Batches,
) -> tuple[int, np.ndarray, np.ndarray, list[_UserHistories]]:
    """Deserialize a block into its id, movie ids, weighted movie factors and user batches."""
    block_id = 0
    id_buffer = bytearray()
    factor_buffer = bytearray()
    histories = []
    for batch in filter(len, batches):
        block_id = batch["block"][0].as_py()
        for payload in batch["histories"].drop_null():
            users = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
            watched = users["watched"]
            arrays = (
                users["user_id"],
                users["is_served"],
                watched.value_lengths(),
                watched.flatten(),
            )
            histories.append([array.to_numpy(zero_copy_only=False) for array in arrays])
        if movies := batch.filter(batch["movie_id"].is_valid()):
            factors = movies["factors"].flatten().to_numpy().reshape(len(movies), -1)
            id_buffer += movies["movie_id"].to_numpy().tobytes()
            factor_buffer += (factors * movies["weight"].to_numpy()[:, None]).tobytes()
    movie_index = pd.Index(np.frombuffer(id_buffer, np.int64))
    user_batches = []
    while histories:
        *user_fields, watched = histories.pop()
        user_batches.append(
            _UserHistories(
                *user_fields, movie_index.get_indexer(watched).astype(np.int32)
            )
        )
    return (
        block_id,
        movie_index.to_numpy(),
        np.frombuffer(factor_buffer).reshape(len(movie_index) or 1, -1),
        user_batches,
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_movie_sums(batches: Batches) -> Batches:
    block_id, movie_ids, factors, user_batches = _read_block(batches)
    counts = np.zeros(len(movie_ids), np.int64)
    is_served = np.zeros(len(movie_ids), bool)
    for users in user_batches:
        np.add.at(counts, users.places, 1)
        is_served[users.places[users.is_served.repeat(users.lengths)]] = True
    # Overwrite the factors with the sums in place, one column at a time, to halve memory usage.
    for column in factors.T:
        movie_values = column.copy()
        totals = np.zeros(len(movie_ids))
        for users in user_batches:
            user_values = users.sums(movie_values) / np.sqrt(users.lengths)
            np.add.at(totals, users.places, user_values.repeat(users.lengths))
        column[:] = totals
    block_ids = np.full(len(movie_ids), block_id, np.int32)
    output = {
        "movie_id": movie_ids,
        "block": block_ids,
        "count": counts,
        "is_served": is_served,
    }
    for start in range(0, len(movie_ids), _ROWS_PER_BATCH):
        row_slice = slice(start, start + _ROWS_PER_BATCH)
        columns = {name: values[row_slice] for name, values in output.items()}
        yield pa.record_batch(columns | {"factors": _to_list_array(factors[row_slice])})


def _compute_user_factors(batches: Batches) -> Batches:
    _, _, factors, user_batches = _read_block(batches)
    for users in user_batches:
        means = np.column_stack(
            [users.sums(column) / users.lengths for column in factors.T]
        )
        yield pa.record_batch({"user_id": users.ids, "taste": _to_list_array(means)})
