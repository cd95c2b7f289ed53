"""Joins, repartitioning and row expansion that keep tasks balanced under data skew."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

MAX_BROADCAST_BYTES = 64 * 2**20
# Estimated size of one id in a broadcast table.
BYTES_PER_ID = 48
# A single task can handle this many rows of ids, even if they all share one key.
MIN_ROWS_TO_SPLIT = 2_000_000
# Target rows per task when sorting or aggregating a profiled table, regardless of its size.
ROWS_PER_TASK = 500_000

_ROUTE = "_route"
_SALT = "_salt"
_COPIES_PER_CHUNK = 10_000
_ROWS_PER_TILE = 64
_SAMPLED_ROWS_PER_TASK = 1_000


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that hot keys can be split across tasks. Put the skewed side on the left.

    Spark broadcasts a side that is under its size threshold. Otherwise, adaptive query execution
    (AQE) splits skewed partitions, but only if both sides are shuffled specifically for this join
    and no later step relies on the join's partitioning. An adjacent aggregation or join on the
    same key silently disables the split. Joining on a derived key gives the join its own
    partitioning, so the split is always possible. The result matches a plain join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if len(keys) == 1 and isinstance(left.schema[keys[0]].dataType, IntegralType):
        # The bitwise complement is unique per key, and Spark joins fastest on a single integer.
        derived_key = bitwise_not(keys[0])
        join_keys = [_ROUTE]
        redundant_keys = keys
    else:
        derived_key = F.hash(*keys)
        join_keys = [*keys, _ROUTE]
        redundant_keys = []
    keyed_right = right.withColumn(_ROUTE, derived_key).drop(*redundant_keys)
    return (
        left.withColumn(_ROUTE, derived_key)
        .join(keyed_right, join_keys, how)
        .drop(_ROUTE)
    )


def find_hot_keys(df: DataFrame, *columns: str) -> dict[str, list[int]]:
    """For each id column, return the ids that fill about half an average partition or more.

    This gives at most two ids per task. They are estimated by sampling, so materialize ``df`` first.
    """
    tasks = get_parallelism(df.sparkSession)
    row_count = df.count()
    if row_count <= MIN_ROWS_TO_SPLIT:
        return {column: [] for column in columns}
    fraction = min(tasks * _SAMPLED_ROWS_PER_TASK / row_count, 1.0)
    sampled = (
        df.sample(fraction, seed=0).unpivot([], list(columns), "column", "id").dropna()
    )
    hot_counts = (
        sampled.groupBy("column", "id")
        .count()
        .filter(col("count") * 2 * tasks > fraction * row_count)
    )
    hot_rows = hot_counts.collect()
    return {
        column: [row.id for row in hot_rows if row.column == column]
        for column in columns
    }


class SkewProfile(NamedTuple):
    """The number of ``tasks`` a table needs (None if it is small) and each column's ``hot`` keys."""

    tasks: int | None
    hot: dict[str, list[int]]


def estimate_skew(df: DataFrame, *columns: str) -> SkewProfile:
    """Estimate a table's ``SkewProfile`` in one pass. It affects partitioning, never results.

    A key is hot if it would fill a quarter of a partition, so a column has at most four per task.
    """
    default_profile = SkewProfile(None, {column: [] for column in columns})
    if df.isStreaming:
        return default_profile
    fraction = min(_SAMPLED_ROWS_PER_TASK / ROWS_PER_TASK, 1.0)
    parallelism = get_parallelism(df.sparkSession)
    sampled = df.select(*columns).sample(fraction, seed=0)
    estimates = (
        sampled.unpivot([], list(columns), "column", "id")
        .rollup("column", "id")
        .agg((count("*") / fraction).alias("rows"))
        .filter(col("rows") * 4 > min(ROWS_PER_TASK, MIN_ROWS_TO_SPLIT / parallelism))
        .collect()
    )
    row_count = max((row.rows for row in estimates if row.column), default=0)
    if row_count <= MIN_ROWS_TO_SPLIT:
        return default_profile
    tasks = max(parallelism, math.ceil(row_count / ROWS_PER_TASK))
    hot_rows = [
        row
        for row in estimates
        if row.id is not None and row.rows * 4 > row_count / tasks
    ]
    return SkewProfile(
        tasks,
        {name: [row.id for row in hot_rows if row.column == name] for name in columns},
    )


def _salt_column(
    df: DataFrame, key: str, hot_keys: Sequence[int], tasks: int
) -> Column:
    needs_salt = col(key).isin(hot_keys) | isnull(key)
    return when(needs_salt, pmod(F.hash(*df.columns), lit(tasks))).otherwise(0)


def repartition_with_salt(df: DataFrame, by: str, profile: SkewProfile) -> DataFrame:
    """Repartition a large table for an aggregation whose grouping keys include ``by``.

    Each partition holds a bounded number of rows. Only salted keys span multiple partitions.
    """
    if not profile.tasks:
        return df
    if not profile.hot[by]:
        return df.repartition(profile.tasks, by)
    return df.repartition(
        profile.tasks, by, _salt_column(df, by, profile.hot[by], profile.tasks)
    )


def _repartition_by(df: DataFrame, tasks: int | None, *by: str) -> DataFrame:
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def repartition_with_item_salt(
    df: DataFrame, by: str, item: str, profile: SkewProfile
) -> tuple[DataFrame, list[str]]:
    """Repartition on ``by``, salting hot keys into buckets with disjoint ``item`` values.

    Also returns the partitioning columns. Aggregations on them need no further shuffle.
    """
    if not profile.hot[by]:
        return _repartition_by(df, profile.tasks, by), [by]
    salted = df.withColumn(
        _SALT, _salt_column(df.select(item), by, profile.hot[by], profile.tasks)
    )
    return _repartition_by(salted, profile.tasks, by, _SALT), [by, _SALT]


def repartition_by_size(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Repartition on unskewed keys, choosing the partition count from the row count ``rows``.

    Windows, aggregations and joins on ``by`` reuse this partitioning.
    """
    tasks = max(get_parallelism(df.sparkSession), math.ceil(rows / ROWS_PER_TASK))
    return _repartition_by(df, tasks if rows > MIN_ROWS_TO_SPLIT else None, *by)


def repartition_materialized(df: DataFrame, *by: str) -> DataFrame:
    """Apply ``repartition_by_size`` to a materialized table, counting its rows eagerly."""
    return repartition_by_size(df, df.count(), *by)


def aggregate_item_totals(
    df: DataFrame, by: str, items: Column, total: Column, profile: SkewProfile
) -> DataFrame:
    """Explode ``items`` and compute ``total``, a count or a sum, for each key and ``item``.

    The result is partitioned on ``by`` according to ``profile``, so later steps on that key need
    no shuffle. Hot keys are salted and partially aggregated first.
    """

    def explode_and_aggregate(input_df: DataFrame, *keys: str) -> DataFrame:
        exploded = _repartition_by(input_df, profile.tasks, *keys).withColumn(
            "item", explode(items)
        )
        return exploded.groupBy(*keys, "item").agg(total.alias("total"))

    if not profile.hot[by]:
        return explode_and_aggregate(df, by)
    salted = df.withColumn(_SALT, _salt_column(df, by, profile.hot[by], profile.tasks))
    partial_totals = _repartition_by(
        explode_and_aggregate(salted, by, _SALT), profile.tasks, by
    )
    return partial_totals.groupBy(by, "item").agg(F.sum("total").alias("total"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_keys: Sequence[int],
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join, salting the ``hot_keys`` of the first join column to spread them across tasks.

    Unlike ``skew_join``, salting needs no session settings and works when a hot key's rows compress
    too well to be detected as skewed. Rows of ``right`` with a hot key are replicated for every
    salt. If given, ``tasks`` fixes the partition count, which AQE does not coalesce.
    """
    if not hot_keys and not tasks:
        return skew_join(left, right, on, how)
    hot_keys = list(hot_keys)
    join_keys = [*on, _SALT]
    num_salts = tasks or get_parallelism(left.sparkSession)
    salt_values = sequence(
        lit(0), when(col(on[0]).isin(hot_keys), num_salts - 1).otherwise(0)
    )
    salted = left.withColumn(_SALT, _salt_column(left, on[0], hot_keys, num_salts))
    replicated = right.withColumn(_SALT, explode(salt_values))
    if tasks:
        salted = salted.repartition(tasks, *join_keys)
        replicated = replicated.repartition(tasks, *join_keys)
    return salted.join(replicated, join_keys, how).drop(_SALT)


def bounded_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Equi-join with a bounded number of ``left`` rows per task. Profiles ``left`` eagerly."""
    profile = estimate_skew(left, on)
    return salted_join(left, right, [on], profile.hot[on], how, profile.tasks)


def tiled_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Inner-join on a many-to-many key that can have many rows on both sides.

    Such a key produces a huge output from a small input, which size-based skew detection misses.
    Its right rows are hashed into tiles and its left rows are replicated for each tile, so the
    tiles can be joined in separate tasks.
    """
    tile_counts = right.groupBy(on).agg(
        ceil(count("*") / _ROWS_PER_TILE).alias("_tiles")
    )
    multi_tile_keys = tile_counts.filter(col("_tiles") > 1)
    num_tiles = coalesce("_tiles", lit(1))

    def partition_by_tile(side: DataFrame, tile: Column) -> DataFrame:
        with_tile = skew_join(side, multi_tile_keys, on, "left").select(
            *side.columns, tile.alias("_tile")
        )
        return repartition_for_parallelism(with_tile, on, "_tile")

    tiled_left = partition_by_tile(left, explode(sequence(lit(0), num_tiles - 1)))
    tiled_right = partition_by_tile(right, pmod(xxhash64(*right.columns), num_tiles))
    return tiled_left.join(tiled_right.hint("merge"), [on, "_tile"]).drop("_tile")


def can_broadcast(size_in_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_in_bytes <= MAX_BROADCAST_BYTES


def size_aware_join(
    left: DataFrame, right: DataFrame, on: str, right_bytes: int
) -> DataFrame:
    """Inner-join with a computed table, choosing the join strategy from ``right_bytes``.

    Spark only learns a computed table's size after shuffling both sides, a cost that iterative jobs
    would pay repeatedly. A table too large to broadcast uses a shuffle hash join, so ``left`` is
    never sorted.
    """
    if can_broadcast(right_bytes):
        return left.join(broadcast(right), on)
    return skew_join(left, right.hint("shuffle_hash"), on)


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition a small input to parallelize an expensive downstream step.

    The partition count is explicit because AQE considers only byte size and would otherwise
    coalesce the rows into a few partitions.
    """
    return df.repartition(get_parallelism(df.sparkSession), *by)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, then drop that column.

    Large counts are split into chunks that are exploded in separate tasks.
    """
    columns = [name for name in df.columns if name != times]
    offsets = sequence(lit(0), col(times) - 1, lit(_COPIES_PER_CHUNK))
    chunks = df.filter(col(times) > 0).withColumn("_start", explode(offsets))
    chunk_size = least(col(times) - col("_start"), lit(_COPIES_PER_CHUNK))
    return (
        repartition_for_parallelism(chunks, *columns, "_start")
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .select(*columns)
    )
