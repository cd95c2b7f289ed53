"""Shard assignment using weighted rendezvous hashing.

Each (key, shard) pair is scored by its hash, scaled by the shard's weight, and the key goes to the
highest-scoring shard (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005). A shard's
scores are independent of the other shards, so adding a shard moves only the records newly assigned
to it, and removing one moves only the records it contained.
"""

import json
import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    broadcast,
    col,
    floor,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)

from reeltally.llm.documents import unpack_rows
from reeltally.operators.ordering import add_row_number
from reeltally.operators.skew import get_parallelism
from reeltally.sources.scratch import materialize, scratch_scope
from reeltally.sources.tables import literal_frame, read_table

_FRACTION_BITS = 52
# A range has a hot key if it exceeds both this multiple of the mean rows per task and the threshold.
_SKEW_FACTOR = 2
_SKEW_ROW_THRESHOLD = 1_000


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for each key, given a mapping of shard id to weight.

    Keys are hashed as strings, so widening an id's type does not change its shard. Null is treated
    as a regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "There must be at least one shard, and every weight must be positive"
        )
    weights_json = json.dumps(
        [{"shard": shard, "weight": weight} for shard, weight in weights.items()]
    )
    shards = from_json(lit(weights_json), "array<struct<shard int, weight double>>")

    def score_shard(shard: Column) -> Column:
        uniform_hash = _hash_to_unit_interval(
            xxhash64(key.cast("string"), shard["shard"])
        )
        return struct(
            (ln(uniform_hash) / shard["weight"]).alias("bid"),
            shard["shard"].alias("shard"),
        )

    return array_max(transform(shards, score_shard))["shard"]


def assign_shards(
    rows: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous zero-based index in its shard.

    Slots are ordered by a hash of the key, giving the same pseudorandom order on any cluster. Rows
    with the same key, including null, get the same shard and consecutive slots. Only the key is
    inspected, so there are no restrictions on the other columns.
    """
    packed = rows.select(col(key).cast("string").alias("key"), struct("*").alias("row"))
    sharded = packed.withColumn("shard", shard_for_key(col("key"), weights))
    with_ranges, num_ranges = _assign_hash_ranges(sharded, weights)
    range_counts = materialize(with_ranges.groupBy("shard", "range").count())
    max_count, total = range_counts.agg(F.max("count"), F.sum("count")).first()
    if total and max_count > max(
        _SKEW_FACTOR * total / get_parallelism(rows.sparkSession), _SKEW_ROW_THRESHOLD
    ):
        # Hash ranges cannot split a hot key, but a sampled sort can with a unique id as tiebreaker.
        # Materialize the ids so that they stay the same across task retries.
        with_ids = materialize(
            with_ranges.withColumn("serial", monotonically_increasing_id())
        )
        numbered = add_row_number(
            with_ids, ["order", "key", "serial"], ["shard"], "place"
        )
    else:
        numbered = _add_shard_row_numbers(with_ranges, range_counts, num_ranges)
    return unpack_rows(numbered, shard=col("shard"), slot=col("place") - 1)


@scratch_scope()
def write_shards(
    rows: DataFrame, folder: str, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Write the ``assign_shards`` result to a new folder, partitioned by shard, and read it back.

    Rows within each file are sorted by slot.
    """
    sharded = assign_shards(rows, weights, key)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    return read_table(rows.sparkSession, folder, sharded.schema)


def _assign_hash_ranges(
    sharded: DataFrame, weights: Mapping[int, float]
) -> tuple[DataFrame, int]:
    """Split shards into key hash ranges, about one per task. Return the rows and the range count."""
    spark = sharded.sparkSession
    tasks_per_weight = get_parallelism(spark) / sum(weights.values())
    ranges_per_shard = [
        math.ceil(weight * tasks_per_weight) for weight in weights.values()
    ]
    layout = zip(
        weights, ranges_per_shard, accumulate([0, *ranges_per_shard[:-1]]), strict=True
    )
    shards = literal_frame(spark, layout, "shard int, width int, base int")
    with_ranges = (
        sharded.join(broadcast(shards), "shard")
        .withColumn("order", _hash_to_unit_interval(xxhash64("key")))
        .withColumn(
            "range", col("base") + floor(col("order") * col("width")).cast("int")
        )
    )
    return with_ranges, sum(ranges_per_shard)


def _add_shard_row_numbers(
    with_ranges: DataFrame, range_counts: DataFrame, num_ranges: int
) -> DataFrame:
    """Add ``place``, the one-based row number per shard, using one shuffle and a task per range."""
    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("range")
    ) - col("count")
    range_row_number = row_number().over(
        Window.partitionBy("range").orderBy("order", "key")
    )
    return (
        with_ranges.join(
            broadcast(range_counts.select("range", range_offset.alias("before"))),
            "range",
        )
        .repartitionById(num_ranges, "range")
        .withColumn("place", col("before") + range_row_number)
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1)."""
    return (
        shiftrightunsigned(hash_value, 64 - _FRACTION_BITS) + 0.5
    ) / 2.0**_FRACTION_BITS
