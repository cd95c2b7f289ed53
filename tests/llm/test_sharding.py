"""Tests for sharding by rendezvous hashing: balance, stability and output files."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reeltally.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    shard_for_key,
    write_shards,
)
from tests.event_log import record_execution
from tests.llm.texts import make_edge_case_docs
from tests.support import count_row_occurrences, rows

NUM_KEYS = 20_000


def shards(spark, weights: dict[int, float]) -> list[int]:
    return [
        row[0]
        for row in spark.range(NUM_KEYS)
        .select(shard_for_key(col("id"), weights))
        .collect()
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(shards(spark, {0: 1.0, 3: 2.0, 7: 5.0}))
    assert [8 * sizes[shard] / NUM_KEYS for shard in (0, 3, 7)] == pytest.approx(
        [1, 2, 5], 0.05
    )


def test_rebalancing_moves_rows_only_to_new_or_upweighted_shard(spark):
    before = shards(spark, uniform_shard_weights(8))
    changes = [
        (uniform_shard_weights(9), 8, 1 / 9),
        (uniform_shard_weights(8) | {2: 3.0}, 2, 0.175),
    ]
    for weights, shard, fraction in changes:
        moved = [
            new
            for old, new in zip(before, shards(spark, weights), strict=True)
            if old != new
        ]
        assert set(moved) == {shard} and len(moved) / NUM_KEYS == pytest.approx(
            fraction, 0.1
        )


def test_slots_are_independent_of_partitioning_and_key_type(spark, configure):
    ids_df = spark.range(3000).toDF("doc_id")
    before = rows(assign_shards(ids_df, uniform_shard_weights(3)))
    configure({"spark.sql.shuffle.partitions": "29"})
    int_ids_df = ids_df.repartition(5).select(col("doc_id").cast("int"))
    assert rows(assign_shards(int_ids_df, uniform_shard_weights(3))) == before


def test_slot_assignment_spreads_skewed_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    with record_execution(spark) as metrics:
        result = rows(
            assign_shards(skewed_df, uniform_shard_weights(2)), "shard", "slot"
        )
    sizes = Counter(shard for shard, _ in result)
    assert result == [(shard, slot) for shard in (0, 1) for slot in range(sizes[shard])]
    assert len(result) == 30_000 and metrics.most_rows_dealt_to_a_task < 10_000


def test_shard_files_contain_contiguous_slot_ranges(corpus, tmp_path):
    docs_df = corpus([*make_edge_case_docs(), *((n, "text") for n in range(300))])
    written_df = write_shards(
        docs_df.withColumn("slot", lit("old")),
        f"{tmp_path}/out",
        uniform_shard_weights(3),
    )
    assert count_row_occurrences(
        written_df.drop("shard", "slot")
    ) == count_row_occurrences(docs_df)
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        slot_ranges = sorted(
            pq.read_table(file)["slot"].to_pylist()
            for file in shard_dir.glob("*.parquet")
        )
        slots = [slot for slot_range in slot_ranges for slot in slot_range]
        assert len(slot_ranges) > 1 and slots == list(range(len(slots)))


def test_empty_corpus_writes_no_rows(corpus, tmp_path):
    assert write_shards(
        corpus([]), f"{tmp_path}/out", uniform_shard_weights(3)
    ).isEmpty()


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: float("nan")}])
def test_weights_must_be_positive(spark, weights):
    with pytest.raises(ValueError, match="weight"):
        shard_for_key(col("id"), weights)
