"""Candidate generation for a set similarity join across components, without comparing all pairs.

A cross-component match can only share shingles that occur in multiple components. Two filters on
those shingles prune pairs before they are materialized, and neither introduces false negatives.

- Prefix filter: order each set's shingles by ascending frequency. The overlap of two sets cannot
  exceed either suffix starting at their first shared shingle, which caps the size of a matching set
  at ``reach``. Widely quoted passages sort last, where the suffix is too short to produce a match.
- Bitmap filter: each shingle toggles one bit of a short bitmap. The Hamming distance between two
  bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
  2020), and ``slack`` measures how much difference a set can tolerate. This prunes groups of sets
  whose similarity falls just below the threshold.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.lookups import prepare_lookup_table
from reeltally.operators.skew import skew_join, repartition_for_parallelism
from reeltally.sources.scratch import materialize, materialize_result

_BITMAP = [f"bits_{word}" for word in range(8)]
_TILE_SIDE = 8192


@materialize_result
def find_cross_component_candidates(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return cross-component candidate pairs (``a``, ``b``), a superset of the true matches.

    ``sets`` contains ``node``, its component's ``root`` and its distinct hashed ``shingles``. A
    pair matches if its Jaccard similarity is at least ``min_percent``.
    """
    prefixes = materialize(_explode_prefixes(sets, min_percent))
    # The smaller set in a match must allow a partner of at least its own size.
    index_prefixes = prefixes.filter(col("reach") >= col("size")).withColumnsRenamed(
        {"node": "a", "root": "root_a"}
    )
    # Join at the component level first to avoid generating pairs within a large component.
    component_keys = ["shingle", "root_a"]
    candidates = materialize(
        _tiled_join(
            prefixes,
            materialize(_aggregate_bounds(index_prefixes, component_keys)),
            ["shingle"],
        )
        .filter((col("root") != col("root_a")) & _is_within_bounds(min_percent))
        .select(*prefixes.columns, "root_a")
    )
    if candidates.isEmpty():
        return candidates.select(col("root_a").alias("a"), col("node").alias("b"))
    key_lookup = prepare_lookup_table(candidates.select(*component_keys).distinct())
    members = materialize(
        _aggregate_bounds(
            skew_join(index_prefixes, key_lookup, component_keys),
            [*component_keys, "a"],
        )
    )
    return (
        _tiled_join(candidates, members, component_keys)
        .filter(struct("least_size", "a") < struct("size", "node"))
        .filter(_is_within_bounds(min_percent))
        .select("a", col("node").alias("b"))
        .distinct()
    )


def _explode_prefixes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return a row for each shingle that could be the first shared in a cross-component match."""
    with_size = sets.select(
        "node", "root", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    tokens = with_size.select(
        "node", "root", "size", explode("shingles").alias("shingle")
    )
    cross_component_shingles = (
        tokens.groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            (F.min("root") < F.max("root")).alias("crosses"),
        )
        .filter("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(
        desc("holders"), desc("shingle")
    )
    full_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    size = col("size")
    suffix_length = row_number().over(frequency_window).cast("long")
    max_match_size = floor(suffix_length * (100 + min_percent) / min_percent) - size
    slack = (100 - min_percent) * size - (100 + min_percent) * (
        size - count("*").over(full_window)
    )
    word_index = pmod(shiftright("shingle", 6), lit(len(_BITMAP)))
    bit_mask = expr("shiftleft(1L, int(shingle & 63))")
    bitmap = (
        bit_xor(when(word_index == i, bit_mask).otherwise(0))
        .over(full_window)
        .alias(name)
        for i, name in enumerate(_BITMAP)
    )
    return (
        skew_join(tokens, cross_component_shingles, "shingle")
        .select(
            *tokens.columns,
            max_match_size.alias("reach"),
            slack.alias("slack"),
            *bitmap,
        )
        .filter(100 * col("reach") >= min_percent * size)
    )


def _aggregate_bounds(prefixes: DataFrame, by: list[str]) -> DataFrame:
    """Compute each group's loosest filter bounds and the bitwise AND and OR of its bitmaps."""
    return prefixes.groupBy(*by).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max("slack").alias("most_slack"),
        *(bit_and(name).alias(f"all_{name}") for name in _BITMAP),
        *(bit_or(name).alias(f"any_{name}") for name in _BITMAP),
    )


def _is_within_bounds(min_percent: int) -> Column:
    """Check a prefix row against a group's bounds from ``_aggregate_bounds``.

    True if the row's set could match a set of equal or smaller size in that group.
    """

    def count_mismatched_bits(name: str) -> Column:
        bits = col(name)
        nearest_bits = bits.bitwiseAND(col(f"any_{name}")).bitwiseOR(col(f"all_{name}"))
        return bit_count(bits.bitwiseXOR(nearest_bits))

    scaled_distance = (100 + min_percent) * sum(map(count_mismatched_bits, _BITMAP))
    return (
        col("size").between(col("least_size"), col("most_reach"))
        & (col("least_size") <= col("reach"))
        & (scaled_distance <= col("slack") + col("most_slack"))
    )


def _tiled_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Inner join materialized DataFrames, salting hot keys into tiles bounded on both sides."""

    def count_tiles(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(count("*") / _TILE_SIDE).alias(count_col))

    tile_counts = count_tiles(left, "height").join(count_tiles(right, "width"), on)
    hot_keys = prepare_lookup_table(
        tile_counts.filter(col("height") * col("width") > 1)
    )
    join_keys = [*on, "height", "width"]

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = (
            skew_join(df, hot_keys, on, "left")
            .fillna(1, [salt_col, replica_col])
            .withColumn(salt_col, pmod(xxhash64(*df.columns), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )
        return repartition_for_parallelism(salted, *join_keys)

    salted_right = add_salt(right, "width", "height").hint("merge")
    return (
        add_salt(left, "height", "width")
        .join(salted_right, join_keys)
        .drop("height", "width")
    )
