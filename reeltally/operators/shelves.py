"""Select each user's top unseen movies from a shared ranking.

Recommenders build one ranking per ``shelf``, shared by many users, with ``slot`` as the 1-based
rank. Joining each user to a full ranking would produce users times movies rows. Instead, a user's
seen slots are encoded as a bitmap of 64-bit words and the first unset bits are selected, so the
cost is proportional to the history and the result, regardless of the ranking's length.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    broadcast,
    col,
    explode,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    when,
)

from reeltally.functions.bits import (
    WORD_BITS,
    count_set_bits_below,
    bit_to_slot,
    slot_to_word_and_mask,
)
from reeltally.operators.ordering import Order, add_row_number, top_per_group
from reeltally.operators.skew import can_broadcast, salted_join, skew_join
from reeltally.operators.watches import Histories
from reeltally.sources.scratch import materialize

# Estimated broadcast size of one ranking row, including the shelf name and a few numeric columns.
_BYTES_PER_SLOT = 160


def build_rankings(entries: DataFrame, order: Order) -> DataFrame:
    """Add ``slot``, each movie's row number within its ``shelf``, and materialize the result."""
    return materialize(add_row_number(entries, order, ["shelf"], "slot"))


def _find_free_bitmap_words(
    seen_masks: DataFrame, keys: list[str], top_n: int
) -> DataFrame:
    """Return the bitmap words containing each key's first ``top_n`` unseen slots.

    ``free_before`` counts the unset bits in preceding words. A selected slot is at most ``top_n``
    past a seen slot, so words outside that range are skipped.
    """
    is_near_word_end = shiftrightunsigned("taken", max(WORD_BITS - top_n, 0)) != 0
    lookahead_words = when(is_near_word_end, math.ceil(top_n / WORD_BITS)).otherwise(0)
    free_bits = WORD_BITS - bit_count("taken")
    words = (
        seen_masks.withColumn("ahead", explode(sequence(lit(0), lookahead_words)))
        .groupBy(*keys, (col("word") + col("ahead")).alias("word"))
        .agg(bit_or(when(col("ahead") == 0, col("taken")).otherwise(0)).alias("taken"))
        .filter(free_bits > 0)
    )
    cumulative_free = F.sum(free_bits).over(Window.partitionBy(*keys).orderBy("word"))
    return (
        top_per_group(words, ["word"], keys, top_n)
        .select(
            *keys, "word", "taken", (cumulative_free - free_bits).alias("free_before")
        )
        .filter(col("free_before") < top_n)
    )


def top_n_unseen(
    assignments: DataFrame,
    rankings: DataFrame,
    seen_masks: DataFrame,
    id_col: str,
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` unseen ranking rows for each (``id_col``, shelf) assignment.

    ``seen_masks`` has ``id_col``, shelf and the columns of ``slot_to_word_and_mask``; its rows may
    be duplicated or have several bits set. The result has ``id_col``, a 1-based ``position`` and
    the columns of ``rankings``.
    """
    keys = [id_col, "shelf"]
    # Slot 0 is a sentinel with no movie. It gives every id a first word, even with no history.
    sentinel_masks = assignments.withColumn("slot", lit(0)).select(
        *keys, *slot_to_word_and_mask()
    )
    bit, bitmap = col("bit"), col("taken")
    last_bit = least(bit_count(bitmap) + top_n, lit(WORD_BITS)) - 1
    position = col("free_before") + 1 + bit - count_set_bits_below(bitmap, bit)
    unseen_slots = (
        _find_free_bitmap_words(sentinel_masks.unionByName(seen_masks), keys, top_n)
        .withColumn("bit", explode(sequence(lit(0), last_bit)))
        .filter((bit_get(bitmap, bit) == 0) & (position <= top_n))
        .withColumns({"position": position.cast("int"), "slot": bit_to_slot(bit)})
    )
    return skew_join(unseen_slots, rankings, ["shelf", "slot"]).select(
        id_col, "position", *rankings.columns
    )


def _prune_rankings(
    rankings: DataFrame, max_history: int, top_n: int
) -> tuple[DataFrame, int, int]:
    """Return the reachable ranking rows, their count and the maximum rows per (shelf, movie)."""
    max_repeats = 1
    while True:
        pruned = rankings.filter(col("slot") <= max_history * max_repeats + top_n)
        per_movie = pruned.groupBy("shelf", "movie_id").count()
        slot_count, observed_repeats = per_movie.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not slot_count or observed_repeats <= max_repeats:
            return pruned, slot_count or 0, max_repeats
        max_repeats = observed_repeats


def top_n_unwatched(
    assignments: DataFrame, rankings: DataFrame, histories: Histories, top_n: int
) -> DataFrame:
    """Apply ``top_n_unseen`` to (user_id, shelf) rows, excluding movies the user has rated.

    A user's results end at most ``top_n`` slots past the number of slots their history can occupy.
    When history lengths are known, later slots are pruned to avoid shuffling them.
    """
    assignments, (rated, hot_users, hot_movies, lengths) = (
        assignments.select("user_id", "shelf"),
        histories,
    )
    users, is_reachable = assignments, lit(True)
    if lengths is not None:
        max_history = lengths.agg(F.max("length")).first()[0] or 0
        rankings, slot_count, max_repeats = _prune_rankings(
            rankings, max_history, top_n
        )
        users = assignments.join(lengths, "user_id")
        is_reachable = col("slot") <= col("length") * max_repeats + top_n
        if can_broadcast(slot_count * _BYTES_PER_SLOT):
            rankings, hot_movies = broadcast(rankings), []
    slots = rankings.select("shelf", "movie_id", "slot")
    rated_in_rankings = salted_join(
        rated, slots.select("movie_id"), ["movie_id"], hot_movies, "left_semi"
    )
    user_history = salted_join(
        rated_in_rankings.drop("times"), users, ["user_id"], hot_users
    )
    seen_slots = salted_join(user_history, slots, ["movie_id", "shelf"], hot_movies)
    seen_masks = seen_slots.filter(is_reachable).select(
        "user_id", "shelf", *slot_to_word_and_mask()
    )
    return top_n_unseen(assignments, rankings, seen_masks, "user_id", top_n)
