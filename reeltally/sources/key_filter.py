"""Filtering of large, sorted tables by the keys of a small batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

# Small Parquet pages let a scan of sorted files skip all but the rows near the requested keys.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "2048"}

_MAX_LISTED_KEYS = 128
_FILTER_WORDS = 2**20


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a table by the values in the single column of ``keys``.

    The filter is null-safe and never shuffles the table, but may return false positives. Small key
    sets are pushed down to the scan for page skipping. Larger sets are hashed into a broadcast
    bitmap of at most ``_FILTER_WORDS`` words.
    """
    (key_name,) = keys.columns
    distinct = keys.distinct()
    key_values = [row[0] for row in distinct.head(_MAX_LISTED_KEYS + 1)]
    if len(key_values) <= _MAX_LISTED_KEYS:
        predicate = _equals_any(col(key_name), key_values)
        return lambda df: df.filter(predicate)

    bit_index = pmod(F.hash(key_name), lit(_FILTER_WORDS * 64))
    word = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bitmap = broadcast(
        distinct.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_bit_set = (word == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return lambda df: df.join(bitmap, is_bit_set, "left_semi")


def _equals_any(column: Column, values: Sequence[object]) -> Column:
    """Build an OR of null-safe equalities.

    With an IN list, Parquet would prune pages using only the list's minimum and maximum.
    """
    if len(values) <= 1:
        return column.eqNullSafe(values[0]) if values else lit(False)
    middle = len(values) // 2
    return _equals_any(column, values[:middle]) | _equals_any(column, values[middle:])
