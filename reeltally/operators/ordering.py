"""Sorting, row numbering and pagination without moving a whole result or group to one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reeltally.sources.scratch import materialize

Order = Sequence[Column | str]

# Up to this rank, Spark applies the group limit within each partition before the window shuffle.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def build_sort_keys(
    df: DataFrame, column: str, descending: bool = False, tie_break: Order = ()
) -> list[Column | str]:
    """Build the sort keys for one column of ``df``. Nulls sort as the smallest value."""
    if column not in df.columns:
        raise ValueError(
            f"Cannot sort by {column!r}; the columns are {', '.join(df.columns)}"
        )
    return [desc(column) if descending else asc(column), *tie_break]


def sort_by(
    df: DataFrame, column: str, descending: bool = False, tie_break: Order = ()
) -> DataFrame:
    """Sort a DataFrame by one of its columns."""
    return df.orderBy(*build_sort_keys(df, column, descending, tie_break))


def add_row_number(
    df: DataFrame, order: Order, by: Sequence[str] = (), name: str = "row_no"
) -> DataFrame:
    """Add a 1-based row number in ``order``, within each ``by`` group or across the DataFrame.

    A window would sort each group in one task. Instead, a range-partitioned sort splits large groups
    across partitions, and the window runs only over per-partition counts. The sorted rows are
    materialized first, because range boundaries are sampled and would differ on recomputation.
    """
    partition_keys = ["_group", "_part"]
    sorted_df = materialize(
        df.orderBy(*by, *order).select(
            "*",
            struct(*by or [lit(0)]).alias("_group"),
            spark_partition_id().alias("_part"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = sorted_df.groupBy(*partition_keys).agg(
        count("*").alias("rows"), F.max("_serial").alias("last")
    )
    cumulative_count = F.sum("rows").over(Window.partitionBy("_group").orderBy("_part"))
    offsets = partition_stats.select(
        *partition_keys, (cumulative_count - col("last")).alias("_shift")
    )
    row_number = col("_serial") + col("_shift")
    return sorted_df.join(offsets, partition_keys).select(
        *df.columns, row_number.alias(name)
    )


def top_per_group(
    df: DataFrame, order: Order, by: Sequence[str], limit: int, name: str = "position"
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number."""
    if limit < 1:
        raise ValueError(f"The limit must be at least 1, not {limit}")
    if limit <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        numbered_df = df.withColumn(name, row_number)
    else:
        numbered_df = add_row_number(df, order, by, name)
    return numbered_df.filter(col(name) <= limit)


def page(
    df: DataFrame, order: Order, start: int = 1, size: int = 50, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``size`` rows beginning at row ``start``, per ``by`` group or across the DataFrame.

    ``row_no`` is the position in the full result. Pagination is stable if ``order`` leaves no ties.
    """
    if start < 1 or size < 1:
        raise ValueError(
            f"A page needs a start and a size of at least 1, not {start} and {size}"
        )
    value_columns = [name for name in df.columns if name not in by]
    return (
        top_per_group(df, order, by, start + size - 1, "row_no")
        .filter(col("row_no") >= start)
        .select(*by, col("row_no").cast("long"), *value_columns)
    )


def result_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``result_count``, overall or per ``by`` group."""
    return df.groupBy(*by).agg(count("*").alias("result_count"))
