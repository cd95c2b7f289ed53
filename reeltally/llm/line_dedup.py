"""Deduplicate lines shared by many documents, using only built-in Spark functions.

Line hashes are range-partitioned and sorted by document and position, so a task reads the retained
occurrence of each hash first and then streams through the duplicates. The result is a run-length
encoded bitmap per document. Computing it does not shuffle any text.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc,
    first,
    flatten,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from reeltally.llm.documents import (
    select_keyed_texts,
    unpack_rows,
    join_document_results,
)
from reeltally.operators.skew import get_parallelism
from reeltally.sources.scratch import materialize, materialize_result

# Common lines are detected by sampling. This only affects partitioning, not which lines are dropped.
_SAMPLE_FRACTION = 0.02
_MIN_SAMPLE_COUNT = 4
_MAX_COMMON_LINES = 100_000


def drop_duplicate_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    with_counts: bool = True,
) -> DataFrame:
    """Remove duplicate lines from ``text`` using ``build_keep_bitmaps``.

    Every row is kept, even if all of its lines are removed. ``with_counts`` adds ``n_lines`` (the
    original line count) and ``n_dropped``, overwriting any columns with those names. Other columns
    pass through. Null or empty text counts as one empty line and is left unchanged.
    """
    rows = join_document_results(
        docs, build_keep_bitmaps(docs, min_chars, min_documents)
    )
    rows = rows.withColumn("lines", _split_lines(col("row.text")))
    rows = rows.withColumn("kept", _apply_keep_bitmap(col("lines"), col("flips")))
    text = when(isnull("flips"), col("row.text")).otherwise(array_join("kept", "\n"))
    n_lines = size("lines").cast("long")
    counts = (
        {"n_lines": n_lines, "n_dropped": n_lines - size("kept")} if with_counts else {}
    )
    return unpack_rows(rows, text=text, **counts)


@materialize_result
def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of the lines to keep for each ``document`` that has lines to drop.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least ``min_chars`` code points that appears in at least ``min_documents`` documents is kept
    only in the document with the largest id, which retains all of its occurrences. Duplicate rows
    count as one document.

    ``flips`` is the run-length encoded bitmap: the zero-based line numbers at which it switches
    from keep to drop and back.
    """
    occurrences = materialize(_hash_lines(docs, min_chars))
    # The document that keeps each common line is precomputed, so these hot keys can be salted.
    row_hash = F.hash("document", "position", spark_partition_id())
    salt = when(isnotnull("known_owner"), row_hash).otherwise(0)
    partitioned = (
        occurrences.join(broadcast(_find_common_lines(occurrences)), "hash", "left")
        .withColumn("lane", salt)
        .repartitionByRange(get_parallelism(docs.sparkSession), "hash", "lane")
        .sortWithinPartitions("hash", "lane", desc("document"), "position")
    )
    rank_window = Window.partitionBy("hash", "lane").orderBy(desc("document"))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_stats = partitioned.withColumn(
        "nth_document", dense_rank().over(rank_window)
    ).select(
        "document",
        "position",
        coalesce("known_owner", first("document").over(full_window)).alias("owner"),
        coalesce("known_holders", F.max("nth_document").over(full_window)).alias(
            "holders"
        ),
    )
    dropped = (
        line_stats.filter(
            (col("holders") >= min_documents) & (col("document") != col("owner"))
        )
        .groupBy("document")
        .agg(collect_set("position").alias("at"))
        .withColumn("after", transform("at", lambda position: position + 1))
    )
    run_boundaries = concat(array_except("at", "after"), array_except("after", "at"))
    return dropped.select("document", sort_array(run_boundaries).alias("flips"))


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Compute a 128-bit hash of each normalized line with at least ``min_chars`` code points."""
    lines = select_keyed_texts(docs).select(
        "document", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    trimmed = btrim("line", lit(string.whitespace))
    key = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    digest = substring(unhex(sha2(key, 256)), 1, 16)
    long_lines = lines.filter(length(trimmed) >= min_chars)
    return long_lines.select(digest.alias("hash"), "document", "position")


def _find_common_lines(occurrences: DataFrame) -> DataFrame:
    """Return the exact max document key and document count for up to ``_MAX_COMMON_LINES`` hot hashes."""
    sample_counts = occurrences.sample(_SAMPLE_FRACTION, seed=0).groupBy("hash").count()
    hot_hashes = sample_counts.filter(col("count") >= _MIN_SAMPLE_COUNT).orderBy(
        desc("count"), "hash"
    )
    return materialize(
        occurrences.join(
            broadcast(hot_hashes.limit(_MAX_COMMON_LINES)), "hash", "left_semi"
        )
        .select("hash", "document")
        .distinct()
        .groupBy("hash")
        .agg(F.max("document").alias("known_owner"), count("*").alias("known_holders"))
    )


def _apply_keep_bitmap(lines: Column, run_boundaries: Column) -> Column:
    def slice_run(index: Column) -> Column:
        start = coalesce(get(run_boundaries, index - 1), lit(0))
        end = coalesce(get(run_boundaries, index), size(lines))
        return F.slice(lines, start + 1, end - start)

    runs = transform(sequence(lit(0), size(run_boundaries), lit(2)), slice_run)
    return when(run_boundaries.isNull(), lines).otherwise(flatten(runs))
