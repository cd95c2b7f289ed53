"""Find users with similar watch histories without an all-pairs comparison.

1. Deduplicate users with identical histories to one representative (``spokesperson``).
2. Bucket representatives with similar histories using MinHash LSH bands (Broder, 1997).
3. Popular movies can produce oversized buckets of unrelated users. Pool the users of those buckets
   and apply prefix filtering once: any similar pair must share one of their rarest movies
   (Chaudhuri et al., 2006).
4. Compute the exact similarity of each candidate pair, then expand representatives back to users.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    xxhash64,
)

from reeltally.operators.compare import USER_PAIR_COLUMNS, count_common_movies
from reeltally.operators.skew import skew_join, repartition_for_parallelism, tiled_join
from reeltally.operators.watches import (
    baskets,
    filter_by_users,
    find_history_representatives,
    viewings,
)
from reeltally.sources.scratch import materialize, materialize_result

_HASHES_PER_BAND = 4
_RECALL_AT_THRESHOLD = 0.99
_TOLERANCE = 1e-12


def _get_num_bands(threshold: float) -> int:
    """Return the fewest LSH bands that reach the target recall for a pair at the threshold."""
    miss_prob = 1 - threshold**_HASHES_PER_BAND
    return math.ceil(math.log(1 - _RECALL_AT_THRESHOLD, miss_prob)) if miss_prob else 1


def _get_shared_lsh_buckets(watched: DataFrame, bands: int) -> DataFrame:
    """Return (user_id, bucket) rows for multi-user buckets, with the bucket size as ``crowd``."""
    minhashes = [
        F.min(xxhash64(col("band") * _HASHES_PER_BAND + hash_index, "movie_id"))
        for hash_index in range(_HASHES_PER_BAND)
    ]
    user_buckets = materialize(
        repartition_for_parallelism(baskets(watched), "user_id", "basket")
        .select(
            "user_id", "movies", explode(sequence(lit(1), lit(bands))).alias("band")
        )
        .select("user_id", "band", explode("movies").alias("movie_id"))
        .groupBy("user_id", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )
    bucket_sizes = (
        user_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    return skew_join(user_buckets, bucket_sizes, "bucket")


def _get_prefix_movies(watched: DataFrame, threshold: float) -> DataFrame:
    """Return each user's prefix: enough of their rarest movies to overlap any similar history.

    A similar history that is at least as long needs a larger overlap, so it must also intersect the
    shorter indexing prefix flagged by ``invites``. Movies are selected by log-frequency class, so
    the window processes only a few dozen rows for any user.
    """
    frequency_classes = watched.groupBy("movie_id").agg(
        floor(log2(count("*"))).alias("class")
    )
    classified = skew_join(watched, frequency_classes, "movie_id")
    user_window = Window.partitionBy("user_id")
    suffix_size = F.sum("count").over(user_window.orderBy(desc("class")))
    prefix_classes = (
        classified.groupBy("user_id", "class")
        .count()
        .withColumn(
            "share", suffix_size / F.sum("count").over(user_window) + _TOLERANCE
        )
        .filter(col("share") >= threshold)
        .withColumn("invites", col("share") >= 2 * threshold / (1 + threshold))
    )
    return skew_join(classified, prefix_classes, ["user_id", "class"]).select(
        "user_id", "movie_id", "invites"
    )


def find_pair_collisions(
    watched: DataFrame, threshold: float, max_crowd: int, bands: int
) -> DataFrame:
    """Return one row with user_a < user_b per LSH bucket collision or prefix movie match."""
    buckets = materialize(_get_shared_lsh_buckets(watched, bands))
    oversized_buckets = buckets.filter(col("crowd") > max_crowd)
    small_buckets = buckets.filter(col("crowd") <= max_crowd).select(
        "user_id", "bucket"
    )
    collisions = small_buckets.join(
        small_buckets.toDF("host", "bucket"), "bucket"
    ).select("user_id", "host")
    if not oversized_buckets.isEmpty():
        prefixes = materialize(
            _get_prefix_movies(filter_by_users(watched, oversized_buckets), threshold)
        )
        prefix_index = prefixes.filter("invites").select(
            col("user_id").alias("host"), "movie_id"
        )
        collisions = collisions.union(
            tiled_join(prefixes, prefix_index, "movie_id").select("user_id", "host")
        )
    ordered_pair = least("user_id", "host"), greatest("user_id", "host")
    return (
        collisions.filter(col("user_id") != col("host"))
        .select(*ordered_pair)
        .toDF(*USER_PAIR_COLUMNS)
    )


def find_candidate_pairs(
    watched: DataFrame, threshold: float, max_crowd: int
) -> DataFrame:
    """Return the distinct candidate pairs (user_a < user_b) for exact similarity scoring."""
    return find_pair_collisions(
        watched, threshold, max_crowd, _get_num_bands(threshold)
    ).distinct()


@materialize_result
def similar_users(
    movies: DataFrame,
    ratings: DataFrame,
    threshold: float = 0.5,
    min_movies: int = 20,
    max_crowd: int = 32,
) -> DataFrame:
    """Find pairs of users with ``min_movies`` or more whose Jaccard index reaches ``threshold``.

    All returned metrics are exact. Recall is 100% for identical histories, 99% for pairs at the
    threshold, and higher for pairs above it. ``max_crowd``, the bucket size above which prefix
    filtering is used, affects only performance.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    watched = materialize(viewings(movies, ratings))
    eligible_users = materialize(
        find_history_representatives(watched).filter(col("length") >= min_movies)
    )
    representatives = eligible_users.filter(col("user_id") == col("spokesperson")).drop(
        "spokesperson"
    )

    candidates = materialize(
        find_candidate_pairs(
            filter_by_users(watched, representatives), threshold, max_crowd
        )
    )
    # Each representative's self-pair later expands into the pairs of users with identical histories.
    self_pairs = representatives.select("user_id", "user_id", "length")
    pairs = count_common_movies(watched, candidates).union(self_pairs)
    for side in "ab":
        pairs = skew_join(
            pairs,
            representatives.toDF(f"user_{side}", f"length_{side}"),
            f"user_{side}",
        )
    union_size = col("length_a") + col("length_b") - col("in_common")
    pairs = pairs.withColumn("similarity", col("in_common") / union_size)
    pairs = pairs.filter(col("similarity") >= threshold)

    for side in "ab":
        user_mapping = eligible_users.select("spokesperson", "user_id").toDF(
            f"user_{side}", side
        )
        pairs = tiled_join(pairs, user_mapping, f"user_{side}")
    return pairs.filter(
        (col("user_a") != col("user_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("user_a"),
        greatest("a", "b").alias("user_b"),
        "in_common",
        "similarity",
    )
