"""Near-duplicate document clustering with MinHash LSH and star-graph candidate generation.

1. Collapse documents with identical shingle sets into a single node.
2. Compare each bucket's hub with the other members, so a bucket of n nodes generates n - 1
   candidate edges. Verify every edge against the full shingle sets.
3. Star edges miss matches between two members that are both dissimilar to the hub. If a bucket
   still spans multiple connected components, apply a prefix filter to its members. This finds all
   matches between those components without an all-pairs comparison.
"""

from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    monotonically_increasing_id,
    size,
    struct,
)

from reeltally.llm.components import connected_components
from reeltally.llm.documents import document_key, select_keyed_texts, exclude_documents
from reeltally.llm.lookups import prepare_lookup_table
from reeltally.llm.minhash import LshBanding, compute_shingle_hashes
from reeltally.llm.prefix_filter import find_cross_component_candidates
from reeltally.llm.text_arrays import make_text_udf
from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize, materialize_result

# Bin collisions distort the signatures of small sets, so they also use the exact prefix filter.
_SMALL_SET_THRESHOLD = 32


def remove_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Return the original rows of the documents that ``find_near_duplicates`` marks as kept."""
    return exclude_documents(
        docs, find_near_duplicates(docs, **options).filter(~col("kept"))
    )


@materialize_result
def find_near_duplicates(
    docs: DataFrame,
    min_percent: int = 75,
    shingle_words: int = 5,
    bins_per_band: int = 4,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``min_percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles of ``shingle_words`` words, or by a single shingle if it has fewer words. Null
    and blank texts never match. There are no false positives, and the false negative rate at the
    threshold is approximately ``miss_rate``.

    Returns one row per input row, with only these columns: ``document``, ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the cluster, with nulls first) and
    ``kept``, which is true for the first document of each cluster, including its duplicate rows.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be in 1 to 100, and shingle_words at least 1"
        )
    banding = LshBanding(min_percent / 100, bins_per_band, miss_rate)
    sketch_udf = make_text_udf(
        partial(_compute_sketch, shingle_words=shingle_words, banding=banding),
        "size long, digest binary, buckets array<long>",
    )
    sketches = materialize(
        docs.select(document_key(), sketch_udf("text").alias("sketch")).select(
            "document", "sketch.*", monotonically_increasing_id().alias("serial")
        )
    )
    doc_nodes = _group_identical_sets(sketches)
    nodes = doc_nodes.filter((col("node") == col("serial")) & (col("size") > 0))
    members = _find_shared_buckets(nodes)
    small_nodes = nodes.filter(col("size") <= _SMALL_SET_THRESHOLD).select("node")
    candidate_nodes = nodes.join(
        members.select("node").union(small_nodes).distinct(), "node"
    )
    sets = _compute_shingle_sets(docs, candidate_nodes, shingle_words)

    roots = connected_components(
        _verify_candidate_pairs(
            _build_star_edges(members, min_percent), sets, min_percent
        )
    )
    unresolved = _find_unresolved_nodes(members, roots).union(small_nodes).distinct()
    pairs = find_cross_component_candidates(
        _with_component_roots(sets.join(unresolved, "node"), roots), min_percent
    )
    if not pairs.isEmpty():
        roots = connected_components(
            _verify_candidate_pairs(pairs, sets, min_percent).union(roots)
        )
    return _assign_component_ids(doc_nodes, roots)


def _compute_sketch(text: bytes, shingle_words: int, banding: LshBanding) -> tuple:
    shingles = compute_shingle_hashes(text, shingle_words)
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles.tobytes()),
        banding.buckets(shingles),
    )


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Add ``node``, the minimum ``serial`` among rows with the same non-empty shingle set."""
    duplicates = (
        sketches.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("serial").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = skew_join(
        sketches, prepare_lookup_table(duplicates.drop("copies")), "digest", "left"
    )
    return joined.withColumn("node", coalesce("node", "serial"))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of all buckets that contain more than one node.

    ``centrality`` is the total size of a node's buckets. It is highest for the source text of a
    cluster of near-duplicates, which makes that text the best hub.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    members = skew_join(entries, prepare_lookup_table(shared_buckets), "bucket")
    return materialize(members.withColumn("centrality", centrality))


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute shingles for the few candidate nodes, which is cheaper than storing all sets."""
    shingle_udf = make_text_udf(
        lambda text: compute_shingle_hashes(text, shingle_words).view(np.int64),
        "array<long>",
    )
    node_lookup = prepare_lookup_table(nodes.select("document", "node"))
    texts = (
        select_keyed_texts(docs).join(node_lookup, "document").select("node", "text")
    )
    unique_texts = texts.dropDuplicates(["node"])
    return materialize(
        unique_texts.select("node", shingle_udf("text").alias("shingles"))
    )


def _build_star_edges(members: DataFrame, min_percent: int) -> DataFrame:
    """Build edges from each bucket's hub ``a`` to the members ``b`` that pass the size filter."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node", "size")).alias("hub")
    )
    size_cols = "size", "hub.size"
    return (
        skew_join(members, hubs, "bucket")
        .filter(100 * least(*size_cols) >= min_percent * greatest(*size_cols))
        .select(col("hub.node").alias("a"), col("node").alias("b"))
        .filter(col("a") != col("b"))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return the distinct pairs whose exact Jaccard similarity meets the threshold."""
    with_a = skew_join(pairs.distinct(), sets.toDF("a", "set_a"), "a")
    with_both = skew_join(with_a, sets.toDF("b", "set_b"), "b")
    overlap = size(array_intersect("set_a", "set_b")).cast("long")
    size_sum = size("set_a").cast("long") + size("set_b")
    return with_both.filter(
        (100 + min_percent) * overlap >= min_percent * size_sum
    ).select("a", "b")


def _with_component_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return skew_join(df, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return nodes in buckets that span components and contain pairs not covered by star edges."""
    with_roots = _with_component_roots(members.filter(col("count") > 2), roots)
    bucket_flags = with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("mixed")
    )
    return skew_join(members, bucket_flags.filter("mixed"), "bucket").select("node")


def _assign_component_ids(doc_nodes: DataFrame, roots: DataFrame) -> DataFrame:
    with_roots = materialize(
        _with_component_roots(doc_nodes.select("document", "size", "node"), roots)
    )
    canonical_docs = with_roots.groupBy("root").agg(F.min("document").alias("first"))
    return skew_join(with_roots, canonical_docs, "root").select(
        "document",
        "document.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        (col("document") == col("first")).alias("kept"),
    )
