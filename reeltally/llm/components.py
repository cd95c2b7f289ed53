"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a partial aggregation and a skew join that can split hot keys, so no component or
adjacency list is ever collected in one place. The number of steps is polylogarithmic even for a
path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from reeltally.operators.skew import skew_join
from reeltally.sources.scratch import materialize, materialize_result


@materialize_result
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``links`` holds undirected edges between ``a`` and ``b``. No row is returned for a root itself.
    """
    oriented = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(oriented.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _find_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    child = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = skew_join(edges, _find_min_neighbors(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    parents = _find_min_neighbors(edges).withColumnRenamed("node", "root")
    joined = skew_join(edges, parents, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has degree one."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("hangs").alias("hangs"), count("*").alias("edges")
    )
    return degrees.filter((col("hangs") == 1) & (col("edges") > 1)).count() == 0
