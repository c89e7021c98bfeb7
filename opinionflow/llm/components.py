"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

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

from opinionflow.llm.scratch import ScratchTable
from opinionflow.operators.joins import lookup_join


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given undirected edges (`a`, `b`), map each non-root `node` to its `root`, the smallest node in its component.

    The number of iterations grows logarithmically with component size, regardless of diameter. A node's neighbors
    are aggregated but never collected into a list, so there is no limit on node degree.
    """
    valid_df = pairs.where(col("a") != col("b"))
    edges = ScratchTable(
        valid_df.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges.rows):
        for step in (_large_star, _small_star):
            with edges as previous_edges:
                edges = ScratchTable(step(previous_edges).distinct())
    return edges.rows


def _with_min_neighbor(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add the minimum neighbor of `endpoint_col` as `lowest`, or null if that endpoint has no smaller neighbor."""
    min_neighbors_df = (
        edges.groupBy("node")
        .agg(F.min("root").alias("lowest"))
        .toDF(endpoint_col, "lowest")
    )
    return lookup_join(edges, min_neighbors_df, [endpoint_col], row_id=["node", "root"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of that node and its neighbors."""
    return _with_min_neighbor(edges, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return _with_min_neighbor(edges, "node").select(
        source_node.alias("node"), col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("root", "node")).alias("has_root", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("degree")
    )
    return degrees_df.where((col("has_root") == 1) & (col("degree") > 1)).isEmpty()
