"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.sources.workspace import new_run_dir


def _stored(edges: DataFrame, path: str) -> DataFrame:
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _point_at_smallest(edges: DataFrame) -> DataFrame:
    """Move every edge (u, v), v smaller, so that u and v both point at u's smallest neighbour."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return low.select("u", F.col("m").alias("v")).unionByName(moved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (``u``, ``v``) with ``component``, the smallest node it is connected to.

    Nodes may have any ordered type; repeated edges, loops and NULL ends are allowed (the
    last two link nothing, so a node with no other edge is absent). Each pass links all
    neighbours of a node to the smallest of them, first over both directions and then
    downwards only, which flattens every component to a star in a logarithmic number of
    passes. Edges never outnumber the input's. Passes are written to the shared folder, so a lost executor costs
    one pass at most; the driver only sees a count and a checksum per pass.
    """
    path = new_run_dir(edges.sparkSession, "components")
    down = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    seen, turn = None, 0
    while True:
        edges = _stored(down, f"{path}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), "v")).distinct().toDF("node", "component")
        seen, turn = state, turn + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = _point_at_smallest(wide.where("u != v").distinct()).distinct()
