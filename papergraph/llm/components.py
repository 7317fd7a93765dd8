"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.operators.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; a component is named by its least node.

    ``links`` holds pairs (a, b).  Each turn hangs every node's larger neighbours
    on its least neighbour, then its smaller ones, until all edges point to the
    least node of their component; that takes a number of turns logarithmic in
    the longest path.  Every turn is stored in the shared folder.
    """
    edges = materialize(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(hung.unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            least = edges.select(F.col("v").alias("u")).distinct()
            return edges.unionByName(least.select("u", F.col("u").alias("v"))).toDF("node", "component")
        state = now
