"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinescope.session import work_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and go on from the written copy."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours onto the smallest node of each neighbourhood.

    The large star moves every larger neighbour of a node, the small star the smaller neighbours and the node itself.
    The minimum is a combinable aggregate and the join splits skewed keys, so a node with very many neighbours does
    not end in one task.
    """
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else \
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = both.join(least, "a")
    if large:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b) of whole numbers; a component is named by its smallest node.

    Alternates large and small stars until nothing moves, which takes a number of steps that grows with the logarithm
    of the component size.  Edges with a null end and loops are ignored, so a node without neighbours is not returned.
    """
    edges = checkpointed(edges.select("a", "b").where("a <> b").distinct())
    seen = None
    while True:
        edges = checkpointed(_star(_star(edges, True), False))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        seen = state
