"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.sources.snapshots import warehouse


def checkpointed(df: DataFrame) -> DataFrame:
    """df, written to the shared checkpoint folder and cut from its lineage."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{warehouse(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def _star(edges: DataFrame, small: bool) -> DataFrame:
    """Link each node's neighbours to its least one: the smaller neighbours and
    the node itself (small), or the larger ones."""
    if small:
        near = edges
    else:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
    linked = near.join(least, "a")
    if small:
        moved = linked.select(F.col("b").alias("a"), F.col("hub").alias("b")).unionByName(
            least.select("a", F.col("hub").alias("b"))
        )
    else:
        moved = linked.filter("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for the nodes of edges (a, b), where component is
    the least node reachable. Each contraction keeps the components and ends
    when every node hangs on its component's least one. Nodes without an edge to
    another node are not listed."""
    now = checkpointed(
        edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    seen = None
    while True:
        now = checkpointed(_star(_star(now, small=False), small=True))
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == seen:
            break
        seen = sums
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
