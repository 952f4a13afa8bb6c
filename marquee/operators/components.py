"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.storage import saved


def _star(links: DataFrame, small: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest among them and the node.

    The large star moves a node's larger neighbours, the small star its
    smaller ones and the node itself.  The minimum is summed up in the reading
    tasks, and the join carries no state per node, so a node with very many
    neighbours is split over tasks.
    """
    if small:
        near = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        near = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionByName(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    moved = near.join(least, "node")
    if small:
        moved = moved.select("other", "least").unionByName(least.select(F.col("node").alias("other"), "least"))
    else:
        moved = moved.where(F.col("other") > F.col("node")).select("other", "least")
    return moved.where("other != least").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``node``, ``component``.

    ``links`` has the columns ``a`` and ``b``, in any direction; repeated links
    and links of a node with itself change nothing.  Nodes without links are
    not returned.  Every round is stored, and rounds end when nothing moves.
    """
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    links = saved(links.select("a", "b").where("a != b").distinct())
    before = None
    while True:
        now = links.agg(state.alias("state")).first()["state"]
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        links = saved(_star(_star(links, small=False), small=True))
