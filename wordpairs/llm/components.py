"""Connected components of links between numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id reachable over ``links`` (columns a and b, long).

    Ids without a link do not occur in the result. Each round hangs every id's smaller
    neighbours under the smallest of them, then lets each id skip to its parent's parent,
    so long chains shrink by half or more. Links are stored between rounds. The neighbours of
    an id stay rows of their own, so an id may have any number of them.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y")).distinct(),
        "component-links",
    )
    while True:
        below = stored(edges.groupBy("x").agg(F.min("y").alias("parent")), "component-parents")
        parents = below.select(F.col("x").alias("y"), F.col("parent").alias("above"))
        hung = below.select("x", F.col("parent").alias("y")).union(
            edges.join(below, "x").where("y <> parent").select(F.col("y").alias("x"), F.col("parent").alias("y"))
        )
        edges = stored(
            hung.join(parents, "y", "left")
            .select("x", F.coalesce("above", "y").alias("y"), F.col("above").isNotNull().alias("moved"))
            .groupBy("x", "y").agg(F.max("moved").alias("moved")),
            "component-links",
        )
        moved, rows, ids = edges.agg(
            F.coalesce(F.max("moved"), F.lit(False)), F.count("*"), F.count_distinct("x")
        ).first()
        if not moved and rows == ids:
            return edges.select(F.col("x").alias("id"), F.col("y").alias("component")).union(
                edges.select(F.col("y").alias("id"), F.col("y").alias("component")).distinct()
            )
        edges = edges.drop("moved")
