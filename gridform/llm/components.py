"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridform.llm.tables import stored


def connected(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (``a``, ``b``): rows of ``node`` and ``root``.

    Each round moves every node to the smallest node next to it and keeps the links that still lead
    from one to another. Nodes should be hashes: in random order a round merges a fixed share of them, also in
    long chains. Links may repeat, point either way, or from a node to itself."""
    edges = stored(links.select("a", "b").distinct(), "links")
    steps = []
    while not steps or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "moves")
        steps.append(step)
        for end in ("a", "b"):
            moved = step.select(F.col("node").alias(end), F.col("root").alias("_to"))
            edges = edges.join(moved, end).drop(end).withColumnRenamed("_to", end)
        edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
    out = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("_to"))
        out = out.join(later, "root", "left").select("node", F.coalesce("_to", "root").alias("root"))
    return out
