"""Connected components of a large set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.llm.workspace import stored


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every linked node; a component is named by its smallest node.

    Each round points every node at the smallest node it knows of, first from its larger neighbours,
    then from its smaller ones, until nothing changes.  Long chains halve with every round.  Rounds
    are written out, so lineage stays short and a lost executor repeats one round at most.
    """
    edges = stored(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
        .distinct(),
        "links",
    )
    while True:
        both = edges.union(edges.select("to", "node")).toDF("node", "to")
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = large.where("node > to").distinct()
        lowest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        contracted = stored(small.where("node > to").distinct(), "links")
        changed = contracted.join(edges, ["node", "to"], "left_anti").union(edges.join(contracted, ["node", "to"], "left_anti"))
        edges = contracted
        if changed.isEmpty():
            break
    roots = edges.select(F.col("to").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select("node", F.col("to").alias("component")).union(roots)
