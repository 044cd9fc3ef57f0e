"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceflow.llm.rows import written


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``; the component is its smallest node.

    Each round lets every node point to its smallest neighbour or itself and then replaces the links' ends by
    what they point to, so the link table shrinks until it is empty. All tables stay distributed, and a node with
    very many links is only ever the key of a partial aggregation or of a join that Spark can split.
    """
    links = written(ordered(links), "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = written(
            both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")),
            "parents",
        )
        if found is None:
            found = parents.withColumnRenamed("parent", "component")
        else:
            above = parents.withColumnRenamed("node", "component")
            found = written(
                found.join(above, "component", "left").select("node", F.coalesce("parent", "component").alias("component")), "members"
            )
        for end in ("a", "b"):
            links = links.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
            links = written(ordered(links) if end == "b" else links, "links")
    return found if found is not None else links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without links of a node to itself."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
