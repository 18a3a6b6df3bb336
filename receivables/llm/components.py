"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from receivables.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node and component, the smallest node reachable, for edges (a, b).

    Nodes can be of any type that sorts. The smallest node of a component and nodes
    without an edge to another one have no row. Null ends and loops are ignored.

    Large-star and small-star steps alternate: each links the neighbours of a node
    with the smallest one, until every component is a star. Each step's edges are
    written once, so a step is never repeated when an executor is lost and a node
    with very many edges can be split between tasks. Both sides of each join grow with
    the graph, so neither is broadcast.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "edges")
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before and now[0]:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")), "lowest")
        links = stored(both.where("v > u").join(lowest.hint("merge"), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "edges")
        lowest = stored(links.groupBy("u").agg(F.min("v").alias("low")), "lowest")
        links = stored(links.join(lowest.hint("merge"), "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .unionByName(lowest.withColumnRenamed("low", "v")).distinct(), "edges")
    return links.withColumnsRenamed({"u": "node", "v": "component"})
