"""Connected components of a table of links, without collecting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.shared import stored


def toward_smallest(links: DataFrame) -> DataFrame:
    """Tie the larger neighbours of every node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))


def through_smaller(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a")
    return joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b")))


def settled(links: DataFrame) -> bool:
    """Whether every node hangs on one smaller node that hangs on none, as in finished components."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(
        links.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs > 1 or hangs = 1 and holds = 1").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id`` and the smallest id that it is linked with, for every id in the pairs (``a``, ``b``).

    Alternates two steps that shorten all paths until every node hangs on the smallest of its
    component. The number of rounds grows with the logarithm of the component sizes. Each round is
    stored, so a lost executor repeats one round at most. Links that are settled take no round.
    """
    links = links.toDF("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.distinct(), "links")
    while not settled(links):
        links = stored(through_smaller(toward_smallest(links)).distinct(), "links")
    smallest = links.select("b", F.col("b").alias("component_id")).distinct()
    return links.union(smallest).toDF("doc_id", "component_id")
