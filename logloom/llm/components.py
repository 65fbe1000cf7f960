"""Connected components of a link graph, by random contraction.

In each round every node joins the smallest node among itself and its
neighbours, and the links are rewritten to the nodes that remain.  Node names are
scrambled by a bijective hash between rounds, so a chain of nodes shrinks by a
constant factor whatever its ids, and the number of rounds grows with the
logarithm of the largest component.  Every step is a partial aggregate or an
equi-join; nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.sinks import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links(a bigint, b bigint)`` with their component.

    Links count in both directions; repeated links, links of a node to itself and
    links with a null end do no harm.  Returns ``node, component``: one row for each
    node that has a link to another node.  ``component`` is a name only (equal for
    nodes that reach each other); callers derive what they need, such as the
    smallest member.  An empty table gives an empty result.
    """
    links = links.where("a != b")
    ends = links.select("a", "b").union(links.select("b", "a"))
    current = ends.select(F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b"), F.col("a").alias("node"))
    current = stage(current.distinct(), "component_links")
    labels = current.select("node", F.col("a").alias("at")).distinct()
    current = current.select("a", "b")
    while not current.isEmpty():
        joins = stage(current.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "component_joins")
        to_b = joins.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        labels = (
            labels.join(joins, labels["at"] == joins["a"], "left")
            .select("node", F.xxhash64(F.coalesce("to", "at")).alias("at"))
        )
        current = stage(
            current.join(joins, "a").join(to_b, "b").where("to != to_b")
            .select(F.xxhash64("to").alias("a"), F.xxhash64("to_b").alias("b")).distinct(),
            "component_links",
        )
    return labels.select("node", F.col("at").alias("component"))
