"""Connected components of a graph given as a table of links.

The links are rewritten until every component is a star around its smallest
node.  One round has two steps: every node hands its larger neighbours to its
smallest neighbour, then its smaller neighbours and itself.  Both steps keep
components whole and shorten every path, so the number of rounds grows with
the logarithm of a component's size, whatever the order of its names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import shared_dir


def _smallest_neighbour(directed: DataFrame) -> DataFrame:
    """``(u, v, low)`` where ``low`` is the smallest node among u and its neighbours v."""
    low = directed.groupBy("u").agg(F.min("v").alias("low"))
    return directed.join(low, "u").withColumn("low", F.least("u", "low"))


def _hand_over_larger(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with u > v: each node's larger neighbours move to its smallest one."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = _smallest_neighbour(both)
    return near.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _hand_over_smaller(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with u > v: each node and its smaller neighbours move to its smallest one."""
    near = _smallest_neighbour(links)
    moved = near.where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = near.select("u", F.col("low").alias("v"))
    return moved.unionByName(own).distinct()


def star_links(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link, without the smallest node of each component.

    ``links`` has the columns ``a`` and ``b``; their direction, repeats, links
    of a node to itself and links with a null end do not matter.  Every round
    is checkpointed to the shared folder, so a lost executor costs one round.
    """
    shared_dir(links.sparkSession)
    current = (
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    digest = (F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")))
    before = current.agg(*digest).first()
    while before[0]:
        current = _hand_over_smaller(_hand_over_larger(current)).checkpoint()
        after = current.agg(*digest).first()
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("component"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every row of ``nodes``; component is the smallest node reachable."""
    stars = star_links(links)
    return nodes.join(stars, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
