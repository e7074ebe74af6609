"""Connected components of a graph of any size, as iterated DataFrame joins.

Every round runs two steps over the links. In the first, each node tells its
larger neighbours the smallest node it knows; in the second, each node passes
that smallest node on to its smaller neighbours. Both keep every component
connected and pull its links towards its smallest node, until each component is
a star around it. The number of rounds grows with the logarithm of the longest
chain, and the loop ends only when a round changes nothing.

Links are written to the shared checkpoint folder after each round, so lineage
stays short. A node with very many links is pre-aggregated before the shuffle,
and in joins its links are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``, ``component`` (the smallest node of its component).

    Nodes may be of any type with an order. Links with a null end are ignored;
    a node linked only to itself is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi")).where(
        F.col(src).isNotNull() & F.col(dst).isNotNull()).distinct().checkpoint()
    links = given.where("lo <> hi")
    state = _state(links)
    while state[0]:
        links = _towards_smallest(links).checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    alone = given.where("lo = hi").select(F.col("lo").alias("node")).join(
        given.where("lo <> hi").select(F.explode(F.array("lo", "hi")).alias("node")), "node", "left_anti")
    centres = links.select(F.col("lo").alias("node")).distinct().unionByName(alone)
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        centres.select("node", F.col("node").alias("component")))


# Tasks that share the links of one node in a join.
SPREAD = 8


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: both steps over links of a smaller node ``lo`` and a larger one ``hi``."""
    smaller = links.groupBy("hi").agg(F.min("lo").alias("least"))
    raised = _with_least(links, "lo", "hi", smaller).select(F.coalesce("least", "lo").alias("lo"), "hi")
    least = raised.groupBy("hi").agg(F.min("lo").alias("least"))
    passed = _with_least(raised, "hi", "lo", least).where("lo <> least").select(
        F.col("least").alias("lo"), F.col("lo").alias("hi"))
    return passed.unionByName(least.select(F.col("least").alias("lo"), "hi")).distinct()


def _with_least(links: DataFrame, node: str, other: str, least: DataFrame) -> DataFrame:
    """``links`` with the ``least`` known to their ``node``, if any; a node's links are spread by their ``other`` end."""
    spread = least.select(F.col("hi").alias("_node"), "least", F.explode(F.array(*map(F.lit, range(SPREAD)))).alias("_part"))
    return links.join(spread, (F.col(node) == F.col("_node")) & (F.pmod(F.hash(other), F.lit(SPREAD)) == F.col("_part")), "left")


def _state(links: DataFrame) -> tuple:
    """Number of links and a checksum over them; equal states mean equal links."""
    return tuple(links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(lo, hi))"),
                           F.expr("bit_xor(xxhash64(hi, lo))")).first())


def component_table(labels: DataFrame) -> DataFrame:
    """Labels plus the size of each component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(F.col("node").alias("alias"),
                                                   F.col("component").alias("group_id"), "group_size")
