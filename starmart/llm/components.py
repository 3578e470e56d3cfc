"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.workspace import stage


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its lowest node.

    ``links`` has columns a and b. Two kinds of rewiring alternate until
    nothing changes: every node's higher neighbours are tied to its lowest
    neighbour, then its lower ones are. Links never outnumber those given, and
    long chains shrink by a constant factor each time. Each step is written to
    the shared folder; the driver sees one checksum row per step. Links to null
    or from a node to itself are ignored.
    """
    current = stage(
        links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("apart"))
        .where("apart").select(F.col("high").alias("a"), "b").distinct(),
        "links",
    )
    before = _checksum(current)
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        higher = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = higher.groupBy("a").agg(F.min("b").alias("low"))
        lower = (
            higher.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(lowest.select("a", F.col("low").alias("b"))).distinct()
        )
        current = stage(lower, "links")
        after = _checksum(current)
        if after == before:
            break
        before = after
    return (
        current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        .unionAll(current.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
    )
