"""Connected components of a link table, as Spark joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.sources.staging import stage


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    links from a node to itself do not matter.  Returns ``node`` and ``root``
    for every node that has a smaller one in its component; a root itself and
    nodes without links have no row.

    Each pass hangs the neighbours of a node on its smallest neighbour, first
    the larger ones and then the smaller ones, until nothing moves.  Passes
    are written to the shared folder, so lineage stays short.  Only minima
    and one-to-many joins are used: no task gathers a component.
    """
    a, b = links.columns[:2]
    table = stage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .where("node <> root").distinct(), "links")
    before = _signature(table)
    while before[0]:
        both = table.unionAll(table.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(low, "node").where("root > node")
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        large = stage(large, "links")
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (large.join(low, "node").where("root <> low")
                 .select(F.col("root").alias("node"), F.col("low").alias("root"))
                 .unionAll(low.select("node", F.col("low").alias("root"))).distinct())
        table = stage(small, "links")
        after = _signature(table)
        if after == before:
            break
        before = after
    return table
