"""Connected components of a link table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelpulse.llm.batches import stored


def _hang_on_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's larger (or else smaller) neighbours, and itself, on the least node around it."""
    around = links
    if both_ways:
        around = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    else:
        moved = (moved.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.select("node", F.col("least").alias("root"))))
    return moved.distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The least node that each linked node reaches, as ``node`` and ``root``.

    Nodes without a link to another node, and roots themselves, have no row. Every round
    contracts all stars at once, so long chains take a number of rounds near the logarithm of
    their length. Only two sums per round reach the driver.
    """
    current = stored(links.where(F.col(left) != F.col(right))
                     .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("root")).distinct())
    state = None
    while True:
        digest = current.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if digest == state or not digest[0]:
            return current
        state = digest
        current = stored(_hang_on_least(_hang_on_least(current, both_ways=True), both_ways=False))
