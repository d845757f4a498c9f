"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilo.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    ``component`` is the smallest node that can be reached. Each round passes
    the smallest known label to all neighbours and then follows labels of
    labels, so the number of rounds grows with the logarithm of a chain. Rounds
    are written to the shared folder; no label passes through the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("seen"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "seen").alias("via"))
        further = labels.select(F.col("node").alias("via"), F.col("component").alias("next"))
        after = stored(lower.join(further, "via").select("node", "was", F.least("via", "next").alias("component")), "labels")
        if after.where(F.col("component") < F.col("was")).isEmpty():
            return after.select("node", "component")
        labels = after.select("node", "component")
