"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows in a partition of the checkpointed tables, so that few links make few files.
PARTITION_ROWS = 200_000


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for each node that `links` (a, b) names, as node and component.

    Each round gives a node the smallest label among its neighbours and then
    follows labels one step further, so long chains shrink fast. Each round's
    labels are checkpointed; only their number of changes reaches the driver.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    n_partitions = 1 + both.count() // PARTITION_ROWS
    both = both.coalesce(n_partitions)
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
    labels = labels.select("node", F.least("node", "b").alias("component")).coalesce(n_partitions).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        best = labels.join(near, labels["node"] == near["a"]).select(
            "node", "component", F.least("component", "near").alias("best")
        )
        further = labels.select(F.col("node").alias("best"), F.col("component").alias("further"))
        moved = best.join(further, "best").select(
            "node", F.least("best", "further").alias("component"), (F.least("best", "further") < F.col("component")).alias("moved")
        ).coalesce(n_partitions).checkpoint()
        labels = moved.select("node", "component")
        if not moved.where("moved").limit(1).count():
            return labels
