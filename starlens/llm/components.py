"""Connected components of a distributed graph, by minimum labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a`` and ``b``, no nulls).

    Each step gives a node the least label among its neighbours and then the
    label of that label, so the steps grow with the logarithm of a component's
    width.  Labels are combined before each shuffle and joined as stored tables,
    so no task needs all neighbours of a node.

    Returns node and component, the least node that can be reached.
    """
    both = stored(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label"))
    while True:
        labels = stored(labels.select("node", "label"), "labels")
        heard = both.join(labels, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "label")
        least = stored(
            labels.withColumn("old", F.col("label"))
            .unionByName(heard, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("old").alias("old")),
            "labels",
        )
        if least.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
        ahead = least.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        labels = least.join(ahead, F.col("label") == F.col("_node")).select("node", F.col("_label").alias("label"))
