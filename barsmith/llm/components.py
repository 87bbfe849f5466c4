"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``); a component is named by its least node.

    Each step takes the least label among a node's neighbours and then that label's own
    label, so labels travel twice as far with every step. Steps are written to the shared
    folder; the loop ends when no label changes. No links give an empty result.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node"))
                    .agg(F.least(F.first("a"), F.min("b")).alias("component")), "components")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("nearest"))
                .join(labels, "node").select("node", F.least("nearest", "component").alias("component"),
                                             F.col("component").alias("previous")))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        step = staged(near.join(onward, "component")
                      .select("node", F.least("component", "further").alias("component"), "previous"), "components")
        labels = step.select("node", "component")
        if step.where("component < previous").isEmpty():
            return labels
