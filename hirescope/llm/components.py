"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """One row (node, label) per node of `links` (a, b); nodes reachable from each other share the smallest node.

    Every turn a node takes the smallest label of its neighbours and then that label's own label, so distances
    halve. Only grouped minima and joins are used: no task holds a component.
    """
    both = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("at")).agg(F.min("label").alias("near")))
        step = staged(labels.join(near, F.col("node") == F.col("at"))
                      .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")), "labels")
        jump = step.select(F.col("node").alias("via"), F.col("label").alias("further"))
        labels = staged(step.join(jump, F.col("label") == F.col("via"))
                        .select("node", F.least("label", "further").alias("label"), "old"), "labels")
        if labels.filter("label <> old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
