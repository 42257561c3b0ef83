"""Connected components of a link table, by label propagation with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.sources.sinks import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of `links` (a long, b long): the smallest node reachable.

    Each round takes the smallest label among a node's neighbours and then that label's own
    label, so long chains shorten by half or more per round. Labels are written to the shared
    folder after every round. A node with very many links is aggregated map-side.
    """
    both = materialize(
        links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct(), "component-links")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.min("b").alias("least"))
                         .select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(seen, "node") \
            .select("node", F.col("component").alias("old"),
                    F.least("component", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        new = materialize(
            nearer.join(jump, "mid").select("node", "old", F.least("mid", "far").alias("component")),
            "labels")
        labels = new.select("node", "component")
        if new.filter("old != component").isEmpty():
            return labels
