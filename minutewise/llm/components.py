"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from minutewise.session import fresh_path, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), where component is its smallest node.

    Labels spread to neighbours and then jump to their own label's label, so the number of passes
    grows with the logarithm of the longest path. Each pass is written to the shared folder.
    """
    spark = links.sparkSession
    both = write_table(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(),
                       fresh_path(spark, "links"))
    labels = write_table(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")),
                         fresh_path(spark, "labels"))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        spread = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("jumped"))
        moved = write_table(spread.join(jump, "next", "left").select(
            "node", "old", F.least("next", F.coalesce("jumped", "next")).alias("component")), fresh_path(spark, "labels"))
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
