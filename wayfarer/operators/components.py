"""Connected components of a link table by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): ``node`` and ``component``, the smallest node it is connected to.

    Every round hangs each tree's root below the smallest tree next to it and
    then halves all paths to the roots, so that rounds grow with the logarithm
    of the longest chain. It ends when no link joins two trees.
    """
    spark = links.sparkSession
    edges = cut_lineage(spark, links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct(), "component-links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    parents = cut_lineage(spark, nodes.withColumn("component", F.col("node")), "component-labels")
    while True:
        # what each end of a link now belongs to; links inside one tree are done with
        edges = (
            edges.join(parents.withColumnsRenamed({"node": "a", "component": "root_a"}), "a")
            .join(parents.withColumnsRenamed({"node": "b", "component": "root_b"}), "b")
            .where("root_a <> root_b")
            .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b"))
            .distinct()
        )
        edges = cut_lineage(spark, edges, "component-links")
        if edges.isEmpty():
            return parents
        hooks = edges.groupBy(F.col("b").alias("root")).agg(F.min("a").alias("above"))
        hooks = cut_lineage(spark, hooks, "component-hooks")
        while True:
            higher = hooks.select(F.col("root").alias("above"), F.col("above").alias("top"))
            jumped = hooks.join(higher, "above", "left").select("root", F.coalesce("top", "above").alias("above"), F.col("top").isNotNull().alias("moved"))
            jumped = cut_lineage(spark, jumped, "component-hooks")
            hooks = jumped.drop("moved")
            if jumped.where("moved").isEmpty():
                break
        parents = cut_lineage(
            spark,
            parents.join(hooks.withColumnRenamed("root", "component"), "component", "left").select("node", F.coalesce("above", "component").alias("component")),
            "component-labels",
        )
