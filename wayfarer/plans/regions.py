"""Cutting the raw map dumps down to a region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import geometry as geo
from ..sources import sinks
from .zones import literal_geometry

DEFAULT_REGION = "POLYGON ((13 47.2, 13.6 47.2, 13.6 47.6, 13 47.6, 13 47.2))"


def region_elements(nodes: DataFrame, ways: DataFrame, relations: DataFrame, region_wkt: str = DEFAULT_REGION) -> DataFrame:
    """The map elements that a region needs: element_type, id and reason, one row each.

    Nodes in the region or on its boundary are ``inside``. A way ``refers`` to such
    a node, and a relation to a node inside, a kept way or a kept relation, to any
    depth. All other nodes of kept ways ``complete`` them, wherever they lie,
    so that no way is cut off. References to elements outside the dumps count
    for nothing.
    """
    spark = nodes.sparkSession
    region, x, y = literal_geometry(region_wkt), F.col("longitude"), F.col("latitude")
    # the box is compared first, in the scan
    near = nodes.filter(x.between(region["xmin"], region["xmax"]) & y.between(region["ymin"], region["ymax"]))
    inside = sinks.cut_lineage(spark, near.filter(geo.covers_point(region, x, y)).select("id").distinct(), "region-nodes")

    refs = ways.select(F.col("id").alias("way_id"), F.explode("nodes.nodeId").alias("id"))
    kept_ways = sinks.cut_lineage(spark, refs.join(inside, "id", "left_semi").select(F.col("way_id").alias("id")).distinct(), "region-ways")
    needed = refs.join(kept_ways.withColumnRenamed("id", "way_id"), "way_id", "left_semi").select("id").distinct()
    completing = nodes.select("id").join(needed, "id", "left_semi").distinct().join(inside, "id", "left_anti")

    members = relations.select("id", F.explode("members").alias("m")).select("id", F.col("m.type").cast("string").alias("type"), F.col("m.id").alias("member_id"))
    members = sinks.cut_lineage(spark, members, "region-members")
    of = lambda kind, found: members.filter(F.col("type") == kind).join(found.select(F.col("id").alias("member_id")), "member_id", "left_semi").select("id")
    newest = sinks.cut_lineage(spark, of("node", inside).unionByName(of("way", kept_ways)).distinct(), "region-relations")
    kept_relations = newest
    while newest.limit(1).count():
        # one level further out each time; relations already kept end cycles
        newest = sinks.cut_lineage(spark, of("relation", newest).distinct().join(kept_relations, "id", "left_anti"), "region-relations")
        kept_relations = kept_relations.unionByName(newest)

    rows = lambda found, kind, reason: found.select(F.lit(kind).alias("element_type"), "id", F.lit(reason).alias("reason"))
    return (
        rows(inside, "node", "inside").unionByName(rows(completing, "node", "completes"))
        .unionByName(rows(kept_ways, "way", "refers")).unionByName(rows(kept_relations, "relation", "refers"))
    )


def run_extract_region(spark: SparkSession, dumps: dict[str, str], output_path: str, region_wkt: str = DEFAULT_REGION) -> DataFrame:
    """Command: write the region's part of each dump, with all columns and repeated rows, and list its elements.

    ``dumps`` gives the paths of the ``node``, ``way`` and ``relation`` dumps;
    the parts are folders of the same names under ``output_path``.
    """
    raw = {kind: spark.read.parquet(dumps[kind]) for kind in ("node", "way", "relation")}
    elements = f"{output_path}/elements"
    sinks.write_table(region_elements(raw["node"], raw["way"], raw["relation"], region_wkt), elements)
    kept = spark.read.parquet(elements)
    for kind, dump in raw.items():
        ids = kept.filter(F.col("element_type") == kind).select("id")
        dump.join(ids, "id", "left_semi").select(dump.columns).write.option("compression", "gzip").parquet(f"{output_path}/{kind}")
    return kept
