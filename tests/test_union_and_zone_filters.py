"""Stacking tables with differing columns, and zone filters and joins on hand-drawn shapes."""

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import geometry as geo
from wayfarer.operators import spatial_join as sj
from wayfarer.plans import zones


def test_filter_keeps_zones_that_a_path_passes(spark):
    rows = [(7, "POLYGON ((1 1, 3 1, 3 2, 1 2, 1 1))"), (8, "POINT (6 6)"), (9, "LINESTRING (0 3, 4 0)"), (10, None)]
    df = spark.createDataFrame(rows, "zone_id int, wkt string").withColumns({"layer": F.lit("area"), "name": F.lit("")})
    kept = zones.filter_by_predicate(df, "intersects", "LINESTRING (0 0, 5 2.4)")
    assert sorted(r.zone_id for r in kept.collect()) == [7, 9]


def test_join_pairs_points_with_the_shapes_around_them(spark):
    places = spark.createDataFrame([("well", 1.0, 1.0), ("gate", 4.0, 2.0), ("barn", 9.0, 9.0)], "place string, x double, y double")
    fields = spark.createDataFrame([("north", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))"), ("east", "POLYGON ((3 1, 6 1, 6 3, 3 3, 3 1))")], "field string, wkt string")
    pairs = sj.join_points(fields.withColumn("g", geo.wkt_geometry("wkt")), "g", places, "x", "y", "covers", cell=1.0)
    assert sorted((r.place, r.field) for r in pairs.collect()) == [("gate", "east"), ("gate", "north"), ("well", "north")]
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
