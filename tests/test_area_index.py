"""Areas that points lie in, against the exact test of each pair."""

import datetime as dt
import random

import numpy as np
import pyarrow as pa
import pytest
from wayfarer.functions import geometry as geo
from wayfarer.operators import spatial_join as sj

SHAPES = [
    "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
    "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((1 0, 3 0, 3 1, 1 1, 1 0)))",
    "POLYGON ((0 0, 2 4, 4 0, 2 1, 0 0))",
    "LINESTRING (0 0, 2 2, 4 2)",
    "POINT (2 2)",
    "POLYGON ((-170 -80, 170 -80, 170 80, -170 80, -170 -80))",
]


def _layer(spark, shapes):
    return spark.createDataFrame(list(enumerate(shapes)), "zone_id long, wkt string").select("zone_id", geo.wkt_geometry("wkt").alias("geom"))


def test_zones_in_an_index_give_the_rows_of_the_join_by_cell(spark):
    points = spark.createDataFrame([(i, i % 9 / 2, i // 9 / 2) for i in range(81)] + [(81, None, 1.0)], "place int, x double, y double")
    for predicate in ("covers", "contains"):
        rows = [
            sorted(map(tuple, sj.join_points(_layer(spark, SHAPES), "geom", points, "x", "y", predicate, levels=sj.LEVELS, max_vertices=n).select("zone_id", "place", "x", "y").collect()))
            for n in (0, 1000)
        ]
        assert rows[0] == rows[1] and rows[0]
