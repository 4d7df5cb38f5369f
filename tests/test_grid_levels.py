"""Spatial joins of shapes that differ greatly in size, against comparing every pair."""

import random

from pyspark.sql import functions as F

from wayfarer.functions import geometry as geo
from wayfarer.operators import spatial_join as sj


def _boxes(n: int, seed: int) -> list[tuple[int, float, float, float, float]]:
    rng = random.Random(seed)
    out = [(0, -170.0, -80.0, 170.0, 80.0)]
    for i in range(1, n):
        width = rng.choice([0.003, 0.05, 0.08, 0.7, 6.0, 45.0])
        x, y = rng.uniform(10, 12), rng.uniform(46, 48)
        out.append((i, x, y, x + width, y + width / 2))
    return out


def _shapes(spark, boxes, name: str):
    text = lambda a, b, c, d: f"POLYGON (({a} {b}, {c} {b}, {c} {d}, {a} {d}, {a} {b}))"
    rows = [(i, text(a, b, c, d)) for i, a, b, c, d in boxes]
    return spark.createDataFrame(rows, f"{name}_id int, wkt string").select(f"{name}_id", geo.wkt_geometry("wkt").alias(f"{name}_geom"))


def test_shapes_of_all_sizes_meet_once(spark):
    left, right = _boxes(60, 1), _boxes(50, 2)
    pairs = sj.join_geometries(_shapes(spark, left, "a"), "a_geom", _shapes(spark, right, "b"), "b_geom")
    want = [(i, j) for i, a, b, c, d in left for j, e, f, g, h in right if a <= g and e <= c and b <= h and f <= d]
    assert sorted((r.a_id, r.b_id) for r in pairs.select("a_id", "b_id").collect()) == sorted(want)


def test_points_find_shapes_of_all_sizes_once(spark):
    rng = random.Random(3)
    places = [(i, rng.uniform(9.9, 13), rng.uniform(45.9, 49)) for i in range(300)] + [(300, -120.5, -33.0), (301, None, 1.0)]
    boxes = _boxes(60, 4)
    points = spark.createDataFrame(places, "place int, x double, y double")
    pairs = sj.join_points(_shapes(spark, boxes, "a"), "a_geom", points, "x", "y", levels=sj.LEVELS)
    want = [(i, p) for i, a, b, c, d in boxes for p, x, y in places if x is not None and a <= x <= c and b <= y <= d]
    assert sorted((r.a_id, r.place) for r in pairs.select("a_id", "place").collect()) == sorted(want)


def test_a_continent_takes_few_cells(spark):
    g = F.col("a_geom")
    level = sj.box_level(g, sj.DEFAULT_CELL, sj.LEVELS)
    cells = F.size(sj.box_cells(g, sj.level_cell(level, sj.DEFAULT_CELL, sj.LEVELS)))
    assert _shapes(spark, _boxes(60, 5), "a").agg(F.max(cells)).first()[0] <= 81


def test_points_of_one_row_group_are_tested_by_all_cores(spark, tmp_path):
    spark.range(20_000).selectExpr("id", "0.5D + id % 7 x", "0.5D y").coalesce(1).write.parquet(str(tmp_path / "points"))
    square = spark.sql("select 'POLYGON ((0 0, 1 0, 1 1, 0 1, 0 0))' wkt").select(geo.wkt_geometry("wkt").alias("geom"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    spark.conf.set("spark.sql.files.openCostInBytes", "1k")
    try:
        points = spark.read.parquet(str(tmp_path / "points"))
        found = sj.join_points(F.broadcast(square), "geom", points, "x", "y", broadcast_points=False, cell=1.0)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sum(sizes) == 2858 and max(sizes) < 1000
