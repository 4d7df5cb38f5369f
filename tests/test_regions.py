"""Cutting map dumps down to a region, on a small hand-made map."""

from pyspark.sql import Row

from wayfarer.plans import regions

SQUARE = "POLYGON ((0 0, 10 0, 10 10, 0 10, 0 0), (4 4, 6 4, 6 6, 4 6, 4 4))"


def test_region_keeps_its_ways_complete(spark, tmp_path):
    nodes = [(1, 1.0, 1.0), (1, 1.0, 1.0), (2, 10.0, 5.0), (3, 20.0, 5.0), (4, None, None), (5, 5.0, 5.0), (6, 30.0, 1.0)]
    refs = lambda *ids: list(enumerate(ids))
    ways = [(1, refs(2, 3, 4, 99)), (2, refs(3, 6)), (3, None), (4, refs(5, 6))]
    member = lambda kind, i: (i, b"", kind)
    relations = [
        (1, [member(b"way", 1)]), (2, [member(b"relation", 1), member(b"relation", 3)]), (3, [member(b"relation", 2)]),
        (4, [member(b"way", 2), member(b"node", 3), member(b"relation", 4)]), (5, None), (6, [member(b"node", 1)]), (7, [member(b"way", 6)]),
    ]
    tables = {
        "node": (nodes, "id long, longitude double, latitude double"),
        "way": (ways, "id long, nodes array<struct<index:int,nodeId:long>>"),
        "relation": (relations, "id long, members array<struct<id:long,role:binary,type:binary>>"),
    }
    for kind, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{kind}")
    out = f"{tmp_path}/region"
    got = regions.run_extract_region(spark, {kind: f"{tmp_path}/{kind}" for kind in tables}, out, SQUARE)
    assert sorted(map(tuple, got.collect())) == [
        ("node", 1, "inside"), ("node", 2, "inside"), ("node", 3, "completes"), ("node", 4, "completes"),
        ("relation", 1, "refers"), ("relation", 2, "refers"), ("relation", 3, "refers"), ("relation", 6, "refers"), ("way", 1, "refers"),
    ]
    cut = spark.read.parquet(f"{out}/node")
    assert sorted(r.id for r in cut.collect()) == [1, 1, 2, 3, 4] and cut.columns == ["id", "longitude", "latitude"]
    assert spark.read.parquet(f"{out}/way").select("id").collect() == [Row(id=1)]
