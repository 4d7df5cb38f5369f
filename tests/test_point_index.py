"""Points found in areas by an index, against a test of every point with every area."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from wayfarer.operators import point_index as pi
from wayfarer.operators.partitioning import spread
from wayfarer.plans import enrichment, osm

# areas made up for the test: a hole, a notch, two parts, a line, a point, broken and empty texts
AREAS = [
    "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))",
    "POLYGON ((0 0, 3 0, 3 3, 1.5 1, 0 3, 0 0))",
    "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((2 2, 3 2, 3 3, 2 2)))",
    "LINESTRING (0 0, 3 3)",
    "POINT (2 2)",
    "POLYGON ((0 0, 1",
    "POLYGON EMPTY",
    None,
]


def _events_and_pois(spark):
    square = "POLYGON ((10 47, 10.01 47, 10.01 47.01, 10 47.01, 10 47))"
    rows = [(u, "2018-01-01", "2018-01-01 08:00:00", 10.005, 47.005, square) for u in (1, 1, 2, None)]
    events = spark.createDataFrame(rows, "ide long, periods string, event_time string, x_long double, y_lat double, area string")
    events = events.withColumns({"periods": F.to_date("periods"), "event_time": F.to_timestamp("event_time")})
    pois = [(7, 10.004, 47.005), (3, 10.006, 47.005), (9, 10.02, 47.0), (4, None, None)]
    pois = spark.createDataFrame(pois, "id long, x_long_wgs84 double, y_lat_wgs84 double")
    return events, pois.withColumns({c: F.lit("a") for c in enrichment.osm.POI_ATTRIBUTES})


def test_no_poi_attributes_are_shuffled_back_to_trajectories(spark):
    events, pois = _events_and_pois(spark)
    nested = events.groupBy("ide", "periods").agg(F.collect_list(F.struct("event_time", "x_long", "y_lat", "area")).alias("events"))
    enriched = enrichment.enrich_trajectories_merged(nested.repartition(3), pois)
    plan = enriched._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_list" in plan and "cuisine" not in plan.split("MapGroupsInArrow", 1)[1]
    # the trajectories are shuffled to bring each user-day together, and nothing after that
    above = enriched._jdf.queryExecution().executedPlan().toString().split("collect_list", 1)[0]
    assert "MapGroupsInArrow" in above and "Exchange" not in above and "Join" not in above


def test_rows_of_one_row_group_are_dealt_to_all_cores(spark, tmp_path):
    table = pa.table({"n": np.arange(100_000), "text": [str(n) * 20 for n in range(100_000)]})
    pq.write_table(table, tmp_path / "one.parquet", row_group_size=len(table), compression="none")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        rows = spark.read.parquet(str(tmp_path / "one.parquet"))
        assert rows.rdd.getNumPartitions() > 8
        sizes = [r["count"] for r in spread(rows).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(sizes) >= 8 and max(sizes) < len(table) / 4
