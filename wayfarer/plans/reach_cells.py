"""A stored table from map cells to the POIs in reach, so that events are enriched without a spatial join."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geodesy import WGS84_B, geodesic_distance

CELLS_A_DEGREE = 128
METRES = 1000.0


def _wrapped(x: Column) -> Column:
    """A longitude between -180 and 180, others as they are."""
    return F.when(x.between(-180, 180) & (x != 180), x).otherwise(F.pmod(x + 180, F.lit(360.0)) - 180)


def _cell(v: Column) -> Column:
    return F.floor(v * CELLS_A_DEGREE).cast("int")


def cells_in_reach(pois: DataFrame, metres: float = METRES) -> DataFrame:
    """One row per cell whose centre has a POI within ``metres``: ``poi_ids`` and the nearest one.

    Built from the POIs alone, in both directions across longitude 180. POIs with
    null or impossible coordinates take no part.
    """
    placed = pois.where("x_long_wgs84 between -180 and 180 and y_lat_wgs84 between -90 and 90")
    placed = placed.select("id", F.col("x_long_wgs84").alias("x"), F.col("y_lat_wgs84").alias("y"))
    # bounds a little wider than needed: degrees of latitude are shortest at the equator, of longitude towards the poles
    high = math.degrees(metres / WGS84_B) * 1.02
    rows = F.sequence(F.greatest(_cell(F.col("y") - high), F.lit(-90 * CELLS_A_DEGREE)), F.least(_cell(F.col("y") + high), F.lit(90 * CELLS_A_DEGREE - 1)))
    centre = lambda c: (F.col(c) + 0.5) / CELLS_A_DEGREE
    placed = placed.withColumn("cell_y", F.explode(rows))
    top = F.greatest(F.abs("y"), F.abs(centre("cell_y")))
    ratio = math.sin(math.radians(high)) / F.cos(F.radians(top))
    wide = F.when(ratio < 1, F.degrees(F.asin(F.least(ratio, F.lit(1.0))))).otherwise(180)
    last = 180 * CELLS_A_DEGREE
    columns = F.when(wide < 180, F.sequence(_cell(F.col("x") - wide), _cell(F.col("x") + wide))).otherwise(F.sequence(F.lit(-last), F.lit(last - 1)))
    near = placed.withColumn("cell_x", F.explode(columns)).withColumn("cell_x", (F.pmod(F.col("cell_x") + last, F.lit(2 * last)) - last).cast("int"))
    near = near.withColumn("metres", geodesic_distance(centre("cell_x"), centre("cell_y"), "x", "y")).where(F.col("metres") <= metres)
    return near.groupBy("cell_x", "cell_y").agg(
        F.sort_array(F.collect_set("id")).alias("poi_ids"), F.min(F.struct("metres", "id")).alias("nearest")
    ).select("cell_x", "cell_y", "poi_ids", F.col("nearest.id").alias("nearest_id"), F.col("nearest.metres").alias("nearest_m"))


def enrich_from_cells(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """All events with the ``poi_ids`` of their cell, empty where no POI is in reach."""
    placed = events.withColumn("cell_x", _cell(_wrapped(F.col("x_long")))).withColumn("cell_y", _cell(F.col("y_lat")))
    found = placed.join(lookup.select("cell_x", "cell_y", "poi_ids"), ["cell_x", "cell_y"], "left").drop("cell_x", "cell_y")
    return found.withColumn("poi_ids", F.coalesce("poi_ids", F.array().cast("array<bigint>")))


def run_cell_lookup(spark: SparkSession, pois: DataFrame, events: DataFrame, lookup_path: str, events_path: str) -> None:
    """Command: store the lookup table, then enrich all events from it alone and write them."""
    cells_in_reach(pois).write.parquet(lookup_path)
    enrich_from_cells(events, spark.read.parquet(lookup_path)).write.parquet(events_path)
