"""The stored enrichment of all events, kept up to date with new map snapshots.

The table is a folder of two parts, and neither is ever rewritten:

* ``matches/since=<dt>`` - events with the ids of POIs in their area, stored with the
  snapshot since which these POIs have been as they are there;
* ``pois/dt=<dt>`` - a snapshot's POIs, each with its ``since``.

An event has very many POIs in a dense town, so neither its area nor their attributes
are stored for each pair; the rows of the enrichment are put together when it is read.
At a snapshot it has the pairs whose POI is listed there with the same ``since``. A refresh therefore matches the events with new and changed POIs only;
the rows of all others stay where they are. The list of POIs is written last and
makes the new state valid, so a refresh that failed half way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import spatial_join as sj
from ..sources import sinks
from . import enrichment, osm

POI_COLUMNS = ["id", "x_long_wgs84", "y_lat_wgs84", *osm.POI_ATTRIBUTES]


def stored_snapshots(spark: SparkSession, table_path: str) -> list[str]:
    """The snapshots that the table has been brought to, in order."""
    return sinks.finished_parts(spark, f"{table_path}/pois", "dt")


def _listed(spark: SparkSession, table_path: str, dt: str) -> DataFrame:
    return spark.read.parquet(f"{table_path}/pois/dt={dt}")


def _matches(spark: SparkSession, table_path: str) -> DataFrame:
    """All pairs stored so far, those of outdated POIs included: the event columns, ``since`` and ``osm_id``."""
    schema = spark.read.parquet(f"{table_path}/columns").schema
    stored = spark.read.schema(schema).parquet(f"{table_path}/matches")
    return stored.select(*enrichment.EVENT_COLUMNS, "since", F.explode("poi_ids").alias("osm_id"))


def refresh_enrichment(spark: SparkSession, events: DataFrame, pois: DataFrame, table_path: str, dt) -> bool:
    """Brings the table to ``pois``, the POIs of snapshot ``dt``; false if it was there already.

    The first call stores the whole enrichment. ``events`` are the same in every
    call. A snapshot before the last one stored is an error.
    """
    dt, states = str(dt), stored_snapshots(spark, table_path)
    if dt in states:
        return False
    if states and dt < states[-1]:
        raise ValueError(f"the table is at {states[-1]} already, after {dt}")
    pois = pois.select(*POI_COLUMNS)
    since = F.lit(dt)
    if states:
        before = _listed(spark, table_path, states[-1]).withColumnsRenamed({c: f"old_{c}" for c in [*POI_COLUMNS, "since"]})
        pois = pois.join(before, F.col("id") == F.col("old_id"), "left")
        same = F.col("old_id").isNotNull()
        for c in POI_COLUMNS[1:]:
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        since = F.when(same, F.col("old_since")).otherwise(since)
    listed = sinks.cut_lineage(spark, pois.select(*POI_COLUMNS, since.alias("since")), "refresh-enrichment")
    found = enrichment.events_with_poi_ids(events, listed.where(F.col("since") == dt).drop("since")).where(F.size("poi_ids") > 0)
    if not states:
        found.withColumn("since", F.lit(dt)).limit(0).write.mode("overwrite").parquet(f"{table_path}/columns")
    # gzip takes longer over the many ids than finding them
    sinks.write_table(found, f"{table_path}/matches/since={dt}", compression="zstd")
    listed.write.mode("overwrite").parquet(f"{table_path}/pois/dt={dt}")
    return True


def stored_enrichment(spark: SparkSession, table_path: str, dt=None) -> DataFrame:
    """The enriched events at snapshot ``dt``, by default the last one stored."""
    dt = str(dt or stored_snapshots(spark, table_path)[-1])
    valid, _ = sj.broadcast_if_small(enrichment.prefixed_pois(_listed(spark, table_path, dt)))
    place = [F.col(c).cast("double").alias(c) for c in ("osm_x_long_wgs84", "osm_y_lat_wgs84")]
    return _matches(spark, table_path).join(valid, ["osm_id", "since"]).select(*enrichment.EVENT_COLUMNS, "osm_id", *place, *osm.POI_ATTRIBUTES)


def changed_pois(spark: SparkSession, table_path: str, old_dt, new_dt) -> DataFrame:
    """POIs whose rows in the table differ between two stored snapshots: osm_id, change, rows_before, rows_after.

    ``change`` is ``added`` or ``removed`` where one state has no row of the POI,
    and else ``updated``.
    """
    side = lambda dt, name: _listed(spark, table_path, str(dt)).select(F.col("id").alias("osm_id"), F.col("since").alias(name))
    both = side(old_dt, "old").join(side(new_dt, "new"), "osm_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    state = lambda name, is_new: F.struct(F.col(name).alias("since"), F.lit(is_new).alias("is_new"))
    states = F.array(state("old", False), state("new", True))
    moved, _ = sj.broadcast_if_small(both.select("osm_id", F.inline(states)).where("since is not null"))
    rows = _matches(spark, table_path).select("osm_id", "since").join(moved, ["osm_id", "since"])
    counts = rows.groupBy("osm_id").agg(F.count_if(~F.col("is_new")).alias("rows_before"), F.count_if("is_new").alias("rows_after"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("updated")
    return counts.select("osm_id", change.alias("change"), "rows_before", "rows_after")
