"""Ready-made jobs over a folder of tables, one function per job.

Each function takes a session and a folder holding one ``<name>.parquet`` per
table (``flat_events``, ``trajectories``, ``node_snapshot``, ``zones``,
``osm_node``, ``osm_way``, ``osm_relation``, ``run_log``, ``stays``,
``care_regions``, ``diagnosis_blocks``) and returns the job's result as a
DataFrame. Jobs that must write (snapshots, layouts, logs) write under a fresh
folder below ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import partitions, reshape
from ..operators import trajectories as traj
from ..sources import sinks
from ..sources.tables import read_table, table_path
from . import benchmark, cohort, dissolve, enrichment, movement, network, osm, places, reach, reach_cells, recommend, refresh, regions, runs, visits, zones
from .dissolve import is_valid_geometry

DEFAULT_LOAD_DATE = _dt.date(2019, 3, 1)


def _pois(spark: SparkSession, base: str) -> DataFrame:
    return osm.pois_of_latest(spark, table_path(base, "node_snapshot"))


def _flat(spark, base):
    return read_table(spark, base, "flat_events")


def _loaded_zones(spark, base):
    return zones.load_zones(read_table(spark, base, "zones"))[0]


# ----------------------------------------------------------------- enrichment


def enrich_events_flat_job(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.enrich_events_flat(_flat(spark, base), _pois(spark, base))


def benchmark_enrichment_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "benchmark_enrichment")
    return benchmark.benchmark_enrichment(spark, read_table(spark, base, "trajectories"), _pois(spark, base), f"{out}/work", f"{out}/log")


def refresh_enrichment_job(spark: SparkSession, base: str) -> DataFrame:
    """The enrichment at the last snapshot but one, refreshed to the last one; returns the report of changed POIs."""
    table = sinks.scratch_dir(spark, "refresh_enrichment")
    dts = [r.dt for r in read_table(spark, base, "node_snapshot").where("dt is not null").select("dt").distinct().orderBy(F.desc("dt")).limit(2).collect()]
    for dt in reversed(dts):
        refresh.refresh_enrichment(spark, _flat(spark, base), osm.pois_of_latest(spark, table_path(base, "node_snapshot"), dt), table, dt)
    return refresh.changed_pois(spark, table, dts[-1], dts[0])


def enrich_trajectories_merged_job(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.enrich_trajectories_merged(read_table(spark, base, "trajectories"), _pois(spark, base))


def enrich_trajectories_local_job(spark: SparkSession, base: str) -> DataFrame:
    return enrichment.enrich_trajectories_local(spark, read_table(spark, base, "trajectories"), _pois(spark, base))


def flatten_enriched_trajectories_job(spark: SparkSession, base: str) -> DataFrame:
    return reshape.flatten_schema(enrich_trajectories_merged_job(spark, base))


def user_day_poi_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.user_day_poi_summary(read_table(spark, base, "trajectories"), _pois(spark, base))


def nearest_poi_per_event_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.nearest_poi_per_event(_flat(spark, base), _pois(spark, base))


def poi_visits_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.poi_visits_daily(_flat(spark, base), _pois(spark, base))


def top_pois_by_visitors_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.top_pois_by_visitors(_flat(spark, base), _pois(spark, base))


def approx_poi_visitors_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.approx_poi_visitors(_flat(spark, base), _pois(spark, base))


def approx_distance_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.approx_distance_quantiles(_flat(spark, base), _pois(spark, base))


def approx_daily_users_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.approx_daily_users(_flat(spark, base))


def recommend_pois_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "recommend_pois")
    recommend.run_recommend_pois(spark, visits.visited_pois(_flat(spark, base), _pois(spark, base)), f"{out}/recommendations", f"{out}/report")
    return spark.read.parquet(f"{out}/recommendations")


# -------------------------------------------------------------- trajectories


def normalise_trajectories_job(spark: SparkSession, base: str) -> DataFrame:
    return traj.normalise(read_table(spark, base, "trajectories"))


def store_trajectory_layouts_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "store_trajectory_layouts")
    return movement.store_layouts(read_table(spark, base, "trajectories"), f"{out}/nested", f"{out}/flat")


def smooth_trajectories_job(spark: SparkSession, base: str) -> DataFrame:
    return traj.smooth(traj.normalise(read_table(spark, base, "trajectories")))


def stay_points_job(spark: SparkSession, base: str) -> DataFrame:
    return movement.stay_points(traj.normalise(read_table(spark, base, "trajectories")))


def sample_points_job(spark: SparkSession, base: str) -> DataFrame:
    return movement.sample_points(read_table(spark, base, "trajectories"))


def validate_events_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "validate_events")
    movement.run_validate_events(spark, table_path(base, "flat_events"), f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def event_hotspots_job(spark: SparkSession, base: str) -> DataFrame:
    return movement.event_hotspots(spark, _flat(spark, base), work_dir=sinks.scratch_dir(spark, "event_hotspots"))


def conform_to_schema_job(spark: SparkSession, base: str) -> DataFrame:
    target = T.StructType(
        [
            T.StructField("ide", T.LongType()),
            T.StructField("periods", T.DateType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("x_long", T.DoubleType()),
            T.StructField("y_lat", T.DoubleType()),
            T.StructField("area", T.StringType()),
            T.StructField("source", T.StringType()),
            T.StructField("radius_m", T.DoubleType()),
        ]
    )
    return reshape.conform_to_schema(_flat(spark, base), target)


def drop_impossible_jumps_job(spark: SparkSession, base: str) -> DataFrame:
    return movement.drop_impossible_jumps(traj.normalise(read_table(spark, base, "trajectories")))


def recurring_places_job(spark: SparkSession, base: str) -> DataFrame:
    return places.recurring_places(read_table(spark, base, "trajectories"))


def user_encounters_job(spark: SparkSession, base: str) -> DataFrame:
    return places.user_encounters(_flat(spark, base))


def publish_density_grid_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "publish_density_grid")
    places.publish_density_grid(_flat(spark, base), f"{out}/grid", f"{out}/unpublished")
    return spark.read.parquet(f"{out}/grid")


def district_trips_job(spark: SparkSession, base: str) -> DataFrame:
    loaded = _loaded_zones(spark, base)
    districts = zones.areal(loaded.where("layer = 'district'")).where(is_valid_geometry("geom"))
    return places.district_trips(traj.normalise(read_table(spark, base, "trajectories")), districts)


def raster_poi_lookup_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "raster_poi_lookup")
    reach_cells.run_cell_lookup(spark, _pois(spark, base), _flat(spark, base), f"{out}/cells", f"{out}/events")
    return spark.read.parquet(f"{out}/cells")


# ----------------------------------------------------------------------- OSM


def _ingest(spark, base, element, table):
    out = sinks.scratch_dir(spark, f"ingest_{element}")
    osm.run_ingest(spark, element, table_path(base, table), out, DEFAULT_LOAD_DATE)
    return spark.read.parquet(out).filter(F.col("dt") == F.lit(DEFAULT_LOAD_DATE))


def ingest_osm_nodes_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "node", "osm_node").select(
        "id", "version", "timestamp", "tags", "y_lat_wgs84", "x_long_wgs84", "dt"
    )


def ingest_osm_ways_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "way", "osm_way").select("id", "version", "timestamp", "tags", "nodes", "dt")


def ingest_osm_relations_job(spark: SparkSession, base: str) -> DataFrame:
    return _ingest(spark, base, "relation", "osm_relation").select("id", "version", "timestamp", "tags", "members", "dt")


def select_pois_job(spark: SparkSession, base: str) -> DataFrame:
    pois = _pois(spark, base)
    out = sinks.scratch_dir(spark, "select_pois")
    osm.write_pois(pois, out)
    return spark.read.parquet(out)


def placeholder_columns_job(spark: SparkSession, base: str) -> DataFrame:
    snap = partitions.latest_partition(read_table(spark, base, "node_snapshot"), "dt", require_partitioned=False)
    return osm.placeholder_columns(snap, osm.POI_ATTRIBUTES)


def latest_node_versions_job(spark: SparkSession, base: str) -> DataFrame:
    return osm.latest_node_versions(read_table(spark, base, "osm_node"))


def snapshot_changes_job(spark: SparkSession, base: str) -> DataFrame:
    snap = read_table(spark, base, "node_snapshot")
    dates = [r[0] for r in snap.select("dt").distinct().orderBy(F.col("dt").desc()).limit(2).collect()]
    new, old = dates[0], dates[-1]
    return osm.snapshot_changes(snap, old, new)


def upsert_poi_table_job(spark: SparkSession, base: str) -> DataFrame:
    return network.upsert_poi_table(spark, read_table(spark, base, "node_snapshot"), sinks.scratch_dir(spark, "poi_table"))


def mapper_activity_job(spark: SparkSession, base: str) -> DataFrame:
    return osm.mapper_activity(
        read_table(spark, base, "osm_node"), read_table(spark, base, "osm_way"), read_table(spark, base, "osm_relation")
    )


def union_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return reshape.union_tables([read_table(spark, base, t) for t in ("osm_node", "osm_way", "osm_relation")])


def select_by_type_job(spark: SparkSession, base: str) -> DataFrame:
    return reshape.select_by_type(read_table(spark, base, "osm_node"), T.LongType())


def way_lines_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "way_lines")
    network.run_way_lines(spark, table_path(base, "osm_way"), table_path(base, "osm_node"), f"{out}/lines", f"{out}/rejects")
    return spark.read.parquet(f"{out}/lines")


def road_segments_job(spark: SparkSession, base: str) -> DataFrame:
    return network.road_segments(read_table(spark, base, "osm_way"), read_table(spark, base, "osm_node"))


def hospital_distance_by_road_job(spark: SparkSession, base: str) -> DataFrame:
    return reach.hospital_distance_by_road(read_table(spark, base, "osm_way"), read_table(spark, base, "osm_node"))


def load_points_job(spark: SparkSession, base: str) -> DataFrame:
    nodes = read_table(spark, base, "node_snapshot")
    return osm.load_points(nodes).select("id", "dt", "x_long_wgs84", "y_lat_wgs84", "point")


def extract_region_job(spark: SparkSession, base: str) -> DataFrame:
    dumps = {kind: table_path(base, f"osm_{kind}") for kind in ("node", "way", "relation")}
    return regions.run_extract_region(spark, dumps, sinks.scratch_dir(spark, "extract_region"))


def tag_usage_job(spark: SparkSession, base: str) -> DataFrame:
    return osm.tag_usage(*[read_table(spark, base, t) for t in ("osm_node", "osm_way", "osm_relation")])


def mobility_indicators_job(spark: SparkSession, base: str) -> DataFrame:
    return visits.mobility_indicators(read_table(spark, base, "trajectories"), _pois(spark, base))


def way_components_job(spark: SparkSession, base: str) -> DataFrame:
    return network.way_components(spark, read_table(spark, base, "osm_way"))


def relation_closure_job(spark: SparkSession, base: str) -> DataFrame:
    return network.relation_closure(spark, read_table(spark, base, "osm_relation"))


def buffer_points_job(spark: SparkSession, base: str) -> DataFrame:
    return zones.buffer_points(_pois(spark, base))


def reproject_job(spark: SparkSession, base: str) -> DataFrame:
    return zones.reproject(_pois(spark, base))


# --------------------------------------------------------------------- zones


def load_zones_job(spark: SparkSession, base: str) -> DataFrame:
    out = sinks.scratch_dir(spark, "load_zones")
    zones.run_load_zones(spark, table_path(base, "zones"), f"{out}/geometry", f"{out}/rejects")
    return zones.zone_table(spark.read.parquet(f"{out}/geometry"))


def _load_one(spark, base, encoding):
    ok, bad = zones.load_encoding(read_table(spark, base, "zones"), encoding)
    out = sinks.scratch_dir(spark, f"load_{encoding}")
    sinks.write_table(bad, f"{out}/rejects")
    return zones.summary(ok)


def load_wkt_job(spark, base):
    return _load_one(spark, base, "wkt")


def load_wkb_job(spark, base):
    return _load_one(spark, base, "wkb")


def load_geojson_job(spark, base):
    return _load_one(spark, base, "geojson")


def load_point_text_job(spark, base):
    return _load_one(spark, base, "point_text")


def load_line_text_job(spark, base):
    return _load_one(spark, base, "line_text")


def load_polygon_text_job(spark, base):
    return _load_one(spark, base, "polygon_text")


def load_boxes_job(spark, base):
    return _load_one(spark, base, "boxes")


def add_area_job(spark, base):
    return zones.add_measure(_loaded_zones(spark, base), "area")


def add_length_job(spark, base):
    return zones.add_measure(_loaded_zones(spark, base), "length")


def add_centroid_job(spark, base):
    return zones.add_measure(_loaded_zones(spark, base), "centroid")


def add_envelope_job(spark, base):
    return zones.add_envelope(_loaded_zones(spark, base))


def planar_distance_job(spark, base):
    return zones.planar_distance(_loaded_zones(spark, base))


def add_circle_job(spark, base):
    return zones.add_circle(_loaded_zones(spark, base))


def _filter(spark, base, predicate):
    return zones.filter_by_predicate(read_table(spark, base, "zones"), predicate)


def filter_intersects_job(spark, base):
    return _filter(spark, base, "intersects")


def filter_contains_job(spark, base):
    return _filter(spark, base, "contains")


def filter_covers_job(spark, base):
    return _filter(spark, base, "covers")


def filter_within_job(spark, base):
    return _filter(spark, base, "within")


def filter_disjoint_job(spark, base):
    return _filter(spark, base, "disjoint")


def filter_equals_job(spark, base):
    return _filter(spark, base, "equals")


def filter_touches_job(spark, base):
    return _filter(spark, base, "touches")


def filter_crosses_job(spark, base):
    return _filter(spark, base, "crosses")


def filter_overlaps_job(spark, base):
    return _filter(spark, base, "overlaps")


def filter_relate_job(spark, base):
    return zones.filter_relate(read_table(spark, base, "zones"))


def join_intersects_job(spark, base):
    return zones.join_intersects(read_table(spark, base, "zones"))


def join_contains_job(spark, base):
    return zones.join_contains(read_table(spark, base, "zones"), _pois(spark, base))


def join_within_job(spark, base):
    return zones.join_within(_flat(spark, base), read_table(spark, base, "zones"))


def poi_counts_by_zone_job(spark, base):
    return zones.poi_counts_by_zone(_loaded_zones(spark, base), _pois(spark, base))


def zone_event_density_job(spark, base):
    return zones.zone_event_density(_loaded_zones(spark, base), _flat(spark, base))


def extent_by_group_job(spark, base):
    return zones.extent_by_group(_loaded_zones(spark, base))


def dissolve_by_group_job(spark, base):
    return dissolve.dissolve_by_group(_loaded_zones(spark, base))


def convex_hulls_job(spark, base):
    return zones.convex_hulls(_loaded_zones(spark, base))


def clip_layer_job(spark, base):
    return zones.clip_layer(_loaded_zones(spark, base))


# ------------------------------------------------------------------- reports


def _runs(spark, base):
    return read_table(spark, base, "run_log")


def publish_run_log_job(spark, base):
    out = sinks.scratch_dir(spark, "run_log")
    return runs.publish_run_log(spark, _runs(spark, base), f"{out}/log", f"{out}/flat")


def run_summary_job(spark, base):
    return runs.run_summary(_runs(spark, base))


def tidy_runs_job(spark, base):
    tidy = runs.tidy_runs(_runs(spark, base))
    runs.write_tidy_runs(tidy, sinks.scratch_dir(spark, "tidy_runs") + "/runs.csv")
    return tidy


def slice_runs_job(spark, base):
    return runs.slice_runs(runs.tidy_runs(_runs(spark, base)))


def run_coverage_job(spark, base):
    return runs.run_coverage(_runs(spark, base))


def run_intervals_job(spark, base):
    return runs.run_intervals(_runs(spark, base))


def run_scaling_fit_job(spark, base):
    return runs.run_scaling_fit(_runs(spark, base))


def _stays(spark, base):
    return read_table(spark, base, "stays")


def _blocks(spark, base):
    return read_table(spark, base, "diagnosis_blocks")


def cohort_crosstab_report_job(spark, base, block_id: int = 32):
    report = cohort.cohort_crosstab(_stays(spark, base), read_table(spark, base, "care_regions"), _blocks(spark, base), block_id)
    report = sinks.cut_lineage(spark, report, "cohort-crosstab")
    cohort.write_crosstab(report, _blocks(spark, base), block_id, sinks.scratch_dir(spark, "cohort_report"))
    return report


def cohort_counts_job(spark, base):
    return cohort.cohort_counts(_stays(spark, base), _blocks(spark, base))


def entity_profile_job(spark, base):
    return cohort.entity_profile(_stays(spark, base))


def lookup_code_block_job(spark, base):
    return cohort.lookup_code_block(_blocks(spark, base))


def block_label_job(spark, base):
    return cohort.block_labels(_blocks(spark, base))


def age_group_bounds_job(spark, base):
    return cohort.age_group_bounds(_stays(spark, base))


def comorbidity_network_job(spark, base):
    return cohort.comorbidity_network(_stays(spark, base), _blocks(spark, base))
