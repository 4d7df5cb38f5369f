"""POI enrichment of location events: which POIs lie in each event's area.

Three plans answer the same question:

* :func:`enrich_events_flat` - flat events inner-joined to the POIs in their
  area, one row per (event, POI). The POIs' numbers come from an index (see
  :mod:`wayfarer.operators.point_index`); more POIs than it may hold are joined by cell.
* :func:`enrich_trajectories_merged` - nested user-days are un-nested, joined
  as above, distances added, and re-nested per event and per user-day. Only the
  trajectories are shuffled, not their matches; more POIs than an index may hold are
  joined by cell.
* :func:`enrich_trajectories_local` - the POIs are broadcast as a cell-sorted
  index and each nested row is enriched where it lies, with no shuffle. Where a
  count shows more POIs than an index may hold, the same rows come from a join by
  cell.

An event matches a POI when the POI's point lies in the event's area polygon or
on its boundary, planar in degrees; null, empty or unparsable areas and POIs
without coordinates match nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import geometry as geo
from ..functions.geodesy import geodesic_distance, vincenty_inverse
from ..operators import point_index as pi
from ..operators import spatial_join as sj
from ..operators.partitioning import spread
from ..operators import trajectories as traj
from ..sources import sinks
from . import osm

EVENT_COLUMNS = ["ide", "periods", "event_time", "x_long", "y_lat", "area"]
MATCH_FIELDS = ["osm_id", "osm_x_long_wgs84", "osm_y_lat_wgs84"] + osm.POI_ATTRIBUTES + ["distance_to_poi"]
LOCAL_MAX_POIS = pi.MAX_POINTS  # POIs a broadcast index may hold (about 100 MB of arrays)
EVENTS_AT_ONCE = 256  # nested events that a task enriches together


def prefixed_pois(pois: DataFrame) -> DataFrame:
    """POI id and coordinates prefixed with ``osm_`` before a join."""
    return pois.withColumnsRenamed(
        {"id": "osm_id", "x_long_wgs84": "osm_x_long_wgs84", "y_lat_wgs84": "osm_y_lat_wgs84"}
    )


def poi_index(pois: DataFrame, max_pois: int = LOCAL_MAX_POIS):
    """Broadcast index of the POIs, numbered in the order of their ids; None when a count shows more than ``max_pois``."""
    x, y = "osm_x_long_wgs84", "osm_y_lat_wgs84"
    # POIs that are only counted may come without attributes
    attributes = [c for c in osm.POI_ATTRIBUTES if c in pois.columns]
    placed = prefixed_pois(pois).select("osm_id", F.col(x).cast("double"), F.col(y).cast("double"), *attributes)
    return pi.broadcast_index(placed, x, y, "osm_id", max_pois)


def area_pairs(events: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL, broadcast=None) -> DataFrame:
    """(event row, POI) pairs where the POI lies in the event's area.

    ``events`` needs an ``area`` WKT column; ``pois`` the POI shape. Output:
    event columns and prefixed POI columns. Where the POIs fit an index, each event
    is joined by the numbers of its POIs; with more of them, or ``broadcast``
    False, both sides are joined by cell.
    """
    index = None if broadcast is False else poi_index(pois)
    if index is None:
        parsed = spread(events).withColumn("_geom", geo.wkt_geometry("area"))
        return sj.join_points(
            parsed, "_geom", prefixed_pois(pois), "osm_x_long_wgs84", "osm_y_lat_wgs84", "covers", cell, False
        ).drop("_geom")
    found = pi.with_points(events, "area", index, "_at array<int>", pi.numbers)
    numbered = F.broadcast(pi.numbered_points(events.sparkSession, index))
    return found.select(*events.columns, F.explode("_at").alias("_at")).join(numbered, "_at").drop("_at")


def enrich_events_flat(events: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL, broadcast=None) -> DataFrame:
    """Method (1): one row per (flat event row, POI in its area); unmatched events vanish."""
    pairs = area_pairs(events.select(*EVENT_COLUMNS), pois, cell, broadcast)
    return pairs.select(
        *EVENT_COLUMNS,
        "osm_id",
        F.col("osm_x_long_wgs84").cast("double").alias("osm_x_long_wgs84"),
        F.col("osm_y_lat_wgs84").cast("double").alias("osm_y_lat_wgs84"),
        *osm.POI_ATTRIBUTES,
    )


def events_with_poi_ids(events: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL) -> DataFrame:
    """The same matches with each event once: all flat event rows with ``poi_ids``, the ascending ids of the POIs in their area."""
    events = events.select(*EVENT_COLUMNS)
    index = poi_index(pois)
    if index is not None:
        ids = lambda index, rows, counts, at: [pi.as_lists(counts, index.rows.column("osm_id").take(pa.array(at)))]
        return pi.with_points(events, "area", index, "poi_ids array<long>", ids)
    from . import visits

    cand = visits.event_poi_candidates(visits.with_row_id(events), pois, cell)
    agg = cand.groupBy("_rid").agg(
        *[F.first(c).alias(c) for c in EVENT_COLUMNS],
        F.array_sort(F.collect_list(F.when(F.col("_hit"), F.col("osm_id")))).alias("poi_ids"),
    )
    return agg.select(*EVENT_COLUMNS, "poi_ids")


def run_enrich_events_flat(
    spark: SparkSession, events_path: str, snapshot_path: str, output_path: str, snapshot_date=None
) -> None:
    """Command: enrich flat events with the POIs of a snapshot and write the pairs.

    Writes gzip Parquet partitioned by ``periods`` with lower-case names. The
    overwrite commits atomically, so a rerun replaces the output and a failed
    run leaves no partial files.
    """
    events = spark.read.parquet(events_path)
    pois = osm.pois_of_latest(spark, snapshot_path, snapshot_date)
    sinks.write_table(enrich_events_flat(events, pois), output_path, partition_by="periods")


# ----------------------------------------------------------- nested, partitioned


def _match_struct() -> F.Column:
    return F.struct(
        F.col("osm_id"),
        F.col("osm_x_long_wgs84").cast("double").alias("osm_x_long_wgs84"),
        F.col("osm_y_lat_wgs84").cast("double").alias("osm_y_lat_wgs84"),
        *[F.col(c) for c in osm.POI_ATTRIBUTES],
        F.col("distance_to_poi"),
    )


def enrich_trajectories_merged(trajectories: DataFrame, pois: DataFrame, cell: float = sj.DEFAULT_CELL):
    """Method (2): un-nest, join, add distances, re-nest by user-day.

    Repeated user-days are merged and events sorted first, so an event is
    identified by (ide, periods, position). Every event keeps its place and gets
    ``matched_pois`` ordered by POI id, ``[]`` when none. User-days without a user
    or day are kept, but nothing is matched to their events.
    """
    return _enrich_nested(traj.normalise(trajectories), pois, cell, ["ide", "periods"])


def _enrich_nested(nested: DataFrame, pois: DataFrame, cell: float, key: list[str]) -> DataFrame:
    """Adds the matched POIs to the events of rows that were grouped by ``key``.

    Un-nested events stay in the partition of their row. They are matched where they
    are grouped again, so that they are shuffled no more and their matches never.
    """
    index = poi_index(pois)
    if index is None:
        return _enrich_nested_by_cell(nested, pois, cell, key)
    event_type, schema = _enriched_types(nested, nested.columns)
    # a row without events keeps one row, which has no place
    flat = nested.select(*key, F.posexplode_outer("events").alias("pos", "event"))
    area = F.when(F.expr(" and ".join(f"{c} is not null" for c in key)), F.col("event.area"))

    def nest(rows: pa.Table) -> pa.Table:
        events = rows.filter(pc.is_valid(rows["pos"])).sort_by("pos").combine_chunks()
        column = lambda c: pa.concat_arrays(events[c].chunks) if len(events) else pa.array([], events.schema.field(c).type)
        enriched = _with_matches(index.value, column("event"), event_type, *_points_of(index.value, column("_area")))
        new = pi.as_lists(np.array([len(events)]), enriched)
        return pa.table([new if c == "events" else rows[c].slice(0, 1) for c in schema.names], names=schema.names)

    return flat.withColumn("_area", area).groupBy(*key).applyInArrow(nest, schema)


def _enrich_nested_by_cell(nested: DataFrame, pois: DataFrame, cell: float, key: list[str]) -> DataFrame:
    """Adds the matched POIs to the events of rows that ``key`` identifies.

    The events are un-nested for the join only. What is shuffled back is each
    event's place and its matches; two aggregates that share one shuffle put them in
    the order of the events, and they are attached to the rows as they were.
    """
    from . import visits

    flat = nested.select(*key, F.posexplode("events").alias("pos", "_e")).select(*key, "pos", "_e.x_long", "_e.y_lat", "_e.area")
    cand = visits.event_poi_candidates(flat, pois, cell).withColumn(
        "distance_to_poi",
        F.when(F.col("_hit"), geodesic_distance("x_long", "y_lat", "osm_x_long_wgs84", "osm_y_lat_wgs84")),
    )
    per_event = (
        cand.select(*key, "pos", F.when(F.col("_hit"), _match_struct()).alias("match"))
        .repartition(*key)
        .groupBy(*key, "pos")
        .agg(F.array_sort(F.collect_list("match")).alias("matched_pois"))
    )
    found = per_event.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "matched_pois"))).alias("_found"))
    none = F.array().cast(T.ArrayType(_match_type()))
    event = lambda e, m: F.struct(*[e[f].alias(f) for f in traj.EVENT_FIELDS], F.coalesce(m["matched_pois"], none).alias("matched_pois"))
    # rows without events have no entry to attach
    places = F.coalesce("_found", F.array().cast(found.schema["_found"].dataType))
    return nested.join(found, key, "left").withColumn("events", F.zip_with("events", places, event)).drop("_found")


def _match_type() -> T.StructType:
    fields = [
        T.StructField("osm_id", T.LongType()),
        T.StructField("osm_x_long_wgs84", T.DoubleType()),
        T.StructField("osm_y_lat_wgs84", T.DoubleType()),
    ]
    fields += [T.StructField(c, T.StringType()) for c in osm.POI_ATTRIBUTES]
    fields += [T.StructField("distance_to_poi", T.DoubleType())]
    return T.StructType(fields)


# ------------------------------------------------------------- nested, broadcast


def _n_events(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("events").value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _match_lists(index: pi.PointIndex, x: pa.Array, y: pa.Array, counts: np.ndarray, at: np.ndarray) -> pa.Array:
    """The matched POIs of events at ``x`` and ``y``, each with its distance."""
    pois = index.rows.take(pa.array(at))
    place = [np.repeat(v.to_numpy(zero_copy_only=False).astype(np.float64), counts) for v in (x, y)]
    metres = vincenty_inverse(*place, *[pois.column(c).to_numpy(zero_copy_only=False) for c in ("osm_x_long_wgs84", "osm_y_lat_wgs84")])
    values = [pois.column(c) for c in MATCH_FIELDS[:-1]] + [pa.array(metres, mask=np.isnan(metres))]
    return pi.as_lists(counts, pa.StructArray.from_arrays(values, names=MATCH_FIELDS))


def _points_of(index: pi.PointIndex, areas: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many POIs each area has and the numbers of them all."""
    parts = [part[1:] for part in index.covered_by(areas.to_pylist())]
    return tuple(np.concatenate(part) for part in zip(*parts))


def _with_matches(index: pi.PointIndex, events: pa.Array, event_type: T.StructType, counts: np.ndarray, at: np.ndarray) -> pa.Array:
    """``events`` with their matched POIs."""
    fields = [pc.struct_field(events, f) for f in event_type.names[:-1]]
    place = dict(zip(event_type.names, fields))
    matches = _match_lists(index, place["x_long"], place["y_lat"], counts, at)
    return pa.StructArray.from_arrays([*fields, matches], names=event_type.names)


def _enriched_types(nested: DataFrame, keep: list[str]) -> tuple[T.StructType, T.StructType]:
    """The types of an event with its matched POIs and of a row with such events."""
    event_type = T.StructType([*nested.schema["events"].dataType.elementType.fields, T.StructField("matched_pois", T.ArrayType(_match_type()))])
    return event_type, T.StructType([T.StructField("events", T.ArrayType(event_type)) if c == "events" else nested.schema[c] for c in keep])


def _nest_matches(nested: DataFrame, index) -> DataFrame:
    """Rows with their matched POIs added to each event. Few events are held at a time, as each can have very many POIs."""
    keep = nested.columns
    event_type, schema = _enriched_types(nested, keep)

    def run(batches):
        for batch in batches:
            ends = np.cumsum(_n_events(batch))
            low = 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + EVENTS_AT_ONCE, "right")))
                rows = batch.slice(low, high - low)
                events, lengths = rows.column("events").flatten(), _n_events(rows)
                found = _points_of(index.value, pc.struct_field(events, "area"))
                enriched = pi.as_lists(lengths, _with_matches(index.value, events, event_type, *found))
                # rows without a list of events stay without one
                enriched = pc.if_else(rows.column("events").is_valid(), enriched, None)
                yield pa.RecordBatch.from_arrays([enriched if c == "events" else rows.column(c) for c in keep], names=keep)
                low = high

    return nested.mapInArrow(run, schema)


def enrich_trajectories_local(
    spark: SparkSession,
    trajectories: DataFrame,
    pois: DataFrame,
    cell: float = sj.DEFAULT_CELL,
    max_pois: int = LOCAL_MAX_POIS,
) -> DataFrame:
    """Method (3): enrich each nested row in place against broadcast POIs.

    Rows and event order are kept as given (repeated user-days are not merged);
    ``matched_pois`` is ordered by POI id. The POI table is collected only after
    a count shows at most ``max_pois`` rows. More POIs are joined by cell, each
    row under an id of its own, which gives the same rows and event order.
    """
    index = poi_index(pois, max_pois)
    if index is None:
        # written once, so that a row has the same id wherever it is read
        rows = sinks.cut_lineage(spark, trajectories.withColumn("_row", F.monotonically_increasing_id()), "enrich-trajectories")
        return _enrich_nested_by_cell(rows, pois, cell, ["_row"]).select(*trajectories.columns)

    return _nest_matches(spread(trajectories), index)
