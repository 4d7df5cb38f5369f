"""Where users are again and again, and who meets whom."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geocentric import cells_around, cells_in_reach, in_space, metres_apart, space_cell
from ..operators import spatial_join as sj
from ..operators.area_index import broadcast_areas, with_first_area
from ..operators.components import connected_components
from ..sources.sinks import cut_lineage

LINK_METRES = 100.0
COMPARED = 2000  # positions of one cell that are compared with another's at a time


def _any_within(metres: float):
    @F.arrow_udf(T.BooleanType())
    def test(one: pa.Array, two: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(one, two, strict=True):
            a, b = (np.column_stack([x.values.field(axis).to_numpy() for axis in "xyz"]) for x in (a, b))
            blocks = (a[i : i + COMPARED, None] - b[None, j : j + COMPARED] for i in range(0, len(a), COMPARED) for j in range(0, len(b), COMPARED))
            out.append(any((np.einsum("ijk,ijk->ij", d, d) <= metres**2).any() for d in blocks))
        return pa.array(out, pa.bool_())

    return test


def recurring_places(trajectories: DataFrame, metres: float = LINK_METRES) -> DataFrame:
    """Places where a user had events on at least two days, the most visited first.

    Events of a user at most ``metres`` apart are linked, and a place is all that
    links connect. A user's positions fall into cells so small that those in one
    are always linked; only cells next to each other are compared, so very
    many events at one spot cost no more than one. Events without a position are left out.
    """
    spark = trajectories.sparkSession
    events = trajectories.select("ide", "periods", F.inline("events")).where("x_long is not null and y_lat is not null")
    cell = space_cell(F.col("at"), metres / math.sqrt(3))
    placed = events.withColumn("at", in_space("x_long", "y_lat")).withColumn("cell", cell)
    cells = placed.groupBy("ide", "cell").agg(F.collect_set("at").alias("points"))
    cells = cut_lineage(spark, cells.select(F.monotonically_increasing_id().alias("id"), "ide", "cell", "points"), "places-cells")
    # links reach two cells far, and so from a cell of twice the width to the next one
    wide = F.struct(*[F.floor(F.col("cell")[axis] / 2).cast("int").alias(axis) for axis in "xyz"])
    near = cells.select("ide", F.col("id").alias("a"), F.col("points").alias("points_a"), F.explode(cells_around(wide, later_only=True)).alias("wide"))
    pairs = near.join(cells.select("ide", F.col("id").alias("b"), F.col("points").alias("points_b"), wide.alias("wide")), ["ide", "wide"])
    links = pairs.where("a <> b").where(_any_within(metres)("points_a", "points_b")).select("a", "b")
    components = connected_components(links).withColumnRenamed("node", "id")
    named = cells.select("id", "ide", "cell").join(components, "id", "left").select("ide", "cell", F.coalesce("component", "id").alias("place"))
    earliest = F.min(F.struct("event_time", "x_long", "y_lat")).alias("earliest")
    places = (
        placed.join(named, ["ide", "cell"])
        .groupBy("ide", "place")
        .agg(
            F.count_distinct("periods").alias("n_days"), F.count(F.lit(1)).alias("n_events"), F.min("periods").alias("first_day"),
            F.max("periods").alias("last_day"), F.avg("x_long").alias("x_mean"), F.avg("y_lat").alias("y_mean"), earliest,
        )
        .where("n_days >= 2")
    )
    order = Window.partitionBy("ide").orderBy(F.col("n_days").desc(), "earliest")
    return places.select("ide", F.row_number().over(order).alias("place_no"), "n_days", "n_events", "first_day", "last_day", "x_mean", "y_mean")


def user_encounters(events: DataFrame, metres: float = 1000.0, minutes: int = 60) -> DataFrame:
    """Who was near whom at the same time: pairs of users with the events that bring them together.

    Two events of different users are a meeting when they are at most ``metres``
    and ``minutes`` apart; its time is that of the earlier one. Events sent
    twice count once.
    """
    seen = events.select("ide", "event_time", "x_long", "y_lat").where("y_lat between -90 and 90").distinct()
    micros = F.unix_micros("event_time")
    width = minutes * 60_000_000
    placed = seen.select("ide", micros.alias("t"), in_space("x_long", "y_lat").alias("at")).withColumn("cell", space_cell(F.col("at"), 2 * metres)).withColumn("slot", F.floor(F.col("t") / width))
    # wide cells, as an event is copied to each one in its reach
    one = placed.select(F.struct("ide", "t", "at").alias("a"), F.explode(cells_in_reach(F.col("at"), metres, 2 * metres)).alias("cell"), "slot").withColumn("slot", F.explode(F.array(F.col("slot"), F.col("slot") + 1)))
    two = placed.select(F.struct("ide", "t", "at").alias("b"), "cell", "slot")
    apart = metres_apart(F.col("a.at"), F.col("b.at"))
    # each pair is found from its earlier event, pairs at the same time from the smaller user
    in_order = (F.col("a.t") < F.col("b.t")) | ((F.col("a.t") == F.col("b.t")) & (F.col("a.ide") < F.col("b.ide")))
    pairs = one.join(two, ["cell", "slot"]).where(in_order & (F.col("a.ide") != F.col("b.ide")) & (F.col("b.t") - F.col("a.t") <= width) & (apart <= metres))
    met = F.timestamp_micros("a.t")
    pair: list[Column] = [F.least("a.ide", "b.ide").alias("ide_a"), F.greatest("a.ide", "b.ide").alias("ide_b")]
    return pairs.select(*pair, met.alias("time"), apart.alias("metres")).groupBy("ide_a", "ide_b").agg(
        F.count(F.lit(1)).alias("n_meetings"), F.count_distinct(F.to_date("time")).alias("n_days"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"), F.min("metres").alias("closest_m"),
    )


def density_grid(events: DataFrame, least_users: int = 5, finest: int = 7) -> tuple[DataFrame, DataFrame]:
    """(published cells, events per user and cell that stay unpublished).

    At every level a cell is half as wide as at the one before. Events are
    published in the finest cell that has at least ``least_users`` users among
    the events that finer cells left over.
    """
    spark = events.sparkSession
    corner = lambda c: F.floor(F.col(c) * 2**finest)
    left = events.groupBy("ide", corner("x_long").alias("cell_x"), corner("y_lat").alias("cell_y")).agg(F.count(F.lit(1)).alias("n"))
    published = []
    for level in range(finest, -1, -1):
        # a row per user and cell, so counting rows counts users
        users = F.count(F.lit(1)).over(Window.partitionBy("cell_x", "cell_y"))
        left = cut_lineage(spark, left.withColumn("n_users", users), "density-grid")
        cells = left.where(F.col("n_users") >= least_users).groupBy("cell_x", "cell_y").agg(F.first("n_users").alias("n_users"), F.sum("n").alias("n_events"))
        published.append(cells.select(F.lit(level).alias("level"), "cell_x", "cell_y", "n_users", "n_events"))
        left = left.where(F.col("n_users") < least_users)
        if level:
            half = [F.floor(F.col(c) / 2).alias(c) for c in ("cell_x", "cell_y")]
            left = left.groupBy("ide", *half).agg(F.sum("n").alias("n"))
    grid = published[0]
    for more in published[1:]:
        grid = grid.unionByName(more)
    return grid, left.select("ide", "cell_x", "cell_y", "n")


def publish_density_grid(events: DataFrame, grid_path: str, unpublished_path: str, least_users: int = 5) -> None:
    """Command: write the grid, and how many events it leaves out."""
    grid, left = density_grid(events, least_users)
    grid.write.parquet(grid_path)
    left.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("unpublished_events")).write.parquet(unpublished_path)


def district_trips(normalised: DataFrame, districts: DataFrame) -> DataFrame:
    """Trips from district to district: how many, by how many users, and the mean minutes between the two events.

    ``normalised`` has one row per user-day with its events in order, ``districts``
    ``zone_id`` and ``geom``. Events in no district are skipped; of several the
    smallest ``zone_id`` counts.
    """
    day = ["ide", "periods"]
    events = normalised.select(*day, F.posexplode("events").alias("pos", "e")).select(*day, "pos", "e.event_time", "e.x_long", "e.y_lat")
    stored, index = broadcast_areas(districts.select("zone_id", "geom"), "geom", "zone_id")
    if index is not None:
        located = with_first_area(events, "x_long", "y_lat", index).withColumnsRenamed({"zone_id": "to_zone", "event_time": "arrived"})
    else:
        inside = sj.join_points(stored, "geom", events, "x_long", "y_lat", "covers", broadcast_points=False, levels=sj.LEVELS)
        located = inside.groupBy(*day, "pos").agg(F.min("zone_id").alias("to_zone"), F.first("event_time").alias("arrived"))
    in_order = Window.partitionBy(*day).orderBy("pos")
    steps = located.withColumn("from_zone", F.lag("to_zone").over(in_order)).withColumn("left_at", F.lag("arrived").over(in_order))
    minutes = (F.unix_micros("arrived") - F.unix_micros("left_at")) / 60e6
    return steps.where("from_zone <> to_zone").groupBy("from_zone", "to_zone").agg(
        F.count(F.lit(1)).alias("n_trips"), F.count_distinct("ide").alias("n_users"), F.avg(minutes).alias("mean_minutes")
    )
